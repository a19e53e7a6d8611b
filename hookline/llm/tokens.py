"""Encoding whole texts with a public tokenizer file, fast enough for every document."""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

# Bounds the memory of a worker to some 200 MB; beyond it, words are learned anew.
KNOWN_WORDS = 1_200_000


class TextEncoder:
    """Token ids of texts, equal to encoding each text whole without special tokens added.

    Byte-level tokenizers never join characters across a single space between words, so
    each word is encoded once and remembered. Texts with other white space beside a
    space, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        step = spec.get("pre_tokenizer") or {}
        self.by_word = (step.get("type") == "ByteLevel" and step.get("use_regex", True)
                        and not step.get("add_prefix_space") and not spec.get("normalizer"))
        # Each character of a byte-level token stands for one byte.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)]) if self.by_word else None
        self.known: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian integers of ``self.kind``."""
        if not self.by_word:
            return [self.whole(text) for text in texts]
        parts = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in parts))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
        self._learn([word for word in new if word not in self.known])
        done = []
        for text, words in zip(texts, parts):
            if not words[0] or words[0][-1].isspace():
                done.append(self.whole(text))
                continue
            try:
                rest = b"".join(map(self.known.__getitem__, words[1:]))
                done.append(self.whole(words[0]) + rest)
            except TypeError:  # a word that cannot be encoded on its own
                done.append(self.whole(text))
        return done

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with a space in front, in one text and cut the ids where words end."""
        plain = []
        for word in words:
            if word and not word[0].isspace() and not word[-1].isspace():
                plain.append(word)
            else:
                self.known[word] = None
        if not plain:
            return
        ids = np.frombuffer(self.whole(" " + " ".join(plain)), self.kind)
        ends = np.cumsum([len(word.encode()) + 1 for word in plain])
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        start = 0
        for word, end in zip(plain, cuts.tolist()):
            self.known[word] = ids[start:end].tobytes()
            start = end
