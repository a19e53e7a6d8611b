"""Quality rules that judge a document by its lines, labelled by a conditional random field.

Each line is content or boilerplate. A linear-chain field weighs what a line looks like
and what its neighbours are, and Viterbi decoding finds the best labelling of a whole
document. The share of its words in content lines decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.wordhash import Words, hash_spans, hash_words, join_hashes, mix, text_bytes, text_slices, white_space

MIN_CONTENT_SHARE = 0.5
MIN_WORDS = 50
MAX_LABELLED_ROWS = 4_000
SYMBOLS = b"#*$%&|<>"
CONTENT, BOILERPLATE = 0, 1


@dataclass(frozen=True)
class Lines:
    """Lines with at least one word: their inputs, words, and the first line of each text."""

    inputs: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    first: np.ndarray


def read_lines(column: pa.Array, words: Words | None = None) -> Lines:
    """Describe each line by shares of characters, its length and whether it repeats an earlier one."""
    raw, offsets = text_bytes(column)
    breaks = np.append(np.flatnonzero(raw == 10), len(raw))
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(raw)]
    # A line ends at the next break or where the next text begins.
    ends = np.minimum(breaks[np.searchsorted(breaks, starts)], offsets[np.searchsorted(offsets, starts, side="right")])
    space = white_space(raw)

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[ends] - sums[starts]

    begins = ~space
    begins[1:] &= space[:-1] | np.isin(np.arange(1, len(raw)), offsets)
    n_words = count(begins)
    real = n_words > 0
    starts, ends, n_words = starts[real], ends[real], n_words[real]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    keys = hash_spans(raw, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    repeated = np.ones(len(keys), bool)
    repeated[np.unique(keys, return_index=True)[1]] = False
    size = np.maximum(ends - starts, 1)
    inputs = np.column_stack([
        np.ones(len(starts)), np.sqrt(count(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))) / size),
        np.sqrt(count((raw >= 65) & (raw <= 90)) / size), np.sqrt(count((raw == 33) | (raw == 63)) / size),
        np.sqrt(count((raw >= 48) & (raw <= 57)) / size), repeated, n_words < 4, np.log10(n_words + 1) / 3]) if len(
            starts) else np.zeros((0, 8))
    return Lines(inputs, n_words, repeated, np.searchsorted(owner, np.arange(len(offsets))))


@dataclass
class LineField:
    """Weights of a line's inputs for each label, and of each pair of neighbouring labels."""

    inputs: np.ndarray
    pairs: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """The best labelling of each text (Viterbi), all texts of a batch in step."""
        scores = lines.inputs @ self.inputs
        best, back = scores.copy(), np.zeros(scores.shape, np.int8)
        for _, now in _in_step(lines.first):
            routes = best[now - 1][:, :, None] + self.pairs
            back[now] = routes.argmax(1)
            best[now] = scores[now] + routes.max(1)
        labels = best.argmax(1)
        for _, now in reversed(list(_in_step(lines.first))):
            labels[now - 1] = back[now, labels[now]]
        return labels

    def learn(self, lines: Lines, labels: np.ndarray, rounds: int = 80, rate: float = 0.5) -> None:
        """Raise the likelihood of ``labels`` by gradient steps with forward and backward sums."""
        steps = list(_in_step(lines.first))
        truth = np.eye(2)[labels]
        memory = np.full_like(self.inputs, 1e-6), np.full_like(self.pairs, 1e-6)
        inner = np.concatenate([now for _, now in steps]) if steps else np.zeros(0, int)
        seen = truth[inner - 1].T @ truth[inner]
        for _ in range(rounds):
            scores = lines.inputs @ self.inputs
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for _, now in steps:
                ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + self.pairs, axis=1)
            for _, now in reversed(steps):
                behind[now - 1] = np.logaddexp.reduce(self.pairs + (scores + behind)[now][:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead + behind, axis=1)
            chance = np.exp(ahead + behind - total[:, None])
            joint = np.exp(ahead[inner - 1][:, :, None] + self.pairs + (scores + behind)[inner][:, None, :]
                           - total[inner][:, None, None]).sum(0)
            for target, past, slope in ((self.inputs, memory[0], lines.inputs.T @ (truth - chance)),
                                        (self.pairs, memory[1], seen - joint)):
                slope = slope / len(labels) - 1e-4 * target
                past += slope ** 2
                target += rate * slope / np.sqrt(past)


def _in_step(first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The second lines of all texts that have one, then the third lines, and so on."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    for step in range(1, int(sizes[0]) if len(sizes) else 0):
        yield step, starts[:np.searchsorted(-sizes, -step)] + step


def fit_line_field(labelled: DataFrame, max_rows: int = MAX_LABELLED_ROWS, seed: int = 7) -> LineField:
    """Fit on ``labelled(text, label)``, where ``label`` tells good (1) from bad (0) documents.

    Lines of good documents count as content. A line of a bad document counts as
    boilerplate if it repeats an earlier line or is rich in symbols, capitals or
    exclamations. At most ``max_rows`` rows are used, those with the smallest hash of their text.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = read_lines(batch.column("text"))
            width = lines.inputs.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column("draw"), batch.column("label"), pa.ListArray.from_arrays(
                    pa.array(lines.first * width, pa.int32()), pa.array(lines.inputs.ravel()))], ["draw", "label", "inputs"])

    rows = labelled.filter(F.col("label").isin(0, 1)).select(
        F.xxhash64(F.lit(seed), "text").alias("draw"), F.col("label").cast("int").alias("label"), "text")
    field = LineField(np.zeros((8, 2)), np.zeros((2, 2)))
    cut = rows.select("draw").orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    if cut is None:
        return field
    sample = (rows.filter(F.col("draw") <= cut).mapInArrow(describe, "draw long, label int, inputs array<double>")
              .toArrow().sort_by([("draw", "ascending"), ("label", "ascending")]).slice(0, max_rows).combine_chunks())
    sizes = sample["inputs"].combine_chunks().value_lengths().to_numpy() // 8
    inputs = sample["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, 8)
    bad = np.repeat(sample["label"].to_numpy() == 0, sizes)
    signs = (inputs[:, 1] > 0.2) | (inputs[:, 2] > 0.6) | (inputs[:, 3] > 0.2) | (inputs[:, 5] > 0)
    lines = Lines(inputs, sizes, signs, np.concatenate([[0], np.cumsum(sizes)]))
    if len(inputs):
        field.learn(lines, (bad & signs).astype(int))
    return field


def judge_documents(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Measure every text and decide whether it stays.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``content_share``, ``base_failed`` and ``kept``. Plain rules fail a text with
    fewer than 50 words, or with more than half of its words in three-word windows that
    occur again; the labelled lines decide on the others. A null text has no words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            column = batch.column("text")
            raw, offsets = text_bytes(column)
            words, lines = hash_words(column, lower=False), read_lines(column)

            def per_text(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

            n_words = np.diff(words.first)
            content = per_text(lines.words * (field.decode(lines) == CONTENT), lines.first)
            share = content / np.maximum(n_words, 1)
            repeats = per_text(_in_repeated_windows(words), words.first)
            failed = (n_words < MIN_WORDS) | (100 * repeats > 50 * n_words)
            columns = [n_words, per_text(~white_space(raw) & ((raw & 0xC0) != 0x80), offsets),
                       per_text(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)), offsets),
                       per_text(lines.repeated, lines.first), repeats]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns], pa.array(share),
                 pa.array(failed), pa.array(~failed & (share >= min_content_share))],
                ["doc_id", *counts, "content_share", "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(c + ' long' for c in counts)}, content_share double, base_failed boolean, kept boolean")


def _in_repeated_windows(words: Words, width: int = 3) -> np.ndarray:
    """Marks the words that lie in a window of ``width`` words found twice or more in their text."""
    marked, owner = np.zeros(len(words.hashes), bool), words.owners()
    windows = join_hashes(words.hashes, width)
    own = np.flatnonzero(owner[:len(windows)] == owner[len(owner) - len(windows):])
    keys = windows[own] ^ mix(owner[own].astype(np.uint64) + np.uint64(1))
    _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    hit = own[times[place] > 1]
    for k in range(width):
        marked[hit + k] = True
    return marked
