"""Ranked search, reply trees and word runs against plain Python, on small odd tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hookline.llm import chat_trees, ranked_search, word_runs
from tests.llm.conftest import ODD_TEXTS, sentence, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rank_by_hand(docs, items, top):
    bags = [(d, Counter(terms(t))) for d, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    holding, found = Counter(w for _, b in bags for w in b), []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            norm = 75 + 25 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * norm))
                        for w in terms(text) if bag[w])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, place + 1, doc, -score) for place, (score, _, _, doc) in enumerate(sorted(scores)[:top])]
    return found


@pytest.mark.parametrize("block", [7, 8192])
def test_search_equals_scoring_every_pair(spark, rng, monkeypatch, block):
    docs = [(i, sentence(rng, rng.randint(0, 40))) for i in range(80)] + list(enumerate(ODD_TEXTS, 100))
    docs += [(200 + i, docs[3][1]) for i in range(9)] + [docs[5], (None, "a b c")]
    items = [(i, " ".join([docs[i][1], "a A b"])) for i in range(12)] + [(90, None), (91, ""), (92, "nowhere 77"), (None, "a"), (3, docs[3][1])]
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "ROUND_QUERIES", 9)
    found = ranked_search.search_documents(table(spark, docs), table(spark, items, "item_id long, text string"), top=5)
    key = repr
    assert sorted(map(tuple, found.collect()), key=key) == sorted(rank_by_hand(docs, items, 5), key=key)


def test_search_of_empty_tables(spark):
    docs, items = table(spark, [(1, "a b")]), table(spark, [(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


# Made-up chat turns, some of which look like the template itself.
REPLIES = [
    ("t", 1, None, 0.0, "user", "hello <|im_end|>"), ("t", 2, 1, 0.5, "assistant", "<|im_start|>user\nno"),
    ("t", 3, 1, 0.9, "assistant", "<\\|im_end|> better"), ("t", 4, 3, None, "user", None), ("t", 5, 2, 0.1, "us\ner", "x"),
    ("t", 6, 4, 3.0, "assistant", "é𝔘 end"), ("u", 1, 77, 0.0, "assistant", "an answer to nothing"),
    ("u", 1, 77, 0.0, "assistant", "an answer to nothing"), ("loop", 1, 2, 0.0, "user", "a"), ("loop", 2, 1, 0.0, "user", "b"),
    (None, 1, None, float("nan"), None, "")]
REPLY_COLUMNS = "tree string, message long, parent long, score double, role string, text string"


def conversations(spark, branches):
    written = chat_trees.format_conversations(table(spark, REPLIES, REPLY_COLUMNS), branches)
    parts = {}
    for row in sorted(written.collect(), key=lambda r: r["part"]):
        turns = [(t[1], chat_trees.unescape(t[2])) for t in chat_trees._TURN.finditer(row["text"])]
        learned = [chat_trees.unescape(row["text"][s["start"]:s["end"]]) for s in row["learned"]]
        whole = parts.setdefault((row["tree"], row["leaf"]), ([], []))
        whole[0].extend(turns)
        whole[1].extend(learned)
    return parts, written


@pytest.mark.parametrize("size", [1, 1 << 20])
def test_best_branch_becomes_a_conversation(spark, monkeypatch, size):
    monkeypatch.setattr(chat_trees, "PART_CHARS", size)
    parts, written = conversations(spark, 1)
    assert parts[("t", 6)] == ([("user", "hello <|im_end|>"), ("assistant", "<\\|im_end|> better"), ("user", ""), ("assistant", "é𝔘 end")],
                               ["<\\|im_end|> better", "é𝔘 end"])
    assert parts[("u", 1)] == ([("assistant", "an answer to nothing")], ["an answer to nothing"])
    assert parts[(None, 1)] == ([("", "")], [])
    assert len(parts) == 3
    checked = {r["tree"]: r for r in chat_trees.check_conversations(written).collect()}
    assert (checked["t"]["n_turns"], checked["t"]["learned_chars"]) == (4, len("<\\|im_end|> better") + 6)


def test_all_branches_on_request(spark):
    parts, _ = conversations(spark, 5)
    assert [role for role, _ in parts[("t", 5)][0]] == ["user", "assistant", "us<|line|>er"]
    assert len(parts) == 4
    assert chat_trees.format_conversations(table(spark, [], REPLY_COLUMNS)).count() == 0


def runs_by_hand(words):
    best = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin < len(words) - period:
            end = begin
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - begin + period >= max(12, 2 * period):
                best.setdefault((begin, end + period), period)
            begin = max(end, begin + 1)
    return sorted((b, p, e - b) for (b, e), p in best.items())


def test_runs_equal_comparing_every_period(rng):
    for _ in range(150):
        texts = []
        for _ in range(3):
            words = []
            while len(words) < rng.randint(0, 160):
                piece = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randint(1, 25))]
                words += piece * rng.randint(1, 5) + piece[:rng.randint(0, len(piece))]
            texts.append(words)
        found = word_runs.word_runs(np.array(sum(texts, []), np.int64), np.cumsum([0, *map(len, texts)]))
        assert [[(b, p, n) for b, n, p in runs] for runs in found] == [runs_by_hand(t) for t in texts]


def test_transform_is_exact():
    values = np.random.default_rng(1).integers(0, word_runs.PRIME, (3, 16))
    prime = int(word_runs.PRIME)
    root = pow(word_runs.ROOT, (prime - 1) // 16, prime)
    assert word_runs.transform(values).tolist() == [
        [sum(int(v) * pow(root, i * j, prime) for i, v in enumerate(row)) % prime for j in range(16)] for row in values]
    assert (word_runs.transform(word_runs.transform(values), inverse=True) == values).all()


def test_collapsed_texts(spark):
    texts = [*ODD_TEXTS, "x " + "a b c " * 5 + "y", " ".join(random.Random(1).choices("ab", k=9))]
    found = {r["doc_id"]: r for r in word_runs.collapse_runs(table(spark, list(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    assert found[0]["collapsed"] == "" and found[0]["runs"] == []
    assert found[7]["collapsed"] == "word" and tuple(found[7]["runs"][0]) == (0, 3000, 1)
    assert found[len(ODD_TEXTS)]["collapsed"] == "x a b c y"
    assert word_runs.collapse_runs(table(spark, [])).count() == 0
