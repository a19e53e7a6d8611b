"""Operators on single texts against plain restatements of what they compute."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hookline.llm import decontamination, line_labels, personal_data, quality, suffix_model, token_store
from hookline.llm.jobs import tokenizer_path
from tests.llm.conftest import ODD_TEXTS, sentence, table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_benchmark_windows_are_found_word_for_word(spark, rng):
    item, short = sentence(rng, 20), "zz yy"
    texts = [sentence(rng, 30) + " " + item + ". " + sentence(rng, 5), item.upper(), "Zz, YY! zz", " ".join(item.split()[:12]),
             item + " " + item, *ODD_TEXTS]
    items = [("i1", item), ("i2", short), ("i3", None), ("i4", item), (None, "qq")]
    docs = table(spark, list(enumerate(texts)))
    found = {r.doc_id: r.found for r in decontamination.find_benchmark_passages(
        docs, table(spark, items, "item_id string, text string")).collect()}
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for name, text in items:
        words = split((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(name)
    for doc, text in enumerate(texts):
        words, hit, names = split((text or "").translate(LOWER)), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners - {None}
        assert (found[doc].n_words, found[doc].n_hit, found[doc]["items"]) == (len(words), len(hit), sorted(names)), doc
    empty = decontamination.find_benchmark_passages(docs, table(spark, [], "item_id string, text string"))
    assert empty.filter("found.n_hit > 0").count() == 0 and empty.count() == len(texts)


def test_fixed_formats_match_plain_expressions(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    # Invented contact data on reserved names and test numbers.
    texts = ["a@b.c_d@e.f x@y.z@q.r", "𝔘 +1 (212) 555-0000 1.2.3.4.5.6.7.8 999.1.1.1", "1 " * 9000 + "4111 1111 1111 1111",
             "4" * 20000, "a" * 40000 + "@b.test", "4111-1111-1111-1111 4111  1111", "000255.1.1.1 @@a@b..c a@b.-", *ODD_TEXTS]
    rows = personal_data.find_personal_data(table(spark, list(enumerate(texts)))).collect()
    for row in rows:
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, texts[row.doc_id] or "")
                    if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.base] == expected, row.doc_id


def test_contexts_reveal_more_identifiers(spark):
    # Invented addresses: each seed follows the same words, and one identifier fits no fixed format.
    texts = [f"please write to mailbox user{i}@host{i}.test soon" for i in range(30)] + ["please write to mailbox user99771 soon"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, list(enumerate(texts)))).collect()}
    assert [(s.kind, s.value) for s in rows[30].spans] == [("email", "user99771")] and rows[30].base == []


def test_token_store_round_trip(spark):
    texts = ODD_TEXTS + ["it's  two <|endoftext|> x", " lead", "trail ", "a \nb"]
    docs = table(spark, [(i * 7 % 31, t) for i, t in enumerate(texts)] + [(None, "no key"), (3, "twice"), (3, "twice")])
    store = token_store.write_token_store(docs, tokenizer_path())
    plain = Tokenizer.from_file(tokenizer_path())
    keys = docs.select("doc_id").distinct()
    rows = {r.doc_id: r for r in token_store.read_documents(keys, store).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert rows[i * 7 % 31].ids == ids and rows[i * 7 % 31].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    everything = token_store.encode_documents(docs, tokenizer_path()).orderBy("start").collect()
    assert len(everything) == docs.count()
    assert [r.start for r in everything] == list(np.cumsum([0] + [r.n_tokens for r in everything[:-1]]))
    assert token_store.read_documents(table(spark, [(999_999,)], "doc_id long"), store).count() == 0
    assert token_store.encode_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_quality_model_learns_from_metadata(spark):
    # All texts are alike, so only the number beside them tells good from bad.
    rows = [(i, "some words", None if i % 50 == 0 else (10, 10 ** 9)[i % 2] + i, i % 2) for i in range(1, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, quality int")
    known = quality.labels_of(docs.drop("quality"), docs, metadata=("size",))
    model = quality.fit_quality_model(known, ("size",))
    scored = quality.score_quality(docs, model, ("size",), "score").collect()
    assert min(r["score"] for r in scored if r["quality"]) > max(r["score"] for r in scored if not r["quality"])
    kept = quality.keep_good_documents(docs, docs.select("doc_id", "quality"), metadata=("size",))
    assert kept.columns == docs.columns and kept.filter("quality = 1").count() == 1000


def test_quality_scores_separate_held_out_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    known = quality.labels_of(docs, labels)
    model = quality.fit_quality_model(known.filter(~held))
    rows = quality.score_quality(known.filter(held), model).select("label", "quality").toPandas()
    assert ((rows.quality >= 0.5) == (rows.label == 1)).mean() > 0.97
    odd = quality.score_quality(table(spark, list(enumerate(ODD_TEXTS))), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.quality <= 1 for r in odd)
    unfitted = quality.fit_quality_model(known.limit(0))
    assert quality.score_quality(table(spark, [(1, "a b")]), unfitted).first().quality == 0.5


def test_factorisation_machine_sums_all_pairs():
    rng = np.random.default_rng(2)
    model = quality.FactorisationMachine(rng.normal(size=9).astype("f4"), rng.normal(size=(9, 3)).astype("f4"))
    inputs = quality.Inputs(np.array([0, 3, 8, 1, 2]), np.array([1, .5, 2, 1, -1], "f4"), np.array([0, 3, 5]))
    for i, margin in enumerate(model.margins(inputs)[0]):
        part = range(inputs.first[i], inputs.first[i + 1])
        x = [(inputs.index[k], inputs.values[k]) for k in part]
        pairs = sum(model.factors[a] @ model.factors[b] * v * w for n, (a, v) in enumerate(x) for b, w in x[n + 1:])
        assert math.isclose(margin, sum(model.weights[a] * v for a, v in x) + pairs, rel_tol=1e-4)


def test_line_measures_match_plain_counts(spark, rng):
    texts = ODD_TEXTS + ["a b a b a b", " a\n", sentence(rng, 80), "# x\n" * 30]
    field = line_labels.LineField(np.zeros((8, 2)), np.zeros((2, 2)))
    for row in line_labels.judge_documents(table(spark, list(enumerate(texts))), field).collect():
        text = texts[row.doc_id] or ""
        words = WORDS.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_decoding_finds_the_best_labelling():
    import itertools
    rng = np.random.default_rng(5)
    field = line_labels.LineField(rng.normal(size=(8, 2)), rng.normal(size=(2, 2)) * 2)
    inputs = rng.normal(size=(9, 8))
    lines = line_labels.Lines(inputs, np.ones(9), np.zeros(9, bool), np.array([0, 4, 4, 9]))
    labels = field.decode(lines)
    for start, end in ((0, 4), (4, 9)):
        def score(path, start=start):
            return sum(inputs[start + i] @ field.inputs[:, y] for i, y in enumerate(path)) + sum(
                field.pairs[a, b] for a, b in zip(path, path[1:]))
        assert tuple(labels[start:end]) == max(itertools.product((0, 1), repeat=end - start), key=score)


def test_word_counts_and_probabilities(spark, rng):
    texts = ODD_TEXTS + [sentence(rng, 40) for _ in range(20)] + ["of the house of the garden"] * 40
    docs = table(spark, list(enumerate(texts)))
    tree = suffix_model.fit_suffix_tree(docs.filter("doc_id % 3 != 0"))
    tokens = [WORDS.findall((t or "").translate(LOWER)) + [None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for row in suffix_model.score_texts(docs, tree).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert row.n_tokens == len(own) and row.n_known == sum(w in counts for w in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
        if row.doc_id >= len(texts) - 40:
            assert row.score > base


def test_rare_phrases_count_in_a_large_corpus(spark):
    # Three million words, of which a phrase of two rare words is a tiny share.
    filler = spark.range(1000).select("id", F.repeat(F.lit("x "), 3000).alias("text"))
    phrase = spark.range(40).select("id", F.lit("left right").alias("text"))
    tree = suffix_model.fit_suffix_tree(filler.union(phrase))
    row = suffix_model.score_texts(table(spark, [(1, "left right"), (2, "right left")]), tree).filter("doc_id = 1").first()
    size = 3_000_000 + 1000 + 80 + 40 + 4 + 1
    base = {"left": 41 / size, "right": 41 / size, "end": 1041 / size}

    def after(n, total, below):
        return (n + 20 * below) / (total + 20)

    # Each word follows in all 40 cases; the end also follows both words together.
    end = after(40, 40, after(40, 40, base["end"]))
    assert math.isclose(row.score, math.log10(base["left"] * after(40, 40, base["right"]) * end), rel_tol=1e-9)
    assert math.isclose(row.base_score, sum(math.log10(b) for b in base.values()), rel_tol=1e-9)


def test_rare_words_are_predicted_by_common_contexts(spark):
    filler = spark.range(1000).select(F.repeat(F.lit("x y "), 1500).alias("text"))
    tree = suffix_model.fit_suffix_tree(filler.union(spark.range(40).select(F.lit("x right").alias("text"))))
    row = suffix_model.score_texts(table(spark, [(1, "x right")]), tree).first()
    size, seen = 3_000_000 + 1000 + 120 + 4 + 1, 1_500_000 + 40
    right = (40 + 20 * 41 / size) / (seen + 20)
    end = (40 + 20 * (40 + 20 * 1041 / size) / 60) / 60
    assert math.isclose(row.score, math.log10((seen + 1) / size * right * end), rel_tol=1e-9)


def score_by_hand(texts, training):
    """Log10 chances of texts under contexts of up to two words, all kept whose next words diverge."""
    tokens = {t: [*WORDS.findall(t.translate(LOWER)), None] for t in {*texts, *training}}
    counts = collections.Counter(tuple(tokens[t][i:i + n]) for t in training for n in (1, 2, 3) for i in range(len(tokens[t]) - n + 1))
    total, words = sum(c for s, c in counts.items() if len(s) == 1), [s[0] for s in counts if len(s) == 1]
    size = total + len(words) + 1

    def chance(word, context):
        if not context:
            return (counts[word,] + 1) / size
        return own(word, context) if context in states else chance(word, context[1:])

    def own(word, context):
        next_words = {w: counts[*context, w] for w in words if counts[*context, w] >= 2}
        rest = (counts[context] - sum(next_words.values()) + 20) / (counts[context] + 20)
        return next_words.get(word, 0) / (counts[context] + 20) + rest * chance(word, context[1:])

    states = set()
    for n in (1, 2):
        for context in [s for s, c in counts.items() if len(s) == n and c >= 16 and s[-1] is not None]:
            pairs = [(own(w, context), chance(w, context[1:])) for w in words]
            unseen = 1 - sum(c for _, c in pairs)  # what words outside the corpus share
            rest = own(object(), context) / chance(object(), context[1:])
            if sum(a * math.log(a / b) for a, b in pairs) + rest * unseen * math.log(rest) >= suffix_model.MIN_DIVERGENCE:
                states.add(context)
    return [sum(math.log10(chance(w, tuple(tokens[t][max(0, i - 2):i]))) for i, w in enumerate(tokens[t])) for t in texts]


def test_tree_equals_counting_by_hand(spark, rng, monkeypatch):
    texts = [" ".join(rng.choices(["a", "b", "c", "d", "e", "rare" + str(rng.randint(0, 9))], [9, 6, 3, 2, 1, 1], k=rng.randint(0, 30)))
             for _ in range(120)] + ["a b c d"] * 30
    docs = table(spark, list(enumerate(texts)))
    expected = score_by_hand(texts, texts[:100] + texts[120:])
    for sent in (1000, 3):  # with all gains in the tasks, and with most of them joined
        monkeypatch.setattr(suffix_model, "SENT_WORDS", sent)
        monkeypatch.setattr(suffix_model, "SENT_GAINS", sent)
        tree = suffix_model.fit_suffix_tree(docs.filter("doc_id < 100 or doc_id >= 120"))
        assert (tree.rare_gains is None) == (sent == 1000)
        found = {r.doc_id: r.score for r in suffix_model.score_texts(docs, tree).collect()}
        assert np.allclose([found[i] for i in range(len(texts))], expected, rtol=1e-9)


def test_repeated_rare_words_are_asked_for_once(spark, monkeypatch):
    monkeypatch.setattr(suffix_model, "SENT_WORDS", 1)
    texts = ["a b a b a", "b b b c", "", None, "unseen unseen a"]
    docs = table(spark, list(enumerate(texts)))
    tree = suffix_model.fit_suffix_tree(docs.filter("doc_id < 4"))
    scored = suffix_model.score_texts(docs, tree)
    # The only sums are those of each text: its words are counted before they leave the task.
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
    assert {r.doc_id: r.n_known for r in scored.collect()} == {0: 6, 1: 5, 2: 1, 3: 1, 4: 2}


def test_marks_hold_every_key_and_few_others(spark):
    rng = np.random.default_rng(4)
    keys = np.append(rng.integers(0, np.iinfo(np.uint64).max, 3000, np.uint64), [np.uint64(0), np.iinfo(np.uint64).max])
    marks = suffix_model._marks(spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "key long"))
    assert suffix_model._marked(marks, keys).all()
    assert suffix_model._marked(marks, rng.integers(0, np.iinfo(np.uint64).max, 100_000, np.uint64)).sum() < 50


def test_archives_round_trip(spark):
    from hookline.llm import warc
    big = "<p>é</p>" * 30_000
    pages = [(1, "http://a.test/", big), (2, None, big), (3, "x y", None), (4, "u", "s"), (5, "u", "s"), (6, "u", "k" * 100), (7, "u", "k" * 100)]
    rows = {r.page_id: r for r in warc.archive_pages(table(spark, pages, "page_id long, url string, html string")).collect()}
    revisits = {2: 1, 7: 6}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest, rows[page].refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), revisits.get(page))
    assert warc.archive_pages(table(spark, [], "page_id long, url string, html string")).count() == 0


def test_tables_find_the_same_keys_as_a_dictionary():
    rng = np.random.default_rng(2)
    top = np.iinfo(np.uint64).max
    for keys in (rng.integers(0, top, 5000, np.uint64), np.arange(300, dtype=np.uint64), np.array([0, 7, top], np.uint64),
                 np.array([top - np.uint64(i) for i in range(40)], np.uint64), np.array([5], np.uint64), np.zeros(0, np.uint64)):
        known = dict(zip(keys.tolist(), range(len(keys))))
        table_of_keys = suffix_model.Table.of(keys, np.arange(len(keys)))
        asked = np.concatenate([keys, keys + np.uint64(1), rng.integers(0, top, 500, np.uint64), np.array([0, top], np.uint64)])
        found, value = table_of_keys.find(asked)
        assert [int(v) if f else None for f, v in zip(found, value)] == [known.get(k) for k in asked.tolist()]
