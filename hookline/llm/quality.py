"""Scoring document quality with a factorisation machine.

The inputs are hashed words, statistics of a text's structure and, if named, numeric
metadata columns. A factorisation machine weighs each input and, through low-rank
factors, each pair of inputs. The sum over all pairs is half the squared sum of the
factors less the sum of their squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.columns import spare_name
from hookline.llm.wordhash import hash_words, text_bytes, text_slices
from hookline.session import staged

HASHED_WORDS = 1 << 16
FACTORS = 6
MAX_LABELLED_ROWS = 20_000
EPOCHS = 6
BATCH_ROWS = 128
# Groups of characters whose share of a text is a structure statistic.
CHARACTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>{}[]\\^~=_@", b"!?", b"0123456789", b".,;:", b"\n")
STATISTICS = len(CHARACTERS) + 6


@dataclass(frozen=True)
class Inputs:
    """Non-zero inputs of many texts: ``values[k]`` of input ``index[k]``; text i starts at ``first[i]``."""

    index: np.ndarray
    values: np.ndarray
    first: np.ndarray


def text_inputs(column: pa.Array, metadata: list[np.ndarray] = ()) -> Inputs:
    """Structure statistics, metadata and hashed distinct words of each text; null counts as empty."""
    raw, offsets = text_bytes(column)
    rows = len(offsets) - 1
    words = hash_words(column)
    owner, count = words.owners(), np.diff(words.first)

    def per_text(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

    distinct = np.unique(owner * HASHED_WORDS + (words.hashes % np.uint64(HASHED_WORDS)).astype(np.int64))
    row, word = distinct // HASHED_WORDS, distinct % HASHED_WORDS
    n_distinct = np.bincount(row, minlength=rows)
    size = np.diff(offsets)
    repeated = np.zeros(len(owner), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    shares = [np.sqrt(per_text(np.isin(raw, np.frombuffer(group, np.uint8)), offsets) / np.maximum(size, 1))
              for group in CHARACTERS]
    dense = np.column_stack([
        np.ones(rows), *shares, n_distinct / np.maximum(count, 1), per_text(repeated, words.first) / np.maximum(count, 1),
        np.log10(count + 1) / 5, count < 20, np.minimum(1, size / np.maximum(count, 1) / 20), *metadata]).astype(np.float32)
    width = dense.shape[1]
    index = np.concatenate([np.tile(np.arange(width), rows), word + width]).astype(np.int32)
    values = np.concatenate([dense.ravel(), 1 / np.sqrt(n_distinct[row])]).astype(np.float32)
    order = np.argsort(np.concatenate([np.repeat(np.arange(rows), width), row]), kind="stable")
    return Inputs(index[order], values[order], np.concatenate([[0], np.cumsum(n_distinct + width)]))


@dataclass
class FactorisationMachine:
    """Weights of single inputs, and factors whose products weigh pairs of inputs."""

    weights: np.ndarray
    factors: np.ndarray

    def margins(self, inputs: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the factor sums that the gradient needs as well."""
        scaled = self.factors[inputs.index] * inputs.values[:, None]
        sums = np.add.reduceat(scaled, inputs.first[:-1])
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), inputs.first[:-1])
        linear = np.add.reduceat(self.weights[inputs.index] * inputs.values, inputs.first[:-1])
        return linear + ((sums ** 2).sum(1) - squares) / 2, sums

    def learn(self, inputs: Inputs, labels: np.ndarray, steps: tuple[np.ndarray, np.ndarray], rate: float) -> None:
        """One step of adaptive gradient descent on a batch."""
        margins, sums = self.margins(inputs)
        error = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels
        row = np.repeat(np.arange(len(labels)), np.diff(inputs.first))
        slope = (error[row] * inputs.values / len(labels)).astype(np.float32)
        pairs = slope[:, None] * (sums[row] - self.factors[inputs.index] * inputs.values[:, None])
        used, place = np.unique(inputs.index, return_inverse=True)
        for target, memory, part in ((self.weights, steps[0], slope), (self.factors, steps[1], pairs)):
            columns = [np.bincount(place, c, len(used)) for c in part.reshape(len(place), -1).T]
            gradient = np.column_stack(columns).reshape(len(used), *part.shape[1:]).astype(np.float32)
            gradient += 1e-5 * target[used]
            memory[used] += gradient ** 2
            target[used] -= rate * gradient / np.sqrt(memory[used] + 1e-8)


def _rows(inputs: Inputs, rows: np.ndarray) -> Inputs:
    sizes = np.diff(inputs.first)[rows]
    first = np.concatenate([[0], np.cumsum(sizes)])
    take = np.arange(first[-1]) + np.repeat(inputs.first[rows] - first[:-1], sizes)
    return Inputs(inputs.index[take], inputs.values[take], first)


def _metadata(batch: pa.RecordBatch, names: tuple[str, ...]) -> list[np.ndarray]:
    """Numbers about the texts on a logarithmic scale, as sizes and counts span many magnitudes; null counts as 0."""
    numbers = [np.nan_to_num(batch.column(n).cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)) for n in names]
    return [np.sign(n) * np.log10(np.abs(n) + 1) / 5 for n in numbers]


def fit_quality_model(labelled: DataFrame, metadata: tuple[str, ...] = (), max_rows: int = MAX_LABELLED_ROWS,
                      seed: int = 7) -> FactorisationMachine:
    """Fit on ``labelled(text, label)``; ``label`` is 1 for good texts and 0 for bad ones.

    At most ``max_rows`` rows are used, those with the smallest hash of their text, and
    tasks turn them into inputs, so that no text reaches the driver. Rows without a 0/1
    label are left out; with no rows at all every text scores one half.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            inputs = text_inputs(batch.column("text"), _metadata(batch, metadata))
            yield pa.RecordBatch.from_arrays([
                batch.column("draw"), batch.column("label"),
                pa.ListArray.from_arrays(pa.array(inputs.first, pa.int32()), pa.array(inputs.index, pa.int32())),
                pa.ListArray.from_arrays(pa.array(inputs.first, pa.int32()), pa.array(inputs.values, pa.float32())),
            ], ["draw", "label", "index", "values"])

    rows = labelled.filter(F.col("label").isin(0, 1)).select(
        F.xxhash64(F.lit(seed), "text").alias("draw"), F.col("label").cast("int").alias("label"), "text",
        *[F.col(f"`{c}`").cast("double").alias(c) for c in metadata])
    # The cut is found on hashes alone, so texts beyond the sample are not moved.
    cut = rows.select("draw").orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    width = STATISTICS + len(metadata) + HASHED_WORDS
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(np.zeros(width, np.float32), rng.normal(0, 0.01, (width, FACTORS)).astype(np.float32))
    if cut is None:
        model.factors[:] = 0
        return model
    sample = (rows.filter(F.col("draw") <= cut)
              .mapInArrow(encode, "draw long, label int, index array<int>, values array<float>").toArrow()
              .sort_by([("draw", "ascending"), ("label", "ascending")]).slice(0, max_rows).combine_chunks())
    index, values = (sample[c].combine_chunks() for c in ("index", "values"))
    sizes = index.value_lengths().to_numpy()
    inputs = Inputs(index.flatten().to_numpy(), values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
    labels = sample["label"].to_numpy().astype(np.float32)
    del sample, index, values  # the driver keeps one copy of the inputs
    pa.default_memory_pool().release_unused()
    memory = np.zeros_like(model.weights), np.zeros_like(model.factors)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), BATCH_ROWS):
            batch = order[start:start + BATCH_ROWS]
            model.learn(_rows(inputs, batch), labels[batch], memory, 0.05)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = (),
                  name: str = "quality") -> DataFrame:
    """Add ``name``, the probability that a text is good; an older column of that name goes.

    Every row keeps its other columns, and null and empty texts are scored too.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = spare_name(docs, "text_to_score")
    names = docs.columns
    given = {f"{text}_{i}": F.col(f"`{c}`").cast("double") for i, c in enumerate(metadata)}

    extra = tuple(given)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            margins = shared.value.margins(text_inputs(batch.column(text), _metadata(batch, extra)))[0]
            chance = 1 / (1 + np.exp(-np.clip(margins.astype(np.float64), -30, 30)))
            own = [batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*own, pa.array(chance)], [*names, name])

    schema = docs.withColumn(name, F.lit(0.0)).schema
    return docs.withColumns({text: F.col("text"), **given}).mapInArrow(score, schema)


def labels_of(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS, seed: int = 7,
              metadata: tuple[str, ...] = ()) -> DataFrame:
    """Texts, metadata and labels of at most ``max_rows`` labelled documents, written once for fitting.

    Takes ``docs(doc_id, text)`` and ``labels(doc_id, quality)``. The sample, those with
    the smallest hash of their id, is drawn from ids alone, so no text is shuffled.
    """
    known = docs.select("doc_id").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    drawn = (known.filter(F.col("label").isin(0, 1)).distinct()
             .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(max_rows))
    return staged(docs.select("doc_id", "text", *metadata).join(F.broadcast(drawn), "doc_id"), "labelled_texts")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                        metadata: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with their own columns.

    Null and empty texts are scored like any other. Without labels every row scores one half.
    """
    model = fit_quality_model(labels_of(docs, labels, metadata=metadata), metadata)
    name = spare_name(docs, "quality")
    scored = score_quality(docs, model, metadata, name).filter(F.col(name) >= threshold)
    return scored.select(*[F.col(f"`{c}`") for c in docs.columns])
