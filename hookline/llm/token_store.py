"""Token ids as raw binary shards, with a minimal perfect hash index for keyed access.

Layout of a store folder: ``shard-N.ids`` holds the ids of its documents back to back,
in ascending key order over all shards or in the order of the rows, and nothing else. ``index-N.npz`` covers
the keys whose hash falls into segment N: a minimal perfect hash gives each key its own slot
out of as many slots as keys, and the slot holds a fingerprint of the key, the shard, the
offset and the number of ids. A lookup thus reads one slot and one range of one shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.llm.files import new_file, open_file
from hookline.llm.tokens import TextEncoder
from hookline.llm.wordhash import mix, text_slices
from hookline.session import fresh_dir, staged

SEGMENT_KEYS = 50_000
LEVELS = 40
_ENCODERS: dict[str, TextEncoder] = {}


def shared_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, so that later tasks find it warm."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash in levels: each level keeps the keys that hash to a bit of their own.

    A key's slot is the number of bits set before its own, over all levels.
    """

    bits: np.ndarray
    starts: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """For distinct 64-bit ``keys``."""
        levels, starts = [], [0]
        for level in range(LEVELS):
            if not len(keys):
                break
            size = 2 * len(keys)
            place = PerfectHash._place(keys, level, size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            starts.append(starts[-1] + size)
            keys = keys[~alone[place]]
        if len(keys):
            raise ValueError("keys are not distinct")
        return PerfectHash(np.concatenate(levels) if levels else np.zeros(0, bool), np.array(starts))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets any slot, or -1."""
        found = np.full(len(keys), -1)
        ranks = np.cumsum(self.bits) - 1
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            open_keys = np.flatnonzero(found < 0)
            place = start + self._place(keys[open_keys], level, int(end - start))
            hit = self.bits[place]
            found[open_keys[hit]] = ranks[place[hit]]
        return found


@dataclass(frozen=True)
class TokenStore:
    """Where a store lies, how wide its ids are, and into how many segments its index is cut."""

    folder: str
    id_bytes: int
    segments: int
    shards: DataFrame


def _hashed_key(key: str, copy: str | None) -> F.Column:
    """A 64-bit hash of a key; rows that repeat a key are told apart by their number."""
    return F.xxhash64(F.lit("key"), key, F.col(copy) if copy else F.lit(0))


def write_token_store(docs: DataFrame, tokenizer: str, key: str = "doc_id", end_id: int = 0,
                      by_key: bool = True) -> TokenStore:
    """Encode every text of ``docs(key, text)`` and write its ids, each text followed by ``end_id``.

    ``tokenizer`` is the path of a tokenizers file that all executors can read. A null
    text counts as empty. A null key sorts first. Rows that repeat a key are all
    written, next to each other. An empty table gives a store without shards.

    Without ``by_key``, each partition of ``docs`` becomes a shard and its rows keep their
    order, so a shuffled mixture stays shuffled; repeated keys then lie where their rows do.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "token_store")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.kind).tobytes()
        first = next(batches, None)
        if first is None:
            return
        at, last, copy = 0, object(), 0
        with new_file(folder, f"shard-{shard}.ids") as out:
            for batch in text_slices(_chain(first, batches)):
                keys, rows = batch.column("key").to_pylist(), []
                for name, ids in zip(keys, encoder.encode(batch.column("text").to_pylist())):
                    copy = copy + 1 if name == last else 0
                    last = name
                    out.write(ids + end)
                    count = len(ids) // encoder.kind.itemsize + 1
                    rows.append((shard, copy, at, count))
                    at += count
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), columns[0].cast(pa.int32()), columns[1].cast(pa.int32()), *columns[2:]],
                    ["key", "shard", "copy", "at", "n_tokens"]).append_column(
                        "id_bytes", pa.array([encoder.kind.itemsize] * len(rows), pa.int32()))

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    if by_key:
        rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    entries = staged(rows.mapInArrow(
        write, f"key {kind}, shard int, copy int, at long, n_tokens long, id_bytes int"), "token_entries")
    if not by_key:
        copy = F.row_number().over(Window.partitionBy("key").orderBy("shard", "at")) - 1
        entries = entries.withColumn("copy", copy)
    # One row for each shard: where its first id stands in the whole sequence.
    sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    shards = staged(sizes.select("shard", before.alias("first")), "token_shards")
    count, width = entries.agg(F.count("*"), F.coalesce(F.max("id_bytes"), F.lit(4))).first()
    segments = max(1, -(-count // SEGMENT_KEYS))
    _write_index(entries, folder, segments)
    return TokenStore(folder, width, segments, shards)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _write_index(entries: DataFrame, folder: str, segments: int) -> None:
    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["hash"].to_numpy().astype(np.uint64)
        index = PerfectHash.build(keys)
        order = np.argsort(index.slots(keys))
        name = f"index-{part['segment'].iloc[0]}.npz"
        with new_file(folder, name) as out:
            np.savez(out, bits=np.packbits(index.bits), starts=index.starts,
                     fingerprint=mix(keys[order]).astype(np.uint32),
                     **{c: part[c].to_numpy()[order] for c in ("shard", "at", "n_tokens")})
        return pd.DataFrame({"keys": [len(keys)]})

    hashed = entries.withColumn("hash", _hashed_key("key", "copy"))
    built = (hashed.select("hash", F.pmod("hash", F.lit(segments)).alias("segment"), "shard", "at", "n_tokens")
             .groupBy("segment").applyInPandas(build, "keys long"))
    built.agg(F.sum("keys")).collect()


def locate_documents(keys: DataFrame, store: TokenStore, key: str = "doc_id", copy: str | None = None) -> DataFrame:
    """Look keys up in the index: adds ``shard``, ``at`` and ``n_tokens``; unknown keys are left out.

    ``copy`` names a column that numbers repeated keys from 0; without it, the first is found.
    """
    folder = store.folder
    hashed = keys.withColumn("_hash", _hashed_key(key, copy)).withColumn("_segment", F.pmod("_hash", F.lit(store.segments)))
    schema = keys.withColumns({"shard": F.lit(0), "at": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long")}).schema

    def find(part: pa.Table) -> pa.Table:
        hashes = part["_hash"].to_numpy().astype(np.uint64)
        with open_file(folder, f"index-{part['_segment'][0].as_py()}.npz") as file:
            data = dict(np.load(file))
        starts = data["starts"]
        index = PerfectHash(np.unpackbits(data["bits"], count=int(starts[-1])).astype(bool), starts)
        slots = index.slots(hashes)
        known = (slots >= 0) & (data["fingerprint"][slots] == mix(hashes).astype(np.uint32))
        found = part.drop_columns(["_hash", "_segment"]).filter(pa.array(known))
        for name, kind in (("shard", pa.int32()), ("at", pa.int64()), ("n_tokens", pa.int64())):
            found = found.append_column(name, pa.array(data[name][slots[known]], kind))
        return found

    return hashed.groupBy("_segment").applyInArrow(find, schema)


def read_documents(keys: DataFrame, store: TokenStore, key: str = "doc_id", copy: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Read documents back by key: ``start`` (ids before it in the store), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers. Without
    ``with_ids``, the ids are checked but not returned.
    """
    folder, kind = store.folder, np.dtype(f"<u{store.id_bytes}")
    found = locate_documents(keys, store, key, copy)
    names = found.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, file = None, None
        for batch in batches:
            sums, ids = [], []
            for n, at, count in zip(*(batch.column(c).to_pylist() for c in ("shard", "at", "n_tokens"))):
                if n != shard:
                    shard, file = n, open_file(folder, f"shard-{n}.ids")
                file.seek(at * kind.itemsize)
                values = np.frombuffer(file.read(count * kind.itemsize), kind).astype("<u4")
                sums.append(zlib.crc32(values))
                ids.append(values if with_ids else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums, pa.int64()), pa.array(ids, pa.list_(pa.int64()))], [*names, "ids_crc32", "ids"])

    schema = found.withColumns({"ids_crc32": F.lit(0).cast("long"), "ids": F.lit(None).cast("array<bigint>")}).schema
    # Ranges of a shard are read in order; large shards are shared between tasks.
    ordered = found.repartitionByRange("shard", "at").sortWithinPartitions("shard", "at")
    rows = ordered.mapInArrow(read, schema).join(F.broadcast(store.shards), "shard")
    columns = [F.col(f"`{c}`") for c in keys.columns]
    return rows.select(*columns, (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
                       *(["ids"] if with_ids else []))


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", by_key: bool = True) -> DataFrame:
    """Write a store of all ``docs`` and read every document back from it, without its ids."""
    store = write_token_store(docs, tokenizer, key, by_key=by_key)
    copies = docs.groupBy(key).agg(F.count("*").cast("int").alias("n")).select(
        key, F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy_number"))
    return read_documents(copies, store, key, "copy_number", with_ids=False).drop("copy_number")


def open_store(spark: SparkSession, folder: str, id_bytes: int, segments: int, shards: str) -> TokenStore:
    """A store written earlier, from its folder and the path of its table of shards."""
    return TokenStore(folder, id_bytes, segments, spark.read.parquet(shards))
