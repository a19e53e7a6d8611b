"""Web archives written and read as a table of record chunks.

A payload of any size travels as rows of a record identifier, a chunk number and a
piece of the payload. Writers compress the pieces as they come, and readers take them
from the archive one by one, each with the digest of the payload so far. The last chunk of a
record therefore carries its whole digest, and no task ever holds a whole record.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.columns import small_side
from hookline.llm.files import new_file, open_file
from hookline.session import fresh_dir, staged

CHUNK_BYTES = 64 << 10
# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
CHUNKS = ("page_id {kind}, record_type string, refers_to {kind}, chunk int, is_last boolean, "
          "payload_bytes long, digest string, data binary")


def _stored_once(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its size and digest, and the page that a repeated payload refers to."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)}))
    repeated = staged(rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated_payloads")
    refers = F.when((F.col("size") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(small_side(repeated), "digest", "left").withColumn("refers_to", refers).drop("first")


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut the payloads to write into chunks; a revisit and an empty payload have one empty chunk."""
    rows = _stored_once(pages)
    stored = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    count = F.greatest(F.lit(1), F.ceil(stored / chunk_bytes)).cast("int")
    return (rows.withColumns({"chunks": count, "stored": stored})
            .select("page_id", "url", "size", "digest", "refers_to", "chunks", "stored", "payload",
                    F.explode(F.sequence(F.lit(0), count - 1)).alias("chunk"))
            .withColumn("data", F.when(F.col("stored") > 0, F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
                        .otherwise(F.lit(b"")))
            .select("page_id", "url", "size", "digest", "refers_to", "stored", "chunk",
                    (F.col("chunk") == F.col("chunks") - 1).alias("is_last"), "data"))


def _header(page: object, url: str | None, size: int, digest: str, refers_to: object, stored: int) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{RECORD_ID}{'' if page is None else page}>", "WARC-Date: 2000-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + stored}"]
    if url:
        fields.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[str, DataFrame]:
    """Write a record for each row of ``pages(page_id, url, html)``; returns the folder and its file names.

    A null payload is empty. Of equal payloads of at least 100 bytes, the record of the smallest
    page is the response and the others revisit it; rows that repeat that page are responses too.
    """
    folder = fresh_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
        with new_file(folder, name) as out:
            while first is not None:
                for page, url, size, digest, refers, stored, chunk, last, data in zip(*(c.to_pylist() for c in first.columns)):
                    if chunk == 0:  # each record is a compressed member of its own
                        member = zlib.compressobj(wbits=31)
                        out.write(member.compress(_header(page, url, size, digest, refers, stored)))
                    out.write(member.compress(data))
                    if last:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                first = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    return folder, staged(payload_chunks(pages, chunk_bytes).mapInArrow(write, "file string"), "archive_files")


class _Stream:
    """Reads members of a compressed file one after the other, a bounded piece at a time."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.member, self.ready = file, zlib.decompressobj(wbits=31), b""

    def _more(self) -> bool:
        while True:
            source = self.member.unconsumed_tail or self.member.unused_data or self.file.read(CHUNK_BYTES)
            if not source:
                return False
            if self.member.eof:
                self.member = zlib.decompressobj(wbits=31)
            piece = self.member.decompress(source, CHUNK_BYTES)
            if piece:
                self.ready += piece
                return True

    def fields(self) -> dict[str, str] | None:
        """The next block of header lines, by lower-case name; None at the end of the file."""
        while b"\r\n\r\n" not in self.ready:
            if not self._more():
                return None
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        lines = head.decode().strip().split("\r\n")[1:]
        self.head_bytes = len(head) + 4
        return {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self._more():
            pass
        piece, self.ready = self.ready[:size], self.ready[size:]
        return piece


def read_archives(spark: SparkSession, folder: str, files: DataFrame, page_type: str = "bigint",
                  with_data: bool = True) -> DataFrame:
    """Read archives back as chunk rows; ``payload_bytes`` and ``digest`` cover the payload up to each chunk.

    A revisit has one chunk without data, with the size and digest that its headers
    give for the full payload. Archives are read in parallel, one task for some of the files.
    """
    names = ["page_id", "record_type", "refers_to", "chunk", "is_last", "payload_bytes", "digest", "data"]
    whole = page_type in ("bigint", "int")
    kinds = [pa.int64() if whole else pa.string(), pa.string(), pa.int64() if whole else pa.string(), pa.int32(),
             pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def page(value: str | None) -> object:
        value = (value or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
        return (int(value) if whole else value) if value else None

    def records(name: str) -> Iterator[tuple]:
        with open_file(folder, name) as file:
            stream = _Stream(file)
            while (head := stream.fields()) is not None:
                http = stream.fields()
                left = int(head["content-length"]) - stream.head_bytes
                own, kind, refers = page(head["warc-record-id"]), head["warc-type"], page(head.get("warc-refers-to"))
                if kind == "revisit":
                    yield (own, kind, refers, 0, True, int(http["content-length"]),
                           head["warc-payload-digest"].removeprefix("sha256:"), None)
                    stream.take(4)
                    continue
                digest, done, number = hashlib.sha256(), 0, 0
                while number == 0 or left:
                    data = stream.take(min(left, CHUNK_BYTES))
                    if left and not data:
                        raise ValueError(f"{name} ends inside a record")
                    digest.update(data)
                    done, left = done + len(data), left - len(data)
                    yield own, kind, refers, number, not left, done, digest.hexdigest(), data if with_data else None
                    number += 1
                stream.take(4)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for files_here in batches:
            for name in files_here.column(0).to_pylist():
                rows = []
                for row in records(name):
                    rows.append(row)
                    if len(rows) == 256:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, CHUNKS.format(kind="bigint" if whole else "string"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read them back, and describe each record by its last chunk."""
    folder, files = write_archives(pages)
    kind = pages.schema["page_id"].dataType.simpleString()
    return (read_archives(pages.sparkSession, folder, files, kind, with_data=False).filter("is_last")
            .select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"))
