"""Formatting conversations from trees of replies.

Every message names the one that it answers, so a thread is a tree and each path from its root to
a leaf is one way the conversation went. Self-joins follow the replies upwards in doubling
steps: after ``k`` joins every message knows what lies ``2 ** k`` steps above it and the scores in
between. The best-scored branches of each tree are then walked down the same steps to list their
messages, and each is written as one conversation with marked turns.

Texts are written in parts of bounded size, so a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.session import fresh_dir, staged

START, HEADER_END, END = "<|im_start|>", "\n", "<|im_end|>"
LEARNED_ROLE = "assistant"
PART_CHARS = 1 << 20
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
_LINE_BREAK = "<|line|>"


def escape(text: Column) -> Column:
    """Put a backslash into everything that could read as a control string: ``<|`` becomes ``<\\|``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _climb(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """For each message, what lies 1, 2, 4, ... steps above it, and each one's depth and summed score.

    Messages that have reached their root drop out of the joins, so a long thread costs no others.
    """
    links = messages.select("tree", "message", "parent", "score")
    parents = links.select(F.col("tree").alias("t"), F.col("message").alias("m"))
    # An answer to a message that is not there begins a tree of its own.
    known = links.join(parents, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("m")), "left")
    step = staged(known.select("tree", "message", F.col("m").alias("above"), F.lit(1).cast("long").alias("steps"),
                               F.col("score").alias("total")), "chat_steps")
    steps, size = [step.filter("above is not null")], step.count()
    while 1 << len(steps) <= 2 * size and not steps[-1].isEmpty():
        upper = step.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("above").alias("next"),
                            F.col("steps").alias("more"), F.col("total").alias("extra"))
        moved = steps[-1].join(upper, F.col("tree").eqNullSafe(F.col("t")) & (F.col("above") == F.col("m"))).select(
            "tree", "message", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("total") + F.col("extra")).alias("total"))
        step = staged(step.filter("above is null").unionByName(moved), "chat_steps")
        steps.append(step.filter("above is not null"))
    return steps, step.filter("above is null")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree.

    ``messages(tree, message, parent, score)`` must have each message once. A branch counts the mean score
    of its messages; ties go to the smaller leaf. Returns ``tree``, ``leaf``, ``position`` (from 0 at
    the root) and ``message``. Messages that answer each other in a circle have no root and no path.
    """
    steps, arrived = _climb(messages)
    answered = steps[0].select(F.col("tree").alias("t"), F.col("above").alias("m")).distinct()
    leaves = arrived.join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")), "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "message")
    best = leaves.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= branches)
    path = staged(best.select("tree", F.col("message").alias("leaf"), (F.col("steps") - 1).alias("position"), "message"), "chat_paths")
    for level in reversed(range(len(steps))):
        up = steps[level].select(F.col("tree").alias("t"), F.col("message").alias("m"), "above")
        higher = path.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m"))).select(
            "tree", "leaf", (F.col("position") - (1 << level)).alias("position"), F.col("above").alias("message"))
        path = staged(path.unionByName(higher), "chat_paths")
    return path


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted turns to conversations, and cut those that are very long between turns."""
    names = ["tree", "leaf", "part", "whole", "text", "learned"]
    kinds: list[pa.DataType] = []
    current, part, turns, learned, size = None, 0, [], [], 0

    def write(whole: bool) -> pa.RecordBatch:
        columns = [[current[0]], [current[1]], [part], [whole and part == 0], ["".join(turns)], [learned]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        if not kinds:
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kinds = [batch.schema.field("tree").type, batch.schema.field("leaf").type, pa.int32(), pa.bool_(), pa.string(), span]
        for tree, leaf, turn, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if current is not None and current != (tree, leaf):
                yield write(True)
                part, turns, learned, size = 0, [], [], 0
            elif size >= PART_CHARS:
                yield write(False)
                part, turns, learned, size = part + 1, [], [], 0
            current = (tree, leaf)
            if start is not None:
                learned.append({"start": size + start, "end": size + end})
            turns.append(turn)
            size += len(turn)
    if current is not None:
        yield write(True)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best branches of each tree of replies as training conversations.

    ``messages`` has ``tree``, ``message``, ``parent`` (null at a root), ``score``, ``role`` and ``text``; a null
    score counts 0, a null role or text is empty. Of rows that repeat a message, the smallest counts.
    Returns the written table: ``tree``, ``leaf``, ``part``, ``whole`` (the only part), ``text`` and
    ``learned``, the spans of the assistant's texts as code points of the part. An empty table gives an empty one.
    """
    spark = messages.sparkSession
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    single = messages.withColumn("score", score).groupBy("tree", "message").agg(
        F.min(F.struct("parent", "score", "role", "text")).alias("row")).select("tree", "message", "row.*")
    single = staged(single, "chat_messages")
    paths = best_paths(single, branches)
    texts = single.select(F.col("tree").alias("t"), F.col("message").alias("m"), "role", "text")
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_LINE_BREAK))
    header, body = F.concat(F.lit(START), role, F.lit(HEADER_END)), escape(F.col("text"))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.length(header))
    turns = paths.join(texts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m"))).select(
        "tree", "leaf", "position", F.concat(header, body, F.lit(END)).alias("turn"), learned.alias("start"),
        (learned + F.length(body)).alias("end"))
    sorted_turns = turns.repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", "position").drop("position")
    kinds = ", ".join(f"{c} {paths.schema[c].dataType.simpleString()}" for c in ("tree", "leaf"))
    written = sorted_turns.mapInArrow(_assemble, f"{kinds}, part int, whole boolean, text string, "
                                                 "learned array<struct<start: long, end: long>>")
    path = fresh_dir(spark, "conversations")
    written.write.parquet(path)
    return spark.read.schema(written.schema).parquet(path)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse sorted parts of conversations and digest their turns and what is learned from them."""
    names = ["tree", "leaf", "n_turns", "turns_sha256", "learned_chars", "learned_sha256", "formatted_chars"]
    rows, current, kinds = [], None, None
    for batch in batches:
        kinds = kinds or [batch.schema.field(c).type for c in ("tree", "leaf")]
        for tree, leaf, text, learned in zip(*(batch.column(c).to_pylist() for c in ("tree", "leaf", "text", "learned"))):
            if current is None or current[:2] != [tree, leaf]:
                current = [tree, leaf, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                rows.append(current)
            for turn in _TURN.finditer(text):
                role, body = (unescape(group) for group in (turn[1].replace(_LINE_BREAK, "\n"), turn[2]))
                current[2] += 1
                current[3].update(f"{role}\n{body}\n".encode())
            for span in learned:
                part = unescape(text[span["start"]:span["end"]])
                current[4] += len(part)
                current[5].update(part.encode())
            current[6] += len(text)
        # A conversation may go on in the next batch, so the last one waits.
        if len(rows) > 1:
            yield _digests(rows[:-1], kinds, names)
            rows = rows[-1:]
    if rows:
        yield _digests(rows, kinds, names)


def _digests(rows: list[list], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*([r[0], r[1], r[2], r[3].hexdigest(), r[4], r[5].hexdigest(), r[6]] for r in rows)))
    types = [*kinds, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def check_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations again and return each one's number of turns, lengths and digests.

    The digests cover the turns' roles and texts, and the texts to learn, as they were before formatting.
    """
    kinds = ", ".join(f"{c} {conversations.schema[c].dataType.simpleString()}" for c in ("tree", "leaf"))
    schema = (f"{kinds}, n_turns long, turns_sha256 string, learned_chars long, learned_sha256 string, formatted_chars long")
    short = conversations.filter("whole").select("tree", "leaf", "text", "learned")
    long = (conversations.filter("not whole").repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", "part")
            .select("tree", "leaf", "text", "learned"))
    return short.mapInArrow(_read_back, schema).unionByName(long.mapInArrow(_read_back, schema))
