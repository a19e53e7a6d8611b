"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in rows, that a join sends to every executor (some 100 MB of short rows).
BROADCAST_ROWS = 1_000_000


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str, separators: str) -> Column:
    """Words of a text between runs of ``separators`` (a character class without brackets).

    Leading and trailing separators give no empty words; a null text has no words.
    """
    parts = F.split(F.coalesce(text, F.lit("")), f"[{separators}]+", -1)
    lead = (F.get(parts, F.lit(0)) == "").cast("int")
    trail = (F.element_at(parts, -1) == "").cast("int")
    return F.slice(parts, lead + 1, F.greatest(F.lit(0), F.size(parts) - lead - trail))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a join side for broadcast if a count shows at most ``rows`` rows.

    A larger side is returned as it is, and Spark joins it by shuffling both sides.
    Count only tables that are cheap to read, such as staged ones.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
