"""Character classes and whitespace handling as JVM regular expressions.

Spark's regex engine knows Unicode categories, but "is a digit" in the
feature definitions means Unicode numeric type Decimal *or* Digit (so
superscript two counts) and "whitespace" means every character Python's
``str.strip`` removes.  Both classes are built here from a rule over all
code points and emitted as explicit ranges, so Spark and DuckDB match the
same characters whatever Unicode version their engines ship.
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranges(pred) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if pred(chr(cp)):
            if start is None:
                start = cp
            elif cp != prev + 1:
                out.append((start, prev))
                start = cp
            prev = cp
    if start is not None:
        out.append((start, prev))
    return out


def _char_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


@functools.lru_cache(maxsize=None)
def digit_class() -> str:
    """Regex class of characters whose numeric type is Decimal or Digit."""
    return _char_class(_ranges(str.isdigit))


def digit_pattern() -> str:
    """A regex for the same characters that settles ASCII ones without going through all ranges."""
    return f"[0-9]|(?![\\x00-\\x7f]){digit_class()}"


@functools.lru_cache(maxsize=None)
def decimal_class() -> str:
    """Regex class of Unicode decimal digits (what ``\\d`` means in Python)."""
    return _char_class(_ranges(str.isdecimal))


@functools.lru_cache(maxsize=None)
def space_class() -> str:
    """Regex class of the characters ``str.strip()`` removes."""
    return _char_class(_ranges(str.isspace))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, CR, LF included)."""
    cls = space_class()
    return F.regexp_replace(col, F.lit(f"\\A{cls}+|{cls}+\\z"), F.lit(""))


def count_matches(col: Column, pattern: str) -> Column:
    return F.regexp_count(col, F.lit(pattern))


def code_points(col: Column) -> Column:
    """The string as an array of code points (surrogate pairs kept whole)."""
    return F.split(col, "")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as browsers count it."""
    return F.length(col) + F.regexp_count(col, F.lit("[\\x{10000}-\\x{10ffff}]"))


def shannon_entropy(col: Column) -> Column:
    """Base-2 Shannon entropy of a string's code points, case-sensitive.

    Uses H = log2(n) - sum(r * log2(r)) / n over the run lengths r of the
    sorted characters: O(n log n) per string and no row explosion. Single
    characters add nothing, so only the few longer runs are folded.
    """
    ordered = F.array_join(F.sort_array(code_points(col)), "")
    repeated = F.regexp_extract_all(ordered, F.lit(r"(?s)(.)\1+"), 0)
    n = F.length(col).cast("double")

    def add(total, run):
        r = F.length(run).cast("double")
        return total + r * F.log2(r)

    h = F.log2(n) - F.aggregate(repeated, F.lit(0.0), add) / n
    return F.when(col.isNull(), None).when(n == 0, F.lit(0.0)).otherwise(F.greatest(h, F.lit(0.0)))
