"""Splitting and hashing the words of whole batches of texts with array operations.

Tasks that look at every word use these instead of Python loops. Texts arrive as
Arrow columns; their bytes are hashed in place, a part of a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Arrays of 8 bytes for each byte of text should fit the processor's cache.
SLICE_BYTES = 1 << 18
# Longer texts are hashed in pieces, which bounds the memory that one needs.
PIECE_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass(frozen=True)
class Words:
    """Hashes of all words of a batch; those of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, and at least one row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + size)) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def white_space(raw: np.ndarray) -> np.ndarray:
    return (raw == 32) | ((raw >= 9) & (raw <= 13))


def term_breaks(raw: np.ndarray) -> np.ndarray:
    """Every ASCII byte that is neither a letter nor a digit."""
    letter = raw | 32
    return (raw < 128) & ~((letter >= 97) & (letter <= 122)) & ~((raw >= 48) & (raw <= 57))


def _pieces(raw: np.ndarray, apart: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Cut bytes between words into pieces of about ``PIECE_BYTES``; a longer word stays whole."""
    begin, size = 0, len(raw)
    while begin < size:
        end, gap = begin + PIECE_BYTES, np.zeros(0, np.int64)
        while end < size and not len(gap):
            gap = np.flatnonzero(apart(raw[end:end + PIECE_BYTES]))
            end += int(gap[0]) if len(gap) else PIECE_BYTES
        yield begin, min(end, size)
        begin = end


def hash_words(column: pa.Array, lower: bool = True,
               apart: Callable[[np.ndarray], np.ndarray] = white_space) -> Words:
    """Hash the words between the bytes that ``apart`` marks; ``lower`` treats A-Z as a-z."""
    raw, offsets = text_bytes(column)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in _pieces(raw, apart):
        part = raw[begin:end]
        inside = ~apart(part)
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets[(offsets >= begin) & (offsets <= end)] - begin] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        real = inside[starts]
        starts, ends = starts[real], ends[real]
        if lower:
            part = part + ((part >= 65) & (part <= 90)).astype(np.uint8) * np.uint8(32)
        hashes.append(hash_spans(part, starts, ends))
        places.append(starts + begin)
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets))


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; equal bytes get equal hashes wherever they stand.

    A polynomial over all bytes is summed once. A span's hash is the difference of the
    sum at its ends, divided by the power at its start.
    """
    size = len(raw)
    powers, inverse = np.full(size + 1, _FACTOR, np.uint64), np.full(size + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def join_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width`` consecutive values, in order; the result is shorter by ``width - 1``."""
    count = max(0, len(hashes) - width + 1)
    joined = np.full(count, width, np.uint64)
    for k in range(width):
        joined = mix(joined * _FACTOR + hashes[k:k + count])
    return joined
