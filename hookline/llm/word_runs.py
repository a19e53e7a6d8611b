"""Finding runs of repeated words: stretches that repeat a shorter one at least twice.

A text is cut into blocks at dyadic scales: a block of ``b`` words looks for periods from ``2 * b``
to ``4 * b``. Every run with such a period has a whole block in it that occurs again one period
later. The number-theoretic transform convolves all blocks with the words after them and gives
the sum of squared differences at every distance, in integers. Where it is zero, the block occurs
again, and the distance is the seed of a run, which is then extended word by word.

The sums are taken modulo a prime. A true zero thus never gets lost, and a chance zero ends as
soon as the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hookline.llm.wordhash import text_slices

MIN_WORDS = 12
# A prime with roots of unity for transforms of up to 2^27 values, and one of its primitive roots.
PRIME = np.int64(15 * (1 << 27) + 1)
ROOT = 31
# Values in one transform of many blocks at once.
TRANSFORM_VALUES = 1 << 20


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row; rows have a power of two of values below ``PRIME``."""
    rows, size = values.shape
    prime, half = int(PRIME), size // 2
    root = pow(ROOT, (prime - 1) // size, prime)
    powers = np.ones(max(1, half), np.int64)
    step = pow(root, -1, prime) if inverse else root
    filled = 1
    while filled < half:
        powers[filled:2 * filled] = powers[:filled] * pow(step, filled, prime) % PRIME
        filled *= 2
    # Each pass halves the distance between partners and leaves the values in natural order.
    work, stride = values.reshape(rows, size, 1), 1
    while half:
        low, high = work[:, :half], work[:, half:]
        pair = np.empty((rows, half, 2, stride), np.int64)
        pair[:, :, 0] = (low + high) % PRIME
        pair[:, :, 1] = (low - high) % PRIME * powers[::stride][:half, None] % PRIME
        stride *= 2
        work, half = pair.reshape(rows, half, stride), half // 2
    out = work.reshape(rows, size)
    return out * pow(size, -1, prime) % PRIME if inverse else out


def repeats_of_blocks(words: np.ndarray, starts: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` words at ``starts`` occur again ``least`` to ``most - 1`` words later.

    Returns the starts and the distances of all such occurrences. ``words`` are numbers, and
    must go on for ``size + most`` words after the last start.
    """
    reach, distances = most - least + size - 1, most - least
    length = 1 << (reach - 1).bit_length()
    found = []
    for part in np.array_split(starts, max(1, len(starts) * length // TRANSFORM_VALUES)):
        block = words[part[:, None] + np.arange(size)]
        window = words[part[:, None] + np.arange(least, least + reach)]
        padded = np.zeros((2, len(part), length), np.int64)
        padded[0, :, :size], padded[1, :, :reach] = block[:, ::-1], window
        products = transform(transform(padded[0]) * transform(padded[1]) % PRIME, inverse=True)[:, size - 1:reach]
        squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        sums = (block * block % PRIME).sum(axis=1)[:, None] + squares[:, size:] - squares[:, :distances]
        row, distance = np.nonzero((sums - 2 * products) % PRIME == 0)
        found.append((part[row], distance + least))
    start, distance = (np.concatenate(c) for c in zip(*found))
    return start, distance


def _stretch(one: np.ndarray, two: np.ndarray) -> int:
    """How many words two sequences have in common at their beginning."""
    begin, step, limit = 0, 32, min(len(one), len(two))
    while begin < limit:
        end = min(limit, begin + step)
        other = np.flatnonzero(one[begin:end] != two[begin:end])
        if len(other):
            return begin + int(other[0])
        begin, step = end, 2 * step
    return limit


def word_runs(words: np.ndarray, begins: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """All runs of each text, as (start, length, smallest period), in order.

    ``words`` numbers the words of all texts in a row; text ``i`` has ``begins[i]`` to ``begins[i + 1]``.
    """
    count = len(words)
    owner_end = np.repeat(begins[1:], np.diff(begins))
    order = np.argsort(words, kind="stable")
    again = np.full(count, count << 1)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    again[np.arange(count) + np.minimum(again, count) >= owner_end] = count << 1
    longest = int(np.diff(begins).max(initial=0)) // 2
    runs: dict[tuple[int, int], int] = {}
    # The last run found over each word, to see at once that a seed belongs to it.
    run_end, run_period = np.zeros(count, np.int64), np.ones(count, np.int64)
    # Short runs have 12 words at least, so periods up to 3 can use blocks of 4 as well.
    scales = [(4, 1, 4), (2, 4, 8)]
    while scales[-1][2] <= longest:
        scales.append((scales[-1][2] // 2, scales[-1][2], 2 * scales[-1][2]))
    numbers = np.append(words + 1, np.zeros(3 * max(4, count), np.int64))
    for size, least, most in scales:
        starts = np.arange(0, max(0, count - size + 1), size)
        # In a run, every word of the block comes again within one period.
        far = np.cumsum(np.append(0, again >= most))
        starts = starts[far[starts + size] == far[starts]]
        # Deep inside a run with a shorter period, a block comes again only at multiples of that.
        starts = starts[(run_period[starts] > size) | (starts + size + most > run_end[starts])]
        if not len(starts):
            continue
        start, distance = repeats_of_blocks(numbers, starts, size, least, most)
        known = (start + distance + size <= run_end[start]) & (distance % run_period[start] == 0)
        inside = (start + distance + size <= owner_end[start]) & ~known
        start, distance = start[inside], distance[inside]
        order = np.lexsort((start, distance))
        last, reach = 0, -1
        for at, period in zip(start[order].tolist(), distance[order].tolist()):
            if period == last and at < reach or at + period + size <= run_end[at] and period % run_period[at] == 0:
                continue
            text = int(np.searchsorted(begins, at, "right")) - 1
            begin, end = int(begins[text]), int(begins[text + 1])
            after = _stretch(words[at:end - period], words[at + period:end])
            before = _stretch(words[begin:at][::-1], words[begin + period:at + period][::-1])
            last, reach = period, at + after
            length = before + after + period
            if after and length >= max(MIN_WORDS, 2 * period):
                span = (at - before, at + after + period)
                runs[span] = min(runs.get(span, period), period)
                run_end[slice(*span)], run_period[slice(*span)] = span[1], runs[span]
    found: list[list[tuple[int, int, int]]] = [[] for _ in begins[1:]]
    for (begin, end), period in sorted(runs.items(), key=lambda run: (run[0][0], run[1])):
        text = int(np.searchsorted(begins, begin, "right")) - 1
        found[text].append((begin - int(begins[text]), end - begin, period))
    return found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs in every text of ``docs(doc_id, text)`` and shorten each to its first period.

    A run is a stretch of words with a smallest period of ``q`` words. It has at least 12 words and two
    periods, and no neighbouring word continues it. Returns ``doc_id``, the ``runs`` by start
    and period, and ``collapsed``: all words that no run repeats, joined by single spaces. A null
    or empty text has no runs and stays empty; every row is handled on its own.
    """
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            parts = pc.ascii_split_whitespace(batch.column("text").fill_null("").cast(pa.string()))
            real = np.asarray(pc.not_equal(parts.flatten(), ""))
            begins = np.append(0, np.cumsum(real))[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
            words = parts.flatten().filter(pa.array(real))
            runs = word_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), begins)
            change = np.zeros(len(words) + 1, np.int64)
            for begin, found in zip(begins.tolist(), runs):
                for start, length, period in found:
                    change[begin + start + period] += 1
                    change[begin + start + length] -= 1
            keep = np.cumsum(change[:-1]) == 0
            ends = np.append(0, np.cumsum(keep))[begins]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(keep)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[dict(zip(kind.names, run)) for run in found] for found in runs], pa.list_(kind)),
                 pc.binary_join(kept, " ")], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                  "runs array<struct<start: long, length: long, period: long>>, collapsed string")
