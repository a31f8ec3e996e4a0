"""Words, hashes and counts of a whole column of texts at once, in numpy.

The functions work on the UTF-8 bytes of an Arrow string column: ``data`` holds
the bytes of all texts, ``bounds`` where each text begins and ends.  Nulls are
empty texts.  Words are runs of bytes of a class, so they never reach from one
text into the next.  Memory is about 60 bytes per byte of text in work, which
``slices`` keeps to some megabytes or to one text, whichever is more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_ROWS = 4096

_BYTES = np.arange(256)
#: Everything but ASCII white space.
WORD = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: ASCII letters and all bytes of characters beyond ASCII.
LETTER = (_BYTES >= 0x80) | np.isin(_BYTES | 0x20, np.arange(ord("a"), ord("z") + 1))
NOT_NEWLINE = _BYTES != 0x0A
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most SLICE_ROWS rows and ``size`` bytes of ``column``, or one row."""
    for batch in batches:
        ends = texts(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, done + size, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def texts(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``data`` and ``bounds`` of a string column."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = array.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, values = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]] if values and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each longest run of bytes that are ``inside``."""
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base & (1 << 64) - 1, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever stands around it."""
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ngram_hashes(words: np.ndarray, rows: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length n: rolling hashes of n words, and which of them lie in one row."""
    lengths, h = set(lengths), words
    for n in range(1, max(lengths) + 1):
        if n > 1:
            h = h[:-1] * _STEP + words[n - 1 :] if len(h) else h
        if n in lengths:
            yield n, mix(h), rows[: len(h)] == rows[n - 1 :][: len(h)]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occurred earlier, and which occur more than once.

    Few do in most texts, so only those that share their leading bits with a
    repeated one are put in order.
    """
    later, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    known = np.zeros(1 << 16, bool)
    known[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(48)] = True
    at = np.flatnonzero(known[keys >> np.uint64(48)])
    at = at[np.argsort(keys[at], kind="stable")]
    same = keys[at[1:]] == keys[at[:-1]]
    later[at[1:]] = same
    more[at[1:]] = same
    more[at[:-1]] |= same
    return later, more


def row_sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of whole numbers by row; ``rows`` rises."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    at = np.searchsorted(rows, np.arange(n + 1))
    return sums[at[1:]] - sums[at[:-1]]
