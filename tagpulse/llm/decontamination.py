"""Benchmark decontamination: documents that hold a passage of a benchmark, word for word or nearly.

A passage is a window of a document, as long as the benchmark item, that shares
enough of its five-word shingles with the item, each counted as often as it
occurs; a document shorter than the item is one window.  An index lists the
items of every shingle.  Items that have enough shingles in common with a whole
document are compared with all of its windows at once: each occurrence of a
shingle counts for a range of window starts, and the sum of these ranges is what
every window has in common with the item.  So no passage is missed, and the
similarity is that of the best window.

The documents are never shuffled.  The benchmark goes to every task in parts of
a fixed size, one pass over the documents for each part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text
from tagpulse.llm.spark import map_batches

SHINGLE = 5
SIMILARITY = 0.8
#: Benchmark text in one pass; each task holds its index.
PASS_BYTES = 2_000_000


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Each pair of a document and a benchmark item of which it holds a passage of at least ``similarity``.

    Columns: ``id_col``, ``item_col``, ``similarity`` of the best window and
    ``first_word``, where it begins.  A-Z count as a-z; an item of fewer than
    five words is one shingle.  Null and empty items match nothing, null and
    empty documents hold nothing, and an empty benchmark gives no rows.  A
    repeated document gives its rows again; of items with equal text each is
    reported.
    """
    doc = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kinds = doc.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, similarity double, first_word long"
    found = [doc.transform(map_batches, _search(part, id_col, item_col, similarity), schema) for part in _parts(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns and all other rows stay."""
    for part in _parts(benchmark, options.get("item_col", "item_id"), options.get("item_text_col", "text")):
        docs = docs.transform(map_batches, _keep(part, text_col, options.get("similarity", SIMILARITY)), docs.schema)
    return docs


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[pa.Table]:
    """The benchmark in parts of at most PASS_BYTES, or one item."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    kept, size = [], 0
    arrow = items.schema
    for row in items.toLocalIterator():
        if kept and size + len(row.text.encode()) > PASS_BYTES:
            yield _table(kept, arrow)
            kept, size = [], 0
        kept.append(row)
        size += len(row.text.encode())
    if kept:
        yield _table(kept, arrow)


def _table(rows: list, schema) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema

    return pa.Table.from_pylist([r.asDict() for r in rows], to_arrow_schema(schema))


class _Index:
    """A part of the benchmark, ready to search."""

    def __init__(self, items: pa.Table):
        data, bounds = text.texts(items.column("text"))
        h, rows, _ = shingles(data, bounds)
        self.items = items.column("item").combine_chunks()
        self.sizes = np.bincount(rows, minlength=len(items))
        # Each shingle of each item once, by shingle: the item, and how often it has it.
        order = np.lexsort((rows, h))
        h, rows = h[order], rows[order]
        new = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (rows[1:] != rows[:-1])))
        self.item, self.times = rows[new], np.diff(np.append(new, len(h)))
        self.known, self.begin = np.unique(h[new], return_index=True)
        self.begin = np.append(self.begin, len(new))
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.known >> np.uint64(44)] = True

    def matches(self, data: np.ndarray, bounds: np.ndarray, similarity: float) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, similarity, first word) of each row's best window for each item."""
        h, rows, first = shingles(data, bounds)
        at = np.flatnonzero(self.leading[h >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.known, h[at]), len(self.known) - 1)
        hit = self.known[place] == h[at]
        at, place = at[hit], place[hit]
        for row in np.unique(rows[at]):
            a, b = np.searchsorted(rows, [row, row + 1])
            c, d = np.searchsorted(at, [a, b])
            for item, share, start in self._passages(at[c:d] - a, place[c:d], int(b - a), similarity):
                yield int(row), item, share, int(first[a + start])

    def _passages(self, at: np.ndarray, place: np.ndarray, size: int, similarity: float) -> Iterator[tuple[int, float, int]]:
        """(item, similarity, start) of the best windows of a document of ``size`` shingles, which has known ones ``at`` these places."""
        order = np.argsort(place, kind="stable")
        at = at[order]
        found, begin, count = np.unique(place[order], return_index=True, return_counts=True)
        each = self.begin[found + 1] - self.begin[found]
        of = np.repeat(np.arange(len(found)), each)
        entry = _ranges(self.begin[found], each)
        item, times = self.item[entry], self.times[entry]
        length = np.minimum(self.sizes, size)
        # of sets of n and k, m in common are a share of m / (n + k - m)
        least = (length + self.sizes) * similarity / (1 + similarity) - 1e-9
        common = np.bincount(item, np.minimum(count[of], times), len(self.sizes))
        order = np.argsort(item, kind="stable")
        wanted = np.flatnonzero((common > 0) & (common >= least))
        for k, x, y in zip(wanted.tolist(), *np.searchsorted(item[order], [wanted, wanted + 1])):
            own, most = of[order[x:y]], times[order[x:y]]
            n = int(length[k])
            both = _in_common(at[_ranges(begin[own], count[own])], count[own], most, n, size - n + 1)
            start = int(both.argmax())
            share = float(both[start] / (n + self.sizes[k] - both[start]))
            if share >= similarity:
                yield k, share, start


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``count`` of them, one range after the other."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _in_common(at: np.ndarray, count: np.ndarray, most: np.ndarray, length: int, starts: int) -> np.ndarray:
    """For each window start, how many of the occurrences ``at`` lie in the window, at most ``most`` of each shingle.

    The places of a shingle follow each other in order, ``count`` of them.  An
    occurrence counts where the one ``most`` before it lies before the window.
    """
    number = _ranges(np.zeros(len(count), np.int64), count)
    most = np.repeat(most, count)
    before = np.where(number >= most, at[np.maximum(np.arange(len(at)) - most, 0)], -1)
    low = np.maximum(before, at - length) + 1
    high = np.minimum(at, starts - 1) + 1
    used = low < high
    change = np.bincount(np.maximum(low[used], 0), minlength=starts + 1) - np.bincount(high[used], minlength=starts + 1)
    return np.cumsum(change)[:starts]


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of each five-word shingle; a text of fewer words is one shingle."""
    starts, ends, rows = text.runs(text.WORD[data], bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), rows, rows
    words = text.span_hashes(text.LOWER[data], starts, ends)
    count = np.bincount(rows, minlength=len(bounds) - 1)
    order = np.arange(len(rows)) - (np.cumsum(count) - count)[rows]
    _, h, whole = next(text.ngram_hashes(words, rows, [SHINGLE])) if len(words) >= SHINGLE else (0, words[:0], np.zeros(0, bool))
    out, used = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    out[: len(h)][whole], used[: len(h)] = h[whole], whole
    for at in np.flatnonzero((order == 0) & (count[rows] < SHINGLE)):
        few = words[at : at + count[rows[at]]]
        out[at], used[at] = text.mix(np.cumprod(few | np.uint64(1), dtype=np.uint64)[-1:] ^ np.uint64(len(few)))[0], True
    return out[used], rows[used], order[used]


def _search(part: pa.Table, id_col: str, item_col: str, similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(part)
        for batch in text.slices(batches, "text"):
            found = list(index.matches(*text.texts(batch.column("text")), similarity))
            if found:
                row, item, share, word = map(list, zip(*found))
                yield pa.RecordBatch.from_pydict(
                    {id_col: batch.column("id").take(pa.array(row)), item_col: index.items.take(pa.array(item)), "similarity": share, "first_word": word}
                )

    return run


def _keep(part: pa.Table, text_col: str, similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(part)
        for batch in text.slices(batches, text_col):
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, *_ in index.matches(*text.texts(batch.column(text_col)), similarity)]] = False
            yield batch.filter(pa.array(clean))

    return run
