"""Hashed features of texts, bounded labelled samples of them, and linear models on them.

A text's features are its lower-cased words, the beginnings of longer words,
runs of signs, and how large a share of its words are capitals, repeated or
followed by signs.  Each is present or not, so a text's length doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text
from tagpulse.llm.spark import map_batches

BITS = 18
PREFIXES = (5, 6, 7)
#: Labelled documents that a model is fitted on, at most by expectation.
FIT_DOCS = 6000
LEAST_Z = 4.0

_SIGN = ~text.LETTER & text.WORD & ~np.isin(np.arange(256), list(b"0123456789"))


def hashed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each feature present, in order."""
    n = len(bounds) - 1
    low = text.LOWER[data]
    starts, ends, rows = text.runs(text.LETTER[data], bounds)
    words = text.span_hashes(low, starts, ends)
    parts, of = [words], [rows]
    for size in PREFIXES:
        long = np.flatnonzero(ends - starts > size)
        parts.append(text.mix(text.span_hashes(low, starts[long], starts[long] + size) + np.uint64(size)))
        of.append(rows[long])
    begin, end, sign_rows = text.runs(_SIGN[data], bounds)
    parts.append(text.span_hashes(low, begin, end))
    of.append(sign_rows)
    count = np.maximum(np.bincount(rows, minlength=n), 1)
    capital = (data[starts] != low[starts]) & (data[ends - 1] != low[ends - 1]) & (ends - starts > 1) if len(starts) else rows[:0]
    salt = text.mix(np.arange(1, n + 1, dtype=np.uint64))
    for kind, amount in enumerate((
        np.bincount(rows, capital, n), np.bincount(rows, text.repeats(words ^ salt[rows])[0], n), np.bincount(sign_rows, end - begin > 1, n)
    )):
        share = np.minimum(8 * amount / count, 8).astype(np.uint64)
        parts.append(text.mix(share + np.uint64(1000 * (kind + 1))))
        of.append(np.arange(n))
    key = np.concatenate(of).astype(np.int64) << BITS | (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)
    key.sort()
    key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
    return key >> BITS, key & (1 << BITS) - 1


@dataclass
class Sample:
    """Features of labelled texts: ``rows`` and ``buckets`` as from ``hashed``, a label and a weight for each row."""

    rows: np.ndarray
    buckets: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def sample(docs: DataFrame, labels: DataFrame, label: Column, key_col: str = "doc_id", text_col: str = "text", fit_docs: int = FIT_DOCS) -> Sample:
    """About ``fit_docs`` labelled documents, as many of each label as there are, chosen by a hash of the key.

    Only labels are counted and chosen over the whole table; the chosen keys,
    few by that bound, are sent to the documents.  Weights restore the labels'
    true shares.
    """
    known = labels.select(F.col(key_col).alias("key"), label.cast("int").alias("label")).where("key is not null and label is not null")
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    each = fit_docs / max(len(counts), 1)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, min(1.0, each / n)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit("fit"), "key"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["key"])
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "key")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            rows, buckets = hashed(*text.texts(batch.column("text")))
            at = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            found = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(buckets, pa.int32()))
            yield pa.RecordBatch.from_pydict({"key": batch.column("key").cast(pa.string()), "label": batch.column("label"), "buckets": found})

    found = texts.select("key", "label", "text").transform(map_batches, run, "key string, label int, buckets array<int>").toArrow().sort_by("key")
    if not len(found):
        return Sample(*(np.zeros(0, np.int64),) * 4)
    lists = found.column("buckets").combine_chunks()
    value = found.column("label").to_numpy()
    weight = np.array([max(1.0, counts[v] / each) for v in value])
    size = np.diff(lists.offsets.to_numpy())
    return Sample(np.repeat(np.arange(len(found)), size), lists.flatten().to_numpy().astype(np.int64), value, weight / weight.mean())


def telling(data: Sample) -> np.ndarray:
    """Which buckets go with the label: correlated by at least LEAST_Z standard errors, in three documents or more.

    Without this choice a model learns its documents by heart from their rare words.
    """
    n, size = max(len(data.label), 1), 1 << BITS
    count = np.bincount(data.buckets, minlength=size)
    label = data.label - data.label.mean()
    spread = np.sqrt(np.maximum(count * (1 - count / n), 1e-9) * (label**2).mean())
    return (np.abs(np.bincount(data.buckets, label[data.rows], size)) >= LEAST_Z * spread) & (count >= 3)


def fit_weights(
    data: Sample,
    slope: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    extra: np.ndarray,
    rounds: int = 120,
    decay: float = 3e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a loss on each row's summed weights by Adam, over the telling features.

    ``slope`` gives the loss's derivative by row sum and by the ``extra`` parameters.
    """
    n, size = len(data.label), 1 << BITS
    used = telling(data)[data.buckets]
    rows, buckets = data.rows[used], data.buckets[used]
    w = np.concatenate((np.zeros(size), extra))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        by_row, by_extra = slope(np.bincount(rows, w[buckets], n), w[size:])
        g = np.concatenate((np.bincount(buckets, by_row[rows], size) / n + decay * w[:size], by_extra / n))
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-4)
    return w[:size], w[size:]


def sums(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """The summed weights of each text's features."""
    data, bounds = text.texts(column)
    rows, buckets = hashed(data, bounds)
    return np.bincount(rows, weights[buckets], len(bounds) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
