"""Whitening of vectors by their leading principal components, for tables of any length.

Entries become whole numbers first, so sums are exact.  The model is fitted on
each distinct vector once.  Its centred rows are never collected: each pass sums
their Gram matrix in Spark, whose Cholesky factor R makes the rows more nearly
orthogonal in the next pass, by a triangular solve.  The first factor has a small
shift, which lets vectors that nearly depend on each other pass.  The product of
the factors has the singular values and directions of all rows, to double
precision, where the covariance matrix itself would have lost half of the digits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.spark import map_batches
from tagpulse.session import job_folder

#: Steps of one unit of an entry.
STEPS = 256
COMPONENTS = 4
#: A component of a smaller share of the first one's deviation is rounding and is left out.
LEAST_DEVIATION = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What :func:`whiten` needs, of a size that depends on the vectors' length only."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray  # a unit vector in each row
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def length(self) -> int:
        return len(self.sums)


def whole_entries(vector: str | Column) -> Column:
    """The vector in whole steps, rounded down; null if it is null or has a null or non-finite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from each distinct vector once.

    Vectors of another length than most have are left out, as are those that
    :func:`whole_entries` can't read.  Vectors that differ in fewer directions than
    ``components`` have only so many; a table of equal vectors or none has no component.
    """
    spark = vectors.sparkSession
    folder = f"{job_folder(spark, 'whitening')}/distinct"
    vectors.select(whole_entries(vectors[vector_col]).alias("x")).where("x is not null").distinct().write.parquet(folder)
    rows = spark.read.parquet(folder)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    rows = rows.where(F.size("x") == length)
    if not n or not length:
        return Whitening(0, (), *np.zeros((3, 0)), 0.0)
    sums = _sums(rows, length)

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        return _gram(rows, length, lambda x: _solve(centred(x, n, sums), factors))

    first = gram([])
    # The least shift that keeps the factor of a sum of n rounded products from failing.
    shift = 11 * (n * length + length * (length + 1)) * 2.0**-53
    factors = [_factor(first, shift)]
    factors.append(_factor(gram(factors), 0, shift))
    # What is left between the rows and orthogonal ones has an exact root, even where directions are missing.
    left, turned = np.linalg.eigh(gram(factors))
    whole = np.sqrt(left.clip(0))[:, None] * turned.T @ factors[1] @ factors[0]
    _, deviations, found = np.linalg.svd(whole)
    variances = deviations**2 / n
    kept = int((deviations[:components] > LEAST_DEVIATION * deviations[0]).sum()) if deviations[0] > 0 else 0
    found = found[:kept] * np.sign(found[np.arange(kept), np.abs(found[:kept]).argmax(1)])[:, None]
    model = Whitening(n, sums, found, variances[:kept], variances[:kept] / (variances.sum() or 1), 0.0)
    if not kept:
        return model
    # With a column of ones, the Gram matrix holds the means as well.
    seen = _gram(rows, kept + 1, lambda x: np.c_[_project(x, model), np.ones(len(x))]) / n
    error = np.abs(seen[:kept, :kept] - np.outer(seen[kept, :kept], seen[kept, :kept]) - np.eye(kept)).max()
    return Whitening(n, sums, found, model.variances, model.explained, float(error))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``component`` (from 1), ``whitened`` and ``deviation`` of each vector that the model can read.

    ``deviation`` is the exact sum of squares of n times the vector less the sum of
    all, over its entries; null if a long can't hold it.  Repeated rows give rows each.
    """
    chosen = vectors.select(vectors[id_col].alias("id"), whole_entries(vectors[vector_col]).alias("x"))
    kind = chosen.schema["id"].dataType.simpleString()
    kept = len(model.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), model.length)
            deviation, fits = _deviation(x, model)
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                "component": pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                "deviation": pa.array(np.repeat(deviation, kept), mask=np.repeat(~fits, kept)),
                "whitened": _project(x, model).ravel(),
            })

    schema = f"`{id_col}` {kind}, component int, deviation long, whitened double"
    return chosen.where(F.size("x") == (model.length or -2)).transform(map_batches, run, schema)


def centred(x: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """Each row less the mean; exact before the last division wherever 64 bits hold n times an entry."""
    if 2 * n * int(max(np.abs(x.astype(float)).max(initial=0), 1)) < 2**62:
        return (n * x - np.array(sums, np.int64)) / n
    return x - np.array([s / n for s in sums])


def _project(x: np.ndarray, model: Whitening) -> np.ndarray:
    return centred(x, model.n, model.sums) @ model.components.T / np.sqrt(model.variances)


def _deviation(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """The sum of squares modulo 2^64, and where that is the sum itself: it is below 2^63."""
    low = np.array([s % 2**64 for s in model.sums], np.uint64)
    apart = np.uint64(model.n) * x.view(np.uint64) - low
    exact = (apart * apart).sum(1, dtype=np.uint64).view(np.int64)
    about = ((model.n * x.astype(float) - np.array(model.sums, float)) ** 2).sum(1)
    return exact, (about < 2.0**63 * 1.5) & (exact >= 0)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def _sums(rows: DataFrame, length: int) -> tuple[int, ...]:
    """Exact sums by place, of the upper and the lower half of each entry apart."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((2, length), np.int64)
        for batch in batches:
            x = _matrix(batch.column("x"), length)
            high, low = high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(length), "high": high, "low": low})

    parts = rows.transform(map_batches, run, "at long, high long, low long")
    return tuple((high << 32) + low for _, high, low in parts.groupBy("at").agg(F.sum("high"), F.sum("low")).orderBy("at").collect())


def _gram(rows: DataFrame, width: int, values) -> np.ndarray:
    """The Gram matrix of ``values`` of all rows; each task sends one matrix, which Spark adds up cell by cell."""
    length = len(rows.first()["x"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            v = values(_matrix(batch.column("x"), length))
            total += v.T @ v
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "value": total.ravel()})

    cells = rows.transform(map_batches, run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([v for _, v in cells.orderBy("cell").collect()]).reshape(width, width)


def _solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def _factor(gram: np.ndarray, *shifts: float) -> np.ndarray:
    """The upper triangular factor of ``gram``, with the first of the shifts that makes it positive definite."""
    size = np.trace(gram) or 1.0
    for shift in shifts:
        try:
            return np.linalg.cholesky(gram + shift * size * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the vectors are too many or too large for double precision")
