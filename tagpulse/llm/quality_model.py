"""Quality classifier: ordinal regression on graded ratings.

One set of hashed-text weights gives each document a position on a line, and
ordered thresholds cut the line into grades: the chance of at least grade k is
the logistic function of the position less threshold k.  That yields an expected
grade, to rank by, and a tail probability, to select by.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tagpulse.llm import features, text
from tagpulse.llm.spark import map_batches


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one for each grade above the lowest


def fit(docs: DataFrame, ratings: DataFrame, grade: Column, key_col: str = "doc_id", text_col: str = "text", fit_docs: int = features.FIT_DOCS) -> Model:
    """Fit on about ``fit_docs`` documents with a ``grade`` (whole, from 0) in ``ratings``.

    Ratings without a document, and null grades, are left out.  With fewer than
    two grades there is nothing to tell apart, and every document gets the best.
    """
    data = features.sample(docs, ratings, grade, key_col, text_col, fit_docs)
    top = int(data.label.max(initial=0))
    if len(np.unique(data.label)) < 2:
        return Model(np.zeros(1 << features.BITS), np.full(max(top, 1), -40.0))
    reached = data.label[:, None] >= np.arange(1, top + 1)

    def thresholds(free: np.ndarray) -> np.ndarray:  # the first, then logarithms of the steps
        return np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))

    def slope(position: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The chance of a grade is the difference of two neighbouring tails; this is its logarithm's derivative.
        tail = features.sigmoid(position[:, None] - thresholds(free))
        tails = np.hstack((np.ones((len(tail), 1)), tail, np.zeros((len(tail), 1))))
        row = np.arange(len(tail))
        chance = np.maximum(tails[row, data.label] - tails[row, data.label + 1], 1e-9)
        bend = tails * (1 - tails)
        by_row = -data.weight * (bend[row, data.label] - bend[row, data.label + 1]) / chance
        by_threshold = np.zeros(tails.shape[1])
        np.add.at(by_threshold, data.label, data.weight * bend[row, data.label] / chance)
        np.add.at(by_threshold, data.label + 1, -data.weight * bend[row, data.label + 1] / chance)
        later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        return by_row, np.concatenate((later[:1], later[1:] * np.exp(free[1:])))

    begin = np.zeros(top)
    begin[0] = -np.log(reached[:, 0].mean() / max(1 - reached[:, 0].mean(), 1e-3) + 1e-3)
    weights, free = features.fit_weights(data, slope, begin)
    return Model(weights, thresholds(free))


def grade(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """``id_col``, ``expected_grade``, ``tail_probability`` (of at least ``least_grade``) and ``kept`` of each row.

    Null and empty texts are graded by their lack of words.  Repeated rows and
    null ids give a row each.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            tail = features.sigmoid(features.sums(model.weights, batch.column("text"))[:, None] - model.thresholds)
            chance = tail[:, least_grade - 1]
            yield pa.RecordBatch.from_pydict(
                {id_col: batch.column("id"), "expected_grade": tail.sum(1), "tail_probability": chance, "kept": chance >= least_chance}
            )

    return rows.transform(map_batches, run, f"`{id_col}` {kind}, expected_grade double, tail_probability double, kept boolean")
