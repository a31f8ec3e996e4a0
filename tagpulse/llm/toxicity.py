"""Toxicity by weak supervision.

Voters are words of a lexicon, patterns of word beginnings found in labelled
documents, and the labels themselves.  A generative model takes the true label
as unknown and estimates, by expectation-maximisation, how often each voter
speaks up in toxic and in other documents, and which voters only repeat each
other: correlated voters share their say.  A linear classifier learns the
resulting posterior labels from all features of the text, so that it also knows
documents on which no voter speaks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tagpulse.llm import features, text
from tagpulse.llm.spark import map_batches

#: Common English insults.
LEXICON = (
    "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile", "jerk", "loser",
    "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
#: Patterns taken from the labelled documents.
PATTERNS = 150
ROUNDS = 25
THRESHOLD = 0.3


@dataclass
class Model:
    weights: np.ndarray
    offset: float


def voters(data: features.Sample) -> np.ndarray:
    """Buckets of the lexicon, and of the features that speak most clearly for label 1."""
    words = pa.array(LEXICON)
    _, lexicon = features.hashed(*text.texts(words))
    size = 1 << features.BITS
    toxic = data.label[data.rows] == 1
    pro = np.bincount(data.buckets[toxic], data.weight[data.rows[toxic]], size)
    con = np.bincount(data.buckets[~toxic], data.weight[data.rows[~toxic]], size)
    often = np.bincount(data.buckets[toxic], minlength=size) >= 3
    n_pro, n_con = data.weight[data.label == 1].sum(), data.weight[data.label != 1].sum()
    ratio = np.log((pro + 0.1) / (n_pro + 0.2)) - np.log((con + 0.1) / (n_con + 0.2))
    clear = np.where(often, ratio * np.sqrt(pro), -np.inf)
    best = np.argsort(-clear, kind="stable")[:PATTERNS]
    names = np.bincount(lexicon, minlength=size) > 0
    present = names & (np.bincount(data.buckets, minlength=size) > 0) & (ratio > 0)
    return np.union1d(best[(clear[best] > 0) & (ratio[best] > 1)], np.flatnonzero(present))


def posterior(votes: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Chance that each document is toxic, from all votes and its label, which may be wrong too."""
    q = np.where(label == 1, 0.95, 0.05)
    for _ in range(ROUNDS):
        pro, con = weight * q, weight * (1 - q)
        a = (pro @ votes + 0.5) / (pro.sum() + 1)
        b = (con @ votes + 0.05) / (con.sum() + 1)
        rest = votes - q[:, None] * a - (1 - q)[:, None] * b
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        alike = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        say = 1 / np.maximum(np.where(alike > 0.1, alike, 0).sum(0), 1)
        right = np.clip((weight * np.where(label == 1, q, 1 - q)).sum() / weight.sum(), 0.9, 0.99)
        prior = np.clip(pro.sum() / weight.sum(), 0.001, 0.999)
        odds = np.log(prior / (1 - prior)) + np.where(label == 1, 1, -1) * np.log(right / (1 - right))
        odds = odds + votes @ (say * np.log(a / b)) + (1 - votes) @ (say * np.log((1 - a) / (1 - b)))
        q = features.sigmoid(odds)
    return q


def fit(docs: DataFrame, labels: DataFrame, toxic: Column, key_col: str = "doc_id", text_col: str = "text", fit_docs: int = features.FIT_DOCS) -> Model:
    """Fit on about ``fit_docs`` documents that ``labels`` calls toxic (1) or not (0).

    Without labels of both kinds every document scores by the share of label 1.
    """
    data = features.sample(docs, labels, toxic, key_col, text_col, fit_docs)
    if len(np.unique(data.label)) < 2:
        return Model(np.zeros(1 << features.BITS), 10.0 if data.label.sum() else -10.0)
    chosen = voters(data)
    votes = np.zeros((len(data.label), len(chosen)))
    at = np.searchsorted(chosen, data.buckets)
    speaks = (at < len(chosen)) & (chosen[np.minimum(at, len(chosen) - 1)] == data.buckets) if len(chosen) else np.zeros(len(at), bool)
    votes[data.rows[speaks], at[speaks]] = 1
    q = posterior(votes, data.label, data.weight)

    def slope(total: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wrong = data.weight * (features.sigmoid(total + offset[0]) - q)
        return wrong, np.array([wrong.sum()])

    weights, offset = features.fit_weights(data, slope, np.array([-2.0]))
    return Model(weights, float(offset[0]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of each row.

    Null and empty texts score too, by their lack of words.  Repeated rows and
    null ids give a row each.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            found = features.sigmoid(features.sums(model.weights, batch.column("text")) + model.offset)
            yield pa.RecordBatch.from_pydict({id_col: batch.column("id"), "score": found, "predicted": pa.array(found >= threshold).cast(pa.int32())})

    return rows.transform(map_batches, run, f"`{id_col}` {kind}, score double, predicted int")
