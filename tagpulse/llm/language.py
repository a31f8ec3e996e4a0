"""Language identification by a mixture of languages in each document.

Every language has likelihoods of byte trigrams within words.  A document is
taken as a mixture: expectation-maximisation over its words estimates what share
each language has.  The sets made of its one, two, three... largest languages
are compared by their likelihood, less a penalty for each further language, and
the largest share of the best set names the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text
from tagpulse.llm.spark import map_batches

UNKNOWN = "und"
BUCKET_BITS = 15
#: Documents of each language that the likelihoods are counted on, at most by expectation.
FIT_DOCS = 2000
ROUNDS = 6
#: What a further language must gain, in units of the logarithm of the number of words.
PENALTY = 3.0


@dataclass
class Model:
    languages: list[str]
    log_likelihood: np.ndarray  # by trigram bucket and language


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all bytes in words, where each word's begin, and the row of each word."""
    low = text.LOWER[data].astype(np.uint32)
    starts, ends, rows = text.runs(text.LETTER[data], bounds)
    size = ends - starts
    begin = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(starts - begin, size)
    # The byte before a word is its edge; the first byte of all counts as if preceded by one.
    order = at - np.repeat(starts, size)
    one = np.where(order >= 1, low[at - 1], 0)
    two = np.where(order >= 2, low[at - 2], 0)
    code = (two << np.uint32(16) | one << np.uint32(8) | low[at]) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), begin, rows


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", key_col: str = "doc_id", fit_docs: int = FIT_DOCS) -> Model:
    """Count trigrams of about ``fit_docs`` documents of each language, chosen by a hash of ``key_col``.

    Rows without a language or text are left out; without any rows the model
    knows no language.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return Model([], np.zeros((1 << BUCKET_BITS, 0)))
    share = F.lit(1.0)
    for language, n in counts.items():
        share = F.when(F.col(lang_col) == language, min(1.0, fit_docs / n)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit(lang_col), key_col), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text.slices(batches, "text"):
            languages = np.array(batch.column("lang").to_pylist())
            grams, begin, rows = _grams(*text.texts(batch.column("text")))
            of = rows[np.searchsorted(begin, np.arange(len(grams)), "right") - 1]
            for language in np.unique(languages):
                here = np.bincount(grams[languages[of] == language], minlength=1 << BUCKET_BITS)
                sums[language] = sums.get(language, 0) + here
        for language, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(at), pa.string()), "bucket": at, "n": found[at]})

    pairs = chosen.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    table = pairs.transform(map_batches, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(map(str, counts))
    found = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    column = np.searchsorted(languages, np.array(table.column("lang").to_pylist(), dtype=str)) if len(table) else np.zeros(0, int)
    found[table.column("bucket").to_numpy(), column] += table.column("n").to_numpy()
    return Model(languages, np.log(found / found.sum(0)))


def mixture(likelihood: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Share of each language in the best set of each row, from the log-likelihoods of its words."""
    shares = np.zeros((n, likelihood.shape[1]))
    present, begin, count = np.unique(rows, return_index=True, return_counts=True)
    if not shares.size or not len(present):
        return shares
    p = np.exp(likelihood - likelihood.max(1, keepdims=True))
    of = np.repeat(np.arange(len(present)), count)

    def improve(pi: np.ndarray, rounds: int) -> np.ndarray:
        for _ in range(rounds):
            part = p * pi[of]
            part /= part.sum(1, keepdims=True) + 1e-300
            pi = np.add.reduceat(part, begin, axis=0) / count[:, None]
        return pi

    whole = improve(np.full((len(present), p.shape[1]), 1 / p.shape[1]), ROUNDS)
    rank = np.argsort(np.argsort(-whole, axis=1, kind="stable"), axis=1)
    best, value = np.zeros_like(whole), np.full(len(present), -np.inf)
    for size in range(1, p.shape[1] + 1):
        pi = np.where(rank < size, whole + 1e-9, 0)
        pi = improve(pi / pi.sum(1, keepdims=True), ROUNDS // 2 if size > 1 else 0)
        fit_ = np.add.reduceat(np.log((p * pi[of]).sum(1) + 1e-300), begin) - PENALTY * (size - 1) * np.log(count + 1)
        better = fit_ > value
        best[better], value[better] = pi[better], fit_[better]
    shares[present] = best
    return shares


def _shares(model: Model, column: pa.Array) -> np.ndarray:
    data, bounds = text.texts(column)
    grams, begin, rows = _grams(data, bounds)
    if not len(begin):
        return np.zeros((len(bounds) - 1, len(model.languages)))
    return mixture(np.add.reduceat(model.log_likelihood[grams], begin, axis=0), rows, len(bounds) - 1)


def has_letters(column: Column) -> Column:
    return F.coalesce(column.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (its share, 0 to 1) and ``languages`` (all of the chosen set) of each row.

    Null texts and texts without letters are ``und`` with score 0, and so is all
    when the model knows no language.  Repeated rows and null ids give a row each.
    """
    rows = docs.select(docs[id_col].alias("id"), F.when(has_letters(docs[text_col]), docs[text_col]).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in text.slices(batches, "text"):
            shares = np.hstack((_shares(model, batch.column("text")), np.full((batch.num_rows, 1), 1e-12)))
            first = shares.argmax(1)
            chosen = [names[:-1][np.flatnonzero(s[:-1] > 0)].tolist() for s in shares]
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"),
                "lang_pred": pa.array(names[first], pa.string()),
                "score": np.where(first < len(model.languages), np.minimum(shares.max(1), 1), 0),
                "languages": pa.array(chosen, pa.list_(pa.string())),
            })

    return rows.transform(map_batches, run, f"`{id_col}` {kind}, lang_pred string, score double, languages array<string>")


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.4) -> DataFrame:
    """``docs`` without rows whose text has no letters or no language with a share of at least ``least``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, text_col):
            shares = np.hstack((_shares(model, batch.column(text_col)), np.zeros((batch.num_rows, 1))))
            yield batch.filter(pa.array(shares.max(1) >= least))

    return docs.where(has_letters(docs[text_col])).transform(map_batches, run, docs.schema)
