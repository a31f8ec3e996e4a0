"""Phrases whose words belong together, by counts of every phrase of a corpus.

Each word keys a *stripe*: a counter of what follows it within a sentence part,
from nothing (the word's own total) to the longest phrase.  Tasks count stripes
of some megabytes of text, Spark brings the stripes of a word together, and they
are added up entry by entry.  One structure so gives phrases, the totals of their
beginnings and ends, and the most frequent longer phrase around each.

A very common word is followed by much of the vocabulary, so its stripes are cut
into parts by what follows, and no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.spark import lookup, map_batches
from tagpulse.session import cut_lineage

LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
#: A phrase is part of a longer one if that makes up so many hundredths of its occurrences.
PART_OF = 50
SCALE = 1_000_000
UNKNOWN = "und"

#: A task counts about so much text at a time.
BLOCK_BYTES = 5 << 20
#: Words of at least this share of a sample have their stripes cut into PARTS; it decides nothing else.
COMMON_SHARE = 0.001
SAMPLE_DOCS = 10_000
PARTS = 256

#: A-Z as a-z, the signs that end a part of a sentence as line feeds, tabs as spaces.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The words that make up a good share of a sample of the texts, at most 1 / COMMON_SHARE of them."""
    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    folded = F.translate(docs[text_col], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.sample(share, seed=1).select(F.explode(F.split(folded, r"[ \t.,;:!?\n-\r]+")).alias("word")).where("word <> ''")
    least = words.count() * COMMON_SHARE
    return [row["word"] for row in words.groupBy("word").count().where(F.col("count") >= least).collect()]


def stripes(data: bytes, longest: int = LONGEST) -> tuple[list[bytes], np.ndarray, list[bytes], np.ndarray]:
    """The distinct words of folded text, and each entry of their stripes: index of the word, what follows it, count."""
    tokens = data.replace(b"\n", b" \n ").split(b" ")
    index = {word: i for i, word in enumerate(dict.fromkeys(tokens))}
    ids = np.fromiter(map(index.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    ids = ids[ids != index.get(b"", -1)]
    inside = ids != index.get(b"\n", -1)
    words = list(index)
    group, at = ids, np.flatnonzero(inside)
    keys, counts = np.unique(ids[at], return_counts=True)
    first, follows, all_first, all_follows, all_counts = np.arange(len(words)), [b""] * len(words), [keys], [b""] * len(keys), [counts]
    for n in range(1, longest):
        at = at[at + n < len(ids)]
        at = at[inside[at + n]]
        keys, inverse, counts = np.unique(group[at] * len(words) + ids[at + n], return_inverse=True, return_counts=True)
        before, last = np.divmod(keys, len(words))
        follows = [follows[b] + b" " + words[w] if n > 1 else words[w] for b, w in zip(before.tolist(), last.tolist())]
        first = first[before]
        group = np.zeros(len(ids), np.int64)
        group[at] = inverse
        all_first.append(first)
        all_follows += follows
        all_counts.append(counts)
    return words, np.concatenate(all_first), all_follows, np.concatenate(all_counts)


def _blocks(data: bytes) -> Iterator[bytes]:
    """Cut folded text at line feeds, where no phrase goes on."""
    start = 0
    while start < len(data):
        stop = data.find(b"\n", start + BLOCK_BYTES) if len(data) > start + BLOCK_BYTES else -1
        stop = len(data) if stop < 0 else stop
        yield data[start:stop]
        start = stop + 1


def phrase_counts(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``f`` of all phrases of up to ``longest`` words found ``least_count`` times.

    One more row for each language has size 0 and the number of all its words.
    """
    common = frozenset(word.encode() for word in common_words(docs, text_col))
    chosen = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN)).alias("lang"), docs[text_col].alias("text")).where("text is not null")

    def batch_of(lang: str | None, data: bytes) -> pa.RecordBatch:
        words, first, follows, counts = stripes(data, longest)
        total = int(counts[: follows.count(b"")].sum())  # the words themselves come first
        part = np.zeros(len(first), np.int64)
        hot = np.isin(first, [i for i, word in enumerate(words) if word in common])
        part[hot] = [1 + crc32(follows[i]) % PARTS for i in np.flatnonzero(hot)]
        order = np.lexsort((part, first))
        first, part, counts = first[order], part[order], counts[order]
        follows = [follows[i] for i in order.tolist()]
        starts = np.flatnonzero(np.diff(first, prepend=-1) | np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(first))
        rows = len(starts) + 1
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * rows, pa.string()),
            "word": pa.array([*(words[i] for i in first[starts].tolist()), b""], pa.binary()).cast(pa.string()),
            "part": pa.array([*part[starts].tolist(), 0], pa.int32()),
            "follows": pa.array([*(b"\n".join(follows[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), b""], pa.binary()).cast(pa.string()),
            "counts": pa.ListArray.from_arrays(pa.array([*starts.tolist(), len(first), len(first) + 1], pa.int32()), pa.array([*counts.tolist(), total])),
        })

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, value in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                waiting.setdefault(lang, []).append(value.translate(_FOLD))
                size += len(value)
                if size >= BLOCK_BYTES:
                    yield from count(waiting)
                    waiting, size = {}, 0
        yield from count(waiting)

    def count(waiting: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in waiting.items():
            for block in _blocks(b"\n".join(texts)):
                yield batch_of(lang, block)

    found = chosen.transform(map_batches, run, "lang string, word string, part int, follows string, counts array<long>")
    # Entries are added up where their stripes have met: grouping by more columns needs no further shuffle.
    entries = found.repartition("lang", "word", "part").select(
        "lang", "word", "part", "counts", F.posexplode(F.split("follows", "\n")).alias("at", "then")
    )
    merged = entries.groupBy("lang", "word", "part", "then").agg(F.sum(F.get("counts", F.col("at"))).alias("f"))
    phrase = F.concat_ws(" ", "word", F.when(F.col("then") != "", F.col("then")))
    size = F.when(F.col("word") == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return merged.where((F.col("f") >= least_count) | (F.col("word") == "")).select("lang", phrase.alias("phrase"), size.alias("size"), "f")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    part_of: int = PART_OF,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Phrases have 2 to ``longest`` words within a part of a sentence, and A-Z count
    as a-z.  A phrase found a times is cut in two wherever it can be; with l and r
    occurrences of the two sides, ``score`` is the least a * a / (l * r) in
    millionths, rounded down, and l and r are those of the first such cut.  A phrase
    is left out if at least ``part_of`` hundredths of its occurrences would be
    within one longer phrase.  Columns: ``lang`` (``und`` where null), ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    Null and empty texts have no words, repeated rows count each, and an empty
    table gives no rows.
    """
    found = cut_lineage(phrase_counts(docs, text_col, lang_col, longest, least_count))
    counts = found.where("size > 0").select("lang", "phrase", "f")
    known = lookup(counts)
    phrases = found.where("size > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")
    side = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    longer = phrases.where("size > 2").select(
        "lang", "a",
        F.explode(F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> struct(i, n))))")).alias("at"),
        "phrase",
    ).select("lang", side(F.col("at.i"), F.col("at.n")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(F.expr(f"within is null or 100 * within < {int(part_of)} * a"))

    cuts = alone.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", side(F.lit(1), F.col("k")).alias("left"), side(F.col("k") + 1, F.col("size")).alias("right"))
    left, right = (known.select("lang", F.col("phrase").alias(s), F.col("f").alias(s[0])) for s in ("left", "right"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    parts = cuts.withColumn("x", exact["a"] * exact["a"] * F.lit(SCALE).cast("decimal(7,0)")).withColumn("y", exact["l"] * exact["r"])
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("x div y").alias("score"), "k", "l", "r")).alias("best"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = found.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
