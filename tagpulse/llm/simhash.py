"""Near-duplicates by SimHash, found by hashing the ball around each fingerprint.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
shingles.  Two fingerprints at most r bits apart meet in the middle: if each
emits all variants within r/2 bits of itself, they have a variant in common.
For an odd r, half is rounded down and the last bit is gained by leaving out
bits: the 64 bits fall into three parts, and variants are made of any two of
them.  If a pair differs at all, leaving out a part where it does brings it
within r - 1 bits on the others, where the balls meet.

Only distinct fingerprints take part, so a text with a million copies counts
once, and pairs are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.llm import text
from tagpulse.llm.components import components
from tagpulse.llm.spark import lookup, map_batches, unused
from tagpulse.session import cut_lineage

SHINGLE = 3
RADIUS = 3
SEED = 42


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``id_col`` and the ``fingerprint`` (a signed long) of each row.

    A-Z count as a-z.  A text of fewer words than a shingle is one shingle; one
    without words, or null, has fingerprint 0.
    """
    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            found = simhash(*text.texts(batch.column("text")), shingle).view(np.int64)
            yield pa.RecordBatch.from_pydict({id_col: batch.column("id"), "fingerprint": found})

    return chosen.transform(map_batches, run, f"`{id_col}` {kind}, fingerprint long")


def simhash(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    n = len(bounds) - 1
    inside = text.WORD[data]
    starts, ends, rows = text.runs(inside, bounds)
    if not len(starts):
        return np.zeros(n, np.uint64)
    # The words of a text with one space after each, so that every shingle is a piece of it.
    keep = inside.copy()
    spaced = ends[ends < len(data)]
    keep[spaced[~inside[spaced]]] = True
    packed = np.where(inside, text.LOWER[data], 0x20).astype(np.uint8)[keep]
    at = np.cumsum(keep) - 1
    starts, ends = at[starts], at[ends - 1] + 1
    per_row = np.bincount(rows, minlength=n)
    last = np.minimum(np.arange(len(starts)) + shingle, np.cumsum(per_row)[rows]) - 1
    order = np.arange(len(starts)) - (np.cumsum(per_row) - per_row)[rows]
    first = np.flatnonzero((order + shingle <= per_row[rows]) | (order == 0))
    view, digest = memoryview(packed), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(view[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last[first]].tolist())), np.uint64, len(first)
    )
    return majority(hashes, rows[first], n)


_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def majority(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """By row, the bits set in over half of its hashes; rows without hashes give 0."""
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = [np.bincount(rows * 256 + octets[:, k], minlength=n * 256).reshape(n, 256) @ _BITS for k in range(8)]
    most = 2 * np.hstack(ones) > np.bincount(rows, minlength=n)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def variants(radius: int) -> list[tuple[int, int, int]]:
    """(bits kept, bits flipped, tag) of each variant; the tag stands in bits left out and keeps the kinds apart."""
    every = (1 << 64) - 1
    parts = [every] if radius % 2 == 0 else [every ^ ((1 << 22) - 1 << 21 * k) for k in range(3)]
    found = []
    for k, kept in enumerate(parts):
        places = [i for i in range(64) if kept >> i & 1]
        tag = (k + 1) << 21 * k if radius % 2 else 0
        for size in range(radius // 2 + 1):
            found += [(kept, sum(1 << i for i in flips), tag) for flips in combinations(places, size)]
    return found


def near_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values at most ``radius`` bits apart, each once.

    Nearly all variants belong to one or two fingerprints, whose smallest and
    largest are the pair.  The few that more have in common are joined.
    """
    kept, flipped = np.array([(kept, flips | tag) for kept, flips, tag in variants(radius)], np.uint64).T

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for some in np.array_split(prints, len(prints) // 1000 + 1):
                near = some.view(np.uint64)[:, None] & kept ^ flipped
                yield pa.RecordBatch.from_pydict({"fingerprint": np.repeat(some, len(kept)), "variant": near.ravel().view(np.int64)})

    # Few small rows become many, so they are dealt to all tasks.  By another key than distinct's: Spark would leave out
    # a second shuffle by the same one, and then make one task of the small rows.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.select("fingerprint").distinct().repartition(tasks, F.xxhash64("fingerprint"))
    keys = dealt.transform(map_batches, emit, "fingerprint long, variant long")
    met = cut_lineage(
        keys.groupBy("variant").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    )
    crowded = keys.join(lookup(met.where("n > 2").select("variant")), "variant", "left_semi")
    left, right = crowded.withColumnRenamed("fingerprint", "a"), crowded.withColumnRenamed("fingerprint", "b")
    pairs = met.where("n = 2").select("a", "b").union(left.join(right, "variant").where("a < b").select("a", "b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``radius`` bits, the row's own included.  Null ids take part and are never
    the smallest; repeated rows give a row each; an empty table gives no rows.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _grouped(docs, id_col, text_col, shingle, radius).select(id_col, digits.alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """``id_col``, ``fingerprint``, ``component_id`` and ``kept``, the smallest fingerprint that has this id in the component."""
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    nodes = components(near_pairs(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    whole = F.coalesce("component", "fingerprint")
    linked = first.join(nodes, "fingerprint", "left").select("fingerprint", whole.alias("component"), "least")
    best = F.min(F.struct(F.col("least").isNull().alias("none"), "least", "fingerprint"))
    least = linked.groupBy("component").agg(best.alias("best")).select("component", "best.least", F.col("best.fingerprint").alias("kept"))
    named = linked.drop("least").join(least, "component").select("fingerprint", F.col("least").alias("component_id"), "kept")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``docs`` with one row of each component, one with its smallest id.

    An id names a row if no other row has it.  Rows that share an id, or have
    none, are told apart by their fingerprints, and of those with equal ones
    one stays.  All columns are kept.
    """
    found = _grouped(docs, id_col, text_col, shingle, radius)
    stays = F.col(id_col).eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("kept"))
    ids = found.groupBy(id_col).agg(F.count("*").alias("n"), F.max(stays).alias("stays"))
    unsure = F.col("stays") & ((F.col("n") > 1) | F.col(id_col).isNull())
    ids = lookup(ids.select(id_col, "stays", unsure.alias("unsure")).where("unsure or not stays"))
    named = docs.where(docs[id_col].isNotNull())
    alone = named.join(ids, id_col, "left_anti").select(*docs.columns)
    several = lookup(ids.where("unsure").select(id_col))
    if several.isEmpty():
        return alone
    name = unused(docs, "fingerprint")
    rows = named.join(several, id_col, "left_semi").select(*docs.columns).union(docs.where(docs[id_col].isNull()))
    chosen = found.where(stays).select(F.col(id_col).alias("_id"), F.col("fingerprint").alias("_print")).distinct()
    chosen = lookup(chosen.join(several, F.col("_id").eqNullSafe(several[id_col]), "left_semi"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col(name) == F.col("_print"))
    rows = _with_fingerprint(rows, text_col, shingle, name).join(chosen, same, "left_semi")
    return alone.union(rows.dropDuplicates([id_col, name]).select(*docs.columns))


def _with_fingerprint(docs: DataFrame, text_col: str, shingle: int, name: str) -> DataFrame:
    """``docs`` with the fingerprints of its texts as a last column ``name``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, text_col):
            found = simhash(*text.texts(batch.column(text_col)), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    return docs.transform(map_batches, run, T.StructType([*docs.schema, T.StructField(name, T.LongType())]))
