"""Small helpers of the jobs: bounded batches, lookup tables and free column names."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.session import cut_lineage

#: Up to this many rows of two or three short columns, tens of megabytes, a table is sent to every executor.
BROADCAST_ROWS = 500_000

#: Rows go to Python in batches of about so many bytes, as 10,000 long texts at once could fill a task's memory.
BATCH_BYTES = "4m"


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own program has it."""
    paths = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    if root not in paths.get("PYTHONPATH", "").split(":"):
        paths["PYTHONPATH"] = ":".join(filter(None, [paths.get("PYTHONPATH"), root]))


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with batches of about BATCH_BYTES, which the session keeps as its setting."""
    find_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def lookup(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Write ``table`` to the checkpoint folder, count it, and mark it for broadcast if it has at most ``most`` rows.

    Beyond that Spark joins it by a shuffle, and splits the partitions of frequent keys.
    """
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= most else table


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
