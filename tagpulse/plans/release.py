"""A report that readers only get after it has passed an audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.plans.report import run_full_history
from tagpulse.session import cut_lineage, job_folder
from tagpulse.sources import feeds, tables

#: The largest share of each fault that a report may have to be published.
LIMITS = {"reject_share": 0.05, "lost_keys": 0.01, "shrunken_keys": 0.01}


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def compare_reports(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """One row: the shares of published keys that ``candidate`` lacks, and of common keys with fewer questions in it.

    Of several published rows of a key the one with most questions counts.
    """
    sides = published.select(*schemas.REPORT_KEY, F.col("questions").alias("old"), F.lit(None).cast("long").alias("new")).unionByName(
        candidate.select(*schemas.REPORT_KEY, F.lit(None).cast("long").alias("old"), F.col("questions").alias("new"))
    )
    keys = sides.groupBy(*schemas.REPORT_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return keys.agg(
        _share(F.count_if(F.expr("old is not null and new is null")), F.count("old")).alias("lost_keys"),
        _share(F.count_if(F.expr("new < old")), F.count_if(F.expr("old is not null and new is not null"))).alias("shrunken_keys"),
    )


def run_release(
    spark: SparkSession, source_dir: str, published: tables.VersionedTable, candidate_root: str, quarantine_root: str, limits=None
) -> DataFrame:
    """Build the report from every source and publish it if no fault exceeds its limit; returns the checks.

    Readers of ``published`` see the old report until the new one is committed as a
    whole.  A candidate that fails stays under ``candidate_root`` for inspection,
    with the rejected lines of both raw sources under ``quarantine_root``.
    """
    limits = LIMITS | (limits or {})
    candidate = run_full_history(spark, source_dir, candidate_root, quarantine_root)
    messages = feeds.topic_messages(spark, source_dir).where("value is not null")
    all_lines = feeds.question_lines(spark, source_dir).count() + messages.count()
    rejected = sum(tables.VersionedTable(spark, f"{quarantine_root}/{name}").read().count() for name in ("lines", "topic"))
    shares = compare_reports(published.read(), candidate).withColumn("reject_share", _share(F.lit(rejected), F.lit(all_lines)))
    checks = F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("value"), F.lit(float(limit)).alias("check_limit"),
                 (F.col(name) <= float(limit)).alias("passed"))
        for name, limit in limits.items()
    ]))
    result = cut_lineage(shares.select(checks))
    if result.where("not passed").isEmpty():
        published.write(candidate)
    return result


def report_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit a report rebuilt from every source against the stored one, and publish it if it passes."""
    root = job_folder(spark, "report_release")
    published = tables.VersionedTable(spark, f"{root}/published", schemas.REPORT)
    published.write(feeds.report_history(spark, source_dir))
    return run_release(spark, source_dir, published, f"{root}/candidate", f"{root}/quarantine")
