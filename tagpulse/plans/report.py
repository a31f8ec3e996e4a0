"""Jobs that write the report table: backfill, merges, reconciliation,
rebuilds from every source and the incremental backfill.

Each job has a form taking explicit table folders, for production use, and a
``(spark, source_dir)`` form that runs it into a fresh folder under the
session's shared checkpoint folder and returns the written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse import schemas
from tagpulse.operators import measures, parse, tags
from tagpulse.plans.feed import CLASSIFIED_LINES_SQL, FORMAT_REPORT_SQL, STATS_CTE_SQL, report_columns_sql
from tagpulse.session import job_folder
from tagpulse.sources import feeds, tables

MONTH_KEY = ["tag", "creation_month"]
_PARSED_SCHEMA = "value STRING, reject_reason STRING, creation_date TIMESTAMP, closed_date TIMESTAMP, score INT, user_id INT, " \
    "answer_count INT, tags ARRAY<STRING>, rejected BOOLEAN"
_USERS_SCHEMA = "tag STRING, user_id INT, run STRING, creation_month STRING"
_STATS_SCHEMA = "tag STRING, creation_month STRING, questions BIGINT, closed_questions BIGINT, " \
    "total_time_closing_ms BIGINT, total_score BIGINT, unique_users BIGINT, answer_count BIGINT"


def _report_table(spark, root) -> tables.VersionedTable:
    return tables.VersionedTable(spark, root, schemas.REPORT)


def _quarantine(spark, root) -> tables.VersionedTable:
    return tables.VersionedTable(spark, root)


def _valid_tag_rows(classified: DataFrame, keep) -> DataFrame:
    return tags.explode_tags(parse.valid_questions(classified, keep), carry=(*keep, "creation_date"))


# -- the backfill --------------------------------------------------------------

def backfill_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, rejects) of raw feed lines: the nine-column report of the
    valid lines and the rejected lines with their reason."""
    classified = parse.classify_lines(lines, keep=("seq",))
    report = measures.report_from_tag_rows(_valid_tag_rows(classified, ("seq",)))
    return report, parse.rejected_lines(classified, keep=("seq",))


@contextmanager
def parsed_once(lines: DataFrame, quarantine_root: str, keep=("seq",)) -> Iterator[DataFrame]:
    """The tag rows of ``lines``, whose rejects are quarantined.

    Lines are read and parsed once: what the report needs of a valid line, or a
    rejected line with its reason, is written beside the quarantine, and removed
    when the ``with`` block is over.
    """
    with _parsed(lines, f"{quarantine_root}/_parsed-{uuid.uuid4().hex}", keep) as parsed:
        _quarantine(lines.sparkSession, quarantine_root).commit(_rejects(parsed, keep))
        yield _parsed_tag_rows(parsed)


@contextmanager
def _parsed(lines: DataFrame, folder: str, keep) -> Iterator[DataFrame]:
    """``lines`` parsed into the new folder ``folder``, which is removed when the ``with`` block is over."""
    spark = lines.sparkSession
    rejected = F.col("reject_reason").isNotNull()
    unless = lambda c: F.when(~rejected, F.col(c)).alias(c)
    try:
        parse.classify_lines(lines, keep=keep).select(
            *keep, F.when(rejected, F.col("value")).alias("value"), "reject_reason", rejected.alias("rejected"),
            *map(unless, ("creation_date", "closed_date", "score", "user_id", "answer_count", "tags")),
        ).write.partitionBy("rejected").parquet(folder)
        yield spark.read.schema(f"{_PARSED_SCHEMA}, " + ", ".join(f"{c} BIGINT" for c in keep)).parquet(folder)
    finally:
        tables.remove_folder(spark, folder)


def _rejects(parsed: DataFrame, keep=("seq",)) -> DataFrame:
    return parsed.where("rejected").select(*keep, "value", "reject_reason")


def _parsed_tag_rows(parsed: DataFrame) -> DataFrame:
    return tags.explode_tags(parsed.where("not rejected"), carry=("creation_date",))


def run_backfill(spark: SparkSession, lines: DataFrame, report_root: str, quarantine_root: str) -> DataFrame:
    """Quarantine the rejects, create the report table if absent and replace
    its content with the report of ``lines``.  A rerun commits the same rows."""
    target = _report_table(spark, report_root)
    target.create_if_absent()
    with parsed_once(lines, quarantine_root) as rows:
        return target.commit(measures.report_from_tag_rows(rows))


def tag_month_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed lines to the per-tag monthly report table, rejects set aside."""
    root = job_folder(spark, "tag_month_backfill")
    return run_backfill(spark, feeds.question_lines(spark, source_dir), f"{root}/report", f"{root}/quarantine")


def report_by_key(spark: SparkSession, root: str, key=tuple(schemas.REPORT_KEY)) -> tables.BucketedTable:
    """A report table of which a merge writes only the buckets that it touches."""
    return tables.BucketedTable(spark, root, schemas.REPORT, key)


def _from_history(spark, source_dir, root) -> tables.BucketedTable:
    target = report_by_key(spark, f"{root}/report")
    target.add(feeds.report_history(spark, source_dir), lambda stored, batch: batch)
    return target


def run_upsert(target: tables.BucketedTable, lines: DataFrame, quarantine_root: str) -> DataFrame:
    """Replace every stored row of each key that the report of ``lines`` has."""
    with parsed_once(lines, quarantine_root) as rows:
        return target.replace(
            measures.report_from_tag_rows(rows), lambda stored, batch: tables.upsert_by_key(stored, batch, schemas.REPORT_KEY)
        )


def report_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace every stored row of each key the backfill refreshes."""
    root = job_folder(spark, "report_upsert")
    return run_upsert(_from_history(spark, source_dir, root), feeds.question_lines(spark, source_dir), f"{root}/quarantine")


def report_backfill_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the backfill rows not already stored identically in all columns."""
    root = job_folder(spark, "report_backfill_merge")
    target = _from_history(spark, source_dir, root)
    with parsed_once(feeds.question_lines(spark, source_dir), f"{root}/quarantine") as rows:
        return target.add(measures.report_from_tag_rows(rows), tables.rows_not_stored)


def report_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key-by-key comparison of a fresh backfill with the stored report."""
    batch, _ = backfill_report(feeds.question_lines(spark, source_dir))
    stored = feeds.report_history(spark, source_dir)
    return tables.reconcile(batch, stored, schemas.REPORT_KEY, schemas.REPORT_COLUMNS)


def table_insert_unique(spark: SparkSession, source_dir: str, key=tuple(schemas.REPORT_COLUMNS)) -> DataFrame:
    """Insert the stored report rows into an empty table keyed by ``key``
    (all nine columns by default)."""
    target = report_by_key(spark, f"{job_folder(spark, 'table_insert_unique')}/report", key)
    return target.add(feeds.report_history(spark, source_dir), lambda stored, batch: tables.rows_not_stored(stored, batch, key))


def table_create(spark: SparkSession, source_dir: str, columns: T.StructType = schemas.REPORT) -> DataFrame:
    """Create a table from a list of columns, fill it, and create it again, which
    changes nothing; returns its columns in order, with the rows that it holds."""
    name, location = f"report_{uuid.uuid4().hex[:8]}", f"{job_folder(spark, 'table_create')}/report"
    tables.create_table(spark, name, columns, location)
    feeds.report_history(spark, source_dir).select(*columns.fieldNames()).write.insertInto(name)
    tables.create_table(spark, name, columns, location)
    found = [(i, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(spark.table(name).schema, 1)]
    rows = spark.table(name).agg(F.count(F.lit(1)).alias("table_rows"))
    listed = F.inline(F.array(*[F.struct(*map(F.lit, f)) for f in found])).alias("position", "column_name", "column_type")
    return rows.select(listed, "table_rows")


def table_layout(spark: SparkSession, source_dir: str, buckets: int = 4) -> DataFrame:
    """Write the stored report rows to a catalog table hash-bucketed by tag,
    each file one sorted range of tags; returns the table read back."""
    location = f"{job_folder(spark, 'table_layout')}/report"
    name = f"report_by_tag_{uuid.uuid4().hex[:8]}"
    tables.create_table(spark, name, schemas.REPORT, location, bucket_column="tag", buckets=buckets)
    tables.write_range_laid(feeds.report_history(spark, source_dir), name, "tag")
    return spark.table(name)


# -- every source together ----------------------------------------------------

def _all_source_tag_rows(spark, source_dir):
    line_cls = parse.classify_lines(feeds.question_lines(spark, source_dir), keep=("seq",))
    topic_cls = parse.classify_lines(
        feeds.topic_lines(feeds.topic_messages(spark, source_dir)), keep=("partition", "offset")
    )
    cols = ["tag", "creation_month", *tags.TAG_ROW_MEASURES]
    rows = (
        tags.explode_tags(feeds.question_archive(spark, source_dir), carry=("id",)).select(*cols)
        .unionByName(_valid_tag_rows(line_cls, ("seq",)).select(*cols))
        .unionByName(_valid_tag_rows(topic_cls, ("partition", "offset")).select(*cols))
    )
    rejects = {
        "lines": parse.rejected_lines(line_cls, keep=("seq",)),
        "topic": parse.rejected_lines(topic_cls, keep=("partition", "offset")),
    }
    return rows, rejects


def run_full_history(spark: SparkSession, source_dir: str, report_root: str, quarantine_root: str) -> DataFrame:
    """One report over archive, file feed and topic, measured together (a
    user counts once across sources); rejects of both raw sources quarantined.
    The report table's content is replaced as a whole."""
    rows, rejects = _all_source_tag_rows(spark, source_dir)
    for name, df in rejects.items():
        _quarantine(spark, f"{quarantine_root}/{name}").commit(df)
    target = _report_table(spark, report_root)
    target.create_if_absent()
    return target.commit(measures.report_from_tag_rows(rows))


def full_history_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_folder(spark, "full_history_totals")
    return run_full_history(spark, source_dir, f"{root}/report", f"{root}/quarantine")


def report_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored report as a whole with the rebuild from every source."""
    root = job_folder(spark, "report_rebuild")
    _report_table(spark, f"{root}/report").commit(feeds.report_history(spark, source_dir))
    return run_full_history(spark, source_dir, f"{root}/report", f"{root}/quarantine")


def report_latest_vs_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most complete stored load of each report key beside the row rebuilt from every source.

    Of several loads the one with the most questions stands for the key, ties
    going to the larger of the other measures in turn.  ``diff_*`` is rebuilt
    less stored; ``differing`` names the measures that differ.  Where one side
    has no row, its measures and all comparisons are null.
    """
    names = [c for c in schemas.REPORT_COLUMNS if c not in schemas.REPORT_KEY]
    best = feeds.report_history(spark, source_dir).groupBy(*schemas.REPORT_KEY).agg(F.max(F.struct(*names)).alias("stored"))
    rebuilt = measures.report_from_tag_rows(_all_source_tag_rows(spark, source_dir)[0])
    both = best.join(rebuilt.select(*schemas.REPORT_KEY, F.struct(*names).alias("rebuilt")), schemas.REPORT_KEY, "full_outer")
    differs = F.array_compact(F.array(*[F.when(F.col(f"stored.{c}") != F.col(f"rebuilt.{c}"), F.lit(c)) for c in names]))
    return both.select(
        *schemas.REPORT_KEY,
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("stored", "rebuilt") for c in names],
        *[(F.col(f"rebuilt.{c}") - F.col(f"stored.{c}")).alias(f"diff_{c}") for c in names],
        F.when(F.col("stored").isNotNull() & F.col("rebuilt").isNotNull(), differs).alias("differing"),
    )


# -- questions tables -----------------------------------------------------------

def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge typed questions into a table of one current row per id.

    Batches are applied in seq order, so a batch line whose seq is not above
    the stored seq of its id was applied before and is skipped: a replay
    changes nothing.  ``versions`` adds the new lines of each id.
    """
    stored_seq = target.select("id", F.col("seq").alias("_stored_seq"))
    new = batch.join(stored_seq, "id", "left").where(
        F.col("_stored_seq").isNull() | (F.col("seq") > F.col("_stored_seq"))
    ).drop("_stored_seq").withColumn("versions", F.lit(1).cast("long"))
    both = target.unionByName(new.select(*target.columns))
    cols = [c for c in target.columns if c not in ("id", "versions")]
    return both.groupBy("id").agg(
        F.max_by(F.struct(*cols), "seq").alias("q"), F.sum("versions").alias("versions")
    ).select("id", *[F.col(f"q.{c}").alias(c) for c in cols], "versions")


LATEST_SCHEMA = (
    "id STRING, creation_date TIMESTAMP, closed_date TIMESTAMP, deletion_date TIMESTAMP, "
    "score INT, user_id INT, answer_count INT, tags ARRAY<STRING>, seq BIGINT, "
    "arrival_ts TIMESTAMP, versions BIGINT"
)


def run_question_latest(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Merge the valid questions of one batch of lines into the table."""
    table = tables.BucketedTable(spark, table_root, T.StructType.fromDDL(LATEST_SCHEMA), ["id"])
    return table.replace(parse.parse_questions(lines), merge_latest)


def question_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current row of each question id, merged into a question table."""
    root = job_folder(spark, "question_latest")
    return run_question_latest(spark, feeds.question_lines(spark, source_dir), f"{root}/questions")


_VALUES = ["creation_date", "closed_date", "deletion_date", "score", "user_id", "answer_count", "tags"]
_VERSIONS_SCHEMA = (
    "id STRING, version BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, creation_date TIMESTAMP, closed_date TIMESTAMP, "
    "deletion_date TIMESTAMP, score INT, user_id INT, answer_count INT, tags ARRAY<STRING>, first_seq BIGINT, lines BIGINT"
)


def merge_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Dated versions of questions after a batch of typed questions.

    Of each id, the newest stored version goes before its new lines, in seq order.
    A line with other values than the one before it ends that version and opens
    the next.  Lines up to ``last_seq``, the last one counted, were applied before.
    """
    values = F.struct(*_VALUES)
    now = stored.where("valid_to is null").select(
        "id", "version", "first_seq", F.col("last_seq").alias("seq"), "valid_from", "lines", values.alias("v")
    )
    new = batch.select(
        "id", F.lit(None).cast("long").alias("version"), F.col("seq").alias("first_seq"), "seq",
        F.col("arrival_ts").alias("valid_from"), F.lit(1).cast("long").alias("lines"), values.alias("v"),
    )
    of_id = Window.partitionBy("id")
    in_order = of_id.orderBy("seq")
    applied = F.max(F.when(F.col("version").isNotNull(), F.col("seq"))).over(of_id)
    rows = now.unionByName(new).withColumn("applied", applied).where("version is not null or applied is null or seq > applied")
    opens = F.row_number().over(in_order) == 1
    opens = opens | ~F.col("v").eqNullSafe(F.lag("v").over(in_order))
    rows = rows.withColumn("opens", opens.cast("long")).withColumn("base", F.coalesce(F.max("version").over(of_id), F.lit(1)))
    rows = rows.withColumn("version", F.col("base") + F.sum("opens").over(in_order) - 1)
    found = rows.groupBy("id", "version").agg(
        F.min_by(F.struct("valid_from", "v", "first_seq"), "seq").alias("first"), F.sum("lines").alias("lines"), F.max("seq").alias("last_seq")
    ).select("id", "version", "first.*", "lines", "last_seq")
    dated = found.withColumn("valid_to", F.lead("valid_from").over(of_id.orderBy("version")))
    return stored.where("valid_to is not null").unionByName(dated.select("*", "v.*").drop("v"))


def run_question_versions(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Merge the valid questions of one batch of lines into the history of all questions."""
    schema = T.StructType.fromDDL(f"{_VERSIONS_SCHEMA}, last_seq BIGINT")
    table = tables.BucketedTable(spark, table_root, schema, ["id"])
    return table.replace(parse.parse_questions(lines), merge_versions).drop("last_seq")


def question_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state that a question was in, with the time it began and ended."""
    root = job_folder(spark, "question_versions")
    return run_question_versions(spark, feeds.question_lines(spark, source_dir), f"{root}/versions")


def run_partitioned_write(spark: SparkSession, lines: DataFrame, table_root: str, quarantine_root: str) -> DataFrame:
    """Write typed questions partitioned by creation month; rejects quarantined."""
    from tagpulse.functions import month_key

    classified = parse.classify_lines(lines)
    q = parse.valid_questions(classified).withColumn("creation_month", month_key("creation_date"))
    _quarantine(spark, quarantine_root).commit(parse.rejected_lines(classified))
    # Rows of a month go to few writer tasks; a large month is split.
    laid = q.hint("rebalance", "creation_month")
    table = tables.VersionedTable(spark, table_root, schemas.QUESTIONS_BY_MONTH)
    return table.commit(laid, partition_by=["creation_month"]).select(*schemas.QUESTIONS_BY_MONTH.fieldNames())


def questions_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_folder(spark, "questions_partitioned_write")
    return run_partitioned_write(
        spark, feeds.question_lines(spark, source_dir), f"{root}/questions", f"{root}/quarantine"
    )


# -- incremental backfill ------------------------------------------------------

def run_incremental_backfill(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """One run of the incremental report job over a growing feed.

    Reads only lines with a seq above the position committed by the last
    successful run.  Kept under ``root``: the additive measures per
    (tag, month), the distinct (tag, month, user) triples seen so far (one
    append-only part per run, partitioned by month, of which a run reads the
    months it touches), the quarantine parts and the report.  All of a
    run's output is written first and becomes visible in one commit, so a run
    that fails leaves the table and the position as they were.
    """
    report = tables.VersionedTable(spark, f"{root}/report", schemas.REPORT)
    meta = report.meta()
    last = meta.get("last_seq")
    new = lines if last is None else lines.where(F.col("seq") > F.lit(last))
    top = new.agg(F.max("seq")).first()[0]
    if top is None:
        return report.read()

    # New lines lie together at the end of the feed, in few of its files: deal them to all tasks before they are parsed.
    with _parsed(new.select("seq", "value").repartition("seq"), f"{root}/_parsed-{uuid.uuid4().hex}", ("seq",)) as parsed:
        return _commit_run(report, root, meta, parsed, int(top))


def _commit_run(report: tables.VersionedTable, root: str, meta: dict, parsed: DataFrame, top: int) -> DataFrame:
    """Add the ``parsed`` new lines, up to seq ``top``, to the state ``meta`` of the last run."""
    from pyspark.sql.types import _parse_datatype_string

    spark = report.spark
    run_id = f"{(report.version() or 0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    quarantine_part = f"{root}/quarantine/run-{run_id}"
    _rejects(parsed).write.parquet(quarantine_part)

    rows = _parsed_tag_rows(parsed)
    partial = rows.groupBy(*MONTH_KEY).agg(*measures.additive_columns())
    users = rows.select(*MONTH_KEY, "user_id").dropDuplicates()
    user_runs = list(meta.get("user_runs", []))
    if user_runs:
        # Only the months this run touches are read back: the user folder is
        # partitioned by run and month, so both filters prune folders.
        months = [r[0] for r in rows.select("creation_month").distinct().collect()]
        seen = spark.read.schema(_USERS_SCHEMA).parquet(f"{root}/users").where(
            F.col("run").isin(user_runs) & F.col("creation_month").isin(months)
        ).select(*MONTH_KEY, "user_id")
        users = users.join(seen, [*MONTH_KEY, "user_id"], "left_anti")
    users_part = f"{root}/users/run={run_id}"
    users.hint("rebalance", "creation_month").write.partitionBy("creation_month").parquet(users_part)
    added = spark.read.parquet(users_part).groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("unique_users")
    )
    delta = partial.join(added, MONTH_KEY, "left").fillna(0, ["unique_users"])

    stats_schema = _parse_datatype_string(_STATS_SCHEMA)
    old = spark.read.schema(stats_schema).parquet(meta["stats"]) if "stats" in meta else \
        spark.createDataFrame([], stats_schema)
    stats = old.unionByName(delta.select(*stats_schema.fieldNames())).groupBy(*MONTH_KEY).agg(
        *[F.sum(c).cast("long").alias(c) for c in stats_schema.fieldNames()[2:]]
    )
    stats_path = f"{root}/stats/run-{run_id}"
    stats.write.parquet(stats_path)
    out = measures.format_report(spark.read.schema(stats_schema).parquet(stats_path))
    return report.commit(out, meta={
        "last_seq": top,
        "stats": stats_path,
        "user_runs": [*user_runs, run_id],
        "quarantine_parts": [*meta.get("quarantine_parts", []), quarantine_part],
    })


# -- expected results as DuckDB SQL, used by the tests ----------------------

_REPORT_CTE_SQL = f"{STATS_CTE_SQL}, report AS ({report_columns_sql('stats')})"
_KEY = "tag, month, year"
_ALL = "tag, month, year, questions, closed_questions, total_time_closing, total_score, unique_users, answer_count"

TAG_MONTH_BACKFILL_SQL = FORMAT_REPORT_SQL
INCREMENTAL_BACKFILL_SQL = FORMAT_REPORT_SQL

REPORT_UPSERT_SQL = f"""WITH {_REPORT_CTE_SQL}
SELECT * FROM report_history h
WHERE NOT EXISTS (SELECT 1 FROM report b WHERE b.tag = h.tag AND b.month = h.month AND b.year = h.year)
UNION ALL SELECT * FROM report"""

REPORT_BACKFILL_MERGE_SQL = f"""WITH {_REPORT_CTE_SQL}
SELECT {_ALL} FROM report_history
UNION ALL (SELECT {_ALL} FROM report EXCEPT SELECT {_ALL} FROM report_history)"""

QUESTION_VERSIONS_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
v AS (SELECT *, {{'a': creation_date, 'b': closed_date, 'c': deletion_date, 'd': score, 'e': user_id, 'f': answer_count, 'g': tags}} AS v
      FROM questions),
o AS (SELECT *, (row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)::BIGINT AS opens FROM v WINDOW w AS (PARTITION BY id ORDER BY seq)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY seq) AS version FROM o),
g AS (SELECT id, version::BIGINT AS version, min(seq) AS first_seq, count(*) AS lines FROM n GROUP BY id, version)
SELECT g.id, g.version, q.arrival_ts AS valid_from, lead(q.arrival_ts) OVER (PARTITION BY g.id ORDER BY g.version) AS valid_to,
  q.creation_date, q.closed_date, q.deletion_date, q.score, q.user_id, q.answer_count, q.tags, g.first_seq, g.lines
FROM g JOIN questions q ON q.seq = g.first_seq"""

TABLE_INSERT_UNIQUE_SQL = "SELECT DISTINCT * FROM report_history"
TABLE_CREATE_SQL = f"""SELECT c.*, (SELECT count(*) FROM report_history) AS table_rows FROM (VALUES
{", ".join(f"({i}, '{f.name}', '{f.dataType.simpleString().upper()}')" for i, f in enumerate(schemas.REPORT, 1))}) c"""
TABLE_LAYOUT_SQL = "SELECT * FROM report_history"

REPORT_RECONCILE_SQL = f"""WITH {_REPORT_CTE_SQL},
n AS (SELECT {_KEY}, 1 AS new_rows FROM report),
s AS (SELECT {_KEY}, count(*) AS stored_rows FROM report_history GROUP BY {_KEY}),
m AS (SELECT DISTINCT {_KEY}, true AS matched FROM (SELECT {_ALL} FROM report INTERSECT SELECT {_ALL} FROM report_history)),
k AS (SELECT {_KEY} FROM n UNION SELECT {_KEY} FROM s)
SELECT tag, month, year, coalesce(new_rows, 0)::BIGINT AS new_rows, coalesce(stored_rows, 0)::BIGINT AS stored_rows,
  CASE WHEN coalesce(stored_rows, 0) = 0 THEN 'only_new' WHEN coalesce(new_rows, 0) = 0 THEN 'only_stored'
       WHEN matched THEN 'match' ELSE 'differs' END AS status
FROM k LEFT JOIN n USING (tag, month, year) LEFT JOIN s USING (tag, month, year) LEFT JOIN m USING (tag, month, year)"""

QUESTIONS_PARTITIONED_WRITE_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT *, strftime(creation_date, '%Y%m') AS creation_month FROM questions"""
