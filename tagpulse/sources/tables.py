"""Tables written by the jobs: creation, layout, unique inserts, upserts and
atomic replacement.

Spark's Parquet tables have no primary key and no atomic overwrite, so a table
here is a folder of *versions*.  A job writes a whole new version into a fresh
sub-folder and only then writes a small commit file naming it.  Readers take
the newest committed version, so they see the old table or the whole new one,
never a mix, and a job that fails before its commit changes nothing.  Every
version is an ordinary Parquet folder that any Spark reader can open.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.session import cut_lineage

_COMMITS = "_commits"
#: Versions, and parts that are named by their number alone.
_DATA_FOLDER = re.compile(r"v\d{8}-[0-9a-f]{8}|[0-9a-f]{32}")
#: A bucket with so many folders is written as one by the next change.
MOST_PARTS = 20


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that it appears whole or not at all: written
    under a temporary name, then renamed (a single metadata operation)."""
    fs, final = _hadoop_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit {path}: it exists already")


def _read_small_file(spark: SparkSession, path: str) -> str:
    return "\n".join(spark.sparkContext.textFile(path, 1).collect())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself has written in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


class VersionedTable:
    """A Parquet table at ``root`` whose content is its newest committed version.

    ``commit(df)`` writes ``df`` as a new version and then records it; the
    record holds ``meta``, a small JSON object (for example the position a
    job has read up to), which is committed together with the data.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commit_numbers(self) -> list[int]:
        fs, p = _hadoop_path(self.spark, f"{self.root}/{_COMMITS}")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def version(self) -> int | None:
        nums = self._commit_numbers()
        return nums[-1] if nums else None

    def exists(self) -> bool:
        return self.version() is not None

    def meta(self) -> dict:
        v = self.version()
        if v is None:
            return {}
        text = _read_small_file(self.spark, f"{self.root}/{_COMMITS}/{v:08d}.json")
        return json.loads(text)

    def read(self) -> DataFrame:
        m = self.meta()
        if not m:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(m["data"]) if self.schema else \
            self.spark.read.parquet(m["data"])

    def commit(self, df: DataFrame, meta=None, partition_by=None) -> DataFrame:
        """Write ``df`` as the next version and commit it; returns the new content."""
        self.write(df, meta, partition_by)
        return self.read()

    def write(self, df: DataFrame, meta=None, partition_by=None) -> None:
        """Write ``df`` as the next version and commit it.

        ``meta`` is a dict, or a function that gives one from the data's folder.

        The data goes to a folder no other run uses; the commit file is
        written only after the write job succeeded.  Two writers racing for
        the same version number fail at the rename instead of both winning.
        """
        nxt = (self.version() or 0) + 1
        data = f"{self.root}/v{nxt:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        record = {"version": nxt, "data": data, **((meta(data) if callable(meta) else meta) or {})}
        _write_small_file(self.spark, f"{self.root}/{_COMMITS}/{nxt:08d}.json", json.dumps(record))

    def create_if_absent(self) -> bool:
        """Commit an empty first version unless one exists; True when created."""
        if self.exists():
            return False
        if self.schema is None:
            raise ValueError("a schema is needed to create an empty table")
        self.commit(self.spark.createDataFrame([], self.schema))
        return True


class BucketedTable:
    """A Parquet table at ``root`` that can be changed in parts.

    Rows are dealt into ``buckets`` by a hash of their ``key``, and each bucket is
    a list of folders.  A change reads and writes only the buckets that its batch
    has keys of; the commit names the folders of all others as before.  The number
    of buckets is set by the first change: choose it so that a bucket is some
    hundred megabytes once the table has grown.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key, buckets: int = 16):
        self.spark, self.schema, self.key, self.buckets = spark, schema, list(key), buckets
        self.versions = VersionedTable(spark, root)

    def folders(self) -> dict[str, list[str]]:
        """The folders of each bucket."""
        return self.versions.meta().get("folders", {})

    def read(self) -> DataFrame:
        return self._read(self.folders().values())

    def read_for(self, batch: DataFrame) -> DataFrame:
        """The rows of the buckets that ``batch`` has keys of."""
        return self._read(self.folders()[b] for b in self._touched(batch))

    def _touched(self, batch: DataFrame) -> list[str]:
        state = self.versions.meta()
        if not state:
            return []
        buckets = batch.select(F.pmod(F.xxhash64(*self.key), F.lit(state["buckets"]))).distinct().collect()
        return [str(b) for (b,) in buckets if str(b) in state["folders"]]

    def _read(self, buckets) -> DataFrame:
        paths = [folder for parts in buckets for folder in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, batch: DataFrame, change) -> DataFrame:
        """Give the buckets that ``batch`` touches the rows ``change(stored, batch)``; returns the table."""
        return self._commit(batch, change, keep=False)

    def add(self, batch: DataFrame, choose, meta: dict | None = None) -> DataFrame:
        """Store the rows ``choose(stored, batch)`` beside those of the buckets that ``batch`` touches.

        ``meta`` is committed together with them.

        Stored files stay, until a bucket has MOST_PARTS folders and is written as one.
        """
        return self._commit(batch, choose, keep=True, meta=meta)

    def _commit(self, batch: DataFrame, change, keep: bool, meta: dict | None = None) -> DataFrame:
        state = self.versions.meta()
        folders, n = dict(state.get("folders", {})), state.get("buckets", self.buckets)
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(n)).alias("bucket")
        if folders:
            batch = cut_lineage(batch)
        touched = self._touched(batch)
        stored = self._read(folders[b] for b in touched)
        rows = change(stored, batch).select(*self.schema.fieldNames())
        full = [b for b in touched if keep and len(folders[b]) >= MOST_PARTS]
        if full:
            rows = rows.unionByName(self._read(folders[b] for b in full))

        def record(data: str) -> dict:
            for b in full if keep else touched:
                del folders[b]
            for b in _partitions(self.spark, data, "bucket"):
                folders[b] = [*folders.get(b, []), f"{data}/bucket={b}"]
            return {"buckets": n, "folders": folders, **(meta or {})}

        self.versions.write(rows.withColumn("bucket", bucket).hint("rebalance", "bucket"), record, ["bucket"])
        return self.read()


def _partitions(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of the partition column that a written folder has."""
    fs, path = _hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return [name.split("=", 1)[1] for name in names if name.startswith(f"{column}=")]


def unneeded_folders(spark: SparkSession, root: str) -> list[str]:
    """Data folders below ``root`` that no newest commit there names.

    They are left by replaced versions, merged parts and failed runs.  Readers that
    began before the newest commit may still need the first two, so remove the
    folders only once such readers are done, and while no job writes here.
    """
    fs, top = _hadoop_path(spark, root.rstrip("/"))
    commits, data, todo = [], [], [top]
    while todo:
        children = [s.getPath() for s in fs.listStatus(todo.pop()) if s.isDirectory()]
        for child in children:
            if child.getName() == _COMMITS:
                commits.append(max((s.getPath().toString() for s in fs.listStatus(child) if s.getPath().getName().endswith(".json")), default=None))
            elif _DATA_FOLDER.fullmatch(child.getName()):
                data.append(child)
            elif not child.getName().startswith("_"):
                todo.append(child)
    named = "".join(_read_small_file(spark, path) for path in commits if path)
    return sorted(path.toString() for path in data if path.getName() not in named)


# -- table DDL and layout -----------------------------------------------------

def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    bucket_column: str | None = None,
    buckets: int = 1,
) -> bool:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet catalog table at ``location``.

    With ``bucket_column`` the table is hash-bucketed and sorted by it.
    Returns True when the table was created.  Errors propagate.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    existed = spark.catalog.tableExists(name)
    clustered = (
        f" CLUSTERED BY (`{bucket_column}`) SORTED BY (`{bucket_column}`) INTO {int(buckets)} BUCKETS"
        if bucket_column else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING parquet"
        f"{clustered} LOCATION '{location}'"
    )
    return not existed


def write_range_laid(df: DataFrame, name: str, column: str, ranges: int | None = None) -> None:
    """Insert ``df`` into a table, each task holding one contiguous range of
    ``column`` sorted within, so every file covers one range in order.  The
    other columns cut a frequent value of ``column`` into several ranges.
    ``ranges`` defaults to the shuffle partition count."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in df.columns if c != column]
    laid = df.repartitionByRange(n, column, *rest).sortWithinPartitions(column)
    laid.write.insertInto(name)


# -- merges -------------------------------------------------------------------

def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> object:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rows_not_stored(target: DataFrame, batch: DataFrame, key=None) -> DataFrame:
    """Rows of ``batch`` to add so that each ``key`` value is stored once:
    the first copy within the batch, and none already in ``target``.

    Duplicates within the batch are dropped by a partial aggregate before the
    shuffle; the anti join compares null-safely and exactly.
    """
    key = list(key or batch.columns)
    fresh = batch.dropDuplicates(key)
    stored = target.select(*key).dropDuplicates(key)
    return fresh.join(stored, _null_safe_on(fresh, stored, key), "left_anti")


def insert_unique(target: DataFrame, batch: DataFrame, key=None) -> DataFrame:
    """Target content after inserting ``batch`` where the key is ``key``
    (all columns by default): stored rows stay as they are."""
    return target.unionByName(rows_not_stored(target, batch, key))


def upsert_by_key(target: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Every key in ``batch`` holds exactly the batch's rows; other stored
    rows stay, repeats included."""
    key = list(key)
    keys = batch.select(*key).dropDuplicates(key)
    kept = target.join(keys, _null_safe_on(target, keys, key), "left_anti")
    return kept.unionByName(batch)


def reconcile(new: DataFrame, stored: DataFrame, key, columns) -> DataFrame:
    """One row per key on either side: ``new_rows``, ``stored_rows`` and
    ``status`` (only_new, only_stored, match or differs)."""
    key = list(key)
    n = new.groupBy(*key).agg(F.count(F.lit(1)).alias("new_rows"))
    s = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("stored_rows"))
    # Keys where some stored row equals the new row in every column.
    equal = new.select(*columns).join(
        stored.select(*columns).dropDuplicates(), list(columns), "left_semi"
    ).select(*key).dropDuplicates(key).withColumn("_match", F.lit(True))
    both = n.join(s, key, "full_outer").join(equal, key, "left_outer")
    new_rows = F.coalesce(F.col("new_rows"), F.lit(0)).cast("long")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    status = (
        F.when(stored_rows == 0, F.lit("only_new"))
        .when(new_rows == 0, F.lit("only_stored"))
        .when(F.coalesce(F.col("_match"), F.lit(False)), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select(*key, new_rows.alias("new_rows"), stored_rows.alias("stored_rows"),
                       status.alias("status"))
