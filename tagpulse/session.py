"""Session settings and locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All months, hours and date-only values are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Open months hold their distinct users and the pane job its open panes;
    RocksDB keeps such state off the JVM heap and spills it to local disk,
    with snapshots in the query checkpoint.  A query keeps the provider it
    was first started with, so this only affects new checkpoints.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``.  A session without one may use the
    warehouse folder if it runs on this machine alone; on a cluster that could
    be a separate local disk of each machine, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's tables and stream checkpoints.

    ``fresh=True`` gives a new folder per call, so a run never resumes another
    run's progress by accident; pass explicit paths to resume or rerun.
    """
    base = f"{shared_root(spark)}/tagpulse/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and continue from there.

    Uses a reliable checkpoint (never a local one), so a lost executor does not
    force recomputation from the raw input.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tagpulse/_checkpoints")
    return df.checkpoint(eager=True)
