"""Spark session settings and shared locations used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast decisions from measured sizes, skew splitting, partition
# coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Folders that this process has named for intermediate data, and may therefore delete.
_scratch: set[str] = set()


def build_session(master: str | None = None, app_name: str = "basketlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent on a single machine, a folder under the
    session's warehouse directory is chosen and registered, so that
    ``DataFrame.checkpoint`` and the jobs' scratch tables have a home. On a
    cluster that folder could be local to one machine, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_location(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run, under the shared checkpoint root."""
    location = f"{checkpoint_root(spark)}/basketlake/{job}/{uuid.uuid4().hex}"
    _scratch.add(location)
    return location


def remove_scratch(spark: SparkSession, location: str) -> None:
    """Delete a folder that ``scratch_location`` named in this session, once nothing reads it any more."""
    if location not in _scratch:
        raise ValueError(f"not a scratch folder of this session: {location}")
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _scratch.discard(location)


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job that writes tables puts them when the caller names no target.

    ``spark.basketlake.target`` names a stable target root; otherwise the job
    writes below the shared checkpoint root.
    """
    target = spark.conf.get("spark.basketlake.target", None)
    if target:
        return f"{target.rstrip('/')}/{job}"
    return f"{checkpoint_root(spark)}/basketlake-target/{job}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used by local Python code."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


def materialize(df, job: str, compression: str | None = None):
    """Write ``df`` once to a fresh folder under the shared checkpoint root and read it back.

    This cuts lineage like ``DataFrame.checkpoint`` but computes the plan
    exactly once (a reliable checkpoint of an uncached plan computes it
    twice) and survives the loss of any executor. ``compression`` names a
    Parquet codec other than the session's.
    """
    spark = df.sparkSession
    path = scratch_location(spark, job)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)
