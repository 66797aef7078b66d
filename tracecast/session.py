"""Session, table and work-folder helpers used by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "tracecast", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder laid out as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``trace_lines`` table (``run_id, file_name, line_no, line``)."""
    return read_table(spark, tables_dir, "trace_lines").select("run_id", "file_name", "line_no", "line")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so the folder
    must be visible to every executor (HDFS, S3, a shared mount).  The jobs do
    not invent a local fallback: on a cluster that would silently lose data
    when an executor goes away.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tracecast", *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage where a job reads the same rows more than once.  A
    Parquet copy is computed in one pass, stored column by column and
    compressed, and later reads prune the columns they do not use.  An RDD
    checkpoint would run the plan a second time to write it (unless it is also
    cached) and store whole rows.  Because the folder is shared, the copy
    outlives any executor that wrote it.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_dimension(facts: DataFrame, dim: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a fact table to a small per-key table, letting Spark size the broadcast.

    No hint is forced: Spark broadcasts the dimension only when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold`` at planning, and
    adaptive execution re-checks the real size after the dimension's shuffle
    and switches to a broadcast join only then.  Past the threshold the join
    stays a shuffle join, so a dimension that grows with the data never has
    to fit in memory.  Counting the dimension up front would be another way
    to check, but it would run the dimension's whole lineage one more time.
    """
    return facts.join(dim, on=on, how=how)
