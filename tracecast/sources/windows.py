"""The stored table of link windows, in which runs can be measured again.

Every measurement is written as a version of its own: the windows it found, and the runs
it covered.  A run's windows are those of the last version that covered it, so measuring a
run again replaces its windows, also when none are left.  Nothing that is stored gets
rewritten or deleted: a reader sees the old state until the list of runs, which is
written last, is complete.  Write to one table from one job at a time.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_SCHEMA = """run_id bigint, window_idx bigint, time_window double, packets_sent bigint, packets_received bigint,
packets_dropped bigint, packet_loss_rate double, avg_delay double, throughput double, link_utilization double"""


def _covered_runs(spark: SparkSession, path: str) -> DataFrame:
    """``run_id`` and ``version`` of every measurement; a null run stands for all runs."""
    try:
        return spark.read.schema("run_id bigint, version bigint").parquet(os.path.join(path, "runs"))
    except AnalysisException:  # nothing has been stored yet
        return spark.createDataFrame([], "run_id bigint, version bigint")


def store_windows(windows: DataFrame, path: str, runs: DataFrame | None = None, everything: bool = False) -> None:
    """Store a measurement of ``runs`` (``run_id``); it replaces all their earlier windows.

    Rows of ``windows`` whose run isn't among ``runs`` are left out.  Without ``runs`` the
    measurement covers the runs that have windows.  One of ``everything`` voids all that was
    stored before.
    """
    spark = windows.sparkSession
    version = 1 + (_covered_runs(spark, path).agg(F.max("version")).first()[0] or 0)
    own = os.path.join(path, "windows", f"version={version}")
    if runs is not None:
        runs = runs.select("run_id").where("run_id is not null").distinct()
        windows = windows.join(runs, "run_id", "left_semi")
    windows.write.mode("overwrite").parquet(own)
    if everything:
        runs = spark.createDataFrame([(None,)], "run_id bigint")
    elif runs is None:
        runs = spark.read.schema(WINDOW_SCHEMA).parquet(own).select("run_id").distinct()
    runs.write.mode("overwrite").parquet(os.path.join(path, "runs", f"version={version}"))


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The current windows of all runs."""
    covered = _covered_runs(spark, path)
    whole = covered.where("run_id is null").agg(F.coalesce(F.max("version"), F.lit(0)).alias("version")).first()[0]
    names = [column.split()[0] for column in WINDOW_SCHEMA.split(",")]
    stored = spark.read.schema(WINDOW_SCHEMA + ", version bigint").parquet(os.path.join(path, "windows")).where(F.col("version") >= whole)
    latest = covered.where(F.col("run_id").isNotNull() & (F.col("version") > whole)).groupBy("run_id").agg(F.max("version").alias("_latest"))
    current = stored.join(latest, "run_id", "left").where(F.col("version") == F.coalesce("_latest", F.lit(whole)))
    return current.select(*names)
