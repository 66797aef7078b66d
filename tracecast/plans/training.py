"""Jobs that turn window metrics into the screened training table and its reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.operators import features as FT
from tracecast.plans.measure import WINDOWS_CTE, measured_windows
from tracecast.session import materialize, read_table, work_path
from tracecast.sources.tables import write_table


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_windows")


def dedupe_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.dedupe_windows(_windows(spark, tables_dir))


def label_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.label_windows(_windows(spark, tables_dir)).select("run_id", "window_idx", "congestion")


def mixed_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.mixed_runs(FT.label_windows(_windows(spark, tables_dir)))


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.class_balance(FT.label_windows(_windows(spark, tables_dir)))


def lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.lag_features(_windows(spark, tables_dir)).select(
        "run_id", "window_idx", "throughput_lag1", "delay_lag1", "loss_lag1", "utilization_lag1"
    )


def rolling_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.lag_features(_windows(spark, tables_dir)).select("run_id", "window_idx", "rolling_mean_util")


def utilization_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.lag_features(_windows(spark, tables_dir)).select("run_id", "window_idx", "utilization_change")


def future_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.future_label(FT.label_windows(_windows(spark, tables_dir)))


def first_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.first_windows(_windows(spark, tables_dir))


def window_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.window_profile(_windows(spark, tables_dir))


def delay_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.delay_spikes(_windows(spark, tables_dir))


def _table(spark: SparkSession, tables_dir: str, scope: str = "run") -> DataFrame:
    return FT.training_table(_windows(spark, tables_dir), scope=scope)


def global_scope_training_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "global").drop("time_window")


def leakage_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.leakage_screen(_table(spark, tables_dir))


def kept_after_leakage(screen: DataFrame) -> list[str]:
    """Feature names the leakage screen keeps, in the standard feature order."""
    dropped = {r["feature"] for r in screen.where("dropped").select("feature").collect()}
    return [f for f in FT.FEATURES if f not in dropped]


def constant_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = materialize(_table(spark, tables_dir), "training_table")
    return FT.constant_screen(table, kept_after_leakage(FT.leakage_screen(table)))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = materialize(_table(spark, tables_dir), "training_table")
    kept = kept_after_leakage(FT.leakage_screen(table))
    return FT.correlation_matrix(table, [FT.LABEL, *kept])


def dataset_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.dataset_gate(_table(spark, tables_dir))


def screen_and_store(table: DataFrame, out_dir: str) -> dict:
    """Screen a training table, gate it and write it as headed CSV when the gate allows.

    Writes ``<out>/screens`` (leakage and constant screens), ``<out>/gate`` and
    ``<out>/dataset`` with the label and the kept features; if the gate fails, nothing.  Returns the gate status and the kept feature list.
    """
    leak = FT.leakage_screen(table)
    kept = kept_after_leakage(leak)
    const = FT.constant_screen(table, kept)
    constant = {r["feature"] for r in const.where("dropped").select("feature").collect()}
    final = [f for f in kept if f not in constant]
    gate = FT.dataset_gate(table)
    status = gate.first()["status"]
    if not status.startswith("fail"):
        write_table(
            leak.select("feature", F.lit("leakage").alias("screen"), "dropped").unionByName(
                const.select("feature", F.lit("constant").alias("screen"), "dropped")
            ),
            os.path.join(out_dir, "screens"),
            "csv",
        )
        write_table(gate, os.path.join(out_dir, "gate"), "csv")
        write_table(
            table.select("run_id", "window_idx", "time_window", FT.LABEL, *final),
            os.path.join(out_dir, "dataset"),
            "csv",
        )
    return {"status": status, "features": final}


def build_training_dataset_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training table from stored link windows; screened, gated and written as CSV.

    Returns the table before screening, one row per kept window.
    """
    out = out_dir or work_path(spark, "training")
    table = materialize(_table(spark, tables_dir), "training_table")
    screen_and_store(table, out)
    return table


def trace_to_training_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole preparation chain from raw traces to the training table."""
    out = out_dir or work_path(spark, "trace_training")
    windows = measured_windows(spark, tables_dir)
    table = materialize(FT.training_table(windows), "training_table")
    screen_and_store(table, out)
    return table.drop("time_window")


# --- Reference SQL (DuckDB dialect) ------------------------------------------

_LABEL_EXPR = (
    "CAST(coalesce(link_utilization > 85.0, false) OR coalesce(packet_loss_rate > 10.0, false)"
    " OR coalesce(avg_delay > 0.08, false) AS INTEGER)"
)


def _train_ctes(source: str, order: str, partition: str) -> str:
    return f"""
lab AS (SELECT *, {_LABEL_EXPR} AS congestion FROM {source}),
mix AS (SELECT run_id, count(*) AS windows, sum(congestion) AS congested FROM lab GROUP BY run_id),
kept AS (SELECT * FROM lab WHERE run_id IN (SELECT run_id FROM mix WHERE congested > 0 AND congested < windows)),
lagged AS (
  SELECT run_id, window_idx, time_window,
         lag(throughput) OVER w AS throughput_lag1, lag(avg_delay) OVER w AS delay_lag1,
         lag(packet_loss_rate) OVER w AS loss_lag1, lag(link_utilization, 1) OVER w AS u1,
         lag(link_utilization, 2) OVER w AS u2, lag(link_utilization, 3) OVER w AS u3,
         lead(congestion) OVER w AS nxt
  FROM kept WINDOW w AS ({partition} ORDER BY {order})
),
tt AS (
  SELECT run_id, window_idx, time_window, CAST(nxt AS DOUBLE) AS congestion,
         throughput_lag1, delay_lag1, loss_lag1, u1 AS utilization_lag1,
         CASE WHEN u3 IS NOT NULL THEN ((u3 + u2) + u1) / 3.0
              WHEN u2 IS NOT NULL THEN (u2 + u1) / 2.0 ELSE u1 END AS rolling_mean_util,
         u1 - u2 AS utilization_change
  FROM lagged
  WHERE nxt IS NOT NULL AND throughput_lag1 IS NOT NULL AND delay_lag1 IS NOT NULL
    AND loss_lag1 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL
)"""


LW_CTE = "d AS (SELECT DISTINCT * FROM link_windows),\n" + f"lab0 AS (SELECT *, {_LABEL_EXPR} AS congestion FROM d)"
TRAIN_CTE = "d AS (SELECT DISTINCT * FROM link_windows)," + _train_ctes("d", "window_idx", "PARTITION BY run_id")

DEDUPE_WINDOWS_SQL = "SELECT DISTINCT * FROM link_windows"

LABEL_WINDOWS_SQL = f"WITH {LW_CTE} SELECT run_id, window_idx, congestion FROM lab0"

MIXED_RUNS_SQL = f"""WITH {LW_CTE}
SELECT run_id, count(*) AS windows, CAST(sum(congestion) AS BIGINT) AS congested,
       sum(congestion) / count(*) AS share,
       sum(congestion) > 0 AND sum(congestion) < count(*) AS kept
FROM lab0 GROUP BY run_id"""

CLASS_BALANCE_SQL = f"""WITH {LW_CTE},
m AS (SELECT run_id, sum(congestion) > 0 AND sum(congestion) < count(*) AS kept FROM lab0 GROUP BY run_id),
r AS (SELECT count(*) FILTER (WHERE kept) AS runs_kept, count(*) FILTER (WHERE NOT kept) AS runs_dropped FROM m),
t AS (SELECT count(*) AS n FROM lab0),
c AS (SELECT k AS congestion, (SELECT count(*) FROM lab0 WHERE congestion = k) AS windows FROM (VALUES (0), (1)) v(k))
SELECT c.congestion, c.windows, CASE WHEN t.n > 0 THEN c.windows / t.n ELSE 0.0 END AS share,
       r.runs_kept, r.runs_dropped
FROM c, t, r"""

_LAG_SQL = """WITH d AS (SELECT DISTINCT * FROM link_windows),
l AS (
  SELECT run_id, window_idx,
         lag(throughput) OVER w AS throughput_lag1, lag(avg_delay) OVER w AS delay_lag1,
         lag(packet_loss_rate) OVER w AS loss_lag1, lag(link_utilization, 1) OVER w AS u1,
         lag(link_utilization, 2) OVER w AS u2, lag(link_utilization, 3) OVER w AS u3
  FROM d WINDOW w AS (PARTITION BY run_id ORDER BY window_idx))
"""

LAG_FEATURES_SQL = _LAG_SQL + (
    "SELECT run_id, window_idx, throughput_lag1, delay_lag1, loss_lag1, u1 AS utilization_lag1 FROM l"
)

ROLLING_UTILIZATION_SQL = _LAG_SQL + """SELECT run_id, window_idx,
  CASE WHEN u3 IS NOT NULL THEN ((u3 + u2) + u1) / 3.0 WHEN u2 IS NOT NULL THEN (u2 + u1) / 2.0 ELSE u1 END
    AS rolling_mean_util
FROM l"""

UTILIZATION_CHANGE_SQL = _LAG_SQL + "SELECT run_id, window_idx, u1 - u2 AS utilization_change FROM l"

FUTURE_LABEL_SQL = f"""WITH {LW_CTE}
SELECT run_id, window_idx, congestion AS current_congestion,
       lead(congestion) OVER (PARTITION BY run_id ORDER BY window_idx) AS next_congestion
FROM lab0"""

FIRST_WINDOWS_SQL = """WITH d AS (SELECT DISTINCT * FROM link_windows),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY window_idx) AS INTEGER) AS rank FROM d)
SELECT run_id, window_idx, rank, link_utilization, packet_loss_rate, avg_delay, throughput FROM r WHERE rank <= 10"""

WINDOW_PROFILE_SQL = """WITH d AS (SELECT DISTINCT * FROM link_windows)
SELECT run_id, max(link_utilization) AS max_utilization, avg(link_utilization) AS mean_utilization,
       max(avg_delay) AS max_delay, avg(packet_loss_rate) AS mean_loss
FROM d GROUP BY run_id"""

DELAY_SPIKES_SQL = """WITH d AS (SELECT DISTINCT * FROM link_windows),
x AS (SELECT run_id, CAST(avg_delay AS DECIMAL(20,6)) AS dl FROM d WHERE avg_delay IS NOT NULL),
s AS (SELECT run_id, sum(dl) AS sm, count(*) AS n FROM x GROUP BY run_id)
SELECT s.run_id, CAST(s.sm AS DOUBLE) / s.n AS mean_delay, s.n AS windows,
       (SELECT count(*) FROM x WHERE x.run_id = s.run_id AND x.dl * s.n > 1.5 * s.sm) AS spikes
FROM s"""

BUILD_TRAINING_DATASET_SQL = f"WITH {TRAIN_CTE} SELECT * FROM tt"

TRACE_TO_TRAINING_TABLE_SQL = (
    "WITH "
    + WINDOWS_CTE.strip()
    + ","
    + _train_ctes("windows", "window_idx", "PARTITION BY run_id")
    + " SELECT run_id, window_idx, congestion, throughput_lag1, delay_lag1, loss_lag1, utilization_lag1,"
    " rolling_mean_util, utilization_change FROM tt"
)

GLOBAL_SCOPE_TRAINING_TABLE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM link_windows),"
    + _train_ctes("d", "window_idx, run_id", "")
    + " SELECT run_id, window_idx, congestion, throughput_lag1, delay_lag1, loss_lag1, utilization_lag1,"
    " rolling_mean_util, utilization_change FROM tt"
)

def _pearson_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN stddev_pop({x}) * stddev_pop({y}) > 0"
        f" THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"
    )


LEAKAGE_SCREEN_SQL = f"""WITH {TRAIN_CTE},
r AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, {_pearson_sql(f, 'congestion')} AS r FROM tt" for f in FT.FEATURES)})
SELECT feature, r, coalesce(abs(r) > 0.95, false) AS dropped FROM r"""

DATASET_GATE_SQL = f"""WITH {TRAIN_CTE},
g AS (SELECT count(*) AS rows, count(*) FILTER (WHERE congestion = 1) AS positives FROM tt)
SELECT rows, positives, CASE WHEN rows > 0 THEN positives / rows ELSE 0.0 END AS positive_share,
       CASE WHEN (CASE WHEN rows > 0 THEN positives / rows ELSE 0.0 END) > 0.8
              OR (CASE WHEN rows > 0 THEN positives / rows ELSE 0.0 END) < 0.2 THEN 'fail_imbalance'
            WHEN rows < 300 THEN 'fail_size' WHEN rows < 500 THEN 'warn_size' ELSE 'pass' END AS status
FROM g"""
