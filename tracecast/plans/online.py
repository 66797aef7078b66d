"""Jobs for the online monitor replayed in batch, and its decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecast.operators import online as ON
from tracecast.plans import measure
from tracecast.session import materialize, read_table, read_trace_lines
from tracecast.sources.trace import parse_trace_lenient


def trailing_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ON.trailing_metrics(parse_trace_lenient(read_trace_lines(spark, tables_dir), dedupe=False))


def trailing_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_ticks(spark, tables_dir).select(*ON.TICK_COLUMNS)


def online_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ON.online_features(materialize(trailing_ticks(spark, tables_dir), "ticks"))


def reroute_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ON.reroute_decisions(read_table(spark, tables_dir, "tick_scores"))


def apply_link_policy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ON.link_policy(read_table(spark, tables_dir, "tick_scores"))


def audit_live_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, false alarms, misses and warning time of the live scores, per run."""
    return ON.audit_alarms(read_table(spark, tables_dir, "tick_scores"), measure.congested_seconds_job(spark, tables_dir))


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the live predictor is fed, compared with the labelled rows its model learned from."""
    return ON.feature_drift(online_features_job(spark, tables_dir), read_table(spark, tables_dir, "congestion_samples"))


# --- Reference SQL (DuckDB dialect) ------------------------------------------

TICKS_CTE = r"""
lines AS (
  SELECT DISTINCT ON (file_name, line_no) run_id, file_name, line_no, line FROM trace_lines
), tok AS (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM lines),
ev AS (
  SELECT run_id, t[1] AS event, CAST(TRY_CAST(t[2] AS DECIMAL(24,6)) * 1000000 AS BIGINT) AS t_us
  FROM tok
  WHERE len(t) >= 2 AND NOT starts_with(t[1], '#')
    AND regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
spread AS (
  SELECT run_id, event,
         unnest(range(greatest(CAST(ceil((t_us - 2000000) / 200000.0) AS BIGINT), 0),
                      CAST(floor((t_us - 1500000) / 200000.0) AS BIGINT) + 1)) AS k
  FROM ev
),
cnt AS (
  SELECT run_id, k, count(*) FILTER (WHERE event = '+') AS s, count(*) FILTER (WHERE event = 'r') AS r,
         count(*) FILTER (WHERE event = 'd') AS d
  FROM spread GROUP BY run_id, k
),
mx AS (
  SELECT run_id, CAST(floor((max(t_us) - 2000000) / 200000.0) AS BIGINT) AS kmax
  FROM ev GROUP BY run_id HAVING max(t_us) >= 2000000
),
grid AS (SELECT run_id, unnest(range(0, kmax + 1)) AS k FROM mx),
ticks AS (
  SELECT g.run_id, 2000000 + g.k * 200000 AS tick_us,
         coalesce(c.s, 0) AS packets_sent, coalesce(c.r, 0) AS packets_received, coalesce(c.d, 0) AS packets_dropped,
         CASE WHEN coalesce(c.s, 0) > 0 THEN coalesce(c.d, 0) / c.s * 100 ELSE 0.0 END AS packet_loss_rate,
         coalesce(c.r, 0) * 1000 / 1000000 AS throughput,
         least(100.0, coalesce(c.r, 0) * 1000 / 1000000 * 50) AS link_utilization,
         0.02 AS avg_delay
  FROM grid g LEFT JOIN cnt c USING (run_id, k)
)"""

TRAILING_METRICS_SQL = "WITH " + TICKS_CTE + """
SELECT run_id, tick_us, packets_sent, packets_received, packets_dropped, packet_loss_rate,
       throughput, link_utilization, CAST(avg_delay AS DOUBLE) AS avg_delay FROM ticks"""

ONLINE_FEATURES_SQL = "WITH " + TICKS_CTE + """
SELECT c.run_id, c.tick_us, p.throughput AS throughput_lag1, CAST(p.avg_delay AS DOUBLE) AS delay_lag1,
       p.packet_loss_rate AS loss_lag1, p.link_utilization AS utilization_lag1,
       (p.link_utilization + c.link_utilization) / 2.0 AS rolling_mean_util,
       c.link_utilization - p.link_utilization AS utilization_change
FROM ticks c JOIN ticks p ON p.run_id = c.run_id AND p.tick_us = c.tick_us - 200000"""

REROUTE_DECISIONS_SQL = """
SELECT run_id, min(tick_us) AS fired_tick_us, arg_min(score, tick_us) AS score,
       50 AS primary_cost, CAST(0.006 AS DOUBLE) AS send_interval_s
FROM tick_scores WHERE score > 0.4 GROUP BY run_id"""

APPLY_LINK_POLICY_SQL = """
SELECT DISTINCT run_id, tick_us, score,
       CASE WHEN score > 0.5 THEN 'reroute' ELSE 'keep' END AS action,
       CASE WHEN score > 0.5 THEN 50 ELSE 20 END AS delay_ms,
       CAST(2.0 AS DOUBLE) AS bandwidth_mbps
FROM tick_scores"""

AUDIT_LIVE_PREDICTIONS_SQL = f"""
WITH seconds AS ({measure.CONGESTED_SECONDS_SQL}),
ticks AS (SELECT DISTINCT run_id, tick_us, score, CAST(floor(tick_us / 1000000.0) AS BIGINT) + 1 AS window_idx FROM tick_scores),
judged AS (
  SELECT run_id, count(*) FILTER (WHERE score > 0.4 AND congestion = 1) AS hits,
         count(*) FILTER (WHERE score > 0.4 AND congestion = 0) AS false_alarms,
         count(*) FILTER (WHERE score <= 0.4 AND congestion = 1) AS misses,
         count(*) FILTER (WHERE score <= 0.4 AND congestion = 0) AS quiet
  FROM ticks JOIN seconds USING (run_id, window_idx) GROUP BY run_id
),
marks AS (
  SELECT run_id,
         (SELECT min(tick_us) FROM ticks t WHERE t.run_id = j.run_id AND score > 0.4) AS fired_tick_us,
         (SELECT min(s.window_idx) * 1000000 FROM seconds s WHERE s.run_id = j.run_id AND congestion = 1
            AND s.window_idx * 1000000 > (SELECT min(tick_us) FROM ticks t WHERE t.run_id = s.run_id)) AS onset_us
  FROM judged j
)
SELECT run_id, hits, false_alarms, misses, quiet, fired_tick_us, onset_us, onset_us - fired_tick_us AS lead_us
FROM judged JOIN marks USING (run_id)"""

FEATURE_DRIFT_SQL = f"""
WITH live AS (SELECT * EXCLUDE (run_id, tick_us) FROM ({ONLINE_FEATURES_SQL})),
fed AS (UNPIVOT live ON COLUMNS(*) INTO NAME feature VALUE v),
samples AS (SELECT {", ".join(ON.ONLINE_FEATURES)} FROM congestion_samples),
known AS (UNPIVOT samples ON COLUMNS(*) INTO NAME feature VALUE v),
t AS (SELECT feature, avg(v) AS m, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS sd,
             round(min(v), 6) AS lo, round(max(v), 6) AS hi FROM known GROUP BY feature)
SELECT feature, any_value(m) AS train_mean, avg(v) AS live_mean, (avg(v) - any_value(m)) / any_value(sd) AS shift,
       avg(CASE WHEN v IS NULL THEN NULL WHEN round(v, 6) < lo OR round(v, 6) > hi THEN 1.0 ELSE 0.0 END) AS outside_share
FROM t LEFT JOIN fed USING (feature) GROUP BY feature"""
