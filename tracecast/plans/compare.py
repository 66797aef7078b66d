"""Jobs that summarise traced runs and compare baseline runs with candidates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracecast.operators import summary as SM
from tracecast.plans.measure import PARSED_CTE
from tracecast.session import join_dimension, materialize, read_table, read_trace_lines, work_path
from tracecast.sources.tables import write_table
from tracecast.sources.trace import parse_trace_lenient, parse_trace_lines


def _summary(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    lines = read_trace_lines(spark, tables_dir) if lines is None else lines
    return SM.run_summary(parse_trace_lines(lines, dedupe=False))


def _nominal(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    lines = read_trace_lines(spark, tables_dir) if lines is None else lines
    return SM.nominal_summary(parse_trace_lenient(lines, dedupe=False))


def _paired_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace lines of the runs some pair compares, cut before any parsing.

    A semi join on the pairs' run ids: the id list is one distinct over the
    request table, which Spark broadcasts when its size estimate is under the
    broadcast threshold; past it the join stays a shuffle join.
    """
    ids = SM.paired_run_ids(read_table(spark, tables_dir, "run_pairs"))
    return join_dimension(read_trace_lines(spark, tables_dir), ids, on=["run_id"], how="left_semi")


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir)


def nominal_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _nominal(spark, tables_dir)


def scenario_kpi_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.scenario_kpis(_summary(spark, tables_dir), read_table(spark, tables_dir, "sim_runs"))


def _compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = _summary(spark, tables_dir, _paired_lines(spark, tables_dir))
    return SM.compare_runs(summary, read_table(spark, tables_dir, "run_pairs"))


def compare_routing_runs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graded comparison per requested pair; the seven-metric report is written as headed CSV."""
    out = out_dir or work_path(spark, "comparison")
    compared = materialize(_compared(spark, tables_dir), "compared")
    write_table(SM.comparison_report(compared), os.path.join(out, "report"), "csv")
    return compared.select(*SM.COMPARED_COLUMNS)


def comparison_report_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.comparison_report(_compared(spark, tables_dir))


def nominal_comparison_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count-only report per pair, written as headed CSV and returned."""
    out = out_dir or work_path(spark, "nominal_report")
    nominal = _nominal(spark, tables_dir, _paired_lines(spark, tables_dir))
    report = SM.nominal_report(nominal, read_table(spark, tables_dir, "run_pairs"))
    write_table(report, os.path.join(out, "report"), "csv")
    return spark.read.schema(report.schema).option("header", True).csv(os.path.join(out, "report"))


# --- Reference SQL (DuckDB dialect) ------------------------------------------

SUMMARY_CTE = PARSED_CTE + """,
hop AS (
  SELECT r.run_id, r.t_us - (
    SELECT max(p.t_us) FROM parsed p
    WHERE p.event = '+' AND p.run_id = r.run_id AND p.src_addr = r.src_addr
      AND p.dst_addr = r.dst_addr AND p.seq_num = r.seq_num AND p.t_us < r.t_us) AS delay_us
  FROM parsed r WHERE r.event = 'r'
),
hd AS (SELECT run_id, sum(delay_us) AS dsum, count(delay_us) AS dcount FROM hop GROUP BY run_id),
tp AS (
  SELECT run_id, sum(b) AS bytes, count(*) AS secs FROM (
    SELECT run_id, floor(t_us / 1000000.0) AS s, sum(size_bytes) AS b FROM parsed WHERE event = 'r' GROUP BY ALL)
  GROUP BY run_id
),
cnt AS (
  SELECT run_id, count(*) FILTER (WHERE event = '+') AS packets_sent,
         count(*) FILTER (WHERE event = 'r') AS packets_received,
         count(*) FILTER (WHERE event = 'd') AS packets_dropped
  FROM parsed GROUP BY run_id
),
summary AS (
  SELECT c.run_id, c.packets_sent, c.packets_received, c.packets_dropped,
         CASE WHEN c.packets_sent > 0 THEN c.packets_dropped / c.packets_sent ELSE 0.0 END * 100.0 AS loss_rate,
         CASE WHEN c.packets_sent > 0 THEN c.packets_received / c.packets_sent ELSE 0.0 END * 100.0 AS delivery_rate,
         CASE WHEN coalesce(h.dcount, 0) > 0 THEN h.dsum / h.dcount / 1000.0 ELSE 0.0 END AS avg_delay_ms,
         CASE WHEN coalesce(t.secs, 0) > 0 THEN (t.bytes * 8) / (t.secs * 1000000) ELSE 0.0 END AS throughput_mbps
  FROM cnt c LEFT JOIN hd h USING (run_id) LEFT JOIN tp t USING (run_id)
)"""

RUN_SUMMARY_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

SCENARIO_KPI_SUMMARY_SQL = "WITH " + SUMMARY_CTE + """
SELECT lower(trim(r.scenario)) AS scenario, count(*) AS runs, avg(s.loss_rate) AS mean_loss_rate,
       avg(s.delivery_rate) AS mean_delivery_rate, avg(s.avg_delay_ms) AS mean_avg_delay_ms,
       avg(s.throughput_mbps) AS mean_throughput_mbps, CAST(sum(s.packets_dropped) AS BIGINT) AS total_dropped
FROM summary s JOIN sim_runs r USING (run_id) GROUP BY 1"""

_RED = "CASE WHEN CAST(b.{m} AS DOUBLE) > 0 THEN (CAST(b.{m} AS DOUBLE) - c.{m}) / CAST(b.{m} AS DOUBLE) * 100.0 ELSE 0.0 END"
_GAIN = "CASE WHEN b.{m} > 0 THEN (c.{m} - b.{m}) / b.{m} * 100.0 ELSE 0.0 END"

COMPARED_CTE = SUMMARY_CTE + f""",
zs AS (SELECT 0 AS packets_sent),
pp AS (SELECT pair_id, baseline_run_id, candidate_run_id FROM run_pairs WHERE candidate_run_id IS NOT NULL),
j AS (
  SELECT pp.*,
    coalesce(b.packets_sent, 0) AS b_packets_sent, coalesce(c.packets_sent, 0) AS c_packets_sent,
    coalesce(b.packets_received, 0) AS b_packets_received, coalesce(c.packets_received, 0) AS c_packets_received,
    coalesce(b.packets_dropped, 0) AS b_packets_dropped, coalesce(c.packets_dropped, 0) AS c_packets_dropped,
    coalesce(b.loss_rate, 0) AS b_loss_rate, coalesce(c.loss_rate, 0) AS c_loss_rate,
    coalesce(b.avg_delay_ms, 0) AS b_avg_delay_ms, coalesce(c.avg_delay_ms, 0) AS c_avg_delay_ms,
    coalesce(b.throughput_mbps, 0) AS b_throughput_mbps, coalesce(c.throughput_mbps, 0) AS c_throughput_mbps,
    coalesce(b.delivery_rate, 0) AS b_delivery_rate, coalesce(c.delivery_rate, 0) AS c_delivery_rate
  FROM pp LEFT JOIN summary b ON b.run_id = pp.baseline_run_id LEFT JOIN summary c ON c.run_id = pp.candidate_run_id
),
cmp AS (
  SELECT *,
    CASE WHEN CAST(b_packets_dropped AS DOUBLE) > 0 THEN (CAST(b_packets_dropped AS DOUBLE) - c_packets_dropped)
         / CAST(b_packets_dropped AS DOUBLE) * 100.0 ELSE 0.0 END AS drop_reduction,
    CASE WHEN b_loss_rate > 0 THEN (b_loss_rate - c_loss_rate) / b_loss_rate * 100.0 ELSE 0.0 END AS loss_reduction,
    CASE WHEN b_avg_delay_ms > 0 THEN (b_avg_delay_ms - c_avg_delay_ms) / b_avg_delay_ms * 100.0 ELSE 0.0 END
      AS delay_reduction,
    CASE WHEN b_throughput_mbps > 0 THEN (c_throughput_mbps - b_throughput_mbps) / b_throughput_mbps * 100.0
         ELSE 0.0 END AS throughput_gain,
    CASE WHEN b_delivery_rate > 0 THEN (c_delivery_rate - b_delivery_rate) / b_delivery_rate * 100.0
         ELSE 0.0 END AS delivery_gain
  FROM j
)"""

COMPARE_ROUTING_RUNS_SQL = "WITH " + COMPARED_CTE + """
SELECT pair_id, baseline_run_id, candidate_run_id, drop_reduction, loss_reduction, delay_reduction,
       throughput_gain, delivery_gain, (drop_reduction + loss_reduction + delay_reduction) / 3.0 AS average,
       CASE WHEN (drop_reduction + loss_reduction + delay_reduction) / 3.0 > 10 THEN 'SIGNIFICANT'
            WHEN (drop_reduction + loss_reduction + delay_reduction) / 3.0 > 5 THEN 'MODERATE'
            WHEN (drop_reduction + loss_reduction + delay_reduction) / 3.0 > 0 THEN 'SLIGHT' ELSE 'NO' END AS verdict
FROM cmp"""

COMPARISON_REPORT_ROWS_SQL = "WITH " + COMPARED_CTE + """
SELECT pair_id, 'packets_sent' AS metric, CAST(b_packets_sent AS DOUBLE) AS baseline,
       CAST(c_packets_sent AS DOUBLE) AS candidate, CAST(NULL AS DOUBLE) AS improvement FROM cmp
UNION ALL SELECT pair_id, 'packets_received', b_packets_received, c_packets_received, NULL FROM cmp
UNION ALL SELECT pair_id, 'packets_dropped', b_packets_dropped, c_packets_dropped, drop_reduction FROM cmp
UNION ALL SELECT pair_id, 'loss_rate', b_loss_rate, c_loss_rate, loss_reduction FROM cmp
UNION ALL SELECT pair_id, 'avg_delay_ms', b_avg_delay_ms, c_avg_delay_ms, delay_reduction FROM cmp
UNION ALL SELECT pair_id, 'throughput_mbps', b_throughput_mbps, c_throughput_mbps, throughput_gain FROM cmp
UNION ALL SELECT pair_id, 'delivery_rate', b_delivery_rate, c_delivery_rate, delivery_gain FROM cmp"""

NOMINAL_CTE = r"""
lines AS (
  SELECT DISTINCT ON (file_name, line_no) run_id, file_name, line_no, line FROM trace_lines
), tok AS (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM lines),
len AS (SELECT run_id, t[1] AS event FROM tok WHERE len(t) >= 2 AND NOT starts_with(t[1], '#')),
c AS (
  SELECT run_id, count(*) FILTER (WHERE event = '+') AS sent, count(*) FILTER (WHERE event = 'r') AS received,
         count(*) FILTER (WHERE event = 'd') AS dropped
  FROM len GROUP BY run_id),
nominal AS (
  SELECT run_id, sent, received, dropped,
    CASE WHEN sent > 0 THEN CAST((2 * CAST(dropped AS HUGEINT) * 100 * 100 + sent) // (2 * sent) AS DOUBLE) / 100
         ELSE 0.0 END AS loss_rate,
    CAST((2 * CAST(received AS HUGEINT) * 8000 * 100 + 15000000) // (2 * 15000000) AS DOUBLE) / 100
      AS throughput_mbps,
    CASE WHEN received > 0 THEN CAST((2 * CAST(15000 AS HUGEINT) * 100 + received) // (2 * received) AS DOUBLE) / 100
         ELSE 0.0 END AS ms_per_receive
  FROM c)"""

NOMINAL_SUMMARY_SQL = "WITH " + NOMINAL_CTE + "\nSELECT * FROM nominal"

NOMINAL_COMPARISON_REPORT_SQL = "WITH " + NOMINAL_CTE + """,
pp AS (SELECT pair_id, baseline_run_id, candidate_run_id FROM run_pairs WHERE candidate_run_id IS NOT NULL),
j AS (SELECT pp.pair_id, b.dropped AS bd, c.dropped AS cd, b.loss_rate AS bl, c.loss_rate AS cl,
             b.throughput_mbps AS bt, c.throughput_mbps AS ct, b.ms_per_receive AS bm, c.ms_per_receive AS cm
      FROM pp LEFT JOIN nominal b ON b.run_id = pp.baseline_run_id LEFT JOIN nominal c ON c.run_id = pp.candidate_run_id)
SELECT pair_id, 'packets_dropped' AS metric, round(CAST(coalesce(bd, 0) AS DOUBLE), 2) AS baseline,
       round(CAST(coalesce(cd, 0) AS DOUBLE), 2) AS candidate FROM j
UNION ALL SELECT pair_id, 'loss_rate', round(coalesce(bl, 0), 2), round(coalesce(cl, 0), 2) FROM j
UNION ALL SELECT pair_id, 'throughput_mbps', round(coalesce(bt, 0), 2), round(coalesce(ct, 0), 2) FROM j
UNION ALL SELECT pair_id, 'ms_per_receive', round(coalesce(bm, 0), 2), round(coalesce(cm, 0), 2) FROM j"""
