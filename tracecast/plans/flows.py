"""Jobs that report on the traffic in raw traces: flows, routes, queues and what a reroute changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecast.operators import flows as FL
from tracecast.operators.measure import ENDPOINT_CODES
from tracecast.operators.online import LATCH_THRESHOLD, reroute_decisions
from tracecast.plans.measure import ENDPOINT_CTE, PARSED_CTE
from tracecast.session import read_table, read_trace_lines
from tracecast.sources.trace import parse_trace_lines


def _trace(spark: SparkSession, tables_dir: str, events: str = "") -> DataFrame:
    return parse_trace_lines(read_trace_lines(spark, tables_dir), dedupe=False, events=events)


def flow_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each traffic flow sent, resent, delivered and lost, and how well it ran."""
    return FL.flow_report(_trace(spark, tables_dir, ENDPOINT_CODES))


def route_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which routes the delivered packets of each run took, to see whether traffic moved."""
    return FL.route_usage(_trace(spark, tables_dir, ENDPOINT_CODES))


def queue_buildup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when queues built up, next to the packets dropped there."""
    return FL.queue_buildup(_trace(spark, tables_dir))


def reroute_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss, delay and throughput before and after each reroute, beside the baseline run."""
    decisions = reroute_decisions(read_table(spark, tables_dir, "tick_scores"))
    return FL.reroute_effect(_trace(spark, tables_dir, ENDPOINT_CODES), read_table(spark, tables_dir, "run_pairs"), decisions)


# --- Reference SQL (DuckDB dialect) ------------------------------------------

FLOW_REPORT_SQL = "WITH " + ENDPOINT_CTE + """,
e AS (
  SELECT d.*, src_addr, dst_addr, packet_type, seq_num
  FROM delayed d JOIN parsed USING (file_name, line_no) WHERE kind IN ('sent', 'received')
),
flows AS (
  SELECT run_id, src_addr, dst_addr, packet_type,
         count(DISTINCT seq_num) FILTER (WHERE kind = 'sent') AS packets_sent,
         count(*) FILTER (WHERE kind = 'sent') AS sends,
         count(DISTINCT seq_num) FILTER (WHERE kind = 'received') AS delivered,
         max(t_us) FILTER (WHERE kind = 'received') - min(t_us) FILTER (WHERE kind = 'sent') AS lasted,
         CAST(sum(delay_us) AS DOUBLE) / (count(delay_us) * 1000) AS avg_delay_ms
  FROM e GROUP BY ALL
),
got AS (
  SELECT run_id, src_addr, dst_addr, packet_type, sum(bytes) AS bytes FROM (
    SELECT run_id, src_addr, dst_addr, packet_type, seq_num, max(size_bytes) AS bytes FROM e WHERE kind = 'received' GROUP BY ALL
  ) GROUP BY ALL
),
lost AS (
  SELECT run_id, src_addr, dst_addr, packet_type, count(*) AS lost FROM (
    SELECT run_id, src_addr, dst_addr, packet_type, seq_num FROM e WHERE kind = 'sent'
    EXCEPT SELECT run_id, src_addr, dst_addr, packet_type, seq_num FROM e WHERE kind = 'received'
  ) GROUP BY ALL
),
steps AS (
  SELECT run_id, src_addr, dst_addr, packet_type,
         abs(delay_us - lag(delay_us) OVER (PARTITION BY run_id, src_addr, dst_addr, packet_type ORDER BY t_us, delay_us)) AS step
  FROM e WHERE delay_us IS NOT NULL
),
jitter AS (SELECT run_id, src_addr, dst_addr, packet_type, CAST(sum(step) AS DOUBLE) / (count(step) * 1000) AS jitter_ms FROM steps GROUP BY ALL)
SELECT run_id, src_addr, dst_addr, packet_type, packets_sent, sends - packets_sent AS resends, delivered, coalesce(lost, 0) AS lost,
       CASE WHEN lasted > 0 THEN CAST(coalesce(bytes, 0) * 8 AS DOUBLE) / lasted ELSE 0.0 END AS goodput_mbps,
       coalesce(avg_delay_ms, 0.0) AS avg_delay_ms, coalesce(jitter_ms, 0.0) AS jitter_ms
FROM flows LEFT JOIN got USING (run_id, src_addr, dst_addr, packet_type)
  LEFT JOIN lost USING (run_id, src_addr, dst_addr, packet_type) LEFT JOIN jitter USING (run_id, src_addr, dst_addr, packet_type)"""

ROUTE_USAGE_SQL = "WITH RECURSIVE " + ENDPOINT_CTE + """,
hops AS (SELECT DISTINCT run_id, packet_id, from_node, to_node, t_us FROM parsed WHERE event = 'r'),
back AS (
  SELECT h.run_id, h.packet_id, h.from_node AS node, h.t_us AS at_us, p.from_node AS previous, p.t_us AS previous_us
  FROM (SELECT DISTINCT run_id, packet_id, from_node, t_us FROM hops) h
  JOIN hops p ON p.run_id = h.run_id AND p.packet_id = h.packet_id AND p.to_node = h.from_node AND p.t_us < h.t_us
  QUALIFY row_number() OVER (PARTITION BY h.run_id, h.packet_id, h.from_node, h.t_us ORDER BY p.t_us DESC, p.from_node) = 1
),
tracing AS (
  SELECT d.file_name, d.line_no, d.run_id, d.packet_id, d.t_us, delay_us, split_part(src_addr, '.', 1) AS source, to_node AS target,
         from_node AS node, d.t_us AS at_us, from_node || ' ' || to_node AS route
  FROM delayed d JOIN parsed USING (file_name, line_no) WHERE kind = 'received'
  UNION ALL
  SELECT file_name, line_no, t.run_id, t.packet_id, t_us, delay_us, source, target, previous, previous_us, previous || ' ' || route
  FROM tracing t JOIN back b ON b.run_id = t.run_id AND b.packet_id = t.packet_id AND b.node = t.node AND b.at_us = t.at_us
  WHERE t.node <> source
)
SELECT run_id, route, count(*) AS packets, count(*) / sum(count(*)) OVER (PARTITION BY run_id, source, target) AS share,
       min(t_us) AS first_us, max(t_us) AS last_us,
       coalesce(CAST(sum(delay_us) AS DOUBLE) / (count(delay_us) * 1000), 0.0) AS avg_delay_ms
FROM tracing WHERE node = source GROUP BY run_id, route, source, target"""

QUEUE_BUILDUP_SQL = "WITH " + PARSED_CTE + """,
starts AS (SELECT DISTINCT run_id, from_node, to_node, packet_id, t_us FROM parsed WHERE event IN ('+', 's')),
ended AS (
  SELECT e.run_id, e.from_node, e.to_node, e.packet_id, e.t_us AS stop, max(s.t_us) AS start
  FROM parsed e JOIN starts s ON s.run_id = e.run_id AND s.from_node = e.from_node AND s.to_node = e.to_node
    AND s.packet_id = e.packet_id AND s.t_us <= e.t_us
  WHERE e.event IN ('-', 'd') GROUP BY ALL
),
waits AS (SELECT run_id, from_node, to_node, packet_id, start, min(stop) AS stop FROM ended GROUP BY ALL HAVING min(stop) > start),
busy AS (
  SELECT *, unnest(range(CAST(floor(start / 1000000.0) AS BIGINT), CAST(floor((stop - 1) / 1000000.0) AS BIGINT) + 1)) AS second FROM waits
),
moments AS (SELECT DISTINCT run_id, from_node, to_node, second, greatest(start, second * 1000000) AS at_us FROM busy),
lengths AS (
  SELECT m.run_id, m.from_node, m.to_node, m.second, m.at_us, count(*) AS n
  FROM moments m JOIN busy b ON b.run_id = m.run_id AND b.from_node = m.from_node AND b.to_node = m.to_node
    AND b.second = m.second AND b.start <= m.at_us AND m.at_us < b.stop
  GROUP BY ALL
),
peaks AS (SELECT run_id, from_node, to_node, second, max(n) AS peak_queue FROM lengths GROUP BY ALL),
means AS (
  SELECT run_id, from_node, to_node, second,
         CAST(sum(least(stop, (second + 1) * 1000000) - greatest(start, second * 1000000)) AS DOUBLE) / 1000000 AS avg_queue
  FROM busy GROUP BY ALL
),
drops AS (
  SELECT run_id, from_node, to_node, CAST(floor(t_us / 1000000.0) AS BIGINT) AS second, count(*) AS dropped
  FROM parsed WHERE event = 'd' GROUP BY ALL
)
SELECT run_id, from_node, to_node, second, coalesce(peak_queue, 0) AS peak_queue, coalesce(avg_queue, 0.0) AS avg_queue,
       coalesce(dropped, 0) AS dropped
FROM peaks JOIN means USING (run_id, from_node, to_node, second) FULL JOIN drops USING (run_id, from_node, to_node, second)"""

REROUTE_EFFECT_SQL = "WITH " + ENDPOINT_CTE + f""",
fired AS (SELECT run_id, min(tick_us) AS fired_tick_us FROM tick_scores WHERE score > {LATCH_THRESHOLD} GROUP BY run_id),
pairs AS (SELECT pair_id, baseline_run_id, candidate_run_id, fired_tick_us FROM run_pairs JOIN fired ON run_id = candidate_run_id),
sides AS (
  SELECT pair_id, fired_tick_us, phase, side, run_id
  FROM (SELECT pair_id, fired_tick_us, 'baseline' AS side, baseline_run_id AS run_id FROM pairs
        UNION ALL SELECT pair_id, fired_tick_us, 'candidate', candidate_run_id FROM pairs),
       (VALUES ('before'), ('after')) AS p(phase)
),
ends_at AS (SELECT run_id, max(t_us) AS last_us FROM delayed GROUP BY run_id),
sums AS (
  SELECT pair_id, s.fired_tick_us, phase, side,
         CASE WHEN phase = 'before' THEN s.fired_tick_us ELSE any_value(last_us) - s.fired_tick_us END AS lasts,
         count(*) FILTER (WHERE kind = 'sent') AS sent, count(*) FILTER (WHERE kind = 'dropped') AS dropped,
         coalesce(sum(size_bytes) FILTER (WHERE kind = 'received'), 0) AS bytes, sum(delay_us) AS delay_us, count(delay_us) AS delays
  FROM sides s LEFT JOIN ends_at USING (run_id)
    LEFT JOIN delayed d ON d.run_id = s.run_id AND (d.t_us < s.fired_tick_us) = (phase = 'before')
  GROUP BY pair_id, s.fired_tick_us, phase, side
),
rates AS (
  SELECT pair_id, phase, fired_tick_us, side, CASE WHEN sent > 0 THEN dropped / sent * 100 ELSE 0.0 END AS loss_rate,
         CASE WHEN delays > 0 THEN CAST(delay_us AS DOUBLE) / (delays * 1000) ELSE 0.0 END AS delay_ms,
         CASE WHEN lasts > 0 THEN CAST(bytes * 8 AS DOUBLE) / lasts ELSE 0.0 END AS mbps
  FROM sums
)
SELECT b.pair_id, b.phase, b.fired_tick_us, b.loss_rate AS baseline_loss_rate, c.loss_rate AS candidate_loss_rate,
       b.delay_ms AS baseline_delay_ms, c.delay_ms AS candidate_delay_ms, b.mbps AS baseline_mbps, c.mbps AS candidate_mbps
FROM rates b JOIN rates c USING (pair_id, phase) WHERE b.side = 'baseline' AND c.side = 'candidate'"""
