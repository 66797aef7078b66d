"""Jobs that read raw traces and measure links.

Each job takes a session and the folder that holds the input tables
(``trace_lines.parquet``, ``sim_runs.parquet``, ...) and returns a DataFrame.
Jobs that must store their result write it below the session's checkpoint
folder and return the stored table.

The ``*_SQL`` constants state the same results in plain SQL over the input
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import os
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.operators.features import dedupe_windows
from tracecast.operators.links import congestion_episodes, link_report
from tracecast.operators.measure import (
    DEFAULT_CAPACITY_BPS,
    DELAY_THRESHOLD_S,
    ENDPOINT_CODES,
    LOSS_THRESHOLD,
    UTIL_THRESHOLD,
    count_lines,
    endpoint_events,
    hop_delays,
    label_congestion,
    measure_windows,
    packet_delays,
    throughput_series,
    unique_lines,
    window_counts,
    with_packet_delays,
)
from tracecast.session import checkpoint_root, join_dimension, read_table, read_trace_lines, work_path
from tracecast.sources.trace import (
    parse_trace_lenient,
    parse_trace_lines,
    quarantine_counts,
    read_runs,
    trace_line_quarantine,
)
from tracecast.sources.windows import WINDOW_SCHEMA, read_windows, store_windows


def _trace(spark: SparkSession, tables_dir: str, events: str = "") -> DataFrame:
    """Parsed events, not yet de-duplicated: each operator filters, then de-duplicates."""
    return parse_trace_lines(read_trace_lines(spark, tables_dir), dedupe=False, events=events)


def parse_trace_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed packet events from ``trace_lines``, one row per line."""
    return parse_trace_lines(read_trace_lines(spark, tables_dir))


def parse_trace_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event code and (possibly null) time of every non-comment line with two tokens."""
    return parse_trace_lenient(read_trace_lines(spark, tables_dir))


def trace_line_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines with reasons, stored as a quarantine table with per-run counts.

    Writes ``<out>/lines`` (the rejected lines) and ``<out>/counts`` (lines per
    run and reason), then returns the stored lines.
    """
    out = out_dir or work_path(spark, "quarantine")
    q = trace_line_quarantine(read_trace_lines(spark, tables_dir))
    q.write.mode("overwrite").parquet(os.path.join(out, "lines"))
    stored = spark.read.parquet(os.path.join(out, "lines"))
    quarantine_counts(stored).write.mode("overwrite").parquet(os.path.join(out, "counts"))
    return stored


def skipped_line_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the strict reader rejects, counted per run and reason: where captures need fixing."""
    return quarantine_counts(trace_line_quarantine(read_trace_lines(spark, tables_dir)))


def normalised_scenario(col: str = "scenario"):
    return F.lower(F.trim(F.col(col)))


def tag_runs_capacity(trace: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Event count, link capacity and normalised scenario of every run with events.

    Capacity falls back to 500 kbit/s when it is null or the run is not
    registered; a registered 0 stays 0.  Events are counted per run first, so the
    registry join sees one row per run.
    """
    per_run = count_lines(trace, ["run_id"], event_count=F.lit(True))
    runs = sim_runs.select(
        "run_id",
        F.col("capacity_bps").alias("_cap"),
        normalised_scenario().alias("scenario"),
        F.lit(True).alias("_registered"),
    )
    joined = join_dimension(per_run, runs, on=["run_id"], how="left")
    return joined.select(
        "run_id",
        "event_count",
        F.coalesce(F.col("_cap"), F.lit(DEFAULT_CAPACITY_BPS)).cast("bigint").alias("capacity_bps"),
        "scenario",
    )


def tag_runs_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_runs_capacity(_trace(spark, tables_dir), read_table(spark, tables_dir, "sim_runs"))


def endpoint_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_lines(endpoint_events(_trace(spark, tables_dir)))


def packet_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packet_delays(endpoint_events(_trace(spark, tables_dir)))


def hop_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hop_delays(_trace(spark, tables_dir))


def window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_counts(with_packet_delays(endpoint_events(_trace(spark, tables_dir))))


def throughput_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput_series(_trace(spark, tables_dir))


def measured_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics of every traced run, not yet stored."""
    return measure_windows(_trace(spark, tables_dir, ENDPOINT_CODES), read_table(spark, tables_dir, "sim_runs"))


def measure_link_windows_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measure every traced run, store the windows and report skipped lines per run.

    ``<out>/windows`` holds the window table, in which this measurement replaces all
    earlier ones; ``<out>/skipped`` holds the number of malformed lines per run and reason.
    Without ``out_dir`` each folder of tables has its own place below the checkpoint
    folder, the same in every call.  Returns the stored windows.
    """
    out = out_dir or os.path.join(checkpoint_root(spark), "tracecast", "link_windows", sha1(tables_dir.encode()).hexdigest())
    lines = read_trace_lines(spark, tables_dir)
    windows = measure_windows(parse_trace_lines(lines, dedupe=False, events=ENDPOINT_CODES), read_table(spark, tables_dir, "sim_runs"))
    store_windows(windows, os.path.join(out, "windows"), everything=True)
    quarantine_counts(trace_line_quarantine(lines)).write.mode("overwrite").parquet(os.path.join(out, "skipped"))
    return read_windows(spark, os.path.join(out, "windows"))


def remeasure_runs(spark: SparkSession, tables_dir: str, run_ids: list[int], path: str) -> DataFrame:
    """Measure single runs again into the window table at ``path`` and return the whole table.

    Only the lines of these runs are read.  Their old windows go, also if the new
    measurement finds none; all other runs keep theirs.
    """
    lines = read_trace_lines(spark, tables_dir).where(F.col("run_id").isin(run_ids))
    windows = measure_windows(parse_trace_lines(lines, dedupe=False, events=ENDPOINT_CODES), read_table(spark, tables_dir, "sim_runs"))
    store_windows(windows, path, spark.createDataFrame([(i,) for i in run_ids], "run_id bigint"))
    return read_windows(spark, path)


def measure_trace_files(spark: SparkSession, folder: str, manifest: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Measure the trace logs below ``folder``, given each file's run and its link's capacity.

    ``manifest`` has ``path``, ``run_id`` and ``capacity_bps`` (null: 500 kbit/s).  Writes
    ``<out>/windows`` and ``<out>/skipped`` like :func:`measure_link_windows_job` and returns
    the stored windows.
    """
    out = out_dir or work_path(spark, "trace_files")
    lines = read_runs(spark, folder, manifest)
    capacities = manifest.groupBy("run_id").agg(F.max("capacity_bps").alias("capacity_bps"))
    store_windows(measure_windows(parse_trace_lines(lines, dedupe=False, events=ENDPOINT_CODES), capacities, dedupe=False), os.path.join(out, "windows"), everything=True)
    quarantine_counts(trace_line_quarantine(lines)).write.mode("overwrite").parquet(os.path.join(out, "skipped"))
    return read_windows(spark, os.path.join(out, "windows"))


def all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of traced and of monitored links; where both have one, the monitored one counts."""
    monitored = dedupe_windows(read_table(spark, tables_dir, "link_windows"))
    traced = measured_windows(spark, tables_dir).join(monitored.select("run_id", "window_idx"), ["run_id", "window_idx"], "left_anti")
    return traced.unionByName(monitored.select(*traced.columns))


def congestion_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each traced or monitored link was congested, for how long and how badly."""
    return congestion_episodes(label_congestion(all_windows(spark, tables_dir)))


def bottleneck_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, loss and delay of every link of the traced runs, with each run's bottleneck marked."""
    return link_report(_trace(spark, tables_dir))


def congested_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which seconds of each traced run were congested."""
    labelled = label_congestion(measured_windows(spark, tables_dir))
    return labelled.select(
        "run_id", "window_idx", "link_utilization", "packet_loss_rate", "avg_delay", "congestion"
    )


# --- Reference SQL (DuckDB dialect) over the input tables -------------------

PARSED_CTE = r"""
lines AS (
  SELECT DISTINCT ON (file_name, line_no) run_id, file_name, line_no, line FROM trace_lines
),
tok AS (
  SELECT run_id, file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM lines
),
parsed AS (
  SELECT run_id, file_name, line_no, t[1] AS event,
         CAST(TRY_CAST(t[2] AS DECIMAL(24,6)) * 1000000 AS BIGINT) AS t_us,
         t[3] AS from_node, t[4] AS to_node, t[5] AS packet_type,
         TRY_CAST(t[6] AS BIGINT) AS size_bytes, t[7] AS flags, t[8] AS flow_id,
         t[9] AS src_addr, t[10] AS dst_addr, t[11] AS seq_num,
         coalesce(t[12], t[9] || '-' || t[10] || '-' || t[11]) AS packet_id
  FROM tok
  WHERE len(t) >= 11 AND NOT starts_with(t[1], '#')
    AND regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND regexp_full_match(t[6], '[+-]?[0-9]+') AND TRY_CAST(t[6] AS BIGINT) IS NOT NULL
)"""

ENDPOINT_CTE = PARSED_CTE + r""",
ends AS (
  SELECT file_name, line_no, run_id, t_us, packet_id, size_bytes,
         CASE WHEN event IN ('+', 's') AND from_node = split_part(src_addr, '.', 1) THEN 'sent'
              WHEN event = 'r' AND to_node = split_part(dst_addr, '.', 1) THEN 'received'
              WHEN event = 'd' THEN 'dropped' END AS kind
  FROM parsed
),
ev AS (SELECT * FROM ends WHERE kind IS NOT NULL),
delayed AS (
  SELECT ev.*,
         CASE WHEN kind = 'received' THEN t_us - (
           SELECT max(s.t_us) FROM ev s
           WHERE s.run_id = ev.run_id AND s.packet_id = ev.packet_id
             AND s.kind = 'sent' AND s.t_us < ev.t_us) END AS delay_us
  FROM ev
)"""

WINDOW_COUNTS_CTE = ENDPOINT_CTE + r""",
counts AS (
  SELECT run_id, CAST(floor(t_us / 1000000.0) AS BIGINT) AS window_idx,
         count(*) FILTER (WHERE kind = 'sent') AS sent,
         count(*) FILTER (WHERE kind = 'received') AS received,
         count(*) FILTER (WHERE kind = 'dropped') AS dropped,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE kind = 'received'), 0) AS BIGINT) AS bytes,
         CAST(coalesce(sum(delay_us), 0) AS BIGINT) AS delay_sum_us,
         count(delay_us) AS delay_count
  FROM delayed GROUP BY ALL
)"""

WINDOWS_CTE = WINDOW_COUNTS_CTE + f""",
cap AS (SELECT run_id, coalesce(capacity_bps, {DEFAULT_CAPACITY_BPS}) AS capacity_bps FROM sim_runs),
windows AS (
  SELECT c.run_id, c.window_idx, CAST(c.window_idx AS DOUBLE) AS time_window,
         c.sent AS packets_sent, c.received AS packets_received, c.dropped AS packets_dropped,
         CAST((2 * CAST(c.dropped AS HUGEINT) * 100 * 10000 + c.sent) // (2 * c.sent) AS DOUBLE) / 10000
           AS packet_loss_rate,
         CASE WHEN c.delay_count > 0 THEN
           CAST((2 * CAST(c.delay_sum_us AS HUGEINT) * 1000000 + c.delay_count * 1000000)
                // (2 * CAST(c.delay_count AS HUGEINT) * 1000000) AS DOUBLE) / 1000000
         ELSE 0.0 END AS avg_delay,
         CAST(c.bytes * 8 AS DOUBLE) / 1000000 AS throughput,
         CASE WHEN coalesce(k.capacity_bps, {DEFAULT_CAPACITY_BPS}) > 0 THEN
           CAST((2 * CAST(c.bytes AS HUGEINT) * 800 * 10000 + coalesce(k.capacity_bps, {DEFAULT_CAPACITY_BPS}))
                // (2 * coalesce(k.capacity_bps, {DEFAULT_CAPACITY_BPS})) AS DOUBLE) / 10000
         ELSE 0.0 END AS link_utilization
  FROM counts c LEFT JOIN cap k USING (run_id)
  WHERE c.sent > 0 AND c.bytes <> 0
)"""

PARSE_TRACE_LINES_SQL = "WITH " + PARSED_CTE + "\nSELECT * FROM parsed"

PARSE_TRACE_LENIENT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) run_id, file_name, line_no, line FROM trace_lines
), tok AS (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM lines)
SELECT run_id, file_name, line_no, t[1] AS event,
       CASE WHEN regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(TRY_CAST(t[2] AS DECIMAL(24,6)) * 1000000 AS BIGINT) END AS t_us
FROM tok WHERE len(t) >= 2 AND NOT starts_with(t[1], '#')
"""

TRACE_LINE_QUARANTINE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) run_id, file_name, line_no, line FROM trace_lines
), tok AS (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM lines),
r AS (
  SELECT run_id, file_name, line_no, line,
    CASE WHEN len(t) = 0 THEN 'blank'
         WHEN starts_with(t[1], '#') THEN 'comment'
         WHEN len(t) < 11 THEN 'short'
         WHEN NOT regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_time'
         WHEN NOT regexp_full_match(t[6], '[+-]?[0-9]+') OR TRY_CAST(t[6] AS BIGINT) IS NULL THEN 'bad_size'
    END AS reason
  FROM tok)
SELECT run_id, file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""

SKIPPED_LINE_COUNTS_SQL = (
    "WITH q AS (" + TRACE_LINE_QUARANTINE_SQL + ") SELECT run_id, reason, count(*) AS lines FROM q GROUP BY ALL"
)

TAG_RUNS_CAPACITY_SQL = "WITH " + PARSED_CTE + f""",
per AS (SELECT run_id, count(*) AS event_count FROM parsed GROUP BY run_id)
SELECT p.run_id, p.event_count,
       CAST(coalesce(s.capacity_bps, {DEFAULT_CAPACITY_BPS}) AS BIGINT) AS capacity_bps,
       lower(trim(s.scenario)) AS scenario
FROM per p LEFT JOIN sim_runs s USING (run_id)
"""

ENDPOINT_EVENTS_SQL = "WITH " + ENDPOINT_CTE + """
SELECT file_name, line_no, run_id, kind, t_us, packet_id, size_bytes FROM ev"""

PACKET_DELAYS_SQL = "WITH " + ENDPOINT_CTE + """
SELECT file_name, line_no, run_id, packet_id, t_us, delay_us FROM delayed WHERE delay_us IS NOT NULL"""

HOP_DELAYS_SQL = "WITH " + PARSED_CTE + """,
r AS (SELECT * FROM parsed WHERE event = 'r')
SELECT r.file_name, r.line_no, r.run_id, r.t_us, r.t_us - m.enq AS delay_us
FROM r JOIN LATERAL (
  SELECT max(p.t_us) AS enq FROM parsed p
  WHERE p.event = '+' AND p.run_id = r.run_id AND p.src_addr = r.src_addr
    AND p.dst_addr = r.dst_addr AND p.seq_num = r.seq_num AND p.t_us < r.t_us
) m ON TRUE
WHERE m.enq IS NOT NULL"""

WINDOW_COUNTS_SQL = "WITH " + WINDOW_COUNTS_CTE + "\nSELECT * FROM counts"

THROUGHPUT_SERIES_SQL = "WITH " + PARSED_CTE + """
SELECT run_id, CAST(floor(t_us / 1000000.0) AS BIGINT) AS second, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM parsed WHERE event = 'r' GROUP BY ALL"""

MEASURE_LINK_WINDOWS_SQL = "WITH " + WINDOWS_CTE + "\nSELECT * FROM windows"

CONGESTED_SECONDS_SQL = "WITH " + WINDOWS_CTE + """
SELECT run_id, window_idx, link_utilization, packet_loss_rate, avg_delay,
       CAST(link_utilization > 85.0 OR packet_loss_rate > 10.0 OR coalesce(avg_delay > 0.08, false) AS INTEGER)
         AS congestion
FROM windows"""

BOTTLENECK_LINKS_SQL = "WITH " + PARSED_CTE + """,
ev AS (SELECT *, event IN ('+', 's') AS queued FROM parsed WHERE event IN ('+', 's', 'r', 'd')),
timed AS (
  SELECT r.run_id, r.from_node, r.to_node, r.t_us - max(q.t_us) AS delay_us
  FROM ev r JOIN ev q ON q.queued AND q.t_us < r.t_us AND q.run_id = r.run_id AND q.from_node = r.from_node
    AND q.to_node = r.to_node AND q.src_addr = r.src_addr AND q.dst_addr = r.dst_addr AND q.seq_num = r.seq_num
  WHERE r.event = 'r' GROUP BY r.file_name, r.line_no, r.run_id, r.from_node, r.to_node, r.t_us
),
delays AS (SELECT run_id, from_node, to_node, sum(delay_us) AS total, count(*) AS n FROM timed GROUP BY ALL),
seconds AS (
  SELECT run_id, from_node, to_node, floor(t_us / 1000000.0) AS second, sum(size_bytes) AS bytes
  FROM ev WHERE event = 'r' GROUP BY ALL
),
peaks AS (SELECT run_id, from_node, to_node, max(bytes) AS bytes FROM seconds GROUP BY ALL),
links AS (
  SELECT run_id, from_node, to_node, count(*) FILTER (WHERE queued) AS enqueued,
         count(*) FILTER (WHERE event = 'r') AS received, count(*) FILTER (WHERE event = 'd') AS dropped
  FROM ev GROUP BY ALL
)
SELECT l.*, CASE WHEN enqueued > 0 THEN dropped / enqueued * 100 ELSE 0.0 END AS loss_rate,
       coalesce(CAST(total AS DOUBLE) / (n * 1000), 0.0) AS avg_delay_ms,
       coalesce(CAST(bytes * 8 AS DOUBLE) / 1000000, 0.0) AS peak_mbps,
       dropped > 0 AND dropped = max(dropped) OVER (PARTITION BY run_id) AS bottleneck
FROM links l LEFT JOIN delays USING (run_id, from_node, to_node) LEFT JOIN peaks USING (run_id, from_node, to_node)"""

ALL_WINDOWS_CTE = WINDOWS_CTE + """,
monitored AS (SELECT DISTINCT ON (run_id, window_idx) * FROM link_windows),
every_window AS (
  SELECT * FROM monitored
  UNION ALL BY NAME
  SELECT * FROM windows w WHERE NOT EXISTS (FROM monitored m WHERE m.run_id = w.run_id AND m.window_idx = w.window_idx)
)"""

CONGESTION_EPISODES_SQL = "WITH " + ALL_WINDOWS_CTE + f""",
hot AS (
  SELECT *, window_idx - row_number() OVER (PARTITION BY run_id ORDER BY window_idx) AS stretch FROM every_window
  WHERE coalesce(link_utilization > {UTIL_THRESHOLD}, false) OR coalesce(packet_loss_rate > {LOSS_THRESHOLD}, false)
     OR coalesce(avg_delay > {DELAY_THRESHOLD_S}, false)
)
SELECT run_id, min(window_idx) AS start_idx, max(window_idx) AS end_idx, count(*) AS seconds,
       CAST(sum(packets_dropped) AS BIGINT) AS packets_dropped, max(link_utilization) AS peak_utilization,
       max(packet_loss_rate) AS peak_loss_rate, max(avg_delay) AS peak_delay
FROM hot GROUP BY run_id, stretch"""
