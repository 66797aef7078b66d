"""From packet events to per-second link metrics.

The chain is ``endpoint_events -> packet_delays -> window_counts ->
window_metrics -> label_congestion``.  Delays are a backward as-of match done
with one sorted window per packet key and one-second slice: the key spreads a
run over many tasks, so a single huge capture does not land on one executor.
The match also drops re-shipped copies of trace lines, collapsing them in each
task before any shuffle, so its input need not be de-duplicated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecast.functions.expr import count_when, node_of, ratio, round_ratio, second_of
from tracecast.session import join_dimension

# Capacity assumed for runs with no registered capacity, in bit/s.
DEFAULT_CAPACITY_BPS = 500_000
# Congestion thresholds: utilization (%), loss (%), mean delay (s).
UTIL_THRESHOLD = 85.0
LOSS_THRESHOLD = 10.0
DELAY_THRESHOLD_S = 0.08

SENT, RECEIVED, DROPPED = "sent", "received", "dropped"


def unique_lines(rows: DataFrame) -> DataFrame:
    """One row per trace line ``(file_name, line_no)``; re-shipped copies are identical rows.

    Because copies are identical, count-only operators filter first and
    de-duplicate after, so only the rows they keep cross the network.  Partial
    aggregation collapses copies inside each task before the shuffle.  The
    as-of matches (:func:`latest_earlier`) call it themselves.
    """
    return rows.dropDuplicates(["file_name", "line_no"])


# A 64-bit number records which of 2 ** 6 successive lines of a file are present.
BLOCK_POWER = 6


def count_lines(rows: DataFrame, keys: list[str], **kinds: Column) -> DataFrame:
    """For each group of ``keys``, how many different trace lines are of each kind (a condition).

    Copies of a line are identical, so they set the same bit of their block of lines and
    count once.  One row per block is kept in memory and shuffled instead of one per line.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("line_no", F.lit(2**BLOCK_POWER)).cast("int"))
    block = F.shiftright("line_no", BLOCK_POWER).alias("_block")
    blocks = rows.groupBy(*keys, "file_name", block).agg(*[F.bit_or(F.when(kind, bit)).alias(name) for name, kind in kinds.items()])
    return blocks.groupBy(*keys).agg(*[F.coalesce(F.sum(F.bit_count(name)), F.lit(0)).cast("bigint").alias(name) for name in kinds])


# Codes of the events that :func:`endpoint_events` looks at.
ENDPOINT_CODES = "+srd"


def endpoint_events(trace: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Keep end-to-end events only and name their kind; ``also`` names further trace columns to keep.

    ``sent``: ``+`` or ``s`` leaving the node of ``src_addr``; ``received``: ``r``
    arriving at the node of ``dst_addr``; ``dropped``: any ``d``.  Forwarding
    hops, dequeues and unknown codes are discarded.
    """
    ev = F.col("event")
    kind = (
        F.when(ev.isin("+", "s") & (F.col("from_node") == node_of(F.col("src_addr"))), F.lit(SENT))
        .when((ev == "r") & (F.col("to_node") == node_of(F.col("dst_addr"))), F.lit(RECEIVED))
        .when(ev == "d", F.lit(DROPPED))
    )
    return (
        trace.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("file_name", "line_no", "run_id", "kind", "t_us", "packet_id", "size_bytes", *also)
    )


# Time slice for the as-of match.  A packet key's events are matched within
# each slice by a sorted window and across slices through a per-slice maximum,
# so even a key that recurs through a whole run is spread over many tasks.
ASOF_SLICE_US = 1_000_000


LINE_KEY = ["file_name", "line_no"]


def latest_earlier(rows: DataFrame, key: list[str], is_candidate, slice_us: int = ASOF_SLICE_US, dedupe: bool = True):
    """Add ``_latest``: the largest ``t_us`` strictly before each row among candidate rows of its key.

    The match is split by time slice.  Inside a slice a window sorted by time
    finds the latest earlier candidate; across slices a small table of the
    latest candidate per (key, slice) is prefix-maximised over the key's
    slices and joined back.  Work per window partition is bounded by the
    events of one key in one slice, and by the number of slices a key spans.

    With ``dedupe`` the rows may hold re-shipped copies of a trace line and
    the result keeps one row per line.  Copies are removed before the window
    by an aggregation on the line key, whose partial step collapses them in
    each task before any shuffle: even a line copied so often that it makes up
    a large share of the input reaches the window as one row.  The per-slice
    maximum reads the rows as they are, because a maximum does not change
    when a value repeats; it is a narrow pass (key, time, candidate flag)
    combined map-side, so its shuffle carries one row per key, slice and
    task.  Reading the source twice costs less than writing every row to
    shared storage and reading it back.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col("t_us") / F.lit(slice_us)).cast("bigint")).withColumn(
        "_cand", F.when(is_candidate, F.col("t_us"))
    )
    events = unique_lines(sliced) if dedupe else sliced
    within = Window.partitionBy(*key, "_slice").orderBy("t_us").rangeBetween(Window.unboundedPreceding, -1)
    local = events.withColumn("_in_slice", F.max("_cand").over(within))
    per_slice = sliced.groupBy(*key, "_slice").agg(F.max("_cand").alias("_slice_max"))
    before = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Most keys live inside one slice and have no earlier slice to carry over;
    # only keys that cross slices (resends, slice boundaries) are joined back.
    prior = per_slice.select(*key, "_slice", F.max("_slice_max").over(before).alias("_prior")).where(
        F.col("_prior").isNotNull()
    )
    joined = local.join(prior, [*key, "_slice"], "left")
    return joined.withColumn("_latest", F.greatest("_in_slice", "_prior")).drop(
        "_slice", "_cand", "_in_slice", "_prior"
    )


def with_packet_delays(endpoints: DataFrame, dedupe: bool = True) -> DataFrame:
    """Add ``delay_us`` to received events: time since the latest earlier send of the packet.

    A resend replaces an earlier send, a send may serve several receives, and a
    receive with no earlier send keeps a null delay.  Ties in time never match
    (the send must be strictly earlier), so file order does not matter.  With
    ``dedupe`` the result holds one row per trace line (see :func:`latest_earlier`).
    """
    matched = latest_earlier(endpoints, ["run_id", "packet_id"], F.col("kind") == SENT, dedupe=dedupe)
    return matched.withColumn(
        "delay_us", F.when(F.col("kind") == RECEIVED, F.col("t_us") - F.col("_latest"))
    ).drop("_latest")


def packet_delays(endpoints: DataFrame) -> DataFrame:
    """One row per received event matched to an earlier send, with its delay."""
    return (
        with_packet_delays(endpoints)
        .where(F.col("delay_us").isNotNull())
        .select("file_name", "line_no", "run_id", "packet_id", "t_us", "delay_us")
    )


HOP_KEY = ["run_id", "src_addr", "dst_addr", "seq_num"]


def hop_events(trace: DataFrame, events: tuple[str, ...] | None = ("+", "r")) -> DataFrame:
    """``events`` rows, one per trace line, each ``r`` with ``delay_us`` since the latest earlier ``+``.

    The key is ``(run_id, src_addr, dst_addr, seq_num)`` and every hop counts,
    so a packet forwarded three times yields three hop delays.  Other event
    codes in ``events`` (such as ``d``; None: all) ride along with a null delay,
    so one pass serves both the per-hop counts and the delays.
    """
    rows = trace if events is None else trace.where(F.col("event").isin(*events))
    matched = latest_earlier(rows, HOP_KEY, F.col("event") == "+")
    return matched.withColumn(
        "delay_us", F.when(F.col("event") == "r", F.col("t_us") - F.col("_latest"))
    ).drop("_latest")


def hop_delays(trace: DataFrame) -> DataFrame:
    """Per-hop latency: each ``r`` minus the latest earlier ``+`` of the same packet key."""
    return (
        hop_events(trace)
        .where(F.col("delay_us").isNotNull())
        .select("file_name", "line_no", "run_id", "t_us", "delay_us")
    )


def window_counts(endpoints_with_delays: DataFrame, window_s: int = 1) -> DataFrame:
    """Tumbling-window totals per run of sends, receives, drops, bytes and delays.

    ``window_idx = floor(t_us / window)``; a delay belongs to its receive's
    window.  Partial aggregation runs before the shuffle, so only one row per
    window and task crosses the network.
    """
    e = endpoints_with_delays
    kind = F.col("kind")
    window_us = window_s * 1_000_000
    return e.groupBy(
        "run_id", F.floor(F.col("t_us") / F.lit(window_us)).cast("bigint").alias("window_idx")
    ).agg(
        count_when(kind == SENT).alias("sent"),
        count_when(kind == RECEIVED).alias("received"),
        count_when(kind == DROPPED).alias("dropped"),
        F.coalesce(F.sum(F.when(kind == RECEIVED, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("delay_us"), F.lit(0)).cast("bigint").alias("delay_sum_us"),
        F.count("delay_us").alias("delay_count"),
    )


def active_windows(counts: DataFrame) -> DataFrame:
    """Drop windows that sent nothing or received no bytes (outages vanish too)."""
    return counts.where((F.col("sent") > 0) & (F.col("bytes") > 0))


def run_capacities(sim_runs: DataFrame) -> DataFrame:
    """``run_id, capacity_bps`` of registered runs, the default filling nulls."""
    return sim_runs.select(
        "run_id",
        F.coalesce(F.col("capacity_bps"), F.lit(DEFAULT_CAPACITY_BPS)).cast("bigint").alias("capacity_bps"),
    )


def window_metrics(counts: DataFrame, sim_runs: DataFrame, window_s: int = 1) -> DataFrame:
    """Per-window link metrics from active window counts.

    loss % (4 dp), mean delay s (6 dp, 0 without samples), throughput Mbit/s
    (6 dp) and utilization % of capacity (4 dp, 0 when capacity is not
    positive).  All rounding is half up in integers.  Unregistered runs and
    runs with a null capacity use 500 kbit/s.
    """
    active = active_windows(counts)
    with_cap = join_dimension(active, run_capacities(sim_runs), on=["run_id"], how="left").withColumn(
        "capacity_bps", F.coalesce(F.col("capacity_bps"), F.lit(DEFAULT_CAPACITY_BPS))
    )
    bits = F.col("bytes") * F.lit(8)
    cap = F.col("capacity_bps")
    return with_cap.select(
        "run_id",
        "window_idx",
        (F.col("window_idx") * F.lit(window_s)).cast("double").alias("time_window"),
        F.col("sent").alias("packets_sent"),
        F.col("received").alias("packets_received"),
        F.col("dropped").alias("packets_dropped"),
        round_ratio(F.col("dropped") * F.lit(100), F.col("sent"), 4).alias("packet_loss_rate"),
        F.coalesce(
            round_ratio(F.col("delay_sum_us"), F.col("delay_count") * F.lit(1_000_000), 6), F.lit(0.0)
        ).alias("avg_delay"),
        round_ratio(bits, F.lit(window_s * 1_000_000), 6).alias("throughput"),
        F.when(cap > 0, round_ratio(bits * F.lit(100), cap * F.lit(window_s), 4))
        .otherwise(F.lit(0.0))
        .alias("link_utilization"),
    )


def congestion_flag(
    util: float = UTIL_THRESHOLD, loss: float = LOSS_THRESHOLD, delay_s: float = DELAY_THRESHOLD_S
):
    """1 when any metric is strictly above its threshold, else 0; a null is never above."""
    def above(name: str, limit: float):
        return F.coalesce(F.col(name) > F.lit(float(limit)), F.lit(False))

    hit = above("link_utilization", util) | above("packet_loss_rate", loss) | above("avg_delay", delay_s)
    return hit.cast("int")


def label_congestion(
    windows: DataFrame,
    util: float = UTIL_THRESHOLD,
    loss: float = LOSS_THRESHOLD,
    delay_s: float = DELAY_THRESHOLD_S,
) -> DataFrame:
    """Add the integer ``congestion`` label to window metrics."""
    return windows.withColumn("congestion", congestion_flag(util, loss, delay_s))


def throughput_series(trace: DataFrame) -> DataFrame:
    """Bytes received per whole second of each run, over all hops; silent seconds are absent."""
    return (
        unique_lines(trace.where(F.col("event") == "r"))
        .groupBy("run_id", second_of(F.col("t_us")).alias("second"))
        .agg(F.sum("size_bytes").cast("bigint").alias("bytes"))
    )


def measure_windows(trace: DataFrame, sim_runs: DataFrame, window_s: int = 1, dedupe: bool = True) -> DataFrame:
    """The full measurement: parsed trace and run registry to window metrics.

    Without ``dedupe`` every row of ``trace`` is an event of its own.
    """
    counts = window_counts(with_packet_delays(endpoint_events(trace), dedupe), window_s)
    return window_metrics(counts, sim_runs, window_s)


__all__ = [
    "active_windows",
    "congestion_flag",
    "endpoint_events",
    "hop_delays",
    "hop_events",
    "label_congestion",
    "measure_windows",
    "packet_delays",
    "ratio",
    "run_capacities",
    "throughput_series",
    "window_counts",
    "window_metrics",
    "with_packet_delays",
]
