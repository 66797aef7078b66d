"""The online monitor, replayed in batch: trailing tick counts, online features,
scores, the reroute latch and the link policy.

A tick fires every 200 ms of run time from 2.0 s on and looks back half a
second, both ends included.  Each event therefore belongs to at most three
ticks; it is copied to those ticks and counted with an ordinary partial
aggregation.  Ticks with no events still appear, filled from a per-run grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecast.operators.measure import count_lines

TICK_EVERY_US = 200_000
TICK_WIDTH_US = 500_000
FIRST_TICK_US = 2_000_000
# Ticks per grid chunk when filling empty ticks, so a very long run is spread
# over many tasks.
GRID_CHUNK = 4096
# Constant delay the online monitor reports, in seconds.
ONLINE_DELAY_S = 0.02
# Reroute latch: threshold, new primary-link cost and sender interval.
LATCH_THRESHOLD = 0.4
REROUTE_COST = 50
REROUTE_SEND_INTERVAL_S = 0.006
# Link policy: threshold and the primary-link delays it chooses between.
POLICY_THRESHOLD = 0.5
POLICY_DELAY_HIGH_MS = 50
POLICY_DELAY_LOW_MS = 20
POLICY_BANDWIDTH_MBPS = 2.0

TICK_COLUMNS = [
    "run_id",
    "tick_us",
    "packets_sent",
    "packets_received",
    "packets_dropped",
    "packet_loss_rate",
    "throughput",
    "link_utilization",
    "avg_delay",
]
ONLINE_FEATURES = [
    "throughput_lag1",
    "delay_lag1",
    "loss_lag1",
    "utilization_lag1",
    "rolling_mean_util",
    "utilization_change",
]


def _tick_index_range(t_us):
    """First and last tick index whose window ``[tick - width, tick]`` holds ``t_us``."""
    lo = F.ceil((t_us - F.lit(FIRST_TICK_US)) / F.lit(float(TICK_EVERY_US))).cast("bigint")
    hi = F.floor((t_us + F.lit(TICK_WIDTH_US - FIRST_TICK_US)) / F.lit(float(TICK_EVERY_US))).cast("bigint")
    return F.greatest(lo, F.lit(0).cast("bigint")), hi


def tick_counts(events: DataFrame) -> DataFrame:
    """All-hop ``+``/``r``/``d`` counts per run and tick index, for ticks that saw an event.

    Copies of a trace line count once; without ``line_no`` every row is an event of its own.
    Events that belong to the same ticks are counted together before they are copied to each.
    """
    if "line_no" not in events.columns:
        events = events.select("*", F.lit("").alias("file_name"), F.monotonically_increasing_id().alias("line_no"))
    ev = F.col("event")
    lo, hi = _tick_index_range(F.col("t_us"))
    timed = events.select("run_id", "file_name", "line_no", "event", lo.alias("first"), hi.alias("last")).where("last >= first")
    counts = count_lines(timed, ["run_id", "first", "last"], packets_sent=ev == "+", packets_received=ev == "r", packets_dropped=ev == "d")
    spread = counts.select("*", F.explode(F.sequence("first", "last")).alias("k"))
    return spread.groupBy("run_id", "k").agg(*[F.sum(c).alias(c) for c in ("packets_sent", "packets_received", "packets_dropped")])


def tick_grid(events: DataFrame) -> DataFrame:
    """Every tick index of each run, up to the last tick at or before its latest event."""
    last = (
        events.where(F.col("t_us").isNotNull())
        .groupBy("run_id")
        .agg(F.max("t_us").alias("_max"))
        .where(F.col("_max") >= FIRST_TICK_US)
        .select("run_id", F.floor((F.col("_max") - F.lit(FIRST_TICK_US)) / F.lit(float(TICK_EVERY_US))).cast("bigint").alias("_kmax"))
    )
    chunks = last.select(
        "run_id", "_kmax", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_kmax") / GRID_CHUNK).cast("bigint"))).alias("_c")
    ).repartition("run_id", "_c")
    start = F.col("_c") * F.lit(GRID_CHUNK)
    end = F.least(start + F.lit(GRID_CHUNK - 1), F.col("_kmax"))
    return chunks.select("run_id", F.explode(F.sequence(start, end)).alias("k"))


def tick_metrics(counts: DataFrame) -> DataFrame:
    """Online metrics from tick counts: loss %, Mbit/s at 1000 bytes a packet, capped utilization."""
    sent, recv, drop = F.col("packets_sent"), F.col("packets_received"), F.col("packets_dropped")
    throughput = recv * F.lit(1000) / F.lit(1_000_000)
    return counts.select(
        "run_id",
        "tick_us",
        sent.alias("packets_sent"),
        recv.alias("packets_received"),
        drop.alias("packets_dropped"),
        F.when(sent > 0, drop / sent * F.lit(100)).otherwise(F.lit(0.0)).alias("packet_loss_rate"),
        throughput.alias("throughput"),
        F.least(F.lit(100.0), throughput * F.lit(50)).alias("link_utilization"),
        F.lit(ONLINE_DELAY_S).alias("avg_delay"),
    )


def trailing_metrics(events: DataFrame) -> DataFrame:
    """Trailing half-second all-hop counts and metrics at every 200 ms tick of each run.

    ``events`` is a lenient parse (``run_id, event, t_us``); lines without a
    numeric time are ignored.  Empty ticks have zero counts.
    """
    counts = tick_counts(events)
    grid = tick_grid(events)
    filled = grid.join(counts, ["run_id", "k"], "left").fillna(
        0, subset=["packets_sent", "packets_received", "packets_dropped"]
    )
    with_time = filled.withColumn("tick_us", F.lit(FIRST_TICK_US) + F.col("k") * F.lit(TICK_EVERY_US))
    return tick_metrics(with_time)


def online_features(ticks: DataFrame) -> DataFrame:
    """Online model inputs per tick from the previous tick (always present, 200 ms earlier).

    An equi-join on ``(run_id, tick_us - 200 ms)`` replaces a per-run ordered
    window, so no run is ever gathered into one task.  Each run's first tick
    has no previous tick and gives no row.
    """
    prev = ticks.select(
        "run_id",
        (F.col("tick_us") + F.lit(TICK_EVERY_US)).alias("tick_us"),
        F.col("throughput").alias("throughput_lag1"),
        F.col("avg_delay").alias("delay_lag1"),
        F.col("packet_loss_rate").alias("loss_lag1"),
        F.col("link_utilization").alias("utilization_lag1"),
    )
    j = ticks.select("run_id", "tick_us", "link_utilization").join(prev, ["run_id", "tick_us"], "inner")
    u, u1 = F.col("link_utilization"), F.col("utilization_lag1")
    return j.select(
        "run_id",
        "tick_us",
        "throughput_lag1",
        "delay_lag1",
        "loss_lag1",
        "utilization_lag1",
        ((u1 + u) / F.lit(2.0)).alias("rolling_mean_util"),
        (u - u1).alias("utilization_change"),
    )


def online_scores(ticks: DataFrame, scored_features: DataFrame) -> DataFrame:
    """A probability per tick; a run's first tick only seeds the state and reports 0.0.

    ``scored_features`` holds ``run_id, tick_us, score`` for ticks that have
    features (all but each run's first).
    """
    return ticks.select("run_id", "tick_us").join(
        scored_features.select("run_id", "tick_us", "score"), ["run_id", "tick_us"], "left"
    ).select("run_id", "tick_us", F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))


def reroute_decisions(scores: DataFrame, threshold: float = LATCH_THRESHOLD) -> DataFrame:
    """The latch in batch: per run, the first tick whose score is strictly above the threshold.

    Arrival order and repeated rows do not matter; runs that never exceed the
    threshold have no row.
    """
    fired = scores.where(F.col("score") > F.lit(float(threshold))).groupBy("run_id").agg(
        F.min("tick_us").alias("fired_tick_us"), F.min_by("score", "tick_us").alias("score")
    )
    return fired.select(
        "run_id",
        "fired_tick_us",
        "score",
        F.lit(REROUTE_COST).cast("int").alias("primary_cost"),
        F.lit(REROUTE_SEND_INTERVAL_S).alias("send_interval_s"),
    )


def link_setting(score: Column, threshold: float = POLICY_THRESHOLD) -> list[Column]:
    """``action``, ``delay_ms`` and ``bandwidth_mbps`` of a primary link with this probability of congestion."""
    high = score > F.lit(float(threshold))
    return [
        F.when(high, F.lit("reroute")).otherwise(F.lit("keep")).alias("action"),
        F.when(high, F.lit(POLICY_DELAY_HIGH_MS)).otherwise(F.lit(POLICY_DELAY_LOW_MS)).cast("int").alias("delay_ms"),
        F.lit(POLICY_BANDWIDTH_MBPS).alias("bandwidth_mbps"),
    ]


def link_policy(scores: DataFrame, threshold: float = POLICY_THRESHOLD) -> DataFrame:
    """Per distinct tick: reroute (50 ms primary delay) above the threshold, else keep (20 ms)."""
    distinct = scores.select("run_id", "tick_us", "score").dropDuplicates(["run_id", "tick_us"])
    return distinct.select("run_id", "tick_us", "score", *link_setting(F.col("score"), threshold))


def audit_alarms(scores: DataFrame, seconds: DataFrame, threshold: float = LATCH_THRESHOLD) -> DataFrame:
    """How each run's live scores compare with the congestion that followed.

    A tick predicts the next whole second; a score above ``threshold`` is an alarm.
    ``seconds`` has ``run_id``, ``window_idx`` and ``congestion`` (0 or 1).  Runs
    without a measured predicted second have no row.  ``lead_us`` is how long before
    the first congested second after the run's first tick the first alarm came.
    """
    ticks = scores.select("run_id", "tick_us", (F.col("score") > threshold).alias("alarm")).distinct()
    runs = ticks.groupBy("run_id").agg(
        F.min("tick_us").alias("_first"), F.min(F.when(F.col("alarm"), F.col("tick_us"))).alias("fired_tick_us")
    )
    predicted = ticks.withColumn("window_idx", F.floor(F.col("tick_us") / 1_000_000) + 1)
    congested, starts = F.col("congestion") == 1, F.col("window_idx") * 1_000_000
    joined = seconds.select("run_id", "window_idx", "congestion").join(runs, "run_id")
    audited = joined.join(predicted, ["run_id", "window_idx"], "left").groupBy("run_id").agg(
        F.count("tick_us").alias("_ticks"),
        F.count_if(F.col("alarm") & congested).alias("hits"),
        F.count_if(F.col("alarm") & ~congested).alias("false_alarms"),
        F.count_if(~F.col("alarm") & congested).alias("misses"),
        F.count_if(~F.col("alarm") & ~congested).alias("quiet"),
        F.min("fired_tick_us").alias("fired_tick_us"),
        F.min(F.when(congested & (starts > F.col("_first")), starts)).alias("onset_us"),
    )
    lead = (F.col("onset_us") - F.col("fired_tick_us")).alias("lead_us")
    return audited.where("_ticks > 0").drop("_ticks").select("*", lead)


def feature_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """How far each online feature has moved from the rows its model was trained on.

    ``shift`` is the difference of the means in standard deviations of the training
    values (in plain units if those are all equal); ``outside_share`` is the share of
    live rows beyond the smallest or largest training value, at six decimals.  Without
    live rows all but ``train_mean`` is null.
    """

    stats = {
        "mean": F.avg,
        "spread": lambda c: F.when(F.min(c) == F.max(c), 1.0).otherwise(F.stddev_pop(c)),
        "low": lambda c: F.round(F.min(c), 6),
        "high": lambda c: F.round(F.max(c), 6),
    }
    # Four numbers a feature: as literals they let one pass sum up all live rows in place.
    known = training.agg(F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in ONLINE_FEATURES for name, f in stats.items()]).first()

    def drift(c: str):
        mean, spread, low, high = (F.lit(known[f"{name}_{c}"]).cast("double") for name in stats)
        value = F.round(c, 6)
        return F.struct(
            F.lit(c).alias("feature"),
            mean.alias("train_mean"),
            F.avg(c).alias("live_mean"),
            ((F.avg(c) - mean) / spread).alias("shift"),
            F.avg(((value < low) | (value > high)).cast("double")).alias("outside_share"),
        )

    return live.agg(F.array(*[drift(c) for c in ONLINE_FEATURES]).alias("features")).where(F.lit(known["n"] > 0)).select(F.inline("features"))
