"""Per-run KPIs over all hops and baseline-versus-candidate comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecast.functions.expr import count_when, ratio, round_ratio, second_of
from tracecast.operators.measure import count_lines, hop_events

# Assumptions of the count-only report: run length and packet size.
NOMINAL_DURATION_S = 15
NOMINAL_PACKET_BYTES = 1000

SUMMARY_METRICS = [
    "packets_sent",
    "packets_received",
    "packets_dropped",
    "loss_rate",
    "avg_delay_ms",
    "throughput_mbps",
    "delivery_rate",
]


def run_summary(trace: DataFrame) -> DataFrame:
    """Per run: all-hop counts of ``+``, ``r`` and ``d``, loss and delivery rates,
    mean hop delay in ms and mean Mbit/s over the seconds that received data.

    One as-of pass over all parsed lines yields one row per line with the hop
    delay on each receive, so a run without sends, receives and drops has zeros; a single aggregation per run and
    second, then per run, takes every count, byte total and delay sum from it.
    """
    ev = F.col("event")
    events = hop_events(trace, None)
    per_second = events.groupBy("run_id", second_of(F.col("t_us")).alias("_s")).agg(
        count_when(ev == "+").alias("_sent"),
        count_when(ev == "r").alias("_recv"),
        count_when(ev == "d").alias("_drop"),
        F.sum(F.when(ev == "r", F.col("size_bytes"))).alias("_bytes"),
        F.sum("delay_us").alias("_dsum_s"),
        F.count("delay_us").alias("_dcount_s"),
    )
    joined = per_second.groupBy("run_id").agg(
        F.sum("_sent").cast("bigint").alias("packets_sent"),
        F.sum("_recv").cast("bigint").alias("packets_received"),
        F.sum("_drop").cast("bigint").alias("packets_dropped"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("_bytes"),
        F.count_if(F.col("_recv") > 0).alias("_seconds"),
        F.sum("_dsum_s").alias("_dsum"),
        F.sum("_dcount_s").alias("_dcount"),
    )
    sent = F.col("packets_sent")
    return joined.select(
        "run_id",
        "packets_sent",
        "packets_received",
        "packets_dropped",
        (ratio(F.col("packets_dropped"), sent, 0.0) * F.lit(100.0)).alias("loss_rate"),
        (ratio(F.col("packets_received"), sent, 0.0) * F.lit(100.0)).alias("delivery_rate"),
        F.when(F.col("_dcount") > 0, F.col("_dsum") / F.col("_dcount") / F.lit(1000.0))
        .otherwise(F.lit(0.0))
        .alias("avg_delay_ms"),
        F.when(
            F.col("_seconds") > 0, (F.col("_bytes") * F.lit(8)) / (F.col("_seconds") * F.lit(1_000_000))
        )
        .otherwise(F.lit(0.0))
        .alias("throughput_mbps"),
    )


def nominal_summary(
    lenient: DataFrame, duration_s: int = NOMINAL_DURATION_S, packet_bytes: int = NOMINAL_PACKET_BYTES
) -> DataFrame:
    """Count-only figures: drops, loss %, nominal Mbit/s and milliseconds per receive (2 dp, half up).

    Works on the lenient read, so a line with an unreadable time still counts.
    """
    ev = F.col("event")
    counts = count_lines(lenient, ["run_id"], sent=ev == "+", received=ev == "r", dropped=ev == "d")
    r = F.col("received")
    return counts.select(
        "run_id",
        "sent",
        "received",
        "dropped",
        F.coalesce(round_ratio(F.col("dropped") * F.lit(100), F.col("sent"), 2), F.lit(0.0)).alias("loss_rate"),
        round_ratio(r * F.lit(packet_bytes * 8), F.lit(duration_s * 1_000_000), 2).alias("throughput_mbps"),
        F.coalesce(round_ratio(F.lit(duration_s * 1000), r, 2), F.lit(0.0)).alias("ms_per_receive"),
    )


def _gain(new: Column, old: Column) -> Column:
    return F.when(old > 0, (new - old) / old * F.lit(100.0)).otherwise(F.lit(0.0))


def paired_run_ids(pairs: DataFrame) -> DataFrame:
    """Distinct run ids named by a pair that has a candidate: the only runs a comparison reads."""
    p = pairs.where(F.col("candidate_run_id").isNotNull())
    return (
        p.select(F.col("baseline_run_id").alias("run_id"))
        .unionByName(p.select(F.col("candidate_run_id").alias("run_id")))
        .distinct()
    )


def _pairs_with(summary: DataFrame, pairs: DataFrame, metrics: list[str]) -> DataFrame:
    """Pairs with a candidate, each side's metrics attached (0 for runs without data)."""
    p = pairs.where(F.col("candidate_run_id").isNotNull()).select("pair_id", "baseline_run_id", "candidate_run_id")
    s = summary.select("run_id", *metrics)
    b = s.select(F.col("run_id").alias("baseline_run_id"), *[F.col(m).alias(f"b_{m}") for m in metrics])
    c = s.select(F.col("run_id").alias("candidate_run_id"), *[F.col(m).alias(f"c_{m}") for m in metrics])
    joined = p.join(b, "baseline_run_id", "left").join(c, "candidate_run_id", "left")
    zeros = {f"{side}_{m}": 0 for side in "bc" for m in metrics}
    return joined.fillna(zeros)


def compare_runs(summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Baseline against candidate: reductions of drops, loss and delay, gains in throughput and delivery.

    Each improvement is 0 unless the baseline value is positive.  The verdict
    grades the mean of the three reductions.
    """
    j = _pairs_with(summary, pairs, SUMMARY_METRICS)
    b, c = (lambda m: F.col(f"b_{m}")), (lambda m: F.col(f"c_{m}"))
    out = j.select(
        "pair_id",
        "baseline_run_id",
        "candidate_run_id",
        *[F.col(f"b_{m}") for m in SUMMARY_METRICS],
        *[F.col(f"c_{m}") for m in SUMMARY_METRICS],
    )
    out = out.select(
        "*",
        _reduction(b("packets_dropped"), c("packets_dropped")).alias("drop_reduction"),
        _reduction(b("loss_rate"), c("loss_rate")).alias("loss_reduction"),
        _reduction(b("avg_delay_ms"), c("avg_delay_ms")).alias("delay_reduction"),
        _gain(c("throughput_mbps"), b("throughput_mbps")).alias("throughput_gain"),
        _gain(c("delivery_rate"), b("delivery_rate")).alias("delivery_gain"),
    )
    avg = (F.col("drop_reduction") + F.col("loss_reduction") + F.col("delay_reduction")) / F.lit(3.0)
    return out.withColumn("average", avg).withColumn("verdict", verdict(F.col("average")))


def _reduction(old: Column, new: Column) -> Column:
    old_d, new_d = old.cast("double"), new.cast("double")
    return F.when(old_d > 0, (old_d - new_d) / old_d * F.lit(100.0)).otherwise(F.lit(0.0))


def verdict(average: Column) -> Column:
    return (
        F.when(average > 10, F.lit("SIGNIFICANT"))
        .when(average > 5, F.lit("MODERATE"))
        .when(average > 0, F.lit("SLIGHT"))
        .otherwise(F.lit("NO"))
    )


COMPARED_COLUMNS = [
    "pair_id",
    "baseline_run_id",
    "candidate_run_id",
    "drop_reduction",
    "loss_reduction",
    "delay_reduction",
    "throughput_gain",
    "delivery_gain",
    "average",
    "verdict",
]


def comparison_report(compared: DataFrame) -> DataFrame:
    """Long form of :func:`compare_runs`: seven metric rows per pair."""
    improvement = {
        "packets_sent": None,
        "packets_received": None,
        "packets_dropped": "drop_reduction",
        "loss_rate": "loss_reduction",
        "avg_delay_ms": "delay_reduction",
        "throughput_mbps": "throughput_gain",
        "delivery_rate": "delivery_gain",
    }
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"b_{m}").cast("double").alias("baseline"),
                F.col(f"c_{m}").cast("double").alias("candidate"),
                (F.col(imp) if imp else F.lit(None).cast("double")).alias("improvement"),
            )
            for m, imp in improvement.items()
        ]
    )
    return compared.select("pair_id", F.inline(rows))


NOMINAL_METRICS = ["packets_dropped", "loss_rate", "throughput_mbps", "ms_per_receive"]


def nominal_report(nominal: DataFrame, pairs: DataFrame) -> DataFrame:
    """Four count-only metrics per pair, baseline and candidate side by side (2 dp)."""
    s = nominal.withColumnRenamed("dropped", "packets_dropped")
    j = _pairs_with(s, pairs, NOMINAL_METRICS)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.round(F.col(f"b_{m}").cast("double"), 2).alias("baseline"),
                F.round(F.col(f"c_{m}").cast("double"), 2).alias("candidate"),
            )
            for m in NOMINAL_METRICS
        ]
    )
    return j.select("pair_id", F.inline(rows))


def scenario_kpis(summary: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Unweighted means of run KPIs per normalised scenario, and total drops."""
    runs = sim_runs.select("run_id", F.lower(F.trim(F.col("scenario"))).alias("scenario"))
    j = summary.join(runs, "run_id", "inner")
    return j.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("loss_rate").alias("mean_loss_rate"),
        F.avg("delivery_rate").alias("mean_delivery_rate"),
        F.avg("avg_delay_ms").alias("mean_avg_delay_ms"),
        F.avg("throughput_mbps").alias("mean_throughput_mbps"),
        F.sum("packets_dropped").cast("bigint").alias("total_dropped"),
    )
