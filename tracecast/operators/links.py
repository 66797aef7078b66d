"""Reports on the single links of a run, and on when a run was congested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecast.functions.expr import count_when, ratio, second_of
from tracecast.operators.measure import latest_earlier
from tracecast.operators.ordering import CHUNK_ROWS, running_totals

LINK = ["run_id", "from_node", "to_node"]


def link_report(trace: DataFrame) -> DataFrame:
    """Load, loss and delay of every directed link, and whether it is its run's bottleneck.

    A link's delay runs from a packet's latest strictly earlier enqueue on the same link
    to its receive there.  Events are summed up by second first, so a busy link is spread
    over many tasks.  The bottleneck is the link with the most drops; several share the
    place if they are equal, and a run without drops has none.
    """
    event = F.col("event")
    queued = event.isin("+", "s")
    rows = trace.where(event.isin("+", "s", "r", "d"))
    matched = latest_earlier(rows, [*LINK, "src_addr", "dst_addr", "seq_num"], queued)
    delay = F.when(event == "r", F.col("t_us") - F.col("_latest"))
    seconds = matched.groupBy(*LINK, second_of(F.col("t_us")).alias("second")).agg(
        count_when(queued).alias("enqueued"),
        count_when(event == "r").alias("received"),
        count_when(event == "d").alias("dropped"),
        F.sum(F.when(event == "r", F.col("size_bytes"))).alias("bytes"),
        F.sum(delay).alias("delay_us"),
        F.count(delay).alias("delays"),
    )
    links = seconds.groupBy(*LINK).agg(
        *[F.sum(c).alias(c) for c in ("enqueued", "received", "dropped", "delay_us", "delays")], F.max("bytes").alias("peak_bytes")
    )
    most = F.max("dropped").over(Window.partitionBy("run_id"))
    return links.select(
        *LINK,
        "enqueued",
        "received",
        "dropped",
        (ratio(F.col("dropped"), F.col("enqueued")) * 100).alias("loss_rate"),
        ratio(F.col("delay_us"), F.col("delays") * 1000).alias("avg_delay_ms"),
        (F.coalesce("peak_bytes", F.lit(0)) * 8 / F.lit(1_000_000)).cast("double").alias("peak_mbps"),
        ((F.col("dropped") > 0) & (F.col("dropped") == most)).alias("bottleneck"),
    )


def congestion_episodes(labelled: DataFrame) -> DataFrame:
    """Longest stretches of consecutive congested windows of each run.

    ``labelled`` has one row per (``run_id``, ``window_idx``) with ``congestion`` 0 or 1.
    A window starts an episode if the one before it isn't congested or is missing.  An
    episode's number is the running count of such starts, which is taken over ranges of
    rows, so a long run isn't gathered into one task.
    """
    hot = labelled.where("congestion = 1").drop("congestion")
    follows = hot.select("run_id", (F.col("window_idx") + 1).alias("window_idx"), F.lit(0).cast("bigint").alias("_starts"))
    marked = hot.join(follows, ["run_id", "window_idx"], "left").withColumn("_starts", F.coalesce("_starts", F.lit(1).cast("bigint")))
    stretch = F.floor(F.col("window_idx") / F.lit(CHUNK_ROWS))
    numbered = running_totals(marked, ["run_id"], [F.col("window_idx")], {"episode": F.col("_starts")}, bucket=stretch)
    return numbered.groupBy("run_id", "episode").agg(
        F.min("window_idx").alias("start_idx"),
        F.max("window_idx").alias("end_idx"),
        F.count("*").alias("seconds"),
        F.sum("packets_dropped").cast("bigint").alias("packets_dropped"),
        F.max("link_utilization").alias("peak_utilization"),
        F.max("packet_loss_rate").alias("peak_loss_rate"),
        F.max("avg_delay").alias("peak_delay"),
    ).drop("episode")
