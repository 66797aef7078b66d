"""Reports on the traffic in a trace: its flows, the routes its packets took and the queues they waited in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecast.functions.expr import MICROS_PER_SECOND, count_when, node_of, ratio, second_of
from tracecast.operators.links import LINK
from tracecast.operators.measure import ASOF_SLICE_US, DROPPED, RECEIVED, SENT, endpoint_events, latest_earlier, with_packet_delays
from tracecast.session import materialize

FLOW = ["run_id", "src_addr", "dst_addr", "packet_type"]


def _delay_changes(delayed: DataFrame) -> DataFrame:
    """Per flow, the sum and number of differences between the delays of successive receives.

    Successive receives are compared within each second first.  The last delay of a second
    then meets the first of the flow's next one, so a busy flow is spread over many tasks.
    """
    at = F.struct("t_us", "delay_us")
    within = Window.partitionBy(*FLOW, "second").orderBy("t_us", "delay_us")
    steps = delayed.withColumn("second", second_of(F.col("t_us"))).withColumn("_before", F.lag("delay_us").over(within))
    seconds = steps.groupBy(*FLOW, "second").agg(
        F.sum(F.abs(F.col("delay_us") - F.col("_before"))).alias("_inside"),
        F.count("*").alias("_n"),
        F.min(at)["delay_us"].alias("_first"),
        F.max(at)["delay_us"].alias("_last"),
    )
    across = F.abs(F.col("_first") - F.lag("_last").over(Window.partitionBy(*FLOW).orderBy("second")))
    return seconds.withColumn("_across", across).groupBy(*FLOW).agg(
        (F.coalesce(F.sum("_inside"), F.lit(0)) + F.coalesce(F.sum("_across"), F.lit(0))).alias("changes_us"),
        (F.sum("_n") - 1).alias("changes"),
    )


def flow_report(trace: DataFrame) -> DataFrame:
    """What each flow sent, resent, delivered and lost, with its goodput, delay and jitter.

    A flow is all traffic of one type between two addresses of a run.  Goodput counts each
    delivered sequence number once, from the flow's first send to its last receive.  Jitter
    is the mean change of delay from one receive to the next.
    """
    ends = with_packet_delays(endpoint_events(trace, also=(*FLOW[1:], "seq_num"))).where(F.col("kind").isin(SENT, RECEIVED))
    ends = materialize(ends.select(*FLOW, "seq_num", "kind", "t_us", "size_bytes", "delay_us"), "flow-events")
    sent, received = F.col("kind") == SENT, F.col("kind") == RECEIVED
    packets = ends.groupBy(*FLOW, "seq_num").agg(
        count_when(sent).alias("sent"),
        count_when(received).alias("received"),
        F.max(F.when(received, F.col("size_bytes"))).alias("bytes"),
        F.min(F.when(sent, F.col("t_us"))).alias("first_us"),
        F.max(F.when(received, F.col("t_us"))).alias("last_us"),
        F.sum("delay_us").alias("delay_us"),
        F.count("delay_us").alias("delays"),
    )
    flows = packets.groupBy(*FLOW).agg(
        F.count_if(F.col("sent") > 0).alias("packets_sent"),
        F.sum("sent").alias("sends"),
        F.count_if(F.col("received") > 0).alias("delivered"),
        F.count_if((F.col("sent") > 0) & (F.col("received") == 0)).alias("lost"),
        F.sum("bytes").alias("bytes"),
        (F.max("last_us") - F.min("first_us")).alias("lasted_us"),
        F.sum("delay_us").alias("delay_us"),
        F.sum("delays").alias("delays"),
    )
    changes = _delay_changes(ends.where(F.col("delay_us").isNotNull()))
    return flows.join(changes, FLOW, "left").select(
        *FLOW,
        "packets_sent",
        (F.col("sends") - F.col("packets_sent")).alias("resends"),
        "delivered",
        "lost",
        ratio(F.coalesce("bytes", F.lit(0)) * 8, F.col("lasted_us")).alias("goodput_mbps"),
        ratio(F.col("delay_us"), F.col("delays") * 1000).alias("avg_delay_ms"),
        ratio(F.col("changes_us"), F.col("changes") * 1000).alias("jitter_ms"),
    )


PACKET = ["run_id", "packet_id"]


def _previous_hops(trace: DataFrame) -> DataFrame:
    """For a packet that leaves ``node`` and is received at ``t_us``: the hop that had brought it there.

    That is the latest earlier receive of the packet at ``node``, from ``previous`` at
    ``previous_us``.  Of equally late ones the smallest ``previous`` counts.
    """
    hops = trace.where("event = 'r'").groupBy(*PACKET, "to_node", "t_us", "from_node").agg(F.lit(1))
    leaves = hops.select(*PACKET, F.col("from_node").alias("node"), "t_us", F.lit(False).alias("arrives")).distinct()
    arrives = hops.groupBy(*PACKET, F.col("to_node").alias("node"), "t_us").agg(F.min("from_node").alias("previous"))
    both = leaves.unionByName(arrives.select(*PACKET, "node", "t_us", F.lit(True).alias("arrives")))
    matched = latest_earlier(both, [*PACKET, "node"], F.col("arrives"), dedupe=False).where("not arrives and _latest is not null")
    found = matched.select(*PACKET, "node", "t_us", F.col("_latest").alias("previous_us"))
    return found.join(arrives.withColumnRenamed("t_us", "previous_us"), [*PACKET, "node", "previous_us"])


def route_usage(trace: DataFrame) -> DataFrame:
    """Which routes each run's delivered packets took, how many did, when and how fast.

    Every end-to-end receive is traced back hop by hop to the node of its source address; one
    that can't be is left out.  All packets take each step back together, so there are as many
    joins as the longest route has hops.  ``share`` is the route's part of all packets between
    its two ends.
    """
    previous = materialize(_previous_hops(trace), "previous-hops").withColumnRenamed("t_us", "at_us")
    ends = with_packet_delays(endpoint_events(trace, also=("from_node", "to_node", "src_addr"))).where(F.col("kind") == RECEIVED)
    tracing = ends.select(
        *PACKET,
        "t_us",
        "delay_us",
        node_of(F.col("src_addr")).alias("source"),
        F.col("to_node").alias("target"),
        F.col("from_node").alias("node"),
        F.col("t_us").alias("at_us"),
        F.concat_ws(" ", "from_node", "to_node").alias("route"),
    )
    traced, at_source = [], F.col("node") == F.col("source")
    while True:
        tracing = materialize(tracing, "tracing")
        traced.append(tracing.where(at_source))
        if tracing.where(~at_source).isEmpty():
            break
        back = tracing.where(~at_source).join(previous, [*PACKET, "node", "at_us"])
        tracing = back.select(
            *PACKET,
            "t_us",
            "delay_us",
            "source",
            "target",
            F.col("previous").alias("node"),
            F.col("previous_us").alias("at_us"),
            F.concat_ws(" ", "previous", "route").alias("route"),
        )
    routes = reduce(DataFrame.unionByName, traced).groupBy("run_id", "route", "source", "target").agg(
        F.count("*").alias("packets"),
        F.min("t_us").alias("first_us"),
        F.max("t_us").alias("last_us"),
        F.sum("delay_us").alias("delay_us"),
        F.count("delay_us").alias("delays"),
    )
    same_ends = F.sum("packets").over(Window.partitionBy("run_id", "source", "target"))
    return routes.select(
        "run_id",
        "route",
        "packets",
        (F.col("packets") / same_ends).alias("share"),
        "first_us",
        "last_us",
        ratio(F.col("delay_us"), F.col("delays") * 1000).alias("avg_delay_ms"),
    )


def _waits(ends: DataFrame) -> DataFrame:
    """When each packet began and stopped to wait at its link; the first end of a start counts."""
    return (
        ends.where("start_us is not null")
        .groupBy(*LINK, "packet_id", "start_us")
        .agg(F.min("t_us").alias("end_us"))
        .where("end_us > start_us")
    )


def queue_buildup(trace: DataFrame) -> DataFrame:
    """Longest and mean queue of each link in each second, and the packets it dropped then.

    A packet waits from its enqueue to its dequeue or drop on the link.  Queues are summed up
    from their changes, by second first, so neither a busy link nor a long wait gathers its
    events in one task: only one row a second of a link meets the others.  Seconds in which
    nothing changes are filled in while packets wait.
    """
    starts = F.col("event").isin("+", "s")
    # An end also matches a start at its own time, so starts get even times and ends the odd ones that follow.
    ordered = F.col("t_us") * 2 + (~starts).cast("int")
    rows = trace.where(F.col("event").isin("+", "s", "-", "d")).withColumn("t_us", ordered)
    matched = latest_earlier(rows.select("file_name", "line_no", *LINK, "packet_id", "event", "t_us"), [*LINK, "packet_id"], starts, 2 * ASOF_SLICE_US)
    times = F.shiftright("t_us", 1).alias("t_us"), F.shiftright("_latest", 1).alias("start_us")
    ends = materialize(matched.where(~starts).select(*LINK, "packet_id", "event", *times), "queue-ends")

    edge = lambda at, change: F.struct(F.col(at).alias("t_us"), F.lit(change).alias("change"))
    edges = F.inline(F.array(edge("start_us", 1), edge("end_us", -1)))
    changes = _waits(ends).select(*LINK, edges).withColumn("dropped", F.lit(0))
    drops = ends.where("event = 'd'").select(*LINK, "t_us", F.lit(0).alias("change"), F.lit(1).alias("dropped"))
    moments = changes.unionByName(drops).groupBy(*LINK, "t_us").agg(F.sum("change").alias("change"), F.sum("dropped").alias("dropped"))

    second, begins = second_of(F.col("t_us")), F.col("second") * MICROS_PER_SECOND
    inside = Window.partitionBy(*LINK, "second").orderBy("t_us")
    seconds = moments.withColumn("second", second).withColumn("level", F.sum("change").over(inside)).groupBy(*LINK, "second").agg(
        F.sum("change").alias("change"),
        F.max("level").alias("peak"),
        F.sum(F.col("change") * (begins + MICROS_PER_SECOND - F.col("t_us"))).alias("waited_us"),
        F.sum("dropped").alias("dropped"),
        F.min("t_us").alias("first_us"),
    )
    link = Window.partitionBy(*LINK).orderBy("second")
    before = F.coalesce(F.sum("change").over(link.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = seconds.withColumn("before", before).withColumn("after", F.col("before") + F.col("change"))
    until = F.when(F.col("after") > 0, F.lead("second").over(link) - 1).otherwise(F.col("second"))
    filled = carried.withColumn("until", until).select("*", F.explode(F.sequence("second", "until")).alias("at"))
    own = F.col("at") == F.col("second")
    peak = F.col("before") + F.when(F.col("first_us") > begins, F.greatest("peak", F.lit(0))).otherwise(F.col("peak"))
    return filled.select(
        *LINK,
        F.col("at").alias("second"),
        F.when(own, peak).otherwise(F.col("after")).alias("peak_queue"),
        F.when(own, (F.col("before") * MICROS_PER_SECOND + F.col("waited_us")) / MICROS_PER_SECOND).otherwise(F.col("after")).alias("avg_queue"),
        F.when(own, F.col("dropped")).otherwise(0).alias("dropped"),
    ).where("peak_queue > 0 or dropped > 0")


COUNTS = ["sent", "dropped", "bytes", "delay_us", "delays"]
EFFECTS = ["loss_rate", "delay_ms", "mbps"]


def _phases(ends: DataFrame, cuts: DataFrame) -> DataFrame:
    """Loss, delay and throughput of each run before and after each of its ``cuts`` (``run_id``, ``fired_tick_us``).

    A run's cuts divide it into parts.  Each event is counted once, in its part, and the
    parts are then summed up on both sides of every cut.
    """
    kind = F.col("kind")
    by_run = cuts.groupBy("run_id").agg(F.sort_array(F.collect_set("fired_tick_us")).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut <= F.col("t_us")))
    parts = ends.join(by_run, "run_id").groupBy("run_id", part.alias("part")).agg(
        count_when(kind == SENT).alias("sent"),
        count_when(kind == DROPPED).alias("dropped"),
        F.sum(F.when(kind == RECEIVED, F.col("size_bytes"))).alias("bytes"),
        F.sum("delay_us").alias("delay_us"),
        F.count("delay_us").alias("delays"),
        F.max("t_us").alias("last_us"),
    )
    marks = by_run.select("run_id", F.posexplode("cuts").alias("part", "fired_tick_us")).withColumn("part", F.col("part") + 1)
    every = parts.unionByName(marks, allowMissingColumns=True).groupBy("run_id", "part").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], F.max("last_us").alias("last_us"), F.max("fired_tick_us").alias("fired_tick_us")
    )
    run = Window.partitionBy("run_id")
    earlier = run.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = every.select(
        "run_id",
        "fired_tick_us",
        F.struct(*[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in COUNTS]).alias("before"),
        F.struct(*[F.sum(c).over(run).alias(c) for c in COUNTS]).alias("all"),
        (F.max("last_us").over(run) - F.col("fired_tick_us")).alias("rest_us"),
    ).where("fired_tick_us is not null")

    def phase(name: str, count, lasts):
        return F.struct(
            F.lit(name).alias("phase"),
            (ratio(count("dropped"), count("sent")) * 100).alias("loss_rate"),
            ratio(count("delay_us"), count("delays") * 1000).alias("delay_ms"),
            ratio(count("bytes") * 8, lasts).alias("mbps"),
        )

    before = phase("before", lambda c: F.col("before")[c], F.col("fired_tick_us"))
    after = phase("after", lambda c: F.col("all")[c] - F.col("before")[c], F.col("rest_us"))
    return sums.select("run_id", "fired_tick_us", F.inline(F.array(before, after)))


def reroute_effect(trace: DataFrame, pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each rerouted candidate and its baseline run, before and after the time of the reroute.

    ``pairs`` has ``pair_id``, ``baseline_run_id`` and ``candidate_run_id``; ``decisions``
    has ``run_id`` and ``fired_tick_us``.  Only the runs of such pairs are read.
    """
    fired = decisions.select(F.col("run_id").alias("candidate_run_id"), "fired_tick_us")
    rerouted = pairs.select("pair_id", "baseline_run_id", "candidate_run_id").join(fired, "candidate_run_id")
    cuts = rerouted.select(F.explode(F.array("baseline_run_id", "candidate_run_id")).alias("run_id"), "fired_tick_us")
    ends = with_packet_delays(endpoint_events(trace.join(cuts.select("run_id"), "run_id", "left_semi")))
    phases = materialize(_phases(ends, cuts), "phases")

    def side(name: str) -> DataFrame:
        return phases.select(F.col("run_id").alias(f"{name}_run_id"), "fired_tick_us", "phase", *[F.col(c).alias(f"{name}_{c}") for c in EFFECTS])

    both = rerouted.join(side("baseline"), ["baseline_run_id", "fired_tick_us"]).join(side("candidate"), ["candidate_run_id", "fired_tick_us", "phase"])
    return both.select("pair_id", "phase", "fired_tick_us", *[f"{name}_{c}" for c in EFFECTS for name in ("baseline", "candidate")])
