"""Flows, routes, queues and reroutes on small made-up traces."""

import pytest

from test_measure import lines_frame
from tracecast.operators import flows as FL
from tracecast.sources.trace import parse_trace_lines


def trace_of(spark, lines, run_id=1):
    return parse_trace_lines(lines_frame(spark, lines, run_id, f"run{run_id}/out.tr"), dedupe=False)


# Made-up events: packet 0 is sent twice and arrives twice, packet 1 is lost, packet 2 was never sent here.
FLOW_TRACE = [
    "+ 0.00 0 1 tcp 1000 ------- 1 0.0 2.0 0 10",
    "+ 0.50 0 1 tcp 1000 ------- 1 0.0 2.0 0 11",
    "r 0.60 1 2 tcp 1000 ------- 1 0.0 2.0 0 11",
    "+ 0.70 0 1 tcp 1000 ------- 1 0.0 2.0 1 12",
    "r 1.30 1 2 tcp 900 ------- 1 0.0 2.0 0 10",
    "r 2.00 1 2 tcp 500 ------- 1 0.0 2.0 2 13",
    "+ 3.00 0 1 cbr 500 ------- 1 0.0 2.0 0 20",
]


def test_flow_counts_each_number_once(spark):
    got = {r.packet_type: tuple(r)[4:] for r in FL.flow_report(trace_of(spark, FLOW_TRACE)).collect()}
    # Delays are 100 ms and, a second later, 1300 ms.
    assert got["tcp"] == (2, 1, 2, 1, pytest.approx(1500 * 8 / 2e6), pytest.approx(700.0), pytest.approx(1200.0))
    assert got["cbr"] == (1, 0, 0, 1, 0.0, 0.0, 0.0)


# Made-up hops: packet 1 goes through node 1, packet 2 loops through 1 and 3, packet 3 comes from nowhere.
ROUTE_TRACE = [
    "+ 0.00 0 1 cbr 100 ------- 1 0.0 2.0 0 1",
    "r 0.10 0 1 cbr 100 ------- 1 0.0 2.0 0 1",
    "r 0.20 1 2 cbr 100 ------- 1 0.0 2.0 0 1",
    "r 1.10 0 1 cbr 100 ------- 1 0.0 2.0 1 2",
    "r 1.20 1 3 cbr 100 ------- 1 0.0 2.0 1 2",
    "r 1.30 3 1 cbr 100 ------- 1 0.0 2.0 1 2",
    "r 1.40 1 2 cbr 100 ------- 1 0.0 2.0 1 2",
    "r 2.40 1 2 cbr 100 ------- 1 0.0 2.0 2 3",
    "r 2.40 0 1 cbr 100 ------- 1 0.0 2.0 2 3",
]


def test_routes_are_traced_back_to_the_source(spark):
    got = {r.route: tuple(r)[2:] for r in FL.route_usage(trace_of(spark, ROUTE_TRACE)).collect()}
    assert got == {"0 1 2": (1, 0.5, 200_000, 200_000, 200.0), "0 1 3 1 2": (1, 0.5, 1_400_000, 1_400_000, 0.0)}


# Made-up queue: packet 1 waits from 0.5 to 3.25 s, packet 2 from 0.75 to 1.0 s, packet 3 not at all.
QUEUE_TRACE = [
    "+ 0.50 0 1 cbr 100 ------- 1 0.0 2.0 0 1",
    "+ 0.75 0 1 cbr 100 ------- 1 0.0 2.0 1 2",
    "- 1.00 0 1 cbr 100 ------- 1 0.0 2.0 1 2",
    "+ 1.50 0 1 cbr 100 ------- 1 0.0 2.0 2 3",
    "- 1.50 0 1 cbr 100 ------- 1 0.0 2.0 2 3",
    "- 3.25 0 1 cbr 100 ------- 1 0.0 2.0 0 1",
    "- 3.50 0 1 cbr 100 ------- 1 0.0 2.0 0 1",
    "d 5.00 0 1 cbr 100 ------- 1 0.0 2.0 3 4",
]


def test_queues_fill_quiet_seconds(spark):
    got = sorted(tuple(r)[3:] for r in FL.queue_buildup(trace_of(spark, QUEUE_TRACE)).collect())
    assert got == [(0, 2, 0.75, 0), (1, 1, 1.0, 0), (2, 1, 1.0, 0), (3, 1, 0.25, 0), (5, 0, 0.0, 1)]


def test_reroute_splits_both_runs(spark):
    trace = trace_of(spark, FLOW_TRACE, 1).unionByName(trace_of(spark, FLOW_TRACE[:3], 2))
    pairs = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 1, None), (4, 9, 1)], "pair_id bigint, baseline_run_id bigint, candidate_run_id bigint")
    decisions = spark.createDataFrame([(1, 500_000), (2, 1_000_000)], "run_id bigint, fired_tick_us bigint")
    got = {(r.pair_id, r.phase): tuple(r)[2:] for r in FL.reroute_effect(trace, pairs, decisions).collect()}
    assert set(got) == {(pair, phase) for pair in (1, 2, 4) for phase in ("before", "after")} and got[1, "before"] == got[2, "before"]
    assert got[1, "before"] == (1_000_000, 0.0, 0.0, 100.0, 100.0, 0.008, 0.008)
    assert got[1, "after"] == (1_000_000, 0.0, 0.0, 1300.0, 0.0, 1400 * 8 / 2e6, 0.0)
    assert got[4, "before"] == (500_000, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert got[4, "after"] == (500_000, 0.0, 0.0, 0.0, 700.0, 0.0, 2400 * 8 / 2.5e6)
