"""Model grading and the online monitor on hand-made inputs."""

import pytest
from tracecast.operators import online as ON

SCORED = "model string, label int, score double, prediction int"


def confusion_rows(model, tp, fp, fn, tn):
    return (
        [(model, 1, 0.9, 1)] * tp + [(model, 0, 0.9, 1)] * fp + [(model, 1, 0.1, 0)] * fn + [(model, 0, 0.1, 0)] * tn
    )


TICKS = "run_id bigint, tick_us bigint, packets_sent bigint, packets_received bigint, packets_dropped bigint"


def test_online_features_from_ticks(spark):
    counts = spark.createDataFrame(
        [(1, 2_000_000, 600, 500, 0), (1, 2_200_000, 1000, 800, 100), (1, 2_400_000, 3000, 2500, 0), (1, 2_600_000, 0, 0, 0)],
        TICKS,
    )
    ticks = ON.tick_metrics(counts)
    metrics = [(r.packet_loss_rate, r.throughput, r.link_utilization) for r in ticks.orderBy("tick_us").collect()]
    assert metrics == [(0.0, 0.5, 25.0), (10.0, 0.8, 40.0), (0.0, 2.5, 100.0), (0.0, 0.0, 0.0)]
    feats = ON.online_features(ticks).orderBy("tick_us").collect()
    assert [(r.utilization_lag1, r.rolling_mean_util, r.utilization_change) for r in feats] == [
        (25.0, 32.5, 15.0),
        (40.0, 70.0, 60.0),
        (100.0, 50.0, -100.0),
    ]


def test_trailing_window_is_closed_at_both_ends(spark):
    events = spark.createDataFrame(
        [(1, "+", t) for t in (1_500_000, 2_000_000, 1_499_999, 2_000_001)] + [(1, "r", 2_300_000)],
        "run_id bigint, event string, t_us bigint",
    )
    ticks = {r.tick_us: r for r in ON.trailing_metrics(events).collect()}
    assert sorted(ticks) == [2_000_000, 2_200_000]
    assert ticks[2_000_000].packets_sent == 2
    # The receive at 2.3 s falls only in ticks after the run's last tick (2.2 s).
    assert ticks[2_200_000].packets_sent == 2 and ticks[2_200_000].packets_received == 0


def test_empty_ticks_are_filled_and_short_runs_have_none(spark):
    events = spark.createDataFrame(
        [(1, "+", 2_000_000), (1, "+", 4_000_000), (2, "r", 1_999_999)], "run_id bigint, event string, t_us bigint"
    )
    ticks = ON.trailing_metrics(events).collect()
    assert {r.run_id for r in ticks} == {1}
    sent = {r.tick_us: r.packets_sent for r in ticks}
    # 2.0 s lies in the windows of ticks 2.0, 2.2 and 2.4; 4.0 s only in tick 4.0 (the last).
    assert len(sent) == 11 and sent == {t: int(t in (2_000_000, 2_200_000, 2_400_000, 4_000_000)) for t in sent}


def test_latch_and_link_policy(spark):
    scores = [0.0, 0.4, 0.41, 0.5, 0.51, 0.1]
    rows = [(1, 2_000_000 + i * 200_000, s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows + rows[:2], "run_id bigint, tick_us bigint, score double")
    fired = ON.reroute_decisions(df).collect()
    assert [(r.fired_tick_us, r.score, r.primary_cost, r.send_interval_s) for r in fired] == [(2_400_000, 0.41, 50, 0.006)]
    policy = {r.tick_us: r.delay_ms for r in ON.link_policy(df).collect()}
    assert policy == {2_000_000: 20, 2_200_000: 20, 2_400_000: 20, 2_600_000: 20, 2_800_000: 50, 3_000_000: 20}


def test_audit_counts_alarms_against_the_next_second(spark):
    scores = [(1, 2_000_000, 0.9), (1, 2_000_000, 0.9), (1, 3_200_000, 0.4), (1, 4_000_000, 0.5), (1, 9_000_000, 0.9), (2, 2_000_000, 0.9)]
    seconds = [(1, 1, 1), (1, 3, 0), (1, 4, 1), (1, 5, 1), (3, 3, 1)]
    audit = ON.audit_alarms(
        spark.createDataFrame(scores, "run_id long, tick_us long, score double"),
        spark.createDataFrame(seconds, "run_id long, window_idx long, congestion int"),
    )
    assert [tuple(r) for r in audit.collect()] == [(1, 1, 1, 1, 0, 2_000_000, 4_000_000, 2_000_000)]


def test_windows_without_rows_read_back_empty(spark, tmp_path):
    from tracecast.plans import measure

    measure.store_windows(spark.createDataFrame([], measure.WINDOW_SCHEMA), str(tmp_path / "windows"))
    assert measure.read_windows(spark, str(tmp_path / "windows")).count() == 0


def test_ticks_count_repeated_lines_once_without_sorting_them(spark):
    rows = [(1, "a", n, "+", 2_000_000 + n * 1000) for n in range(200)]
    events = spark.createDataFrame(rows * 2, "run_id bigint, file_name string, line_no bigint, event string, t_us bigint")
    counts = ON.tick_counts(events)
    # Tick 0 ends at 2.0 s, tick 1 at 2.2 s; ticks 2 and 3 look back to 1.9 s and 2.1 s.
    assert {r.k: r.packets_sent for r in counts.collect()} == {0: 1, 1: 200, 2: 200, 3: 100}
    assert "Sort" not in counts._jdf.queryExecution().executedPlan().toString()
