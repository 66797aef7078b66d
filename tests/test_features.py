"""Window features, the training table and its screens on hand-made windows."""

import pytest

from tracecast.operators import features as FT

COLUMNS = (
    "run_id bigint, window_idx bigint, time_window double, packets_sent bigint, packets_received bigint, "
    "packets_dropped bigint, packet_loss_rate double, avg_delay double, throughput double, link_utilization double"
)


def window(run, idx, util, loss=0.0, delay=0.02):
    return (run, idx, float(idx), 10, 10, 0, loss, delay, util / 100.0, float(util))


def probe_windows(spark):
    rows = [window(0, i, u) for i, u in enumerate([10, 20, 90, 40, 50, 86])]
    rows.append(window(0, 1, 20))  # an exact repeat
    rows += [window(1, i, 85.0, loss=10.0, delay=0.08) for i in range(5)]  # on every threshold: calm
    rows += [window(2, i, 100) for i in range(5)]  # always congested
    return spark.createDataFrame(rows, COLUMNS)


def test_training_table_rows(spark):
    table = FT.training_table(probe_windows(spark)).orderBy("window_idx").collect()
    got = [
        (r.run_id, r.window_idx, r.throughput_lag1, r.utilization_lag1, r.rolling_mean_util, r.utilization_change, r.congestion)
        for r in table
    ]
    assert got == [
        (0, 2, 0.2, 20.0, 15.0, 10.0, 0.0),
        (0, 3, 0.9, 90.0, 40.0, 70.0, 0.0),
        (0, 4, 0.4, 40.0, 50.0, -50.0, 1.0),
    ]


def test_mixed_runs_and_balance(spark):
    labelled = FT.label_windows(probe_windows(spark))
    kept = {r.run_id: r.kept for r in FT.mixed_runs(labelled).collect()}
    assert kept == {0: True, 1: False, 2: False}
    balance = {r.congestion: r for r in FT.class_balance(labelled).collect()}
    assert balance[1].windows == 7 and balance[0].windows == 9
    assert balance[0].runs_kept == 1 and balance[0].runs_dropped == 2


def test_screens_and_gate(spark):
    table = FT.training_table(probe_windows(spark))
    leak = {r.feature: r for r in FT.leakage_screen(table).collect()}
    assert not any(r.dropped for r in leak.values())
    assert leak["delay_lag1"].r is None and leak["loss_lag1"].r is None
    const = {r.feature: r.dropped for r in FT.constant_screen(table, FT.FEATURES).collect()}
    assert {f for f, d in const.items() if d} == {"delay_lag1", "loss_lag1"}
    gate = FT.dataset_gate(table).first()
    assert (gate.rows, gate.positives, gate.status) == (3, 1, "fail_size")
    matrix = {(r.col_a, r.col_b): r.r for r in FT.correlation_matrix(table, ["congestion", "utilization_lag1"]).collect()}
    assert matrix[("congestion", "congestion")] == pytest.approx(1.0)
    assert matrix[("congestion", "utilization_lag1")] == pytest.approx(matrix[("utilization_lag1", "congestion")])


def test_lags_step_over_missing_windows(spark):
    rows = [window(7, i, u) for i, u in [(0, 10), (1, 20), (5, 30), (9, 40)]]
    lagged = FT.lag_features(spark.createDataFrame(rows, COLUMNS)).orderBy("window_idx").collect()
    assert [r.utilization_lag1 for r in lagged] == [None, 10.0, 20.0, 30.0]
    assert [r.rolling_mean_util for r in lagged] == [None, 10.0, 15.0, 20.0]
    assert [r.utilization_change for r in lagged] == [None, None, 10.0, 10.0]


def test_lags_cross_chunks_and_buckets(spark):
    """A long run split over many ordering buckets and chunks gives the same lags as one window."""
    from tracecast.operators import ordering

    n = 3 * ordering.CHUNK_ROWS + 17
    rows = [window(3, i * 3, i % 97) for i in range(n)]
    lagged = FT.lag_features(spark.createDataFrame(rows, COLUMNS)).orderBy("window_idx").collect()
    assert len(lagged) == n
    for i, r in enumerate(lagged):
        assert r.utilization_lag1 == (None if i == 0 else float((i - 1) % 97))
        if i >= 3:
            assert r.rolling_mean_util == pytest.approx(((i - 3) % 97 + (i - 2) % 97 + (i - 1) % 97) / 3)


def test_global_scope_orders_all_runs_together(spark):
    rows = [window(1, 0, 90), window(2, 0, 10), window(1, 1, 20), window(2, 1, 95), window(1, 2, 30), window(2, 2, 40)]
    table = FT.training_table(spark.createDataFrame(rows, COLUMNS), scope="global")
    got = [(r.window_idx, r.run_id, r.utilization_lag1) for r in table.orderBy("window_idx", "run_id").collect()]
    # Order: (0,1) (0,2) (1,1) (1,2) (2,1) (2,2); the first two and the last row lose values.
    assert got == [(1, 1, 10.0), (1, 2, 20.0), (2, 1, 95.0)]


def test_first_windows_and_spikes(spark):
    rows = [window(4, i, 10, delay=0.01) for i in range(12)] + [window(4, 12, 10, delay=0.5)]
    df = spark.createDataFrame(rows, COLUMNS)
    first = FT.first_windows(df).collect()
    assert sorted(r.window_idx for r in first) == list(range(10)) and max(r.rank for r in first) == 10
    spikes = FT.delay_spikes(df).first()
    assert spikes.windows == 13 and spikes.spikes == 1


def test_dedupe_keeps_equal_windows_of_different_runs(spark):
    rows = [window(0, 3, 50), window(0, 3, 50), window(0, 3, 50), window(7, 3, 50), window(0, 4, 50)]
    got = sorted((r.run_id, r.window_idx) for r in FT.dedupe_windows(spark.createDataFrame(rows, COLUMNS)).collect())
    assert got == [(0, 3), (0, 4), (7, 3)]
    whole = spark.createDataFrame(rows, COLUMNS).distinct()
    assert sorted(FT.dedupe_windows(spark.createDataFrame(rows, COLUMNS)).collect()) == sorted(whole.collect())


def test_correlation_matrix_is_symmetric(spark):
    from tracecast.operators.features import correlation_matrix

    table = spark.createDataFrame([(0.1, 0.7, 1.0), (0.2, 0.4, 1.0), (0.35, 0.9, 1.0)], "a double, b double, flat double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(table, ["a", "b", "flat"]).collect()}
    assert r["a", "b"] == r["b", "a"] and r["a", "a"] == r["b", "b"] == 1.0 and r["flat", "flat"] != 1.0
