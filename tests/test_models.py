"""Split, scaling and classifier quality on the labelled samples."""

import os
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F
from tracecast.operators import models as ML
from tracecast.session import read_table


@pytest.fixture(scope="module")
def samples(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "congestion_samples").cache()


def test_split_is_stratified_and_repeatable(spark, samples):
    split = ML.stratified_split(samples).select("sample_id", "congestion", "split", "fold")
    counts = {(r.congestion, r.split): r["count"] for r in split.groupBy("congestion", "split").count().collect()}
    for label in (0.0, 1.0):
        total = counts[(label, "test")] + counts[(label, "train")]
        assert abs(counts[(label, "test")] - 0.2 * total) <= 1
    shuffled = ML.stratified_split(samples.repartition(7).orderBy(F.rand(3))).select("sample_id", "split")
    a = {r.sample_id: r.split for r in split.collect()}
    b = {r.sample_id: r.split for r in shuffled.collect()}
    assert a == b
    other = {r.sample_id: r.split for r in ML.stratified_split(samples, seed=7).select("sample_id", "split").collect()}
    assert other != a
    folds = split.where("split = 'train'").groupBy("congestion", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r.congestion, []).append(r["count"])
    assert all(len(v) == ML.FOLDS and max(v) - min(v) <= 1 for v in sizes.values())


def test_standardize_uses_population_deviation(spark, samples):
    stats = ML.scaler_stats(samples)
    z = ML.standardize(samples, stats)
    row = z.agg(F.avg("z_loss_lag1").alias("m"), F.stddev_pop("z_loss_lag1").alias("s")).first()
    assert row.m == pytest.approx(0.0, abs=1e-9) and row.s == pytest.approx(1.0, abs=1e-9)
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "sample_id bigint, x double")
    st = ML.scaler_stats(const, ["x"])
    assert [r.z_x for r in ML.standardize(const, st).collect()] == [0.0, 0.0]


def test_logistic_reaches_the_regularised_optimum(spark, samples):
    """At the optimum the gradient of 0.5|w|^2 + C*sum(log loss) vanishes."""
    import numpy as np

    stats = ML.scaler_stats(samples)
    model = ML.fit_model("logistic_regression", samples, stats)
    coef = dict(ML.coefficients(model))
    z = ML.standardize(samples, stats).select("congestion", *[f"z_{f}" for f in ML.FEATURES]).toPandas()
    x = z[[f"z_{f}" for f in ML.FEATURES]].to_numpy()
    y = np.where(z["congestion"].to_numpy() > 0.5, 1.0, -1.0)
    w = np.array([coef[f] for f in ML.FEATURES])
    margin = y * (x @ w + coef["intercept"])
    g = -y / (1.0 + np.exp(margin))
    grad_w = w + x.T @ g
    grad_b = g.sum()
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_training_rows_lie_the_same_however_they_came(spark):
    from tracecast.operators.models import spread_for_fit

    rows = spark.range(500).withColumnRenamed("id", "sample_id")
    few, many = (spread_for_fit(rows.repartition(n)).rdd.glom().map(len).collect() for n in (2, 9))
    assert few == many and len(few) == 16


def made_up_windows(runs=8, n=120):
    """Made-up windows of wandering load, with a constant delay and loss without meaning."""
    pick, rows = random.Random(4), []
    for run_id in range(runs):
        level = 50.0
        for at in range(n):
            level = min(110.0, max(10.0, level + pick.uniform(-18, 20)))
            rows.append((run_id, at, float(at), 100, 90, 5, pick.uniform(0, 9), 0.02, level / 100, level))
    return rows


def test_backtest_scores_every_row_by_models_that_never_saw_its_run(spark, tmp_path):
    from tracecast.plans.models import _run_folds, backtest_on_windows
    from tracecast.sources.windows import WINDOW_SCHEMA

    rows = made_up_windows()
    windows = spark.createDataFrame(rows, WINDOW_SCHEMA)
    folds = {r.run_id: r.fold for r in _run_folds(windows).collect()}
    assert len(folds) == 8 and sorted(list(folds.values()).count(k) for k in range(5)) == [1, 1, 2, 2, 2]
    found = {r.model: r for r in backtest_on_windows(windows, str(tmp_path / "out"), ["logistic_regression"]).collect()}
    hot = [row[9] > 85 for row in rows]
    pairs = [(hot[i], hot[i + 1]) for i in range(len(rows) - 1) if 2 <= rows[i][1] < 119]
    same = found["persistence"]
    assert set(found) == {"persistence", "logistic_regression"} and {r.n_rows for r in found.values()} == {8 * 117}
    assert same.positives == sum(b for _, b in pairs) and same.accuracy == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
    assert found["logistic_regression"].roc_auc >= 0.6
    one = windows.where("run_id = 0").unionByName(windows.where("run_id = 0").withColumn("window_idx", F.col("window_idx") + 500))
    assert backtest_on_windows(one, str(tmp_path / "one"), ["logistic_regression"]).count() == 0


def test_link_settings_use_the_newest_window(spark, samples):
    from tracecast.plans.models import link_settings
    from tracecast.sources.windows import WINDOW_SCHEMA

    train = samples.limit(2000)
    model = ML.fit_model("logistic_regression", train, ML.scaler_stats(train))
    rows = [(1, at, float(at), 10, 9, 1, 10.0, 0.05, at / 10, 10.0 * at) for at in (0, 1, 2, 4)]
    rows += [(2, at, float(at), 10, 9, 1, 10.0, 0.05, 0.5, 50.0) for at in (0, 1)]
    (got,) = link_settings(spark.createDataFrame(rows, WINDOW_SCHEMA), model).collect()
    assert tuple(got)[:8] == (1, 4, 0.2, 0.05, 10.0, 20.0, 10.0, 10.0)
    assert (got.action, got.delay_ms, got.bandwidth_mbps) == (("reroute", 50, 2.0) if got.probability > 0.5 else ("keep", 20, 2.0))


def test_cross_validation_covers_each_fold_once(spark, samples):
    from tracecast.plans.models import _cross_validate

    train = ML.stratified_split(samples).where("split = 'train'").cache()
    ((name, folds, mean, std),) = _cross_validate(train, ML.scaler_stats(train), ["logistic_regression"])
    accuracies = []
    for k in range(ML.FOLDS):
        model = ML.fit_model("logistic_regression", train.where(F.col("fold") != k), ML.scaler_stats(train))
        hits = ML.score(model, train.where(F.col("fold") == k)).select((F.col("prediction") == F.col("congestion")).cast("int").alias("hit"))
        accuracies.append(hits.agg(F.avg("hit")).first()[0])
    assert (name, folds) == ("logistic_regression", ML.FOLDS)
    assert mean == pytest.approx(sum(accuracies) / ML.FOLDS) and std == pytest.approx(statistics.pstdev(accuracies)) and mean >= 0.75
