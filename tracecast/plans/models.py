"""Jobs that train, evaluate, store and apply the congestion classifiers.

They read the labelled training table ``congestion_samples`` (``sample_id``,
``time_window``, ``congestion`` and the six features).  Fitted models are
stored below the session's checkpoint folder unless a folder is given.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.operators import evaluation as EV
from tracecast.operators import features as FT
from tracecast.operators import models as ML
from tracecast.operators import online as ON
from tracecast.operators.ordering import with_positions
from tracecast.plans.measure import all_windows
from tracecast.plans.online import trailing_ticks
from tracecast.plans.training import screen_and_store
from tracecast.session import materialize, read_table, work_path
from tracecast.sources.tables import feature_columns, read_features, write_table

MODEL_ORDER = ["logistic_regression", "random_forest", "xgboost"]
SAMPLE_COLUMNS = ["sample_id", "time_window", ML.LABEL, *ML.FEATURES]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "congestion_samples").select(*SAMPLE_COLUMNS)


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(ML.stratified_split(_samples(spark, tables_dir)), "split")


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.stratified_split(_samples(spark, tables_dir)).select("sample_id", ML.LABEL, "split")


def standardize_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the six features with the mean and population deviation of all rows."""
    s = _samples(spark, tables_dir)
    z = ML.standardize(s, ML.scaler_stats(s))
    return z.select("sample_id", ML.LABEL, *[f"z_{f}" for f in ML.FEATURES])


def _test_scores(model, test: DataFrame, name: str) -> DataFrame:
    scored = ML.score(model, test)
    return scored.select(
        F.lit(name).alias("model"), F.col(ML.LABEL).cast("int").alias("label"), "score", "prediction"
    )


def _fit_and_grade(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Fit one model on the training part, store it, and grade it on the test part."""
    split = _split(spark, tables_dir)
    train = ML.spread_for_fit(split.where("split = 'train'")).persist()
    test = split.where("split = 'test'")
    n_train, n_test = train.count(), test.count()
    stats = ML.scaler_stats(train)
    model = ML.fit_model(name, train, stats, n_rows=n_train)
    out = out_dir or work_path(spark, "models")
    ML.save_model(model, os.path.join(out, name))
    graded = EV.leaderboard(materialize(_test_scores(model, test, name), "scored")).first()
    train.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, float(graded["roc_auc"]), float(graded["accuracy"]))],
        "n_train bigint, n_test bigint, roc_auc double, accuracy double",
    )


def train_forest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The random forest used online: held-out AUC and accuracy."""
    return _fit_and_grade(spark, tables_dir, "random_forest", out_dir)


def train_boosted_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gradient-boosted trees: held-out AUC and accuracy."""
    return _fit_and_grade(spark, tables_dir, "xgboost", out_dir)


def train_svm_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The retired RBF support vector classifier (random Fourier features): AUC of the margin, accuracy."""
    return _fit_and_grade(spark, tables_dir, "svm", out_dir)


def train_logistic_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """L2 logistic regression on all rows, z-scored with all rows; one row per coefficient."""
    s = _samples(spark, tables_dir).persist()
    stats = ML.scaler_stats(s)
    model = ML.fit_model("logistic_regression", s, stats, n_rows=s.count())
    out = out_dir or work_path(spark, "models")
    ML.save_model(model, os.path.join(out, "logistic_regression"))
    s.unpersist()
    return spark.createDataFrame(ML.coefficients(model), "term string, coefficient double")


# Fits that may run at the same time; each is a small distributed job, so
# running them side by side keeps the executors busy.
PARALLEL_FITS = 8


def _fold_accuracy(name: str, train: DataFrame, stats, k: int) -> float:
    fit_part = train.where(F.col("fold") != k)
    held = train.where(F.col("fold") == k)
    model = ML.fit_model(name, fit_part, stats)
    return float(EV.accuracy(_test_scores(model, held, name)).first()["accuracy"])


def _cross_validate(train: DataFrame, stats, names: list[str]) -> list[tuple[str, int, float, float]]:
    """Fold accuracies of each model on the training part (scaled with the whole training part).

    The folds of all models are independent fits, submitted together from a
    thread pool as ``CrossValidator(parallelism=...)`` does.
    """
    jobs = [(name, k) for name in names for k in range(ML.FOLDS)]
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        accs = list(pool.map(lambda nk: _fold_accuracy(nk[0], train, stats, nk[1]), jobs))
    rows = []
    for i, name in enumerate(names):
        a = accs[i * ML.FOLDS : (i + 1) * ML.FOLDS]
        mean = sum(a) / len(a)
        std = (sum((x - mean) ** 2 for x in a) / len(a)) ** 0.5
        rows.append((name, ML.FOLDS, mean, std))
    return rows


def cross_validate_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold stratified accuracy of each classifier on the training part."""
    split = _split(spark, tables_dir)
    train = ML.spread_for_fit(split.where("split = 'train'")).persist()
    stats = ML.scaler_stats(train)
    rows = _cross_validate(train, stats, MODEL_ORDER)
    train.unpersist()
    return spark.createDataFrame(rows, "model string, folds int, cv_mean double, cv_std double")


def fit_models(split: DataFrame, out_dir: str, features: list[str] = ML.FEATURES, key: str = "sample_id") -> DataFrame:
    """Fit the three classifiers on the ``train`` rows of a split and save them as ``<out_dir>/<model>``.

    Returns the scores of all ``test`` rows by each model: ``model, label, score, prediction``.
    """
    train = ML.spread_for_fit(split.where("split = 'train'"), key).persist()
    test = split.where("split = 'test'")
    n_train, stats = train.count(), ML.scaler_stats(train, features)

    def fit_store_score(name: str) -> DataFrame:
        model = ML.fit_model(name, train, stats, features, n_rows=n_train)
        ML.save_model(model, os.path.join(out_dir, name))
        return _test_scores(model, test, name)

    with ThreadPoolExecutor(max_workers=len(MODEL_ORDER)) as pool:
        scored = reduce(DataFrame.unionByName, list(pool.map(fit_store_score, MODEL_ORDER)))
    train.unpersist()
    return scored


def train_congestion_models_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the three classifiers, store them, write the leaderboard and name the best model.

    Writes ``<out>/<model>`` for each fitted pipeline, ``<out>/leaderboard``
    (headed CSV) and ``<out>/best_model`` (headed CSV, one row).
    """
    out = out_dir or work_path(spark, "models")
    split = _split(spark, tables_dir)
    board = materialize(EV.leaderboard(materialize(fit_models(split, out), "scored")), "leaderboard")
    train = ML.spread_for_fit(split.where("split = 'train'")).persist()
    folds = _cross_validate(train, ML.scaler_stats(train), MODEL_ORDER)
    cv = spark.createDataFrame(folds, "model string, folds int, cv_mean double, cv_std double")
    train.unpersist()
    table = board.join(cv, "model").select(
        "model",
        F.col("n").alias("n_test"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "cv_mean",
        "cv_std",
    )
    write_table(table, os.path.join(out, "leaderboard"), "csv")
    write_table(EV.best_model(board.select("model", "roc_auc")), os.path.join(out, "best_model"), "csv")
    return spark.read.schema(table.schema).option("header", True).csv(os.path.join(out, "leaderboard"))


DATASET_MODELS = "model string, n_rows bigint, features array<string>, n_test bigint, accuracy double, roc_auc double"


def train_on_windows(windows: DataFrame, out_dir: str) -> DataFrame:
    """From window metrics to a stored dataset, and from that dataset to graded models.

    The dataset is screened, gated and written to ``<out_dir>/dataset`` as headed CSV.  The
    models learn from what was written: every column that is no key or label is a feature,
    so screened-out features never reach a model.  They are saved below ``<out_dir>/models``.
    If the gate fails, nothing is written or trained and there are no rows.
    """
    spark = windows.sparkSession
    stored = screen_and_store(materialize(FT.training_table(windows), "training_table"), out_dir)
    if stored["status"].startswith("fail"):
        return spark.createDataFrame([], DATASET_MODELS)
    data = read_features(spark, os.path.join(out_dir, "dataset"))
    features = feature_columns(data)
    keyed = data.withColumn("sample_id", F.xxhash64("run_id", "window_idx"))
    split = materialize(ML.stratified_split(keyed), "split")
    board = EV.leaderboard(materialize(fit_models(split, os.path.join(out_dir, "models"), features), "scored"))
    return board.select(
        "model",
        F.lit(split.count()).cast("bigint").alias("n_rows"),
        F.array(*map(F.lit, features)).alias("features"),
        F.col("n").alias("n_test"),
        "accuracy",
        "roc_auc",
    )


def train_on_all_links_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One dataset from all traced and monitored links, and the models trained on exactly that dataset."""
    return train_on_windows(all_windows(spark, tables_dir), out_dir or work_path(spark, "all_links"))


UNSEEN_RUNS = "model string, n_rows bigint, positives bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"


def _run_folds(data: DataFrame) -> DataFrame:
    """``run_id`` and ``fold``: the runs in hash order, dealt into parts of equal size."""
    order = [F.xxhash64(F.lit(ML.SEED), "run_id"), F.col("run_id")]
    numbered = with_positions(data.select("run_id").distinct(), [], order)
    return numbered.select("run_id", F.pmod(F.col("_pos") - 1, F.lit(ML.FOLDS)).cast("int").alias("fold"))


def backtest_on_windows(windows: DataFrame, out_dir: str, names: list[str] = MODEL_ORDER) -> DataFrame:
    """Grade the classifiers on runs they never saw, next to the forecast that nothing changes.

    The dataset is built, screened, gated and stored as in :func:`train_on_windows`.  Its runs
    are dealt into five parts, and each part is scored by models that learned, scaling
    included, from the other four.  ``persistence`` predicts that the next window is like
    the current one.  No rows if the gate fails or there are fewer than two runs.
    """
    spark, windows = windows.sparkSession, materialize(windows, "windows")
    stored = screen_and_store(materialize(FT.training_table(windows), "training_table"), out_dir)
    if stored["status"].startswith("fail"):
        return spark.createDataFrame([], UNSEEN_RUNS)
    data = read_features(spark, os.path.join(out_dir, "dataset"))
    features = feature_columns(data)
    now = FT.label_windows(windows).select("run_id", "window_idx", F.col(FT.LABEL).cast("int").alias("now"))
    folds = materialize(_run_folds(data), "run_folds")
    n_folds = min(ML.FOLDS, folds.count())
    if n_folds < 2:
        return spark.createDataFrame([], UNSEEN_RUNS)
    rows = materialize(data.join(folds, "run_id").join(now, ["run_id", "window_idx"]).withColumn("sample_id", F.xxhash64("run_id", "window_idx")), "folds")

    def score_part(job: tuple[str, int]) -> DataFrame:
        name, k = job
        train = ML.spread_for_fit(rows.where(F.col("fold") != k))
        model = ML.fit_model(name, train, ML.scaler_stats(train, features), features)
        return materialize(_test_scores(model, rows.where(F.col("fold") == k), name), "unseen_scores")

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        scores = list(pool.map(score_part, [(name, k) for name in names for k in range(n_folds)]))
    same = rows.select(F.lit("persistence").alias("model"), F.col(ML.LABEL).cast("int").alias("label"), F.col("now").cast("double").alias("score"), F.col("now").alias("prediction"))
    scored = reduce(DataFrame.unionByName, scores, same)
    positives = scored.groupBy("model").agg(F.sum("label").alias("positives"))
    board = EV.leaderboard(scored).withColumnRenamed("n", "n_rows").join(positives, "model")
    return board.select("model", "n_rows", "positives", "accuracy", "precision", "recall", "f1", "roc_auc")


def backtest_unseen_runs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the classifiers forecast congestion on links that they never saw."""
    return backtest_on_windows(all_windows(spark, tables_dir), out_dir or work_path(spark, "backtest"))


def grade_saved_models(spark: SparkSession, folder: str, samples: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Grade every model saved in ``folder`` on the held-out part of ``samples``; nothing is fitted.

    The held-out rows are those of :func:`~tracecast.operators.models.stratified_split`, so
    models trained on its other part haven't seen them.  Writes the table to
    ``<out_dir>/leaderboard`` as headed CSV.  A folder without models gives no rows.
    """
    out = os.path.join(out_dir or work_path(spark, "grades"), "leaderboard")
    test = materialize(ML.stratified_split(samples).where("split = 'test'"), "held-out")
    scores = [_test_scores(ML.load_model(path), test, name) for name, path in ML.find_models(spark, folder).items()]
    none = spark.createDataFrame([], "model string, label int, score double, prediction int")
    scored = materialize(reduce(DataFrame.unionByName, scores, none), "scored")
    counts = EV.confusion_counts(scored).select("model", "tp", "fp", "tn", "fn")
    table = counts.join(EV.leaderboard(scored).drop("n"), "model")
    write_table(table, out, "csv")
    return spark.read.schema(table.schema).option("header", True).csv(out)


def _forest(spark: SparkSession, tables_dir: str, out_dir: str | None):
    """Fit the forest on the training part of the samples, store it and load it back."""
    split = _split(spark, tables_dir)
    train = ML.spread_for_fit(split.where("split = 'train'")).persist()
    stats = ML.scaler_stats(train)
    model = ML.fit_model("random_forest", train, stats)
    path = os.path.join(out_dir or work_path(spark, "models"), "random_forest")
    ML.save_model(model, path)
    train.unpersist()
    return ML.load_model(path)


def score_with_saved_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a stored forest bundle and score every sample: class and P(congested)."""
    model = _forest(spark, tables_dir, out_dir)
    scored = ML.score(model, _samples(spark, tables_dir))
    return scored.select("sample_id", ML.LABEL, "prediction", "score")


def link_settings(windows: DataFrame, model: PipelineModel) -> DataFrame:
    """Each run's newest window with its features, the probability that the next one is congested, and what to do.

    Every run counts, whether or not it was ever congested.  One whose newest window lacks a
    feature, such as a run of two windows, has no row.
    """
    newest = F.max_by(F.struct("window_idx", *ML.FEATURES), "window_idx")
    latest = FT.lag_features(windows).groupBy("run_id").agg(newest.alias("newest")).select("run_id", "newest.*").dropna()
    scored = ML.score(model, latest).withColumnRenamed("score", "probability")
    return scored.select("run_id", "window_idx", *ML.FEATURES, "probability", *ON.link_setting(F.col("probability")))


def recommend_link_settings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommend for every link how to set it for the next second.

    The forest learns from ``congestion_samples``, is saved with its scaler and feature order,
    and the loaded copy scores.  The settings are written to ``<out>/link_settings``.
    """
    out = out_dir or work_path(spark, "recommendations")
    path = os.path.join(out, "link_settings")
    write_table(link_settings(all_windows(spark, tables_dir), _forest(spark, tables_dir, out)), path, "parquet")
    return spark.read.parquet(path)


def online_scores_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay live scoring: the forest's probability per tick of every traced run.

    The forest is trained on ``congestion_samples``; ticks and their online
    features come from ``trace_lines``.  A run's first tick reports 0.0.
    """
    model = _forest(spark, tables_dir, out_dir)
    ticks = materialize(trailing_ticks(spark, tables_dir), "ticks")
    feats = ON.online_features(ticks)
    scored = ML.score(model, feats).select("run_id", "tick_us", "score")
    return ON.online_scores(ticks, scored)


def training_csv_round_trip_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the samples as headed CSV and read them back by column name."""
    path = os.path.join(out_dir or work_path(spark, "csv_round_trip"), "samples")
    write_table(read_table(spark, tables_dir, "congestion_samples"), path, "csv")
    back = read_features(spark, path)
    return back.select(*SAMPLE_COLUMNS)


STRATIFIED_SPLIT_COUNTS_SQL = """
SELECT congestion, count(*) AS n, CAST(round(count(*) * 0.2) AS BIGINT) AS n_test
FROM congestion_samples GROUP BY congestion"""

TRAINING_CSV_ROUND_TRIP_SQL = """
SELECT sample_id, time_window, congestion, throughput_lag1, delay_lag1, loss_lag1, utilization_lag1,
       rolling_mean_util, utilization_change
FROM congestion_samples"""
