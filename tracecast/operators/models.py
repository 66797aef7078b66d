"""Congestion classifiers on MLlib: split, scale, fit, score, cross-validate, save.

A fitted model is one ``PipelineModel`` holding, in order, the scaler (a
``SQLTransformer`` with the training means and deviations written into its
statement), the feature assembler (which fixes the feature order) and the
classifier, so saving and loading it keeps all three together.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.operators.ordering import running_totals
from tracecast.session import join_dimension

LABEL = "congestion"
FEATURES = [
    "throughput_lag1",
    "delay_lag1",
    "loss_lag1",
    "utilization_lag1",
    "rolling_mean_util",
    "utilization_change",
]
SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
# Executor memory (MB) the tree learners may use for split statistics per pass.
NODE_STATS_MB = 1024
# Fewest partitions of a training table, and most rows in one of a larger table; part of what defines a fitted model.
FIT_PARTITIONS = 16
FIT_PARTITION_ROWS = 250_000


# --- splitting -----------------------------------------------------------------


def stratified_split(
    df: DataFrame, key: str = "sample_id", label: str = LABEL, test: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('test' or 'train') and ``class_rank``, keeping each class's share.

    Rows are ranked within their class by a hash of the seed and the row key,
    so the split depends only on the seed and the data, never on partitioning
    or row order.  The first ``round(test * class size)`` ranks are test rows.
    The ranks come from exact running counts over balanced key ranges, so even
    a class holding most rows is never gathered into one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    with_hash = df.withColumn("_h", h)
    ranked = running_totals(
        with_hash, [label], [F.col("_h"), F.col(key)], {"class_rank": F.lit(1).cast("bigint")}
    )
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    j = join_dimension(ranked, sizes, on=[label], how="inner")
    n_test = F.round(F.col("_class_n") * F.lit(float(test))).cast("bigint")
    return j.withColumn("split", F.when(F.col("class_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))).withColumn(
        "fold", F.when(F.col("split") == "train", F.pmod(F.col("class_rank") - n_test - 1, F.lit(FOLDS))).cast("int")
    ).drop("_h", "_class_n")


def spread_for_fit(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """Deal a training table out by key, always in the same way.

    MLlib samples and sums partition by partition, so a fitted model depends on how the
    rows lie.  Hashing ``key`` into partitions, sorted inside, makes the same rows give the
    same model on any cluster.  Their number follows from the number of rows alone.
    """
    partitions = max(FIT_PARTITIONS, -(-df.count() // FIT_PARTITION_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key)


# --- scaling -------------------------------------------------------------------


def scaler_stats(fit: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature on the fit set (one small action)."""
    row = fit.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    return {f: (float(row[f"m_{f}"] or 0.0), float(row[f"s_{f}"] or 0.0)) for f in features}


def z_expression(feature: str, mean: float, sd: float) -> str:
    """``(x - mean) / sd``; with no spread only the mean is removed."""
    if sd > 0:
        return f"(`{feature}` - ({mean!r})) / ({sd!r})"
    return f"`{feature}` - ({mean!r})"


def scaler(stats: dict[str, tuple[float, float]], prefix: str = "z_") -> SQLTransformer:
    cols = ", ".join(f"{z_expression(f, m, s)} AS `{prefix}{f}`" for f, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Apply a fitted scaler: ``z_<feature>`` columns added to ``df``."""
    return scaler(stats).transform(df)


def assembler(features: list[str], prefix: str = "z_") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{prefix}{f}" for f in features], outputCol="features", handleInvalid="error")


# --- classifiers ---------------------------------------------------------------


def logistic(n_rows: int, C: float = 1.0) -> LogisticRegression:
    """L2 logistic regression minimising ``0.5*|w|^2 + C*sum(log loss)``.

    MLlib minimises ``mean(log loss) + regParam/2 * |w|^2``, so
    ``regParam = 1 / (C * n)``; the intercept is not penalised.
    """
    return LogisticRegression(
        labelCol=LABEL,
        featuresCol="features",
        regParam=1.0 / (C * max(n_rows, 1)),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    )


def forest(seed: int = SEED) -> RandomForestClassifier:
    """100 trees of depth at most 10, sqrt feature sampling.

    A node needs at least 5 rows to split; MLlib bounds child sizes instead,
    and a child of at least 2 rows is its closest match.  Each row's node ids
    are cached on the executors, so deep levels do not ship all 100 trees to
    every task, and the node statistics budget lets one pass split a whole
    level of the forest.
    """
    return RandomForestClassifier(
        labelCol=LABEL,
        featuresCol="features",
        numTrees=100,
        maxDepth=10,
        minInstancesPerNode=2,
        featureSubsetStrategy="sqrt",
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=NODE_STATS_MB,
    )


def boosted(seed: int = SEED) -> GBTClassifier:
    """Gradient-boosted trees: 100 rounds, depth 6, learning rate 0.1, logistic loss.

    Unlike the forest, each round grows one shallow tree, so a node-id cache
    would be rebuilt every round and costs more than it saves.
    """
    return GBTClassifier(
        labelCol=LABEL,
        featuresCol="features",
        maxIter=100,
        maxDepth=6,
        stepSize=0.1,
        lossType="logistic",
        seed=seed,
    )


# Random Fourier features standing in for the RBF kernel of the support
# vector classifier (Rahimi and Recht, 2007).
RFF_COMPONENTS = 64


def rff_transformer(features: list[str], gamma: float, components: int = RFF_COMPONENTS, seed: int = SEED) -> SQLTransformer:
    """``sqrt(2/D) * cos(w.x + b)`` with ``w ~ N(0, 2*gamma)`` and ``b ~ U(0, 2*pi)``.

    The weights are a fixed, seeded parameter of the model, written into the
    statement so the projection runs as plain column arithmetic.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(features)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)
    cols = []
    for k in range(components):
        dot = " + ".join(f"({float(w[k, j])!r}) * `z_{f}`" for j, f in enumerate(features))
        cols.append(f"{scale!r} * cos({float(b[k])!r} + {dot}) AS `rff_{k}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def svm(n_rows: int, C: float = 1.0) -> LinearSVC:
    """Hinge-loss linear classifier; ``regParam = 1 / (C * n)`` matches ``0.5*|w|^2 + C*sum(hinge)``."""
    return LinearSVC(labelCol=LABEL, featuresCol="features", regParam=1.0 / (C * max(n_rows, 1)), maxIter=100)


def rbf_gamma(stats_scaled_var: float, n_features: int) -> float:
    """``gamma = 1 / (n_features * var(X))`` of the scaled training matrix."""
    return 1.0 / (n_features * stats_scaled_var) if stats_scaled_var > 0 else 1.0


def fit_model(
    name: str,
    train: DataFrame,
    stats: dict[str, tuple[float, float]],
    features: list[str] = FEATURES,
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit scaler, assembler and one classifier as a single pipeline model."""
    n = n_rows if n_rows is not None else train.count()
    stages = [scaler(stats)]
    if name == "logistic_regression":
        stages += [assembler(features), logistic(n)]
    elif name == "random_forest":
        stages += [assembler(features), forest()]
    elif name == "xgboost":
        stages += [assembler(features), boosted()]
    elif name == "svm":
        n_nonconstant = sum(1 for _, (_, s) in stats.items() if s > 0)
        gamma = rbf_gamma(n_nonconstant / len(features), len(features))
        stages += [
            rff_transformer(features, gamma),
            VectorAssembler(inputCols=[f"rff_{k}" for k in range(RFF_COMPONENTS)], outputCol="features"),
            svm(n),
        ]
    else:
        raise ValueError(f"unknown model {name!r}")
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted class and P(congested), or the signed margin when the model has no probability."""
    out = model.transform(rows)
    if "probability" in out.columns:
        s = vector_to_array(F.col("probability"))[1]
    else:
        s = vector_to_array(F.col("rawPrediction"))[1]
    keep = [c for c in rows.columns]
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"), s.alias("score"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def find_models(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every model saved directly below ``folder``, in the order of the names.

    Spark lists the folder, so it may lie on any file system that the cluster reads.
    """
    folder = folder.rstrip("/")
    try:
        files = spark.read.format("binaryFile").load(f"{folder}/*/metadata/part-*").select("path")
    except AnalysisException:  # no folder below has a model's metadata
        return {}
    names = files.select(F.regexp_extract("path", "([^/]+)/metadata/[^/]+$", 1).alias("name")).distinct().collect()
    return {name: f"{folder}/{name}" for name in sorted(row["name"] for row in names)}


def coefficients(model: PipelineModel, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    """``(term, value)`` pairs of a fitted logistic model: the intercept, then each feature."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (f, float(v)) for f, v in zip(features, lr.coefficients.toArray())
    ]
