"""The live chain behind the tick table: online features, scores and reroute decisions.

Each step follows the table of the one before it and keeps state for every run:

* Features need each tick and the one before it.  The state holds a run's tick counts, so
  late lines correct the ticks they fall in and the ticks after those.
* Scores apply a stored model to the features.  A run's first tick reports 0.0.
* The decision of a run is its first tick with a score above the threshold.  The state
  holds the ticks above it, so corrected scores can move the decision.

A corrected row is appended with a higher ``version``; readers take the highest.  Spark's
file sink commits each batch once, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracecast.operators import online as ON
from tracecast.streaming.ticks import CLOCK, TICK_PARTS_SCHEMA, start_table_stream, start_tick_stream

FEATURE_SCHEMA = "run_id bigint, tick_us bigint, version bigint, " + ", ".join(f"{f} double" for f in ON.ONLINE_FEATURES)
SCORE_SCHEMA = "run_id bigint, tick_us bigint, version bigint, score double"
DECISION_SCHEMA = "run_id bigint, version bigint, fired_tick_us bigint, score double"


def _tick_metrics(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Throughput, loss and utilization of ticks with these sends, receives and drops."""
    sent, received, dropped = counts.T
    throughput = received * 1000 / 1_000_000
    loss = np.where(sent > 0, dropped / np.maximum(sent, 1) * 100, 0.0)
    return throughput, loss, np.minimum(100.0, throughput * 50)


def _correct_features(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Features of one run's ticks that are new or changed by additions to the tick table."""
    parts = pd.concat(list(batches), ignore_index=True)
    stored, latest, version = state.get if state.exists else (b"", 0, 0)
    before = np.frombuffer(stored, dtype=np.int64).reshape(-1, 3)
    added = parts[parts["k"] != CLOCK]
    tick = added["k"].to_numpy(dtype=np.int64)
    counts = np.zeros((max(len(before), int(tick.max(initial=-1)) + 1), 3), dtype=np.int64)
    counts[: len(before)] = before
    np.add.at(counts, tick, added[["packets_sent", "packets_received", "packets_dropped"]].to_numpy(dtype=np.int64))
    closed = lambda t_us: max(0, (t_us - ON.FIRST_TICK_US) // ON.TICK_EVERY_US + 1)
    was_closed = closed(latest)
    latest = max(latest, *[int(t) for t in parts["max_t_us"].dropna()], 0)
    now_closed = closed(latest)
    state.update((counts.tobytes(), latest, version + 1))
    changed = np.unique(np.concatenate([tick, tick + 1, np.arange(was_closed, now_closed)]))
    changed = changed[changed < now_closed]
    if not len(changed):
        return
    counts = np.pad(counts, ((0, max(0, now_closed - len(counts))), (0, 0)))
    throughput, loss, utilization = _tick_metrics(counts)
    previous = np.maximum(changed - 1, 0)
    out = pd.DataFrame(
        {
            "throughput_lag1": throughput[previous],
            "delay_lag1": ON.ONLINE_DELAY_S,
            "loss_lag1": loss[previous],
            "utilization_lag1": utilization[previous],
            "rolling_mean_util": (utilization[previous] + utilization[changed]) / 2.0,
            "utilization_change": utilization[changed] - utilization[previous],
        }
    )
    out[changed == 0] = np.nan
    out.insert(0, "run_id", key[0])
    out.insert(1, "tick_us", ON.FIRST_TICK_US + changed * ON.TICK_EVERY_US)
    out.insert(2, "version", version)
    yield out


def online_feature_stream(tick_parts: DataFrame) -> DataFrame:
    """Features of every new or corrected tick; those of a run's first tick are null.

    A run's state grows by 24 bytes a tick, whatever its traffic.  The state functions
    travel to the Python workers by value, so they do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return tick_parts.groupBy("run_id").applyInPandasWithState(
        _correct_features, FEATURE_SCHEMA, "counts binary, latest_us bigint, version bigint", "append", GroupStateTimeout.NoTimeout
    )


def score_stream(features: DataFrame, model: PipelineModel) -> DataFrame:
    """A congestion probability for every row of features, 0.0 where they are null."""
    first = F.col(ON.ONLINE_FEATURES[0]).isNull().alias("is_first")
    known = features.select("run_id", "tick_us", "version", first, *[F.coalesce(f, F.lit(0.0)).alias(f) for f in ON.ONLINE_FEATURES])
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(known).select("run_id", "tick_us", "version", F.when(F.col("is_first"), 0.0).otherwise(p).alias("score"))


def _decider(threshold: float):
    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """One run's decision, if its new or corrected scores change it."""
        scores = pd.concat(list(batches), ignore_index=True).sort_values("version", kind="stable").drop_duplicates("tick_us", keep="last")
        ticks, values, version = state.get if state.exists else (b"", b"", 0)
        above = dict(zip(np.frombuffer(ticks, dtype=np.int64).tolist(), np.frombuffer(values).tolist()))
        known = min(above.items(), default=None)
        for tick, score in zip(scores["tick_us"].tolist(), scores["score"].tolist()):
            above.pop(tick, None)
            if score > threshold:
                above[tick] = score
        state.update((np.array(list(above), dtype=np.int64).tobytes(), np.array(list(above.values()), dtype=float).tobytes(), version + 1))
        decision = min(above.items(), default=None)
        if decision != known:
            tick, score = decision or (None, None)
            out = pd.DataFrame({"run_id": [key[0]], "version": [version], "fired_tick_us": [tick], "score": [score]})
            yield out.astype({"fired_tick_us": "Int64", "score": "float64"})

    return decide


def decision_stream(scores: DataFrame, threshold: float = ON.LATCH_THRESHOLD) -> DataFrame:
    """Every run's decision when it is made or corrected; a null tick withdraws it.

    Scores without a ``version`` are final.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if "version" not in scores.columns:
        scores = scores.withColumn("version", F.lit(0).cast("bigint"))
    return scores.select("run_id", "tick_us", "version", "score").groupBy("run_id").applyInPandasWithState(
        _decider(threshold), DECISION_SCHEMA, "ticks binary, scores binary, version bigint", "append", GroupStateTimeout.NoTimeout
    )


def start_latch_stream(
    scores: DataFrame, table_dir: str, checkpoint_dir: str, threshold: float = ON.LATCH_THRESHOLD, available_now: bool = True
) -> StreamingQuery:
    """Follow scores and keep the decision table at ``table_dir`` up to date."""
    return start_table_stream(decision_stream(scores, threshold), table_dir, checkpoint_dir, available_now)


def latest_versions(spark: SparkSession, table_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """The last version of every row of a live table, without ``version``."""
    stored = spark.read.schema(schema).parquet(table_dir)
    others = [c for c in stored.columns if c not in (*keys, "version")]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("_last")).select(*keys, "_last.*")


def read_online_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Features of every tick but each run's first."""
    return latest_versions(spark, table_dir, FEATURE_SCHEMA, ["run_id", "tick_us"]).where(F.col(ON.ONLINE_FEATURES[0]).isNotNull())


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The score of every tick."""
    return latest_versions(spark, table_dir, SCORE_SCHEMA, ["run_id", "tick_us"])


def read_decisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The decision table: one row per rerouted run, its first firing tick and the action."""
    fired = latest_versions(spark, table_dir, DECISION_SCHEMA, ["run_id"]).where("fired_tick_us is not null")
    cost, interval = F.lit(ON.REROUTE_COST).cast("int"), F.lit(ON.REROUTE_SEND_INTERVAL_S)
    return fired.select("run_id", "fired_tick_us", "score", cost.alias("primary_cost"), interval.alias("send_interval_s"))


def follow_traces(lines: DataFrame, folder: str, model: PipelineModel | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Run the chain from trace lines to features or, with a model, to scores and decisions.

    The tables ``ticks``, ``features`` or ``scores``, and ``decisions`` lie below ``folder``,
    beside the progress of each step.  With ``available_now`` each step reads what is there and
    ends before the next one starts; a later call goes on where this one stopped.  Otherwise
    all steps keep running and are returned, and the monitor's tables must exist already,
    from a first call with ``available_now``.
    """
    spark, queries = lines.sparkSession, []
    table, progress = (lambda name: os.path.join(folder, name)), (lambda name: os.path.join(folder, "progress", name))

    def run(query: StreamingQuery) -> None:
        queries.append(query)
        if available_now:
            query.awaitTermination()

    run(start_tick_stream(lines, table("ticks"), progress("ticks"), available_now))
    features = online_feature_stream(spark.readStream.schema(TICK_PARTS_SCHEMA).parquet(table("ticks")))
    if model is None:
        run(start_table_stream(features, table("features"), progress("features"), available_now))
        return queries
    run(start_table_stream(score_stream(features, model), table("scores"), progress("scores"), available_now))
    scores = spark.readStream.schema(SCORE_SCHEMA).parquet(table("scores"))
    run(start_latch_stream(scores, table("decisions"), progress("decisions"), available_now=available_now))
    return queries


def rerouted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick's score and whether its run is rerouted by then, from the tables of :func:`follow_traces`."""
    scores = read_scores(spark, os.path.join(folder, "scores"))
    fired = read_decisions(spark, os.path.join(folder, "decisions")).select("run_id", "fired_tick_us")
    return scores.join(fired, "run_id", "left").select(
        "run_id", "tick_us", "score", F.coalesce(F.col("tick_us") >= F.col("fired_tick_us"), F.lit(False)).alias("rerouted")
    )
