"""Streams equal their batch replays across micro-batch splits, late lines and restarts, on made-up traces."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tracecast.operators import models as ML
from tracecast.operators import online as ON
from tracecast.sources.trace import parse_trace_lenient
from tracecast.streaming import online as SO
from tracecast.streaming import ticks as ST

LINES = "run_id bigint, file_name string, line_no bigint, line string"


def made_up_trace(run_id, n):
    """Events every 37 ms on a few hops, a silent time, one late line, one re-shipped line and two without a time."""
    rows = []
    for i in range(n):
        code, at = "+r-d"[i % 4], i * 37 / 1000 + 3 * (i > n // 2)
        rows.append((run_id, f"r{run_id}.tr", i + 1, f"{code} {at:.3f} 0 1 cbr 1000 - 1 0.0 1.0 {i}"))
    rows.append((run_id, f"r{run_id}.tr", n + 1, "+ 2.100 0 1 cbr 1000 - 1 0.0 1.0 late"))
    rows.append(rows[5])
    return [*rows, (run_id, f"r{run_id}.tr", n + 2, "# 1.0 comment"), (run_id, f"r{run_id}.tr", n + 3, "r oops 0 1")]


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ranges_equal_a_set():
    pick, ranges, seen = random.Random(2), np.zeros((0, 2), dtype=np.int64), set()
    for _ in range(200):
        numbers = sorted({pick.randrange(300) for _ in range(pick.randrange(1, 12))})
        fresh, ranges = ST.add_to_ranges(ranges, np.array(numbers))
        assert fresh.tolist() == [n not in seen for n in numbers]
        seen |= set(numbers)
        assert {n for lo, hi in ranges.tolist() for n in range(lo, hi + 1)} == seen
        assert all(b[0] > a[1] + 1 for a, b in zip(ranges.tolist(), ranges.tolist()[1:]))


def test_tick_stream_equals_batch_across_restart(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / p) for p in ("src", "ticks", "ckpt"))
    data = made_up_trace(1, 160) + made_up_trace(2, 90)
    for some in (data[0:80], data[80:170]):
        spark.createDataFrame(some, LINES).coalesce(1).write.mode("append").parquet(src)
    ST.start_tick_stream(ST.read_trace_stream(spark, src, 1), table, ckpt).awaitTermination()
    assert ST.read_tick_table(spark, table).count() > 0
    spark.createDataFrame(data[170:] + data[:30], LINES).coalesce(1).write.mode("append").parquet(src)
    ST.start_tick_stream(ST.read_trace_stream(spark, src, 1), table, ckpt).awaitTermination()
    streamed = ST.read_tick_table(spark, table)
    batch = ON.trailing_metrics(parse_trace_lenient(spark.createDataFrame(data, LINES)))
    cols = ON.TICK_COLUMNS
    assert rows_of(streamed, cols) == rows_of(batch, cols)
    assert streamed.count() > 20


def test_features_follow_logs_and_late_lines_correct_them(spark, tmp_path):
    """The input is text logs.  Features of early ticks are there before the later lines."""
    data, logs, work = made_up_trace(4, 200), tmp_path / "logs", str(tmp_path / "live")
    texts = [row[3] for row in data[:200]]
    late = "r 2.050 0 1 cbr 1000 - 1 0.0 1.0 late"
    seen = []
    for i, part in enumerate((texts[:90], texts[90:] + [late])):
        (logs / f"part{i}" / "4").mkdir(parents=True)
        (logs / f"part{i}" / "4" / f"out.{i}.tr").write_text("\n".join(part))
        if i:  # the first file is shipped again
            (logs / "again" / "4").mkdir(parents=True)
            (logs / "again" / "4" / "out.0.tr").write_text("\n".join(texts[:90]))
        SO.follow_traces(ST.read_log_stream(spark, str(logs)), work)
        seen.append(rows_of(SO.read_online_features(spark, os.path.join(work, "features")), ["run_id", "tick_us", *ON.ONLINE_FEATURES]))
    lines = spark.createDataFrame([(4, "f", i, line) for i, line in enumerate([*texts, late])], LINES)
    batch = ON.online_features(ON.trailing_metrics(parse_trace_lenient(lines)))
    assert seen[1] == rows_of(batch, ["run_id", "tick_us", *ON.ONLINE_FEATURES])
    assert 3 < len(seen[0]) < len(seen[1]) and seen[0][0] != seen[1][0] and seen[0][0][:2] == seen[1][0][:2]


def test_live_scores_and_decisions_equal_batch(spark, tmp_path):
    pick = random.Random(1)
    samples = [(i, float(i % 2), *[pick.uniform(0, 1) + i % 2 for _ in ML.FEATURES]) for i in range(200)]
    train = spark.createDataFrame(samples, "sample_id long, congestion double, " + ", ".join(f"{f} double" for f in ML.FEATURES))
    model = ML.fit_model("logistic_regression", train, ML.scaler_stats(train))
    src, work = str(tmp_path / "src"), str(tmp_path / "live")
    data = made_up_trace(1, 160) + made_up_trace(2, 220) + [(3, "r3.tr", 1, "+ 0.5 0 1"), (5, "r5.tr", 1, "+ 2.3 0 1")]
    pick.shuffle(data)
    decisions = []
    for part in (data[:200], data[200:]):
        spark.createDataFrame(part, LINES).write.mode("append").parquet(src)
        SO.follow_traces(ST.read_trace_stream(spark, src), work, model)
        decisions.append(rows_of(SO.read_decisions(spark, os.path.join(work, "decisions")), ["run_id", "fired_tick_us"]))
    ticks = ON.trailing_metrics(parse_trace_lenient(spark.createDataFrame(data, LINES)))
    scores = ON.online_scores(ticks, ML.score(model, ON.online_features(ticks)).select("run_id", "tick_us", "score"))
    fired = {r.run_id: r.fired_tick_us for r in ON.reroute_decisions(scores).collect()}
    expected = [(run, tick, score, tick >= fired.get(run, tick + 1)) for run, tick, score in rows_of(scores, ["run_id", "tick_us", "score"])]
    assert rows_of(SO.rerouted_scores(spark, work), ["run_id", "tick_us", "score", "rerouted"]) == expected
    assert decisions[1] == sorted(fired.items()) and fired


def test_latch_stream_fires_once_and_survives_restart(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / p) for p in ("src", "table", "ckpt"))
    schema = "run_id bigint, tick_us bigint, score double"
    first = [(1, 2_000_000, 0.0), (1, 2_600_000, 0.45), (2, 2_000_000, 0.1)]
    # A late row for run 1 with an earlier firing tick, a repeat, and a new run.
    second = [(1, 2_400_000, 0.5), (1, 2_600_000, 0.45), (3, 2_200_000, 0.9), (2, 2_200_000, 0.4)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    SO.start_latch_stream(stream(), table, ckpt).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    SO.start_latch_stream(stream(), table, ckpt).awaitTermination()
    got = rows_of(SO.read_decisions(spark, table), ["run_id", "fired_tick_us", "score"])
    batch = ON.reroute_decisions(spark.createDataFrame(first + second, schema))
    assert got == rows_of(batch, ["run_id", "fired_tick_us", "score"]) == [(1, 2_400_000, 0.5), (3, 2_200_000, 0.9)]


def test_corrected_scores_move_and_withdraw_decisions(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / p) for p in ("src", "table", "ckpt"))
    batches = [[(1, 20, 0, 0.9), (1, 30, 0, 0.8), (2, 20, 0, 0.7)], [(1, 20, 1, 0.1), (2, 20, 1, 0.9), (2, 20, 2, 0.3)], [(1, 20, 2, 0.2)]]
    found = []
    for rows in batches:
        spark.createDataFrame(rows, SO.SCORE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        SO.start_latch_stream(spark.readStream.schema(SO.SCORE_SCHEMA).parquet(src), table, ckpt).awaitTermination()
        found.append(rows_of(SO.read_decisions(spark, table), ["run_id", "fired_tick_us", "score"]))
    assert found == [[(1, 20, 0.9), (2, 20, 0.7)], [(1, 30, 0.8)], [(1, 30, 0.8)]]
    assert spark.read.schema(SO.DECISION_SCHEMA).parquet(table).where(F.col("run_id") == 1).count() == 2
