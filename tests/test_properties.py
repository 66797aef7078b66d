"""Properties that must hold whatever the data: partitioning, unrelated runs, bucket layout."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracecast.operators import measure as MS
from tracecast.operators import ordering as OR
from tracecast.sources.trace import parse_trace_lines

LINES = "run_id bigint, file_name string, line_no bigint, line string"


def made_up_run(run_id, seed, n=300):
    """A random but valid trace of one run on the path 0 -> 1 -> 2."""
    rng = random.Random(seed)
    rows, line_no = [], 0
    for p in range(n):
        t = p * 13 + rng.randint(0, 5)
        hops = [("+", 0, 1, 0), ("r", 0, 1, 4), ("+", 1, 2, 4)]
        hops.append(("d", 1, 2, 9) if rng.random() < 0.1 else ("r", 1, 2, 9 + rng.randint(0, 30)))
        for code, a, b, dt in hops:
            line_no += 1
            rows.append(
                (run_id, f"run{run_id}.tr", line_no, f"{code} {(t + dt) / 1000:.3f} {a} {b} cbr 500 - 1 0.0 2.0 {p} {p}")
            )
    return rows


def windows_of(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, LINES)
    if partitions:
        df = df.repartition(partitions)
    runs = spark.createDataFrame([(1, 200_000), (2, 300_000)], "run_id bigint, capacity_bps bigint")
    return sorted(tuple(r) for r in MS.measure_windows(parse_trace_lines(df), runs).collect())


def test_windows_do_not_depend_on_partitioning_or_other_runs(spark):
    one = made_up_run(1, 11)
    alone = windows_of(spark, one)
    assert alone
    assert windows_of(spark, one, partitions=7) == alone
    both = windows_of(spark, one + made_up_run(2, 12), partitions=3)
    assert [w for w in both if w[0] == 1] == alone


def test_running_totals_equal_a_single_window(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), i, rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v bigint")
    got = OR.running_totals(df, ["g"], [F.col("o")], {"cum": F.col("v")}, buckets=6)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    bucketed = OR.running_totals(df, ["g"], [F.col("o")], {"cum": F.col("v")}, bucket=F.floor(F.col("o") / 37))
    assert sorted(tuple(r) for r in bucketed.collect()) == sorted(tuple(r) for r in want.collect())


def test_offset_features_equal_a_single_window_for_small_chunks(spark):
    rows = [(g, i * 2 + g, float((i * 7) % 11)) for g in (1, 2) for i in range(250)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, x double")

    def feats(w):
        return {"prev": F.lag("x", 1).over(w), "next": F.lead("x", 1).over(w), "back3": F.lag("x", 3).over(w)}

    got = OR.offset_features(df, ["g"], [F.col("o")], feats, before=3, after=1, chunk_rows=16).drop("_pos")
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("*", *[c.alias(n) for n, c in feats(w).items()])
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
