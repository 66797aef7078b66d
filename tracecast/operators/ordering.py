"""Exact running totals and row-offset features without one-task windows.

``Window.partitionBy(run).orderBy(t)`` sends a whole run to one task, and a
window with no partition sends the whole table there.  When one run holds a
large share of the rows that task becomes the job.  The helpers here compute
the same results in bounded pieces:

1. Rows are cut into *buckets* that follow the order: either a caller-given
   bucket expression that is monotone in the order and bounded in size (such as
   ``window_idx div 4096`` when ``window_idx`` is unique per run), or Spark's
   range partitioning, which splits the sorted key space into balanced ranges.
2. Each bucket computes its local running totals with an ordinary window.
3. Per-bucket totals (one row per group and bucket) are prefix-summed and
   joined back as offsets, so every row gets its exact total.

Row-offset features (lags, leads, trailing means) then run on chunks of a
fixed number of consecutive rows, each with a small halo of neighbouring rows
copied in, so every window partition holds at most ``chunk_rows + halo`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecast.session import join_dimension, materialize

# Rows per chunk when evaluating row-offset features.
CHUNK_ROWS = 4096


def _range_buckets(df: DataFrame, partition_cols: list[str], order: list[Column], buckets: int | None) -> DataFrame:
    spark = df.sparkSession
    n = buckets or max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in partition_cols], *order).withColumn(
        "_bucket", F.spark_partition_id().cast("bigint")
    )
    # The bucket of a row must be the same in both uses below, so the range
    # split is materialised once in the shared checkpoint folder.
    return materialize(ranged, "ordered")


def running_totals(
    df: DataFrame,
    partition_cols: list[str],
    order: list[Column],
    sums: dict[str, Column],
    bucket: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within ``partition_cols`` in ``order``.

    ``order`` must be a total order inside each partition (add a tie-breaker if
    needed).  With ``bucket`` the caller promises the expression is
    non-decreasing along ``order`` and bounds the rows per bucket; otherwise the
    rows are range partitioned into ``buckets`` balanced ranges.
    """
    if bucket is None:
        data = _range_buckets(df, partition_cols, order, buckets)
    else:
        data = df.withColumn("_bucket", bucket.cast("bigint"))
    local_w = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = data.select("*", *[F.sum(expr).over(local_w).alias(f"_local_{name}") for name, expr in sums.items()])
    totals = data.groupBy(*partition_cols, "_bucket").agg(
        *[F.sum(expr).alias(f"_tot_{name}") for name, expr in sums.items()]
    )
    before_w = (
        Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy(F.lit(0))
    ).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{name}").over(before_w), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    joined = join_dimension(local, offsets, on=[*partition_cols, "_bucket"], how="inner")
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{name}") + F.col(f"_local_{name}")).alias(name) for name in sums],
    )
    return out


def with_positions(
    df: DataFrame,
    partition_cols: list[str],
    order: list[Column],
    bucket: Column | None = None,
    name: str = "_pos",
) -> DataFrame:
    """Add the 1-based row position within ``partition_cols`` in ``order``."""
    return running_totals(df, partition_cols, order, {name: F.lit(1).cast("bigint")}, bucket=bucket)


def offset_features(
    df: DataFrame,
    partition_cols: list[str],
    order: list[Column],
    features: Callable[[Window], dict[str, Column]],
    before: int = 3,
    after: int = 1,
    bucket: Column | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Evaluate row-offset window expressions in bounded chunks.

    ``features(w)`` returns columns built over ``w``, an ordered row window
    whose frames may reach ``before`` rows back and ``after`` rows ahead.  The
    results equal evaluating them over
    ``Window.partitionBy(*partition_cols).orderBy(*order)``.
    """
    if before >= chunk_rows or after >= chunk_rows:
        raise ValueError("halo must be smaller than a chunk")
    pos = with_positions(df, partition_cols, order, bucket=bucket)
    idx = F.col("_pos") - 1
    chunk = F.floor(idx / F.lit(chunk_rows)).cast("bigint")
    offset_in_chunk = F.pmod(idx, F.lit(chunk_rows))
    copies = F.filter(
        F.array(
            F.struct(chunk.alias("c"), F.lit(False).alias("halo")),
            F.when(offset_in_chunk >= chunk_rows - before, F.struct((chunk + 1).alias("c"), F.lit(True).alias("halo"))),
            F.when(offset_in_chunk < after, F.struct((chunk - 1).alias("c"), F.lit(True).alias("halo"))),
        ),
        lambda x: x.isNotNull(),
    )
    spread = pos.select("*", F.explode(copies).alias("_copy")).select(
        "*", F.col("_copy.c").alias("_chunk"), F.col("_copy.halo").alias("_halo")
    )
    w = Window.partitionBy(*partition_cols, "_chunk").orderBy("_pos")
    cols = features(w)
    evaluated = spread.select(*df.columns, "_pos", "_halo", *[c.alias(n) for n, c in cols.items()])
    return evaluated.where(~F.col("_halo")).drop("_halo")
