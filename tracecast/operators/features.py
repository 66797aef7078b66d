"""From per-second window metrics to a labelled, lagged and screened training table.

Windows are keyed by ``(run_id, window_idx)``.  Row offsets count *present*
rows, so a missing second is stepped over rather than filled.  Lags, trailing
means and the next-window label are evaluated with
:func:`tracecast.operators.ordering.offset_features`, which keeps every window
partition bounded even when one run holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecast.operators.measure import congestion_flag
from tracecast.operators.ordering import offset_features
from tracecast.session import join_dimension

FEATURES = [
    "throughput_lag1",
    "delay_lag1",
    "loss_lag1",
    "utilization_lag1",
    "rolling_mean_util",
    "utilization_change",
]
LABEL = "congestion"
# Correlation with the label above which a feature is said to leak it.
LEAKAGE_LIMIT = 0.95
# Seconds per ordering bucket; window_idx is unique per run, so a bucket of a
# run never holds more rows than this.
SECONDS_PER_BUCKET = 4096

WINDOW_COLUMNS = [
    "run_id",
    "window_idx",
    "time_window",
    "packets_sent",
    "packets_received",
    "packets_dropped",
    "packet_loss_rate",
    "avg_delay",
    "throughput",
    "link_utilization",
]


# A stored window is identified by its run and second: two rows with the same
# pair are copies of one measurement.
WINDOW_KEY = ["run_id", "window_idx"]


def dedupe_windows(windows: DataFrame) -> DataFrame:
    """One row per window; repeated rows are copies, and equal windows of two runs both stay.

    Copies are whole-row equal, so de-duplicating on the window key gives the
    whole-row distinct.  Keying it lets Spark read and shuffle only the columns
    a job uses, instead of every column of the table.
    """
    return windows.dropDuplicates(WINDOW_KEY)


def label_windows(windows: DataFrame, **thresholds: float) -> DataFrame:
    """Distinct windows with their integer ``congestion`` label."""
    return dedupe_windows(windows).withColumn(LABEL, congestion_flag(**thresholds))


def mixed_runs(labelled: DataFrame) -> DataFrame:
    """Per run: window count, congested count, congested share and whether it is kept.

    A run is kept when its share is strictly between 0 and 1: runs that are
    always or never congested teach nothing about transitions.
    """
    per_run = labelled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum(F.col(LABEL)).cast("bigint").alias("congested"),
    )
    share = F.col("congested") / F.col("windows")
    return per_run.select(
        "run_id", "windows", "congested", share.alias("share"), ((share > 0) & (share < 1)).alias("kept")
    )


def keep_mixed_runs(labelled: DataFrame) -> DataFrame:
    """Semi join of labelled windows to the runs :func:`mixed_runs` keeps."""
    kept = mixed_runs(labelled).where("kept").select("run_id")
    return join_dimension(labelled, kept, on=["run_id"], how="left_semi")


def class_balance(labelled: DataFrame) -> DataFrame:
    """Count and share of each label, plus runs kept and dropped by the mixed-run filter.

    Everything comes from one aggregation over the per-run table of
    :func:`mixed_runs`, which is far smaller than the windows.
    """
    totals = mixed_runs(labelled).agg(
        F.coalesce(F.sum("windows"), F.lit(0)).cast("bigint").alias("_all"),
        F.coalesce(F.sum("congested"), F.lit(0)).cast("bigint").alias("_pos"),
        F.count_if(F.col("kept")).alias("runs_kept"),
        F.count_if(~F.col("kept")).alias("runs_dropped"),
    )
    classes = F.inline(
        F.array(
            F.struct(F.lit(0).alias(LABEL), (F.col("_all") - F.col("_pos")).alias("windows")),
            F.struct(F.lit(1).alias(LABEL), F.col("_pos").alias("windows")),
        )
    )
    out = totals.select(classes, "_all", "runs_kept", "runs_dropped")
    return out.select(
        LABEL,
        "windows",
        F.when(F.col("_all") > 0, F.col("windows") / F.col("_all")).otherwise(F.lit(0.0)).alias("share"),
        "runs_kept",
        "runs_dropped",
    )


def _run_bucket() -> Column:
    return F.floor(F.col("window_idx") / F.lit(SECONDS_PER_BUCKET))


def _lagged(w: Window, label_col: str | None) -> dict[str, Column]:
    u = F.col("link_utilization")
    u1, u2, u3 = F.lag(u, 1).over(w), F.lag(u, 2).over(w), F.lag(u, 3).over(w)
    rolling = (
        F.when(u3.isNotNull(), ((u3 + u2) + u1) / F.lit(3.0))
        .when(u2.isNotNull(), (u2 + u1) / F.lit(2.0))
        .otherwise(u1)
    )
    cols = {
        "throughput_lag1": F.lag("throughput", 1).over(w),
        "delay_lag1": F.lag("avg_delay", 1).over(w),
        "loss_lag1": F.lag("packet_loss_rate", 1).over(w),
        "utilization_lag1": u1,
        "rolling_mean_util": rolling,
        "utilization_change": u1 - u2,
    }
    if label_col is not None:
        cols["next_label"] = F.lead(label_col, 1).over(w)
    return cols


def lag_features(windows: DataFrame) -> DataFrame:
    """Distinct windows with the previous present window's four metrics, per run."""
    d = dedupe_windows(windows)
    out = offset_features(
        d, ["run_id"], [F.col("window_idx")], lambda w: _lagged(w, None), before=3, after=0, bucket=_run_bucket()
    )
    return out


def future_label(labelled: DataFrame, horizon: int = 1) -> DataFrame:
    """Each window's own label and the label ``horizon`` present rows later in its run."""
    out = offset_features(
        labelled,
        ["run_id"],
        [F.col("window_idx")],
        lambda w: {"next_congestion": F.lead(LABEL, horizon).over(w)},
        before=0,
        after=horizon,
        bucket=_run_bucket(),
    )
    return out.select("run_id", "window_idx", F.col(LABEL).alias("current_congestion"), "next_congestion")


def training_table(windows: DataFrame, scope: str = "run", **thresholds: float) -> DataFrame:
    """The labelled, lagged table for next-window congestion prediction, before screening.

    Dedupe, label, keep mixed runs, then lag features over present rows and the
    next row's label as target; rows with any null are dropped.  ``scope='run'``
    orders within each run.  ``scope='global'`` orders all kept rows together by
    ``(window_idx, run_id)``, so a previous row may belong to another run.
    """
    labelled = keep_mixed_runs(label_windows(windows, **thresholds))
    if scope == "run":
        lagged = offset_features(
            labelled,
            ["run_id"],
            [F.col("window_idx")],
            lambda w: _lagged(w, LABEL),
            before=3,
            after=1,
            bucket=_run_bucket(),
        )
    elif scope == "global":
        lagged = offset_features(
            labelled,
            [],
            [F.col("window_idx"), F.col("run_id")],
            lambda w: _lagged(w, LABEL),
            before=3,
            after=1,
        )
    else:
        raise ValueError(f"unknown scope {scope!r}")
    table = lagged.select(
        "run_id",
        "window_idx",
        "time_window",
        F.col("next_label").cast("double").alias(LABEL),
        *FEATURES,
    )
    return table.dropna(subset=[LABEL, *FEATURES])


def pearson(x: str, y: str) -> Column:
    """Population Pearson correlation; null when either column has no variance."""
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(den > 0, F.covar_pop(x, y) / den)


def leakage_screen(table: DataFrame, limit: float = LEAKAGE_LIMIT, features: list[str] = FEATURES) -> DataFrame:
    """Correlation of each feature with the label, and whether it leaks (abs r > limit)."""
    agg = table.agg(*[pearson(f, LABEL).alias(f) for f in features])
    rows = agg.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features]))
    )
    return rows.select(
        "feature", "r", F.coalesce(F.abs(F.col("r")) > F.lit(float(limit)), F.lit(False)).alias("dropped")
    )


def constant_screen(table: DataFrame, features: list[str]) -> DataFrame:
    """Min and max of each feature and whether it is constant; one pass, no distinct shuffle."""
    agg = table.agg(*[F.min(f).alias(f"min_{f}") for f in features], *[F.max(f).alias(f"max_{f}") for f in features])
    rows = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"min_{f}").cast("double").alias("min_value"),
                        F.col(f"max_{f}").cast("double").alias("max_value"),
                    )
                    for f in features
                ]
            )
        )
    )
    return rows.select(
        "feature", "min_value", "max_value", F.coalesce(F.col("min_value").eqNullSafe(F.col("max_value")), F.lit(True)).alias("dropped")
    )


def correlation_matrix(table: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of ``columns`` in one aggregation.

    Each pair is computed once for both orders.  A column's r with itself is exactly 1,
    unless it has no spread.
    """
    pairs = [(a, b) for a in columns for b in columns]
    once = {(a, b): pearson(a, b) for i, a in enumerate(columns) for b in columns[i:]}
    own = lambda r: F.when(r.isNotNull() & ~F.isnan(r), F.lit(1.0)).otherwise(r)
    agg = table.agg(*[(own(r) if a == b else r).alias(f"{a}|{b}") for (a, b), r in once.items()])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{a}|{b}`" if (a, b) in once else f"`{b}|{a}`").alias("r"))
                    for a, b in pairs
                ]
            )
        )
    )


def dataset_gate(
    table: DataFrame,
    max_share: float = 0.8,
    min_share: float = 0.2,
    min_rows: int = 300,
    warn_rows: int = 500,
) -> DataFrame:
    """One status row: ``fail_imbalance``, ``fail_size``, ``warn_size`` or ``pass``."""
    agg = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    share = F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).otherwise(F.lit(0.0))
    status = (
        F.when((F.col("positive_share") > max_share) | (F.col("positive_share") < min_share), F.lit("fail_imbalance"))
        .when(F.col("rows") < min_rows, F.lit("fail_size"))
        .when(F.col("rows") < warn_rows, F.lit("warn_size"))
        .otherwise(F.lit("pass"))
    )
    return agg.select("rows", "positives", share.alias("positive_share")).withColumn("status", status)


def first_windows(windows: DataFrame, n: int = 10) -> DataFrame:
    """The earliest ``n`` distinct windows of each run with their rank.

    ``row_number() <= n`` is planned as a window group limit, so each task keeps
    only its ``n`` earliest rows per run before the shuffle.
    """
    w = Window.partitionBy("run_id").orderBy("window_idx")
    ranked = dedupe_windows(windows).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "run_id", "window_idx", F.col("rank").cast("int"), "link_utilization", "packet_loss_rate", "avg_delay", "throughput"
    )


def window_profile(windows: DataFrame) -> DataFrame:
    """Per run: peak and mean utilization, peak delay, unweighted mean loss."""
    return dedupe_windows(windows).groupBy("run_id").agg(
        F.max("link_utilization").alias("max_utilization"),
        F.avg("link_utilization").alias("mean_utilization"),
        F.max("avg_delay").alias("max_delay"),
        F.avg("packet_loss_rate").alias("mean_loss"),
    )


def delay_spikes(windows: DataFrame, factor: float = 1.5) -> DataFrame:
    """Windows whose delay exceeds ``factor`` times the run's mean window delay.

    Delays are microsecond-exact decimals, so the mean and the comparison are
    done on exact decimal sums: ``delay > factor * sum / n`` as
    ``delay * n > factor * sum``.
    """
    d = dedupe_windows(windows).where(F.col("avg_delay").isNotNull()).withColumn(
        "_d", F.col("avg_delay").cast("decimal(20,6)")
    )
    stats = d.groupBy("run_id").agg(F.sum("_d").alias("_sum"), F.count(F.lit(1)).alias("windows"))
    joined = join_dimension(d.select("run_id", "_d"), stats, on=["run_id"], how="inner")
    spikes = joined.groupBy("run_id").agg(
        F.count_if(F.col("_d") * F.col("windows") > F.lit(factor).cast("decimal(10,4)") * F.col("_sum")).alias("spikes")
    )
    return stats.join(spikes, "run_id").select(
        "run_id",
        (F.col("_sum").cast("double") / F.col("windows")).alias("mean_delay"),
        "windows",
        "spikes",
    )
