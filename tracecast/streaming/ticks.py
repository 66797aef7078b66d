"""Live tick counts from a growing trace.

The stream reads trace lines (``run_id, file_name, line_no, line``) as files arrive.
Each line counts once, however often it is shipped: a state for every stretch of a file
holds the line numbers seen so far as merged ranges, so it grows with the gaps between
them and not with the lines.  What a batch adds to each tick is appended to the tick
table.  Late lines are further additions, and the sum over all batches is the final count.
Spark's file sink commits each batch once, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracecast.operators import online as ON
from tracecast.sources.trace import RUN_FROM_PATH, timed_events

TRACE_LINES_SCHEMA = "run_id bigint, file_name string, line_no bigint, line string"
# A tick's additional events.  Tick -1 holds only the latest time of a run's new events.
TICK_PARTS_SCHEMA = "run_id bigint, k bigint, packets_sent bigint, packets_received bigint, packets_dropped bigint, max_t_us bigint"
STRETCH_LINES = 65_536  # lines of a file that one state keeps track of
EVENT_CODES = ["+", "r", "d"]
CLOCK = -1


def read_trace_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of trace lines as a stream; each new file in ``source_dir`` is new input."""
    reader = spark.readStream.schema(TRACE_LINES_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)


def read_log_stream(spark: SparkSession, source_dir: str, run_pattern: str = RUN_FROM_PATH) -> DataFrame:
    """Trace logs as a stream of trace lines; each new text file below ``source_dir`` is new input.

    Files are read whole, so a line is known by its file's name and its position there, also
    after a restart or when a folder with the same files is shipped again.  Monitors should
    start a new file every few megabytes.  The run comes from the path by ``run_pattern``.
    """
    path = F.col("_metadata.file_path")
    run_id = F.regexp_extract(path, run_pattern, 1).try_cast("bigint")
    files = spark.readStream.schema("value string").options(recursiveFileLookup=True, wholetext=True).format("text").load(source_dir)
    named = files.select(run_id.alias("run_id"), F.concat_ws("/", run_id, F.col("_metadata.file_name")).alias("file_name"), "value")
    lines = F.posexplode(F.split("value", "\n", -1)).alias("line_no", "line")
    return named.select("run_id", "file_name", lines).withColumn("line_no", F.col("line_no").cast("bigint"))


def add_to_ranges(ranges: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted, distinct ``numbers`` are outside ``ranges``, and the ranges with them.

    ``ranges`` has a row (first, last) for each, in order and without neighbours that touch.
    """
    at = np.searchsorted(ranges[:, 0], numbers, side="right") - 1
    fresh = (at < 0) | (ranges[at, 1] < numbers) if len(ranges) else np.ones(len(numbers), dtype=bool)
    both = np.concatenate([ranges, np.stack([numbers[fresh]] * 2, axis=1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    starts = np.flatnonzero(np.concatenate([[True], both[1:, 0] > both[:-1, 1] + 1]))
    ends = np.append(starts[1:], len(both)) - 1
    return fresh, np.stack([both[starts, 0], both[ends, 1]], axis=1) if len(both) else both


def _count_new_lines(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the lines of one stretch of a file add to the ticks of its run.

    ``event`` is a code's place in ``EVENT_CODES``, from 1; 0 stands for all others.
    """
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("line_no").sort_values("line_no")
    ranges = np.frombuffer(state.get[0] if state.exists else b"", dtype=np.int64).reshape(-1, 2)
    fresh, ranges = add_to_ranges(ranges, rows["line_no"].to_numpy(dtype=np.int64))
    state.update((ranges.tobytes(),))
    events = rows[fresh & rows["t_us"].notna().to_numpy()]
    if events.empty:
        return
    at, code = events["t_us"].to_numpy(dtype=np.int64), events["event"].to_numpy()
    first = np.maximum(-((ON.FIRST_TICK_US - at) // ON.TICK_EVERY_US), 0)
    last = (at + ON.TICK_WIDTH_US - ON.FIRST_TICK_US) // ON.TICK_EVERY_US
    within = np.maximum(last - first + 1, 0)
    tick = np.repeat(first, within) + np.arange(within.sum()) - np.repeat(np.cumsum(within) - within, within)
    ticks, place = np.unique(tick, return_inverse=True)
    counts = [np.bincount(place, weights=np.repeat(code == c, within), minlength=len(ticks)).astype(np.int64) for c in range(1, len(EVENT_CODES) + 1)]
    run_id = int(events["run_id"].iloc[0])
    rows = [(run_id, CLOCK, 0, 0, 0, int(at.max())), *[(run_id, *row, None) for row in zip(ticks.tolist(), *[c.tolist() for c in counts])]]
    out = pd.DataFrame(rows, columns=["run_id", "k", "packets_sent", "packets_received", "packets_dropped", "max_t_us"])
    yield out.astype({"max_t_us": "Int64"})


def tick_parts(lines: DataFrame) -> DataFrame:
    """What each batch of lines adds to the ticks (``TICK_PARTS_SCHEMA``).

    The state function travels to the Python workers by value, so they do not need this
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    code = F.coalesce(F.array_position(F.array(*map(F.lit, EVENT_CODES)), F.col("event")), F.lit(0))
    events = timed_events(lines).withColumns({"event": code, "stretch": F.floor(F.col("line_no") / F.lit(STRETCH_LINES))})
    return events.where("run_id is not null").groupBy("run_id", "file_name", "stretch").applyInPandasWithState(
        _count_new_lines, TICK_PARTS_SCHEMA, "ranges binary", "append", GroupStateTimeout.NoTimeout
    )


def start_table_stream(rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, each batch once; ``available_now`` reads what is there and stops."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def start_tick_stream(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Follow trace lines and keep the tick table at ``table_dir`` up to date."""
    return start_table_stream(tick_parts(lines), table_dir, checkpoint_dir, available_now)


def read_tick_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every tick with its counts so far, ticks without events too, and the online metrics."""
    parts = spark.read.schema(TICK_PARTS_SCHEMA).parquet(table_dir)
    grid = ON.tick_grid(parts.where(F.col("k") == CLOCK).select("run_id", F.col("max_t_us").alias("t_us")))
    names = ["packets_sent", "packets_received", "packets_dropped"]
    counts = parts.where(F.col("k") != CLOCK).groupBy("run_id", "k").agg(*[F.sum(c).alias(c) for c in names])
    filled = grid.join(counts, ["run_id", "k"], "left").fillna(0, subset=names)
    ticks = filled.withColumn("tick_us", F.lit(ON.FIRST_TICK_US) + F.col("k") * F.lit(ON.TICK_EVERY_US))
    return ON.tick_metrics(ticks).select(*ON.TICK_COLUMNS)
