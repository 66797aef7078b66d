"""Reading packet traces.

A trace is an append-only text log, one whitespace-separated event per line::

    event time from_node to_node packet_type size flags flow_id src_addr dst_addr seq_num [packet_id]

Traces arrive either as a ``trace_lines`` table (``run_id, file_name, line_no,
line``) or as text files.  Both paths end in the same typed ``trace`` frame.
Lines are identified by ``(file_name, line_no)``; a re-shipped chunk repeats
rows, so every reader keeps one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.functions.expr import (
    first_two_tokens,
    is_decimal,
    is_integer,
    seconds_to_micros,
    token,
    tokens,
)
from tracecast.session import join_dimension, materialize

# Fewest tokens a full event line has; the 12th (packet id) is optional.
MIN_FIELDS = 11
# Characters between tokens.
BLANKS = " \t\r\n"

TRACE_COLUMNS = [
    "run_id",
    "file_name",
    "line_no",
    "event",
    "t_us",
    "from_node",
    "to_node",
    "packet_type",
    "size_bytes",
    "flags",
    "flow_id",
    "src_addr",
    "dst_addr",
    "seq_num",
    "packet_id",
]


def unique_raw_lines(trace_lines: DataFrame) -> DataFrame:
    """One raw row per ``(file_name, line_no)``; re-shipped chunks repeat identical rows."""
    return trace_lines.dropDuplicates(["file_name", "line_no"])


def _tokenised(lines: DataFrame, split=tokens) -> DataFrame:
    """Lines with their token array ``_tok`` and token count ``_n``, as ``split`` finds them.

    The tokens come out of a one-row generator.  Filters on them then stay
    above it, so the tokenising regex runs once per line instead of once per
    reference after predicate push-down inlines the expression.
    """
    once = lines.select("*", F.explode(F.array(split(F.col("line")))).alias("_tok"))
    return once.withColumn("_n", F.size("_tok"))


def _reject_reason(min_fields: int = MIN_FIELDS):
    tok, n = F.col("_tok"), F.col("_n")
    first = token(tok, 1)
    return (
        F.when(n == 0, F.lit("blank"))
        .when(first.startswith("#"), F.lit("comment"))
        .when(n < min_fields, F.lit("short"))
        .when(~is_decimal(token(tok, 2)), F.lit("bad_time"))
        .when(~is_integer(token(tok, 6)) | token(tok, 6).try_cast("bigint").isNull(), F.lit("bad_size"))
    )


def parse_trace_lines(trace_lines: DataFrame, dedupe: bool = True, events: str = "") -> DataFrame:
    """Strictly parse trace text into typed events.

    Skips blank lines, ``#`` comments, lines under 11 tokens and lines whose time
    is not a decimal number or whose size is not an integer.  Times become exact
    integer microseconds.  When the 12th token is missing the packet id is
    ``src_addr-dst_addr-seq_num``.  With ``dedupe`` the result keeps one row per
    ``(file_name, line_no)``.  Copies are identical lines, so they are removed
    before parsing: the shuffle then carries one text column instead of fifteen
    typed ones, and the parsing runs after it, spread over all shuffle
    partitions rather than only over the scan's splits.  Operators that need a
    few event kinds parse with ``dedupe=False``, filter, and de-duplicate only
    the rows they keep.  ``events`` names the one-letter codes that they need, such
    as ``"+r"``: lines that begin otherwise are left out before they are split.
    """
    if events:
        trace_lines = trace_lines.where(F.ltrim("line", F.lit(BLANKS)).substr(1, 1).isin(*events))
    t = _tokenised(unique_raw_lines(trace_lines) if dedupe else trace_lines)
    tok = F.col("_tok")
    if events:
        t = t.where(token(tok, 1).isin(*events))
    parsed = t.where(_reject_reason().isNull()).select(
        "run_id",
        "file_name",
        "line_no",
        token(tok, 1).alias("event"),
        seconds_to_micros(token(tok, 2)).alias("t_us"),
        token(tok, 3).alias("from_node"),
        token(tok, 4).alias("to_node"),
        token(tok, 5).alias("packet_type"),
        token(tok, 6).try_cast("bigint").alias("size_bytes"),
        token(tok, 7).alias("flags"),
        token(tok, 8).alias("flow_id"),
        token(tok, 9).alias("src_addr"),
        token(tok, 10).alias("dst_addr"),
        token(tok, 11).alias("seq_num"),
        F.coalesce(
            token(tok, 12), F.concat_ws("-", token(tok, 9), token(tok, 10), token(tok, 11))
        ).alias("packet_id"),
    )
    return parsed


def parse_trace_lenient(trace_lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lenient parse for count-only reports.

    Keeps every line that is not blank, not a comment and has at least two
    tokens.  ``t_us`` is null when the time token is not a decimal number, so such
    lines still count as events.  Copies are removed from the raw lines first,
    as in :func:`parse_trace_lines`.
    """
    t = _tokenised(unique_raw_lines(trace_lines) if dedupe else trace_lines, first_two_tokens)
    tok = F.col("_tok")
    kept = t.where((F.col("_n") >= 2) & ~token(tok, 1).startswith("#"))
    out = kept.select(
        "run_id",
        "file_name",
        "line_no",
        token(tok, 1).alias("event"),
        seconds_to_micros(token(tok, 2)).alias("t_us"),
    )
    return out


def timed_events(trace_lines: DataFrame) -> DataFrame:
    """Every line with its ``event`` code and ``t_us``, read leniently; both are null if it has no numeric time."""
    first, t_us = token(F.col("_tok"), 1), seconds_to_micros(token(F.col("_tok"), 2))
    timed = ~first.startswith("#") & t_us.isNotNull()
    return _tokenised(trace_lines, first_two_tokens).select(
        "run_id", "file_name", "line_no", F.when(timed, first).alias("event"), F.when(timed, t_us).alias("t_us")
    )


def trace_line_quarantine(trace_lines: DataFrame) -> DataFrame:
    """Every line the strict reader rejects, with the first rule it breaks.

    Reasons, checked in this order: ``blank``, ``comment``, ``short``,
    ``bad_time``, ``bad_size``.  ``line`` is the original, untrimmed text.
    """
    t = _tokenised(trace_lines)
    rejected = t.withColumn("reason", _reject_reason()).where(F.col("reason").isNotNull())
    return rejected.select("run_id", "file_name", "line_no", "reason", "line").dropDuplicates(
        ["file_name", "line_no"]
    )


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per run and reason."""
    return quarantine.groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


# Default rule for finding the run of a trace file: the run id is the name of
# the folder that holds it, as in ``sim/baseline/<run_id>/out.tr.000``.
RUN_FROM_PATH = r"/([0-9]+)/[^/]*$"


def read_trace_text(
    spark: SparkSession, paths: list[str] | str, run_pattern: str = RUN_FROM_PATH
) -> DataFrame:
    """Read trace text files into a ``trace_lines``-shaped frame.

    The text source splits large files across tasks, so one huge capture is
    still read in parallel.  The run id is taken from each file's path with
    ``run_pattern`` (first group).  The text source exposes no line position, so
    ``line_no`` is a number that no other line of the scan has.  Lines keep their
    order within a split of a file.
    """
    if isinstance(paths, str):
        paths = [paths]
    path = F.col("_metadata.file_path")
    return spark.read.text(paths).select(
        F.regexp_extract(path, run_pattern, 1).try_cast("bigint").alias("run_id"),
        path.alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def _plain_path(path):
    """A path without the slashes that readers write differently: ``file:///a`` and ``/a`` are one."""
    return F.regexp_replace(F.regexp_replace(path, "^file:/*", "/"), "^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def read_runs(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The trace files below ``folder`` that a manifest names, as one ``trace_lines``-shaped frame.

    ``manifest`` has ``path`` and ``run_id``, a row for each file; other files are left out.
    All files of a run form one trace.  Lines end with a line feed.  As in
    :func:`read_trace_text`, ``line_no`` only tells the lines of a scan apart.

    Paths are compared once per file, not per line.  The matching files are stored, so Spark
    knows how few they are and sends them to the lines instead of shuffling all lines by file.
    """
    address = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))  # readers report addresses, with %20 for a blank
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    listed = stored.select(address.alias("file_name"), _plain_path(decoded).alias("_path"))
    wanted = manifest.select(_plain_path(F.col("path")).alias("_path"), "run_id").distinct()
    files = materialize(listed.join(wanted, "_path").select("file_name", "run_id"), "run-files")
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = lines.select(address.alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return join_dimension(lines, files, on=["file_name"], how="inner").select("run_id", "file_name", "line_no", "line")
