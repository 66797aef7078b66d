"""Remove lines that many sites share: menus, notices and other boilerplate.

How many sites have a line is first estimated with a HyperLogLog sketch a line, which
aggregation can merge from any number of tasks.  Lines whose estimate is too near the
threshold to trust get an exact count.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns, free_name, quoted
from tracecast.session import materialize

MIN_SITES = 10
MIN_WORDS = 1
SKETCH_BITS = 10
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)  # three standard errors of such a sketch


def _keyed_lines(min_words: int) -> Column:
    """``line`` (hash of it without outer blanks) and ``size`` of each line; null for one of fewer than ``min_words`` words."""
    enough = rf"^\s*(\S+\s+){{{max(min_words - 1, 0)}}}\S"
    keyed = lambda line: F.struct(F.xxhash64(F.trim(line)).alias("line"), F.length(line).alias("size"))
    return F.transform(F.split("text", "\n", -1), lambda line: F.when(line.rlike(enough), keyed(line)))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """Hashes (``line``) of the lines that at least ``min_sites`` values of ``site`` have.

    A null site counts as one site of its own; null texts have no lines.
    """
    keys = F.array_distinct(F.transform(F.array_compact(_keyed_lines(min_words)), lambda line: line["line"]))
    lines = docs.select(F.xxhash64("site").alias("site"), F.explode(keys).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    spread = materialize(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line").unionByName(exact.select("line"))


def boilerplate_places(keyed: DataFrame, min_sites: int, min_words: int) -> DataFrame:
    """``key`` and ``places`` (numbers of the lines to remove) from rows of ``key``, ``site`` and ``text``.

    All lines of a widely copied document are shared by many sites, but stand in its copies
    alone.  So a shared line must also be found by ``min_sites`` sites on pages that are
    mostly made of other lines.  Then it goes everywhere, also from short pages.
    """
    shared = materialize(shared_lines(keyed, min_sites, min_words), "shared-lines")
    lines = keyed.select("key", "site", F.length("text").alias("length"), F.posexplode(_keyed_lines(min_words)).alias("place", "found"))
    lines = lines.where("found is not null").select("key", "site", "length", "place", "found.line", "found.size").join(shared, "line")
    pages = lines.groupBy("key").agg(
        F.first("site").alias("site"), F.first("length").alias("length"), F.collect_set(F.struct("place", "line", "size")).alias("found")
    )
    in_shared = F.aggregate("found", F.lit(0), lambda total, line: total + line["size"])
    pages = materialize(pages.withColumn("is_own", 2 * in_shared <= F.col("length")), "pages-with-shared-lines")
    spread = pages.where("is_own").select("site", F.explode("found.line").alias("line")).distinct().groupBy("line").count()
    gone = spread.where(F.col("count") >= min_sites).select("line")
    spots = pages.select("key", F.explode("found").alias("found")).select("key", "found.place", "found.line")
    return spots.join(gone, "line").groupBy("key").agg(F.collect_set("place").alias("places"))


def _without(text: str | None, places: list[int] | None) -> tuple[str | None, int]:
    if not places:
        return text, 0
    gone = set(places)
    return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone), len(gone)


def remove_shared_lines(docs: DataFrame, site: str, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row with its ``text`` freed from lines that ``min_sites`` sites share, and ``n_removed``.

    Lines are compared without outer blanks; those of fewer than ``min_words`` words stay.
    Copies of a widely spread document keep its lines (see :func:`boilerplate_places`), which
    whole-document de-duplication is for.  Null and empty texts stay as they are, repeated
    rows too.  An input column ``n_removed`` is replaced.
    """
    rows = docs.select(*[quoted(c) for c in docs.columns if c != "n_removed"])
    key, places, cleaned = (free_name(rows, name) for name in ("row key", "places", "cleaned text"))
    keyed = rows.withColumn(key, F.xxhash64(*[quoted(c) for c in rows.columns]))
    narrow = keyed.select(quoted(key).alias("key"), quoted(site).alias("site"), "text")
    found = boilerplate_places(narrow, min_sites, min_words).toDF(key, places)

    def start():
        def remove(batch: pa.RecordBatch) -> list[pa.Array]:
            pairs = [_without(*x) for x in zip(batch.column("text").to_pylist(), batch.column(places).to_pylist())]
            return [pa.array([t for t, _ in pairs], pa.string()), pa.array([n for _, n in pairs], pa.int32())]

        return remove

    # A sort-merge join by hint: the plan, and with it the disk it needs, is the same at every size.
    out = add_columns(keyed.join(found.hint("merge"), key, "left"), {cleaned: "string", "n_removed": "int"}, start, drop=(key, places, "text"))
    return out.withColumnRenamed(cleaned, "text").select(*[quoted(c) for c in rows.columns], "n_removed")
