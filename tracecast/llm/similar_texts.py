"""Join texts whose word shingles overlap by a given share.

MinHash bands bring similar texts into common buckets.  A pair's MinHash values are
then compared a few at a time, and the pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance.  What is left is
compared exactly.  Texts with the same words count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.components import connected_components
from tracecast.llm.minhash import choose_bands, exact_similarity, shingle_sets, sign_texts, sketch_texts, star_pairs, text_pairs
from tracecast.session import materialize

THRESHOLD = 0.8
HASHES = 120
RECALL = 0.9999
TOLERANCE = 1e-4
STEPS = (30, 60, 120, 240, 480)  # MinHash values compared when a pair's chances are judged
FIRST_PARTNERS = 3  # pairs that each unconnected text tries first in a bucket
PARTNER_GROWTH = 32  # times more pairs in each further round, until none is left
BLOCK_TEXTS = 8192  # texts of a bucket that one task compares with as many others
LINKED_TEXTS = 2048  # texts of a class whose links one task counts to as many others
SHINGLE_COLUMNS = 4096  # shingles that are looked at together when links are counted


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """Equal MinHash values that a pair needs after each of ``STEPS`` comparisons to stay in.

    With a uniform prior on the share of equal values, the posterior probability of at
    least ``p`` after ``m`` of ``n`` is that of at most ``m`` successes in ``n + 1`` trials
    of chance ``p``.  One-byte values are also equal by chance once in 256.
    """
    p = threshold + (1 - threshold) / 256
    needed = []
    for n in STEPS:
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        needed.append(m)
    return needed


def still_possible(a: np.ndarray, b: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sketch matrices that are never below the matches they need, and their matches in the end."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for start, stop, fewest in zip((0, *STEPS), STEPS, needed):
        matches = matches + (a[left, start:stop] == b[left, start:stop]).sum(axis=1)
        left, matches = left[matches >= fewest], matches[matches >= fewest]
    return left, matches


def _matrix(column: pa.Array) -> np.ndarray:
    """The sketches of a column, a row each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, STEPS[-1])


def prune_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Drop pairs that are unlikely to reach the threshold by their MinHash values."""
    needed = fewest_matches(threshold)
    a = sketches.select(F.col("content").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(F.col("content").alias("b"), F.col("sketch").alias("sketch_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, _ = still_possible(_matrix(batch.column("sketch_a")), _matrix(batch.column("sketch_b")), needed)
            yield batch.select(["a", "b"]).take(pa.array(left))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint")


def _missed_pairs(texts: DataFrame, sketches: DataFrame, roots: DataFrame, threshold: float, partners: int) -> DataFrame:
    """Pairs of one bucket that are not connected yet and may reach the threshold.

    Only buckets with several components are looked at, and in them only texts outside
    the largest component are compared with the others.  Each gives its ``partners``
    most promising pairs; ``more`` says that it has others.  A pair that shares several
    buckets belongs to the first of them.  The texts of a large bucket are dealt into
    blocks, and each task compares two blocks.
    """
    needed = fewest_matches(threshold)
    labelled = texts.join(roots.withColumnRenamed("node", "content"), "content", "left")
    rows = labelled.select("content", F.coalesce("root", "content").alias("root"), F.explode("bands").alias("band"))
    buckets = rows.groupBy("band", "root").count().groupBy("band").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"),
        F.count("*").alias("_roots"),
        F.ceil(F.sum("count") / BLOCK_TEXTS).cast("int").alias("_blocks"),
    )
    mixed = rows.join(buckets.where("_roots > 1").drop("_roots"), "band").withColumn("block", F.expr("pmod(hash(content), _blocks)"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = mixed.withColumn("_other", others).select(
        "content", "root", "band", "block", (F.col("root") == F.col("main")).alias("main"),
        F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("content")
        content, root, block = (table.column(c).to_numpy() for c in ("content", "root", "block"))
        main, sketch = table.column("main").to_numpy(), _matrix(table.column("sketch"))
        bands = pc.list_flatten(table.column("bands")).to_numpy().reshape(len(table), -1)
        place = int(np.flatnonzero(bands[0] == table.column("band")[0].as_py())[0])
        two_blocks = table.column("low")[0] != table.column("high")[0]
        pairs, more = [], []
        for at in np.flatnonzero(~main):
            others = np.flatnonzero((main | (root > root[at])) & ((block != block[at]) | (not two_blocks)))
            left, matches = still_possible(np.broadcast_to(sketch[at], (len(others), sketch.shape[1])), sketch[others], needed)
            here = ~(bands[others[left], :place] == bands[at, :place]).any(axis=1)
            left, matches = left[here], matches[here]
            best = others[left[np.argsort(-matches, kind="stable")[:partners]]]
            pairs.append(np.stack([np.minimum(content[best], content[at]), np.maximum(content[best], content[at])]))
            more.append(np.full(len(best), len(left) > partners))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
        return pa.table({"a": a, "b": b, "more": np.concatenate(more) if more else np.zeros(0, dtype=bool)})

    found = dealt.join(sketches, "content").groupBy("band", "low", "high").applyInArrow(compare, "a bigint, b bigint, more boolean")
    return found.groupBy("a", "b").agg(F.max("more").alias("more"))


def link_similar_texts(
    docs: DataFrame, key: str, threshold: float = THRESHOLD, n_hashes: int = HASHES, recall: float = RECALL
) -> tuple[DataFrame, DataFrame]:
    """Find all texts that are similar to others.

    ``docs`` has a unique ``key`` column and ``text``.  Returns two tables.  The first has
    every ``key`` with ``content`` (a number for each sequence of words), ``n_words`` and
    ``class`` (the smallest ``content`` that a chain of links leads to).  The second has
    ``content`` and ``text`` of all texts that share a bucket with a different one.

    Inside a bucket every text is first compared with one leader.  Texts that this leaves
    unconnected are then compared with all others of their buckets, the most promising
    pairs first, until none is left that might connect two classes.  So a large group of
    near copies costs links in proportion to its size, and yet no two similar texts stay
    in different classes.  Texts without words are a class each.
    """
    bands, rows = choose_bands(threshold, recall, n_hashes)
    signed = materialize(sign_texts(docs.select(key, "text"), bands, rows), "signatures")
    worded = signed.where("n_words > 0")
    texts = materialize(worded.select("content", "bands").dropDuplicates(["content"]), "texts")
    stars = materialize(star_pairs(texts), "stars")
    # A sort-merge join by hint: the plan, and with it the disk it needs, is the same at every size.
    colliding = stars.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    sources = worded.groupBy("content").agg(F.min(key).alias(key)).join(colliding, "content")
    own = materialize(docs.select(key, "text").join(sources.hint("merge"), key).select("content", "text"), "colliding-texts")
    # Hash functions beyond those of the bands: values that made a pair collide would overrate it.
    sketched = sketch_texts(own, STEPS[-1], bands * rows).select("content", "sketch")
    sketches = materialize(sketched.join(texts, "content"), "sketches")

    def verified(pairs: DataFrame) -> DataFrame:
        return materialize(exact_similarity(text_pairs(pairs, own)).where(F.col("similarity") >= threshold).distinct(), "links")

    links = verified(prune_pairs(stars, sketches, threshold))
    roots, tested, partners, more = connected_components(links), stars, FIRST_PARTNERS, True
    while more:
        missed = materialize(_missed_pairs(texts, sketches, roots, threshold, partners), "missed")
        more = bool(missed.where("more").limit(1).count())
        fresh = missed.select("a", "b").join(tested, ["a", "b"], "left_anti")
        found = verified(fresh)
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected_components(roots.toDF("a", "b").union(found.select("a", "b")))
        tested, partners = tested.unionByName(missed.select("a", "b")), partners * PARTNER_GROWTH
    roots = roots.select(F.col("node").alias("content"), F.col("root").alias("class"))
    found = signed.select(key, "content", "n_words").join(roots, "content", "left")
    return found.withColumn("class", F.coalesce("class", "content")), own


def _count_similar(table: pa.Table, threshold: float) -> pa.Table:
    """For each text of blocks ``low`` and ``high``, how many of the other block are similar to it."""
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    block = table.column("block").to_numpy()
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, code, texts_with = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = texts_with > 1
    text, column = np.repeat(np.arange(len(sets)), sizes)[several[code]], (np.cumsum(several) - 1)[code[several[code]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    both = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, int(several.sum()), SHINGLE_COLUMNS):
        lo, hi = np.searchsorted(column, (start, start + SHINGLE_COLUMNS))
        has = np.zeros((len(sets), SHINGLE_COLUMNS), dtype=np.float32)
        has[text[lo:hi], column[lo:hi] - start] = 1
        both += has[a] @ has[b].T
    similar = both / (sizes[a][:, None] + sizes[b] - both) >= threshold
    if low == high:
        np.fill_diagonal(similar, False)
        at, n = a, similar.sum(axis=1)
    else:
        at, n = np.concatenate([a, b]), np.concatenate([similar.sum(axis=1), similar.sum(axis=0)])
    return pa.table({"content": table.column("content").to_numpy()[at], "n_links": n.astype(np.int64)})


def count_links(classes: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``content`` and ``n_links``, the exact number of different texts that are similar to it.

    ``classes`` has ``content`` and ``class``, ``texts`` the ``text`` of each ``content``.
    Similar texts are in one class, so every pair of a class is compared once.  Large
    classes are dealt into blocks, and each task compares two blocks and returns one
    number a text, not the pairs.
    """
    members = classes.select("content", "class").distinct()
    sizes = members.groupBy("class").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = sizes.select("class", F.ceil(F.col("_n") / LINKED_TEXTS).cast("int").alias("_blocks"))
    placed = members.join(blocks, "class").withColumn("block", F.expr("pmod(hash(content), _blocks)"))
    dealt = shingle_sets(texts.join(placed, "content")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.select("content", "class", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "shingles")
    counted = dealt.groupBy("class", "low", "high").applyInArrow(lambda table: _count_similar(table, threshold), "content bigint, n_links bigint")
    return counted.groupBy("content").agg(F.sum("n_links").alias("n_links"))


def similar_groups(docs: DataFrame, key: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``class_size``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest key among the documents that are connected by
    similarities of ``threshold`` or more; ``n_copies`` counts the other documents with
    the same words, ``n_links`` the different texts that are similar to this one.
    """
    found, texts = link_similar_texts(docs, key, threshold)
    found = materialize(found, "classes")
    worded = found.where("n_words > 0")
    classes = worded.groupBy("class").agg(F.min(key).alias("class_id"), F.count("*").alias("class_size"))
    copies = worded.groupBy("content").agg((F.count("*") - 1).alias("n_copies"))
    degrees = count_links(worded, texts, threshold)
    out = worded.join(classes, "class").join(copies.join(degrees, "content", "left"), "content")
    out = out.select(key, "class_id", "class_size", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    alone = found.where("n_words = 0").select(key, F.col(key).alias("class_id"), F.lit(1).alias("class_size"), F.lit(0).alias("n_copies"), F.lit(0).alias("n_links"))
    return out.unionByName(alone)
