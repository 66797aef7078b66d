"""Rank all documents of a corpus for a set of query items by the terms they share.

The search runs in reverse: the items' terms form a small inverted index that every task
has, and the documents stream through it.  A task keeps the best documents of each item in
a heap of bounded size, and the heaps are merged at the end.  Scores are a BM25 in
integers, so they don't depend on the order of any sum.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecast.llm.columns import map_rows, quoted
from tracecast.llm.textscan import alphanumeric_scanner, text_bytes, text_runs
from tracecast.session import materialize

TOP = 10
ITEMS_AT_ONCE = 1_000  # items whose index one pass over the documents holds
DOCUMENTS_AT_ONCE = 2_000  # documents that are scored together
MERGE_TASKS = 64  # tasks that merge one item's heaps first


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item`` and ``term`` (its hash) of rows with ``item`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        scanner = alphanumeric_scanner()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in text_runs(bounds):
                words = scanner.scan(data, bounds[lo : hi + 1])
                yield [batch.column("item").take(pa.array(words.text + lo)), pa.array(words.hash.view(np.int64))]

    return map_rows(items.select("item", "text"), ["item"], {"term": "bigint"}, run).distinct()


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``n_terms`` (with repeats) and its number of each of ``terms`` (sorted hashes).

    ``terms`` (places in that array) and ``times`` list those that the text has.
    """
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        scanner, last = alphanumeric_scanner(), max(len(terms) - 1, 0)
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in text_runs(bounds):
                words, n = scanner.scan(data, bounds[lo : hi + 1]), hi - lo
                hashes = words.hash.view(np.int64)
                at = np.minimum(np.searchsorted(terms, hashes), last)
                known = terms[at] == hashes if len(terms) else np.zeros(len(at), dtype=bool)
                pair, times = np.unique(words.text[known] * max(len(terms), 1) + at[known], return_counts=True)
                text, term = np.divmod(pair, max(len(terms), 1))
                offsets = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
                yield [
                    *[batch.column(c).slice(lo, n) for c in kept],
                    pa.array(np.bincount(words.text, minlength=n)),
                    pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ]

    return map_rows(docs, kept, {"n_terms": "bigint", "terms": "array<int>", "times": "array<int>"}, run)


def term_weights(n_docs: int, found_in: np.ndarray) -> np.ndarray:
    """Whole-number weight of terms that so many of all documents have."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found_in.tolist()], dtype=np.int64)


class ItemHeaps:
    """The best documents of each item among those given so far, by score and then by the smaller key."""

    def __init__(self, n_items: int, top: int):
        self.top, self.heaps = top, [[] for _ in range(n_items)]
        self.least = np.ones(n_items, dtype=np.int64)  # a document needs this score to get in

    def update(self, scores: np.ndarray, keys: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each document."""
        for item, doc in zip(*np.nonzero(scores >= self.least[:, None])):
            entry, heap = (int(scores[item, doc]), -int(keys[doc])), self.heaps[item]
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.top:
                self.least[item] = heap[0][0]

    def rows(self) -> tuple[list[int], list[int], list[int]]:
        """Item numbers, keys and scores."""
        found = [(item, -key, score) for item, heap in enumerate(self.heaps) for score, key in heap]
        return tuple(map(list, zip(*found))) if found else ([], [], [])


def _best_documents(counted: DataFrame, postings: list[np.ndarray], weights: np.ndarray, n_docs: int, n_all: int, n_items: int, top: int) -> DataFrame:
    """The best documents of each task for the items that ``postings`` lists under each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = ItemHeaps(n_items, top)
        for whole in batches:
            for lo in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(lo, DOCUMENTS_AT_ONCE)
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                doc = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
                length = 10 + (90 * batch.column("n_terms").to_numpy() * n_docs) // max(n_all, 1)
                gain = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
                order = np.argsort(term, kind="stable")
                cuts = np.flatnonzero(np.diff(term[order], prepend=-1, append=-1)) if len(term) else []
                scores = np.zeros((n_items, batch.num_rows), dtype=np.int64)
                for a, b in zip(cuts, cuts[1:]):
                    own = order[a:b]
                    scores[np.ix_(postings[term[own[0]]], doc[own])] += gain[own]
                best.update(scores, batch.column("key").to_numpy())
        item, key, score = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, key, score)], names=["item", "key", "score"])

    return counted.mapInArrow(run, "item bigint, key bigint, score bigint")


def _ranked(found: DataFrame, top: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, key: str, items: DataFrame, item_key: str, top: int = TOP) -> DataFrame:
    """The ``top`` documents with a score above 0 for each item: ``item_key``, ``rank`` (from 1), ``key`` and ``score``.

    ``docs`` has a whole-number ``key`` and ``text``, ``items`` has ``item_key`` and ``text``.
    Terms are runs of digits, letters and characters beyond ASCII, A-Z equal to a-z.  Equal
    scores rank by ascending key.  Items with the same key are one item with the terms of
    all; null is a key like any other.  Null and empty texts have no terms.  Repeated
    documents rank one after another; documents without a key count as documents but aren't
    returned.
    """
    spark = docs.sparkSession
    named = items.select(quoted(item_key).alias("item"), F.col("text").cast("string").alias("text"))
    index = item_terms(named).toArrow()
    item, term = index.column("item").to_pylist(), index.column("term").to_numpy()
    terms = np.unique(term)
    source = docs.select(quoted(key).cast("bigint").alias("key"), F.col("text").cast("string").alias("text"))
    counted = materialize(count_terms(source, terms), "term-counts")
    n_docs, n_all = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found_in = np.zeros(len(terms), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[row["term"]] = row["count"]
    weights = term_weights(n_docs, found_in)
    keyed = counted.where("key is not null")
    known = list(dict.fromkeys(item))
    number = {name: i for i, name in enumerate(known)}
    item_of, term_of = np.array([number[name] for name in item], dtype=np.int64), np.searchsorted(terms, term)
    results = spark.createDataFrame([], "item bigint, key bigint, score bigint")
    for first in range(0, len(known), ITEMS_AT_ONCE):
        own = (item_of >= first) & (item_of < first + ITEMS_AT_ONCE)
        order = np.argsort(term_of[own], kind="stable")
        postings = np.split(item_of[own][order] - first, np.searchsorted(term_of[own][order], np.arange(1, len(terms))))
        n_items = min(ITEMS_AT_ONCE, len(known) - first)
        best = _best_documents(keyed, postings, weights, n_docs, n_all, n_items, top)
        results = results.union(best.withColumn("item", F.col("item") + first))
    dealt = results.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(MERGE_TASKS)))
    merged = _ranked(_ranked(dealt, top, "item", "part").drop("rank", "part"), top, "item")
    kind = named.schema["item"].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(known)), f"item bigint, name {kind}")
    return merged.join(F.broadcast(names), "item").select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score")
