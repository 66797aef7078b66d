"""MinHash signatures of texts, banding, and the exact similarity of text pairs.

Texts are compared as sets of word shingles: ``SHINGLE_WORDS`` consecutive words of
digits, letters and characters beyond ASCII, A-Z equal to a-z.  A text with fewer
words is one shingle; a text without words is like no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns
from tracecast.llm.textscan import Words, alphanumeric_scanner, mix, powers, text_bytes, text_runs, window_hashes

SHINGLE_WORDS = 5
_PLACE = 0xC2B2AE3D27D4EB4F


def choose_bands(threshold: float, recall: float, n_hashes: int) -> tuple[int, int]:
    """The most selective (bands, rows a band) that still bring ``recall`` of the pairs at ``threshold`` together."""
    fitting = [(n_hashes // r, r) for r in range(1, n_hashes + 1) if 1 - (1 - threshold**r) ** (n_hashes // r) >= recall]
    return fitting[-1] if fitting else (n_hashes, 1)


def shingles(words: Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle, in order of the texts."""
    hashes, first = window_hashes(words, SHINGLE_WORDS)
    counts = np.bincount(words.text, minlength=n_texts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if not len(short):
        return hashes, words.text[first]
    whole = content_keys(words, n_texts)[short]
    text = np.concatenate([words.text[first], short])
    order = np.argsort(text, kind="stable")
    return np.concatenate([hashes, whole])[order], text[order]


def content_keys(words: Words, n_texts: int) -> np.ndarray:
    """A hash of each text's words in order, 0 for one without words."""
    starts = np.flatnonzero(np.diff(words.text, prepend=-1))
    keys = np.zeros(n_texts, dtype=np.uint64)
    if len(starts):
        place = np.arange(len(words.text)) - np.repeat(starts, np.diff(np.append(starts, len(words.text))))
        keys[words.text[starts]] = mix(np.add.reduceat(words.hash * powers(_PLACE, int(place.max()) + 1)[place], starts))
    return keys


class MinHasher:
    """The smallest value of each of ``n_values`` hash functions over a text's shingles; ``first`` numbers them."""

    def __init__(self, n_values: int, first: int = 0):
        seeds = mix(np.arange(2 * first + 1, 2 * (first + n_values) + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        self.low, self.high = seeds[::2], seeds[1::2]

    def __call__(self, words: Words, n_texts: int) -> np.ndarray:
        least = np.zeros((n_texts, len(self.low)), dtype=np.uint32)
        hashes, text = shingles(words, n_texts)
        if len(hashes):
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
            for i in range(least.shape[1]):
                least[text[starts], i] = np.minimum.reduceat(low * self.low[i] + high * self.high[i], starts)
        return mix(least.astype(np.uint64) + np.arange(least.shape[1], dtype=np.uint64) * np.uint64(1 << 32))


class Signer:
    """Computes content keys and band keys of text columns."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.scanner, self.hasher = alphanumeric_scanner(), MinHasher(bands * rows)

    def __call__(self, batch: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = text_bytes(batch.column("text"))
        n = len(bounds) - 1
        content, n_words = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int32)
        keys = np.zeros((n, self.bands), dtype=np.int64)
        for lo, hi in text_runs(bounds):
            words = self.scanner.scan(data, bounds[lo : hi + 1])
            content[lo:hi], n_words[lo:hi] = content_keys(words, hi - lo), np.bincount(words.text, minlength=hi - lo)
            values = self.hasher(words, hi - lo).reshape(hi - lo, self.bands, self.rows)
            keys[lo:hi] = mix(np.add.reduce(values, axis=2)).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum(n_words > 0)]) * self.bands
        return [
            pa.array(content.view(np.int64)),
            pa.array(n_words),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys[n_words > 0].ravel())),
        ]


def sign_texts(rows: DataFrame, bands: int, band_rows: int) -> DataFrame:
    """Replace ``text`` by ``content`` (equal for equal word sequences), ``n_words`` and ``bands``."""
    added = {"content": "bigint", "n_words": "int", "bands": "array<bigint>"}
    return add_columns(rows, added, lambda: Signer(bands, band_rows), drop=("text",))


def sketch_texts(rows: DataFrame, n_values: int, first: int) -> DataFrame:
    """Add ``sketch``: one byte of each of ``n_values`` MinHash values, from hash function ``first`` on."""

    def start():
        scanner, hasher = alphanumeric_scanner(), MinHasher(n_values, first)

        def sketch(batch: pa.RecordBatch) -> list[pa.Array]:
            data, bounds = text_bytes(batch.column("text"))
            parts = [hasher(scanner.scan(data, bounds[lo : hi + 1]), hi - lo) for lo, hi in text_runs(bounds)]
            return [pa.array([row.tobytes() for part in parts for row in (part & np.uint64(255)).astype(np.uint8)], pa.binary())]

        return sketch

    return add_columns(rows, {"sketch": "binary"}, start)


def shingle_sets(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: the hashes of its distinct shingles, 8 bytes each."""

    def start():
        scanner = alphanumeric_scanner()

        def collect(batch: pa.RecordBatch) -> list[pa.Array]:
            data, bounds = text_bytes(batch.column("text"))
            sets = []
            for lo, hi in text_runs(bounds):
                hashes, text = shingles(scanner.scan(data, bounds[lo : hi + 1]), hi - lo)
                cuts = np.searchsorted(text, np.arange(hi - lo + 1))
                sets += [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
            return [pa.array(sets, pa.binary())]

        return collect

    return add_columns(rows, {"shingles": "binary"}, start, drop=("text",))


def _own_sets(column: pa.Array, scanner) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (key, text number); a key stands for shingle and text number."""
    keys, texts = [], []
    data, bounds = text_bytes(column)
    for lo, hi in text_runs(bounds):
        hashes, text = shingles(scanner.scan(data, bounds[lo : hi + 1]), hi - lo)
        key, at = np.unique(mix(hashes + (text + lo).astype(np.uint64) * np.uint64(_PLACE)), return_index=True)
        keys.append(key)
        texts.append(text[at] + lo)
    return (np.concatenate(keys), np.concatenate(texts)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def exact_similarity(pairs: DataFrame) -> DataFrame:
    """Replace ``text_a`` and ``text_b`` by their Jaccard ``similarity``."""

    def start():
        scanner = alphanumeric_scanner()

        def compare(batch: pa.RecordBatch) -> list[pa.Array]:
            (a, of_a), (b, of_b) = (_own_sets(batch.column(c), scanner) for c in ("text_a", "text_b"))
            n = batch.num_rows
            both = np.bincount(of_a[np.isin(a, b, assume_unique=True)], minlength=n)
            either = np.bincount(of_a, minlength=n) + np.bincount(of_b, minlength=n) - both
            return [pa.array(both / np.maximum(either, 1))]

        return compare

    return add_columns(pairs, {"similarity": "double"}, start, drop=("text_a", "text_b"))


def star_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts that share a band: each text with the smallest ``content`` of its bucket.

    That is one pair a text and band at most, however many texts share the bucket.
    """
    rows = texts.select("content", F.explode("bands").alias("band"))
    leaders = rows.groupBy("band").agg(F.min("content").alias("a"), F.max("content").alias("_last")).where("a < _last").drop("_last")
    return rows.join(leaders, "band").where("a < content").select("a", F.col("content").alias("b")).distinct()


def text_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text_a`` and ``text_b`` from rows of ``content`` and ``text``."""
    a = texts.select(F.col("content").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("content").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b")
