"""Counts of hashed byte n-grams per group of texts, the corpus statistics of the text models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.textscan import text_bytes, text_runs

BITS = 16
BUCKETS = 1 << BITS

#: Maps a run of text bytes and its texts' bounds to one bucket per byte and a mask of the bytes that count.
Grams = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def bucket_of(code: np.ndarray) -> np.ndarray:
    """Hash 32-bit n-gram codes into ``BUCKETS`` buckets."""
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def count_grams(texts: DataFrame, grams: Grams) -> dict[str, np.ndarray]:
    """Bucket counts over all texts of each group, from columns ``group`` and ``text``.

    Rows with a null group are left out; a null text has no n-grams.  Each task adds
    up its own rows first, so what is shuffled and returned depends on the number of
    groups and buckets and not on the number of texts.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("group").dictionary_encode()
            group = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in text_runs(bounds):
                own = bounds[lo : hi + 1] - bounds[lo]
                bucket, counts = grams(data[bounds[lo] : bounds[hi]], own)
                of_text = np.repeat(group[lo:hi], np.diff(own))[counts]
                found = np.bincount(of_text * BUCKETS + bucket[counts], minlength=len(names.dictionary) * BUCKETS)
                for name, row in zip(names.dictionary.to_pylist(), found.reshape(-1, BUCKETS)):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            filled = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled), pa.string()), pa.array(filled, pa.int64()), pa.array(row[filled], pa.int64())],
                names=["group", "bucket", "n"],
            )

    rows = texts.select(F.col("group").cast("string"), F.col("text").cast("string")).where("group is not null")
    sums = rows.mapInArrow(counted, "group string, bucket long, n long").groupBy("group", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    names, bucket, n = (table.column(c).to_numpy() for c in ("group", "bucket", "n"))
    out = {}
    for name in sorted(set(names)):
        own = names == name
        out[name] = np.bincount(bucket[own], weights=n[own], minlength=BUCKETS)
    return out


def log_shares(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Log probability of each bucket, every bucket having been seen ``smoothing`` times more."""
    return np.log((counts + smoothing) / (counts.sum() + smoothing * len(counts)))
