"""Align the tokens of two tokenizers over a corpus and count which tokens they match.

Both tokenizers cut the same bytes.  Offsets where tokens of both end divide a text into
groups; the last tokens of a group end together and form a link.  Most groups are one
token of each with the same bytes.  These need no pairs: an array gives each id of the
first tokenizer the id of the second with the same bytes, and they are counted in one
number for each id.  Only the links of other groups are counted as pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns, map_rows, quoted
from tracecast.llm.packing import load_encoder
from tracecast.llm.sentencepieces import SPACE, PieceCodec
from tracecast.llm.textscan import text_bytes, text_runs
from tracecast.session import materialize

FREQUENT_PAIRS = 100_000  # pairs of ids that every task knows the counts of, at most
_PAIR = 1 << 32  # a pair (a, b) is the number a * _PAIR + b

ALIGNED = {
    "row": "bigint",
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "groups": "string",
    "same": "array<int>",
    "same_times": "array<int>",
    "pairs": "array<bigint>",
    "pair_times": "array<int>",
}


class TokenAligner:
    """Groups the tokens of a byte-level BPE (A, a ``tokenizer.json``) and a SentencePiece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        with open(a_file, encoding="utf-8") as file:
            vocabulary = json.load(file)
        # Without added tokens their strings in a text are plain text.
        self.encode_a = load_encoder(json.dumps(vocabulary | {"added_tokens": []}))
        self.codec = PieceCodec(b_file)
        self.bytes_a = token_bytes(vocabulary["model"]["vocab"])
        self.bytes_b = self.codec.surface
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.same = same_bytes(self.bytes_a, self.codec)
        width = len(str(max(len(self.bytes_a), len(self.bytes_b)))) + 1
        numbers = [str(i).encode() for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.digits = np.frombuffer(b"".join(n.ljust(width) for n in numbers), dtype=np.uint8).reshape(-1, width)
        self.n_digits = np.array([len(n) for n in numbers])

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a blank and the text by A and B, or None if either's bytes aren't the text's."""
        a, b = self.encode_a(" " + text), np.frombuffer(self.codec.encode(text), dtype=np.int32)
        whole = b" " + text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != whole:
            return None
        return np.array(a, dtype=np.int32), b

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` but for ``row``."""
        none = np.zeros(0, dtype=np.int32)
        found = [(self.tokens(text) if text else None) or (none, none) for text in texts]
        n = len(texts)
        n_a, n_b = (np.array([len(pair[side]) for pair in found], dtype=np.int64) for side in (0, 1))
        a, b = (np.concatenate([none, *[pair[side] for pair in found]]) for side in (0, 1))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        beside = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[beside] == end_a) if len(a) else np.zeros(0, dtype=np.int64)
        last_b = beside[last_a]
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text = np.repeat(np.arange(n), n_a)[last_a]
        link_a, link_b = a[last_a].astype(np.int64), b[last_b].astype(np.int64)
        plain = (in_a == 1) & (in_b == 1) & (self.same[link_a] == link_b)
        return [
            pa.array(n_a),
            pa.array(n_b),
            pa.array(np.bincount(text, minlength=n)),
            pa.array(self._render(a, b, last_a, last_b, in_a, in_b, text, n), pa.string()),
            *_times(text[plain], link_a[plain], n, pa.int32()),
            *_times(text[~plain], link_a[~plain] * _PAIR + link_b[~plain], n, pa.int64()),
        ]

    def _render(self, a, b, last_a, last_b, in_a, in_b, text, n) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        ids, ends = np.empty(len(a) + len(b), dtype=np.int64), np.full(len(a) + len(b), ord(","), dtype=np.uint8)
        ids[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = a
        ids[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = b
        ends[last_a + last_b + 1 - in_b] = ord("|")
        ends[last_a + last_b + 1] = ord(";")
        sizes = self.n_digits[ids]
        written = self.digits[ids]
        written[np.arange(len(ids)), sizes] = ends
        out = written[np.arange(written.shape[1]) <= sizes[:, None]].tobytes().decode("ascii")
        tokens = np.bincount(text, weights=in_a + in_b, minlength=n).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes + 1)])[np.concatenate([[0], np.cumsum(tokens)])].tolist()
        return [out[lo : max(hi - 1, lo)] for lo, hi in zip(bounds, bounds[1:])]


def token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, whose characters stand for bytes: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(byte[c] for c in token)
    return table


def same_bytes(bytes_a: list[bytes], codec: PieceCodec) -> np.ndarray:
    """The B id with the same bytes for each A id, or -1; of a byte and a character piece the latter."""
    known = {bytes([b]): i for b, i in enumerate(codec.byte_ids)} | {piece.replace(SPACE, " ").encode(): i for piece, i in codec.id_of.items()}
    return np.array([known.get(token, -1) for token in bytes_a], dtype=np.int64)


def _times(text: np.ndarray, value: np.ndarray, n: int, kind: pa.DataType) -> tuple[pa.Array, pa.Array]:
    """Each text's distinct values and how often it has them, as two columns of lists."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(value, prepend=-1) != 0))
    offsets = pa.array(np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32))
    times = np.diff(np.append(first, len(text))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(value[first]).cast(kind)), pa.ListArray.from_arrays(offsets, pa.array(times))


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Replace ``text`` by the alignment of its tokens, with a blank put before the text.

    Added are ``row`` (a number of its own for each row), ``n_a``, ``n_b``, ``n_groups``
    (as many as links), ``groups`` (like ``a1,a2|b1;a3|b2,b3``), and the text's distinct
    links with their numbers: ``same`` holds A ids linked to the B id of the same bytes,
    ``pairs`` all others as ``a * 2**32 + b``.  A text that is null or empty, or that either
    tokenizer can't give back byte for byte, has no tokens.  Other columns and repeated rows
    pass through; columns with the names of the added ones are replaced.  Both files must be
    readable on every executor.
    """
    kept = [c for c in docs.columns if c not in ALIGNED and c != "text"]
    source = docs.select(*[quoted(c) for c in kept], F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        align = TokenAligner(a_file, b_file)
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            for lo, hi in text_runs(bounds):
                part = batch.slice(lo, hi - lo)
                yield [*[part.column(c) for c in kept], part.column("row"), *align(part.column("text").to_pylist())]

    return map_rows(source, kept, ALIGNED, run)


def count_same(aligned: DataFrame) -> dict[int, int]:
    """How often each A id is linked to the B id of the same bytes; each task adds up its rows first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times"))
            own = np.bincount(ids, weights=times, minlength=len(total)).astype(np.int64)
            own[: len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["a", "n"])

    sums = aligned.select("same", "same_times").mapInArrow(counted, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n"))
    return {row["a"]: row["n"] for row in sums.collect()}


def _links(aligned: DataFrame, *columns: str) -> DataFrame:
    """A row for each distinct pair of each text."""
    zipped = F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")
    return aligned.select(*columns, zipped).select(*columns, F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))


def score_links(aligned: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Say how common each row's links are in the whole table.

    ``aligned`` is a stored result of :func:`align_tokens`; its columns of links are
    replaced by ``n_best`` (links whose pair is the most frequent, or as frequent as that,
    among those of its B id) and ``count_sum`` (the sum of the pairs' counts over the links).

    Vectors of the vocabularies' lengths and the counts of at most ``FREQUENT_PAIRS`` pairs go
    to every task.  Those pairs are the ones with more than that share of all links, so the
    other pairs, which are joined by a shuffle, each have few rows.
    """
    counts = materialize(_links(aligned).groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > total // FREQUENT_PAIRS)
    rare = counts.where(F.col("n") <= total // FREQUENT_PAIRS)
    hot = frequent.orderBy("pair").toArrow()
    hot_pair, hot_n = hot.column("pair").to_numpy(), hot.column("n").to_numpy()
    with open(a_file, encoding="utf-8") as file:
        same = same_bytes(token_bytes(json.load(file)["model"]["vocab"]), PieceCodec(b_file))
    same_n, best = np.zeros(len(same), dtype=np.int64), np.zeros(int(same.max()) + 1, dtype=np.int64)
    for a, n in count_same(aligned).items():
        same_n[a] = n
        best[same[a]] = max(best[same[a]], n)
    highest = counts.groupBy(F.pmod("pair", F.lit(_PAIR)).alias("b")).agg(F.max("n").alias("n")).collect()
    best = np.pad(best, (0, max([0, *[row["b"] + 1 - len(best) for row in highest]])))
    for row in highest:
        best[row["b"]] = max(best[row["b"]], row["n"])

    def start():
        def per_text(column: pa.Array, values: np.ndarray) -> np.ndarray:
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[ends[1:]] - sums[ends[:-1]]

        def known(batch: pa.RecordBatch) -> list[pa.Array]:
            a, times, pair, pair_times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times", "pairs", "pair_times"))
            n = same_n[a]
            at = np.minimum(np.searchsorted(hot_pair, pair), max(len(hot_pair) - 1, 0))
            pair_n = np.where(hot_pair[at] == pair, hot_n[at], 0) if len(hot_pair) else np.zeros(len(pair), dtype=np.int64)
            plain, other = batch.column("same"), batch.column("pairs")
            is_best = (pair_n > 0) & (pair_n == best[pair % _PAIR])
            return [
                pa.array(per_text(plain, times * (n == best[same[a]])) + per_text(other, pair_times * is_best)),
                pa.array(per_text(plain, times * n) + per_text(other, pair_times * pair_n)),
            ]

        return known

    links = ("same", "same_times", "pairs", "pair_times")
    scored = add_columns(aligned, {"n_best": "bigint", "count_sum": "bigint"}, start, drop=links)
    tops = aligned.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(best)], "b bigint, top bigint")
    rare = rare.withColumn("b", F.pmod("pair", F.lit(_PAIR))).join(F.broadcast(tops), "b")
    others = _links(aligned, "row").join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    others = others.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")
    )
    joined = scored.alias("scored").join(others.withColumnRenamed("row", "of_row"), F.col("row") == F.col("of_row"), "left")
    added = {"n_best": "more_best", "count_sum": "more_sum"}
    return joined.select(*[(quoted(c) + F.coalesce(added[c], F.lit(0))).alias(c) if c in added else F.col("scored." + f"`{c}`") for c in scored.columns])
