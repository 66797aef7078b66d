"""Pack tokenised documents into fixed-length training sequences with next to no padding.

The packing is minimum bin slack: each sequence starts with the longest piece left
and is filled up by the combination of other lengths that leaves the least room,
found by subset-sum dynamic programming on a bit set.  Which pieces have a length
doesn't matter to that, so the plan is made on the count of pieces of each length
(at most one number a token of capacity, however large the corpus), and one
combination is used for as many sequences as the counts allow.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracecast.llm.columns import add_columns, map_rows, quoted
from tracecast.session import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 0
SLOT_ROWS = 50_000  # pieces that are numbered in one task group, about
LONGEST_BLANK = 100_000  # characters of white space in a row that tiktoken is trusted with; it fails on a million
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the ``tokenizer.json`` with this content, a byte-level BPE.

    The ids are those of the ``tokenizers`` library.  ``tiktoken`` gives the same ones at
    about six times the speed, but doesn't know added tokens and fails on very long runs
    of white space, so texts with either are left to ``tokenizers``.

    Such files write bytes as characters: printable ones as themselves, the others as
    the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(vocabulary)
    added = {token["content"] for token in model.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_str(vocabulary)

    def encode(text: str) -> list[int]:
        long_blank = len(text) > LONGEST_BLANK and any(len(run[0]) > LONGEST_BLANK for run in re.finditer(r"\s+", text))
        if long_blank or any(token in text for token in added):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of every row's whole ``text``, each short enough for one sequence.

    A document is its tokens and an end mark (id 0), so a null or empty text is one
    piece of one token.  Only documents longer than ``capacity`` are cut, so that all
    pieces but the first are full.  The other columns are repeated for each piece;
    added are ``piece`` (from 0), ``start`` (tokens before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, on request, those
    ``ids`` as bytes.  ``tokenizer_file`` must be readable on every executor.
    """
    added = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"} | ({"ids": "binary"} if with_ids else {})
    kept = [c for c in docs.columns if c not in (*added, "text", "ids")]
    source = docs.select(*[quoted(c) for c in kept], F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        with open(tokenizer_file, encoding="utf-8") as file:
            encode = load_encoder(file.read())
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py()), END_OF_DOCUMENT], dtype="<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[lo:hi].tobytes()
                    rows.append((at, piece, lo, hi - lo, zlib.crc32(own), own if with_ids else None))
            at, piece, start, length, crc, own = zip(*rows) if rows else [()] * 6
            values = [pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
            values += [pa.array(own, pa.binary())] if with_ids else []
            index = pa.array(at, pa.int64())
            yield [*[batch.column(c).take(index) for c in kept], *values]

    return map_rows(source, kept, added, run)


@dataclass(frozen=True)
class Stretch:
    """``count`` pieces of one length that fill the same place in consecutive sequences, ``each`` at a time."""

    length: int
    first_rank: int
    each: int
    count: int
    first_sequence: int
    offset: int


def fullest_combination(left: list[int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best, ``left[n]`` being those of length ``n``.

    Bit ``s`` of ``reach`` says that some combination has ``s`` tokens.  Lengths join
    from the longest on until the room can be filled, which saves short pieces for later.
    """
    within = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in range(room, 0, -1):
        if reach >> room & 1:
            break
        if not left[length]:
            continue
        steps.append((length, reach))
        more = min(left[length], room // length)
        times = 1
        while more:
            times = min(times, more)
            reach |= reach << (times * length) & within
            more -= times
            times *= 2
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Stretch]:
    """Where the pieces of each length go, given how many there are of each."""
    left, used = [0] * (capacity + 1), [0] * (capacity + 1)
    for length, n in counts.items():
        left[length] = n
    plan, sequence = [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen = fullest_combination(left, capacity - longest)
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(left[length] // each for length, each in chosen.items())
            offset = 0
            for length, each in sorted(chosen.items(), reverse=True):
                plan.append(Stretch(length, used[length], each, each * times, sequence, offset))
                left[length] -= each * times
                used[length] += each * times
                offset += each * length
            sequence += times
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in ``_rank``, however many there are.

    Lengths are split into slots of about ``SLOT_ROWS`` pieces by a hash of the row, so
    a length that a third of all pieces have is numbered by many tasks.
    """
    slots = 1 + pieces.count() // SLOT_ROWS
    sliced = pieces.withColumn("_slot", F.pmod(F.xxhash64(*[quoted(c) for c in pieces.columns]), F.lit(slots)))
    sizes = sliced.groupBy("length", "_slot").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_slot").orderBy(*[quoted(c) for c in pieces.columns if c != "length"])
    numbered = sliced.withColumn("_own", F.row_number().over(own) - 1)
    return numbered.join(firsts, ["length", "_slot"]).withColumn("_rank", F.col("_first") + F.col("_own")).drop("_slot", "_own", "_first")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row a ``sequence_id`` and its ``offset`` there, from its ``length`` (1 to ``capacity``).

    Sequences have no gaps between pieces.  All rows are packed, repeated ones too;
    columns with the names of the added ones are replaced.  Rows must have columns
    that can be ordered, and be the same each time they are read.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = [c if c == "length" else f"c{i}" for i, c in enumerate(names)]
    rows = pieces.select(*[quoted(c) for c in names]).toDF(*numbered)
    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}
    plan = sorted(plan_sequences(counts, capacity), key=lambda s: (s.length, s.first_rank))
    table = np.array([(s.length, s.first_rank, s.each, s.first_sequence, s.offset) for s in plan], dtype=np.int64).reshape(-1, 5)

    def start():
        length, first, each, sequence, offset = table.T
        key = (length << 48) + first

        def place(batch: pa.RecordBatch) -> list[pa.Array]:
            own, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(key, (own << 48) + rank, side="right") - 1
            nth = rank - first[at]
            return [pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * own)]

        return place

    placed = add_columns(_ranked(rows), {"sequence_id": "bigint", "offset": "bigint"}, start, drop=("_rank",))
    return placed.select(*numbered, "sequence_id", "offset").toDF(*names, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise once, store the pieces' places and lengths, and pack them."""
    return pack_pieces(materialize(tokenize_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
