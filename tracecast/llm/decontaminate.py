"""Find passages of benchmark items in training texts.

Each shard of the corpus gets an FM-index over its words, and all test phrases are
searched in it at once.  Only words that some test phrase has can be part of an
occurrence, so all other words are separators to the index, and stretches between
them that are shorter than every phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns, free_name, quoted
from tracecast.llm.fm_index import FmIndex
from tracecast.llm.textscan import alphanumeric_scanner, text_bytes, text_runs

WINDOW_WORDS = 13
BLOCK_CHARS = 8_000_000  # test items of one search pass: they travel to every task
SHARD_BYTES = 8 << 20
MIN_SHARE = 20  # a text is contaminated if at least one word in so many is hit

_FOUND = (
    "struct<n_words:bigint,items:array<string>,words:array<struct<first:int,last:int>>,"
    "spans:array<struct<start:int,end:int>>>"
)
_FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("words", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


@dataclass(frozen=True)
class TestPhrases:
    """Phrases as rows of word numbers, grouped by length, and the items each comes from."""

    items: list[str]
    vocabulary: np.ndarray  # sorted word hashes; word i of a phrase is vocabulary[i - 1]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # phrases, and pairs of phrase and item


def test_phrases(rows: list[tuple[str, str]], window: int = WINDOW_WORDS) -> TestPhrases:
    """All windows of ``window`` words of the given (item, text) rows; a shorter text is one phrase."""
    data, bounds = text_bytes(pa.array([text for _, text in rows], pa.string()))
    words = alphanumeric_scanner().scan(data, bounds)
    vocabulary, number = np.unique(words.hash, return_inverse=True)
    names = sorted({item for item, _ in rows})
    found: dict[int, list[tuple[bytes, int]]] = {}
    first = np.searchsorted(words.text, np.arange(len(rows) + 1))
    for (item, _), lo, hi in zip(rows, first[:-1], first[1:]):
        size, own = min(window, int(hi - lo)), names.index(item)
        for at in range(lo, hi - size + 1 if size else lo):
            found.setdefault(size, []).append(((number[at : at + size] + 1).astype(np.int64).tobytes(), own))
    by_length = {}
    for size, pairs in found.items():
        phrases = sorted({phrase for phrase, _ in pairs})
        place = {phrase: i for i, phrase in enumerate(phrases)}
        owned = np.array(sorted({(place[phrase], own) for phrase, own in pairs}))
        by_length[size] = (np.frombuffer(b"".join(phrases), dtype=np.int64).reshape(-1, size), owned[:, 0], owned[:, 1])
    return TestPhrases(names, vocabulary, by_length)


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most ``block_chars`` characters (a longer item stands alone)."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).distinct()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def _occurrences(symbols: np.ndarray, phrases: TestPhrases) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Where phrases occur in a shard's words: word positions, item numbers, phrase length."""
    shortest = min(phrases.by_length)
    edges = np.flatnonzero(np.diff((symbols > 0).astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= shortest]
    if not len(edges):
        return
    sizes = edges[:, 1] - edges[:, 0] + 1  # with the separator behind
    begins = np.concatenate([[0], np.cumsum(sizes)])
    origin = np.arange(begins[-1]) + np.repeat(edges[:, 0] - begins[:-1], sizes)
    text = symbols[np.minimum(origin, len(symbols) - 1)]
    text[begins[1:] - 1] = 0
    index = FmIndex(text, len(phrases.vocabulary) + 1)
    for size, (rows, phrase, item) in phrases.by_length.items():
        lo, hi = index.search(rows)
        counts = hi - lo
        which = np.repeat(np.arange(len(rows)), counts)
        at = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + lo[which])
        owners = np.searchsorted(phrase, np.arange(len(rows) + 1))
        n_owners = np.diff(owners)[which]
        pair = np.arange(n_owners.sum()) - np.repeat(np.cumsum(n_owners) - n_owners, n_owners) + np.repeat(owners[which], n_owners)
        yield origin[np.repeat(at, n_owners)], item[pair], size


def _lists(of_text: np.ndarray, n_texts: int, values: pa.Array) -> pa.Array:
    """One list a text from values in order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(n_texts + 1)).astype(np.int32)), values)


def _search_shard(data, bounds, scanner, phrases: TestPhrases, earlier: pa.Array | None) -> pa.Array:
    n = len(bounds) - 1
    words = scanner.scan(data, bounds)
    first_word = np.searchsorted(words.text, np.arange(n + 1))
    place = np.searchsorted(phrases.vocabulary, words.hash)
    place[place == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[place] == words.hash if len(phrases.vocabulary) else np.zeros(len(place), dtype=bool)
    # A separator in front of each text keeps phrases from running on into the next one.
    shifted = np.arange(len(words.text)) + words.text
    symbols = np.zeros(len(words.text) + n, dtype=np.int64)
    symbols[shifted] = np.where(known, place + 1, 0)
    back = np.zeros(len(symbols), dtype=np.int64)
    back[shifted] = np.arange(len(words.text))
    change = np.zeros(len(words.text) + 1, dtype=np.int64)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for at, item, size in _occurrences(symbols, phrases) if phrases.by_length else ():
        at = back[at]
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        pairs.append(np.unique(np.stack([words.text[at], item], axis=1), axis=0))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    names = pa.array(phrases.items, pa.string()).take(pa.array(pairs[:, 1]))
    items = _lists(pairs[:, 0], n, names)
    if earlier is not None:
        ranges = earlier.field("words")
        of_text = np.repeat(np.arange(n), np.diff(ranges.offsets.to_numpy()))
        flat = ranges.flatten()
        np.add.at(change, first_word[of_text] + flat.field("first").to_numpy(), 1)
        np.add.at(change, first_word[of_text] + flat.field("last").to_numpy() + 1, -1)
        items = pa.array([sorted({*a, *b}) for a, b in zip(items.to_pylist(), earlier.field("items").to_pylist())], pa.list_(pa.string()))
    hit = np.cumsum(change[:-1]) > 0
    fresh = np.diff(words.text, prepend=-1) != 0
    begin = np.flatnonzero(hit & (fresh | ~np.append(False, hit[:-1])))
    last = np.flatnonzero(hit & (np.append(fresh[1:], True) | ~np.append(hit[1:], False)))
    text = words.text[begin]
    as_int = lambda x: pa.array(x.astype(np.int32))
    ranges = pa.StructArray.from_arrays([as_int(begin - first_word[text]), as_int(last - first_word[text])], ["first", "last"])
    char = np.append(0, np.cumsum((data[bounds[0] : bounds[-1]] & 0xC0) != 0x80)) if len(begin) else np.zeros(1)
    chars = lambda at: as_int(char[at - bounds[0]] - char[bounds[text] - bounds[0]])
    spans = pa.StructArray.from_arrays([chars(words.start[begin]), chars(words.end[last])] if len(begin) else [as_int(begin)] * 2, ["start", "end"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first_word)), items, _lists(text, n, ranges), _lists(text, n, spans)], ["n_words", "items", "words", "spans"]
    )


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add to every row what benchmark text its whole ``text`` holds.

    ``items`` has columns ``item_id`` and ``text``.  Every ``window`` consecutive words
    of an item are a test phrase; an item with fewer words is one phrase.  Added are
    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (whose phrases
    occur, sorted as strings), ``spans`` (character ranges to remove, merged) and
    ``contaminated`` (at least one word in ``MIN_SHARE`` is hit).

    Null and empty texts have no words and are clean; a null ``item_id`` counts as an
    empty one, and repeated items as one.  Without items every text is clean.  Columns
    with the names of the added ones are replaced, those in ``drop`` left out; all
    others and all repeated rows stay.  Benchmarks of more than ``block_chars``
    characters are searched in several passes, each adding to what the last has found.
    """
    added = ["n_words", "n_hit", "items", "spans", "contaminated"]
    rows = docs.select(*[quoted(c) for c in docs.columns if c not in added])
    found = free_name(rows, "_found")

    def searching(phrases: TestPhrases, again: bool):
        def start():
            scanner = alphanumeric_scanner()

            def search(batch: pa.RecordBatch) -> list[pa.Array]:
                data, bounds = text_bytes(batch.column("text"))
                shards = [
                    _search_shard(data, bounds[lo : hi + 1], scanner, phrases, batch.column(found)[lo:hi] if again else None)
                    for lo, hi in text_runs(bounds, SHARD_BYTES)
                ]
                return [pa.concat_arrays(shards) if shards else pa.array([], _FOUND_TYPE)]

            return search

        return start

    blocks = _item_blocks(items, block_chars)
    block, n_done = next(blocks, []), 0
    while block is not None:
        following = next(blocks, None)
        again = n_done > 0
        gone = (drop if following is None else ()) + ((found,) if again else ())
        rows = add_columns(rows, {found: _FOUND}, searching(test_phrases(block, window), again), gone)
        block, n_done = following, n_done + 1
    part = F.col(found)
    n_hit = F.aggregate(part["words"], F.lit(0).cast("long"), lambda n, w: n + w["last"] - w["first"] + 1)
    out = rows.withColumns({"n_words": part["n_words"], "n_hit": n_hit, "items": part["items"], "spans": part["spans"]})
    return out.drop(found).withColumn("contaminated", (F.col("n_hit") > 0) & (MIN_SHARE * F.col("n_hit") >= F.col("n_words")))


def cut_passages(found: DataFrame) -> DataFrame:
    """Rows of :func:`find_test_passages` with the ``spans`` cut out of their ``text``.

    A line end takes a passage's place, so that the words around it don't become neighbours.
    """
    kept = """transform(sequence(0, size(spans)), i -> substring(text,
        if(i = 0, 0, spans[greatest(i - 1, 0)].end) + 1,
        if(i = size(spans), length(text), spans[least(i, size(spans) - 1)].start) - if(i = 0, 0, spans[greatest(i - 1, 0)].end)))"""
    return found.withColumn("text", F.when(F.size("spans") > 0, F.array_join(F.expr(kept), "\n")).otherwise(F.col("text")))
