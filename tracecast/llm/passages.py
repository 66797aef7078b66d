"""Find passages that recur across documents, word for word or nearly so.

Texts are cut into paragraphs of some 9 to 30 words at places that the words themselves
set, whatever the line breaks.  A passage that several documents share is cut alike in all
of them, wherever it stands in their texts.  Equal paragraphs are grouped by their hash.
Others are brought together by their rarest shingles, which finds every similar pair,
compared exactly and clustered by connected components.  Neighbouring paragraphs that recur form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns, map_rows, quoted
from tracecast.llm.components import connected_components
from tracecast.llm.textscan import Words, alphanumeric_scanner, mix, powers, text_bytes, text_runs, window_hashes
from tracecast.session import materialize

REACH = 8  # words on both sides that a place is compared with before a text is cut there
PLACE_WORDS = 3  # words that are compared
MIN_WORDS = 12  # words of a passage that neighbouring paragraphs cover, at least
SHINGLE_WORDS = 5
THRESHOLD = 0.8
ROUNDING = 1e-6  # keeps shares of whole numbers from being rounded to the wrong side
BLOCK_PARAGRAPHS = 4096  # paragraphs with a common shingle that are joined at once
FILTER_WORDS = 1 << 20  # 64-bit words of the bit sets that name some contents to all tasks
_BASE = 0xC2B2AE3D27D4EB4F


def cut_places(words: Words) -> np.ndarray:
    """Numbers of the words before which texts are cut: those whose next words have the smallest hash around.

    A cut depends on ``REACH`` words before it and ``REACH + PLACE_WORDS`` after it, and two
    are more than ``REACH`` words apart.  Of equal places in reach of each other only the first
    can be a cut, so a phrase that is repeated on and on stays in one piece.
    """
    n = len(words.hash)
    hashes, first = window_hashes(words, PLACE_WORDS)
    order, is_cut = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=bool)
    order[first], is_cut[first] = hashes, True
    for apart in range(1, min(REACH, n - 1) + 1):
        left, right = order[:-apart], order[apart:]
        near = (words.text[:-apart] == words.text[apart:]) & (right > 0)
        is_cut[apart:] &= ~(near & (left <= right))
        is_cut[:-apart] &= ~(near & (right < left))
    return np.flatnonzero(is_cut)


def _sums(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A number for the words from each cut to the next, which depends on their order."""
    if not len(cuts):
        return np.zeros(0, dtype=np.uint64)
    own = cuts - cuts[0]
    sizes = np.diff(own, append=len(hashes) - cuts[0])
    place = np.arange(sizes.sum()) - np.repeat(own, sizes)
    return np.add.reduceat(hashes[cuts[0] :] * powers(_BASE, int(sizes.max()))[place], own)


def paragraphs(docs: DataFrame, key: str) -> DataFrame:
    """All paragraphs between two cuts of a text.

    Columns: ``doc`` (the key), ``start`` and ``end`` (byte offsets in the UTF-8 text),
    ``n_words``, ``content`` (a hash of the words) and ``shingles`` (32-bit hashes of its
    runs of ``SHINGLE_WORDS`` words).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        scanner = alphanumeric_scanner()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in text_runs(bounds):
                words = scanner.scan(data, bounds[lo : hi + 1])
                cuts = cut_places(words)
                whole = np.flatnonzero(words.text[cuts[:-1]] == words.text[cuts[1:]])
                first, last = cuts[whole], cuts[whole + 1]
                sizes, total = last - first, _sums(words.hash, cuts)[whole]
                shingle, at = window_hashes(words, SHINGLE_WORDS)
                from_, to = np.searchsorted(at, first), np.searchsorted(at, last - SHINGLE_WORDS + 1)
                packed, text = (shingle >> np.uint64(32)).astype(np.uint32).tobytes(), words.text[first] + lo
                offset = bounds[text]
                yield [
                    batch.column("doc").take(pa.array(text)),
                    pa.array(words.start[first] - offset),
                    pa.array(words.start[last] - offset),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(mix(total + sizes.astype(np.uint64)).view(np.int64)),
                    pa.array([packed[4 * a : 4 * b] for a, b in zip(from_.tolist(), to.tolist())], pa.binary()),
                ]

    added = {"start": "bigint", "end": "bigint", "n_words": "int", "content": "bigint", "shingles": "binary"}
    return map_rows(docs.select(quoted(key).alias("doc"), "text"), ["doc"], added, run)


def _first_shingles(found: DataFrame) -> DataFrame:
    """``shingle`` and ``content``: of every paragraph as many of its smallest shingles as it may lack in a similar one, and one more.

    So two paragraphs that reach the threshold always have one of them in common.  Copies in
    a batch of rows count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, at = np.unique(batch.column("content").to_numpy(), return_index=True)
            sets = batch.column("shingles").take(pa.array(at)).to_pylist()
            own = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) // 4 for s in sets])
            each = np.unique(own << np.uint64(32) | np.frombuffer(b"".join(sets), dtype=np.uint32))
            own, shingle = (each >> np.uint64(32)).astype(np.int64), (each & np.uint64(0xFFFFFFFF)).astype(np.int64)
            sizes = np.bincount(own, minlength=len(sets))
            place = np.arange(len(own)) - (np.cumsum(sizes) - sizes)[own]
            first = place <= np.floor((1 - THRESHOLD) * sizes + ROUNDING)[own]
            yield pa.RecordBatch.from_arrays([pa.array(shingle[first]), pa.array(content[own[first]])], names=["shingle", "content"])

    return found.select("content", "shingles").mapInArrow(run, "shingle bigint, content bigint")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of every paragraph: as many as it may lack in a similar one, and one more.

    So similar paragraphs have one of them in common, while those that share a common phrase
    and much else of their own don't meet.  Columns: ``shingle``, ``content``, ``size`` (shingles
    of the paragraph), ``place`` (how many of them are rarer), ``blocks`` (in which the
    paragraphs with this shingle are joined) and ``common``, which is equal for paragraphs that
    differ only in shingles that no other one has.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.unique(np.frombuffer(s, dtype=np.uint32)) for s in batch.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in each], dtype=np.int64)
            columns = [np.repeat(batch.column("content").to_numpy(), sizes), np.repeat(sizes, sizes), np.concatenate([np.zeros(0, np.uint32), *each]).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["content", "size", "shingle"])

    rows = sets.select("content", "shingles").mapInArrow(spread, "content bigint, size bigint, shingle bigint")
    shared = rows.withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).where("holders > 1")
    own = Window.partitionBy("content")
    # Shingles that no other paragraph has are the rarest of all; they take their places without being sent on.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle")) - 1
    common = F.struct(F.count("*").over(own), F.bit_xor(F.xxhash64("shingle")).over(own)).alias("common")
    placed = shared.select("content", "size", "shingle", "holders", common, place.alias("place"))
    shown = placed.where(F.col("place") <= F.floor((1 - THRESHOLD) * F.col("size") + ROUNDING))
    return shown.withColumn("blocks", F.ceil(F.col("holders") / BLOCK_PARAGRAPHS).cast("int")).drop("holders")


def _pairs(a: DataFrame, b: DataFrame, on: list[str], where: str = "true") -> DataFrame:
    """Different paragraphs of ``a`` and ``b`` that may be similar by the places of their first common shingle."""
    a, b = (rows.select(*on, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in on]) for rows, side in ((a, "a"), (b, "b")))
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    enough = left >= THRESHOLD / (1 + THRESHOLD) * (F.col("size_a") + F.col("size_b")) - ROUNDING
    met = a.hint("merge").join(b, on).where(F.expr(where) & (F.col("content_a") != F.col("content_b")) & enough)
    return met.select(F.least("content_a", "content_b").alias("a"), F.greatest("content_a", "content_b").alias("b")).distinct()


def _similar(pairs: DataFrame) -> DataFrame:
    """Pairs whose shingle sets have a Jaccard similarity of at least ``THRESHOLD``."""

    def start():
        def compare(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = [[set(memoryview(s).cast("I")) for s in batch.column(c).to_pylist()] for c in ("shingles_a", "shingles_b")]
            return [pa.array([len(a & b) / len(a | b) for a, b in zip(*sets)], pa.float64())]

        return compare

    return add_columns(pairs, {"similarity": "double"}, start, drop=("shingles_a", "shingles_b")).where(F.col("similarity") >= THRESHOLD)


def _bits(content: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Two places in a bit set for each content: word and bit."""
    hashes = mix(content.view(np.uint64))
    return [((h >> np.uint64(6)) % np.uint64(FILTER_WORDS), np.uint64(1) << (h & np.uint64(63))) for h in (hashes, mix(hashes + np.uint64(1)))]


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose ``content`` is in ``wanted``.

    Few rows are wanted as a rule.  A Bloom filter of fixed size, which each task fills and
    Spark merges, goes to all tasks, so the others are dropped before the shuffle.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(FILTER_WORDS, dtype=np.uint64)
        for batch in batches:
            for word, bit in _bits(batch.column("content").to_numpy()):
                np.bitwise_or.at(own, word, bit)
        filled = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(own[filled].view(np.int64))], names=["word", "bits"])

    merged = wanted.select("content").mapInArrow(fill, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    known = np.zeros(FILTER_WORDS, dtype=np.uint64)
    known[merged.column("word").to_numpy()] = merged.column("bits").to_numpy().view(np.uint64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (word, bit), (other, other_bit) = _bits(batch.column("content").to_numpy())
            yield batch.filter(pa.array(((known[word] & bit) != 0) & ((known[other] & other_bit) != 0)))

    return rows.mapInArrow(keep, rows.schema).join(wanted, "content")


def link_paragraphs(found: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of the contents of similar, not equal, paragraphs, which connect all that are similar.

    Paragraphs that share none of their first shingles with another can't be similar to any.
    The others meet by their rarest shingles.  Of those that differ only in shingles that no
    other paragraph has, like a notice with a name at its end, the one with the fewest of
    these speaks for all: whatever is similar to another of them is similar to it too.

    In each bucket all long ones are first compared with the speaker of most of them.  Then those that
    are not connected yet are compared with all speakers.  So a large group of variants costs
    links in proportion to its size, and yet no two similar paragraphs stay unconnected.
    """
    bucket = Window.partitionBy("shingle").orderBy("content")
    met = _first_shingles(found).withColumn("first", F.first("content").over(bucket)).where("first <> content")
    wanted = materialize(met.select(F.explode(F.array("first", "content")).alias("content")).distinct(), "met-paragraphs")
    sets = materialize(_only(found.select("content", "shingles"), wanted).dropDuplicates(["content"]), "paragraph-sets")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("content").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab")
        return materialize(_similar(pairs.join(a, "a").join(b, "b")).select("a", "b"), "paragraph-links")

    rows = materialize(_rare_shingles(sets), "rare-shingles")
    speaker = F.min(F.struct("size", "content", "place", "blocks")).alias("speaker")
    speakers = materialize(rows.groupBy("shingle", "common").agg(speaker, F.count("*").alias("n")), "speakers")
    # Short ones would tie longer paragraphs together and hide how much these have in common.
    long = lambda size: F.col(size) >= MIN_WORDS - SHINGLE_WORDS + 1
    leaders = speakers.where(long("speaker.size")).groupBy("shingle").agg(F.max(F.struct("n", "speaker"))["speaker"].alias("speaker"))
    links = verified(_pairs(leaders.select("shingle", "speaker.*"), rows.where(long("size")), ["shingle"]))

    roots = connected_components(links).toDF("content", "root")
    known = lambda some: some.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    rooted = materialize(known(rows), "rooted-shingles")
    mixed = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    everywhere = known(speakers.select("shingle", "speaker.*").join(mixed, "shingle")).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = rooted.join(mixed, "shingle").withColumn("block", F.expr("pmod(hash(content), blocks)"))
    return links.union(verified(_pairs(everywhere, dealt, ["shingle", "block"], "root_a <> root_b")))


def repeated_passages(docs: DataFrame, key: str) -> DataFrame:
    """Every occurrence of a passage that has an equal or similar one in another document.

    ``docs`` has a unique ``key`` column and ``text``.  Columns: the key, ``start`` and ``end``
    (byte offsets in the UTF-8 text), ``n_words``, ``n_places`` (how often its most frequent
    paragraph occurs), ``first_key`` (the smallest key of a document that has its first
    paragraph) and ``removed`` (false where the passage occurs first, by key and place).

    Shared text of less than ``MIN_WORDS`` words never counts.  Of shared passages of 50
    words 90% are found, of those of 60 words 98%.  Repeats inside one document alone don't count.  The words before a passage's first cut and after its last one aren't
    part of the result.  Texts without such passages, null and empty ones and those without
    a key have no rows.
    """
    found = materialize(paragraphs(docs.where(quoted(key).isNotNull()), key), "paragraphs")
    links = materialize(link_paragraphs(found), "paragraph-links")
    roots = connected_components(links).toDF("content", "class")
    ends = roots.union(roots.select("class", "class")).distinct()
    copied = found.groupBy("content").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("content")
    copied = copied.withColumn("copied", F.lit(True))
    known = copied.join(ends, "content", "full").select("content", F.coalesce("class", "content").alias("class"), F.coalesce("copied", F.lit(False)).alias("copied"))
    known = materialize(known, "recurring")
    placed = materialize(_only(found.drop("shingles"), known), "recurring-paragraphs")
    # A paragraph shares no more words with a similar one than that one has.
    like = links.union(links.select("b", "a")).toDF("content", "other")
    others = placed.select(F.col("content").alias("other"), F.col("n_words").alias("other_words")).distinct()
    shared = like.join(others, "other").groupBy("content").agg(F.max("other_words").alias("other_words"))
    words = F.when(F.col("copied"), F.col("n_words")).otherwise(F.least("n_words", "other_words"))
    placed = placed.join(shared, "content", "left").withColumn("shared_words", words)
    classes = placed.groupBy("class").agg(
        F.min(F.struct("doc", "start")).alias("first"), F.max("doc").alias("last_doc"), F.count("*").alias("n_places")
    )
    repeats = placed.join(classes.where("first.doc < last_doc"), "class").withColumn("removed", F.struct("doc", "start") != F.col("first"))
    in_text = Window.partitionBy("doc").orderBy("start")
    goes_on = (F.lag("end").over(in_text) == F.col("start")) & (F.lag("removed").over(in_text) == F.col("removed"))
    numbered = repeats.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("passage", F.sum("opens").over(in_text))
    passages = numbered.groupBy("doc", "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
        F.sum("shared_words").alias("shared_words"),
        F.max("n_places").alias("n_places"),
        F.min_by("first.doc", "start").alias("first_key"),
        F.first("removed").alias("removed"),
    )
    return passages.where(F.col("shared_words") >= MIN_WORDS).drop("passage", "shared_words").withColumnRenamed("doc", key)


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    raw, at, parts = text.encode(), 0, []
    for span in sorted(spans, key=lambda s: s["start"]):
        parts.append(raw[at : span["start"]])
        at = span["end"]
    return b"".join([*parts, raw[at:]]).decode()


def remove_passages(docs: DataFrame, key: str, repeats: DataFrame) -> DataFrame:
    """The documents with the ``removed`` passages of ``repeats`` cut out of their ``text``.

    All other columns pass through.
    """
    gone = repeats.where("removed").groupBy(quoted(key).alias("key of spans")).agg(F.collect_list(F.struct("start", "end")).alias("removed spans"))
    joined = docs.join(gone, quoted(key) == quoted("key of spans"), "left")

    def start():
        return lambda batch: [pa.array([_cut(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("text", "removed spans")))], pa.string())]

    cut = add_columns(joined, {"text without spans": "string"}, start, drop=("removed spans", "key of spans", "text"))
    return cut.withColumnRenamed("text without spans", "text").select(*[quoted(c) for c in docs.columns])
