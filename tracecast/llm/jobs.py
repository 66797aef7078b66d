"""Corpus jobs over a folder of tables: each takes the session and the folder and returns its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.llm.decontaminate import find_test_passages
from tracecast.llm.language import identify_languages, train_language_model
from tracecast.llm.lexical_search import search_documents
from tracecast.llm.lines import remove_shared_lines
from tracecast.llm.packing import pack_documents
from tracecast.llm.passages import repeated_passages
from tracecast.llm.quality import STATISTICS, base_failed, choose_threshold, measure_quality, train_quality_model
from tracecast.llm.sentencepieces import encode_pieces
from tracecast.llm.similar_texts import similar_groups
from tracecast.llm.token_alignment import align_tokens, score_links
from tracecast.llm.warc import mark_revisits, read_warc, write_warc
from tracecast.session import materialize, read_table, work_path

HOLD_OUT_PARTS, HELD_OUT_PART = 4, 2
TRUSTED_ROWS = 20_000  # labelled documents that the quality model takes as its target, at most
REVISIT_SLOTS = 16  # tasks that share the revisits of one archived response


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names, which all executors can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that language models never learn from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HOLD_OUT_PARTS)) == HELD_OUT_PART


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, by a model that learned from the labelled rows that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))).select("lang", "text"))
    found = identify_languages(docs.select("doc_id", "text"), model, drop=("text",))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_test_passages(docs, read_table(spark, tables, "benchmark"), drop=("text",))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether to keep it.

    The target model learns from a bounded sample of documents labelled good and not
    toxic (``TRUSTED_ROWS``, by the hash of their ids), the corpus model from all
    documents.  All labelled documents together set the threshold.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id", F.lit(True).alias("trusted"))
    trusted = F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS))
    model = train_quality_model(docs.join(trusted, "doc_id", "left"))
    scored = materialize(measure_quality(docs, model, drop=("text",)), "quality")
    known = scored.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    threshold = choose_threshold(known.where(~base_failed()))
    rows = scored.withColumn("base_failed", base_failed())
    return rows.select("doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"), "score")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    packed = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back and say what was found of each page.

    A revisit has no payload of its own: its size and digest are those of the response it refers to.
    """
    pages = read_table(spark, tables, "pages").select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    folder = work_path(spark, "archives")
    write_warc(mark_revisits(pages), folder)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).try_cast("bigint")
    found = read_warc(spark, folder).select(
        number("record_id").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
    found = materialize(found, "archived-pages")
    # Only revisits are joined.  One response may have very many, so they are spread over slots.
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").withColumn("_slot", F.pmod(F.hash("page_id"), F.lit(REVISIT_SLOTS)))
    originals = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    originals = originals.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
    originals = originals.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(REVISIT_SLOTS - 1))))
    return found.where("record_type = 'response'").unionByName(revisits.join(originals, ["refers_to", "_slot"], "left").drop("_slot"))


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs, site="source").select("doc_id", "text", "n_removed")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies or near copies of each other."""
    return similar_groups(read_table(spark, tables, "documents").select("doc_id", "text"), "doc_id")


def recurring_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Long paragraphs that several documents share, and which occurrences to remove."""
    return repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"), "doc_id")


def document_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document.

    The digest covers the groups of tokens between common offsets.
    """
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = align_tokens(read_table(spark, tables, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment"), *files)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def benchmark_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that are most like each benchmark item by the terms they share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return search_documents(docs, "doc_id", read_table(spark, tables, "benchmark").select("item_id", "text"), "item_id")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), decoded=True).select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
