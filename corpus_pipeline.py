"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns a DataFrame.  Between stages the result is stored as Parquet, so a
failed stage starts from the last one's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.llm.decontaminate import cut_passages, find_test_passages
from tracecast.llm.language import UNDETERMINED, identify_languages, train_language_model
from tracecast.llm.lines import remove_shared_lines
from tracecast.llm.packing import pack_documents
from tracecast.llm.similar_texts import similar_groups
from tracecast.session import materialize, read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have.

    Those go that are null or have no letter, and those whose letters are no likelier in any
    of these languages than by chance.
    """
    model = train_language_model(docs.select("lang", "text"))
    told = (F.col("lang_pred") != UNDETERMINED) & (F.col("gain") > 0)
    return identify_languages(docs, model).where(told).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that many sources share; ``n_chars`` is counted anew."""
    return remove_shared_lines(docs, site="source").withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id.

    Of repeated rows one stays.  Documents without an id can't be told apart and all stay.
    """
    named = docs.where("doc_id is not null")
    first = similar_groups(named.select("doc_id", "text"), "doc_id").where("doc_id = class_id").select("doc_id")
    return named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def without_test_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark text, without the few passages that they do hold.

    ``n_chars`` is counted anew.
    """
    clean = cut_passages(find_test_passages(docs, read_table(spark, tables, "benchmark")).where(~F.col("contaminated")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of all documents' tokens in training sequences; ``TOKENIZER_DIR`` names the tokenizers' folder."""
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_test_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
