"""Prepares a document corpus for training: from raw documents to packed sequences.

``run(spark, folder)`` reads ``documents`` in the folder and applies ``STAGES`` in order. Each stage takes (spark, docs,
folder) and works on all that the one before it kept; its result is written as Parquet under the folder that
``spark.checkpoint.dir`` names, and read again as the next stage's ``docs``. All stages but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.decontaminate import benchmark_hits, contamination
from tickstream.llm.lines import drop_repeated_lines
from tickstream.llm.near_copies import near_copy_groups
from tickstream.llm.packing import pack_documents
from tickstream.llm.shared import read, saved
from tickstream.llm.tokens import default_tokenizer
from tickstream.llm.toxicity import drop_toxic, held_out, learn_toxicity


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text isn't toxic, by a model of the folder's ``labels``. Null and empty texts stay."""
    return drop_toxic(docs, learn_toxicity(docs, read(spark, folder, "labels"), ~held_out(F.col("doc_id"))))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with one line left of each group of equal or similar lines. ``n_chars``, if given, is counted anew.

    An empty table gives an empty one; null texts and documents without a doc_id stay as they are.
    """
    kept = drop_repeated_lines(docs, counts=False)
    return kept.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def _name() -> Column:
    """A document's doc_id, or for one without it a number made from its text, of at least 2^62."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), made)


def _only(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """Documents joined by ``_name`` to the one column of ``names``; other columns may have any name."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), _name().alias("name"))
    return rows.join(names.toDF("name"), "name", how).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, by doc_id; documents without a doc_id come last.

    Texts without words are copies of each other. Rows that repeat a doc_id stay or go together.
    """
    without_id = docs.filter("doc_id IS NULL").dropDuplicates(["text"])
    docs = docs.filter("doc_id IS NOT NULL").unionByName(without_id)
    groups = near_copy_groups(docs.select(_name().alias("doc_id"), "text"))
    return _only(docs, groups.filter("doc_id = component_id").select("doc_id"), "left_semi")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated by the folder's ``benchmark``, with or without a doc_id.

    Null and empty texts stay. An empty benchmark lets every document stay.
    """
    found = contamination(benchmark_hits(docs.select(_name().alias("doc_id"), "text"), read(spark, folder, "benchmark")))
    return _only(docs, found.filter("contaminated").select("doc_id"), "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in sequences of 1,024 tokens. Repeated rows are packed each; a null text is one end token."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
