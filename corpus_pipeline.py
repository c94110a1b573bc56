"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, with their columns,
and its decisions take effect on them; the last turns them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.llm.decontamination import contained_items
from quotecraft.llm.langid import fit, identify
from quotecraft.llm.neardup import near_duplicates
from quotecraft.llm.packing import pack
from quotecraft.llm.pii import redact_pii
from quotecraft.llm.storage import corpus_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; null texts and texts without letters go."""
    return identify(docs, fit(docs), into="_language").where("not _language.rejected").drop("_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contained_items(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack(docs, length=2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table that the next stage reads."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
