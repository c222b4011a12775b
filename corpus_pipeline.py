"""The corpus pipeline: from raw documents to encoded training texts.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
stage before kept, and returns documents with the columns it was given; the
last one adds the encoding. Documents without an id, or that share one, are
each treated as a document of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import decontamination, encoding, language, neardup, passages
from waybill.llm.tables import numbered, read, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language fits best."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = language.predict(docs.select("text", others), language.fit(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5))
    return kept.select("text", "others.*").select(docs.columns)


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered documents, with the number as their id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = numbered(docs)
    copies = neardup.near_duplicates(_texts(rows)).where("doc_id <> component")
    return rows.join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; other texts stay as they are written."""
    rows = numbered(docs)
    changed = passages.remove_repeated_passages(_texts(rows)).where("n_removed > 0")
    joined = rows.join(changed.select(F.col("doc_id").alias("row"), "kept_text"), "row", "left")
    text = F.coalesce("kept_text", "doc.text")
    new = {"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("doc.n_chars"))
           .otherwise(F.length("kept_text")).cast(docs.schema["n_chars"].dataType)}
    return joined.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = numbered(docs)
    leaked = decontamination.benchmark_overlaps(_texts(rows), read(spark, sf_dir, "benchmark"))
    return rows.join(leaked.select(F.col("doc_id").alias("row")).distinct(), "row",
                     "left_anti").select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every document, and the text they decode to."""
    return encoding.encode_texts(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", distinct_documents),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
