"""Shared steps of the corpus operators: reading, splits, bounded samples, blocks."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import checkpoint_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def remainder(key: Column | str, modulus: int) -> Column:
    """CRC-32 of the key's text modulo ``modulus``: a stable split of the rows."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % modulus


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str,
                    bound: int) -> tuple[DataFrame, int]:
    """About ``bound`` labelled documents at most, ``doc_id, text, label``, and their number.

    Rows are drawn by a hash of their id, so the sample is the same on every
    run. A document with several labels takes the largest; NULL labels and ids
    without a document are left out.
    """
    labels = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    known = labels.count()
    if known > bound:
        labels = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30))
                              < int((1 << 30) * bound / known))
    # At most about `bound` pairs of numbers, whatever the corpus size.
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), min(known, bound)


def with_blocks(docs: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """Deal documents over blocks of about ``block_bytes`` of text each.

    ``block`` depends on the id alone, so a source or group of copies of any
    size spreads evenly and one block fits in a task's memory.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))


def stored(rows: DataFrame) -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them from there.

    Like a checkpoint this ends the rows' lineage, but columnar and compressed.
    """
    path = f"{checkpoint_folder(rows.sparkSession)}/table-{uuid.uuid4()}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: each document as a struct, with a number of its own that grows with ``doc_id``.

    The number is the id where ids are unique. Otherwise rows that share an id
    get different numbers, and rows without an id come last; these are stored,
    so that every use sees the same numbers.
    """
    doc = F.struct(*docs.columns).alias("doc")
    count, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if count == ids:
        return docs.select(F.col("doc_id").alias("row"), doc)
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.select(F.monotonically_increasing_id().alias("row"), doc))
