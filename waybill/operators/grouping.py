"""Grouping by text-matched labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import text_key


def with_text_key(df: DataFrame, column: str, key: str | None = None) -> DataFrame:
    """Add the comparison key of a label column (``_k_<column>`` by default)."""
    return df.withColumn(key or f"_k_{column}", text_key(column))


def shown(column: str, alias: str | None = None) -> Column:
    """Display value of a text-matched group: its smallest original spelling."""
    return F.min(column).alias(alias or column)


def group_with_spelling(df: DataFrame, keys: list[str], spellings: dict[str, str],
                        sums: dict[str, Column] | None = None,
                        counts: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate per ``keys``, showing each text-matched label by its smallest spelling.

    ``spellings`` maps output name -> original column. The rows are first
    hash-aggregated per key and spelling (map-side combined, so a hot key
    reaches the shuffle as one row per task); the smallest spelling is then
    chosen over that small result. Sums of an all-NULL group stay NULL.
    """
    sums, counts = sums or {}, counts or {}
    first = df.groupBy(*keys, *[F.col(c).alias(f"__sp_{n}") for n, c in spellings.items()]).agg(
        *[F.sum(e).alias(f"__s_{n}") for n, e in sums.items()],
        *[F.count(e).alias(f"__c_{n}") for n, e in counts.items()])
    return first.groupBy(*keys).agg(
        *[F.min(f"__sp_{n}").alias(n) for n in spellings],
        *[F.sum(f"__s_{n}").alias(n) for n in sums],
        *[F.sum(f"__c_{n}").cast("bigint").alias(n) for n in counts])
