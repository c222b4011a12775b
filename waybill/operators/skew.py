"""Joins that stay balanced when one key holds a large share of the rows.

Hot keys are found with one narrow, map-side-combined count over the big
side; keys holding at least ``share`` of its rows are at most ``1 / share``
many, so that list is safe to broadcast. Rows of hot keys are spread over
``buckets`` salt values (a hash of the row, so a recomputed task places every
row in the same bucket again), and only the matching rows of the other side
are replicated once per bucket. Cold keys join exactly as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALT_BUCKETS = 32


def hot_keys(keys: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Distinct values of the single column of ``keys`` holding >= ``share`` of its rows."""
    k = keys.columns[0]
    total = keys.select(F.count(F.lit(1))).scalar()
    counts = keys.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= total * F.lit(share)).select(k)


def salted_join(big: DataFrame, small: DataFrame, big_key: Column, small_key: Column,
                how: str = "inner", buckets: int = SALT_BUCKETS,
                share: float = HOT_SHARE, counted: DataFrame | None = None) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key``, spreading hot keys.

    ``how`` is ``inner`` or ``left``; the result has the columns of both sides.
    Hot keys are those of ``counted``, a single column of keys, where ``big`` is
    costly to compute and a cheaper table holds all its rows' keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    b = big.withColumn("__key", big_key)
    s = small.withColumn("__key", small_key)
    keys = b.select("__key") if counted is None else counted.toDF("__key")
    hot = F.broadcast(hot_keys(keys, share).withColumn("__hot", F.lit(True)))
    b = b.join(hot, "__key", "left")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    b = b.withColumn("__salt", F.when(F.col("__hot"), salt).otherwise(F.lit(0))).drop("__hot")
    s = s.join(hot, "__key", "left")
    s = s.withColumn("__salt", F.explode(
        F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
        .otherwise(F.array(F.lit(0))).cast("array<bigint>"))).drop("__hot")
    joined = b.join(s, ["__key", "__salt"], how)
    return joined.drop("__key", "__salt")
