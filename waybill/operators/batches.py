"""Exact ordered batches (``NTILE`` over a whole table) without a single-task sort.

``NTILE(n) OVER (ORDER BY ...)`` with no partitioning moves every row into one
task. Here rows are range-partitioned on the sort key and sorted inside each
range; each row's global position is the row count of all earlier ranges plus
its position inside its own range. Only the per-range counts (one small row per
range, bounded by the number of ranges) are combined on the driver. The tagged rows are checkpointed so that the
counts and the rows come from one materialisation, even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.session import checkpoint_folder

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ntile_of_position(pos: Column, total: Column, n: int) -> Column:
    """Batch 1..n of the zero-based position ``pos`` among ``total`` rows.

    The first ``total mod n`` batches hold one row more than the rest.
    """
    q = F.floor(total / F.lit(n)).cast("long")
    r = (total - q * F.lit(n)).cast("long")
    cut = r * (q + F.lit(1))
    first = F.floor(pos / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((pos - cut) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(pos < cut, first).otherwise(rest).cast("int")


def balanced_batches(df: DataFrame, n: int, order: list[Column], batch_col: str = "batch",
                     ranges: int | None = None) -> DataFrame:
    """Cut all rows of ``df`` into ``n`` consecutive batches along ``order``.

    ``order`` holds sort expressions (for example ``F.col("a").asc_nulls_first()``).
    Batch sizes differ by at most one and larger batches come first; rows that
    tie on every sort expression may be placed in either order.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spark = df.sparkSession
    checkpoint_folder(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(ranges, *order)
              .sortWithinPartitions(*order)
              .withColumn("__pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged
              .withColumn("__range", F.shiftright("__pos", _INDEX_BITS))
              .withColumn("__idx", F.col("__pos").bitwiseAND((1 << _INDEX_BITS) - 1)))
    # One count per non-empty range: at most ``ranges`` small rows, whatever the
    # data size, so the prefix sums are taken on the driver.
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("__range")
                    .agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for rng, cnt in counts:
        offsets.append((rng, running))
        running += cnt
    offset_table = spark.createDataFrame(offsets, "__range long, __offset long")
    placed = tagged.join(F.broadcast(offset_table), "__range")
    pos = F.col("__offset") + F.col("__idx")
    return (placed.withColumn(batch_col, ntile_of_position(pos, F.lit(running), n))
            .drop("__pos", "__range", "__idx", "__offset"))
