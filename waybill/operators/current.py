"""Current versions of re-sent records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], version: str,
                keep: Column | None = None, null_keys: bool = False) -> DataFrame:
    """Per key, the row with the greatest ``version``; exact repeats collapse to one.

    The newest version of every key is found from a narrow aggregate over the
    whole table (keys and version only, with map-side partial aggregation), and
    the full rows are joined to it on the key alone and kept when they hold the
    newest version. Joining on the key alone reuses the aggregate's hash
    partitioning, and the final de-duplication of copies needs no new shuffle.
    ``keep`` filters the full rows before the join, so it reaches the scan,
    while versions are still judged against the whole history: a row that
    ``keep`` accepts but that a later version has replaced is dropped. Rows tied
    on key and version must be copies. With ``null_keys`` a NULL key is a key
    of its own.
    """
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    newest = df.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(
        F.max(version).alias("__newest"))
    rows = df if keep is None else df.where(keep)
    if null_keys:
        cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    else:
        cond = [F.col(k) == F.col(renamed[k]) for k in keys]
    # ">=" equals "==" against the maximum, but keeps the version out of the join
    # keys, so the join is keyed (and partitioned) by the key alone.
    current = rows.join(newest, [*cond, F.col(version) >= F.col("__newest")])
    # Copies are equal in every column, so a full-row distinct (a hash aggregate)
    # removes them without a sort.
    return current.select(*rows.columns).distinct()
