"""Data-quality profiles of the raw inputs: lateness, exact repeats and day-key health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import parse_day_key
from waybill.sources.tables import Tables

# Bucket labels with their lower bound in whole days late; the first takes everything below 2.
LATENESS_BUCKETS = (("0-1", None), ("2-6", 2), ("7-29", 7), ("30+", 30))
SPAN_FIRST, SPAN_LAST = "2017-01-01", "2017-12-30"

REPEAT_TABLES = ("payment_txns", "posted_payments", "dispatches", "dispatch_stops",
                 "accessorial_charges", "driver_compensation", "insurance_invoices")


def _bucket(days: Column) -> Column:
    expr = F.lit(LATENESS_BUCKETS[0][0])
    for label, lo in LATENESS_BUCKETS[1:]:
        expr = F.when(days >= F.lit(lo), F.lit(label)).otherwise(expr)
    return expr


def _lateness(df: DataFrame, source: str, day: str, arrival: str) -> DataFrame:
    d = parse_day_key(day)
    micros = F.timestamp_diff("MICROSECOND", d.cast("timestamp_ntz"), F.col(arrival))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rows = df.select(days.alias("days_late")).where(F.col("days_late").isNotNull())
    return (rows.groupBy(_bucket(F.col("days_late")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("days_late").alias("max_days_late"))
            .select(F.lit(source).alias("source"), "bucket", "n_rows", "max_days_late"))


def late_row_profile(t: Tables) -> DataFrame:
    """Rows per lateness bucket (whole days from the business day to arrival), per source."""
    return _lateness(t["payment_txns"], "payment_txns", "tr_date", "loaded_at").unionByName(
        _lateness(t["dispatches"], "dispatches", "date_key", "updated_at"))


def _repeat_profile(df: DataFrame, name: str) -> DataFrame:
    first = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = copies.groupBy(first).agg(F.count(F.lit(1)).alias("_versions"),
                                       F.sum("_n").alias("_rows"))
    return per_id.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.count(F.when(F.col(first).isNotNull() & (F.col("_versions") >= F.lit(2)), F.lit(1)))
        .alias("n_ids_reused"),
    ).select("table_name", "n_rows", "n_distinct",
             (F.col("n_rows") - F.col("n_distinct")).alias("n_extra_copies"), "n_ids_reused")


def exact_repeat_profile(t: Tables, tables: tuple[str, ...] = REPEAT_TABLES) -> DataFrame:
    """Rows, distinct rows, extra copies and re-used first-column ids per table."""
    return reduce(DataFrame.unionByName, [_repeat_profile(t[n], n) for n in tables])


def _key_audit(df: DataFrame, table: str, column: str, check_saturday: bool) -> DataFrame:
    c = F.col(column)
    d = parse_day_key(c)
    valid = d.isNotNull()
    outside = valid & ((d < F.lit(SPAN_FIRST).cast("date")) | (d > F.lit(SPAN_LAST).cast("date")))
    not_sat = valid & (F.dayofweek(d) != F.lit(7)) if check_saturday else F.lit(False)
    return df.agg(
        F.lit(f"{table}.{column}").alias("column_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(c.isNull(), F.lit(1))).alias("n_null"),
        F.count(F.when(c.isNotNull() & ~valid, F.lit(1))).alias("n_invalid"),
        F.count(F.when(outside, F.lit(1))).alias("n_outside"),
        F.count(F.when(not_sat, F.lit(1))).alias("n_not_saturday"))


def date_key_audit(t: Tables) -> DataFrame:
    """NULL, malformed, out-of-span and non-Saturday counts of every day-key column."""
    parts = [
        _key_audit(t["payment_txns"], "payment_txns", "tr_date", False),
        _key_audit(t["dispatches"], "dispatches", "date_key", False),
        _key_audit(t["billing_adjustments"], "billing_adjustments", "date_key", True),
        _key_audit(t["driver_compensation"], "driver_compensation", "week_end", True),
    ]
    return reduce(DataFrame.unionByName, parts)
