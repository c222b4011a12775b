"""Validated loads of raw files: declared schema, quarantine with a reason, clean output.

A row is checked against an ordered list of rules; the first rule it fails is
its quarantine reason. Valid rows are de-duplicated (exact repeats once) and
can be published partitioned. Each load publishes a new version of its output
folder, so loading the same files again replaces what readers see instead of
adding to it, and no earlier file is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.calendar import parse_day_key
from waybill.functions.numbers import is_decimal_text
from waybill.functions.text import text_key
from waybill.sources.publish import publish
from waybill.sources.reference import CHARGE_TYPES
from waybill.sources.tables import SCHEMAS


def read_declared(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read files with the table's declared schema (no inference)."""
    reader = spark.read.schema(SCHEMAS[table])
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is not true; NULL when all hold."""
    expr = None
    for name, ok in reversed(rules):
        failed = ~F.coalesce(ok, F.lit(False))
        expr = (F.when(failed, F.lit(name)) if expr is None
                else F.when(failed, F.lit(name)).otherwise(expr))
    return expr


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", first_failure(rules))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull())


# ---- payment transactions --------------------------------------------------

def payment_txn_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("transaction_id_null", c("transaction_id").isNotNull()),
        ("hps_number_blank", c("hps_number").isNotNull() & (F.trim("hps_number") != F.lit(""))),
        ("tr_date_invalid", parse_day_key("tr_date").isNotNull()),
        ("tr_amt_invalid", is_decimal_text("tr_amt")),
        ("ap_int_invalid", is_decimal_text("ap_int")),
        ("ap_cur_invalid", is_decimal_text("ap_cur")),
    ]


def load_payment_txns(raw: DataFrame, output: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Valid payment transactions once each, unchanged; optionally written by month.

    Corrected re-sends (same id, different content) are distinct rows and all kept.
    """
    valid, bad = split_valid(raw, payment_txn_rules())
    valid = valid.distinct()
    if output is not None:
        d = parse_day_key("tr_date")
        publish(valid.withColumns({"year": F.year(d), "month": F.month(d)}), output,
                partition_by=["year", "month"])
    if quarantine is not None:
        publish(bad, quarantine)
    return valid


# ---- extra charges ------------------------------------------------------------

def _canonical_name(type_id: Column) -> Column:
    expr = None
    for i, (_, name) in CHARGE_TYPES.items():
        expr = (F.when(type_id == F.lit(i), F.lit(name)) if expr is None
                else expr.when(type_id == F.lit(i), F.lit(name)))
    return expr


def _level_of(type_id: Column) -> Column:
    expr = None
    for i, (level, _) in CHARGE_TYPES.items():
        expr = (F.when(type_id == F.lit(i), F.lit(level)) if expr is None
                else expr.when(type_id == F.lit(i), F.lit(level)))
    return expr


def charge_rules() -> list[tuple[str, Column]]:
    c = F.col
    level_ids = (((c("charge_level") == F.lit("DISPATCH")) & c("dispatch_id").isNotNull()
                  & c("stop_id").isNull())
                 | ((c("charge_level") == F.lit("STOP")) & c("stop_id").isNotNull()
                    & c("dispatch_id").isNull()))
    return [
        ("level_ids", level_ids),
        ("unknown_type", _level_of(c("charge_type_id")) == c("charge_level")),
        ("type_name", text_key("charge_type") == F.lower(_canonical_name(c("charge_type_id")))),
        ("rate_branch_null", c("rate_branch_id").isNotNull()),
        ("client_rate_null", c("client_rate").isNotNull()),
    ]


def load_charges(raw: DataFrame, output: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """Well-formed charges once each with the canonical type name; optionally written by level."""
    valid, bad = split_valid(raw, charge_rules())
    valid = valid.withColumn("charge_type", _canonical_name(F.col("charge_type_id"))).distinct()
    if output is not None:
        publish(valid, output, partition_by=["charge_level"])
    if quarantine is not None:
        publish(bad, quarantine)
    return valid
