"""Column functions and small operators on rows built here (including junk values)."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from waybill.functions.calendar import (YEAR_2017, billing_week_end, parse_day_key,
                                        week_end_key_of_day_key, week_of_key)
from waybill.functions.numbers import rounded_sum, whole_number
from waybill.functions.text import concat_lenient, concat_strict, is_blank, iso_from_day_key, \
    text_eq, text_key
from waybill.operators.bands import band_counts, band_label
from waybill.operators.grouping import group_with_spelling, shown, with_text_key


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("10.50", D(11)), ("89.50", D(90)), ("-0.5", D(-1)), ("0.4999", D(0)), (" 28", D(28)),
    ("0.00", D(0)), ("n/a", None), ("", None), (None, None), ("1e5", None), ("+5", None),
    ("5.", None), ("12345678901234567890", None)])
def test_whole_number(spark, text, expected):
    assert _one(spark, whole_number(F.col("v")), text) == expected


def test_rounded_sum_rounds_each_part_first(spark):
    df = spark.createDataFrame([("10.50", "89.50"), ("0.40", "0.40"), ("n/a", "1")], "a string, b string")
    assert [r[0] for r in df.select(rounded_sum("a", "b")).collect()] == [D(101), D(0), None]


@pytest.mark.parametrize("key,expected", [
    ("20171104", "2017-11-04"), ("20170230", None), ("2017-13-01", None), ("2017110 ", None),
    (" 20171104", None), (None, None)])
def test_parse_day_key(spark, key, expected):
    got = _one(spark, parse_day_key(F.col("v")), key)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("key,week", [
    ("20171029", "20171104"), ("20171104", "20171104"), ("20171105", "20171111"),
    ("20171131", "20171202"), ("2017110 ", "20171104"), ("20171104 ", None),
    ("20161231", None), ("junk", None), (None, None)])
def test_week_of_key_follows_text_order(spark, key, week):
    assert _one(spark, week_of_key(F.col("v"), YEAR_2017), key) == week


def test_week_end_of_a_valid_day_and_billing_week_end(spark):
    assert _one(spark, week_end_key_of_day_key(F.col("v")), "20171101") == "20171104"
    d = spark.createDataFrame([("2017-11-04",), ("2017-11-05",), ("2017-11-11",)], "v string")
    ends = [r[0].isoformat() for r in d.select(billing_week_end(F.to_date("v"))).collect()]
    assert ends == ["2017-10-28", "2017-11-04", "2017-11-04"]


def test_text_rules(spark):
    assert _one(spark, text_key(F.col("v")), "Reno  ") == "reno"
    assert _one(spark, text_key(F.col("v")), " Reno") == " reno"
    assert _one(spark, text_eq(F.col("v"), "27506"), "27506 ") is True
    assert _one(spark, is_blank(F.col("v")), "   ") is True
    assert _one(spark, is_blank(F.col("v")), None) is None
    assert _one(spark, iso_from_day_key(F.col("v")), "20171104") == "2017-11-04"
    assert _one(spark, iso_from_day_key(F.col("v")), None) is None
    row = spark.createDataFrame([("1", None, 23)], "a string, b string, c int")
    assert row.select(concat_strict("a", "b")).first()[0] is None
    assert row.select(concat_lenient("a", "b", "c")).first()[0] == "123"


def test_bands_and_labels(spark):
    df = spark.createDataFrame([(D("200.9"),), (D("201"),), (D("-1"),), (None,), (D("301"),)],
                               "m decimal(9,1)")
    counts = df.agg(*band_counts(F.col("m"), (0, 201, 251, 301), ("a", "b", "c", "d"))).first()
    assert tuple(counts) == (1, 1, None, 1)
    labels = [r[0] for r in df.select(
        band_label(F.col("m"), (0, 201, 251, 301), ("a", "b", "c", "d"), "none")).collect()]
    assert labels == ["a", "b", "none", "none", "d"]


def test_grouping_by_text_matched_labels(spark):
    df = spark.createDataFrame([("Reno", 1), ("reno ", 2), (None, 3), (None, 4), ("Troy", None)],
                               "loc string, v int")
    keyed = with_text_key(df, "loc")
    got = {r["_k_loc"]: (r["loc"], r["total"], r["n"]) for r in group_with_spelling(
        keyed, ["_k_loc"], {"loc": "loc"}, sums={"total": F.col("v")},
        counts={"n": F.col("v")}).collect()}
    assert got == {"reno": ("Reno", 3, 2), None: (None, 7, 2), "troy": ("Troy", None, 0)}
    simple = keyed.groupBy("_k_loc").agg(shown("loc")).collect()
    assert {r["_k_loc"]: r["loc"] for r in simple}["reno"] == "Reno"


def test_recommended_conf_scales_with_input():
    from waybill.session import recommended_conf
    small = recommended_conf(1 << 30, 8)
    big = recommended_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
