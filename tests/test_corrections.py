"""Corrections, export audits and withheld payments against plain re-computations.

The rows in these tests are made up.
"""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_root
from waybill.functions.calendar import Week
from waybill.plans import corrections, held_back, invoice, reconciliation
from waybill.plans import payments as payment_plans
from waybill.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def _amounts(rows):
    out = {}
    for r in rows:
        name = None if r.Location is None else r.Location.rstrip(" ").lower()
        for item in corrections.AMOUNT_COLUMNS:
            out[name, item] = (r[item] or Decimal(0), r.Location)
    return out


@pytest.mark.parametrize("week", ["20170107", "20170610", "20171104"])
def test_corrections_equal_two_separate_invoices(tables, week):
    billing_day = dt.datetime.strptime(week, "%Y%m%d") + dt.timedelta(days=8)
    then = tables.with_frames(dispatches=tables["dispatches"].where(
        F.col("updated_at") < F.lit(billing_day).cast("timestamp_ntz")))
    billed, now = (_amounts(invoice.location_invoice(t, week).collect()) for t in (then, tables))
    expected = set()
    for key in billed.keys() | now.keys():
        (a, x), (b, y) = billed.get(key, (0, None)), now.get(key, (0, None))
        if a != b:
            expected.add((week, min((s for s in (x, y) if s is not None), default=None), key[1], a, b,
                          b - a))
    found = corrections.late_invoice_corrections(tables, [week]).collect()
    assert {tuple(r) for r in found} == expected and expected


def test_readings_take_each_version_once_without_a_table_in_memory(spark):
    at = lambda day: dt.datetime(2017, 1, day)
    row = lambda i, total, day: (i, "20170105", "T1", 11, 1, Decimal("5.0"), Decimal(total), None,
                                 at(day))
    dispatches = spark.createDataFrame(
        [row(1, 10, 6), row(1, 10, 6), row(1, 12, 20), row(1, 12, 20), row(2, 7, 6), row(2, 7, 6),
         row(3, 9, 25)], SCHEMAS["dispatches"])
    found = corrections.dispatch_readings(Tables.of(spark, {"dispatches": dispatches}),
                                          [Week.ending("20170107")])
    assert sorted((r.dispatch_id, r.reading, int(r.client_total)) for r in found.collect()) == [
        (1, "billed", 10), (1, "current", 12), (2, "billed", 7), (2, "current", 7),
        (3, "current", 9)]
    # A hash table of whole rows would grow with the rows of a task.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_weeks_billed_with_all_dispatches_need_no_correction(tables):
    early = F.lit("2016-12-31 00:00:00").cast("timestamp_ntz")
    known = tables["dispatches"].dropDuplicates(["dispatch_id"]).withColumn("updated_at", early)
    assert corrections.late_invoice_corrections(tables.with_frames(dispatches=known)).count() == 0


def test_held_back_payments_match_brute_force(spark):
    rng = random.Random(5)
    at = dt.datetime(2017, 5, 1)
    rows = []

    def row(i, day, borrower, amount, part="7"):
        rows.append((i, borrower, day, amount, part, "5", "PM", "", "", at + dt.timedelta(hours=len(rows))))

    for i in range(400):
        row(i, "20170501", "9", "100")          # one key that most transactions hold
    for i in range(400, 460):
        row(i, "20170501", "9", "100")
        row(i, "20170501", "9", str(rng.randrange(100, 110)), "8")   # re-sent with another amount
    for i in range(500, 620):
        for _ in range(rng.randrange(1, 4)):
            row(i, rng.choice(("20170502", "2017050")), rng.choice(("1", "21", "211")),
                rng.choice(("1", "11", "111")))  # parts that run together to equal keys
    row(702, "20170601", "5", "50")
    row(702, "20170601", "5", "50", "9")        # only its own rows repeat
    row(703, "20170602", "5", "50")
    row(710, "20170603", "1", "23")
    row(711, "20170603", "12", "3")
    row(None, "20170501", "9", "100")
    posted = [(str(i), "27506", "", at) for i in range(0, 720, 7)]
    t = Tables.of(spark, {"payment_txns": spark.createDataFrame(rows, SCHEMAS["payment_txns"]),
                          "posted_payments": spark.createDataFrame(posted, SCHEMAS["posted_payments"]),
                          "account_refs": spark.createDataFrame([("9", "A")], SCHEMAS["account_refs"])})
    own, holders, triples = defaultdict(list), defaultdict(set), defaultdict(set)
    counts = Counter(r[2] + r[1] + r[3] for r in rows)
    for r in rows:
        if r[0] is not None:
            own[r[0]].append(r)
            holders[r[2] + r[1] + r[3]].add(r[0])
            triples[r[2], r[1], r[3]].add(r[0])
    gone = {int(p[0]) for p in posted}
    expected = set()
    for i, mine in own.items():
        keys = {r[2] + r[1] + r[3] for r in mine}
        if i in gone or any(counts[k] == 1 for k in keys):
            continue
        twins = set().union(*(holders[k] for k in keys)) - {i}
        same = set().union(*(triples[r[2], r[1], r[3]] for r in mine)) - {i}
        expected.add((i, "twin" if same else "collision" if twins else "repeated", len(twins),
                      len(twins & gone), int(mine[-1][4]) + 5))
    found = {tuple(r) for r in held_back.held_back_payments(t).collect()}
    assert found == expected
    assert {r[1] for r in found} == {"twin", "collision", "repeated"}


def test_held_back_payments_are_the_ambiguous_ones(tables):
    held = held_back.held_back_payments(tables).select("transaction_id")
    status = reconciliation.payment_reconciliation_status(tables)
    assert rows_of(held.collect()) == rows_of(
        status.where("status = 'ambiguous'").select("transaction_id").collect())
    sent = payment_plans.payment_submission_all_batches(tables).select(
        F.col("Reference").alias("transaction_id"))
    assert held.join(sent, "transaction_id").count() == 0
