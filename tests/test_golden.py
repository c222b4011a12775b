"""Hand-worked cases for the four reports, on small tables built here.

All rows are made up for these tests; they include NULLs, repeated keys,
undelimited-key collisions and a truck name used under two instances.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.compare import rows_of
from waybill.functions.calendar import billing_week
from waybill.plans import dispatch_billing, invoice, payments
from waybill.sources.tables import SCHEMAS, Tables

TS = dt.datetime(2017, 11, 6, 12, 0)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _money(x):
    return None if x is None else D(str(x))


@pytest.fixture(scope="module")
def logistics(spark):
    dispatches = [(1, "20171029", "V1", 11, 1, D("200.9"), _money(100), _money(10)),
                  (2, "20171104", "V1", 11, 1, D("201"), _money(200), None),
                  (3, "20171101", "V2", 11, 2, D("301"), _money(50), None),
                  (4, "20171105", "V1", 11, 1, D("10"), _money(999), _money(999)),
                  (5, "20171102", "V3", 2, 2, D("-1"), _money(70), _money(7)),
                  (6, "20171103", "V2", 11, 2, D("251"), _money(25), None)]
    charges = [(11, "DISPATCH", 1, None, 1, 53, "Transfer/Dock Delay 30 Min", 1, _money(15)),
               (12, "DISPATCH", 1, None, 2, 54, "Transfer/Dock Delay 1 Hour", 1, _money(30)),
               (13, "DISPATCH", 1, None, 2, 54, "transfer/dock delay 1 hour ", 1, _money(30)),
               (14, "DISPATCH", 2, None, 3, 50, "Custom Quote", 2, _money(80)),
               (15, "DISPATCH", 3, None, 4, 51, "Off Day Loading", 3, _money(9)),
               (16, "STOP", None, 4, 5, 63, "Stops Over $3000", 1, _money(12)),
               (17, "STOP", None, 1, 6, 63, "Stops Over $3000", 2, _money(5))]
    frames = {
        "branches": _df(spark, "branches", [(1, "Reno", 5, "West"), (2, "Troy", 1, "East"),
                                            (3, "Yuma", 5, "West")]),
        "trucks": _df(spark, "trucks", [("V1", 11, 1), ("V2", 11, 2), ("V3", 2, 1),
                                        ("V4", 2, 2)]),
        "businesses": _df(spark, "businesses", [(1, "B-1"), (2, "B-2")]),
        "dispatches": _df(spark, "dispatches", [(*r, TS) for r in dispatches]),
        "dispatch_stops": _df(spark, "dispatch_stops", [(1, 1, 3), (2, 1, 7), (3, 2, 1),
                                                        (4, 5, None), (4, 5, None)]),
        "accessorial_charges": _df(spark, "accessorial_charges", charges + charges[:1]),
        "billing_adjustments": _df(spark, "billing_adjustments", [
            (1, 1, 1, "20171104", _money(-20), True), (2, 1, 1, "20171104", _money(5), False)]),
    }
    return Tables.of(spark, frames)


INVOICE = [
    ("Reno", D(300), 2, None, None, D(60), D(12), D(10)),
    ("Troy", D(75), 2, D(80), None, None, None, None),
]


def test_location_invoice(logistics):
    got = invoice.location_invoice(logistics, "20171104")
    assert rows_of(got.collect()) == rows_of(INVOICE)


def test_location_invoice_totals(logistics):
    got = {r["Location"]: (r["Invoice_Adjustments"], r["Invoice_Total"])
           for r in invoice.location_invoice_totals(logistics, "20171104").collect()}
    assert got == {"Reno": (D(-20), D(280)), "Troy": (None, None)}


BILLING = [
    ("20171104", "West", "Reno", 1, "B-1", D("200.9"), 1, None, None, None, 2, 1, 2),
    ("20171104", "West", "Reno", 2, "B-1", D("201.0"), None, 1, None, None, None, None, None),
    ("20171104", "East", "Troy", 3, "B-2", D("301.0"), None, None, None, 1, None, None, None),
    ("20171104", "West", "Reno", 5, "B-2", D("-1.0"), None, None, None, None, None, None, None),
    ("20171104", "East", "Troy", 6, "B-2", D("251.0"), None, None, 1, None, None, None, None),
]


def test_dispatch_billing(logistics):
    got = dispatch_billing.dispatch_billing(logistics, "20171104", [1, 1, 2])
    assert rows_of(got.collect()) == rows_of(BILLING)


def test_a_name_under_two_instances_counts_twice(spark, logistics):
    extra = _df(spark, "trucks", [("V1", 11, 1), ("V2", 11, 2), ("V3", 2, 1), ("V4", 2, 2),
                                  ("V1", 2, 1)])
    doubled = logistics.with_frames(trucks=extra)
    inv = {r["Location"]: r for r in invoice.location_invoice(doubled, "20171104").collect()}
    assert (inv["Reno"]["Delivery_Subtotal"], inv["Reno"]["Trucks"], inv["Reno"]["Guarantees"]) \
        == (D(600), 4, D(20))
    assert inv["Reno"]["Transfer_Dock_Delay_1_Hour"] == D(60)
    assert inv["Reno"]["Stops_Over_3000"] == D(12)
    bill = {r["Id"]: r for r in dispatch_billing.dispatch_billing(
        doubled, "20171104", [1, 2]).collect()}
    assert (bill[1]["Band_0_201"], bill[1]["NotDeliveryReason"], bill[1]["Delayed_60"]) == (2, 4, 4)
    assert bill[2]["Band_201_251"] == 2


@pytest.fixture(scope="module")
def settlement_tables(spark, logistics):
    routes = [(1, "20171029", "V3", 2, 1), (2, "20171104", "V3", 2, 1),
              (3, "20171101", "V4", 2, 1), (4, "20171101", "V1", 11, 1),
              (5, "20171102", "V", 32, 2)]
    comp = [(1, "20171104", _money(25), _money(0), None, _money(15), _money(300), TS),
            (1, "20171104", _money(99), _money(99), None, _money(99), _money(99),
             TS - dt.timedelta(days=1)),
            (2, "20171028", _money(1), _money(1), _money(1), _money(1), _money(1), TS)]
    return logistics.with_frames(
        dispatches=_df(spark, "dispatches",
                       [(*r, D(1), _money(1), None, TS) for r in routes]),
        driver_compensation=_df(spark, "driver_compensation", comp),
        insurance_invoices=_df(spark, "insurance_invoices",
                               [("B-2", 11, _money("42.50")), ("B-2", 10, _money(40)),
                                ("B-2", 11, _money("42.50"))]))


@pytest.fixture(scope="module")
def payment_tables(spark):
    def txn(i, hps, date, amt, ai, ac, code, rev=""):
        return (i, hps, date, amt, ai, ac, code, rev, "", TS)
    rows = [txn(1, "10", "20171101", "100", "10.50", "89.50", "PM"),
            txn(2, "10", "20171102", "50", "0", "50", "ST"),
            txn(3, "9", "20171102", "-20", "0", "-20", "RT"),
            txn(4, "9", "20171103", "30", "0", "30", "ST"),
            txn(5, "20", "20171101", "40", "0", "40", "PM"),
            txn(6, "20", "20171101", "40", "0", "40", "PM"),
            txn(7, "20", "20171102", "0", "1", "1", "PM"),
            txn(8, "20", "20171103", "0.00", "1", "1", "ST"),
            txn(9, "20", "20171104", "1", "0.40", "0.40", "PM"),
            txn(10, "30", "20171101", "5", "0", "5", "PM", "Y"),
            txn(11, "1", "20171105", "23", "0", "23", "PM"),
            txn(12, "12", "20171105", "3", "0", "3", "PM"),
            txn(13, "99", "20171101", "7", "0", "7", "PM"),
            txn(14, "30", None, "8", "0", "8", "PM"),
            txn(15, "30", None, "8", "0", "8", "PM"),
            txn(16, "30", "20171106", "60", "0", "60", "PM"),
            txn(17, "30", "20171106", "60", "0", "60", "PM")]
    posted = [("2", "27506", "", TS), ("3", "27506", "R", TS), ("4", "10000", "", TS),
              ("16", "27506", "", TS), ("NA", "27506", "", TS)]
    accounts = [(h, f"A{h}") for h in ("1", "9", "10", "12", "20", "30")]
    return Tables.of(spark, {
        "payment_txns": _df(spark, "payment_txns", rows),
        "posted_payments": _df(spark, "posted_payments", posted),
        "account_refs": _df(spark, "account_refs", accounts)})


def test_payment_submission_batches(payment_tables):
    got = payments.payment_submission_all_batches(payment_tables).collect()
    summary = [(r["AccountNumber"], r["TRDATE"], r["Amount"], r["Reference"], r["PaymentType"],
                r["Batch"]) for r in got]
    want = [("A10", "2017-11-01", D(101), 1, "PAYMENT", 1),
            ("A20", "2017-11-03", D(2), 8, "PAYMENT", 1),
            ("A30", None, D(8), 14, "PAYMENT", 2),
            ("A30", None, D(8), 15, "PAYMENT", 2),
            ("A9", "2017-11-02", D(20), 3, "PRNCRADJ", 3),
            ("A9", "2017-11-03", D(30), 4, "PRNDRADJ", 4)]
    assert sorted(summary) == sorted(want)
    last = payments.payment_submission(payment_tables).collect()
    assert [(r["Reference"], r["Batch"]) for r in last] == [(4, 4)]
    assert {r["IsReversal"] for r in got} == {None}
    assert {(r["Comment"], r["Deposit"]) for r in got} == {("BLANK", "BLANK")}


@pytest.mark.parametrize("as_of,end", [("2017-11-04", "20171028"), ("2017-11-05", "20171104"),
                                       ("2017-11-08", "20171104"), ("2017-11-11", "20171104"),
                                       ("2017-11-12", "20171111")])
def test_billing_week(as_of, end):
    w = billing_week(as_of)
    assert w.end_key == end and (w.end - w.start).days == 6 and w.start.isoweekday() == 7
    assert billing_week(as_of, 1).end == w.end - dt.timedelta(days=7)
