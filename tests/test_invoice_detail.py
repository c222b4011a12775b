"""Invoice lines and division totals add up to the invoices they stand behind."""

from pyspark.sql import functions as F
from waybill.plans.invoice import PIVOT_LABELS
from waybill.plans.invoice_detail import division_week_invoice_summary, location_invoice_lines
from waybill.plans.payments import payment_submission_all_batches, unambiguous_payment_txns
from waybill.sources.tables import SCHEMAS, Tables

AMOUNTS = ["Delivery_Subtotal", *PIVOT_LABELS]


def _payments(spark, rows):
    """Made-up payments (id, borrower, date, amount text, interest, principal), all eligible."""
    columns = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["payment_txns"]}
    df = spark.createDataFrame(rows, "transaction_id long, hps_number string, tr_date string, "
                                     "tr_amt string, ap_int string, ap_cur string")
    columns |= {c: F.col(c) for c in df.columns}
    columns |= {"rev": F.lit(""), "rev_tr_code": F.lit(""), "tr_code": F.lit("PA"),
                "loaded_at": F.lit("2017-11-01").cast(SCHEMAS["payment_txns"]["loaded_at"].dataType)}
    txns = df.select(*[c.alias(name) for name, c in columns.items()])
    accounts = spark.createDataFrame([("1", "A"), ("12", "B")], "hps string, account_number string")
    posted = spark.createDataFrame([], SCHEMAS["posted_payments"])
    return Tables.of(spark, {"payment_txns": txns, "account_refs": accounts,
                             "posted_payments": posted})


def test_cents_are_kept_and_keys_compared_apart(spark):
    t = _payments(spark, [
        (1, "1", "20171101", "23", "10.50", "89.50"),   # runs together with the next one
        (2, "12", "20171101", "3", "0.40", "0.40"),     # rounds to 0 without cents
        (3, "12", "20171101", "30", "1.005", "0"),
        (4, "1", "20171102", "5", "5", "0"),            # twice the same payment
        (5, "1", "20171102", "5", "5", "0"),
        (6, "1", None, "5", "5", "0"),                  # no date, so never ambiguous
        (7, "1", None, "5", "5", "0")])
    sent = payment_submission_all_batches(t, scale=2, separate_keys=True).collect()
    assert {r.Reference: str(r.Amount) for r in sent} == {
        1: "100.00", 2: "0.80", 3: "1.01", 6: "5.00", 7: "5.00"}
    plain = payment_submission_all_batches(t).collect()
    assert {r.Reference: str(r.Amount) for r in plain} == {1: "101", 3: "1", 6: "5", 7: "5"}
    apart = {r.transaction_id for r in unambiguous_payment_txns(t, scale=2).collect()}
    assert apart == {3, 6, 7}
