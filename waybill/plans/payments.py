"""Monthly payment upload to the loan-servicing ledger, and its stages.

Transactions that are valid, unambiguous and not yet posted, for borrowers
with an account, are formatted as upload records and cut into ordered batches
that are sent one at a time. Ambiguity is judged on an undelimited key of
date, borrower and amount texts; every row of a repeated key is held back.

Two corrections can be switched on. ``scale=2`` keeps cents, which are rounded
away otherwise. ``separate_keys=True`` compares date, borrower and amount one by
one, so payments whose texts only run together to the same key are not held back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.numbers import rounded_sum, whole_number
from waybill.functions.text import concat_strict, is_blank, iso_from_day_key, text_eq, text_key
from waybill.operators.batches import balanced_batches
from waybill.operators.skew import salted_join
from waybill.sources.tables import Tables

DEALER = "27506"
BATCHES = 4
BATCH = 4
TXN_COLUMNS = ["transaction_id", "hps_number", "tr_date", "tr_amt", "ap_int", "ap_cur",
               "tr_code", "rev", "rev_tr_code", "loaded_at"]
RECORD_COLUMNS = ["AccountNumber", "TRDATE", "IsReversal", "Amount", "Reference", "Comment",
                  "Deposit", "PaymentType", "PayeeInfo"]


@dataclass(frozen=True)
class PayeeLabels:
    """Payee text written for each payment type."""

    debit: str = "PRINCIPAL DEBIT ADJ"
    credit: str = "PRINCIPAL CREDIT ADJ"
    payment: str = "PAYMENT RECEIVED"


def payment_key(df: DataFrame, separate_keys: bool = False) -> Column:
    """Undelimited date || borrower || amount texts; NULL when any part is NULL.

    With ``separate_keys`` the three texts stay apart, as fields of a struct.
    """
    joined = concat_strict(df["tr_date"], df["hps_number"], df["tr_amt"])
    if separate_keys:
        return F.when(joined.isNotNull(), F.struct(df["tr_date"], df["hps_number"], df["tr_amt"]))
    return joined


def eligible_payment_txns(t: Tables, scale: int = 0) -> DataFrame:
    """Rows that may be submitted: non-zero amount text, not reversed, non-zero rounded sum."""
    p = t["payment_txns"]
    amount = rounded_sum(p["ap_int"], p["ap_cur"], scale)
    return (p.where((F.rtrim(p["tr_amt"]) != F.lit("0"))
                    & is_blank(p["rev"]) & is_blank(p["rev_tr_code"])
                    & (amount != F.lit(0)))
            .withColumn("amount", amount))


def payment_duplicate_keys(t: Tables, scale: int = 0, separate_keys: bool = False) -> DataFrame:
    """Keys held by two or more eligible rows, with their row count."""
    e = eligible_payment_txns(t, scale)
    return (e.select(payment_key(e, separate_keys).alias("key")).where(F.col("key").isNotNull())
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > F.lit(1)))


def unambiguous_payment_txns(t: Tables, scale: int = 0, separate_keys: bool = False,
                             others: DataFrame | None = None) -> DataFrame:
    """Eligible rows whose key is not repeated (every row of a repeated key goes).

    One grouping both finds and removes repeated keys: a key with a single row
    gives that row. Rows without a key repeat nothing and skip the grouping.
    ``others`` (column ``key``) are the keys of further eligible rows, which
    repeat keys too; a key that only they hold gives a row without an id.
    """
    e = eligible_payment_txns(t, scale)
    keyed = e.select("transaction_id", "hps_number", payment_key(e, separate_keys).alias("key"))
    grouped = keyed if others is None else keyed.unionByName(others, allowMissingColumns=True)
    single = (grouped.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.count(F.lit(1)).alias("n"), F.min("transaction_id").alias("transaction_id"),
                   F.min("hps_number").alias("hps_number"))
              .where(F.col("n") == F.lit(1)).select("transaction_id", "hps_number", "key"))
    return single.unionAll(keyed.where(F.col("key").isNull()))


def qualifying_postings(t: Tables, dealer: str = DEALER) -> DataFrame:
    """Postings of the dealer that are not reversed and name a reference other than NA."""
    pp = t["posted_payments"]
    return pp.where(text_eq(pp["dealer_number"], dealer)
                    & is_blank(pp["reversal_indicator"])
                    & ~text_eq(pp["transaction_ref"], "NA"))


def posted_transaction_ids(t: Tables, dealer: str = DEALER) -> DataFrame:
    """Transaction ids whose decimal text equals a qualifying posting's reference."""
    refs = qualifying_postings(t, dealer).select(text_key("transaction_ref").alias("_ref"))
    refs = refs.where(F.col("_ref").isNotNull())
    ids = t["payment_txns"].select("transaction_id")
    # Semi-join first: only matched ids are de-duplicated.
    return (ids.join(refs, ids["transaction_id"].cast("string") == refs["_ref"], "left_semi")
            .distinct())


def pending_submissions(t: Tables, dealer: str = DEALER, scale: int = 0,
                        separate_keys: bool = False, sent: DataFrame | None = None,
                        others: DataFrame | None = None) -> DataFrame:
    """Source rows (re-read by id) with an account, unambiguous and not yet posted.

    References in ``sent`` (column ``Reference``) are left out. ``others`` are
    keys of eligible rows outside the table, which make keys ambiguous too.
    """
    p = t["payment_txns"]
    ids = unambiguous_payment_txns(t, scale, separate_keys, others).select("transaction_id")
    # Whether an id is posted or sent depends only on the id, so the ids alone meet the
    # references; the wide rows are then joined once.
    refs = qualifying_postings(t, dealer).select(text_key("transaction_ref").alias("_ref"))
    ids = ids.join(refs, F.col("transaction_id").cast("string") == F.col("_ref"), "left_anti")
    if sent is not None:
        ids = ids.join(sent, F.col("transaction_id") == F.col("Reference"), "left_anti")
    rows = join_accounts(t, p.join(ids, "transaction_id", "left_semi"), "inner")
    return rows.select(*TXN_COLUMNS, "account_number")


def join_accounts(t: Tables, rows: DataFrame, how: str, keys_only: bool = False) -> DataFrame:
    """Rows with their borrower's account rows (text rule on the borrower number).

    With ``keys_only`` the rows meet the distinct borrower keys that have an
    account (column ``_hps_key``), so no row is repeated. A borrower may hold a
    large share of all rows: when the account table is small enough it is
    broadcast; otherwise hot borrowers are spread over salt buckets so no
    single task receives all their rows.
    """
    accounts = t["account_refs"].select(text_key("hps").alias("_hps_key"), "account_number")
    if keys_only:
        accounts = accounts.select("_hps_key").distinct()
    if t.fits_broadcast("account_refs"):
        return rows.join(F.broadcast(accounts), text_key(rows["hps_number"]) == accounts["_hps_key"],
                         how)
    # Counted on the payment table, which bounds every borrower's rows here: counting
    # ``rows`` would run all the joins behind them again.
    borrowers = t["payment_txns"].select(text_key("hps_number").alias("_hps_key"))
    return salted_join(rows, accounts, text_key(F.col("hps_number")), F.col("_hps_key"), how,
                       counted=borrowers)


def payment_type(tr_code: Column, tr_amt: Column) -> Column:
    """PRNDRADJ / PRNCRADJ for ST or RT adjustments by the sign of the rounded amount."""
    adjustment = text_key(tr_code).isin("st", "rt")
    amt = whole_number(tr_amt)
    return (F.when(adjustment & (amt > F.lit(0)), F.lit("PRNDRADJ"))
            .when(adjustment & (amt < F.lit(0)), F.lit("PRNCRADJ"))
            .otherwise(F.lit("PAYMENT")))


def payee_label(ptype: Column, labels: PayeeLabels) -> Column:
    return (F.when(ptype == F.lit("PRNDRADJ"), F.lit(labels.debit))
            .when(ptype == F.lit("PRNCRADJ"), F.lit(labels.credit))
            .otherwise(F.lit(labels.payment)))


def _records(pending: DataFrame, labels: PayeeLabels, scale: int = 0) -> DataFrame:
    ptype = payment_type(F.col("tr_code"), F.col("tr_amt"))
    return pending.select(
        F.col("account_number").alias("AccountNumber"),
        iso_from_day_key("tr_date").alias("TRDATE"),
        F.lit(None).cast("int").alias("IsReversal"),
        F.abs(rounded_sum("ap_int", "ap_cur", scale)).cast(f"decimal(19,{scale})").alias("Amount"),
        F.col("transaction_id").alias("Reference"),
        F.lit("BLANK").alias("Comment"),
        F.lit("BLANK").alias("Deposit"),
        ptype.alias("PaymentType"),
        payee_label(ptype, labels).alias("PayeeInfo"),
        # Sort keys of the batch cut, dropped after numbering.
        F.rtrim("hps_number").alias("_hps_sort"),
        F.col("loaded_at").alias("_loaded_at"))


def payment_records(t: Tables, dealer: str = DEALER,
                    labels: PayeeLabels = PayeeLabels(), scale: int = 0,
                    separate_keys: bool = False) -> DataFrame:
    """Pending rows formatted as upload records."""
    pending = pending_submissions(t, dealer, scale, separate_keys)
    return _records(pending, labels, scale).select(*RECORD_COLUMNS)


def payment_submission_all_batches(t: Tables, dealer: str = DEALER, n: int = BATCHES,
                                   labels: PayeeLabels = PayeeLabels(),
                                   sent: DataFrame | None = None, scale: int = 0,
                                   separate_keys: bool = False,
                                   others: DataFrame | None = None) -> DataFrame:
    """Upload records numbered into ``n`` ordered batches over the whole load.

    References in ``sent`` (column ``Reference``) have gone out before and are left out.
    ``others`` are keys of eligible rows outside the load, which make keys ambiguous too.
    """
    records = _records(pending_submissions(t, dealer, scale, separate_keys, sent, others), labels,
                       scale)
    order = [F.col("_hps_sort").asc_nulls_first(), F.col("Reference").asc_nulls_first(),
             F.col("AccountNumber").asc_nulls_first(), F.col("_loaded_at").asc_nulls_first()]
    return balanced_batches(records, n, order, "Batch").select(*RECORD_COLUMNS, "Batch")


def payment_submission(t: Tables, dealer: str = DEALER, n: int = BATCHES, batch: int = BATCH,
                       labels: PayeeLabels = PayeeLabels(), scale: int = 0,
                       separate_keys: bool = False) -> DataFrame:
    """The batch of the upload that is due; ``batch=None`` returns every batch."""
    out = payment_submission_all_batches(t, dealer, n, labels, scale=scale,
                                         separate_keys=separate_keys)
    return out if batch is None else out.where(F.col("Batch") == F.lit(batch))


def payment_batch_balance(t: Tables, dealer: str = DEALER, n: int = BATCHES) -> DataFrame:
    """Rows and money per upload batch and payment type, to check a batch before sending."""
    batches = payment_submission_all_batches(t, dealer, n)
    return (batches.groupBy("Batch", "PaymentType")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("Amount").alias("n_amounts"),
                 F.sum("Amount").cast("decimal(29,0)").alias("amount"),
                 F.countDistinct("AccountNumber").alias("n_accounts")))


def balanced_ordered_batches(t: Tables, n: int = BATCHES) -> DataFrame:
    """Every payment row numbered into ``n`` batches by borrower, id and load time."""
    p = t["payment_txns"].select("transaction_id", "loaded_at",
                                 F.rtrim("hps_number").alias("_hps_sort"))
    order = [F.col("_hps_sort").asc_nulls_first(), F.col("transaction_id").asc_nulls_first(),
             F.col("loaded_at").asc_nulls_first()]
    return balanced_batches(p, n, order, "batch").select("transaction_id", "loaded_at", "batch")


def unposted_not_in(t: Tables, dealer: str = DEALER) -> DataFrame:
    """Ids not in the dealer's reference list under null-aware NOT IN rules.

    A NULL reference in the list makes every comparison unknown, so nothing qualifies.
    """
    pp = t["posted_payments"]
    refs = pp.where(text_eq(pp["dealer_number"], dealer)).select(
        text_key("transaction_ref").alias("ref"))
    ids = t["payment_txns"].select("transaction_id").distinct()
    listed = refs.agg(F.count(F.lit(1)).alias("rows"), F.count("ref").alias("known")).first()
    if listed["rows"] == 0:
        return ids
    if listed["known"] < listed["rows"]:
        return ids.where(F.lit(False))
    return (ids.where(F.col("transaction_id").isNotNull())
            .join(refs, F.col("transaction_id").cast("string") == F.col("ref"), "left_anti"))
