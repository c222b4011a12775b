"""Reconciliation of the payment feed against the servicing ledger.

Status per transaction, postings that name no transaction, borrowers without
an account, false ambiguities of the undelimited payment key, daily cash
totals, posting lag, the current ledger of postings, and borrower groups linked
through shared accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import day_key, saturday_on_or_after
from waybill.functions.numbers import rounded_sum
from waybill.functions.text import text_key
from waybill.operators.graph import component_members, connected_components
from waybill.plans.payments import (DEALER, eligible_payment_txns, join_accounts,
                                    payment_duplicate_keys, payment_key, payment_type,
                                    posted_transaction_ids, qualifying_postings)
from waybill.sources.publish import latest_version, publish
from waybill.sources.tables import Tables


def orphan_postings(t: Tables) -> DataFrame:
    """Postings whose reference is NULL, NA, or names no transaction, with the reason.

    One anti-join finds them all: a NULL or NA reference never equals an id's text.
    """
    pp = t["posted_payments"]
    ids = t["payment_txns"].select(F.col("transaction_id").cast("string").alias("_id"))
    orphans = pp.join(ids, text_key(pp["transaction_ref"]) == ids["_id"], "left_anti")
    reason = (F.when(F.col("transaction_ref").isNull(), F.lit("null_ref"))
              .when(text_key("transaction_ref") == F.lit("na"), F.lit("na_ref"))
              .otherwise(F.lit("no_transaction")))
    return orphans.select(*pp.columns, reason.alias("reason"))


def accounts_missing(t: Tables) -> DataFrame:
    """Borrower numbers of the feed with no account reference, with rows and money.

    Rows are summarised per borrower first (map-side), so a borrower holding a
    large share of the feed reaches the account check as a single row.
    """
    p = t["payment_txns"].where(F.col("hps_number").isNotNull())
    per_borrower = p.groupBy(F.rtrim("hps_number").alias("hps_number")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(rounded_sum("ap_int", "ap_cur")).cast("decimal(29,0)").alias("total_amount"))
    accounts = t["account_refs"].select(text_key("hps").alias("_hps_key"))
    return per_borrower.join(accounts, text_key(per_borrower["hps_number"]) == accounts["_hps_key"],
                             "left_anti")


def concat_key_collisions(t: Tables) -> DataFrame:
    """Concatenated keys produced by two or more distinct (date, borrower, amount) triples."""
    e = eligible_payment_txns(t).where(
        F.col("tr_date").isNotNull() & F.col("hps_number").isNotNull()
        & F.col("tr_amt").isNotNull())
    triples = e.groupBy("tr_date", "hps_number", "tr_amt").agg(F.count(F.lit(1)).alias("n"))
    return (triples.groupBy(payment_key(triples).alias("key"))
            .agg(F.count(F.lit(1)).alias("n_triples"), F.sum("n").alias("n_rows"))
            .where(F.col("n_triples") >= F.lit(2)))


def payment_daily_totals(t: Tables) -> DataFrame:
    """Eligible payments per day text and payment type: rows and absolute amounts."""
    e = eligible_payment_txns(t)
    return (e.groupBy("tr_date", payment_type(F.col("tr_code"), F.col("tr_amt"))
                      .alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.abs("amount")).cast("decimal(29,0)").alias("amount")))


def payment_reconciliation_status(t: Tables, dealer: str = DEALER) -> DataFrame:
    """One status per transaction id: posted, ineligible, ambiguous, no_account or pending."""
    p = t["payment_txns"]
    e = eligible_payment_txns(t).select("transaction_id", "tr_date", "hps_number", "tr_amt")
    dups = payment_duplicate_keys(t).select(F.col("key"), F.lit(True).alias("_dup"))
    e = e.join(dups, payment_key(e) == dups["key"], "left")
    per_id_eligible = e.groupBy("transaction_id").agg(
        F.lit(True).alias("_any_eligible"),
        F.max(F.col("_dup").isNull()).alias("_any_unambiguous"))
    rows = join_accounts(t, p, "left", keys_only=True)
    per_id = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("_hps_key").isNotNull()).alias("_any_account"))
    posted = posted_transaction_ids(t, dealer).select(
        "transaction_id", F.lit(True).alias("_posted"))
    s = per_id.join(per_id_eligible, "transaction_id", "left").join(posted, "transaction_id", "left")
    status = (F.when(F.col("_posted"), F.lit("posted"))
              .when(F.col("_any_eligible").isNull(), F.lit("ineligible"))
              .when(~F.col("_any_unambiguous"), F.lit("ambiguous"))
              .when(~F.col("_any_account"), F.lit("no_account"))
              .otherwise(F.lit("pending")))
    return s.select("transaction_id", status.alias("status"), "n_rows")


def posting_lag_weekly(t: Tables, dealer: str = DEALER) -> DataFrame:
    """Hours from first load to first qualifying posting, summarised per week of loading."""
    posted = posted_transaction_ids(t, dealer)
    loaded = (t["payment_txns"].join(posted, "transaction_id", "left_semi")
              .groupBy("transaction_id").agg(F.min("loaded_at").alias("loaded")))
    postings = (qualifying_postings(t, dealer)
                .groupBy(text_key("transaction_ref").alias("_ref"))
                .agg(F.min("posted_at").alias("posted")))
    lag = loaded.join(postings, loaded["transaction_id"].cast("string") == postings["_ref"])
    lag = lag.select(
        day_key(saturday_on_or_after(F.to_date("loaded"))).alias("week_end"),
        (F.timestamp_diff("MICROSECOND", F.col("loaded"), F.col("posted")) / F.lit(3.6e9))
        .alias("lag_hours"))
    return lag.groupBy("week_end").agg(
        F.count(F.lit(1)).alias("n_posted"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count(F.when(F.col("lag_hours") < F.lit(0), F.lit(1))).alias("n_negative"))


# ---- current ledger of postings ---------------------------------------------

def posting_states(postings: DataFrame, batch_id: str) -> DataFrame:
    """Summarise one batch of postings per (reference, dealer) key.

    The state keeps the newest posting (a reversal wins a tie) and the row count,
    tagged with the batch it came from so that re-applying a batch replaces its
    own earlier contribution instead of adding to it.
    """
    p = postings.where(F.col("transaction_ref").isNotNull())
    return (p.groupBy(F.rtrim("transaction_ref").alias("transaction_ref"),
                      F.rtrim("dealer_number").alias("dealer_number"))
            .agg(F.max(F.struct(
                     F.col("posted_at"),
                     F.coalesce(F.rtrim("reversal_indicator") == F.lit("R"), F.lit(False))
                     .alias("is_r"),
                     F.rtrim("reversal_indicator").alias("ri"))).alias("_newest"),
                 F.count(F.lit(1)).alias("n_postings"))
            .withColumn("batch_id", F.lit(batch_id))
            .select("transaction_ref", "dealer_number", "batch_id", "_newest", "n_postings"))


def merge_posting_states(states: DataFrame | None, batch_states: DataFrame) -> DataFrame:
    """Upsert a batch's states into the stored states, keyed by (key, batch)."""
    if states is None:
        return batch_states
    keys = ["transaction_ref", "dealer_number", "batch_id"]
    return states.join(batch_states.select(*keys), keys, "left_anti").unionByName(batch_states)


def ledger_from_states(states: DataFrame) -> DataFrame:
    """The current ledger: one row per key, independent of batch split and order."""
    return (states.groupBy("transaction_ref", "dealer_number")
            .agg(F.max("_newest").alias("_newest"), F.sum("n_postings").alias("n_postings"))
            .select("transaction_ref", "dealer_number",
                    F.col("_newest.ri").alias("reversal_indicator"),
                    F.col("_newest.posted_at").alias("last_posted_at"),
                    "n_postings"))


def merge_postings_into(spark, table: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of postings into the stored ledger states; returns the current ledger.

    States are published as a new version per merge (nothing deleted); the
    ledger is derived from them, so re-applying a batch id leaves it unchanged.
    """
    path = latest_version(spark, table)
    stored = None if path is None else spark.read.parquet(path)
    merged = merge_posting_states(stored, posting_states(batch, batch_id))
    return ledger_from_states(spark.read.parquet(publish(merged, table)))


def posted_payment_upsert(t: Tables, states: DataFrame | None = None,
                          batch_id: str = "full") -> DataFrame:
    """Merge the postings table as one batch into ``states`` and return the current ledger."""
    return ledger_from_states(
        merge_posting_states(states, posting_states(t["posted_payments"], batch_id)))


# ---- borrower groups -----------------------------------------------------

def account_link_groups(t: Tables) -> DataFrame:
    """Borrowers linked through shared account numbers, directly or through a chain."""
    refs = t["account_refs"].select(F.rtrim("hps").alias("hps"), "account_number")
    nodes = refs.select(F.col("hps").alias("left")).where(F.col("left").isNotNull())
    edges = (refs.where(F.col("hps").isNotNull() & F.col("account_number").isNotNull())
             .select(F.col("hps").alias("left"), F.col("account_number").alias("right")))
    groups = connected_components(edges, nodes)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_borrowers"))
    accounts = (component_members(edges, groups).groupBy("group_id")
                .agg(F.count(F.lit(1)).alias("n_accounts")))
    return (groups.join(sizes, "group_id").join(accounts, "group_id", "left")
            .select(F.col("left").alias("hps"), "group_id", "n_borrowers",
                    F.coalesce("n_accounts", F.lit(0)).alias("n_accounts")))
