"""Payments that the upload withholds as ambiguous, and why.

Transactions are linked through the payment keys that their rows share. Nearly all
have a single key, and how many others they meet is then a count per key: a key that
many transactions hold is never joined to itself. The few with several keys need the
union of their partners. They are taken together by equal sets of keys, and only
these sets meet each other; partners with one key still enter as counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.skew import salted_join
from waybill.plans.payments import (DEALER, eligible_payment_txns, payment_duplicate_keys,
                                    payment_key, posted_transaction_ids, unambiguous_payment_txns)
from waybill.session import checkpoint_folder
from waybill.sources.tables import Tables

TRIPLE = ["tr_date", "hps_number", "tr_amt"]


def _partners_by_key_set(several: DataFrame, keys: DataFrame) -> DataFrame:
    """``transaction_id, n, n_posted`` around transactions with several keys, themselves included.

    ``several`` has one row per transaction and key; ``keys`` counts, per key, the
    transactions that have no other.
    """
    # A set of keys is known by its size and two hashes, whatever its size.
    owners = several.groupBy("transaction_id").agg(
        F.struct(F.count("*"), F.bit_xor(F.xxhash64("key")),
                 F.bit_xor(F.xxhash64(F.lit("key"), "key"))).alias("set"),
        F.max("posted").alias("posted"))
    sets = owners.groupBy("set").agg(F.count("*").alias("n"), F.count_if("posted").alias("n_posted"))
    held = several.join(owners.select("transaction_id", "set"), "transaction_id").select(
        "set", "key").distinct()
    single = held.join(keys, "key").select("set", F.col("n_alone").alias("n"),
                                           F.col("n_alone_posted").alias("n_posted"))
    met = (held.join(held.select("key", F.col("set").alias("other")), "key")
           .select("set", "other").distinct()
           .join(sets.withColumnRenamed("set", "other"), "other").select("set", "n", "n_posted"))
    around = single.unionAll(met).groupBy("set").agg(F.sum("n").alias("n"),
                                                     F.sum("n_posted").alias("n_posted"))
    return owners.select("transaction_id", "set").join(around, "set").drop("set")


def held_back_payments(t: Tables, dealer: str = DEALER) -> DataFrame:
    """Unposted transactions whose eligible rows all have repeated keys, with the cause.

    ``repeated``: only the transaction's own rows repeat. ``twin``: another
    transaction has the same date, borrower and amount. ``collision``: others share
    the key text, but none of them all three parts. ``n_twins`` counts the other
    transactions under any of its keys, ``n_posted_twins`` those already posted.
    ``amount`` is that of the row loaded last.
    """
    e = eligible_payment_txns(t)
    rows = e.select("transaction_id", *TRIPLE, "loaded_at", "amount", payment_key(e).alias("key"))
    # Only rows under repeated keys matter from here on; they are cut off once for all counts.
    # Adaptive execution splits the rows of a hot key in this join.
    checkpoint_folder(t.spark)
    rows = (rows.where(F.col("transaction_id").isNotNull())
            .join(payment_duplicate_keys(t), "key", "left_semi").checkpoint())
    posted = posted_transaction_ids(t, dealer).withColumn("posted", F.lit(True))
    per_id = (rows.groupBy("transaction_id")
              .agg(F.min("key").alias("key"), F.max("key").alias("last"),
                   F.max(F.struct("loaded_at", "amount"))["amount"].alias("amount"))
              .join(posted, "transaction_id", "left")
              .withColumn("posted", F.coalesce("posted", F.lit(False)))).checkpoint()
    alone = F.col("key") == F.col("last")
    several = rows.select("transaction_id", "key").distinct().join(
        per_id.where(~alone).select("transaction_id", "posted"), "transaction_id")
    members = per_id.where(alone).select("key", "posted", F.lit(True).alias("alone")).unionAll(
        several.select("key", "posted", F.lit(False)))
    keys = members.groupBy("key").agg(
        F.count("*").alias("n"), F.count_if("posted").alias("n_posted"),
        F.count_if("alone").alias("n_alone"),
        F.count_if(F.col("alone") & F.col("posted")).alias("n_alone_posted"))

    # Transactions with a date, borrower and amount that another one has too.
    triples = (rows.groupBy(*[F.col(c).alias(f"_{c}") for c in TRIPLE])
               .agg((F.min("transaction_id") < F.max("transaction_id")).alias("shared"))
               .where("shared"))
    triple = lambda prefix: F.to_json(F.array(*[F.col(prefix + c) for c in TRIPLE]))
    same = salted_join(rows.select("transaction_id", *TRIPLE), triples, triple(""), triple("_"))
    same = same.select("transaction_id", "shared").distinct()

    held = (per_id.where(~F.col("posted"))
            .join(unambiguous_payment_txns(t), "transaction_id", "left_anti")
            .join(same, "transaction_id", "left"))
    held = salted_join(held, keys.select(F.col("key").alias("own_key"), "n", "n_posted"),
                       F.col("key"), F.col("own_key"))
    around = _partners_by_key_set(several, keys).select(
        "transaction_id", F.col("n").alias("n_all"), F.col("n_posted").alias("n_all_posted"))
    twins = F.coalesce("n_all", "n") - 1
    return held.join(around, "transaction_id", "left").select(
        "transaction_id",
        F.when(twins == 0, "repeated").when(F.col("shared"), "twin").otherwise("collision")
        .alias("cause"),
        twins.alias("n_twins"), F.coalesce("n_all_posted", "n_posted").alias("n_posted_twins"),
        F.col("amount").cast("decimal(19,0)").alias("amount"))
