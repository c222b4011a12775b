"""Streaming ingestion and matching of payment transactions and postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.functions.text import text_key
from waybill.plans import payments
from waybill.sources.tables import SCHEMAS, Tables
from waybill.streaming.stores import BATCH, BatchLog, KeyedResults, read_landing, run_until_caught_up

TXN_COLUMNS = payments.TXN_COLUMNS


def dedupe_payment_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Append each distinct transaction row once to a Parquet sink; returns the sink.

    Files may land in any order, so no row is ever too late: the state keeps a
    key for every distinct row, on disk where the session uses the RocksDB state
    store. The file sink's commit log makes a restart resume without re-emitting
    rows.
    """
    rows = read_landing(spark, landing, "payment_txns", files_per_batch).dropDuplicates()
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append")
                        .option("path", sink), checkpoint)
    return spark.read.schema(SCHEMAS["payment_txns"]).parquet(sink)


def posted_match_stream(spark: SparkSession, txn_landing: str, posting_landing: str,
                        results: str, checkpoint: str, dealer: str = payments.DEALER,
                        files_per_batch: int = 1) -> DataFrame:
    """Posted transaction ids kept current as transactions and postings stream in.

    Both streams are reduced to (id text, earliest load, earliest qualifying
    posting) and merged per id in one streaming aggregation, so a match is found
    whichever side arrives first or late.
    """
    txns = read_landing(spark, txn_landing, "payment_txns", files_per_batch).select(
        F.col("transaction_id").cast("string").alias("ref"), "transaction_id",
        F.col("loaded_at").alias("loaded"), F.lit(None).cast("timestamp_ntz").alias("posted"))
    pp = read_landing(spark, posting_landing, "posted_payments", files_per_batch)
    posts = payments.qualifying_postings(Tables.of(spark, {"posted_payments": pp}), dealer)
    posts = posts.select(text_key("transaction_ref").alias("ref"),
                         F.lit(None).cast("long").alias("transaction_id"),
                         F.lit(None).cast("timestamp_ntz").alias("loaded"),
                         F.col("posted_at").alias("posted")).where(F.col("ref").isNotNull())
    per_id = (txns.unionByName(posts).groupBy("ref")
              .agg(F.min("transaction_id").alias("transaction_id"),
                   F.min("loaded").alias("loaded"), F.min("posted").alias("posted")))
    store = KeyedResults(results, ["ref"])
    run_until_caught_up(per_id.writeStream.outputMode("update").foreachBatch(store.write_batch),
                        checkpoint)
    schema = T.StructType([T.StructField("ref", T.StringType()),
                           T.StructField("transaction_id", T.LongType()),
                           T.StructField("loaded", T.TimestampNTZType()),
                           T.StructField("posted", T.TimestampNTZType())])
    return (store.current(spark, schema)
            .where(F.col("loaded").isNotNull() & F.col("posted").isNotNull())
            .select("transaction_id", F.greatest("loaded", "posted").alias("first_match_at")))


ALERT_SCHEMA = T.StructType([T.StructField("key", T.StringType()),
                             T.StructField("n_rows", T.LongType()),
                             T.StructField("flagged_at", T.TimestampNTZType())])
SEEN_SCHEMA = T.StructType([T.StructField("key", T.StringType()),
                            T.StructField("loaded_at", T.TimestampNTZType()),
                            T.StructField("n", T.LongType())])


def _repeated_keys(seen: DataFrame) -> DataFrame:
    """Keys with two or more rows, their row count and second-smallest load time.

    ``seen`` holds row counts ``n`` per key and load time, possibly in parts.
    """
    times = seen.groupBy("key", "loaded_at").agg(F.sum("n").alias("n"))
    by_time = Window.partitionBy("key").orderBy("loaded_at")
    whole = Window.partitionBy("key").orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    second = F.when(F.col("n") > 1, F.col("loaded_at")).otherwise(F.lead("loaded_at").over(by_time))
    ranked = times.select("key", F.sum("n").over(whole).alias("n_rows"),
                          second.alias("flagged_at"), F.row_number().over(by_time).alias("_i"))
    return (ranked.where((F.col("_i") == 1) & (F.col("n_rows") > 1))
            .select("key", "n_rows", "flagged_at"))


def duplicate_key_alerts(spark: SparkSession, landing: str, results: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Flag a payment key when its second eligible row arrives; keep its count current.

    Row counts per key and load time are logged beside the checkpoint's own
    files. Each micro-batch joins its keys to the log of the batches before it,
    so the whole work is joins and aggregates that spill to disk, and a replayed
    batch finds the same earlier rows and writes the same alerts.
    """
    seen = BatchLog(f"{checkpoint}/seen_keys", SEEN_SCHEMA)
    store = KeyedResults(results, ["key"])

    def alert(df: DataFrame, batch_id: int) -> None:
        e = payments.eligible_payment_txns(Tables.of(spark, {"payment_txns": df}))
        arrived = (e.select(payments.payment_key(e).alias("key"), "loaded_at")
                   .where(F.col("key").isNotNull())
                   .groupBy("key", "loaded_at").agg(F.count(F.lit(1)).alias("n")))
        seen.append(arrived, batch_id)
        now = seen.only(spark, batch_id)
        before = seen.upto(spark, batch_id, include=False).join(now.select("key"), "key",
                                                                "left_semi")
        store.write_batch(_repeated_keys(now.unionByName(before)), batch_id)

    stream = read_landing(spark, landing, "payment_txns", files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(alert), checkpoint)
    return store.current(spark, ALERT_SCHEMA)


def incremental_submission(spark: SparkSession, landing: str, t: Tables, state: str,
                           uploads: str, checkpoint: str, n: int = payments.BATCHES,
                           files_per_batch: int = 1) -> DataFrame:
    """Run the payment upload each time transaction files land; send each id at most once.

    Each micro-batch's rows are logged by batch id. The first micro-batch of a run
    uploads whatever is due among everything landed so far, as accounts and
    postings may have changed since the last run. After it only ids that arrive
    can become due, because further rows never make a repeated key unique: so
    later micro-batches take their own rows and the earlier rows of the same ids,
    and of all other earlier rows only the keys, which a run logs as it goes.

    The upload leaves out ids sent by earlier batches and is written under the
    batch's id together with the ids it sends. Batches are cut after the sent ids
    are gone, so their sizes differ by one at most. A replayed batch writes a new
    attempt of the same upload and ledger entries, which replaces the earlier
    attempt for readers, so nothing is sent twice.
    """
    landed = BatchLog(f"{state}/landed", SCHEMAS["payment_txns"])
    sent = BatchLog(f"{state}/sent", T.StructType([T.StructField("Reference", T.LongType())]))
    sends = BatchLog(uploads)
    keys = BatchLog(f"{state}/keys", T.StructType([T.StructField("transaction_id", T.LongType()),
                                                   T.StructField("key", T.StringType())]))
    done: list[int] = []

    def run_batch(df: DataFrame, batch_id: int) -> None:
        landed.append(df, batch_id)
        already = sent.upto(spark, batch_id, include=False)
        now, others, again = landed.only(spark, batch_id), None, None
        if done:
            before = landed.upto(spark, batch_id, include=False)
            again = (before.select("transaction_id").join(now, "transaction_id", "left_semi")
                     .distinct().persist())
            again.count()  # its size is known from here on, so a short list is broadcast
            txns = now.unionByName(before.join(again, "transaction_id", "left_semi"))
            others = (keys.read(spark, batch_id, include=False).where(F.col(BATCH) >= done[0])
                      .join(again, "transaction_id", "left_anti").select("key"))
            already = already.join(again, F.col("Reference") == F.col("transaction_id"),
                                   "left_semi").select("Reference")
        else:
            txns = now = landed.upto(spark, batch_id)
        e = payments.eligible_payment_txns(t.with_frames(payment_txns=now))
        keys.append(e.select("transaction_id", payments.payment_key(e).alias("key"))
                    .where(F.col("key").isNotNull()), batch_id)
        txns = txns.persist()  # read by several branches of the upload's plan
        upload = payments.payment_submission_all_batches(
            t.with_frames(payment_txns=txns), n=n, sent=already, others=others)
        sends.append(upload, batch_id)
        sent.append(upload.select("Reference").distinct(), batch_id)
        txns.unpersist()
        if again is not None:
            again.unpersist()
        done.append(batch_id)

    stream = read_landing(spark, landing, "payment_txns", files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(run_batch), checkpoint)
    return sends.read(spark)
