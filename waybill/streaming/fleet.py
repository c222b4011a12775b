"""Streaming jobs over dispatches, stops, charges and compensation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.functions.calendar import YEAR_2017, week_of_key
from waybill.plans.fleet import branch_table, with_trucks
from waybill.plans.invoice import INSTANCE
from waybill.sources.tables import SCHEMAS, Tables
from waybill.streaming.stores import (BATCH, BatchLog, KeyedResults, read_landing, read_or_empty,
                                      run_until_caught_up)

COMPENSATION_VALUES = ["payback_amount", "vehicle_deposit", "bond_deposit", "admin_fee",
                       "truck_amount"]


def compensation_latest_stream(spark: SparkSession, landing: str, results: str,
                               checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Current compensation row per contractor and week as rows are issued and re-issued.

    A streaming aggregation keeps, per key, the row with the greatest
    ``issued_at``; each micro-batch upserts the keys it changed.
    """
    rows = read_landing(spark, landing, "driver_compensation", files_per_batch)
    newest = rows.groupBy("business_uid", "week_end").agg(
        F.max(F.struct("issued_at", *COMPENSATION_VALUES)).alias("_row"))
    flat = newest.select("business_uid", "week_end",
                         *[F.col(f"_row.{c}").alias(c) for c in COMPENSATION_VALUES],
                         F.col("_row.issued_at").alias("issued_at"))
    store = KeyedResults(results, ["business_uid", "week_end"])
    run_until_caught_up(flat.writeStream.outputMode("update").foreachBatch(store.write_batch),
                        checkpoint)
    return store.current(spark, SCHEMAS["driver_compensation"])


def charge_type_totals_stream(spark: SparkSession, landing: str, results: str,
                              checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Running charge counts and amounts per rate branch and type; repeats count once."""
    charges = read_landing(spark, landing, "accessorial_charges", files_per_batch).dropDuplicates(
        ["charge_id"])
    totals = charges.groupBy("rate_branch_id", "charge_type_id").agg(
        F.count(F.lit(1)).alias("n_charges"),
        F.sum("client_rate").cast("decimal(29,4)").alias("amount"))
    store = KeyedResults(results, ["rate_branch_id", "charge_type_id"])
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(store.write_batch),
                        checkpoint)
    schema = T.StructType([T.StructField("rate_branch_id", T.LongType()),
                           T.StructField("charge_type_id", T.IntegerType()),
                           T.StructField("n_charges", T.LongType()),
                           T.StructField("amount", T.DecimalType(29, 4))])
    return store.current(spark, schema)


def stop_failure_alerts_stream(spark: SparkSession, landing: str, results: str,
                               checkpoint: str, threshold: int = 2,
                               files_per_batch: int = 1) -> DataFrame:
    """Dispatches with ``threshold`` or more distinct failed stops, alerted as they arrive."""
    stops = read_landing(spark, landing, "dispatch_stops", files_per_batch).dropDuplicates(
        ["stop_id"])
    failed = stops.where(F.col("not_delivery_reason").isNotNull())
    counts = failed.groupBy("dispatch_id").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count(F.when(F.col("not_delivery_reason").isin(3, 7), F.lit(1)))
        .alias("n_refused_or_not_home"))
    store = KeyedResults(results, ["dispatch_id"])

    def alert(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df.where(F.col("n_failed") >= F.lit(threshold)), batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(alert), checkpoint)
    schema = T.StructType([T.StructField("dispatch_id", T.LongType()),
                           T.StructField("n_failed", T.LongType()),
                           T.StructField("n_refused_or_not_home", T.LongType())])
    return store.current(spark, schema)


# ---- live subtotals from per-dispatch deltas ---------------------------------

VERSION_COLUMNS = ["updated_at", "date_key", "service_unit_name", "instance_id", "client_total"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("week_end", T.StringType()), T.StructField("_loc_key", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("sum_total", T.DecimalType(38, 4)),
    T.StructField("n_totals", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("_present", T.BooleanType())])


def _version_deltas(arrived: DataFrame, before: DataFrame) -> DataFrame:
    """Contributions that change because ``arrived`` holds newer versions of dispatches.

    Both inputs hold versions of dispatches, ``before`` those known already. A
    dispatch whose newest version has just arrived gives that version with
    ``sign`` +1 and the newest earlier one, if any, with ``sign`` -1; a version
    older than the known one changes nothing.
    """
    version = F.struct(*VERSION_COLUMNS)
    known = before.join(arrived.select("dispatch_id"), "dispatch_id", "left_semi")
    versions = (arrived.select("dispatch_id", version.alias("new"), F.lit(None).alias("old"))
                .unionByName(known.select("dispatch_id", F.lit(None).alias("new"),
                                          version.alias("old")))
                .groupBy("dispatch_id").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    newer = versions.where(F.col("old").isNull()
                           | (F.col("new.updated_at") > F.col("old.updated_at")))
    signed = F.array(F.struct(F.col("new").alias("v"), F.lit(1).alias("sign")),
                     F.struct(F.col("old").alias("v"), F.lit(-1).alias("sign")))
    return (newer.select(F.inline(signed)).where(F.col("v").isNotNull())
            .select("v.*", "sign"))


def dispatch_location_totals_stream(spark: SparkSession, landing: str, t: Tables, results: str,
                                    checkpoint: str, week_ends: list[str] | None = None,
                                    instance: int = INSTANCE,
                                    files_per_batch: int = 1) -> DataFrame:
    """Weekly delivery subtotals per location, kept current from per-dispatch deltas.

    Versions are logged beside the checkpoint's own files and each micro-batch
    joins its dispatches to the log, so a new or re-rated version yields the
    removal of the old contribution and the addition of the new one, even
    months late; an older version arriving after a newer one yields nothing. Each micro-batch adds its deltas to the stored
    totals of the weeks it touches (read from the batches before it) and
    appends the new totals of those weeks under its batch id, so a replayed
    batch writes the same totals again and nothing is counted twice. Per
    (week, location, spelling) the totals keep the sum, the number of non-NULL
    amounts and the row count, so NULL sums and the shown spelling stay exact.
    """
    weeks = list(week_ends or YEAR_2017)
    rows = read_landing(spark, landing, "dispatches", files_per_batch).select(
        "dispatch_id", *VERSION_COLUMNS)
    week = week_of_key(F.col("date_key"), weeks)
    versions = BatchLog(f"{checkpoint}/versions", rows.schema)
    stored_schema = T.StructType([*TOTALS_SCHEMA.fields, T.StructField(BATCH, T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions.append(batch, batch_id)
        deltas = _version_deltas(versions.only(spark, batch_id),
                                 versions.upto(spark, batch_id, include=False))
        d = (deltas.where(F.col("instance_id") == F.lit(instance))
             .withColumn("week_end", week)
             .where(F.col("week_end").isNotNull()))
        d = with_trucks(d, t)
        b = branch_table(t)
        d = d.join(b, d["truck_branch_id"] == b["branch_id"])
        change = d.groupBy("week_end", "_loc_key", "location").agg(
            F.sum(F.coalesce("client_total", F.lit(0)) * F.col("sign")).alias("sum_total"),
            F.sum(F.when(F.col("client_total").isNotNull(), F.col("sign")).otherwise(F.lit(0)))
            .alias("n_totals"),
            F.sum("sign").alias("n_rows")).persist()
        touched = sorted(r[0] for r in change.select("week_end").distinct().collect())
        if not touched:
            change.unpersist()
            return
        before = read_or_empty(spark, results, stored_schema).where(
            F.col("week_end").isin(touched) & (F.col(BATCH) < batch_id))
        last = before.groupBy("week_end").agg(F.max(BATCH).alias("__last"))
        before = before.join(last, [before["week_end"] == last["week_end"],
                                    before[BATCH] == last["__last"]], "left_semi")
        totals = (before.where(F.col("_present")).select("week_end", "_loc_key", "location",
                                                          "sum_total", "n_totals", "n_rows")
                  .unionByName(change)
                  .groupBy("week_end", "_loc_key", "location")
                  .agg(F.sum("sum_total").cast("decimal(38,4)").alias("sum_total"),
                       F.sum("n_totals").cast("long").alias("n_totals"),
                       F.sum("n_rows").cast("long").alias("n_rows"))
                  .where(F.col("n_rows") > 0)
                  .withColumn("_present", F.lit(True)))
        markers = spark.createDataFrame([(w, None, None, None, None, None, False) for w in touched],
                                        TOTALS_SCHEMA)
        (totals.unionByName(markers).withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("week_end", BATCH).parquet(results))
        change.unpersist()

    run_until_caught_up(rows.writeStream.foreachBatch(apply), checkpoint)
    stored = read_or_empty(spark, results, stored_schema)
    last = stored.groupBy("week_end").agg(F.max(BATCH).alias("__last"))
    latest = (stored.join(last, [stored["week_end"] == last["week_end"],
                                 stored[BATCH] == last["__last"]], "left_semi")
              .where(F.col("_present")).drop(BATCH).distinct())
    return (latest.groupBy("week_end", "_loc_key")
            .agg(F.min("location").alias("location"),
                 F.when(F.sum("n_totals") > 0, F.sum("sum_total")).cast("decimal(29,4)")
                 .alias("subtotal"),
                 F.sum("n_rows").alias("n_dispatches"))
            .select("week_end", "location", "subtotal", "n_dispatches"))
