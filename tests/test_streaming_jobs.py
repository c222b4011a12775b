"""Streaming jobs resume after a stop: files land in two rounds on one checkpoint."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_root
from waybill.session import ship_package
from waybill.sources.tables import SCHEMAS, Tables
from waybill.streaming import fleet
from waybill.streaming import payments as payment_streams


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _two_rounds(spark, folder, table, order):
    raw = spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")
    cut = raw.select(F.percentile_approx(order, 0.5)).first()[0]
    return raw, raw.where(F.col(order) <= F.lit(cut)), raw.where(F.col(order) > F.lit(cut))


def test_incremental_upload_resumes_and_sends_each_id_once(spark, folder):
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    _, early, late = _two_rounds(spark, folder, "payment_txns", "loaded_at")
    t = Tables(spark, folder)
    early.write.mode("append").parquet(f"{base}/landing")

    def run():
        return payment_streams.incremental_submission(
            spark, f"{base}/landing", t, f"{base}/state", f"{base}/uploads", f"{base}/ckpt")

    first = {r[0] for r in run().select("Reference").distinct().collect()}
    late.write.mode("append").parquet(f"{base}/landing")
    sent = run().select("Reference", "batch_id").distinct().collect()
    refs = [r[0] for r in sent]
    assert len(refs) == len(set(refs))
    assert first <= set(refs)


def test_compensation_stream_resumes_to_the_current_rows(spark, folder):
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    raw, early, late = _two_rounds(spark, folder, "driver_compensation", "issued_at")
    early.write.mode("append").parquet(f"{base}/landing")
    fleet.compensation_latest_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    late.write.mode("append").parquet(f"{base}/landing")
    got = fleet.compensation_latest_stream(spark, f"{base}/landing", f"{base}/out",
                                           f"{base}/ckpt")
    newest = raw.groupBy("business_uid", "week_end").agg(F.max("issued_at").alias("issued_at"))
    want = raw.join(newest, ["business_uid", "week_end", "issued_at"]).distinct()
    assert rows_of(got.select(*raw.columns).collect()) == rows_of(want.select(*raw.columns)
                                                                   .collect())


def test_duplicate_key_alerts_need_the_package_on_workers(spark, folder):
    ship_package(spark)
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    raw = spark.read.schema(SCHEMAS["payment_txns"]).parquet(f"{folder}/payment_txns.parquet")
    raw.write.parquet(f"{base}/landing")
    got = payment_streams.duplicate_key_alerts(spark, f"{base}/landing", f"{base}/out",
                                               f"{base}/ckpt")
    assert got.where("n_rows < 2").count() == 0


def test_live_location_subtotals_resume_and_equal_batch_runs(spark, folder):
    from waybill.functions.calendar import YEAR_2017
    from waybill.plans.invoice import delivery_subtotals
    ship_package(spark)
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    raw, early, late = _two_rounds(spark, folder, "dispatches", "updated_at")
    t = Tables(spark, folder)
    early.write.mode("append").parquet(f"{base}/landing")
    fleet.dispatch_location_totals_stream(spark, f"{base}/landing", t, f"{base}/out",
                                          f"{base}/ckpt")
    late.write.mode("append").parquet(f"{base}/landing")
    got = fleet.dispatch_location_totals_stream(spark, f"{base}/landing", t, f"{base}/out",
                                                f"{base}/ckpt")
    for week in ("20170107", "20170617", "20171104"):
        want = delivery_subtotals(t, week).collect()
        have = got.where(F.col("week_end") == week).drop("week_end").collect()
        assert rows_of(have) == rows_of(want)
    assert got.select("week_end").distinct().count() <= len(YEAR_2017)


def test_a_file_that_lands_late_loses_nothing_and_repeats_nothing(spark, folder):
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    raw, early, late = _two_rounds(spark, folder, "payment_txns", "loaded_at")

    def run():
        return payment_streams.dedupe_payment_stream(spark, f"{base}/landing", f"{base}/sink",
                                                     f"{base}/ckpt")

    for rows in (late, early, early):
        rows.write.mode("append").parquet(f"{base}/landing")
        run()
    assert rows_of(run().collect()) == rows_of(raw.distinct().collect())


def test_repeated_keys_are_flagged_across_files_without_per_key_state(spark):
    base = tempfile.mkdtemp(prefix="waybill-stream-")

    def land(*rows):  # payments made up for this test: borrower, minute of loading
        spark.createDataFrame(
            [(i, hps, "20170105", "10", "4", "6", "P", "", "", dt.datetime(2017, 1, 5, 0, minute))
             for i, (hps, minute) in enumerate(rows)],
            SCHEMAS["payment_txns"]).coalesce(1).write.mode("append").parquet(f"{base}/landing")

    def run():
        got = payment_streams.duplicate_key_alerts(spark, f"{base}/landing", f"{base}/out",
                                                   f"{base}/ckpt")
        return {r["key"]: (r["n_rows"], r["flagged_at"].minute) for r in got.collect()}

    land(("A", 5), ("B", 3), ("B", 3), ("C", 9))
    assert run() == {"20170105B10": (2, 3)}
    land(("A", 7), ("A", 8), ("B", 1))
    land(("A", 6), ("D", 1))
    assert run() == {"20170105A10": (4, 6), "20170105B10": (3, 3)}
    assert not os.path.exists(f"{base}/ckpt/state/0")


def test_re_rated_dispatches_replace_their_amounts_without_per_dispatch_state(spark):
    base = tempfile.mkdtemp(prefix="waybill-stream-")

    def table(name, *rows):
        names = SCHEMAS[name].names
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                                     SCHEMAS[name])

    t = Tables.of(spark, {
        "trucks": table("trucks", {"instance_id": 11, "truck_name": "T1", "branch_id": 1}),
        "branches": table("branches", {"branch_id": 1, "location": "Troy"})})

    def land(*versions):
        table("dispatches", *[
            {"dispatch_id": i, "updated_at": dt.datetime(2017, 1, 5, 0, minute),
             "date_key": "20170104", "service_unit_name": "T1", "instance_id": 11,
             "client_total": Decimal(total)} for i, minute, total in versions
        ]).coalesce(1).write.mode("append").parquet(f"{base}/landing")

    def run():
        got = fleet.dispatch_location_totals_stream(spark, f"{base}/landing", t, f"{base}/out",
                                                    f"{base}/ckpt", instance=11)
        return [(r["week_end"], r["location"], int(r["subtotal"]), r["n_dispatches"])
                for r in got.collect()]

    land((1, 5, 100), (2, 5, 10), (2, 5, 10))
    assert run() == [("20170107", "Troy", 110, 2)]
    land((1, 4, 999), (2, 6, 20))  # one version is older than the known one
    land((1, 9, 300), (1, 8, 200), (3, 1, 1))
    assert run() == [("20170107", "Troy", 321, 3)]
    assert not os.path.exists(f"{base}/ckpt/state/0")


def test_a_delivery_of_several_files_is_one_micro_batch(spark, folder):
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    raw = spark.read.schema(SCHEMAS["dispatch_stops"]).parquet(f"{folder}/dispatch_stops.parquet")
    raw.repartition(3).write.parquet(f"{base}/landing")
    fleet.stop_failure_alerts_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt",
                                     files_per_batch=3)
    assert spark.read.parquet(f"{base}/out").select("batch_id").distinct().count() == 1


def test_copies_within_one_delivery_of_several_files_are_dropped(spark, folder):
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    raw = spark.read.schema(SCHEMAS["payment_txns"]).parquet(f"{folder}/payment_txns.parquet")
    raw.unionAll(raw).repartition(3).write.parquet(f"{base}/landing")
    got = payment_streams.dedupe_payment_stream(spark, f"{base}/landing", f"{base}/sink",
                                                f"{base}/ckpt", files_per_batch=3)
    assert rows_of(got.collect()) == rows_of(raw.distinct().collect())


def test_later_uploads_take_only_arriving_payments_and_earlier_keys(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="waybill-stream-")
    t = Tables.of(spark, {
        "posted_payments": spark.createDataFrame([], SCHEMAS["posted_payments"]),
        "account_refs": spark.createDataFrame([(h, f"acc-{h}") for h in "ABCD"],
                                              SCHEMAS["account_refs"])})
    taken = []
    whole = payment_streams.payments.payment_submission_all_batches

    def counted(tables, **options):
        taken.append(tables["payment_txns"].count())
        return whole(tables, **options)

    monkeypatch.setattr(payment_streams.payments, "payment_submission_all_batches", counted)

    def land(minute, *rows):  # payments made up for this test: id, borrower, amount
        spark.createDataFrame(
            [(i, hps, "20170105", amount, "4", "6", "P", "", "", dt.datetime(2017, 1, 5, 0, minute))
             for i, hps, amount in rows],
            SCHEMAS["payment_txns"]).coalesce(1).write.mode("append").parquet(f"{base}/landing")

    land(1, (1, "A", "10"), (2, "B", "10"), (5, "D", "10"))
    land(2, (3, "B", "10"), (1, "A", "11"), (4, "C", "10"))  # 3 repeats a key, 1 was sent
    got = payment_streams.incremental_submission(spark, f"{base}/landing", t, f"{base}/state",
                                                 f"{base}/uploads", f"{base}/ckpt")
    sent = sorted((r["batch_id"], r["Reference"]) for r in got.collect())
    assert sent == [(0, 1), (0, 2), (0, 5), (1, 4)]
    assert taken == [3, 4]
