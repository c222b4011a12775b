"""Loads with quarantine, exports with replace-on-rerun, the weekly run, and estimate bounds."""

import csv
import glob
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_root
from waybill import jobs
from waybill.plans import estimates, invoice, payments, runs
from waybill.plans.dispatch_billing import dispatch_billing
from waybill.sources import loads
from waybill.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def _scratch():
    return tempfile.mkdtemp(prefix="waybill-test-")


def test_charge_load_keeps_each_valid_charge_once(spark, tables):
    raw = tables["accessorial_charges"]
    valid = loads.load_charges(raw)
    assert valid.count() == valid.select("charge_id").distinct().count()
    names = {r[0] for r in valid.select("charge_type").distinct().collect()}
    assert names <= {"Custom Quote", "Off Day Loading", "Fuel Surcharge",
                     "Transfer/Dock Delay 30 Min", "Transfer/Dock Delay 1 Hour", "Stair Carry",
                     "Stops Over $3000"}
    assert valid.where(F.col("client_rate").isNull() | F.col("rate_branch_id").isNull()).count() == 0


def _read_csv_rows(folder):
    rows = []
    for path in sorted(glob.glob(f"{folder}/*.csv")):
        with open(path, newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            rows.extend(reader)
    return header, rows


def test_weekly_run_resumes_and_matches_the_reports(tables):
    root = _scratch()
    first = runs.weekly_billing_run(tables, "2017-11-08", [1, 2, 3], root)
    got = {r["report"]: (r["week_end"], r["n_rows"]) for r in first.collect()}
    assert got["location_invoice"] == ("20171104", invoice.location_invoice(tables, "20171104").count())
    assert got["contractor_settlement"][0] == "20171028"
    again = runs.weekly_billing_run(tables, "2017-11-08", [1, 2, 3], root)
    assert rows_of(again.collect()) == rows_of(first.collect())
    log = tables.spark.read.parquet(f"{root}/_completed")
    assert log.groupBy("run").count().select("count").collect() == [(3,), (3,)]
    more = runs.weekly_billing_run(tables, "2017-11-08", list(range(1, 9)), root)
    rows = {r["report"]: r["n_rows"] for r in more.collect()}
    assert rows["dispatch_billing"] == dispatch_billing(tables, "20171104", list(range(1, 9))).count()


def test_a_stopped_weekly_run_redoes_only_unfinished_reports(tables, monkeypatch):
    root, real = _scratch(), runs.contractor_settlement

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(runs, "contractor_settlement", stop)
    with pytest.raises(RuntimeError):
        runs.weekly_billing_run(tables, "2017-11-08", [1], root)
    monkeypatch.setattr(runs, "contractor_settlement", real)
    assert runs.weekly_billing_run(tables, "2017-11-08", [1], root).count() == 3
    assert tables.spark.read.parquet(f"{root}/_completed").count() == 3


def test_not_in_follows_the_null_rule(spark, tables):
    def left(references):
        posted = spark.createDataFrame([(r, "27506", None, None) for r in references],
                                       SCHEMAS["posted_payments"])
        txns = tables["payment_txns"].limit(5)
        return payments.unposted_not_in(tables.with_frames(posted_payments=posted,
                                                           payment_txns=txns)).count()

    everything = tables["payment_txns"].limit(5).select("transaction_id").distinct().count()
    some = str(tables["payment_txns"].limit(5).first()["transaction_id"])
    assert left([]) == everything
    assert left([some, "NA"]) == everything - 1
    assert left([some, None]) == 0


def test_distinct_borrower_estimates_within_five_percent(tables):
    est = {r[0]: r[1] for r in estimates.approx_distinct_borrowers_weekly(tables).collect()}
    p = tables["payment_txns"]
    from waybill.functions.calendar import week_end_key_of_day_key
    exact = {r[0]: r[1] for r in p.select(week_end_key_of_day_key("tr_date").alias("w"),
                                          F.upper(F.rtrim("hps_number")).alias("b"))
             .where("w IS NOT NULL").groupBy("w").agg(F.countDistinct("b")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_audit_sample_is_reproducible_and_real(tables):
    a = estimates.sampled_dispatch_audit(tables, 0.2, seed=7)
    b = estimates.sampled_dispatch_audit(tables, 0.2, seed=7)
    assert rows_of(a.collect()) == rows_of(b.collect())
    ids = {r[0] for r in tables["dispatches"].select("dispatch_id").collect()}
    assert {r["dispatch_id"] for r in a.collect()} <= ids


def test_registered_runs_share_the_configured_output_folder(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.waybill.output.dir", str(tmp_path))
    try:
        first = jobs.contractor_settlement_export(spark, folder).count()
        assert jobs.contractor_settlement_export(spark, folder).count() == first
        merged = jobs.dispatch_current_upsert(spark, folder).count()
        assert jobs.dispatch_current_upsert(spark, folder).count() == merged
    finally:
        spark.conf.unset("spark.waybill.output.dir")
    # A reader without Spark: the newest line of the manifest names the files that count.
    week = tmp_path / "contractor_settlement_export" / "week_end=20171104"
    lines = [line.rsplit(",", 1) for part in (week / "_versions").glob("*.csv")
             for line in part.read_text().splitlines()[1:]]
    assert len(lines) == 2
    newest = max(lines, key=lambda line: line[1])[0].removeprefix("file:")
    rows = sum(len(p.read_text().splitlines()) - 1 for p in pathlib.Path(newest).glob("*.csv"))
    assert rows == first


def test_heavy_borrowers_are_found_whatever_the_number_of_others(spark, monkeypatch):
    monkeypatch.setattr(estimates, "TRACKED_BORROWERS", 1000)
    # Made-up borrowers: 20,000 with one row each, and four around the limit of 1 %.
    sizes = {"A": 5000, "B ": 400, "C": 300, "D": 40}
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("hps_number"))
    for name, n in sizes.items():
        rows = rows.unionAll(spark.range(n).select(F.lit(name)))
    rows = rows.unionAll(spark.range(2000).select(F.lit(None).cast("string")))
    t = Tables.of(spark, {"payment_txns": rows.repartition(5)})
    found = {r.hps_number: r.est_rows for r in estimates.approx_heavy_borrowers(t).collect()}
    total = rows.count()
    assert found.keys() == {"A", "B", "C"}
    assert all(abs(n - sizes.get(b, sizes.get(b + " "))) <= 0.005 * total for b, n in found.items())
