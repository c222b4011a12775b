"""Held-out quality of the predictive jobs on the sf0.01 tables."""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_root
from waybill.operators.mean_encoding import fit_mean_encoding
from waybill.plans import models
from waybill.plans.fleet import current_dispatches, distinct_stops
from waybill.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01"))


def _auc(df, label, score):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(
        df.withColumn(label, F.col(label).cast("double")))


def test_failed_stop_model_auc(tables):
    p = models.failed_stop_model(tables)
    labels = distinct_stops(tables["dispatch_stops"]).select(
        "stop_id", F.col("not_delivery_reason").isNotNull().alias("failed"))
    scored = p.join(labels, "stop_id")
    assert scored.count() == p.count()
    assert scored.where("stop_id % 10 <> 0").count() == 0
    assert _auc(scored, "failed", "p_fail") >= 0.60


def test_saved_stop_model_scores_stops_without_an_outcome(tables):
    path = f"{tempfile.mkdtemp(prefix='waybill-model-')}/stops"
    expected = {r.stop_id: r.p_fail for r in models.failed_stop_model(tables, path).collect()}
    new = tables.with_frames(dispatch_stops=tables["dispatch_stops"].drop("not_delivery_reason"))
    found = models.score_stops(PipelineModel.load(path), models.stop_features(new)).where(
        "stop_id % 10 = 0")
    assert {r.stop_id: r.p_fail for r in found.collect()} == pytest.approx(expected)


def test_reversal_model_auc(tables):
    p = models.reversal_model(tables)
    labels = (tables["payment_txns"].where("rev IS NOT NULL").distinct()
              .select("transaction_id", "loaded_at",
                      (F.lower(F.rtrim("rev")) == "y").alias("reversed"))
              .dropDuplicates(["transaction_id", "loaded_at"]))
    assert _auc(p.join(labels, ["transaction_id", "loaded_at"]), "reversed", "p_reversed") >= 0.56


def test_dispatch_total_model_error(tables):
    p = models.dispatch_total_model(tables)
    d = current_dispatches(tables).select("dispatch_id", "client_total")
    err = p.join(d, "dispatch_id").select(
        (F.abs(F.col("predicted_total") - F.col("client_total")) / F.col("client_total")).alias("e"))
    assert err.select(F.median("e")).first()[0] <= 0.25


def test_forecast_beats_previous_week(tables):
    f = models.dock_delay_forecast(tables)
    y = models.weekly_dock_delays(tables)
    prev = y.select("rate_branch_id",
                    F.date_format(F.date_add(F.to_date("week_end", "yyyyMMdd"), 7), "yyyyMMdd")
                    .alias("week_end"), F.col("y").alias("prev"))
    j = (f.join(y, ["rate_branch_id", "week_end"], "left")
         .join(prev, ["rate_branch_id", "week_end"], "left").fillna(0, ["y", "prev"]))
    r = j.select(F.avg(F.abs(F.col("forecast") - F.col("y"))).alias("mae"),
                 F.avg(F.abs(F.col("prev") - F.col("y"))).alias("naive")).first()
    assert r["mae"] <= r["naive"]


def test_anomaly_scores_cover_every_priced_charge(tables):
    a = models.charge_anomaly_scores(tables)
    priced = (tables["accessorial_charges"].where("client_rate IS NOT NULL")
              .select("charge_id").distinct().count())
    assert a.count() == priced
    assert a.where("score < 0").count() == 0


def test_own_label_never_reaches_the_encoded_feature(spark):
    rows = [(i, "ab"[i % 3 == 0] if i % 7 else None, float(i % 4 == 0)) for i in range(60)]

    def rates(data):
        df = spark.createDataFrame(data, "id long, k string, y double")
        train = df.where("id % 10 <> 0")
        model = fit_mean_encoding(train, "id", "k", "y", "rate")
        out = model.transform_training(train, "id").unionByName(
            model.transform(df.where("id % 10 = 0")))
        return {r["id"]: r["rate"] for r in out.collect()}

    before = rates(rows)
    assert len(before) == len(rows)
    for changed in (1, 7, 10, 33):
        after = rates([(i, k, 1 - y if i == changed else y) for i, k, y in rows])
        assert after[changed] == pytest.approx(before[changed])
    assert rates([(i, k, 1 - y if i == 1 else y) for i, k, y in rows]) != before
