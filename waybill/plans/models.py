"""Predictive jobs: failed stops, reversals, dispatch totals, anomalies and forecasts.

Models are Spark ML pipelines, trained and scored on the cluster. Rows whose
id ends in 0 are held out and scored; the rest train. Trucks, contractors and
branches enter the failed-stop model as smoothed failure rates of other training
rows, so no row's own label reaches its features. Fitted pipelines can be saved
(to a new path) for scoring new rows later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.calendar import parse_day_key, week_end_key_of_day_key
from waybill.functions.numbers import whole_number
from waybill.functions.text import text_key
from waybill.operators.mean_encoding import fit_mean_encoding
from waybill.plans.fleet import (branch_table, current_dispatches, distinct_charges,
                                 distinct_stops, join_reference, trucks_by_name)
from waybill.session import checkpoint_folder
from waybill.sources.tables import Tables

def held_out(id_col: Column) -> Column:
    return F.pmod(id_col, F.lit(10)) == F.lit(0)


MISSING = -1.0  # value of an unknown numeric feature; trees split it off on its own


def _prepared(rows: DataFrame, features: list[str]) -> DataFrame:
    return rows.fillna(MISSING, subset=features)


def _materialised(rows: DataFrame) -> DataFrame:
    """Cut lineage once so fitting (many passes) and scoring share the feature rows."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _fit(rows: DataFrame, features: list[str], label: str, estimator) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(_prepared(rows, features))


def _dispatch_trucks(t: Tables) -> DataFrame:
    """Per current dispatch: trucks matched by name, their smallest branch and division."""
    d = current_dispatches(t)
    b = branch_table(t).select("branch_id", "division_id")
    per = (join_reference(t, d, "trucks", trucks_by_name(t), text_key(F.col("service_unit_name")),
                          F.col("_truck_key"), "left")
           .join(b, F.col("truck_branch_id") == b["branch_id"], "left")
           .groupBy("dispatch_id")
           .agg(F.count("_truck_key").alias("n_trucks"),
                F.min("truck_branch_id").alias("truck_branch"),
                F.min("division_id").alias("division")))
    return d.join(per, "dispatch_id")


def _date_features(key: str) -> dict[str, Column]:
    d = parse_day_key(key)
    return {"dow": F.dayofweek(d).cast("double"), "week": F.weekofyear(d).cast("double"),
            "month": F.month(d).cast("double")}


# ---- failed stops ------------------------------------------------------------

STOP_FEATURES = ["position", "late_position", "relative_position", "n_stops", "instance_1",
                 "instance_2", "instance_11", "truck_rate", "business_rate", "branch_rate", "dow",
                 "miles_d"]
# Categories of a stop whose failure rates are features: column -> feature.
STOP_RATES = {"truck_key": "truck_rate", "business_uid": "business_rate",
              "truck_branch": "branch_rate"}


def stop_features(t: Tables) -> DataFrame:
    """Each stop with a current dispatch, with what is known before it is attempted.

    ``dispatch_stops`` needs no outcome column.
    """
    d = _dispatch_trucks(t)
    stops = distinct_stops(t["dispatch_stops"]).join(d, "dispatch_id")
    order = Window.partitionBy("dispatch_id").orderBy("stop_id")
    per_dispatch = Window.partitionBy("dispatch_id")
    rows = stops.withColumns({
        "position": F.row_number().over(order).cast("double"),
        "n_stops": F.count(F.lit(1)).over(per_dispatch).cast("double"),
        "truck_key": text_key("service_unit_name"),
        **_date_features("date_key"),
    })
    rows = rows.withColumns({
        "late_position": (F.col("position") >= F.lit(3)).cast("double"),
        "relative_position": F.col("position") / F.col("n_stops"),
        **{f"instance_{i}": (F.col("instance_id") == F.lit(i)).cast("double")
           for i in (1, 2, 11)},
        "miles_d": F.col("miles").cast("double"),
    })
    return rows.fillna(MISSING, subset=[f for f in STOP_FEATURES if f not in STOP_RATES.values()])


def fit_failed_stops(rows: DataFrame) -> PipelineModel:
    """A pipeline that scores stops, fitted on ``stop_features`` with a ``failed`` column.

    A regularised logistic regression over the stop's position in its dispatch,
    the dispatch's size, instance and date, and the smoothed failure rates of its
    truck, contractor and branch. The rates' tables are part of the pipeline.
    """
    rates = [fit_mean_encoding(rows, "stop_id", column, "failed", name)
             for column, name in STOP_RATES.items()]
    train = rows
    for rate in rates:
        train = rate.transform_training(train, "stop_id")
    assembler = VectorAssembler(inputCols=STOP_FEATURES, outputCol="features")
    regression = LogisticRegression(labelCol="failed", regParam=0.001, maxIter=100)
    return PipelineModel([*rates, assembler, regression.fit(
        assembler.transform(_materialised(train)))])


def score_stops(model: PipelineModel, stops: DataFrame) -> DataFrame:
    """Chance of failure per stop; ``stops`` come from :func:`stop_features`."""
    return model.transform(stops).select("stop_id",
                                         vector_to_array("probability")[1].alias("p_fail"))


def failed_stop_model(t: Tables, model_path: str | None = None) -> DataFrame:
    """Chance that each held-out stop fails, by a model fitted on the other stops.

    The model is saved under ``model_path``; ``PipelineModel.load`` reads it back
    to score new stops.
    """
    rows = _materialised(stop_features(t).withColumn(
        "failed", F.col("not_delivery_reason").isNotNull().cast("double")))
    train = ~held_out(F.col("stop_id"))
    model = fit_failed_stops(rows.where(train))
    if model_path:
        model.write().save(model_path)
    return score_stops(model, rows.where(~train).drop("failed", "not_delivery_reason"))


# ---- payment reversals -------------------------------------------------------

def reversal_model(t: Tables, model_path: str | None = None) -> DataFrame:
    """Chance that each held-out payment row is reversed, from its code and amounts.

    A regularised logistic regression: adjustment codes and negative amounts are
    the strongest signals; unreadable amounts are flagged instead of failing.
    """
    p = t["payment_txns"].where(F.col("rev").isNotNull()).distinct()
    code = text_key("tr_code")
    amt = whole_number("tr_amt").cast("double")
    rows = p.withColumns({
        "reversed": (text_key("rev") == F.lit("y")).cast("double"),
        "adjustment": F.coalesce(code.isin("st", "rt"), F.lit(False)).cast("double"),
        "other_code": F.coalesce(~code.isin("st", "rt", "pm"), F.lit(True)).cast("double"),
        "negative": F.coalesce(amt < F.lit(0), F.lit(False)).cast("double"),
        "log_amount": F.log1p(F.abs(F.coalesce(amt, F.lit(0.0)))),
        "amount_unreadable": (whole_number("ap_int").isNull() | whole_number("ap_cur").isNull()
                              | amt.isNull()).cast("double"),
    }).withColumn("negative_adjustment", F.col("negative") * F.col("adjustment"))
    train = ~held_out(F.col("transaction_id"))
    rows = _materialised(rows)
    features = ["adjustment", "other_code", "negative", "negative_adjustment", "log_amount",
                "amount_unreadable"]
    model = _fit(rows.where(train), features, "reversed",
                 LogisticRegression(labelCol="reversed", regParam=0.001, maxIter=100))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(_prepared(rows.where(~train), features))
    return scored.select("transaction_id", "loaded_at",
                         vector_to_array("probability")[1].alias("p_reversed"))


# ---- dispatch totals -----------------------------------------------------------

def dispatch_total_model(t: Tables, model_path: str | None = None) -> DataFrame:
    """Predicted billed total of each held-out dispatch from miles, truck, instance and date."""
    d = _dispatch_trucks(t).where(F.col("client_total").isNotNull() & F.col("miles").isNotNull())
    rows = d.withColumns({
        "total": F.col("client_total").cast("double"),
        "miles_d": F.col("miles").cast("double"),
        "instance_d": F.col("instance_id").cast("double"),
        "branch_d": F.col("truck_branch").cast("double"),
        "division_d": F.col("division").cast("double"),
        "n_trucks_d": F.col("n_trucks").cast("double"),
        **_date_features("date_key"),
    })
    train = ~held_out(F.col("dispatch_id"))
    rows = _materialised(rows)
    features = ["miles_d", "instance_d", "branch_d", "division_d", "n_trucks_d", "dow", "week",
                "month"]
    model = _fit(rows.where(train), features, "total",
                 GBTRegressor(labelCol="total", maxIter=60, maxDepth=5, seed=7))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(_prepared(rows.where(~train), features))
    return scored.select("dispatch_id", F.col("prediction").alias("predicted_total"))


# ---- charge anomalies ------------------------------------------------------------

MAD_SCALE = 1.4826  # makes the median absolute deviation comparable to a standard deviation


def charge_anomaly_scores(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of each charge's amount within its type and rate branch.

    score = |amount - median| / (1.4826 * MAD) over charges of the same type and
    rate-owning branch; ``type_score`` does the same within the type alone, and
    ``dispatch_share`` is the charge's share of its dispatch's extra charges.
    Medians come from mergeable quantile sketches, so a very large group is
    summarised map-side before the shuffle.
    """
    c = distinct_charges(t["accessorial_charges"]).where(F.col("client_rate").isNotNull())
    c = c.withColumn("amount", F.col("client_rate").cast("double"))

    def robust(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        med = df.groupBy(*keys).agg(F.percentile_approx("amount", 0.5, accuracy).alias(
            f"{prefix}_median"))
        df = df.join(med, [df[k].eqNullSafe(med[k]) for k in keys]).drop(*[med[k] for k in keys])
        dev = F.abs(F.col("amount") - F.col(f"{prefix}_median"))
        mad = df.groupBy(*keys).agg(F.percentile_approx(dev, 0.5, accuracy).alias(f"{prefix}_mad"))
        df = df.join(mad, [df[k].eqNullSafe(mad[k]) for k in keys]).drop(*[mad[k] for k in keys])
        scale = F.lit(MAD_SCALE) * F.col(f"{prefix}_mad")
        return df.withColumn(f"{prefix}_score",
                             F.when(scale > 0, dev / scale).otherwise(
                                 F.when(dev > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))))

    scored = robust(robust(c, ["charge_type_id", "rate_branch_id"], "group"),
                    ["charge_type_id"], "type")
    stops = distinct_stops(t["dispatch_stops"]).select("stop_id",
                                                       F.col("dispatch_id").alias("_sd"))
    # Charges with a dispatch of their own have no stop; they would all meet on its NULL.
    through_stop = F.col("dispatch_id").isNull() & F.col("stop_id").isNotNull()
    scored = (scored.where(~through_stop).withColumn("owner_dispatch_id", F.col("dispatch_id"))
              .unionByName(scored.where(through_stop).join(stops, "stop_id", "left")
                           .withColumnRenamed("_sd", "owner_dispatch_id")))
    # Per-dispatch totals by aggregation (map-side combined) rather than a window,
    # so charges without a dispatch never gather in one partition.
    per_dispatch = (scored.where(F.col("owner_dispatch_id").isNotNull())
                    .groupBy(F.col("owner_dispatch_id").alias("_owner"))
                    .agg(F.sum("amount").alias("_dispatch_amount")))
    scored = (scored.join(per_dispatch, scored["owner_dispatch_id"] == per_dispatch["_owner"],
                          "left")
              .withColumn("dispatch_share", F.col("amount") / F.col("_dispatch_amount")))
    return scored.select("charge_id", "charge_type_id", "rate_branch_id",
                         F.col("owner_dispatch_id").alias("dispatch_id"), "client_rate",
                         F.col("group_median").alias("median_amount"),
                         F.col("group_score").alias("score"), "type_score", "dispatch_share")


# ---- dock-delay forecast --------------------------------------------------------

FORECAST_WEEKS = ("20171209", "20171216", "20171223", "20171230")
HISTORY_WEEKS = 8


def weekly_dock_delays(t: Tables) -> DataFrame:
    """Dock-delay charges per rate branch and week (weeks with none are absent)."""
    d = current_dispatches(t).select(
        "dispatch_id", week_end_key_of_day_key("date_key").alias("week_end"))
    c = distinct_charges(t["accessorial_charges"]).where(
        F.col("dispatch_id").isNotNull() & F.col("charge_type_id").isin(53, 54)
        & F.col("rate_branch_id").isNotNull())
    return (c.join(d, "dispatch_id").where(F.col("week_end").isNotNull())
            .groupBy("rate_branch_id", "week_end").agg(F.count(F.lit(1)).alias("y")))


def dock_delay_forecast(t: Tables, targets: tuple[str, ...] = FORECAST_WEEKS,
                        history: int = HISTORY_WEEKS) -> DataFrame:
    """Next-week dock-delay count per rate branch: mean of the last ``history`` weeks.

    Only weeks before the target are used; a missing week counts as zero, and a
    branch seen for fewer weeks is averaged over the weeks since it was first seen.
    """
    y = weekly_dock_delays(t).withColumn("_d", F.to_date("week_end", "yyyyMMdd"))
    parts = []
    for target in targets:
        tdate = F.to_date(F.lit(target), "yyyyMMdd")
        before = y.where(F.col("_d") < tdate)
        window_start = F.date_sub(tdate, 7 * history)
        per_branch = before.groupBy("rate_branch_id").agg(
            F.min("_d").alias("_first"),
            F.sum(F.when(F.col("_d") >= window_start, F.col("y")).otherwise(F.lit(0)))
            .alias("_recent"))
        weeks = F.least(F.lit(history),
                        (F.datediff(tdate, F.greatest("_first", window_start)) / F.lit(7)))
        parts.append(per_branch.select(
            "rate_branch_id", F.lit(target).alias("week_end"),
            (F.col("_recent") / weeks).cast("double").alias("forecast")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
