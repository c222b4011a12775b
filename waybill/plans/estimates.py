"""Approximate answers and samples that trade a stated error for one bounded pass.

Distinct counts use HyperLogLog++ sketches merged across tasks
(``approx_count_distinct``), quantiles use mergeable Greenwald-Khanna summaries
(``percentile_approx``), and the audit sample hashes each candidate pair with a
seed, so it is reproducible and needs no coordination between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import week_end_key_of_day_key
from waybill.plans.fleet import branch_table, current_dispatches, distinct_charges, with_trucks
from waybill.sources.tables import Tables

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000   # rank error at most 1 / accuracy of the group size
TRACKED_BORROWERS = 100_000  # size of the frequent-borrower sketch
HEAVY_SHARE = 0.01


def approx_distinct_borrowers_weekly(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct borrowers paying in each week."""
    p = t["payment_txns"]
    rows = p.select(week_end_key_of_day_key("tr_date").alias("week_end"),
                    F.upper(F.rtrim("hps_number")).alias("borrower"))
    return (rows.where(F.col("week_end").isNotNull())
            .groupBy("week_end")
            .agg(F.approx_count_distinct("borrower", rsd).alias("est_borrowers")))


def approx_miles_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of current dispatch miles per instance."""
    d = current_dispatches(t).where(F.col("miles").isNotNull())
    q = F.percentile_approx("miles", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("instance_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("instance_id", "n",
                    *[F.col("_q")[i].cast("decimal(9,1)").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_heavy_borrowers(t: Tables, share: float = HEAVY_SHARE) -> DataFrame:
    """Borrowers holding at least ``share`` of all payment rows, give or take the sketch's error.

    One pass with a mergeable sketch of the most frequent borrowers. Its size does not
    depend on their number; counts are exact up to 100,000 borrowers and too high by less
    than 0.01 % of all rows beyond that.
    """
    borrower = F.rtrim("hps_number").alias("borrower")
    most = F.expr(f"approx_top_k(borrower, {int(2 / share)}, {TRACKED_BORROWERS})")
    found = t["payment_txns"].select(borrower).agg(F.count("*").alias("total"), most.alias("top"))
    # One row: the top list has at most 2 / share entries.
    return (found.select("total", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * F.lit(share)))
            .select(F.col("item").alias("hps_number"), F.col("count").alias("est_rows")))


def approx_charge_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile of the charge amount per charge type."""
    c = distinct_charges(t["accessorial_charges"]).where(F.col("client_rate").isNotNull())
    q = F.percentile_approx("client_rate", [0.5, 0.95], accuracy)
    return (c.groupBy("charge_type_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("charge_type_id", "n", F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
                    F.col("_q")[1].cast("decimal(19,4)").alias("p95")))


def _dispatch_locations(t: Tables) -> DataFrame:
    """Current dispatches x the location groups of their trucks' branches."""
    d = current_dispatches(t)
    rows = with_trucks(d, t)
    b = branch_table(t)
    return rows.join(b, rows["truck_branch_id"] == b["branch_id"])


def sampled_dispatch_audit(t: Tables, fraction: float = 0.01, seed: int = 20171104) -> DataFrame:
    """An independent, seeded ``fraction`` sample of (dispatch, truck location) pairs."""
    pairs = (_dispatch_locations(t)
             .select("dispatch_id", "_loc_key", "client_total").distinct())
    names = branch_table(t).groupBy("_loc_key").agg(F.min("location").alias("location"))
    # xxhash64 of (seed, dispatch, location) mapped to [0, 1): a fixed coin per pair.
    h = F.xxhash64(F.lit(seed), F.col("dispatch_id"), F.coalesce("_loc_key", F.lit("\u0000")))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    chosen = pairs.where(u < F.lit(fraction))
    if t.fits_broadcast("branches"):
        names = F.broadcast(names)
    return (chosen.join(names, chosen["_loc_key"].eqNullSafe(names["_loc_key"]))
            .select("dispatch_id", "location", "client_total"))


def approx_distinct_trucks_per_location(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct trucks active per truck-branch location and week."""
    rows = _dispatch_locations(t).withColumn("week_end", week_end_key_of_day_key("date_key"))
    return (rows.where(F.col("week_end").isNotNull())
            .groupBy("_loc_key", "week_end")
            .agg(F.min("location").alias("location"),
                 F.approx_count_distinct(F.upper(F.rtrim("service_unit_name")), rsd)
                 .alias("est_trucks"))
            .select("location", "week_end", "est_trucks"))
