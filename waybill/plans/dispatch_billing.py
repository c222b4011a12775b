"""Weekly per-dispatch billing detail, for all branches or chosen ones.

For each dispatch of the week on these branches: its division, location,
contractor, miles and mileage band, the number of failed stops (refused or not
at home) and the number of dock-delay charges. The three measures are
aggregated separately per dispatch and then attached with left joins, so stops
never multiply charges. Stages are keyed by ``week_end`` so a yearly history is
a single pass. ``branch_ids`` limits the trucks' branches; without it all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import Week, resolve_week
from waybill.operators.bands import band_conditions
from waybill.operators.grouping import group_with_spelling
from waybill.plans.fleet import (dispatches_in_weeks, distinct_charges, distinct_stops,
                                 with_businesses, with_truck_branches)
from waybill.sources.tables import Tables

# Mileage band edges: [0, 201), [201, 251), [251, 301), [301, inf).
MILEAGE_EDGES = (0, 201, 251, 301)
BAND_COLUMNS = ("band_0_201", "band_201_251", "band_251_301", "quote")
FAILED_REASONS = (3, 7)          # 3 = refused, 7 = not at home
DOCK_DELAY_TYPES = {"delayed_30": 53, "delayed_60": 54}
BILLING_COLUMNS = ["WeekendDate", "Name", "Location", "Id", "BusinessId", "Miles", "Band_0_201",
                   "Band_201_251", "Band_251_301", "Quote", "NotDeliveryReason", "Delayed_30",
                   "Delayed_60"]


def mileage_bands(t: Tables, weeks: list[Week], branch_ids: list[int] | None = None) -> DataFrame:
    """Band counts per week, dispatch, division, location and contractor."""
    d = dispatches_in_weeks(t, weeks)
    rows = with_truck_branches(d, t, branch_ids).where(F.col("division_id").isNotNull())
    rows = with_businesses(rows, t)
    in_band = dict(zip(BAND_COLUMNS, band_conditions(F.col("miles"), MILEAGE_EDGES)))
    g = group_with_spelling(
        rows, ["week_end", "dispatch_id", "_div_key", "_loc_key", "business_code", "miles"],
        {"division_name": "division_name", "location": "location"},
        sums={n: F.when(c, F.lit(1)) for n, c in in_band.items()})
    return g.select("week_end", "dispatch_id", "division_name", "location", "business_code",
                    "miles", *[F.col(n).cast("bigint").alias(n) for n in BAND_COLUMNS])


def dispatch_mileage_bands(t: Tables, week_end: str | None = None,
                           branch_ids: list[int] | None = None, as_of=None) -> DataFrame:
    """Per dispatch of the week: division, location, contractor and band counts."""
    week = resolve_week(week_end, as_of)
    return mileage_bands(t, [week], branch_ids).drop("week_end")


def failed_stops(t: Tables, weeks: list[Week], branch_ids: list[int] | None = None) -> DataFrame:
    """Refused or not-at-home stops per dispatch, times matching trucks on the branches."""
    d = dispatches_in_weeks(t, weeks)
    stops = t["dispatch_stops"].where(F.col("not_delivery_reason").isin(list(FAILED_REASONS)))
    stops = distinct_stops(stops.join(d.select("dispatch_id"), "dispatch_id", "left_semi"))
    rows = with_truck_branches(stops.select("stop_id", "dispatch_id").join(d, "dispatch_id"), t,
                               branch_ids)
    return rows.groupBy("week_end", "dispatch_id").agg(F.count(F.lit(1)).alias("n_failed"))


def failed_stop_counts(t: Tables, week_end: str | None = None,
                       branch_ids: list[int] | None = None, as_of=None) -> DataFrame:
    """Per dispatch of the week: stops refused or not at home."""
    week = resolve_week(week_end, as_of)
    return failed_stops(t, [week], branch_ids).drop("week_end")


def dock_delays(t: Tables, weeks: list[Week], branch_ids: list[int] | None = None) -> DataFrame:
    """30-minute and 1-hour dock-delay charges per dispatch on the branches."""
    d = dispatches_in_weeks(t, weeks)
    charges = t["accessorial_charges"].where(
        F.col("dispatch_id").isNotNull()
        & F.col("charge_type_id").isin(list(DOCK_DELAY_TYPES.values())))
    charges = distinct_charges(charges.join(d.select("dispatch_id"), "dispatch_id", "left_semi"))
    charges = charges.select("charge_id", "dispatch_id", "charge_type_id")
    rows = with_truck_branches(charges.join(d, "dispatch_id"), t, branch_ids)
    return rows.groupBy("week_end", "dispatch_id").agg(
        *[F.sum(F.when(F.col("charge_type_id") == F.lit(i), F.lit(1))).alias(name)
          for name, i in DOCK_DELAY_TYPES.items()])


def dock_delay_counts(t: Tables, week_end: str | None = None,
                      branch_ids: list[int] | None = None, as_of=None) -> DataFrame:
    """Per dispatch of the week: 30-minute and 1-hour dock delays."""
    week = resolve_week(week_end, as_of)
    return dock_delays(t, [week], branch_ids).drop("week_end")


def billing_details(t: Tables, weeks: list[Week], branch_ids: list[int] | None = None) -> DataFrame:
    """Billing rows of every week in ``weeks``; ``WeekendDate`` carries the week."""
    keys = ["week_end", "dispatch_id"]
    rows = (mileage_bands(t, weeks, branch_ids)
            .join(failed_stops(t, weeks, branch_ids), keys, "left")
            .join(dock_delays(t, weeks, branch_ids), keys, "left"))
    return rows.select(
        F.col("week_end").alias("WeekendDate"),
        F.col("division_name").alias("Name"),
        F.col("location").alias("Location"),
        F.col("dispatch_id").alias("Id"),
        F.col("business_code").alias("BusinessId"),
        F.col("miles").alias("Miles"),
        F.col("band_0_201").alias("Band_0_201"),
        F.col("band_201_251").alias("Band_201_251"),
        F.col("band_251_301").alias("Band_251_301"),
        F.col("quote").alias("Quote"),
        F.col("n_failed").alias("NotDeliveryReason"),
        F.col("delayed_30").alias("Delayed_30"),
        F.col("delayed_60").alias("Delayed_60"))


def dispatch_billing(t: Tables, week_end: str | None = None, branch_ids: list[int] | None = None,
                     as_of=None) -> DataFrame:
    """The weekly billing detail: bands, failed stops and dock delays per dispatch."""
    return billing_details(t, [resolve_week(week_end, as_of)], branch_ids)
