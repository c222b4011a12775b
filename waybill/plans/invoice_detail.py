"""What stands behind the location invoices: single lines, and totals per division.

Clients dispute single charges, and division ledgers are kept by branch rather
than by location. Both reports select their rows with the stages of the invoice
itself, so their amounts add up to what was billed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import YEAR_2017, Week
from waybill.plans.fleet import dispatches_in_weeks, with_truck_branches
from waybill.plans.invoice import (AMOUNT, DIVISION, INSTANCE, PIVOT_LABELS, STOP_TYPE, WEEK,
                                   adjustment_rows, dispatch_charge_rows, stop_charge_rows,
                                   truck_location_totals, with_rate_branches)
from waybill.sources.tables import Tables

DISPATCH_LEVEL, STOP_LEVEL = "DISPATCH", "STOP"
LINE_COLUMNS = ["week_end", "Location", "item", "dispatch_id", "truck_name", "instance_id",
                "level", "charge_id", "amount"]


def _charge_lines(t: Tables, weeks: list[Week], stop_division: int | None) -> DataFrame:
    """Charges shown in an invoice column (``item``), with the dispatch they were billed for."""
    d = dispatches_in_weeks(t, weeks).withColumn("billed_dispatch", F.col("dispatch_id"))
    keys = [*WEEK, "billed_dispatch"]
    levels = [
        with_rate_branches(dispatch_charge_rows(t, d, keys, INSTANCE), t)
        .withColumn("level", F.lit(DISPATCH_LEVEL)),
        with_rate_branches(stop_charge_rows(t, d, keys, STOP_TYPE), t, stop_division)
        .withColumn("level", F.lit(STOP_LEVEL))]
    item = F.coalesce(*[F.when(F.col("_name_key") == F.lit(label.lower()), F.lit(column))
                        for column, label in PIVOT_LABELS.items()])
    lines = [rows.select("week_end", "_loc_key", F.col("rate_division_id").alias("division_id"),
                         item.alias("item"), F.col("billed_dispatch").alias("dispatch_id"),
                         "level", "charge_id", F.col("client_rate").alias("amount"))
             for rows in levels]
    return lines[0].unionByName(lines[1]).where(F.col("item").isNotNull())


def location_invoice_lines(t: Tables, week_ends: list[str] | None = None) -> DataFrame:
    """Every dispatch, guarantee and extra charge behind the location invoices of the weeks.

    ``item`` names the invoice column that a line counts in; per week, location and
    item the amounts add up to that column. A dispatch without an amount keeps its
    line, as the invoice counts it among its trucks. Charges at a location without
    a dispatch are on no invoice, and have no line.
    """
    weeks = [Week.ending(w) for w in (week_ends or YEAR_2017)]
    d = dispatches_in_weeks(t, weeks)
    trips = with_truck_branches(d.where(F.col("instance_id") == F.lit(INSTANCE)), t)
    # One entry per item; the invoice shows no guarantees where the location is unknown.
    guarantee = F.when(F.col("_loc_key").isNotNull(), F.col("client_guarantee"))
    amounts = F.array(
        F.struct(F.lit("Delivery_Subtotal").alias("item"), F.col("client_total").alias("amount")),
        F.struct(F.lit("Guarantees").alias("item"), guarantee.alias("amount")))
    trip_lines = (trips.select("week_end", "_loc_key", "dispatch_id", "truck_name",
                               F.col("truck_instance_id").alias("instance_id"),
                               F.inline(amounts))
                  .where((F.col("item") == F.lit("Delivery_Subtotal"))
                         | F.col("amount").isNotNull()))
    charge_lines = _charge_lines(t, weeks, DIVISION).where(
        F.col("_loc_key").isNotNull() & F.col("amount").isNotNull()).drop("division_id")
    lines = trip_lines.unionByName(charge_lines, allowMissingColumns=True)
    # One row per week and location of a branch, so no larger than weeks x branches.
    shown = truck_location_totals(t, d, WEEK).select(
        F.col("week_end").alias("_week"), F.col("_loc_key").alias("_shown_key"),
        F.col("location").alias("Location"))
    if t.fits_broadcast("branches", t.broadcast_rows // len(weeks)):
        shown = F.broadcast(shown)
    return (lines.join(shown, (F.col("week_end") == F.col("_week"))
                       & F.col("_loc_key").eqNullSafe(F.col("_shown_key")))
            .withColumn("amount", F.col("amount").cast("decimal(19,4)")).select(*LINE_COLUMNS))


def division_week_invoice_summary(t: Tables, week_ends: list[str] | None = None) -> DataFrame:
    """Subtotal, extra charges, guarantees and adjustments per week and division.

    Deliveries count in the division of the truck's branch, charges in that of the
    branch owning the rate, adjustments in that of their own branch. All divisions
    are included, as are branches without one (``division_id`` NULL). Amounts are
    NULL where nothing was summed.
    """
    weeks = [Week.ending(w) for w in (week_ends or YEAR_2017)]
    d = dispatches_in_weeks(t, weeks).where(F.col("instance_id") == F.lit(INSTANCE))
    keys = ["week_end", "division_id"]
    parts = [
        with_truck_branches(d, t).select(
            *keys, F.col("dispatch_id"), F.col("client_total").alias("subtotal"),
            F.col("client_guarantee").alias("guarantees")),
        _charge_lines(t, weeks, None).select(*keys, F.col("amount").alias("extra_charges")),
        adjustment_rows(t, weeks).select(*keys, F.col("client_amount").alias("adjustments"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda c: F.sum(c).cast(AMOUNT).alias(c)
    sums = rows.groupBy(*keys).agg(
        F.count("dispatch_id").alias("n_dispatches"), total("subtotal"), total("extra_charges"),
        total("guarantees"), total("adjustments"))
    names = (t["branches"].groupBy(F.col("division_id").alias("_division"))
             .agg(F.min("division_name").alias("division_name")))
    return (sums.join(names, F.col("division_id").eqNullSafe(F.col("_division")), "left")
            .select(*keys, "division_name", "n_dispatches", "subtotal", "extra_charges",
                    "guarantees", "adjustments"))
