"""Weekly client invoice per location, and the stages it is built from.

Delivery subtotals, dispatch counts and guarantees follow the branch of the
dispatch's truck; extra ("accessorial") charges follow the branch that owns the
rate they were billed under. Extra charges and guarantees are pivoted into a
fixed list of columns, so no discovery pass over the data is needed.

The stages work on dispatches tagged with keys: the week, and for comparisons
the state of the books they are read from. So one pass computes any number of
weeks and readings, and all reports share the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import Week, resolve_week
from waybill.functions.text import text_key
from waybill.operators.grouping import group_with_spelling
from waybill.plans.fleet import (branch_table, dispatches_in_weeks, distinct_charges,
                                 with_truck_branches)
from waybill.sources.tables import Tables

INSTANCE = 11
DIVISION = 5
STOP_TYPE = 63
ADJUSTMENT_TYPES = (1, 2, 3, 4)

# Invoice column -> the charge name (label) summed into it.
PIVOT_LABELS = {
    "Custom_Quote": "Custom Quote",
    "Off_Day_Loading": "Off Day Loading",
    "Transfer_Dock_Delay_1_Hour": "Transfer/Dock Delay 1 Hour",
    "Stops_Over_3000": "Stops Over $3000",
    "Guarantees": "Guarantees",
}

# Charge type ids of the all-types pivot, by output column.
CHARGE_TYPE_COLUMNS = {
    "custom_quote": 50, "off_day_loading": 51, "fuel_surcharge": 52, "dock_delay_30": 53,
    "dock_delay_60": 54, "stair_carry": 62, "stops_over_3000": 63,
}

AMOUNT = "decimal(29,4)"
WEEK = ["week_end"]
INVOICE_COLUMNS = ["Location", "Delivery_Subtotal", "Trucks", *PIVOT_LABELS]


def truck_location_totals(t: Tables, dispatches: DataFrame, keys: list[str],
                          instance: int = INSTANCE) -> DataFrame:
    """Per ``keys`` and truck-branch location group: subtotal, dispatches, guarantees."""
    d = dispatches.where(F.col("instance_id") == F.lit(instance))
    g = group_with_spelling(
        with_truck_branches(d, t), [*keys, "_loc_key"], {"location": "location"},
        sums={"subtotal": F.col("client_total"), "guarantee_amount": F.col("client_guarantee")},
        counts={"n_dispatches": F.col("dispatch_id")})
    return g.select(*keys, "_loc_key", "location",
                    F.col("subtotal").cast(AMOUNT).alias("subtotal"), "n_dispatches",
                    F.col("guarantee_amount").cast(AMOUNT).alias("guarantee_amount"))


def delivery_subtotals(t: Tables, week_end: str | None = None, instance: int = INSTANCE,
                       as_of=None) -> DataFrame:
    """Per truck-branch location: the week's billed total and number of dispatches."""
    week = resolve_week(week_end, as_of)
    return truck_location_totals(t, dispatches_in_weeks(t, [week]), WEEK, instance).select(
        "location", "subtotal", "n_dispatches")


def guarantee_totals(t: Tables, week_end: str | None = None, instance: int = INSTANCE,
                     as_of=None) -> DataFrame:
    """Per truck-branch location: the week's minimum-pay guarantees, named 'Guarantees'."""
    week = resolve_week(week_end, as_of)
    return truck_location_totals(t, dispatches_in_weeks(t, [week]), WEEK, instance).select(
        "location", F.lit("Guarantees").alias("name"),
        F.col("guarantee_amount").alias("amount"))


def dispatch_charge_rows(t: Tables, dispatches: DataFrame, keys: list[str],
                         instance: int | None) -> DataFrame:
    """Dispatch-level charges of the dispatches, once each per ``keys``."""
    if instance is not None:
        dispatches = dispatches.where(F.col("instance_id") == F.lit(instance))
    d = dispatches.select("dispatch_id", *keys)
    charges = t["accessorial_charges"].where(F.col("dispatch_id").isNotNull())
    return distinct_charges(charges.join(d, "dispatch_id"))


def stop_charge_rows(t: Tables, dispatches: DataFrame, keys: list[str],
                     type_id: int | None) -> DataFrame:
    """Stop-level charges of the dispatches' stops, once each per ``keys``.

    Copies of a stop only repeat its charges, which are made distinct at the end.
    """
    d = dispatches.select("dispatch_id", *keys)
    stops = t["dispatch_stops"].join(d, "dispatch_id")
    charges = t["accessorial_charges"].where(F.col("stop_id").isNotNull())
    if type_id is not None:
        charges = charges.where(F.col("charge_type_id") == F.lit(type_id))
    return distinct_charges(charges.join(stops.select("stop_id", *keys), "stop_id"))


def with_rate_branches(charges: DataFrame, t: Tables, division: int | None = None) -> DataFrame:
    """Charges with the branch that owns their rate, and their location and name keys."""
    b = branch_table(t, prefix="rate_")
    if division is not None:
        b = b.where(F.col("rate_division_id") == F.lit(division))
    return (charges.join(b, charges["rate_branch_id"] == b["rate_branch_id"])
            .withColumns({"_loc_key": F.col("rate__loc_key"),
                          "_name_key": text_key("charge_type")}))


def charges_by_rate_location(charges: DataFrame, t: Tables, keys: list[str],
                             division: int | None = None) -> DataFrame:
    """Per ``keys``, rate-owning location group and charge name: the summed client rate."""
    g = group_with_spelling(with_rate_branches(charges, t, division), [*keys, "_loc_key", "_name_key"],
                            {"location": "rate_location", "name": "charge_type"},
                            sums={"amount": F.col("client_rate")})
    return g.withColumn("amount", F.col("amount").cast(AMOUNT))


def dispatch_accessorials(t: Tables, week_end: str | None = None, instance: int = INSTANCE,
                          as_of=None) -> DataFrame:
    """The week's dispatch-level charges per rate-owning location and charge name."""
    week = resolve_week(week_end, as_of)
    charges = dispatch_charge_rows(t, dispatches_in_weeks(t, [week]), WEEK, instance)
    return charges_by_rate_location(charges, t, WEEK).select("location", "name", "amount")


def stop_accessorials(t: Tables, week_end: str | None = None, division: int = DIVISION,
                      type_id: int = STOP_TYPE, as_of=None) -> DataFrame:
    """The week's stop-level charges of one type per rate-owning location of a division."""
    week = resolve_week(week_end, as_of)
    charges = stop_charge_rows(t, dispatches_in_weeks(t, [week]), WEEK, type_id)
    return charges_by_rate_location(charges, t, WEEK, division).select("location", "name", "amount")


def adjustment_rows(t: Tables, weeks: list[Week],
                    known_types: tuple[int, ...] = ADJUSTMENT_TYPES) -> DataFrame:
    """Invoiced adjustments of known types dated on a week end, with their branch."""
    adj = t["billing_adjustments"].where(
        F.col("date_key").isin([w.end_key for w in weeks])
        & (F.col("is_invoiced") == F.lit(True))
        & F.col("type_id").isin(list(known_types)))
    return adj.join(branch_table(t), "branch_id").withColumn("week_end", F.col("date_key"))


def adjustment_totals(t: Tables, weeks: list[Week], division: int = DIVISION,
                      known_types: tuple[int, ...] = ADJUSTMENT_TYPES) -> DataFrame:
    """Invoiced adjustments of known types dated on a week end, per week and location."""
    rows = adjustment_rows(t, weeks, known_types).where(F.col("division_id") == F.lit(division))
    g = group_with_spelling(rows, ["week_end", "_loc_key"], {"location": "location"},
                            sums={"amount": F.col("client_amount")})
    return g.withColumn("amount", F.col("amount").cast(AMOUNT))


def invoice_adjustments(t: Tables, week_end: str | None = None, division: int = DIVISION,
                        known_types: tuple[int, ...] = ADJUSTMENT_TYPES, as_of=None) -> DataFrame:
    """Invoiced adjustments dated on the week end, per location of one division."""
    week = resolve_week(week_end, as_of)
    return adjustment_totals(t, [week], division, known_types).select("location", "amount")


def invoices_of(t: Tables, dispatches: DataFrame, keys: list[str], instance: int = INSTANCE,
                division: int = DIVISION, stop_type: int = STOP_TYPE) -> DataFrame:
    """Invoice rows of the given dispatches per ``keys``, with the keys and ``_loc_key`` kept."""
    totals = truck_location_totals(t, dispatches, keys, instance)
    dispatch_level = charges_by_rate_location(
        dispatch_charge_rows(t, dispatches, keys, instance), t, keys)
    stop_level = charges_by_rate_location(
        stop_charge_rows(t, dispatches, keys, stop_type), t, keys, division)
    guarantees = totals.select(*keys, "_loc_key", F.lit("guarantees").alias("_name_key"),
                               F.col("guarantee_amount").alias("amount"))
    cols = [*keys, "_loc_key", "_name_key", "amount"]
    amounts = (dispatch_level.select(*cols).unionByName(stop_level.select(*cols))
               .unionByName(guarantees).where(F.col("_loc_key").isNotNull()))
    labels = {col: label.lower() for col, label in PIVOT_LABELS.items()}
    pivoted = (amounts.groupBy(*keys, "_loc_key")
               .pivot("_name_key", list(labels.values()))
               .agg(F.sum("amount")))
    pivoted = pivoted.select(*keys, "_loc_key",
                             *[F.col(f"`{lab}`").cast(AMOUNT).alias(col)
                               for col, lab in labels.items()])
    joined = totals.join(pivoted, [*keys, "_loc_key"], "left")
    return joined.select(
        *keys, "_loc_key",
        F.col("location").alias("Location"),
        F.col("subtotal").alias("Delivery_Subtotal"),
        F.col("n_dispatches").alias("Trucks"),
        *PIVOT_LABELS.keys())


def location_invoices(t: Tables, weeks: list[Week], instance: int = INSTANCE,
                      division: int = DIVISION, stop_type: int = STOP_TYPE) -> DataFrame:
    """Invoice rows of every week in ``weeks``, with ``week_end`` and ``_loc_key`` kept."""
    return invoices_of(t, dispatches_in_weeks(t, weeks), WEEK, instance, division, stop_type)


def location_invoice(t: Tables, week_end: str | None = None, instance: int = INSTANCE,
                     division: int = DIVISION, stop_type: int = STOP_TYPE, as_of=None) -> DataFrame:
    """Weekly invoice per location: subtotal, dispatch count and pivoted extra charges.

    Without ``week_end`` the week is the last completed one before ``as_of``
    (today when that is None too).
    """
    week = resolve_week(week_end, as_of)
    return location_invoices(t, [week], instance, division, stop_type).select(*INVOICE_COLUMNS)


def location_invoice_totals(t: Tables, week_end: str | None = None, instance: int = INSTANCE,
                            division: int = DIVISION, stop_type: int = STOP_TYPE,
                            known_types: tuple[int, ...] = ADJUSTMENT_TYPES,
                            as_of=None) -> DataFrame:
    """The location invoice plus invoiced adjustments and an invoice total."""
    week = resolve_week(week_end, as_of)
    inv = location_invoices(t, [week], instance, division, stop_type)
    adj = adjustment_totals(t, [week], division, known_types).select(
        "week_end", "_loc_key", F.col("amount").alias("Invoice_Adjustments"))
    out = inv.join(adj, ["week_end", "_loc_key"], "left")
    return out.select(
        *INVOICE_COLUMNS, "Invoice_Adjustments",
        (F.col("Delivery_Subtotal") + F.col("Invoice_Adjustments")).cast(AMOUNT)
        .alias("Invoice_Total"))


def accessorial_pivot_all_types(t: Tables, week_end: str | None = None, as_of=None) -> DataFrame:
    """Every extra-charge type of the week as a column per rate-owning location.

    Both charge levels and all instances count; columns are chosen by type id.
    """
    week = resolve_week(week_end, as_of)
    d = dispatches_in_weeks(t, [week])
    charges = dispatch_charge_rows(t, d, WEEK, None).unionByName(stop_charge_rows(t, d, WEEK, None))
    # A charge with both ids set is reachable both ways; keep it once.
    charges = distinct_charges(charges)
    b = branch_table(t, prefix="rate_")
    rows = charges.join(b, charges["rate_branch_id"] == b["rate_branch_id"])
    g = group_with_spelling(
        rows, ["rate__loc_key"], {"location": "rate_location"},
        sums={name: F.when(F.col("charge_type_id") == F.lit(i), F.col("client_rate"))
              for name, i in CHARGE_TYPE_COLUMNS.items()})
    return g.select("location", *[F.col(n).cast(AMOUNT).alias(n) for n in CHARGE_TYPE_COLUMNS])
