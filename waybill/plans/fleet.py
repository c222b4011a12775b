"""Shared relations of the delivery business: current dispatches, trucks, branches.

Dispatches are re-sent with later ``updated_at`` when re-rated; every report
works on the current version of each dispatch. Trucks are matched to
dispatches by name under the text rule, and a name used under two instances
matches both trucks, which deliberately multiplies counts and money exactly as
the billing reports always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.calendar import Week, week_of_key
from waybill.functions.text import text_key
from waybill.operators.current import latest_rows
from waybill.operators.skew import salted_join
from waybill.sources.tables import Tables


def current_dispatches(t: Tables, keep: Column | None = None) -> DataFrame:
    """Current version of each dispatch (latest ``updated_at``), optionally filtered."""
    if keep is None:
        return t.memo(("current_dispatches",),
                      lambda: latest_rows(t["dispatches"], ["dispatch_id"], "updated_at"))
    return latest_rows(t["dispatches"], ["dispatch_id"], "updated_at", keep)


def span_filter(key: Column, weeks: list[Week]) -> Column:
    """Text-order range covering all the weeks; reaches the scan as a pushed filter."""
    return key.between(F.lit(min(w.start_key for w in weeks)),
                       F.lit(max(w.end_key for w in weeks)))


def week_column(key: Column, weeks: list[Week]) -> Column:
    """The end key of the week (among ``weeks``) whose text range holds ``key``."""
    if len(weeks) == 1:
        w = weeks[0]
        return F.when(w.contains_key(key), F.lit(w.end_key))
    return week_of_key(key, [w.end_key for w in weeks])


def dispatches_in_weeks(t: Tables, weeks: list[Week], extra: Column | None = None) -> DataFrame:
    """Current dispatches dated in any of the weeks, tagged with their ``week_end``.

    A dispatch is dated in week W when its day key lies between W-6 and W in
    text order, exactly as a single-week run for W selects it. The relation is
    built once per table bundle and week list, so every stage of a report uses
    one definition (Spark reuses its exchanges where stages read the same
    columns); ``extra`` filters apply on top of it.
    """
    def build() -> DataFrame:
        d = current_dispatches(t, span_filter(F.col("date_key"), weeks))
        d = d.withColumn("week_end", week_column(F.col("date_key"), weeks))
        return d.where(F.col("week_end").isNotNull())

    d = t.memo(("dispatches_in_weeks", tuple(w.end_key for w in weeks)), build)
    return d if extra is None else d.where(extra)


def dispatches_in_week(t: Tables, week: Week, extra: Column | None = None) -> DataFrame:
    return dispatches_in_weeks(t, [week], extra)


def distinct_stops(stops: DataFrame) -> DataFrame:
    """Stops once each: rows sharing a ``stop_id`` are copies, so a full-row distinct suffices."""
    return stops.distinct()


def distinct_charges(charges: DataFrame) -> DataFrame:
    """Charges once each: rows sharing a ``charge_id`` are copies, so a full-row distinct suffices."""
    return charges.distinct()


def join_reference(t: Tables, rows: DataFrame, name: str, ref: DataFrame, rows_key: Column,
                   ref_key: Column, how: str = "inner") -> DataFrame:
    """Join activity rows to a reference table derived from table ``name``.

    The reference side is broadcast when its row count is within the broadcast
    limit; otherwise hot keys (one truck or contractor with a large share of
    the rows) are spread over salt buckets before the shuffle join.
    """
    if t.fits_broadcast(name):
        return rows.join(F.broadcast(ref), rows_key == ref_key, how)
    return salted_join(rows, ref, rows_key, ref_key, how)


def trucks_by_name(t: Tables) -> DataFrame:
    """Trucks with their name's comparison key, ready to match dispatch names."""
    return t["trucks"].select(
        text_key("truck_name").alias("_truck_key"), "truck_name",
        F.col("instance_id").alias("truck_instance_id"),
        F.col("branch_id").alias("truck_branch_id"))


def branch_table(t: Tables, prefix: str = "") -> DataFrame:
    """Branches with the comparison keys of location and division name."""
    b = t.small("branches")
    return b.select(
        F.col("branch_id").alias(f"{prefix}branch_id"),
        F.col("location").alias(f"{prefix}location"),
        text_key("location").alias(f"{prefix}_loc_key"),
        F.col("division_id").alias(f"{prefix}division_id"),
        F.col("division_name").alias(f"{prefix}division_name"),
        text_key("division_name").alias(f"{prefix}_div_key"))


def with_trucks(dispatches: DataFrame, t: Tables) -> DataFrame:
    """Each dispatch once per truck whose name text-matches its service unit name."""
    return join_reference(t, dispatches, "trucks", trucks_by_name(t),
                          text_key(F.col("service_unit_name")), F.col("_truck_key"))


def with_businesses(rows: DataFrame, t: Tables) -> DataFrame:
    """Rows joined to their contractor (``business_uid`` = ``uid``)."""
    biz = t["businesses"].select("uid", "business_code")
    return join_reference(t, rows, "businesses", biz, F.col("business_uid"), F.col("uid"))


def with_truck_branches(dispatches: DataFrame, t: Tables,
                        branch_ids: list[int] | None = None) -> DataFrame:
    """Dispatch x matching truck x that truck's branch (which must exist).

    ``branch_ids`` restricts the trucks' branches; repeats in the list change nothing.
    """
    rows = with_trucks(dispatches, t)
    if branch_ids is not None:
        rows = rows.where(F.col("truck_branch_id").isin(sorted(set(branch_ids))))
    b = branch_table(t)
    if branch_ids is not None:
        b = b.where(F.col("branch_id").isin(sorted(set(branch_ids))))
    return rows.join(b, rows["truck_branch_id"] == b["branch_id"])
