"""Credits and rebills: what location invoices would say today against what was billed.

Dispatches keep arriving, and are re-rated, after their week was invoiced. Every
version of a dispatch is valid from its ``updated_at`` until the next one, so the
version that an invoice saw is known from the version intervals alone. One pass
over the dispatches gives both readings of all weeks; no earlier state of the
table is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.calendar import YEAR_2017, Week
from waybill.plans.fleet import span_filter, week_column
from waybill.plans.invoice import AMOUNT, PIVOT_LABELS, invoices_of
from waybill.sources.tables import Tables

BILLED, CURRENT = "billed", "current"
# An invoice covers dispatches recorded up to this many days after its week end.
BILLING_DELAY_DAYS = 7
AMOUNT_COLUMNS = ["Delivery_Subtotal", *PIVOT_LABELS]


def dispatch_readings(t: Tables, weeks: list[Week],
                      delay_days: int = BILLING_DELAY_DAYS) -> DataFrame:
    """Dispatch versions dated in the weeks, once per ``reading`` in which they count.

    A version counts as ``current`` when no later one exists, and as ``billed``
    when it was the latest at the end of the day ``delay_days`` after its week.
    """
    d = t["dispatches"].where(F.col("dispatch_id").isNotNull() & F.col("updated_at").isNotNull())
    following = F.lead("updated_at").over(Window.partitionBy("dispatch_id").orderBy("updated_at"))
    versions = (d.withColumn("_until", following)
                # Copies of a version follow each other; the last one stands for all.
                .where(F.col("_until").isNull() | (F.col("_until") > F.col("updated_at")))
                .where(span_filter(F.col("date_key"), weeks))
                .withColumn("week_end", week_column(F.col("date_key"), weeks))
                .where(F.col("week_end").isNotNull()))
    cutoff = F.date_add(F.to_date("week_end", "yyyyMMdd"), delay_days + 1).cast("timestamp_ntz")
    open_end = F.col("_until").isNull()
    billed = (F.col("updated_at") < cutoff) & (open_end | (F.col("_until") >= cutoff))
    readings = F.filter(F.array(F.when(open_end, F.lit(CURRENT)), F.when(billed, F.lit(BILLED))),
                        lambda r: r.isNotNull())
    return versions.withColumn("reading", F.explode(readings)).drop("_until")


def late_invoice_corrections(t: Tables, week_ends: list[str] | None = None,
                             delay_days: int = BILLING_DELAY_DAYS) -> DataFrame:
    """Invoice amounts per week, location and item that differ from what was billed.

    An amount that one reading lacks counts as 0 there; locations pair under the
    text rule and show their smallest spelling.
    """
    weeks = [Week.ending(w) for w in (week_ends or YEAR_2017)]
    invoices = invoices_of(t, dispatch_readings(t, weeks, delay_days), ["week_end", "reading"])
    items = invoices.unpivot(["week_end", "reading", "_loc_key", "Location"], AMOUNT_COLUMNS,
                             "item", "amount")
    amount = lambda reading: F.coalesce(
        F.sum(F.when(F.col("reading") == F.lit(reading), F.col("amount"))), F.lit(0)).cast(AMOUNT)
    both = items.groupBy("week_end", "_loc_key", "item").agg(
        F.min("Location").alias("location"), amount(BILLED).alias(BILLED),
        amount(CURRENT).alias(CURRENT))
    return both.where(F.col(BILLED) != F.col(CURRENT)).select(
        "week_end", "location", "item", BILLED, CURRENT,
        (F.col(CURRENT) - F.col(BILLED)).cast(AMOUNT).alias("change"))
