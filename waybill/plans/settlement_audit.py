"""Exported settlement files compared with the lines the same weeks give today.

Files lie in the accounting folder for months and people edit them there. Both
sides are bags of lines: identical lines are real charges and count separately.
One grouping over both sides leaves the lines whose numbers differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.calendar import YEAR_2017, Week
from waybill.functions.numbers import is_decimal_text
from waybill.plans.settlement import SETTLEMENT_COLUMNS, import_lines, settlement_lines
from waybill.sources.tables import Tables

# Field of an exported line -> its name in the settlement.
EXPORT_FIELDS = dict(zip(
    ["ref_number", "business_code", "transaction_date", "description", "item", "price",
     "ar_account", "class"], SETTLEMENT_COLUMNS))


def price_text(price: Column) -> Column:
    """A price as text with two decimals, halves away from zero; other text as it stands."""
    value = F.trim(price).try_cast("decimal(38,2)").cast("string")
    return F.coalesce(F.when(is_decimal_text(price), value), price)


def comparable(lines: DataFrame) -> DataFrame:
    """Settlement lines with prices at two decimals and empty fields as NULL."""
    fields = {c: F.col(c).cast("string") for c in SETTLEMENT_COLUMNS}
    fields["Price"] = price_text(fields["Price"])
    return lines.select("week_end", *[F.nullif(c, F.lit("")).alias(n) for n, c in fields.items()])


def settlement_export_reconciliation(t: Tables,
                                     week_ends: list[str] | None = None) -> DataFrame:
    """Lines that an exported week and its recomputed settlement hold in different numbers.

    ``finding`` tells per week, contractor and description whether lines were
    ``edited`` (some surplus on either side), ``added`` or are ``missing``. Weeks that
    were never exported are left out; exported weeks that are none of ``week_ends``
    (the Saturdays of 2017) have no recomputed lines.
    """
    exports = t["settlement_exports"]
    exported = comparable(exports.select(
        "week_end", *[F.col(f).alias(c) for f, c in EXPORT_FIELDS.items()]))
    # At most one row per requested week.
    known = [r[0] for r in exports.where(F.col("week_end").isin(week_ends or YEAR_2017))
             .select("week_end").distinct().collect()]
    sides = exported.withColumns({"n_exported": F.lit(1), "n_recomputed": F.lit(0)})
    if known:
        lines = import_lines(settlement_lines(t, [Week.ending(w) for w in sorted(known)]))
        sides = sides.unionByName(comparable(lines).withColumns(
            {"n_exported": F.lit(0), "n_recomputed": F.lit(1)}))
    counts = sides.groupBy("week_end", *SETTLEMENT_COLUMNS).agg(
        F.sum("n_exported").alias("n_exported"), F.sum("n_recomputed").alias("n_recomputed"))
    more = F.col("n_exported") > F.col("n_recomputed")
    same_charge = Window.partitionBy("week_end", "BusinessId", "Description")
    finding = (F.when(F.max(more).over(same_charge) & ~F.min(more).over(same_charge), "edited")
               .when(more, "added").otherwise("missing"))
    return (counts.where(F.col("n_exported") != F.col("n_recomputed"))
            .withColumn("finding", finding))
