"""Scheduled weekly run: billing detail, location invoice and contractor settlement.

From a run date the run derives the billing week (the last completed week) and
the settlement week (one week earlier, as settlement runs a week behind). Each
report is published under ``<root>/<report>/week_end=<W>`` (a new version per
run, nothing deleted) and, only after that write has committed, a completion
record with the version's path is added under ``<root>/_completed``.
A run is known by its date and branches. Calling it again after it finished
produces all reports anew; after it was stopped part-way, only those that it had
not finished.
The clock is never read inside a report: everything derives from ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.functions.calendar import billing_week
from waybill.plans.dispatch_billing import dispatch_billing
from waybill.plans.invoice import location_invoice
from waybill.plans.settlement import contractor_settlement
from waybill.sources.publish import publish
from waybill.sources.replaceable import show_partition
from waybill.sources.tables import Tables

COMPLETION_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("parameters", T.StringType()),
    T.StructField("report", T.StringType()), T.StructField("week_end", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType())])


def _completed(t: Tables, root: str) -> DataFrame:
    try:
        return t.spark.read.schema(COMPLETION_SCHEMA).parquet(f"{root}/_completed")
    except AnalysisException:
        return t.spark.createDataFrame([], COMPLETION_SCHEMA)


def _open_run(t: Tables, root: str, parameters: str, reports: int) -> tuple[str, set[str]]:
    """The unfinished run with these parameters and its finished reports, or a new run."""
    last = (_completed(t, root).where(F.col("parameters") == parameters).groupBy("run")
            .agg(F.max("written_at").alias("at"), F.collect_set("report").alias("reports"))
            .orderBy(F.desc("at")).first())
    if last is None or len(last["reports"]) >= reports:
        return uuid.uuid4().hex, set()
    return last["run"], set(last["reports"])


def weekly_billing_run(t: Tables, as_of: str | dt.date, branch_ids: list[int] | None,
                       root: str, tables: str | None = None) -> DataFrame:
    """Produce and store the three weekly reports for ``as_of``; returns what was written.

    With ``tables`` the catalog table ``<tables>_<report>`` shows each week's newest run.
    """
    bill = billing_week(as_of, 0)
    settle = billing_week(as_of, 1)
    plan = [
        ("dispatch_billing", bill.end_key,
         lambda: dispatch_billing(t, bill.end_key, branch_ids)),
        ("location_invoice", bill.end_key, lambda: location_invoice(t, bill.end_key)),
        ("contractor_settlement", settle.end_key,
         lambda: contractor_settlement(t, settle.end_key)),
    ]
    branches = "all branches" if branch_ids is None else sorted(set(branch_ids))
    parameters = f"{bill.end_key} {branches}"
    run, done = _open_run(t, root, parameters, len(plan))
    for report, week_end, build in plan:
        if report in done:
            continue
        rows = build()
        path = publish(rows, f"{root}/{report}/week_end={week_end}")
        if tables:
            show_partition(rows, f"{tables}_{report}", {"week_end": week_end}, path)
        n = t.spark.read.parquet(path).count()
        marker = t.spark.createDataFrame(
            [(run, parameters, report, week_end, n, path, dt.datetime.now(dt.timezone.utc))], COMPLETION_SCHEMA)
        marker.write.mode("append").parquet(f"{root}/_completed")
    return _completed(t, root).where(F.col("run") == run).select("report", "week_end", "n_rows")
