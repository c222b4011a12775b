"""Outputs that are run again: readers see one copy, and other weeks, dates and batches stay."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_root
from waybill.plans import payments, runs
from waybill.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


@pytest.fixture
def place():
    """A folder and a table name of the test's own."""
    return tempfile.mkdtemp(prefix="waybill-out-"), f"out_{uuid.uuid4().hex}"


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, files in os.walk(folder) for f in files if f.startswith("part-")}


def test_weekly_reports_show_their_newest_run(spark, tables, place):
    folder, name = place
    runs.weekly_billing_run(tables, "2017-11-08", [1, 2], folder, name)
    found = runs.weekly_billing_run(tables, "2017-11-08", None, folder, name).collect()
    for r in found:
        assert spark.table(f"{name}_{r.report}").where(F.col("week_end") == r.week_end).count() == r.n_rows
        assert spark.table(f"{name}_{r.report}").count() == r.n_rows
