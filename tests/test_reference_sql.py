"""Every job that has a plain-SQL statement returns exactly that statement's rows."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from waybill import jobs
from waybill.plans import reference_sql, sql_names

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_its_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, reference_sql(name), path)
