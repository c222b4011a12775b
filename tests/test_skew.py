"""Salted joins equal plain joins, and the payment jobs agree with and without broadcast."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_root
from waybill.operators.skew import hot_keys, salted_join
from waybill.plans import payments, reconciliation
from waybill.sources.tables import Tables


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds most of the big side, one key is NULL.
    big = spark.createDataFrame(
        [("hot", i) for i in range(400)] + [("cold", 1), ("cold", 1), (None, 2), ("none", 3)],
        "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
                                  "sk string, label string")
    assert [r[0] for r in hot_keys(big.select("k"), 0.5).collect()] == ["hot"]
    for how in ("inner", "left"):
        got = salted_join(big, small, F.col("k"), F.col("sk"), how, buckets=8, share=0.5)
        want = big.join(small, big["k"] == small["sk"], how)
        assert rows_of(got.select("k", "v", "sk", "label").collect()) == \
            rows_of(want.select("k", "v", "sk", "label").collect())


@pytest.mark.parametrize("job", [payments.pending_submissions,
                                 reconciliation.payment_reconciliation_status])
def test_payment_jobs_agree_without_broadcast(spark, job):
    folder = os.path.join(data_root(), "odd")
    broadcast = job(Tables(spark, folder))
    salted = job(Tables(spark, folder, broadcast_rows=0))
    assert rows_of(salted.collect()) == rows_of(broadcast.collect())
