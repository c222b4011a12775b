"""Properties that relate jobs to each other or to brute-force versions."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_root
from waybill.functions.calendar import YEAR_2017
from waybill.operators.batches import balanced_batches
from waybill.plans import (dispatch_billing, payments,
                           reconciliation)
from waybill.sources.tables import Tables

BRANCHES = [1, 2, 3, 4, 4, 5, 8, 12]


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def _without(df, col):
    return rows_of(df.drop(col).collect())


def test_branch_list_repeats_change_nothing(tables):
    a = dispatch_billing.dispatch_billing(tables, "20171104", [1, 2, 3])
    b = dispatch_billing.dispatch_billing(tables, "20171104", [3, 1, 1, 2, 2])
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_batches_equal_a_single_task_ntile(spark):
    rows = [(i % 7, i, f"a{i % 3}") for i in range(503)] + [(None, 9999, None)] * 3
    df = spark.createDataFrame(rows, "k int, id long, acct string").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = balanced_batches(df, 4, order, "batch", ranges=6)
    want = df.withColumn("batch", F.ntile(4).over(Window.orderBy(*order)))
    assert rows_of(got.collect()) == rows_of(want.collect())


@pytest.mark.parametrize("n_rows,n", [(0, 4), (1, 4), (3, 4), (4, 4), (17, 4), (40, 7)])
def test_batch_sizes_differ_by_at_most_one(spark, n_rows, n):
    df = spark.createDataFrame([(i,) for i in range(n_rows)], "id long")
    got = balanced_batches(df, n, [F.col("id")], "b", ranges=3).collect()
    sizes = Counter(r["b"] for r in got)
    expected = [n_rows // n + (1 if i < n_rows % n else 0) for i in range(n)]
    assert [sizes.get(i + 1, 0) for i in range(n)] == expected
    by_id = sorted((r["id"], r["b"]) for r in got)
    assert all(a[1] <= b[1] for a, b in zip(by_id, by_id[1:]))


def test_submission_batches_cover_the_records(tables):
    all_batches = payments.payment_submission_all_batches(tables)
    records = payments.payment_records(tables)
    assert _without(all_batches, "Batch") == rows_of(records.collect())
    fourth = payments.payment_submission(tables)
    assert rows_of(fourth.collect()) == rows_of(all_batches.where("Batch = 4").collect())
    posted = {r[0] for r in payments.posted_transaction_ids(tables).collect()}
    assert not posted & {r["Reference"] for r in fourth.collect()}


def test_pending_status_matches_the_upload(tables):
    status = reconciliation.payment_reconciliation_status(tables)
    pending = {r[0] for r in status.where("status = 'pending'").select("transaction_id").collect()}
    upload = {r[0] for r in payments.payment_submission_all_batches(tables)
              .select("Reference").collect()}
    assert pending == upload


def _components(edges, nodes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(("l", n))
    for a, b in edges:
        parent[find(("l", a))] = find(("r", b))
    groups = defaultdict(set)
    for n in nodes:
        groups[find(("l", n))].add(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_account_link_groups_match_union_find(tables):
    refs = [(r[0].rstrip(" ") if r[0] is not None else None, r[1])
            for r in tables["account_refs"].collect()]
    nodes = {h for h, _ in refs if h is not None}
    edges = [(h, a) for h, a in refs if h is not None and a is not None]
    want = _components(edges, nodes)
    got = {r["hps"]: r["group_id"] for r in reconciliation.account_link_groups(tables).collect()}
    assert got == want


def test_posting_ledger_ignores_split_order_and_reapplied_batches(tables):
    pp = tables["posted_payments"]
    a = pp.where(F.col("dealer_number").startswith("27"))
    b = pp.where(~F.col("dealer_number").startswith("27"))
    whole = reconciliation.posted_payment_upsert(tables)
    s = reconciliation.merge_posting_states(None, reconciliation.posting_states(b, "b"))
    s = reconciliation.merge_posting_states(s, reconciliation.posting_states(a, "a"))
    s = reconciliation.merge_posting_states(s, reconciliation.posting_states(b, "b"))
    assert rows_of(reconciliation.ledger_from_states(s).collect()) == rows_of(whole.collect())


def test_weeks_of_the_year_are_the_52_saturdays():
    assert len(YEAR_2017) == 52 and YEAR_2017[0] == "20170107" and YEAR_2017[-1] == "20171230"
