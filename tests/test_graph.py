"""Components must be complete whatever the graph's shape."""

import random

import pytest

from waybill.operators import graph
from waybill.operators.graph import connected_components, smallest_reachable


def _components(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def test_a_chain_of_a_thousand_links_is_one_group(spark):
    order = list(range(1001))
    random.Random(5).shuffle(order)
    pairs = list(zip(order, order[1:]))
    found = smallest_reachable(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    assert {r.component for r in found.collect()} == {0}
    assert found.count() == 1001


def test_random_graphs_match_union_find(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    found = smallest_reachable(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    expected = {k: v for k, v in _components(pairs).items() if any(k in p and p[0] != p[1] for p in pairs)}
    assert {r.node: r.component for r in found} == expected


def test_large_graphs_join_by_shuffles_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_EDGES", 0)
    monkeypatch.setattr(graph, "TASK_EDGES", 10)
    rng = random.Random(4)
    pairs = [(x, x + rng.randrange(1, 9)) for x in range(0, 400, 5)]
    found = smallest_reachable(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == _components(pairs)


@pytest.fixture
def many_partitions(spark):
    """Shuffles into many partitions, which Spark does not merge."""
    settings = {"spark.sql.shuffle.partitions": "100",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rounds_over_few_edges_take_few_tasks(spark, many_partitions):
    edges = spark.createDataFrame([(x, x + 1) for x in range(12)], "a long, b long")
    sc = spark.sparkContext
    sc.setJobGroup("few edges", "components of a short chain")
    try:
        found = smallest_reachable(edges, "a", "b")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = {s for j in status.getJobIdsForGroup("few edges") for s in status.getJobInfo(j).stageIds}
    ran = [i for i in map(status.getStageInfo, stages) if i is not None]
    assert 0 < sum(i.numCompletedTasks for i in ran) < 1000
    assert {r.component for r in found.collect()} == {0}


def test_two_sided_groups_keep_nodes_without_edges(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z")],
                                  "left string, right string")
    nodes = spark.createDataFrame([(x,) for x in "abcdef"], "left string")
    found = {r.left: r.group_id for r in connected_components(edges, nodes).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f"}
