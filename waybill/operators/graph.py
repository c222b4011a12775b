"""Connected components of graphs of any shape, in a logarithmic number of rounds.

Alternating star steps rewire every edge towards the smallest node it is known
to reach. A long chain halves its length in each round, so rounds grow with the
logarithm of the chain, not with its length. Every step is a map-side combined
minimum per node and a join on the node; the edges are checkpointed each round,
so lineage stays short and a lost executor costs one round. No step needs all
rows of one node together: a hub's neighbours are spread over several tasks.

Rounds run in as many tasks as their edges need, whatever the session's number
of shuffle partitions: most graphs are far smaller than the tables they are
found in, and a round over few edges would else consist of empty tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.skew import salted_join
from waybill.session import checkpoint_folder


#: Edges per task, and the fewest tasks of a round.
TASK_EDGES, LEAST_TASKS = 50_000, 8
#: Up to so many edges, each node's smallest neighbour is broadcast instead of joined by shuffles.
MAX_BROADCAST_EDGES = 500_000


def _pairs(edges: DataFrame, a: str | Column, b: str | Column) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")


def _large_star(edges: DataFrame, tasks: int, few: bool) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = (both.groupBy("u").agg(F.min("v").alias("v"))
           .select(F.col("u").alias("hub"), F.least("u", "v").alias("low")))
    larger = both.where("v > u")
    if few:
        joined = larger.join(F.broadcast(low.coalesce(tasks)), F.col("u") == F.col("hub"))
    else:
        joined = salted_join(larger, low, F.col("u"), F.col("hub"))
    return _pairs(joined, F.col("v"), F.col("low")).distinct().coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int, few: bool) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).coalesce(tasks)
    joined = edges.join(F.broadcast(low) if few else low, "u")
    return (_pairs(joined, F.col("v"), F.col("low"))
            .unionAll(_pairs(low, F.col("u"), F.col("low"))).distinct().coalesce(tasks))


def smallest_reachable(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)``: each node that has an edge, and the smallest node it reaches.

    Both columns hold values of one type; edges with a NULL end and edges from
    a node to itself link nothing.
    """
    checkpoint_folder(edges.sparkSession)
    stars = _pairs(edges, F.col(left), F.col(right)).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionAll(stars.select("v", "v")).distinct())
        before = tuple(state)
        # A round never adds edges.
        tasks, few = max(LEAST_TASKS, -(-state[0] // TASK_EDGES)), state[0] <= MAX_BROADCAST_EDGES
        stars = _small_star(_large_star(stars.coalesce(tasks), tasks, few), tasks, few).checkpoint()


def connected_components(edges: DataFrame, nodes: DataFrame, left: str = "left",
                         right: str = "right") -> DataFrame:
    """Label every left node of a two-sided graph with the smallest left id it reaches.

    ``edges`` has columns ``left`` and ``right`` (no NULLs); ``nodes`` lists every
    left node, also those without edges. Returns ``(left, group_id)``. Left nodes
    that share a right node are linked through its smallest left node.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r"))
    hubs = e.groupBy("r").agg(F.min("l").alias("hub"))
    found = smallest_reachable(e.join(hubs, "r"), "l", "hub")
    return (nodes.select(F.col(left).alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(left), F.coalesce("component", "node").alias("group_id")))


def component_members(edges: DataFrame, groups: DataFrame, left: str = "left",
                      right: str = "right") -> DataFrame:
    """``(group_id, right)`` pairs: each right node with the group of its left neighbours."""
    return (edges.select(left, right).distinct().join(groups, left)
            .select("group_id", right).distinct())
