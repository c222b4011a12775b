"""Near-duplicate vectors by an inverted multi-index, verified by exact cosine.

Each half of a vector has its own codebook; the pairs of nearest codes form a
grid of cells. A vector is stored in its own cell and visits others in order of
their summed distance, until the share of links set as the target is expected
to be covered; the stopping distance is learned from sample vectors moved to
exactly the threshold. Every vector met on the way is compared in double
precision.

Vectors of different lengths have no cosine and never link. Each length has an
index of its own; where a table mixes very many lengths, the rarer ones have one
cell each, whose vectors are all compared.

Links are counted where they are found, never written out as pairs: a group of
n mutual near copies costs n rows, not n squared. A crowded cell is split, and
so are its visitors, so no task holds more than two bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import read
from waybill.operators.graph import smallest_reachable
from waybill.session import ship_package

#: Vectors of a cell, and of its visitors, that one task compares at a time.
BLOCK_ROWS = 2048
#: Vector lengths, commonest first, that have an index of their own.
INDEXED_LENGTHS = 8


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, and how far past its own cell a vector looks."""

    left: np.ndarray
    right: np.ndarray
    reach: float

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _squared(unit[:, :half], self.left), _squared(unit[:, half:], self.right)

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own cell, and all cells it visits, nearest first."""
        left, right = self.distances(unit)
        own = left.argmin(1) * len(self.right) + right.argmin(1)
        limit = left.min(1) + right.min(1) + self.reach
        by_left, by_right = left.argsort(1, kind="stable"), right.argsort(1, kind="stable")
        cells = []
        for a, b, i, j, most in zip(left, right, by_left, by_right, limit):
            # Both codebooks are walked from their nearest code; each further left code
            # is paired with fewer right ones, and cells beyond the limit are never met.
            a, b = a[i], b[j]
            a = a[:np.searchsorted(a, most - b[0], "right")]
            reached = np.searchsorted(b, most - a, "right")
            at = np.repeat(np.arange(len(a)), reached)
            to = np.arange(len(at)) - np.repeat(np.cumsum(reached) - reached, reached)
            order = np.argsort(a[at] + b[to], kind="stable")
            cells.append((i[at] * len(self.right) + j[to])[order])
        return own, cells


def _squared(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1), 0)


def _codebook(x: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    codes = x[random.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(12):
        nearest = _squared(x, codes).argmin(1)
        counts = np.bincount(nearest, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, x)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def fit_index(sample: np.ndarray, threshold: float, codes: int = 32,
              recall: float = 0.995) -> MultiIndex:
    """Codebooks from sample unit vectors, and the reach that meets the target recall."""
    random = np.random.default_rng(5)
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], codes, random),
                       _codebook(sample[:, half:], codes, random), 0.0)
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.linalg.norm(aside, axis=1, keepdims=True) + 1e-12
    moved = threshold * sample + np.sqrt(1 - threshold ** 2) * aside
    (left, right), (left_moved, right_moved) = index.distances(sample), index.distances(moved)
    row = np.arange(len(sample))
    needed = (left[row, left_moved.argmin(1)] + right[row, right_moved.argmin(1)]
              - left.min(1) - right.min(1))
    return MultiIndex(index.left, index.right, float(np.quantile(needed, recall)) + 1e-9)


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``id, vector`` of the vectors that can have a cosine.

    NULL, empty and all-zero vectors and those with a NULL or non-finite
    component are left out.
    """
    v = F.col("vector")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("vector"))
            .where(v.isNotNull() & (F.size(v) > 0)).where(finite)
            .where(F.exists(v, lambda x: x != 0)))


def fit_indexes(usable: DataFrame, threshold: float, max_sample: int) -> dict[int, MultiIndex]:
    """An index per vector length, fitted on about ``max_sample`` vectors in all."""
    length = F.size("vector")
    counts = (usable.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n")
              .limit(INDEXED_LENGTHS).collect())
    if not counts:
        return {}
    share = max_sample / len(counts)
    rate = F.coalesce(*[F.when(length == r.n, F.lit(int((1 << 30) * min(1.0, share / r["count"]))))
                        for r in counts])
    samples: dict[int, list[np.ndarray]] = {r.n: [] for r in counts}
    for r in (usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= rate)
              .select("id", "vector").orderBy("id").collect()):
        samples[len(r.vector)].append(np.array(r.vector) / np.linalg.norm(r.vector))
    # A length without a sampled vector is rare, and goes without an index.
    return {n: fit_index(np.stack(x), threshold) for n, x in samples.items() if x}


def _compare(stored: pa.Table, visiting: pa.Table, threshold: float) -> pa.Table:
    """Links between a block of a cell and a block of its visitors, summed per vector."""
    a, b = stored.combine_chunks(), visiting.combine_chunks()
    if not len(a) or not len(b):
        return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                         "root": pa.array([], pa.int64())})
    ids, others = a["id"].to_numpy(), b["id"].to_numpy()
    vectors = [_unit(pa.concat_arrays(t["vector"].chunks)) for t in (a, b)]
    at, by = np.nonzero(vectors[0] @ vectors[1].T >= threshold)
    apart = ids[at] != others[by]
    at, by = at[apart], by[apart]
    # A stored vector that visits the other's cell counts the link there itself.
    cells = a["cells"].to_pylist()
    seen, home = [set(c) for c in cells], b["own"].to_numpy()
    alone = np.array([home[j] not in seen[i] for i, j in zip(at, by)], bool)
    nodes, place = np.unique(np.concatenate([ids[at], others[by]]), return_inverse=True)
    x, y = place[:len(at)], place[len(at):]
    links = (np.bincount(y, a["copies"].to_numpy()[at], minlength=len(nodes))
             + np.bincount(x[alone], b["copies"].to_numpy()[by[alone]], minlength=len(nodes)))
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, root[x])
        if (root == before).all():
            break
    return pa.table({"id": nodes, "links": links.astype(np.int64), "root": nodes[root]})


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
                           threshold: float = 0.95, max_sample: int = 8_192) -> DataFrame:
    """``id, n_links, component`` of every row, linked where cosine reaches ``threshold``.

    Ids must be unique integers. Equal vectors are one node with a number of
    copies. Rows without a usable vector link with nothing. The indexes are fitted
    on about ``max_sample`` vectors and hold all of them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors, key, column)
    classes = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    everything = vectors.select(F.col(key).alias("id"))
    indexes = fit_indexes(usable, threshold, max_sample)
    if not indexes:
        return everything.select("id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("id").alias("component"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                own, cells = np.zeros(len(part), np.int64), [np.zeros(1, np.int64)] * len(part)
                if n in indexes:
                    own, cells = indexes[n].visits(_unit(part.column(1)))
                first = int(n) << 32  # cells of one length are numbered from here
                yield pa.record_batch({"id": part.column(0), "vector": part.column(1),
                                       "copies": part.column(2), "own": own + first,
                                       "cells": pa.array([c + first for c in cells],
                                                         pa.list_(pa.int64()))})

    nodes = classes.select("id", "vector", "copies").mapInArrow(
        placed, "id long, vector array<double>, copies long, own long, cells array<long>")
    visits = nodes.select("id", "vector", "copies", "own", F.explode("cells").alias("cell"))
    # One row per cell of the grid at most.
    blocks = (nodes.select("own").groupBy(F.col("own").alias("cell"))
              .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
              .join(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
                                               .alias("visitors")), "cell"))
    spot = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = (nodes.withColumnRenamed("own", "cell").join(F.broadcast(blocks), "cell")
              .select("id", "vector", "copies", "cells", "cell", spot("blocks").alias("block"),
                      spread("visitors").alias("visitor")))
    visiting = (visits.join(F.broadcast(blocks), "cell")
                .select(*[F.col(c).alias(c) for c in ("id", "vector", "copies", "own", "cell")],
                        spot("visitors").alias("visitor"), spread("blocks").alias("block")))
    keys = ["cell", "block", "visitor"]
    found = (stored.groupBy(*keys).cogroup(visiting.groupBy(*keys))
             .applyInArrow(lambda a, b: _compare(a, b, threshold), "id long, links long, root long")
             .groupBy("id", "root").agg(F.sum("links").alias("links")).checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = smallest_reachable(found, "id", "root").select(F.col("node").alias("id"), "component")
    members = (usable.join(classes.select("vector", F.col("id").alias("class"), "copies"), "vector")
               .select("id", "class", "copies"))
    result = (members.join(links.withColumnRenamed("id", "class"), "class", "left")
              .join(component.withColumnRenamed("id", "class"), "class", "left")
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "class").alias("component")))
    return everything.join(result, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of a component is kept."""
    return near_duplicate_vectors(read(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
