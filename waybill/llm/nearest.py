"""Exact best inner products among vectors, by a pivot-distance index.

One added coordinate gives all vectors the same length, so the greatest inner
product belongs to the nearest vector. Vectors are keyed by their nearest pivot
and their distance to it, which cuts the space around each pivot into annuli.
A query first visits the annuli nearest to it. The scores found there, with the
triangle inequality, exclude most other annuli; the rest are visited, distance by
distance, under the same bound. What is left out cannot hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import read, stored
from waybill.session import ship_package

#: Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 4096
#: Vectors compared before the bounds are looked at again.
SLICE_ROWS = 512
RINGS = 4
MAX_PIVOTS = 1024
LOWEST = np.iinfo(np.int64).min


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products, in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


@dataclass
class PivotIndex:
    """Pivots with one added coordinate, and the distances that part their annuli."""

    pivots: np.ndarray
    cuts: np.ndarray
    norm: float
    width: int

    def distances(self, x: np.ndarray, lifted: bool) -> np.ndarray:
        """Distance of every vector to every pivot; a query is not lifted."""
        x = x.astype(float)
        square = (x * x).sum(1)
        height = np.sqrt(np.maximum(self.norm - square, 0)) if lifted else np.zeros(len(x))
        dot = x @ self.pivots[:, :-1].T + height[:, None] * self.pivots[:, -1]
        squares = (square + height ** 2)[:, None] + (self.pivots ** 2).sum(1) - 2 * dot
        return np.sqrt(np.maximum(squares, 0))

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Annulus of each stored vector, and its distance to the pivot."""
        far = self.distances(x, True)
        pivot = far.argmin(1)
        near = far[np.arange(len(x)), pivot]
        return pivot * RINGS + (near[:, None] > self.cuts[pivot]).sum(1), near

    def most(self, square: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """The greatest inner product of a query with a vector at least ``gap`` away."""
        total = square + self.norm
        return (total - np.maximum(gap, 0) ** 2) / 2 + 1e-9 * total + 1


def fit_index(sample: np.ndarray, norm: float, pivots: int) -> PivotIndex:
    """An index whose pivots are sample vectors; annuli of one pivot hold like numbers."""
    height = np.sqrt(np.maximum(norm - (sample.astype(float) ** 2).sum(1), 0))
    chosen = np.random.default_rng(11).choice(len(sample), min(pivots, len(sample)), replace=False)
    lifted = np.hstack([sample, height[:, None]])[chosen]
    index = PivotIndex(lifted, np.zeros((len(lifted), RINGS - 1)), norm, sample.shape[1])
    pivot, near = index.place(sample)[0] // RINGS, index.distances(sample, True).min(1)
    for p in range(len(lifted)):
        index.cuts[p] = np.quantile(near[pivot == p], np.arange(1, RINGS) / RINGS)
    return index


def _best(visitor: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each visitor's ``k`` highest scores; equal scores go to the smaller id."""
    order = np.lexsort((ids, -score, visitor))
    first = np.searchsorted(visitor[order], visitor[order])
    return order[np.arange(len(order)) - first < k]


def _compare(block: pa.Table, visitors: pa.Table, index: PivotIndex, k: int) -> pa.Table:
    """The best ``k`` vectors of one block of an annulus for each of its visitors."""
    block, visitors = (t.combine_chunks() for t in (block.sort_by("near"), visitors))
    found = (np.empty(0, np.int64),) * 3
    if block.num_rows and visitors.num_rows:
        column = lambda t, name: t[name].chunk(0)
        rows, asked = (_matrix(column(t, "vector"), index.width) for t in (block, visitors))
        ids, near = block["id"].to_numpy(), block["near"].to_numpy()
        own, least = visitors["id"].to_numpy(), visitors["least"].to_numpy().copy()
        away = visitors["away"].to_numpy()
        square = (asked.astype(float) ** 2).sum(1)
        for low in range(0, len(ids), SLICE_ROWS):
            part = slice(low, low + SLICE_ROWS)
            gap = np.maximum(away - near[part][-1], near[part][0] - away)
            open_ = np.flatnonzero(index.most(square, gap) >= least)
            if not len(open_):
                continue
            score = _products(asked[open_], rows[part])
            score[own[open_][:, None] == ids[part]] = LOWEST
            if score.shape[1] >= k:
                kth = np.partition(score, -k, axis=1)[:, -k]
                least[open_] = np.maximum(least[open_], kth)
            who, which = np.nonzero((score >= least[open_][:, None]) & (score > LOWEST))
            found = tuple(np.concatenate(pair) for pair in zip(
                found, (open_[who], score[who, which], ids[part][which])))
            keep = _best(*found, k)
            found = tuple(x[keep] for x in found)
    who, score, ids = found
    return pa.table({"ask": visitors["ask"].to_numpy()[who], "score": score, "id": ids})


def _visited(stored_rows: DataFrame, visits: DataFrame, counts: DataFrame, index: PivotIndex,
             k: int) -> DataFrame:
    """Compare queries with the annuli they visit, in bounded blocks of both."""
    visitors = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
                                          .alias("visitors"))
    # One row per annulus, at most RINGS * MAX_PIVOTS.
    sizes = F.broadcast(counts.join(visitors, "cell"))
    spot = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = stored_rows.join(sizes, "cell").select(
        "cell", "id", "vector", "near", spot("id", "blocks").alias("block"),
        spread("visitors").alias("visitor"))
    right = visits.join(sizes, "cell").select(
        "cell", "ask", "id", "vector", "away", "least", spot("ask", "visitors").alias("visitor"),
        spread("blocks").alias("block"))
    keys = ["cell", "block", "visitor"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _compare(a, b, index, k), "ask long, score long, id long")


def best_products(vectors: DataFrame, asks: Column, key: str = "vec_id",
                  column: str = "embedding", k: int = 5, scale: int = 256,
                  max_sample: int = 8_192) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best partners of each row where ``asks`` holds.

    Components become ``floor(scale * x)``; the score is the integer inner product.
    All other rows are candidates, equal scores rank by id. NULL and empty vectors,
    those with a NULL or non-finite component, and rows without an id take no part.
    A shorter vector counts as filled up with zeros. Repeated rows count once;
    different vectors under one id are separate queries and candidates, but never
    partners of each other. ``asks`` reads the columns of ``vectors``. The pivots come
    from about ``max_sample`` vectors; the index holds all.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    raw = F.col(column).cast("array<double>")
    finite = ~F.exists(raw, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.where(F.col(key).isNotNull() & (F.size(raw) > 0) & finite)
              .select(F.col(key).cast("long").alias("id"), asks.alias("asks"),
                      F.transform(raw, lambda x: F.floor(x * scale)).alias("vector")).distinct())
    # Of equal vectors, no query can need more than the k + 1 smallest ids.
    copies = Window.partitionBy("vector").orderBy("id")
    rows = stored(usable.select("id", "vector", F.row_number().over(copies).alias("copy"))
                  .where(F.col("copy") <= k + 1).drop("copy"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") ** 2)
    known, width, norm = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not known:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    drawn = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30))
                       <= int((1 << 30) * min(1.0, max_sample / known))).orderBy("id", "vector")
    sample = drawn.select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = rows.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample
    pivots = int(min(MAX_PIVOTS, max(1, known // (RINGS * BLOCK_ROWS))))
    index = fit_index(_matrix(sample, width), norm, pivots)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell, near = index.place(_matrix(batch.column(1), width))
                yield pa.record_batch({"id": batch.column(0), "vector": batch.column(1),
                                       "cell": cell, "near": near})

    rows = rows.mapInArrow(placed, "id long, vector array<long>, cell long, near double")
    cells = rows.groupBy("cell").agg(F.min("near").alias("low"), F.max("near").alias("high"),
                                     F.count("*").alias("n")).orderBy("cell").toPandas()
    counts = spark.createDataFrame([(int(c), int(-(-n // BLOCK_ROWS))) for c, n in
                                    zip(cells["cell"], cells["n"])], "cell long, blocks int")
    cell, low, high, held = (cells[c].to_numpy() for c in ("cell", "low", "high", "n"))

    def visits(first: bool):
        """Annuli of each query: those nearest to it, or all others that its bound lets in."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x = _matrix(batch.column(2), width)
                away = index.distances(x, False)[:, cell // RINGS]
                gap = np.maximum(np.maximum(away - high, low - away), 0)
                order = np.argsort(gap, axis=1, kind="stable")
                # Enough vectors for k partners, whatever the query's own id takes away.
                before = np.cumsum(held[order], axis=1) - held[order]
                near = np.zeros(gap.shape, bool)
                np.put_along_axis(near, order, before <= k + 1, axis=1)
                least = batch.column(3).to_numpy()
                most = index.most((x.astype(float) ** 2).sum(1)[:, None], gap)
                who, which = np.nonzero(near if first else ~near & (most >= least[:, None]))
                yield pa.record_batch({
                    "ask": batch.column(0).take(pa.array(who)), "id": batch.column(1).take(pa.array(who)),
                    "vector": batch.column(2).take(pa.array(who)), "least": least[who],
                    "cell": cell[which], "away": away[who, which]})
        return run

    schema = "ask long, id long, vector array<long>, least long, cell long, away double"
    queries = stored(usable.where("asks").select(F.monotonically_increasing_id().alias("ask"),
                                                 "id", "vector"))
    start = queries.withColumn("least", F.lit(int(LOWEST)))
    ranked = Window.partitionBy("ask").orderBy(F.desc("score"), "id")
    near = stored(_visited(rows, start.mapInArrow(visits(True), schema), counts, index, k)
                  .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
    least = near.where(F.col("rank") == k).select("ask", F.col("score").alias("least"))
    bounded = queries.join(least, "ask", "left").withColumn(
        "least", F.coalesce("least", F.lit(int(LOWEST))))
    far = _visited(rows, bounded.mapInArrow(visits(False), schema), counts, index, k)
    found = (near.drop("rank").unionAll(far).withColumn("rank", F.row_number().over(ranked))
             .where(F.col("rank") <= k))
    return (found.join(queries.select("ask", F.col("id").alias("query_id")), "ask")
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    found = best_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
