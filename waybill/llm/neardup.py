"""Near-duplicate documents: MinHash signatures find candidates, full sets decide.

Each coordinate of a document's signature hashes a few of its MinHash values
together. Documents are posted under every (coordinate, value) pair. A posting
list is merged by its smallest document only: each member meets that leader
once, however many lists they share, and stays linked to it when enough MinHash
values match. Lists with one document are skipped. The linked documents form
loose clusters; inside a cluster documents are compared on their full shingle
sets, in blocks of bounded size, until no further link could join two parts.

Documents with equal sets are one node throughout, and confirmed links leave a
task as a spanning forest, so a group of n copies costs n rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import read, stored
from waybill.llm.words import hash_words, mix, range_hashes, row_slices, text_bytes
from waybill.operators.graph import smallest_reachable
from waybill.operators.skew import salted_join
from waybill.session import ship_package

#: MinHash values per document, coordinates made of them, and values per coordinate.
VALUES, COORDINATES, TOGETHER = 64, 48, 6
#: Documents of one cluster that one side of a comparison holds.
BLOCK_DOCS = 1000
#: Documents of a large cluster that all its blocks meet.
GUIDES = 16
MAX_BROADCAST_ROWS = 1_000_000

_random = np.random.default_rng(17)
_SEEDS = _random.integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHOSEN = np.stack([_random.choice(VALUES, TOGETHER, replace=False) for _ in range(COORDINATES)])


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and each text's bounds among them.

    A text with fewer than ``size`` words, but one at least, is one shingle.
    """
    words = hash_words(column, lower=True)
    first, hashes = words.windows(size)
    row = words.row_of_word()[first]
    count = np.diff(words.rows)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = range_hashes(words.hashes, words.rows[short], words.rows[short + 1])
    row, hashes = np.concatenate([row, short]), np.concatenate([hashes, mix(whole)])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.searchsorted(row[fresh], np.arange(len(column) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values and coordinates of every non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    values = np.empty((len(starts), VALUES), np.uint64)
    for k, seed in enumerate(_SEEDS):
        values[:, k] = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, starts)
    mixed = mix(values)
    coordinates = np.zeros((len(starts), COORDINATES), np.uint64)
    for k in range(TOGETHER):
        coordinates = mix(coordinates * np.uint64(31) + mixed[:, _CHOSEN[:, k]])
    return (mixed & np.uint64(0xFFFFFFFF)).astype(np.uint32), coordinates + np.arange(
        COORDINATES, dtype=np.uint64)


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_slices(text_bytes(batch.column(1))[1]):
                hashes, bounds = shingle_sets(batch.column(1).slice(low, high - low), size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                values = coordinates = np.empty((0, 1))
                digest = np.zeros((len(count), 2), np.uint64)
                if len(full):
                    values, coordinates = signatures(hashes, bounds)
                    for k, h in enumerate((hashes, mix(hashes + np.uint64(0x5851F42D4C957F2D)))):
                        digest[full, k] = np.add.reduceat(h, bounds[:-1][full])
                sig, post = [None] * len(count), [None] * len(count)
                for k, r in enumerate(full):
                    sig[r], post[r] = values[k].tobytes(), coordinates[k].view(np.int64)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(low, high - low), "n_shingles": count,
                    "digest": pa.array([d.tobytes() for d in digest], pa.binary()),
                    "signature": pa.array(sig, pa.binary()),
                    "coordinates": pa.array(post, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summarised, "doc_id long, n_shingles long, digest binary, signature binary, "
                    "coordinates array<long>")


def _links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[code] > 1
    order = np.argsort(code[shared], kind="stable")
    _, code = np.unique(code[shared][order], return_inverse=True)
    row = row[shared][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1024, (1 << 23) // len(sets))
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (low, low + width))
        table = np.zeros((len(sets), min(width, int(code[-1]) + 1 - low)), np.float32)
        table[row[a:b], code[a:b] - low] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def _confirm(group: pa.Table, size: int, percent: int) -> pa.Table:
    group = group.combine_chunks().sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
    ids, cluster = group["doc_id"].to_numpy(), group["cluster"].to_numpy()
    text = pa.concat_arrays(group["text"].chunks)
    sets: list[np.ndarray] = []
    for low, high in row_slices(text_bytes(text)[1]):
        hashes, bounds = shingle_sets(text.slice(low, high - low), size)
        sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    node, root = [], []
    edges = np.flatnonzero(np.diff(cluster, prepend=-1, append=-1))
    for low, high in zip(edges[:-1], edges[1:]):
        x, y = _links(sets[low:high], percent)
        label = np.arange(high - low)
        while True:
            before = label.copy()
            np.minimum.at(label, y, before[x])
            np.minimum.at(label, x, label[y])
            if (before == label).all():
                break
        moved = np.flatnonzero(label != np.arange(high - low))
        node.append(ids[low:high][moved])
        root.append(ids[low:high][label[moved]])
    return pa.table({"node": np.concatenate(node), "root": np.concatenate(root)})


def _confirmed(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, root`` edges that join all documents of a cluster which links connect.

    A cluster within one block is compared in full. In a larger one each block meets
    a few guides that are the same for all its blocks, which joins nearly all of the
    cluster by work in proportion to it. Only documents still apart from the largest
    part meet the whole cluster afterwards.
    """
    spot = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / BLOCK_DOCS)).cast("int")

    # Texts of clustered documents are looked up once; the rest of the corpus stays where it is.
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    texts = stored(docs.select("doc_id", "text").join(members, "doc_id"))

    def compared(placed: DataFrame) -> DataFrame:
        return (texts.join(placed, ["doc_id", "cluster"]).groupBy("task", "low", "high")
                .applyInArrow(lambda t: _confirm(t.select(["doc_id", "text", "cluster"]), size,
                                                 percent), "node long, root long"))

    # One row per large cluster: few, but broadcast only after a look at their number.
    sizes = stored(members.groupBy("cluster").agg(blocks(F.count("*")).alias("blocks"))
                   .where("blocks > 1"))
    light = F.broadcast if sizes.count() <= MAX_BROADCAST_ROWS else lambda rows: rows
    small = members.join(light(sizes), "cluster", "left_anti")
    large = members.join(light(sizes), "cluster")
    # Small clusters share a task by hash.
    bundles = max(1, clusters.count() // BLOCK_DOCS)
    shared = small.select("doc_id", "cluster", F.lit(-1).cast("long").alias("task"),
                          F.lit(0).alias("low"),
                          F.pmod(F.xxhash64("cluster"), F.lit(bundles)).cast("int").alias("high"))
    drawn = Window.partitionBy("cluster").orderBy(F.xxhash64(F.lit("guide"), "doc_id"))
    guides = (large.withColumn("drawn", F.row_number().over(drawn)).where(F.col("drawn") <= GUIDES)
              .select("doc_id", "cluster", spread(F.col("blocks")).alias("low"),
                      spot(F.col("blocks")).alias("own")).where("low <> own").drop("own"))
    own = large.select("doc_id", "cluster", spot(F.col("blocks")).alias("low")).unionByName(guides)
    first = stored(compared(shared.unionByName(own.select(
        "doc_id", "cluster", F.col("cluster").alias("task"), "low", F.lit(0).alias("high")))))

    found = smallest_reachable(first, "node", "root").withColumnRenamed("node", "doc_id")
    parts = large.join(found, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    largest = (parts.groupBy("cluster", "part").count().groupBy("cluster")
               .agg(F.max_by("part", F.struct("count", "part")).alias("largest"),
                    blocks(F.sum("count") - F.max("count")).alias("apart"),
                    (F.count("*") > 1).alias("open")).where("open"))
    parts = parts.join(light(largest), "cluster").select("doc_id", "cluster", "blocks", "apart",
                                                  (F.col("part") != F.col("largest")).alias("alone"))
    rows = parts.select("doc_id", "cluster", spot(F.col("blocks")).alias("low"),
                        spread(F.col("apart")).alias("high"))
    columns = parts.where("alone").select("doc_id", "cluster", spread(F.col("blocks")).alias("low"),
                                          spot(F.col("apart")).alias("high"))
    rest = rows.unionByName(columns).distinct().withColumn("task", F.col("cluster"))
    return first.unionByName(compared(rest))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component`` of every document.

    Two documents are linked when the intersection of their sets of lower-cased
    word shingles is at least ``percent`` of the union; ``component`` is the
    smallest id reachable by links. Texts without words have no shingles and
    link with nothing. ``doc_id`` must be a unique integer.
    """
    ship_package(docs.sparkSession)
    summary = stored(_summaries(docs, shingle_words))
    full = summary.where("n_shingles > 0")
    classes = full.groupBy("digest").agg(F.min("doc_id").alias("class"))
    nodes = full.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
    posts = nodes.select("doc_id", F.explode("coordinates").alias("post"))
    leaders = (posts.groupBy("post").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("post", "leader"))
    met = stored(posts.join(leaders, "post").where("doc_id <> leader")
                 .select("doc_id", "leader").distinct())

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32)
                    .reshape(-1, VALUES) for k in (2, 3))
            keep = pa.array((a == b).mean(1) >= percent / 200)
            yield pa.record_batch({"doc_id": batch.column(0), "leader": batch.column(1)}).filter(keep)

    own = nodes.select("doc_id", "signature")
    others = own.select(F.col("doc_id").alias("first"), F.col("signature").alias("other"))
    # The leader of a large group meets many documents; those are spread over tasks.
    loose = (salted_join(met, others, F.col("leader"), F.col("first")).join(own, "doc_id")
             .select("doc_id", "leader", "signature", "other")
             .mapInArrow(similar, "doc_id long, leader long"))
    clusters = stored(smallest_reachable(loose, "doc_id", "leader"))
    confirmed = _confirmed(docs, clusters, shingle_words, percent)
    component = smallest_reachable(confirmed, "node", "root")
    grouped = (classes.join(component.withColumnRenamed("node", "class"), "class", "left")
               .select("digest", F.coalesce("component", "class").alias("component")))
    return (summary.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest"))
                           .alias("digest")).join(grouped, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles; the smallest id is kept."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=4).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"))
