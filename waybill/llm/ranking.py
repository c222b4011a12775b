"""The exact best documents for each of many text queries.

Documents are scored where they lie: each task builds posting lists of the query
terms for a batch of documents, and a range-maximum table over them. A query
starts with the interval of all documents. The greatest impacts of its terms
inside an interval sum to a bound on every score there, so intervals are opened
best first, split at the document with the greatest impact, and left closed once
their bound falls below the scores already found. Only the best few documents of
a task leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import read
from waybill.llm.words import range_hashes, row_slices, text_bytes, word_bounds
from waybill.session import ship_package

#: Query text that one pass over the documents serves; more queries take more passes.
QUERY_BYTES = 4 << 20
#: Intervals of at most this many documents are scored in full.
NARROW = 512
#: Intervals opened at a time.
OPENED = 64

# Terms consist of ASCII letters, digits and all characters beyond ASCII.
_FOLD = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLD[_low:_high + 1] = np.arange(_low, _high + 1)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, and each row's bounds among them."""
    data, bounds = text_bytes(column)
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in row_slices(bounds):
        part = _FOLD[data[bounds[first]:bounds[last]]]
        edges = bounds[first:last + 1] - bounds[first]
        starts, ends = word_bounds(part, edges)
        hashes.append(range_hashes(part, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, edges)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def occurrences(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(term, row, times)`` of the vocabulary's terms, in that order, and terms per row."""
    hashes, bounds = terms(column)
    rows = len(column)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    row = np.repeat(np.arange(rows), np.diff(bounds))
    pairs, times = np.unique(place[known] * rows + row[known], return_counts=True)
    return pairs // max(rows, 1), pairs % max(rows, 1), times, np.diff(bounds)


class Postings:
    """Impacts of every query term in a batch of documents, with range maxima."""

    def __init__(self, term: np.ndarray, row: np.ndarray, impact: np.ndarray, n_terms: int,
                 n_rows: int):
        self.row, self.impact, self.n_rows = row, impact, n_rows
        self.key = term * n_rows + row
        self.start = np.searchsorted(term, np.arange(n_terms + 1))
        longest = int(np.diff(self.start).max(initial=1))
        # Level j holds, for every posting, the place of the greatest of the 2**j from it on.
        self.levels = np.empty((longest.bit_length(), len(row)), np.int32)
        self.levels[0] = np.arange(len(row))
        for j in range(1, len(self.levels)):
            here, step = self.levels[j - 1], 1 << (j - 1)
            self.levels[j] = here
            later = here[step:]
            np.copyto(self.levels[j, :-step], later, where=impact[later] > impact[here[:-step]])

    def greatest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Place of the greatest impact in each non-empty range of one posting list."""
        level = np.frexp((last - first).astype(float))[1] - 1
        a, b = self.levels[level, first], self.levels[level, last - (1 << level)]
        return np.where(self.impact[b] > self.impact[a], b, a)

    def scores(self, first: np.ndarray, last: np.ndarray,
               repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every document that scores above 0 by its postings in the ranges, and its score."""
        size = (last - first).ravel()
        ends = np.cumsum(size)
        place = np.repeat(first.ravel() - ends + size, size) + np.arange(ends[-1])
        total = np.zeros(self.n_rows, np.int64)
        np.add.at(total, self.row[place], self.impact[place]
                  * np.repeat(np.broadcast_to(repeats, first.shape).ravel(), size))
        rows = np.flatnonzero(total)
        return rows, total[rows]


class Best:
    """The ``k`` highest scores so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.score, self.id = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one cannot enter."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        enters = score >= self.least
        if enters.any():
            score = np.concatenate([self.score, score[enters]])
            ids = np.concatenate([self.id, ids[enters]])
            order = np.lexsort((ids, -score))[:self.k]
            self.score, self.id = score[order], ids[order]


def search(postings: Postings, wanted: np.ndarray, repeats: np.ndarray, ids: np.ndarray,
           best: Best) -> None:
    """Add to ``best`` all documents of the batch that belong there for one query."""
    first, last = postings.start[wanted][None], postings.start[wanted + 1][None]
    low, high = np.zeros(1, np.int64), np.full(1, postings.n_rows)
    bound, split = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting = [low[:0], high[:0], first[:0], last[:0], bound, split]
    while True:
        if len(low):
            some = last > first
            top = np.zeros(first.shape, np.int64)
            place = postings.greatest(first[some], last[some])
            top[some] = postings.impact[place] * np.broadcast_to(repeats, first.shape)[some]
            at = np.zeros(first.shape, np.int64)
            at[some] = postings.row[place]
            split = at[np.arange(len(at)), top.argmax(1)]
            waiting = [np.concatenate(pair) for pair in zip(
                waiting, (low, high, first, last, top.sum(1), split))]
        waiting = [part[waiting[4] >= best.least] for part in waiting]
        if not len(waiting[0]):
            return
        order = np.argsort(-waiting[4], kind="stable")
        low, high, first, last, bound, split = (part[order[:OPENED]] for part in waiting)
        waiting = [part[order[OPENED:]] for part in waiting]
        narrow = high - low <= NARROW
        if narrow.any():
            rows, total = postings.scores(first[narrow], last[narrow], repeats)
            best.add(total, ids[rows])
        low, high, first, last, split = (x[~narrow] for x in (low, high, first, last, split))
        key = wanted * postings.n_rows + split[:, None]
        middle = np.searchsorted(postings.key, key)
        inside = np.minimum(middle, len(postings.key) - 1)
        hit = postings.key[inside] == key
        best.add((postings.impact[inside] * repeats * hit).sum(1), ids[split])
        low, high = np.concatenate([low, split + 1]), np.concatenate([split, high])
        first, last = np.concatenate([first, middle + hit]), np.concatenate([middle, last])


def _rank_chunk(docs: DataFrame, queries: pa.Table, id_type: str, k: int) -> DataFrame:
    hashes, bounds = terms(queries["text"].combine_chunks())
    vocabulary = np.unique(hashes)
    asked = [np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True)
             for a, b in zip(bounds, bounds[1:])]
    keys = queries["id"].combine_chunks()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, total = np.zeros(len(vocabulary), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            term, _, _, lengths = occurrences(batch.column(0), vocabulary)
            df += np.bincount(term, minlength=len(vocabulary))
            total += (lengths > 0).sum(), lengths.sum()
        yield pa.record_batch({"term": np.arange(-2, len(vocabulary)),
                               "n": np.concatenate([total, df])})

    # One row per term of the queries, which QUERY_BYTES bounds, and two totals.
    counts = dict(docs.select("text").mapInArrow(counted, "term long, n long")
                  .groupBy("term").agg(F.sum("n")).collect())
    n_docs, n_terms = counts.get(-2, 0), counts.get(-1, 0)
    df = np.array([counts.get(t, 0) for t in range(len(vocabulary))], float)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    last_id = np.iinfo(np.int64).max

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked]
        for batch in batches:
            term, row, times, lengths = occurrences(batch.column(1), vocabulary)
            if not len(term):
                continue
            length = 25 + 75 * lengths * n_docs // n_terms
            impact = weight[term] * (10 ** 9 * times // (1000 * times + 8 * length[row]))
            postings = Postings(term, row, impact, len(vocabulary), len(batch))
            ids = batch.column(0).fill_null(last_id).to_numpy()
            for (wanted, repeats), found in zip(asked, best):
                if len(wanted):
                    search(postings, wanted, repeats, ids, found)
        query = np.repeat(np.arange(len(best)), [len(b.id) for b in best])
        ids = np.concatenate([b.id for b in best])
        yield pa.record_batch({"query": query, "item_id": keys.take(pa.array(query)),
                               "doc_id": pa.array(ids, mask=ids == last_id),
                               "score": np.concatenate([b.score for b in best])})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        ranked, f"query long, item_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def top_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id",
                  k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each query's ``k`` best documents.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``key`` and ``text``;
    other columns are not read. Scores weigh a term by its rarity and damp its
    repeats by document length. Documents without a term in common do not
    appear, so NULL and empty texts match nothing. Equal scores rank by id, NULL
    ids last. Repeated query rows count once; different texts under one id are
    ranked each on their own. Documents that share an id are ranked separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = queries.select(F.col(key).alias("id"), "text").where("text is not null").distinct()
    id_type = asked.schema["id"].dataType.simpleString()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // QUERY_BYTES))
    results = None
    for chunk in range(chunks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(chunks)) == chunk).toArrow()
        if part.num_rows:
            found = _rank_chunk(docs, part, id_type, k)
            results = found if results is None else results.unionAll(found)
    if results is None:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return results


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return top_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
