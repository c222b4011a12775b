"""Periodic runs of words: stretches in which the same few words come round again.

A run of period p repeats its own text p words later, so it shows up as a maximal
pair: two positions whose texts agree up to a length l and differ before and after
it. The tree of common-prefix intervals of the sorted suffixes yields the maximal
pairs bottom-up, and a pair that is at most l words apart is a run as it stands:
its start, length and period are known without extending anything.

Each interval keeps its positions in text order with the word on their left. The
pair with the smallest period is always made by neighbours in that order, so a
merge looks only at the places where two lists interlock.

Texts are sorted together in numpy, a few megabytes at a time. Only positions whose next few
words occur again in the same text can belong to a run, and only those enter a tree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.llm.words import (Words, hash_words, join_words, range_hashes, row_slices,
                               text_bytes)
from waybill.session import ship_package

MIN_WORDS = 12
#: Text handled at a time, one document at least, which bounds the working memory of a task.
SLICE_BYTES = 2 << 20

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _repeated(words: Words, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words that occur again in the same row."""
    first, hashes = words.windows(size)
    row = words.row_of_word()[first]
    order = np.lexsort((hashes, row))
    same = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    return np.sort(first[order[again]])


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Place of the first equal entry for every entry of sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def sort_suffixes(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions ordered by row and then by all words that follow in the row.

    Words compare by hash. Prefixes double in length each time, and positions
    that are already told apart from all others are not sorted again.
    """
    n = len(hashes)
    order = np.lexsort((hashes, row))
    rank = np.empty(n, np.int64)
    rank[order] = _heads(row[order], hashes[order])
    last = np.searchsorted(row, row, "right")
    step = 1
    while True:
        place = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = place[1:] == place[:-1]
        tied[:-1] |= tied[1:].copy()
        open_ = np.flatnonzero(tied)
        if not len(open_):
            return order
        some = order[open_]
        after = np.full(len(some), -1, np.int64)
        inside = some + step < last[some]
        after[inside] = rank[some[inside] + step]
        again = np.lexsort((after, rank[some]))
        order[open_] = some[again]
        rank[some[again]] = open_[_heads(rank[some[again]], after[again])]
        step *= 2


def common_words(hashes: np.ndarray, last: np.ndarray, a: np.ndarray,
                 b: np.ndarray) -> np.ndarray:
    """Number of equal words from ``a`` and from ``b`` on, up to the end of their row."""
    low, high = np.zeros(len(a), np.int64), last - np.maximum(a, b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        bounds = np.concatenate([a, b])
        found = range_hashes(hashes, bounds, bounds + np.tile(middle, 2))
        same = found[:len(a)] == found[len(a):]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def maximal_pairs(order: list[int], common: list[int], left: list[int]) -> Iterator[tuple]:
    """``(first, distance, length)`` of maximal pairs at most their length apart.

    ``order`` lists sorted suffixes, ``common`` the words each shares with the one
    before it (0 starts a new tree), and ``left`` the word before each position.
    """
    open_: list[list[int]] = []
    depths: list[int] = []
    for suffix, shared in zip([*order, -1], [*common, 0]):
        while depths and depths[-1] >= shared and len(open_) > 1:
            length = depths.pop()
            small, large = open_.pop(), open_.pop()
            if len(small) > len(large):
                small, large = large, small
            for at in small:
                place = bisect_left(large, at)
                if place < len(large):
                    other = large[place]
                    if other - at <= length and left[at] != left[other]:
                        yield at, other - at, length
                if place:
                    other = large[place - 1]
                    if at - other <= length and left[at] != left[other]:
                        yield other, at - other, length
            if len(small) == 1:
                large.insert(place, small[0])
            else:
                large += small
                large.sort()
            open_.append(large)
        if not shared:
            open_.clear()
            depths.clear()
        else:
            depths.append(shared)
        open_.append([suffix])


def find_runs(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """``row, start, length, period`` of every run, by row, start and period.

    ``start`` counts words within the row.
    """
    nothing = (np.empty(0, np.int64),) * 4
    # A run of n words agrees with itself over n / 2 words at least, one period on.
    size = (min_words + 1) // 2
    some = _repeated(words, size)
    if not len(some):
        return nothing
    all_rows = words.row_of_word()
    chosen = np.concatenate([np.arange(*words.rows[r:r + 2]) for r in np.unique(all_rows[some])])
    hashes, row = words.hashes[chosen], all_rows[chosen]
    wanted = np.isin(chosen, some, assume_unique=True)
    order = sort_suffixes(row, hashes)
    order = order[wanted[order]]
    last = np.searchsorted(row, row, "right")
    shared = np.zeros(len(order), np.int64)
    same = np.flatnonzero(row[order][1:] == row[order][:-1]) + 1
    a, b = order[same - 1], order[same]
    shared[same] = common_words(hashes, last[a], a, b)
    shared[shared < size] = 0
    # The word on the left as a number, or one of its own at the start of a row.
    left = np.empty(len(hashes), np.int64)
    left[1:] = np.unique(hashes, return_inverse=True)[1][:-1]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    left[starts] = -1 - starts
    pairs = list(maximal_pairs(order.tolist(), shared.tolist(), left.tolist()))
    if not pairs:
        return nothing
    first, distance, length = np.array(pairs, np.int64).T
    row, start = row[first], chosen[first] - words.rows[row[first]]
    length, period = length + distance, distance
    keep = length >= min_words
    row, start, length, period = (x[keep] for x in (row, start, length, period))
    # One stretch shows up under each multiple of its period; the smallest counts.
    order = np.lexsort((period, length, start, row))
    stretch = np.stack([row, start, length])[:, order]
    first = np.ones(len(order), bool)
    first[1:] = (stretch[:, 1:] != stretch[:, :-1]).any(0)
    order = order[first]
    order = order[np.lexsort((period[order], start[order], row[order]))]
    return row[order], start[order], length[order], period[order]


def _collapse(column: pa.Array, min_words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    words = hash_words(column)
    row, start, length, period = find_runs(words, min_words)
    dropped = np.zeros(len(words.hashes) + 1, np.int64)
    first = words.rows[row] + start
    np.add.at(dropped, first + period, 1)
    np.add.at(dropped, first + length, -1)
    keep = np.cumsum(dropped)[:-1] == 0
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(len(column) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)],
                                   ["start", "length", "period"]))
    return pa.array(np.diff(words.rows)), runs, join_words(words, keep)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed_text`` of every document.

    ``runs`` lists ``start, length, period`` in words, by start and period: each
    longest stretch of at least ``min_words`` words that holds its smallest
    period twice or more. The collapsed text keeps one period of every run, its
    words joined by single spaces. NULL and empty texts have no words, no runs and
    an empty collapsed text. Each row is treated on its own, whatever its id.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(text_bytes(batch.column(1))[1], SLICE_BYTES):
                part = batch.slice(first, last - first)
                n_words, runs, text = _collapse(part.column(1), min_words)
                yield pa.record_batch({"doc_id": part.column(0), "n_words": n_words,
                                       "runs": runs, "collapsed_text": text})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)),
                           T.StructField("collapsed_text", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run, and digests of runs and collapsed text.

    Among longest runs the one that starts first counts, then the one with the
    smallest period. ``exponent_milli`` is the run's length in thousandths of its period.
    """
    found = collapse_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    rows = found.withColumn("best", best)
    length = -F.col("best.shorter")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        length.alias("length"), F.col("best.period").alias("period"),
        F.expr("(-best.shorter * 1000) div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
