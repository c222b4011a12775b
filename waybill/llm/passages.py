"""Remove passages that an earlier document already holds.

A window is a run of consecutive words. A window that also starts in a document
with a smaller id marks its words for removal. The work goes in three passes
over blocks of documents of bounded size:

1. Every window owns an anchor, the smallest hash among its short word runs.
   Equal windows have equal anchors, so only windows whose anchor recurs in
   another document can recur themselves.
2. The windows with recurring anchors are compared across blocks, which
   confirms the recurring ones and finds the first document of each.
3. Each block compiles its confirmed phrases into an Aho-Corasick automaton of
   its own and streams its documents through it to locate every occurrence.

Between passes a block exchanges one row per distinct anchor or window, however
often the block repeats it, so a passage that half of all documents share costs
one row a block.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import read, with_blocks
from waybill.llm.words import Words, hash_words, join_words
from waybill.session import ship_package

ANCHOR_WORDS = 7
#: Characters per word in the automata, and bits in each.
CODE, CODE_BITS = 6, 6


def _anchored(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window."""
    short = min(ANCHOR_WORDS, size)
    first, hashes = words.windows(short)
    run = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    run[first] = hashes
    starts = np.flatnonzero(np.arange(len(run)) + size <= np.repeat(words.rows[1:],
                                                                    np.diff(words.rows)))
    anchor = run[starts] if len(starts) else np.empty(0, np.uint64)
    for k in range(1, size - short + 1):
        anchor = np.minimum(anchor, run[starts + k])
    return starts, anchor


def _spans(keys: np.ndarray, ids: np.ndarray, block: int, name: str) -> pa.Table:
    """Every distinct key of a block, its smallest document and whether ``several`` hold it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    edge = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) if len(keys) else np.empty(0, int)
    start = np.append(0, edge[:-1] + 1)[:len(edge)]
    return pa.table({name: keys[edge].view(np.int64), "block": np.full(len(edge), block, np.int32),
                     "low": ids[start], "several": ids[start] != ids[edge]})


def _block(docs: pa.Table) -> tuple[np.ndarray, pa.Array, int]:
    """Ids and texts of a block by growing id, and the block's number."""
    docs = docs.combine_chunks().sort_by("doc_id")
    if not len(docs):
        return np.empty(0, np.int64), pa.array([], pa.string()), 0
    return docs["doc_id"].to_numpy(), pa.concat_arrays(docs["text"].chunks), docs["block"][0].as_py()


def _anchors(docs: pa.Table, size: int) -> pa.Table:
    ids, text, block = _block(docs)
    words = hash_words(text)
    starts, anchor = _anchored(words, size)
    # Blocks share no document, so an anchor's documents need not travel with it.
    return _spans(anchor, ids[words.row_of_word()[starts]], block, "anchor").drop(["low"])


def _windows(docs: pa.Table, shared: pa.Table, size: int) -> pa.Table:
    ids, text, block = _block(docs)
    words = hash_words(text)
    starts, anchor = _anchored(words, size)
    recurs = np.isin(anchor, shared["anchor"].to_numpy().view(np.uint64))
    _, hashes = words.windows(size)
    return _spans(hashes[recurs], ids[words.row_of_word()[starts[recurs]]], block, "window")


def _coded(hashes: np.ndarray) -> str:
    """Words as text of ``CODE`` characters each.

    Every place has a small alphabet of its own: matches stay aligned with words, and
    no state of an automaton has many branches to search through.
    """
    places = np.arange(CODE, dtype=np.uint64)
    parts = (hashes[:, None] >> (places * np.uint64(CODE_BITS))) & np.uint64((1 << CODE_BITS) - 1)
    codes = (parts + (places << np.uint64(CODE_BITS)) + np.uint64(0x100)).astype(np.uint32)
    return codes.ravel().tobytes().decode("utf-32-le")


def _removed(words: Words, ids: np.ndarray, window: np.ndarray, first: np.ndarray,
             size: int) -> np.ndarray:
    """Which words of a block an earlier document's window covers."""
    removed = np.zeros(len(words.hashes) + 1, np.int32)
    order = np.argsort(window)
    window, first = window[order], first[order]
    starts, hashes = words.windows(size)
    if not len(window) or not len(starts):
        return removed[:-1] > 0
    place = np.minimum(np.searchsorted(window, hashes), len(window) - 1)
    row = words.row_of_word()
    repeat = (window[place] == hashes) & (first[place] < ids[row[starts]])
    # Phrases that tile each run of repeated windows cover the same words as all of them.
    at, owner = starts[repeat], first[place[repeat]]
    begins = np.append(True, np.diff(at) != 1)
    run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0)) if len(at) else at
    tile = ((np.arange(len(at)) - run) % size == 0) | np.append(begins[1:], True)[:len(at)]
    text = _coded(words.hashes)
    automaton = ahocorasick.Automaton()
    for start, low in zip((CODE * at[tile]).tolist(), owner[tile].tolist()):
        automaton.add_word(text[start:start + CODE * size], low)
    if not len(automaton):
        return removed[:-1] > 0
    automaton.make_automaton()
    ends, limits = [], []
    bounds = (CODE * words.rows).tolist()
    for doc_id, begin, end in zip(ids.tolist(), bounds, bounds[1:]):
        if end - begin >= CODE * size:
            found = [last for last, low in automaton.iter(text[begin:end]) if low < doc_id]
            if found:
                ends += found
                limits.append((begin, len(found)))
    if ends:
        begin, count = np.array(limits).T
        last = (np.array(ends) + np.repeat(begin, count)) // CODE + 1
        np.add.at(removed, last - size, 1)
        np.add.at(removed, last, -1)
    return np.cumsum(removed[:-1]) > 0


def _kept(docs: pa.Table, confirmed: pa.Table, size: int) -> pa.Table:
    ids, text, _ = _block(docs)
    words = hash_words(text)
    removed = _removed(words, ids, confirmed["window"].to_numpy().view(np.uint64),
                       confirmed["first"].to_numpy(), size)
    total = np.concatenate([[0], np.cumsum(removed)])[words.rows]
    return pa.table({"doc_id": ids, "n_words": np.diff(words.rows), "n_removed": np.diff(total),
                     "kept_text": join_words(words, ~removed)})


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    ``kept_text`` joins the kept words with single spaces; it is empty for NULL
    texts. Windows are judged on the texts as given, not on what is left of
    them. ``doc_id`` must be a unique integer.
    """
    ship_package(docs.sparkSession)
    blocks = with_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def beside(other: DataFrame, step, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(other.groupBy("block")).applyInArrow(
            lambda a, b: step(a, b, window_words), schema)

    anchors = blocks.groupBy("block").applyInArrow(
        lambda t: _anchors(t, window_words), "anchor long, block int, several boolean")
    blocks_with = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    shared = (anchors.withColumn("_blocks", blocks_with).where("several or _blocks > 1")
              .select(F.col("block").alias("block"), "anchor"))
    windows = beside(shared, _windows, "window long, block int, low long, several boolean")
    first = F.min("low").over(Window.partitionBy("window"))
    confirmed = (windows.withColumn("first", first).where("several or first < low")
                 .select(F.col("block").alias("block"), "window", "first"))
    return beside(confirmed, _kept,
                  "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as word counts and the digest of the kept words."""
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
