"""Score texts by context-tree weighting over bytes.

Each byte is eight binary choices. For every choice, a tree of contexts (the
bytes before it, nearest first) holds Krichevsky-Trofimov estimates at all
depths, and weighting mixes them by how well each depth has predicted the
training texts. The sum over a text's bytes is its code length.

Branches of the tree are built from their deepest contexts upwards and resolved
from the root downwards, each in a task of its own. Blocks of documents exchange
one row per distinct byte string or word with them, so nothing that grows with
the corpus is held in one place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import read, remainder, stored, with_blocks
from waybill.llm.words import _LOWER, hash_words, row_slices, text_bytes
from waybill.session import ship_package

#: Bytes of context at most.
DEPTH = 5
#: Bytes of the word before that a context may reach into.
TAIL = 2
#: Ends every text, and stands before its first byte; UTF-8 never holds it.
_END = 0xFF
_END_WORD = -1


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the lower-cased texts behind its context, and each text's bounds.

    Context reaches back over the word's own start by a few bytes at most, and is
    0 beyond that. A text's bytes are followed by one end mark; its first byte has end marks
    as context. Context and byte are packed into one number.
    """
    data, bounds = text_bytes(column)
    rows = len(bounds) - 1
    sizes = np.diff(bounds) + DEPTH + 1
    begin = np.cumsum(sizes) - sizes
    padded = np.full(int(sizes.sum()), _END, np.uint64)
    padded[np.arange(len(data)) + np.repeat(begin + DEPTH - bounds[:-1], np.diff(bounds))] = _LOWER[data]
    place = np.arange(len(padded))
    gap = np.maximum.accumulate(np.where(np.isin(padded, (0x20, 0x0A, _END)), place, 0))
    reach = (place[1:] - gap[:-1])[DEPTH - 1:] + TAIL
    packed = np.zeros(max(0, len(padded) - DEPTH), np.uint64)
    for k in range(DEPTH, -1, -1):
        byte = padded[DEPTH - k:len(padded) - k]
        packed = (packed << np.uint64(8)) | np.where(reach >= k, byte, np.uint64(0))
    own = np.ones(len(packed), bool)
    for k in range(DEPTH):
        own[begin[1:] - 1 - k] = False
    return packed[own].view(np.int64), bounds + np.arange(rows + 1)


def _counted(docs: pa.Table) -> pa.Table:
    """Distinct words and byte strings of a block, with how often training texts have them."""
    docs = docs.combine_chunks()
    text, train = pa.concat_arrays(docs["text"].chunks), docs["train"].to_numpy()
    keys, counts, kinds = [], [], []
    words = hash_words(text, lower=True)
    seen, place = np.unique(words.hashes.view(np.int64), return_inverse=True)
    keys.append(np.append(seen, _END_WORD))
    counts.append(np.append(np.bincount(place, train[words.row_of_word()], len(seen)), train.sum()))
    kinds.append(np.zeros(len(seen) + 1, np.int8))
    parts = []
    for low, high in row_slices(text_bytes(text)[1]):
        strings, bounds = _strings(text.slice(low, high - low))
        seen, place = np.unique(strings, return_inverse=True)
        parts.append((seen, np.bincount(place, np.repeat(train[low:high], np.diff(bounds)), len(seen))))
    seen, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    keys.append(seen)
    counts.append(np.bincount(place, np.concatenate([n for _, n in parts]), len(seen)))
    kinds.append(np.ones(len(seen), np.int8))
    key = np.concatenate(keys)
    return pa.table({"kind": np.concatenate(kinds), "key": key, "block": np.full(
        len(key), docs["block"][0].as_py(), np.int32), "n": np.concatenate(counts).astype(np.int64)})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, moved up six places."""
    z = x + 6
    series = ((z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * z ** 3))
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that Krichevsky and Trofimov's estimator gives to the counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - math.log(math.pi))


def _next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1.0)


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability with half the weight on longer contexts, and the share that stays here."""
    own = _estimate(zeros, ones)
    return (np.logaddexp(own, below) - math.log(2),
            1 / (1 + np.exp(np.clip(below - own, -700, 700))))


@dataclass
class Level:
    """Contexts of one length with their choices; ``up`` leads to the next shorter context."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stay: np.ndarray
    up: np.ndarray


def _tree(key: np.ndarray, n: np.ndarray) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Levels from the longest contexts to those of two bytes, and each string's choices."""
    byte, step = key & 255, np.arange(8)
    node = (1 << step) | (byte[:, None] >> (8 - step))
    bit = (byte[:, None] >> (7 - step)) & 1
    seen, place = np.unique(((key >> 8 << 8)[:, None] | node).ravel(), return_inverse=True)
    times = np.repeat(n, 8).astype(float)
    ones = np.bincount(place, times * bit.ravel(), len(seen))
    zeros = np.bincount(place, times, len(seen)) - ones
    levels = [Level(seen, zeros, ones, _estimate(zeros, ones), np.ones(len(seen)), place)]
    for depth in range(DEPTH - 1, 1, -1):
        last = levels[-1]
        # Context bytes are packed with the nearest lowest, so a shorter one is a remainder.
        seen, up = np.unique(last.key & ((1 << (8 * depth + 8)) - 1), return_inverse=True)
        zeros, ones, below = (np.bincount(up, v, len(seen))
                              for v in (last.zeros, last.ones, last.weighted))
        last.up = up
        levels.append(Level(seen, zeros, ones, *_weigh(zeros, ones, below), up[:0]))
    return levels, place, bit.ravel()


def string_scores(strings: DataFrame, bundle: int = 100_000) -> DataFrame:
    """``key, value``: log10 probability of the last byte of each string after the others.

    ``strings`` has every string once, with its count ``n`` in the training
    texts; strings that training never had take part with count 0. Contexts
    that share their nearest two bytes are worked on together, and only the
    choices after a single byte, a fixed number, pass through one place.
    """
    bundles = max(1, strings.count() // bundle)
    strings = strings.withColumn("bundle", F.pmod(F.xxhash64(
        F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(bundles)))

    def roots(part: pa.Table) -> pa.Table:
        top = _tree(part["key"].to_numpy(), part["n"].to_numpy())[0][-1]
        return pa.table({"at": top.key & 0xFFFF, "zeros": top.zeros, "ones": top.ones,
                         "below": top.weighted})

    single = (strings.groupBy("bundle")
              .applyInArrow(roots, "at long, zeros double, ones double, below double")
              .groupBy("at").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas())
    table = np.zeros((3, 256 * 256))
    table[:, single["at"]] = single[["zeros", "ones", "below"]].to_numpy().T
    zeros, ones, below = table.reshape(3, 256, 256)
    weighted, stay = _weigh(zeros, ones, below)
    none = zeros.sum(0), ones.sum(0)
    first = _weigh(*none, weighted.sum(0))[1]
    sure = (first * _next_one(*none) + (1 - first) * stay * _next_one(zeros, ones)).ravel()
    rest = ((1 - first) * (1 - stay)).ravel()

    def resolved(part: pa.Table) -> pa.Table:
        key = part["key"].to_numpy()
        levels, place, bit = _tree(key, part["n"].to_numpy())
        p, left = sure[levels[-1].key & 0xFFFF], rest[levels[-1].key & 0xFFFF]
        for depth, level in enumerate(reversed(levels)):
            if depth:
                p, left = p[level.up], left[level.up]
            p = p + left * level.stay * _next_one(level.zeros, level.ones)
            left = left * (1 - level.stay)
        chance = np.where(bit == 1, p[place], 1 - p[place])
        # Single precision is enough for one byte, and travels in half the space.
        value = np.log10(chance).reshape(-1, 8).sum(1).astype(np.float32)
        return pa.table({"key": key, "value": value.astype(float)})

    return strings.groupBy("bundle").applyInArrow(resolved, "key long, value double")


def _scored(docs: pa.Table, known: pa.Table) -> pa.Table:
    docs = docs.combine_chunks()
    text = pa.concat_arrays(docs["text"].chunks)
    kind, key, value = (known[c].to_numpy() for c in ("kind", "key", "value"))
    order = np.lexsort((key, kind))
    key, value = key[order], value[order]
    split = int((kind == 0).sum())
    words = hash_words(text, lower=True)
    row = words.row_of_word()
    count = value[np.searchsorted(key[:split], words.hashes.view(np.int64))]
    end = value[np.searchsorted(key[:split], _END_WORD)]
    rows = len(text)
    base = np.bincount(row, np.log10(count + 1), rows) + np.log10(end + 1)
    seen = np.bincount(row, count > 0, rows) + (end > 0)
    score = []
    for low, high in row_slices(text_bytes(text)[1]):
        strings, bounds = _strings(text.slice(low, high - low))
        own = value[split + np.searchsorted(key[split:], strings)]
        score.append(np.add.reduceat(own, bounds[:-1]))
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": np.diff(words.rows) + 1,
                     "n_known": seen.astype(np.int64), "base": base, "score": np.concatenate(score),
                     "n_bytes": np.diff(text_bytes(text)[1]) + 1})


def code_lengths(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text, by context trees and by single words.

    Learns from the documents where ``train`` holds and scores all of them, A-Z
    lower-cased; NULL is scored as an empty text. Returns ``doc_id, n_tokens,
    n_known, train_tokens, base_score, score, bits_per_byte``: tokens are the
    words and one end, ``base_score`` is the add-one unigram probability of the
    tokens, and ``n_known`` counts those that training has.
    """
    ship_package(docs.sparkSession)
    blocks = with_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                     F.coalesce(train, F.lit(False)).cast("long").alias("train")),
                         12 << 20)
    counts = stored(blocks.groupBy("block").applyInArrow(
        _counted, "kind byte, key long, block int, n long"))
    total = counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))
    words = total.where("kind = 0 and n > 0").agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = words[0] or 0, words[1]
    strings = string_scores(stored(total.where("kind = 1").select("key", "n")))
    same = Window.partitionBy("key")
    returned = (counts.where("kind = 0")
                .select("block", "kind", "key", F.sum("n").over(same).cast("double").alias("value"))
                .unionAll(counts.where("kind = 1").join(strings, "key")
                          .select("block", "kind", "key", "value")))
    return (blocks.groupBy("block").cogroup(returned.groupBy("block"))
            .applyInArrow(_scored, "doc_id long, n_tokens long, n_known long, base double, "
                                   "score double, n_bytes long")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * math.log10(tokens + distinct + 1))
                    .alias("base_score"), "score",
                    (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte")))


def document_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; ids with hash 2 modulo 7 are never learned from."""
    docs = read(spark, folder, "documents")
    return code_lengths(docs, remainder("doc_id", 7) != 2).withColumn(
        "held_out", remainder("doc_id", 7) == 2)
