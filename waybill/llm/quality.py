"""Quality scores from random-indexing word vectors and a small neural network.

Every token owns a fixed sparse random index vector; its word vector sums the
index vectors of its neighbours over all texts of the corpus. A document is the mean
word vector of its tokens beside the mean of their own index vectors. A
two-layer network reads that, and one temperature, fitted on rows the network
did not see, calibrates its probabilities. Tokens are the words themselves and
their shapes (runs of capitals, letters, digits and each sign), so an unseen
word still says how it is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import read, remainder, sample_labelled
from waybill.llm.words import Words, hash_words, range_hashes, row_slices, text_bytes
from waybill.session import ship_package

DIMENSIONS = 64
#: Words share this many vectors by hash, which bounds the model's size.
SLOTS = 1 << 15
_NONZERO = 4
#: Words whose vectors are held at a time, so that a text of any length fits in memory.
_WORDS_AT_ONCE = 1 << 16

_KIND = np.arange(256, dtype=np.uint8)
_KIND[48:58] = ord("0")
_KIND[65:91] = ord("A")
_KIND[97:123] = ord("a")
_KIND[128:] = ord("a")


def shapes(words: Words) -> np.ndarray:
    """Hash of each word's shape: its kinds of characters with repeats collapsed."""
    kind = _KIND[words.data]
    fresh = np.ones(len(kind), bool)
    fresh[1:] = kind[1:] != kind[:-1]
    fresh[words.starts] = True
    place = np.concatenate([[0], np.cumsum(fresh)])
    return range_hashes(kind[fresh], place[words.starts], place[words.ends])


def index_vectors() -> np.ndarray:
    """The fixed sparse index vectors: a few entries of plus or minus one per slot."""
    random = np.random.default_rng(11)
    table = np.zeros((SLOTS, DIMENSIONS), np.float32)
    at = random.integers(0, DIMENSIONS, (SLOTS, _NONZERO))
    np.add.at(table, (np.arange(SLOTS)[:, None], at),
              random.choice(np.float32([-1, 1]), (SLOTS, _NONZERO)))
    return table


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, shape slots and row of every word."""
    words = hash_words(column)
    size = np.uint64(SLOTS)
    return ((words.hashes % size).astype(np.int32), (shapes(words) % size).astype(np.int32),
            words.row_of_word())


def neighbour_sums(column: pa.Array, index: np.ndarray) -> np.ndarray:
    """Per slot, the summed index vectors of the words and shapes up to two places away."""
    word, shape, row = tokens(column)
    total = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for low in range(0, len(row), _WORDS_AT_ONCE):
        high = min(len(row), low + _WORDS_AT_ONCE)
        # Two words more on each side, whose own sums belong to the next ranges.
        begin, end = max(0, low - 2), min(len(row), high + 2)
        own, text = index[word[begin:end]] + index[shape[begin:end]], row[begin:end]
        around = np.zeros_like(own)
        for gap in (1, 2):
            same = (text[gap:] == text[:-gap])[:, None]
            around[:-gap] += own[gap:] * same
            around[gap:] += own[:-gap] * same
        around = around[low - begin:high - begin]
        for slots in (word[low:high], shape[low:high]):
            order = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[order], return_index=True)
            total[used] += np.add.reduceat(around[order], first)
    return total


def pooled(column: pa.Array, index: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One row of features per text; a text without words is all zeros."""
    word, shape, row = tokens(column)
    out = np.zeros((len(column), 3 * DIMENSIONS + 1), np.float32)
    count = np.bincount(row, minlength=len(column))
    used = np.flatnonzero(count)
    if len(used):
        first = np.searchsorted(row, used)
        for k, (table, slots) in enumerate(((context, word), (context, shape), (index, shape))):
            for low in range(0, len(used), 256):
                high = min(len(used), low + 256)
                begin, end = first[low], first[high] if high < len(used) else len(row)
                out[used[low:high], k * DIMENSIONS:(k + 1) * DIMENSIONS] = np.add.reduceat(
                    table[slots[begin:end]], first[low:high] - begin) / count[used[low:high], None]
        out[:, -1] = np.log1p(count) / 10
    return out


@dataclass(frozen=True)
class Network:
    """Context vectors and the two layers; ``temperature`` divides the last logit."""

    context: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.append((x - self.mean) / self.spread, np.ones((len(x), 1)), 1)
        return np.append(np.tanh(x @ self.hidden), np.ones((len(x), 1)), 1) @ self.out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, context: np.ndarray, width: int = 24,
                steps: int = 1500) -> Network:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    random = np.random.default_rng(3)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    hidden = random.normal(0, (x.shape[1] + 1) ** -0.5, (x.shape[1] + 1, width))
    out = np.append(random.normal(0, width ** -0.5, width), 0.0)
    order = random.permutation(len(y))
    held, seen = order[:len(y) // 5], order[len(y) // 5:]
    z = np.append((x - mean) / spread, np.ones((len(x), 1)), 1)
    moments = [np.zeros_like(p) for p in (hidden, out, hidden, out)]
    for step in range(1, steps + 1):
        batch = random.choice(seen, min(256, len(seen)), replace=False)
        h = np.tanh(z[batch] @ hidden)
        top = np.append(h, np.ones((len(batch), 1)), 1)
        error = (1 / (1 + np.exp(-np.clip(top @ out, -30, 30))) - y[batch]) / len(batch)
        grads = (z[batch].T @ (error[:, None] * out[:-1] * (1 - h * h)) + 1e-4 * hidden,
                 top.T @ error + 1e-4 * out)
        for k, (value, grad) in enumerate(zip((hidden, out), grads)):
            moments[k] += 0.1 * (grad - moments[k])
            moments[k + 2] += 0.01 * (grad * grad - moments[k + 2])
            value -= (0.01 * moments[k] / (1 - 0.9 ** step)
                      / (np.sqrt(moments[k + 2] / (1 - 0.99 ** step)) + 1e-8))
    network = Network(context, mean, spread, hidden, out, 1.0)
    if not len(held):
        return network
    logits, target = network.logits(x[held]), y[held]
    options = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, -np.where(target == 1, 1, -1) * logits / t).mean() for t in options]
    return Network(context, mean, spread, hidden, out, float(options[int(np.argmin(loss))]))


def fit(docs: DataFrame, labels: DataFrame, label: str,
        max_train_docs: int = 8_000) -> Network | None:
    """Fit on about ``max_train_docs`` labelled documents; None without any.

    Word vectors need no labels and are summed over all of ``docs``.
    """
    ship_package(docs.sparkSession)
    train, known = sample_labelled(docs, labels, label, max_train_docs)
    if not known:
        return None
    train = train.select("doc_id", "text", F.col("label").cast("double").alias("label"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((SLOTS, DIMENSIONS), np.float32)
        for batch in batches:
            for low, high in row_slices(text_bytes(batch.column(0))[1]):
                total += neighbour_sums(batch.column(0).slice(low, high - low), index)
        used = np.flatnonzero(total.any(1))
        yield pa.record_batch({"slot": used, "vector": pa.FixedSizeListArray.from_arrays(
            pa.array(total[used].ravel()), DIMENSIONS).cast(pa.list_(pa.float32()))})

    # A fixed number of vectors of fixed length, whatever the corpus.
    sums = (docs.select("text").mapInArrow(summed, "slot long, vector array<float>")
            .groupBy("slot").agg(*[F.sum(F.col("vector")[k]).alias(f"v{k}")
                                   for k in range(DIMENSIONS)]).toPandas())
    context = np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors = sums.drop(columns="slot").to_numpy(np.float32)
    context[sums["slot"]] = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)
    shared = docs.sparkSession.sparkContext.broadcast(context)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors()
        for batch in batches:
            x = pooled(batch.column(1), index, shared.value)
            yield pa.record_batch({
                "doc_id": batch.column(0), "label": batch.column(2),
                "x": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
                .cast(pa.list_(pa.float32()))})

    rows = (train.mapInArrow(featured, "doc_id long, label double, x array<float>")
            .toPandas().sort_values("doc_id"))
    if rows.empty:  # no document has a label
        return None
    return fit_network(np.stack(rows["x"]), rows["label"].to_numpy(), context)


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score`` of every document; NULL and empty texts count as wordless.

    Without a network nothing was learned and every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if network is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors()
        for batch in batches:
            for low, high in row_slices(text_bytes(batch.column(1))[1]):
                x = pooled(batch.column(1).slice(low, high - low), index, shared.value.context)
                yield pa.record_batch({"doc_id": batch.column(0).slice(low, high - low),
                                       "score": shared.value.probabilities(x)})

    return docs.mapInArrow(scored, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; rows whose id hash is 1 modulo 3 are never learned from."""
    docs = read(spark, folder, "documents")
    learned = read(spark, folder, "labels").where(remainder("doc_id", 3) != 1)
    return score(docs, fit(docs, learned, "quality")).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
