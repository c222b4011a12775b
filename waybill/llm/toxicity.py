"""Toxicity scores from a sparse linear model over hashed word n-grams.

Features are single words, neighbouring pairs and pairs that skip one word,
hashed into a fixed number of slots. Follow-the-regularised-leader (proximal)
gives each slot its own learning rate, and its L1 term leaves most weights at
exactly zero, so the model that is sent to the executors stays small. Shards of
a bounded labelled sample are fitted in parallel and their weights averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import read, remainder, sample_labelled
from waybill.llm.words import hash_words, mix, row_slices, text_bytes
from waybill.session import ship_package

SLOTS = 1 << 20


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of each row, and each row's bounds among them."""
    words = hash_words(column, lower=True)
    h, row = words.hashes, words.row_of_word()
    slots, rows = [mix(h)], [row]
    for gap in (1, 2):
        together = row[gap:] == row[:-gap]
        pair = h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] ^ (h[gap:] >> np.uint64(29)))
        slots.append(mix(pair[together]))
        rows.append(row[gap:][together])
    key = (np.concatenate(rows).astype(np.uint64) * np.uint64(SLOTS)
           + np.concatenate(slots) % np.uint64(SLOTS))
    key = np.unique(key)
    return ((key % np.uint64(SLOTS)).astype(np.int64),
            np.searchsorted(key, np.arange(len(column) + 1, dtype=np.uint64) * np.uint64(SLOTS)))


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 6


def fit_ftrl(slots: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
             settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Weights of a logistic regression; the last one is the intercept."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(i: np.ndarray | slice, l1: float) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for r in order.permutation(len(labels)):
            i = np.append(slots[bounds[r]:bounds[r + 1]], SLOTS)
            w = weights(i, settings.l1)
            p = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30)))
            g = p - labels[r]
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(slice(None), settings.l1)


def _fit_shard(shard: pa.Table) -> pa.Table:
    shard = shard.combine_chunks().sort_by("doc_id")
    slots, bounds = features(pa.concat_arrays(shard["text"].chunks))
    w = fit_ftrl(slots, bounds, shard["label"].to_numpy())
    used = np.flatnonzero(w)
    return pa.table({"slot": used, "weight": w[used]})


def fit(docs: DataFrame, labels: DataFrame, label: str, max_train_docs: int = 12_000,
        shard_docs: int = 4_000) -> dict[int, float]:
    """Averaged sparse weights by slot, from at most about ``max_train_docs`` documents."""
    ship_package(docs.sparkSession)
    train, known = sample_labelled(docs, labels, label, max_train_docs)
    shards = max(1, known // shard_docs)
    train = (train.select("doc_id", "text", F.col("label").cast("double").alias("label"))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))))
    fitted = train.groupBy("shard").applyInArrow(_fit_shard, "slot long, weight double")
    # One row for each slot at most.
    total = fitted.groupBy("slot").agg(F.sum("weight").alias("weight")).toPandas()
    return dict(zip(total["slot"].tolist(), (total["weight"] / shards).tolist()))


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    NULL and empty texts get the score of the intercept; without any weights
    nothing was learned and every score is 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.array(list(weights), np.int64), np.array(list(weights.values()))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.zeros(SLOTS + 1)
        w[shared.value[0]] = shared.value[1]
        for batch in batches:
            text = batch.column(1)
            for first, last in row_slices(text_bytes(text)[1]):
                slots, bounds = features(text.slice(first, last - first))
                total = np.concatenate([[0.0], np.cumsum(w[slots])])
                raw = total[bounds[1:]] - total[bounds[:-1]] + w[SLOTS]
                p = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, last - first),
                                       "score": p if weights_known else np.zeros(len(p))})

    weights_known = bool(weights)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; rows whose id hash is 2 modulo 4 are never learned from."""
    docs = read(spark, folder, "documents")
    learned = read(spark, folder, "labels").where(remainder("doc_id", 4) != 2)
    return score(docs, fit(docs, learned, "toxic")).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
