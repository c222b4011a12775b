"""Language of a document by unigram piece models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways of cutting it into pieces, found by
a forward pass; pieces never span words, so a document's probability is the
product over its words, and each distinct word is worked out once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import pieces
from waybill.llm.tables import read, remainder, sample_labelled
from waybill.llm.words import hash_words, row_slices, text_bytes
from waybill.session import ship_package

UNDETERMINED = "und"
#: Longer words are cut into spans of this many bytes, each scored on its own.
MAX_WORD_BYTES = 64
#: Keeps forward sums of long words within the range of a double.
_BYTE_SCALE = 32.0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    #: log-free probability of every piece id, one column per language
    probability: np.ndarray


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                vocabulary: pieces.Vocabulary, probability: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, over all its segmentations."""
    order = np.argsort(starts - ends, kind="stable")
    text, first, lengths = pieces.gather(data, starts[order], ends[order], pieces.SPACE)
    out = np.empty((len(order), probability.shape[1]))
    if not len(order):
        return out
    forward = np.zeros((int(lengths[0]) + 1, len(order), probability.shape[1]))
    forward[0] = 1
    lattice = pieces.lattice(text, first, lengths, vocabulary)
    match = next(lattice, None)
    for end in range(1, int(lengths[0]) + 1):
        live = int(np.searchsorted(-lengths, -end, "right"))
        byte = vocabulary.byte_ids[text[first[:live] + end - 1]]
        forward[end, :live] = forward[end - 1, :live] * probability[byte] * _BYTE_SCALE
        while match is not None and match[0] == end:
            _, size, rows, ids = match
            forward[end, rows] += forward[end - size, rows] * probability[ids] * _BYTE_SCALE ** size
            match = next(lattice, None)
    total = forward[lengths, np.arange(len(order))]
    out[order] = np.log(np.maximum(total, 1e-300)) - lengths[:, None] * np.log(_BYTE_SCALE)
    return out


def score_texts(column: pa.Array, vocabulary: pieces.Vocabulary,
                model: LanguageModel) -> np.ndarray:
    """Log-probability of each whole text in each language, the prior included."""
    words = hash_words(column, lower=False)
    length = words.ends - words.starts
    parts = -(-length // MAX_WORD_BYTES)
    row = np.repeat(words.row_of_word(), parts)
    if parts.max(initial=1) > 1:
        nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(words.starts, parts) + nth * MAX_WORD_BYTES
        end = np.minimum(start + MAX_WORD_BYTES, np.repeat(words.ends, parts))
        key = np.repeat(words.hashes, parts) + nth.astype(np.uint64)
    else:
        start, end, key = words.starts, words.ends, words.hashes
    _, kept, back = np.unique(key, return_index=True, return_inverse=True)
    scores = np.concatenate([np.empty((0, len(model.languages)))] + [
        word_scores(words.data, start[kept[i:i + 20_000]], end[kept[i:i + 20_000]],
                    vocabulary, model.probability) for i in range(0, len(kept), 20_000)])
    return model.prior + np.stack([
        np.bincount(row, scores[back, k], minlength=len(column))
        for k in range(len(model.languages))], 1)


def fit(docs: DataFrame, path: str | None = None, max_train_docs: int = 6_000) -> LanguageModel:
    """Piece probabilities per language from about ``max_train_docs`` labelled documents.

    Rows without text or language teach nothing. Counts start at a tenth, so
    every piece keeps some probability in every language.
    """
    ship_package(docs.sparkSession)
    model = open(path or pieces.default_path(), "rb").read()
    languages = docs.where(F.col("text").isNotNull()).select("doc_id", "lang")
    train, _ = sample_labelled(docs, languages, "lang", max_train_docs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist())
            for label in np.unique(labels):
                ids = [np.array(processor.encode(texts[i]), np.int64)
                       for i in np.flatnonzero(labels == label)]
                piece, n = np.unique(np.concatenate(ids), return_counts=True)
                yield pa.record_batch({"label": [str(label)] * len(piece), "piece": piece, "n": n,
                                       "docs": [len(ids)] + [0] * (len(piece) - 1) if len(piece)
                                       else []})

    # At most languages times vocabulary size rows, whatever the corpus.
    counts = (train.select("text", "label")
              .mapInArrow(counted, "label string, piece long, n long, docs long")
              .groupBy("label", "piece").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .toPandas())
    names = sorted(counts["label"].unique())
    table = np.full((sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size(),
                     len(names)), 0.1)
    prior = np.zeros(len(names))
    for k, name in enumerate(names):
        own = counts[counts["label"] == name]
        table[own["piece"], k] += own["n"]
        prior[k] = own["docs"].sum()
    return LanguageModel(names, np.log((prior + 1) / (prior + 1).sum()), table / table.sum(0))


def predict(docs: DataFrame, model: LanguageModel, path: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's posterior probability.

    NULL texts, texts without a letter and, where nothing was learned, all
    texts are ``und`` with score 0. Other columns pass through, but columns
    already named like the two results are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "has_letter")]
    docs = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
                       .alias("has_letter"))
    if not model.languages:
        return docs.drop("has_letter").withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast((pieces.load(path), model))
    schema = docs.drop("has_letter").schema.add("lang_pred", "string").add("score", "double")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, languages = shared.value
        names = np.array(languages.languages)
        for batch in batches:
            text = batch.column(kept.index("text"))
            for first, last in row_slices(text_bytes(text)[1]):
                part = batch.slice(first, last - first)
                total = score_texts(part.column(kept.index("text")), vocabulary, languages)
                best = total.argmax(1)
                share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                letter = part.column(len(kept)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)],
                     pa.array(np.where(letter, names[best], UNDETERMINED)),
                     pa.array(np.where(letter, share, 0.0))], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(predicted, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; rows whose id hash is 2 modulo 4 are never learned from."""
    docs = read(spark, folder, "documents")
    model = fit(docs.where(remainder("doc_id", 4) != 2))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
