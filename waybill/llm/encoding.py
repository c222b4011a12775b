"""Encode whole texts into vocabulary pieces, and decode them again exactly.

The encoding of a text is its segmentation with the greatest total piece score.
A cut is safe before every space mark and around newlines, because no piece
crosses them; the best segmentation is found between safe cuts, once for each
distinct stretch of a batch.

A giant text is split into chunks that are worked on in parallel. A piece may
reach over a chunk's end, so each chunk first yields a max-plus transfer matrix:
entry ``[i, j]`` is the best score when the first ``i`` bytes belong to a piece
of the chunk before and the last piece reaches ``j`` bytes into the next one.
These matrices combine associatively into the best entry state of every chunk,
and each chunk is then segmented on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.llm import pieces
from waybill.llm.tables import read, stored
from waybill.llm.words import range_hashes, row_slices, text_bytes
from waybill.session import ship_package

#: Characters of a giant text in one chunk.
CHUNK_CHARS = 1 << 16
#: Bytes of text encoded at a time: the piece matches of a text take over a hundred times its size.
SLICE_BYTES = 1 << 19
#: Stands for each byte of a literal space mark in a text, so that no piece matches it.
_LITERAL = 0xFF


def marked(texts: list[bytes], first: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with space marks: ``(bytes to match, original bytes, bounds)``.

    A text that starts a document gets a space mark in front.
    """
    match = [(b" " if f else b"") + t.replace(pieces.SPACE, bytes([_LITERAL] * 3))
             for t, f in zip(texts, first)]
    match = [t.replace(b" ", pieces.SPACE) for t in match]
    data = np.frombuffer(b"".join(match), np.uint8)
    original = data.copy()
    at = np.flatnonzero(data == _LITERAL)
    original[at] = np.resize(np.frombuffer(pieces.SPACE, np.uint8), len(at))
    return data, original, np.concatenate([[0], np.cumsum([len(t) for t in match])]).astype(int)


def safe_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sorted positions that no piece crosses, the rows' bounds included."""
    mark = np.zeros(len(data) + 1, bool)
    head = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    mark[:len(head)] = head
    after = np.zeros(len(data) + 1, bool)
    after[3:] = mark[:-3]
    newline = np.append(data == 0x0A, False)
    cut = (mark & ~after) | newline
    cut[1:] |= newline[:-1]
    cut[bounds] = True
    return np.flatnonzero(cut)


def best_pieces(data: np.ndarray, original: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                vocabulary: pieces.Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentation of each span: all piece ids, and their number per span.

    On equal scores the longer last piece wins.
    """
    order = np.argsort(starts - ends, kind="stable")
    if not len(order):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text, first, lengths = pieces.gather(data, starts[order], ends[order])
    raw = pieces.gather(original, starts[order], ends[order])[0]
    place = np.append(first, len(text)) + np.arange(len(order) + 1)
    score = np.zeros(len(text) + len(order) + 1)
    size_in, id_in = np.zeros(len(score), np.int32), np.zeros(len(score), np.int32)
    lattice = pieces.lattice(text, first, lengths, vocabulary)
    match = next(lattice, None)
    for end in range(1, int(lengths[0]) + 1):
        live = int(np.searchsorted(-lengths, -end, "right"))
        here = place[:live] + end
        byte = vocabulary.byte_ids[raw[first[:live] + end - 1]]
        score[here] = score[here - 1] + vocabulary.scores[byte]
        size_in[here], id_in[here] = 1, byte
        while match is not None and match[0] == end:
            _, size, rows, ids = match
            at = place[rows] + end
            total = score[at - size] + vocabulary.scores[ids]
            better = total >= score[at]
            at = at[better]
            score[at], size_in[at], id_in[at] = total[better], size, ids[better]
            match = next(lattice, None)
    rest, rows, found = lengths.copy(), np.arange(len(order)), []
    while len(rows):
        at = place[rows] + rest[rows]
        found.append((rows, id_in[at]))
        rest[rows] -= size_in[at]
        rows = rows[rest[rows] > 0]
    row = np.concatenate([r for r, _ in found])
    step = np.repeat(np.arange(len(found)), [len(r) for r, _ in found])
    ids = np.concatenate([i for _, i in found])
    back = np.lexsort((-step, order[row]))
    return ids[back].astype(np.int64), np.bincount(order[row], minlength=len(order))


def encode(texts: list[bytes], first: list[bool],
           vocabulary: pieces.Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and each text's bounds in it."""
    data, original, bounds = marked(texts, first)
    cuts = safe_cuts(data, bounds)
    starts, ends = cuts[:-1], cuts[1:]
    _, kept, back = np.unique(range_hashes(original, starts, ends)
                              + range_hashes(data, starts, ends) * np.uint64(3),
                              return_index=True, return_inverse=True)
    ids, sizes = best_pieces(data, original, starts[kept], ends[kept], vocabulary)
    at = np.cumsum(sizes) - sizes
    size = sizes[back]
    whole = np.concatenate([[0], np.cumsum(size)]).astype(int)
    take = np.arange(whole[-1]) + np.repeat(at[back] - whole[:-1], size)
    return ids[take], whole[np.searchsorted(cuts, bounds)]


def decode(ids: np.ndarray, vocabulary: pieces.Vocabulary) -> str:
    """The text whose encoding the ids are."""
    return b"".join([vocabulary.text[i] for i in ids])[1:].decode()


def transfer_matrix(text: bytes, ahead: bytes, starts_document: bool,
                    vocabulary: pieces.Vocabulary) -> np.ndarray:
    """Best scores of a chunk between its boundary states; see the module's text.

    Between the chunk's first and last safe cut every state takes the same
    path, so only the stretches outside them are worked out.
    """
    data, original, bounds = marked([text, ahead], [starts_document, False])
    end, reach = int(bounds[1]), vocabulary.max_bytes
    cuts = safe_cuts(data, bounds[[0, -1]])
    cuts = cuts[(cuts > 0) & (cuts <= end)]
    if not len(cuts):
        return _spread(data, original, 0, end, reach, vocabulary)
    return (_spread(data, original, 0, int(cuts[0]), reach, vocabulary)[:, :1]
            + _spread(data, original, int(cuts[-1]), end, reach, vocabulary)[:1, :])


def _spread(data: np.ndarray, original: np.ndarray, begin: int, end: int, reach: int,
            vocabulary: pieces.Vocabulary) -> np.ndarray:
    """Max-plus matrix of ``data[begin:end]``, from offset i in to j bytes past the end."""
    best = np.full((end - begin + reach, reach), -np.inf)
    best[np.arange(reach), np.arange(reach)] = 0
    total, inverse = pieces._running(data)
    starts = np.arange(begin, end)
    edges: list[list[tuple[int, float]]] = [[] for _ in starts]
    for size in range(1, reach + 1):
        fits = starts[starts + size <= len(data)]
        rows, ids = vocabulary.look_up(pieces._span_hashes(total, inverse, fits, size))
        for r, score in zip(rows.tolist(), vocabulary.scores[ids].tolist()):
            edges[r].append((size, score))
    byte = vocabulary.scores[vocabulary.byte_ids[original]]
    for k, steps in enumerate(edges):
        np.maximum(best[k + 1], best[k] + byte[begin + k], out=best[k + 1])
        for size, score in steps:
            np.maximum(best[k + size], best[k] + score, out=best[k + size])
    return best[end - begin:end - begin + reach].T


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return (left[:, :, None] + right[None, :, :]).max(1)


def entry_states(matrices: list[np.ndarray]) -> list[int]:
    """The best path's state at every chunk's start and at the last chunk's end.

    Halves are combined as a balanced tree, so the product of any run of
    chunks is computed once and the path is then split from the top down.
    """
    def product(low: int, high: int) -> np.ndarray:
        if (low, high) not in products:
            middle = (low + high) // 2
            products[low, high] = (matrices[low] if high == low + 1
                                   else chain(product(low, middle), product(middle, high)))
        return products[low, high]

    def settle(low: int, high: int) -> None:
        if high > low + 1:
            middle = (low + high) // 2
            states[middle] = int((product(low, middle)[states[low]]
                                  + product(middle, high)[:, states[high]]).argmax())
            settle(low, middle)
            settle(middle, high)

    products: dict[tuple[int, int], np.ndarray] = {}
    states = [0] * (len(matrices) + 1)
    settle(0, len(matrices))
    return states


def encode_batch(batch: pa.RecordBatch, text_at: int, names: list[str],
                 vocabulary: pieces.Vocabulary) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with ``pieces`` and ``decoded``, a bounded part at a time."""
    for low, high in row_slices(text_bytes(batch.column(text_at))[1], SLICE_BYTES):
        part = batch.slice(low, high - low)
        text = part.column(text_at)
        raw = text.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ids, bounds = encode(raw, [True] * len(raw), vocabulary)
        null = text.is_null().to_numpy(zero_copy_only=False)
        back = [None if n else decode(ids[a:b], vocabulary)
                for n, a, b in zip(null, bounds[:-1], bounds[1:])]
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()),
                                         mask=pa.array(null))
        yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(back, pa.string())],
                                         [*names, "pieces", "decoded"])


def encode_texts(docs: DataFrame, path: str | None = None,
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add ``pieces`` (array of ids) and ``decoded`` (the text they decode to).

    Texts longer than ``chunk_chars`` take the chunked way with the same result.
    A NULL text has NULL in both; an empty one has the leading space mark alone.
    Every row is encoded on its own, whatever its other columns hold. Existing
    columns named like the results are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pieces.load(path))
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("pieces", "decoded")])
    names = docs.columns
    text_at = names.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from encode_batch(batch, text_at, names, shared.value)

    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    schema = T.StructType([*docs.schema, T.StructField("pieces", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    short = docs.where(~giant).mapInArrow(encoded, schema)
    # A random key tells giant rows apart; storing them keeps it the same in every use.
    giants = stored(docs.where(giant).select(F.expr("uuid()").alias("key"),
                                             F.struct(*names).alias("doc")))
    chunked = _encode_giants(giants.select("key", "doc.text"), shared, chunk_chars)
    return short.unionByName(giants.join(chunked, "key").select("doc.*", "pieces", "decoded"))


def _encode_giants(giants: DataFrame, shared, chunk_chars: int) -> DataFrame:
    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.record_batch({
                "key": batch["key"], "chunk": batch["chunk"],
                "matrix": [transfer_matrix(r["part"].encode(), r["ahead"].encode(),
                                           r["chunk"] == 0, shared.value).tobytes()
                           for r in rows]})

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = shared.value.max_bytes
        for batch in batches:
            for row in batch.to_pylist():
                ordered = [np.frombuffer(m["matrix"]).reshape(side, side)
                           for m in row["matrices"]]
                found = entry_states(ordered)
                yield pa.record_batch({"key": [row["key"]] * len(ordered),
                                       "chunk": pa.array(range(len(ordered)), pa.int32()),
                                       "enter": pa.array(found[:-1], pa.int32()),
                                       "leave": pa.array(found[1:], pa.int32())})

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                data, original, bounds = marked([r["part"].encode(), r["ahead"].encode()],
                                                [r["chunk"] == 0, False])
                low, high = r["enter"], int(bounds[1]) + r["leave"]
                cuts = safe_cuts(data, np.array([low, high]))
                cuts = cuts[(cuts >= low) & (cuts <= high)]
                out.append(best_pieces(data, original, cuts[:-1], cuts[1:], shared.value)[0])
            yield pa.record_batch({
                "key": batch["key"], "chunk": batch["chunk"],
                "ids": pa.array(out, pa.list_(pa.int32())),
                "bytes": pa.array([b"".join([shared.value.text[i] for i in ids]) for ids in out],
                                  pa.binary())})

    size = F.lit(chunk_chars)
    count = F.ceil(F.length("text") / size).cast("int")
    # A piece has fewer characters than bytes, so this much lookahead always suffices.
    chunks = (giants.select("key", "text", F.explode(F.sequence(F.lit(0), count - 1))
                            .alias("chunk"))
              .select("key", "chunk",
                      F.substring("text", F.col("chunk") * size + 1, size).alias("part"),
                      F.substring("text", (F.col("chunk") + 1) * size + 1, F.lit(64))
                      .alias("ahead"))
              .repartition("key", "chunk"))
    paths = (chunks.mapInArrow(transfer, "key string, chunk int, matrix binary")
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("chunk", "matrix")))
                                    .alias("matrices"))
             .mapInArrow(states, "key string, chunk int, enter int, leave int"))
    parts = chunks.join(paths, ["key", "chunk"]).mapInArrow(
        segment, "key string, chunk int, ids array<int>, bytes binary")
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "ids", "bytes")))
    joined = F.aggregate("parts.bytes", F.lit(b""), lambda a, b: F.concat(a, b))
    return (parts.groupBy("key").agg(ordered.alias("parts"))
            .select("key", F.flatten("parts.ids").alias("pieces"),
                    F.substring(joined.cast("string"), 2, 2**31 - 1).alias("decoded")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the same text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs).select(
        "doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))
