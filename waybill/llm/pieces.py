"""A public subword vocabulary, and the lattice of its pieces over many short texts.

The vocabulary file is only read, never trained. Pieces are matched as UTF-8
bytes; a byte that no piece covers falls back to the vocabulary's byte pieces,
so every text has a segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import sentencepiece

from waybill.llm.words import _power_tables

#: The mark that stands for a space in pieces (U+2581).
SPACE = "▁".encode()
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 22


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in hash order, with their ids; ``text[id]`` is a piece's decoded bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    text: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    max_bytes: int
    known: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are pieces, and their ids."""
        at = np.flatnonzero(self.known[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        found = self.hashes[place] == hashes[at]
        return at[found], self.ids[place[found]]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _span_hashes(total: np.ndarray, inverse: np.ndarray, start: np.ndarray,
                 size: int) -> np.ndarray:
    return (total[start + size] - total[start]) * inverse[start] * _SPREAD


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return total, inverse


def load(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    A merge-ranked model has no probabilities; a piece of rank r then scores
    -log(r + 3), the usual rank-frequency law, so that likelier and longer
    pieces win.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or default_path())
    size = model.get_piece_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i)
                                            or model.is_unknown(i) or model.is_unused(i))]
    raw = {i: model.id_to_piece(i).encode() for i in plain}
    scores = np.full(size, -20.0)
    given = np.array([model.get_score(i) for i in plain])
    ranked = len(given) > 1 and bool((given == np.round(given)).all())
    scores[plain] = -np.log(3 - given) if ranked else given
    text = [b""] * size
    for i, piece in raw.items():
        text[i] = piece.replace(SPACE, b" ")
    for b, i in enumerate(byte_ids):
        text[i] = bytes([b])
    data = np.frombuffer(b"".join(raw.values()), np.uint8)
    lengths = np.array([len(p) for p in raw.values()])
    starts = np.cumsum(lengths) - lengths
    total, inverse = _running(data)
    hashes = (total[starts + lengths] - total[starts]) * inverse[starts] * _SPREAD
    order = np.argsort(hashes)
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return Vocabulary(hashes[order], np.array(plain)[order], text, scores, byte_ids,
                      int(lengths.max()), known)


def lattice(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
            ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every piece match in many texts at once, by growing end position.

    Texts must fill the buffer in order. Yields ``(end, size, rows, ids)``: the
    texts in which a piece of ``size`` bytes ends at ``end``.
    """
    total, inverse = _running(data)
    row = np.repeat(np.arange(len(lengths)), lengths)
    offset = np.arange(len(data)) - starts[row]
    left = lengths[row] - offset
    at, keys, rows, ids = np.arange(len(data)), [], [], []
    for size in range(1, vocabulary.max_bytes + 1):
        at = at[left[at] >= size]
        found, piece = vocabulary.look_up(_span_hashes(total, inverse, at, size))
        found = at[found]
        keys.append((offset[found] + size) * (vocabulary.max_bytes + 1) + size)
        rows.append(row[found])
        ids.append(piece)
    key, row, piece = np.concatenate(keys), np.concatenate(rows), np.concatenate(ids)
    order = np.argsort(key, kind="stable")
    key, row, piece = key[order], row[order], piece[order]
    edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        end, size = divmod(int(key[low]), vocabulary.max_bytes + 1)
        yield end, size, row[low:high], piece[low:high]


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           prefix: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copy spans, each behind ``prefix``, into one buffer: ``(buffer, starts, lengths)``."""
    lengths = ends - starts + len(prefix)
    new = np.cumsum(lengths) - lengths
    shift = np.repeat(starts - new - len(prefix), lengths)
    source = np.arange(int(lengths.sum())) + shift
    out = data[np.clip(source, 0, max(0, len(data) - 1))] if len(data) else data
    out = out.copy()
    for k, byte in enumerate(prefix):
        out[new + k] = byte
    return out, new, lengths
