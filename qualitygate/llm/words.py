"""Vectorised word splitting and hashing of text columns inside Spark tasks.

A word is a run of bytes other than ASCII white space (space and U+0009 to
U+000D); ``A`` to ``Z`` count as their lower-case letters.  Words are hashed
from the UTF-8 buffer of an Arrow column without making Python strings, so a
batch costs a few array passes.  Batches are cut by bytes: a piece holds whole
texts of about ``PIECE_BYTES`` together, or a single longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MULTIPLIER)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space."""
    return _SPACE[data]


@dataclass
class Words:
    """The words of some texts: ``hashes[bounds[i]:bounds[i + 1]]`` belong to text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of whole texts with about ``piece_bytes`` bytes each."""
    _, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + piece_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, end
        at = end


def split_words(texts: pa.Array) -> Words:
    """Splits and hashes the words of every text of a column piece."""
    data, offsets = text_buffer(texts)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    filled = np.flatnonzero(inside)
    at = np.searchsorted(filled, starts)
    lengths = np.diff(np.append(at, len(filled)))
    place = np.arange(len(filled)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER, np.uint64))
    hashes = mix(np.add.reduceat(_BYTE_CODES[data[filled]] * powers[place], at) + lengths.astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, starts + lengths, data)
