"""Vectorised word splitting and hashing of Arrow text batches.

A batch is cut into chunks of about a quarter of a megabyte of text, so memory in a task does
not follow the batch size, and every chunk is handled by a few NumPy passes over
its bytes.  Texts are UTF-8; null reads as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (an invertible xor-multiply mixer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _ODD
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking 64-bit value per byte value.
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)


def lower_table() -> np.ndarray:
    """Byte map that lower-cases A-Z and keeps the rest."""
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    return t


def blank_separated() -> tuple[np.ndarray, np.ndarray]:
    """(byte map, is-word flags) for words parted by ASCII white space only."""
    word = np.ones(256, bool)
    word[[0x20, 9, 10, 11, 12, 13]] = False
    return lower_table(), word


def alphanumeric() -> tuple[np.ndarray, np.ndarray]:
    """(byte map, is-word flags) for runs of ASCII letters, digits and non-ASCII characters."""
    word = np.zeros(256, bool)
    word[0x30:0x3A] = word[0x61:0x7B] = word[0x80:] = True
    word[0x41:0x5B] = True
    return lower_table(), word


class Chunk(NamedTuple):
    """Some whole texts of a batch: rows [first, first + len(bounds) - 1)."""

    first: int
    data: np.ndarray  # their bytes
    bounds: np.ndarray  # start of each text in data, and the end


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Consecutive groups of whole texts, each of about ``size`` bytes or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield Chunk(at, raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        at = to


class Words(NamedTuple):
    hashes: np.ndarray  # uint64 of each word
    first_word: np.ndarray  # index of each text's first word, and the total
    starts: np.ndarray  # byte span of each word in the chunk
    ends: np.ndarray


class WordHasher:
    """Splits chunks into words and gives each word a 64-bit polynomial hash."""

    def __init__(self, kind: tuple[np.ndarray, np.ndarray]):
        self.table, self.word = kind
        self._powers(CHUNK_BYTES)

    def _powers(self, n: int) -> None:
        self.up, self.down = np.ones((2, n + 1), np.uint64)
        self.up[1:], self.down[1:] = _MIX, pow(int(_MIX), -1, 1 << 64)
        np.multiply.accumulate(self.up, out=self.up)
        np.multiply.accumulate(self.down, out=self.down)

    def __call__(self, chunk: Chunk) -> Words:
        n = len(chunk.data)
        if n >= len(self.up):
            self._powers(n)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.word[chunk.data]
        edge = inside[1:] != inside[:-1]
        # A word also ends where its text ends, even if the next text begins with a word.
        cut = chunk.bounds[(chunk.bounds > 0) & (chunk.bounds < n)]
        cut = np.unique(cut[inside[cut] & inside[cut + 1]])
        places = np.flatnonzero(edge)
        if len(cut):
            places = np.sort(np.concatenate([places, cut, cut]))
        starts, ends = places[0::2], places[1::2]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODE[self.table[chunk.data]] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return Words(hashes, np.searchsorted(starts, chunk.bounds), starts, ends)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words (fewer runs than words by n - 1)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for j in range(n):
        out = out * _MIX + hashes[j:len(hashes) - n + 1 + j]
    return mix(out)
