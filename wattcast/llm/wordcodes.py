"""64-bit codes for every word of a batch of texts, computed with array arithmetic.

A word is a maximal run of bytes that are not separators. Its code is a polynomial hash of
random per-byte values, taken from one prefix sum over the whole batch: no Python code runs per word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Separators that leave letters and digits only (bytes of non-ASCII letters are kept).
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalnum())
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at a time, so that memory doesn't grow with eight times the text.
BLOCK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x.astype(U64)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U64) * U64(BASE))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


@dataclass
class Words:
    """Words of a batch: ``first[i]:first[i+1]`` are those of text ``i``."""

    codes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def encode(texts: list[str], separators: bytes = SPACES, fold_case: bool = False) -> Words:
    """Codes and byte spans of all words; ``fold_case`` reads A-Z as a-z."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    return encode_bytes(b"\n".join(raw) + b"\n", ends, separators, fold_case)


def encode_bytes(raw: bytes, ends: np.ndarray, separators: bytes = SPACES, fold_case: bool = False) -> Words:
    """As ``encode``, for texts laid end to end in ``raw``, each closed by a separator before ``ends``."""
    data = np.frombuffer(raw, dtype=np.uint8)
    values = _byte_values()
    if fold_case:
        values = values.copy()
        values[65:91] = values[97:123]
    gap = np.zeros(256, dtype=bool)
    gap[np.frombuffer(separators, dtype=np.uint8)] = True
    is_gap = gap[data]
    edge = np.flatnonzero(np.diff(is_gap, prepend=True))
    start, end = edge[0::2], edge[1::2]
    raised, lowered = _powers(BASE), _powers(BASE_INVERSE)
    sums = np.zeros((2, len(start)), dtype=U64)
    scale = np.zeros(len(start), dtype=U64)
    total = U64(0)
    for low in range(0, len(data), BLOCK):
        block = values[data[low : low + BLOCK]] * raised[: min(BLOCK, len(data) - low)]
        ahead = U64(pow(BASE, low, 1 << 64))
        before = np.concatenate([[U64(0)], np.cumsum(block, dtype=U64)]) * ahead + total
        for row, edges in zip(sums, (start, end), strict=True):
            a, b = np.searchsorted(edges, [low, low + BLOCK])
            row[a:b] = before[edges[a:b] - low]
        a, b = np.searchsorted(start, [low, low + BLOCK])
        scale[a:b] = lowered[start[a:b] - low] * U64(pow(BASE_INVERSE, low, 1 << 64))
        total = before[-1]
    codes = mix((sums[1] - sums[0]) * scale + (end - start).astype(U64))
    first = np.concatenate([[0], np.searchsorted(start, ends)])
    return Words(codes, first, start, end, data)


def chained(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of all runs of ``length`` consecutive entries, in order."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out = np.zeros(n, dtype=U64)
    for i in range(length):
        out = out * U64(BASE) + codes[i : i + n]
    return mix(out)


def inside(first: np.ndarray, length: int) -> np.ndarray:
    """Which run starts of ``chained`` stay within one text."""
    total = int(first[-1])
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(max(0, total - length + 1)) + length <= last[: max(0, total - length + 1)]


def pack(*arrays: np.ndarray, level: int = 1) -> bytes:
    """Arrays as one compressed string; higher levels (up to 19) take longer and give shorter ones."""
    raw = pickle.dumps(arrays, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(raw, asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True))


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices ``start[i] .. start[i] + length[i] - 1`` of all spans, one after the other."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def slices(texts: list[str], characters: int = 1_000_000) -> Iterator[slice]:
    """Consecutive slices of about ``characters`` each; a longer text is a slice of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))
