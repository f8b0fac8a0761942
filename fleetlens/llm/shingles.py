"""Hashes of word shingles, computed on the bytes of whole batches of texts.

Words are runs of bytes that are not ASCII white space, with A-Z lower-cased.
A word's hash is a polynomial over random 64-bit values of its bytes; a
shingle's hash mixes the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_PLACES = _random.integers(1, 2**64, 16, dtype=np.uint64) | np.uint64(1)

_CHUNK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Powers:
    """Powers of the base and of its inverse modulo 2**64, up to the longest chunk seen."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * _CHUNK_BYTES)
            cls.up = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
            cls.down = np.cumprod(np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64))
        return cls.up, cls.down


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def shingle_sets(texts: pa.Array, words: int = 3, separator: np.ndarray = _SEPARATOR) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a null
    text or one without words has none.  ``separator`` tells for each byte
    whether it stands between words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    for first, last in _chunks(offsets):
        bounds = offsets[first : last + 1] - offsets[first]
        yield from _chunk_sets(data[offsets[first] : offsets[last]], bounds, words, separator)


def _chunk_sets(data: np.ndarray, bounds: np.ndarray, words: int, separator: np.ndarray) -> Iterator[np.ndarray]:
    empty = np.empty(0, dtype=np.uint64)
    if not len(data):
        yield from (empty for _ in bounds[1:])
        return
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = Powers.upto(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    word = mix((total[ends] - total[starts]) * down[starts])
    at = np.searchsorted(starts, bounds)
    if len(word) >= words:
        grams = mix(sum(word[i : len(word) - words + 1 + i] * _PLACES[i] for i in range(words)))
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            yield mix(np.array([np.sum(word[a:b] * _PLACES[: b - a]) + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield empty
