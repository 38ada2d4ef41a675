"""Hashes of all words and word n-grams of an Arrow batch of texts, without a Python loop per word.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Letters A-Z count as lower case. Equal words
have equal 64-bit hashes; different ones collide with probability 2**-64 or so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes hashed at a time; a longer piece is taken only where one word is longer.
PIECE = 1 << 19

_rng = np.random.default_rng(20240331)
#: A number for each byte; in _FOLDED, A-Z have those of a-z.
BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_FOLDED = BYTES.copy()
_FOLDED[65:91] = BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, PIECE + 1), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text starts (one more entry for the end). Null: empty."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte (in the batch's buffer) of each word; and where each text's words start."""
    data, offsets = text_buffer(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    after = np.empty(n + 1, bool)
    after[0], after[1:] = True, space
    after[offsets] = True
    first = np.flatnonzero(after[:-1] & ~space)
    before = np.empty(n + 1, bool)
    before[:-1], before[-1] = space, True
    before[offsets] = True
    end = np.flatnonzero(before[1:] & ~space) + 1
    hashes, at = np.empty(len(first), np.uint64), 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(end, first[at] + PIECE, "right")))
        lo, hi = first[at], end[to - 1]
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_FOLDED[data[lo:hi]] * powers(BASE, hi - lo), out=sums[1:])
        a, b = first[at:to] - lo, end[at:to] - lo
        hashes[at:to] = mix((sums[b] - sums[a]) * powers(INVERSE, hi - lo)[a] + (b - a).astype(np.uint64))
        at = to
    return hashes, first, end, np.searchsorted(first, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive word hashes."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * U64(0xD6E8FEB86659FD93) + hashes[k : k + size]
    return mix(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct n-word shingles; of a text with fewer words the whole sequence as one, without words none."""
    hashes, _, _, starts = words(texts)
    grams = ngrams(hashes, n)
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        elif b > a:
            yield ngrams(hashes[a:b], b - a) ^ U64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def least_in_windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some `window` neighbours; equal runs of neighbours choose alike."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))
