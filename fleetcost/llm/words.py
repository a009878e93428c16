"""Hashes of words and word runs, computed over the UTF-8 bytes of whole Arrow text columns.

Texts are never turned into Python strings here: a column's byte buffer is
read as one NumPy array, so a batch of thousands of texts costs a few array
passes. A word is a run of bytes that are not gaps; its hash depends on its
bytes alone, not on its place or neighbours.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from fleetcost.functions.hashing import mix

#: Bytes hashed at a time. A worker holds several arrays of eight bytes for each of them, and keeps the longest.
PIECE = 1 << 18
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.random.default_rng(11).integers(1, 1 << 63, 2 * SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def byte_codes(gaps: bytes) -> np.ndarray:
    """A random code per byte value; A-Z share the codes of a-z, and gap bytes have code 0."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[list(gaps)] = 0
    return codes


#: Words are separated by blanks and the control characters 9 to 13 only.
SPACED = byte_codes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text starts (and the last ends). Null is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def byte_batches(texts: pa.Array, limit: int = 4 * PIECE):
    """Row ranges of at most ``limit`` bytes each, or of one longer text."""
    _, at = text_buffer(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, side="right")) - 1)
        yield lo, hi
        lo = hi


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(_INVERSE)


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start byte of every word in order, and the index of each text's first word (and one past the last)."""
    solid = (codes != 0)[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        lo, hi = starts[a], starts[b] if b < len(starts) else len(data)
        power, inverse = _powers(max(2 * PIECE, 1 << int(hi - lo).bit_length()))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * power[: hi - lo], out=total[1:])
        at = starts[a:b] - lo
        hashes[a:b] = (total[np.append(at[1:], hi - lo)] - total[at]) * inverse[at]
    return mix(hashes), starts, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word runs.

    A text of one to four words has one hash, of its whole word sequence; a
    text without words (or null) has none.
    """
    sets: list[np.ndarray] = []
    for lo, hi in byte_batches(texts):
        words, _, first = word_hashes(*text_buffer(texts.slice(lo, hi - lo)))
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += words[k : k + len(runs)] * _ORDER[k]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
            else:
                short = (words[a:b] * _ORDER[SHINGLE_WORDS : SHINGLE_WORDS + b - a]).sum(dtype=np.uint64, keepdims=True)
                sets.append(mix(short + np.uint64(b - a)) if b > a else words[:0])
    return sets
