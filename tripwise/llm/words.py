"""Words and word shingles as 64-bit hashes, computed with NumPy inside tasks.

A word is a maximal run of characters other than the six ASCII white-space characters, after
lower-casing A-Z only. A document's shingles are its distinct runs of five words; a shorter
document has its whole word sequence as its one shingle, and one without words has none.
"""

from __future__ import annotations

import re

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at a time, so a very long document needs no more working memory than this.
_BLOCK = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_PLACE = _rng.integers(0, 1 << 64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_white = re.compile(rb"[\x20\x09-\x0D]")
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < count:
        size = 1 << max(12, (count - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:count]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _blocks(data: bytes):
    """Consecutive pieces of data that end at white space."""
    at = 0
    while len(data) - at > _BLOCK:
        found = _white.search(data, at + _BLOCK)
        end = found.end() if found else len(data)
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; empty for a null text."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    parts = []
    for block in _blocks(text.encode("utf-8", "surrogatepass").lower()):
        codes = np.frombuffer(block, dtype=np.uint8)
        inside = ~_SPACE[codes]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        starts = np.flatnonzero(begins)
        if len(starts):
            values = _BYTE[codes]
            values *= _powers_of(_BASE, len(codes))
            sums = np.add.reduceat(values, starts)
            sums *= _powers_of(_UNBASE, len(codes))[starts]
            parts.append(mix64(sums))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def runs(words: np.ndarray) -> np.ndarray:
    """Hashes of every run of five words in order, or of the whole of a shorter sequence."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, SHINGLE_WORDS)
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out += words[k : n - width + 1 + k] * _PLACE[k]
    return mix64(out)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(runs(word_hashes(text)))
