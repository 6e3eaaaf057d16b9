"""64-bit hashes of words and word shingles, computed for a whole text at once.

Words are runs of anything but space and the control characters tab to carriage return;
A-Z count as a-z.  Two different words or shingles share a hash with probability 2**-64.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix((folded + np.uint64(1)) * _BASE)


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in order.

    A word's hash is the sum of value(byte) * step**position over its bytes.  Prefix sums
    give it for every word at once; multiplying by the inverse power of the word's start
    makes it independent of where the word stands.
    """
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _IS_SPACE[data]
    turns = np.diff(space)
    starts, ends = np.flatnonzero(turns == -1), np.flatnonzero(turns == 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_STEP, len(data)), out=sums[1:])
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * _powers(inverse, len(data))[starts])


_cached: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    have = _cached.get(int(base))
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _cached[int(base)] = have = np.cumprod(have)
    return have[:n]


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    A text with fewer words has one: the whole sequence.  No words, no shingles.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    n = len(hashes) - words + 1
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = out * _BASE + hashes[i:i + n]
    return np.unique(mix(out))
