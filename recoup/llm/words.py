"""Words of a text and their fingerprints, for code that runs inside tasks.

A word is a maximal run of bytes other than the six ASCII white-space bytes
(space and 0x09 to 0x0D), which is what ``bytes.split()`` cuts out of UTF-8.
Word fingerprints are 64-bit, equal on every machine and run, and computed for
a whole text at once with numpy.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers have inverses modulo 2**64
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(20240607).integers(1, 1 << 63, 256).astype(np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, at least ``length`` of each."""
    if len(_powers["up"]) < length:
        size = 1 << int(length).bit_length()
        for name, base in (("up", _STEP), ("down", _BACK)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit fingerprint per word."""
    if not words:
        return np.empty(0, np.uint64)
    text = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _power_tables(len(text) + 1)
    sums = np.empty(len(text) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_LETTERS[text] * up[: len(text)], out=sums[1:])
    gaps = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(text)]))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """One 64-bit fingerprint per run of ``size`` consecutive words, by start."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(hashes) + 1)
    sums = np.empty(len(hashes) + 1, np.uint64)
    sums[0] = 0
    salted = mixed(hashes + np.uint64(seed))
    np.cumsum(salted * up[: len(hashes)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[:count])
