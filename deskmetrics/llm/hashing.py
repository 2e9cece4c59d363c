"""64-bit hashes of words and word sequences, for whole texts at once with numpy."""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20240701)
_BYTE = _SEED.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the result."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each run of characters other than ASCII white space, with A to Z taken as a to z."""
    return word_hashes_by_line(text)[0]


def word_hashes_by_line(text: str) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, with the number of the line that each word stands in."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.cumsum(data == 0x0A)[starts]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words; a shorter, non-empty text is one run."""
    length = min(length, len(words))
    if not length:
        return np.zeros(0, np.uint64)
    count = len(words) - length + 1
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out = mixed(out ^ words[k : k + count])
    return out
