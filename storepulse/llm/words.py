"""Words of UTF-8 texts as 64-bit fingerprints, computed for many texts at once.

A word is a run of digits, letters a-z (A-Z count as lower case) and bytes
beyond ASCII; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

WORD_BYTES = np.zeros(256, np.uint64)
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[65:91] = np.arange(97, 123)
WORD_BYTES[97:123] = np.arange(97, 123)
WORD_BYTES[128:] = np.arange(128, 256)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Powers:
    """Powers of the hash base and of its inverse, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 4096)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about a megabyte, each with the index of its first text."""
    first, part, size = 0, [], 0
    for i, t in enumerate(texts):
        data = (t or "").encode("utf-8", "replace")
        if part and size + len(data) > CHUNK_BYTES:
            yield first, part
            first, part, size = i, [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield first, part


def word_fingerprints(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all words in order, and where each text's words begin (and the last end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    up, down = powers.upto(len(data) + 1)
    codes = WORD_BYTES[data]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = codes != 0
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[: len(data)], out=sums[1:])
    prints = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return prints, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words; a shorter text has one, of all its words."""
    size = min(size, len(words))
    if size == 0:
        return words
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k : n + k]
    return mix(out)
