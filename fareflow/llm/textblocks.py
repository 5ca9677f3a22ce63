"""Words and lines of many texts at once, as numpy arrays.

Texts are UTF-8 bytes joined by line breaks, a few megabytes at a time, so
memory stays bounded however large an Arrow batch is, and counting or hashing
costs a few vector operations instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20

#: ASCII white space, which separates words; no other character does.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of at most ``limit`` bytes together, with the first one's index.

    A longer text gets a block of its own; a null counts as empty.
    """
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if block and size + len(text) > limit:
            yield first, block
            first, size, block = i, 0, []
        block.append(text)
        size += len(text) + 1
    if block:
        yield first, block


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, BLOCK_BYTES + 4096)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 2**64)
        _INVERSES = np.multiply.accumulate(steps)
    return _POWERS[:n], _INVERSES[:n]


class Block:
    """The joined bytes of some texts, each followed by one line break."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        self.text_starts = np.concatenate([[0], self.text_ends[:-1] + 1])
        self._sums = None

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes for which ``inside`` holds.

        ``inside`` must be false for line breaks, so that no run crosses texts.
        """
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return edges[::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal ranges get equal hashes."""
        powers, inverses = _powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * powers[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts])


def count_in(positions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each range."""
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
