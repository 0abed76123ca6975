"""Cutting texts into runs of windows that depend only on the bytes around them.

The anchor of a window of WINDOW bytes is the start of the GRAM-byte string in it with the smallest
hash. Equal windows, in whatever documents, have their anchor at the same place, so they can be
found among the windows that stand alike to equal anchors. Neighbouring windows with one anchor
form a run; a run is cut by distance to the anchor, so that all its windows share CORE bytes.
"""

from __future__ import annotations

import numpy as np

WINDOW = 200
GRAM = 24
#: Windows in a run at most, and the bytes that all of them hold.
RUN = 64
CORE = WINDOW - RUN + 1
#: Bits for a place within one call's bytes.
PLACE_BITS = 21

#: Odd, so that powers have an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class StringHashes:
    """Hashes of any strings of one byte array, from running sums."""

    def __init__(self, letters: np.ndarray, base: int):
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers(base, len(letters)), out=self._sums[1:])
        self._inverse = _powers(pow(base, -1, 2**64), len(letters) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of letters[start:end], the same wherever the string stands."""
        h = (self._sums[end] - self._sums[start]) * self._inverse[start]
        for _ in range(2):
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def window_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows in texts of fewer than 2**PLACE_BITS bytes in all.

    Returns per run its text's number, the first window's start there, the number of windows, how
    far the first window starts before the core, the core's hash and the hash of all its bytes.
    """
    letters = np.frombuffer(b"".join(texts), np.uint8)
    if len(letters) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    ends = np.cumsum([len(t) for t in texts])
    hashes = StringHashes(letters, BASE)
    grams = hashes.of(slice(0, len(letters) - GRAM + 1), slice(GRAM, None))
    places = np.uint64((1 << PLACE_BITS) - 1)
    least = sliding_minimum((grams & ~places) | np.arange(len(grams), dtype=np.uint64), WINDOW - GRAM + 1)
    anchor = (least & places).astype(np.int64)
    distance = (anchor - np.arange(len(anchor))) // RUN
    text = np.searchsorted(ends, np.arange(len(anchor)), side="right")
    inside = np.arange(len(anchor)) + WINDOW <= ends[text]
    change = (anchor[1:] != anchor[:-1]) | (distance[1:] != distance[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(np.concatenate([[True], change]))
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[inside[first]], last[inside[first]]
    core = anchor[first] - distance[first] * RUN
    begins = np.concatenate([[0], ends[:-1]])[text[first]]
    return text[first], first - begins, last - first + 1, core - first, hashes.of(core, core + CORE).view(np.int64), StringHashes(letters, OTHER_BASE).of(first, last + WINDOW).view(np.int64)
