"""Word shingles of texts, and MinHash signatures split into keys for a search by distance.

A signature has CHUNKS * SYMBOLS symbols of BITS bits, one for each hash function. If two
signatures differ in fewer than 2 * CHUNKS symbols, some chunk differs in one symbol at most. So
each chunk gives one key for every symbol left out, and such signatures always share a key.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from trialguard.llm.anchors import BASE, StringHashes

CHUNKS = 9
SYMBOLS = 6
BITS = 16
#: At a similarity of 0.8 a chunk has two differing symbols or more with a chance of 0.35, all nine with 7e-5.
FUNCTIONS = CHUNKS * SYMBOLS

_draw = np.random.default_rng(20)
FLIPS = _draw.integers(0, 2**63, FUNCTIONS, dtype=np.uint64)
FACTORS = _draw.integers(0, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes in lower case, and which bytes part words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted hashes of the different shingles of `size` words of each text.

    A text with fewer words has one, its whole sequence; one without words has none.
    """
    letters = LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    space = np.concatenate([[True], SPACE[letters]])
    start = np.flatnonzero(space[:-1] & ~space[1:])
    end = np.flatnonzero(~space[:-1] & space[1:])
    words = StringHashes(letters, BASE).of(start, end) if len(start) else np.empty(0, np.uint64)
    bounds = np.searchsorted(start, np.cumsum([0] + [len(t) + 1 for t in texts]))
    joined = words.copy()
    for step in range(1, size):
        joined[:-step] = _mixed(joined[:-step] * np.uint64(31) + words[step:])
    found = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            found.append(np.unique(joined[a : b - size + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)  # empty for a text without words
            for n in range(a, b):
                whole = _mixed(whole * np.uint64(37) + words[n : n + 1])
            found.append(whole)
    return found


def signature(values: np.ndarray) -> np.ndarray:
    """A symbol for each hash function: the last bits of the smallest hash."""
    least = np.full(FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(values), 4096):
        some = values[i : i + 4096]
        for f in range(FUNCTIONS):
            least[f] = min(least[f], ((some ^ FLIPS[f]) * FACTORS[f]).min())
    return _mixed(least) & np.uint64((1 << BITS) - 1)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """(rows, FUNCTIONS) keys of signatures: for each symbol, its chunk without it."""
    chunks = symbols.reshape(len(symbols), CHUNKS, SYMBOLS)
    keys = np.empty(chunks.shape, np.uint64)
    for out in range(SYMBOLS):
        key = np.broadcast_to(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(SYMBOLS) + np.uint64(out), chunks.shape[:2])
        for n in range(SYMBOLS):
            if n != out:
                key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + chunks[:, :, n])
        keys[:, :, out] = key
    return keys.reshape(len(symbols), -1).view(np.int64)


def low_bits(symbols: np.ndarray) -> np.ndarray:
    """The last bit of every symbol, as one integer for each signature."""
    return ((symbols & np.uint64(1)) << np.arange(FUNCTIONS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def digest(values: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return blake2b(values.tobytes(), digest_size=16).digest()
