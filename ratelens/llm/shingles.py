"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words per shingle.
WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles of a text, sorted.

    A-Z count as a-z and words end at ASCII white space. A text with fewer than
    WORDS words is one shingle; without words the set is empty.
    """
    tokens = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    length = min(WORDS, len(tokens))
    if not length:
        return hashes
    windows = np.full(len(tokens) - length + 1, length, np.uint64)
    for i in range(length):
        windows = windows * FACTOR + hashes[i : i + len(windows)]
    return np.unique(mixed(windows))
