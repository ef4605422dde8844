"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def shingle_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """The distinct hashes of a UTF-8 text's runs of ``words`` words, ascending.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer words
    is one shingle; a text without words has none. Two different shingles share a hash with a
    probability of 2**-64.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = hash_array(np.array(tokens, dtype=object), categorize=False)
    run = min(words, len(hashes))
    count = len(hashes) - run + 1
    rolled = hashes[:count].copy()
    for k in range(1, run):
        rolled = rolled * _STEP + hashes[k:count + k]
    rolled ^= rolled >> _HALF
    rolled *= _MIX
    rolled ^= rolled >> _HALF
    return np.unique(rolled)
