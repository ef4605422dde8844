"""Simple-8b: whole numbers packed into 64-bit words.

The low four bits of a word are its selector, the other 60 hold its values: ``COUNTS[selector]`` of
them, in equal widths. The last selector is an escape: the 60 bits are then the place of one value,
too wide to pack, in a list beside the words. Values are packed in blocks of ``BLOCK``, and no word
spans two blocks, so that any block can be decoded by itself from its first word.
"""

from __future__ import annotations

import numpy as np

COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = tuple(60 // count for count in COUNTS)
ESCAPE = 15
BLOCK = 1024

_U = np.uint64


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped values) of an array of unsigned 64-bit values."""
    values = np.ascontiguousarray(values, _U)
    total = len(values)
    if not total:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, _U)
    widest = np.frexp(values.astype(np.float64))[1].astype(np.uint8)  # bits of the widest of the next ``span`` values
    room = np.resize(np.arange(BLOCK, 0, -1, dtype=np.uint16), total)
    selector, span = np.full(total, ESCAPE, np.uint8), 1
    for k in reversed(range(len(COUNTS))):
        more, span = COUNTS[k] - span, COUNTS[k]
        if more:
            widest = np.maximum(widest, np.append(widest[more:], np.full(min(more, total), 255, np.uint8)))
        selector[(widest <= WIDTHS[k]) & (room >= span)] = k
    steps = np.array([*COUNTS, 1, 1])[selector]

    at, taken = np.arange(0, total, BLOCK), []  # all blocks move on word by word, side by side
    ends = np.minimum(at + BLOCK, total)
    while len(at):
        taken.append(at)
        at = at + steps[at]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.sort(np.concatenate(taken))

    chosen = selector[starts]
    words = chosen.astype(_U)
    for k, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        rows = np.flatnonzero(chosen == k)
        for n in range(count if len(rows) else 0):
            words[rows] |= values[starts[rows] + n] << _U(4 + n * width)
    rows = np.flatnonzero(chosen == ESCAPE)
    words[rows] |= np.arange(len(rows), dtype=_U) << _U(4)
    return words, np.searchsorted(starts, np.arange(0, total, BLOCK)), values[starts[rows]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of a run of words that begins and ends with blocks."""
    chosen = (words & _U(15)).astype(np.intp)
    counts = np.array([*COUNTS, 1, 1])[chosen]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), _U)
    for k, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        rows = np.flatnonzero(chosen == k)
        for n in range(count if len(rows) else 0):
            values[starts[rows] + n] = (words[rows] >> _U(4 + n * width)) & _U((1 << width) - 1)
    rows = np.flatnonzero(chosen == ESCAPE)
    values[starts[rows]] = escaped[(words[rows] >> _U(4)).astype(np.intp)]
    return values
