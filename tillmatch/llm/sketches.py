"""Similarity sketches of sets: short rows of numbers that agree as often as the sets overlap.

Each coordinate of a sketch is a bin. In the first rounds every element is
thrown into one bin, by another hash each round, and the smallest element stays.
A bin keeps what the earliest round put there. Whatever is still empty after as
many rounds as there are bins is filled in one more round per bin, in which all
elements compete for that bin. So every coordinate is filled, small sets
included, and the share of equal coordinates stays close to the Jaccard
similarity. Large sets need a round or two, not one hash per coordinate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillmatch.llm.words import mix

_U = np.uint64
_EMPTY = _U((1 << 64) - 1)
_STEP = 0x9E3779B97F4A7C15


def sketch(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set of 64-bit hashes; none may be empty."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = np.full(len(sets) * size, _EMPTY)
    for turn in range(2 * size):
        hashes = mix(elements + _U((turn + 1) * _STEP % (1 << 64)))
        bin_of = ((hashes >> _U(32)) * _U(size) >> _U(32)).astype(np.int64) if turn < size else turn - size
        place = owner * size + bin_of
        free = bins[place] == _EMPTY
        np.minimum.at(bins, place[free], hashes[free] << _U(32) >> _U(1))
        unfinished = (bins.reshape(-1, size) == _EMPTY).any(axis=1)[owner]
        if not unfinished.any():
            break
        elements, owner = elements[unfinished], owner[unfinished]
    return bins.reshape(-1, size)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A key for every ``rows`` coordinates in a row; sets that agree in all of them share it."""
    bands = sketches.reshape(len(sketches), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys * _U(31) + bands[:, :, i])
    return keys
