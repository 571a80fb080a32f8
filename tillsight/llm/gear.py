"""Content-defined cut points from a gear rolling hash.

The hash of a position depends on the 32 values up to it and on nothing else,
so equal passages are cut at equal places wherever they stand. The hash is
computed for a whole text at once by doubling: the hash of 2w values is that of
the last w plus that of the w before, shifted by w bits.
"""

from __future__ import annotations

import numpy as np

GEAR = np.random.default_rng(20_240_101).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hash(values: np.ndarray) -> np.ndarray:
    """The rolling hash at every position of an array of values below 256."""
    h = GEAR[values]
    for width in (1, 2, 4, 8, 16):
        if len(h) > width:
            h[width:] += h[:-width] << np.uint32(width)
    return h


def cut_points(values: np.ndarray, bits: int, least: int, most: int) -> list[int]:
    """Ends of the chunks of ``values``, the last one its length.

    A chunk ends where the top ``bits`` of the hash are zero, once it has
    ``least`` values, and at ``most`` values in any case.
    """
    n = len(values)
    ends, last = [], 0
    for cut in (np.flatnonzero(gear_hash(values) >> np.uint32(32 - bits) == 0) + 1).tolist():
        while cut - last > most:
            last += most
            ends.append(last)
        if cut - last >= least:
            ends.append(cut)
            last = cut
    while n - last > most:
        last += most
        ends.append(last)
    if last < n:
        ends.append(n)
    return ends
