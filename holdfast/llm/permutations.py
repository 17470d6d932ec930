"""Pseudorandom permutations that are computed per index and never stored."""

import numpy as np

from holdfast.llm.arrays import splitmix64

_FEISTEL_ROUNDS = 6


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the permutation of ``range(size)`` selected by ``key``.

    A Feistel network permutes the range up to the next power of four and is reapplied until the
    result is in range (cycle walking; Black and Rogaway, 2002). Out-of-range indices are returned
    unchanged.
    """
    result, size, key = (values.astype(np.uint64) for values in (index, size, key))
    half_bits = (np.frexp(size.astype(np.float64))[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(result < size)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        round_key = key[pending]
        for _ in range(_FEISTEL_ROUNDS):
            round_key = splitmix64(round_key)
            left, right = right, left ^ splitmix64(right ^ round_key) & mask
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)
