"""Minimizers: sample substrings of a text so that identical windows always select the same one."""

import numpy as np

from holdfast.llm.arrays import combine_hashes

# The position is packed into the low bits of its hash, so one minimum yields both. This caps the
# input size.
_POSITION_BITS = 22
MAX_BYTES = 1 << _POSITION_BITS


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its two halves."""
    if length >= 8:
        hashes = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
        width = 8
    else:
        hashes, width = data.astype(np.uint64), 1
    while width < length:
        shift = min(width, length - width)
        hashes = combine_hashes(hashes[:-shift], hashes[shift:])
        width = width + shift
    return hashes


def find_anchor_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties."""
    position_mask = np.uint64(MAX_BYTES - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    return (minima & position_mask).view(np.int64)
