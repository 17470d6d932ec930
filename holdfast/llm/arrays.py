"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, a well-mixed bijection."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of ``uint64`` values."""
    combined = first * np.uint64(0xBF58476D1CE4E5B9)
    combined ^= combined >> 29
    combined += second
    combined *= np.uint64(0x94D049BB133111EB)
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def value_change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.binary_length(values).fill_null(0), np.int64)


def iter_batch_slices(
    sizes: npt.ArrayLike, max_size: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. A row over ``max_size`` gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def unpack_binary(
    blobs: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike
) -> np.ndarray:
    """Read the contents of an Arrow binary column as one flat NumPy array."""
    binary_array = blobs.cast(pa.large_binary())
    binary_array = (
        binary_array.combine_chunks()
        if isinstance(binary_array, pa.ChunkedArray)
        else binary_array
    )
    if not len(binary_array):
        return np.empty(0, dtype)
    _, offsets, data = binary_array.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data[start:stop], dtype)


def pack_binary(values: np.ndarray, lengths: npt.ArrayLike) -> pa.Array:
    """Split ``values`` into consecutive segments of the given lengths, as an Arrow binary column."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
