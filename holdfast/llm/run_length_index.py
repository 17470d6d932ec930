"""A run-length compressed Burrows-Wheeler transform (BWT) index over one task's byte strings.

The BWT of repetitive text has few runs, and the index stores only a few values per run (the
r-index of Gagie, Navarro and Prezza, 2018). The full suffix array is needed only to build it.
"""

import numpy as np

from holdfast.llm import anchors
from holdfast.llm.arrays import value_change_mask, lengths_to_offsets, concat_ranges

# Tuning parameters for the suffix sort. They affect only speed.
_PREFIX_SYMBOLS = 16
_ANCHOR_SYMBOLS = 2
_HASH_BATCH_SYMBOLS = 1 << 15


class RunLengthIndex:
    """An index over byte strings of the given ``lengths``, concatenated in ``data``.

    Positions include a unique terminator after each string, so no match crosses a string boundary.
    String ``i`` begins at ``starts[i]``. Match lengths are exact up to ``horizon``; longer matches
    are capped at ``horizon``.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, horizon: int) -> None:
        self.lengths, self.horizon = lengths, horizon
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self.size = len(data) + len(lengths)
        text = np.empty(self.size, np.int32)
        text[self.starts + lengths] = np.arange(len(lengths))
        text[concat_ranges(self.starts, lengths)] = data.astype(np.int32) + len(lengths)

        # Each BWT row holds the symbol preceding that row's suffix.
        bwt_positions = (build_suffix_array(text) - 1) % self.size
        self._first_rows = np.flatnonzero(value_change_mask(text[bwt_positions]))
        self._last_rows = np.append(self._first_rows[1:], self.size) - 1
        first_samples = bwt_positions[self._first_rows]
        last_samples = bwt_positions[self._last_rows]

        # The LF mapping (one step back in the text) keeps runs contiguous and sorts them by symbol.
        run_order = np.argsort(text[first_samples], kind="stable")
        self._targets = np.empty_like(self._first_rows)
        self._targets[run_order] = lengths_to_offsets(
            (self._last_rows - self._first_rows + 1)[run_order]
        )[:-1]

        # So only run boundaries get new neighbours under LF, and those are run boundaries too.
        boundary_lcp = _common_prefix_lengths(
            text, last_samples[run_order[:-1]], first_samples[run_order[1:]], horizon
        )
        self._match_above, self._match_below = np.zeros((2, len(run_order)), np.int32)
        self._match_above[run_order[1:]] = self._match_below[run_order[:-1]] = (
            boundary_lcp
        )

    @property
    def n_runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest common prefix (LCP) with a smaller and a larger suffix.

        All strings are traversed backwards in lockstep using the LF mapping. Within a run the match
        length grows by one per step; at a run boundary it resets to the sampled value.
        """
        run_lengths = self._last_rows - self._first_rows + 1
        lf_mapping = concat_ranges(self._targets, run_lengths)
        inverse_sa = np.empty(self.size, np.int32)
        # Terminators sort first, so string i ends in row i. Order the strings longest first so that
        # the unfinished ones are always a prefix of the array.
        row = np.argsort(-self.lengths)
        position = (self.starts + self.lengths)[row]
        inverse_sa[position] = row
        active_counts = len(row) - np.cumsum(np.bincount(self.lengths))[:-1]
        for n_active in active_counts.tolist():
            row = lf_mapping[row[:n_active]]
            position = position[:n_active] - 1
            inverse_sa[position] = row
        return (
            self._grown_matches(inverse_sa, self._targets, self._match_above),
            self._grown_matches(
                inverse_sa, self._targets + run_lengths - 1, self._match_below
            ),
        )

    def _grown_matches(
        self, inverse_sa: np.ndarray, sampled_rows: np.ndarray, samples: np.ndarray
    ) -> np.ndarray:
        """Compute each position's match length as the next sampled LCP plus the distance to it."""
        lcp = np.full(self.size, -1, np.int32)
        lcp[sampled_rows] = samples
        lcp = lcp[inverse_sa]
        sampled_positions = np.flatnonzero(lcp >= 0).astype(np.int32)
        match_ends = np.repeat(
            sampled_positions + lcp[sampled_positions],
            np.diff(sampled_positions, prepend=-1),
        )
        return np.minimum(
            match_ends - np.arange(self.size, dtype=np.int32), self.horizon
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text whose last symbol is unique.

    Suffixes that share a short prefix select the same anchor within it, so their order is that of
    the suffixes at their anchors. Only the anchor suffixes then need the many prefix-doubling
    rounds required to distinguish long repeats.
    """
    prefix_rank, prefix_length = _rank_prefixes(text)
    anchor_positions, anchor_idx = _find_next_anchors(text, prefix_length)
    anchor_rank = _rank_chains(
        prefix_rank[anchor_positions], anchor_idx[anchor_positions]
    )
    suffixes, _ = _sort_with_indices(
        prefix_rank * np.int64(len(anchor_positions)) + anchor_rank[anchor_idx]
    )
    return suffixes.astype(np.int32)


def _rank_prefixes(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense-rank suffixes by at least ``_PREFIX_SYMBOLS`` symbols; return ranks and prefix length."""
    size, rank, prefix_length = len(text), text, 1
    while prefix_length < _PREFIX_SYMBOLS:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = max((63 - size.bit_length()) // rank_bits, 2)
        keys = np.zeros(size, np.int64)
        for shift in range(0, min(ranks_per_key * prefix_length, size), prefix_length):
            keys <<= rank_bits
            keys[: size - shift] |= rank[shift:]
        suffixes, keys = _sort_with_indices(keys)
        rank = np.empty(size, np.int32)
        prefix_length = ranks_per_key * prefix_length
        rank[suffixes] = np.cumsum(value_change_mask(keys), dtype=np.int32) - 1
    return rank, prefix_length


def _find_next_anchors(
    text: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions and, for each suffix, the index of its anchor.

    A suffix selects its anchor from its first ``prefix_length`` symbols. The anchor is strictly
    after the start of the suffix, except for the last suffix, which is its own anchor.
    """
    padded = np.pad(text[1:], (0, prefix_length - 1))
    anchor_positions = np.empty(len(text), np.int32)
    for start in range(0, len(text), _HASH_BATCH_SYMBOLS):
        stop = start + _HASH_BATCH_SYMBOLS
        hashes = anchors.hash_substrings(
            padded[start : stop + prefix_length - 2], _ANCHOR_SYMBOLS
        )
        anchor_offsets = anchors.find_anchor_positions(
            hashes, prefix_length - _ANCHOR_SYMBOLS
        )
        anchor_positions[start:stop] = np.minimum(
            start + 1 + anchor_offsets, len(text) - 1
        )
    anchor_changed = value_change_mask(anchor_positions)
    return (
        anchor_positions[anchor_changed],
        np.cumsum(anchor_changed, dtype=np.int32) - 1,
    )


def _rank_chains(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Rank items by key, breaking ties with the keys along their chain of ``successors``.

    All chains must be distinct. Each prefix-doubling round sorts only the items that are still tied.
    """
    size, successors = len(keys), successors.copy()
    items, keys = _sort_with_indices(keys.astype(np.int64))
    rows = np.arange(size)
    rank = np.empty(size, np.int32)
    while len(rows):
        is_group_start = value_change_mask(keys)
        group_rank = np.maximum.accumulate(rows * is_group_start)
        rank[items] = group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        items, rows = items[tied], rows[tied]
        next_items = successors[items]
        successors[items] = successors[next_items]
        order, keys = _sort_with_indices(group_rank[tied] * size + rank[next_items])
        items = items[order]
    return rank


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative ``int64`` keys and return the sort indices and the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.int32)
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return order, packed


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each ``left`` and ``right`` suffix pair, capped at ``max_length``."""
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    for length in range(1, max_length + 1):
        is_match = text[left] == text[right]
        active_pairs = active_pairs[is_match]
        left = left[is_match] + 1
        right = right[is_match] + 1
        if not len(active_pairs):
            break
        lengths[active_pairs] = length
    return lengths
