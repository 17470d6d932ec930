"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import combine_hashes, splitmix64

_POOL_BITS = 16
_ELEMENT_BATCH_SIZE = 512


class WeightedMinHashSampler:
    """Draws ``n_samples`` consistent samples from a weighted set.

    The algorithm needs three random numbers per element and sample (``r``, ``c`` and ``beta`` in
    the paper). They are read from three precomputed pools at offsets derived from the element's
    hash, which is much cheaper than generating them each time.
    """

    def __init__(self, n_samples: int, seed: int) -> None:
        pool_size = (1 << _POOL_BITS) + n_samples
        draws = splitmix64(
            splitmix64(np.array([seed])) + np.arange(5 * pool_size, dtype=np.uint64)
        )
        uniform = ((draws >> 11) + 0.5).reshape(5, pool_size) / 2.0**53
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        self.n_samples = n_samples
        self._pools = [pool.astype(np.float32) for pool in (r, np.log(c), uniform[4])]

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: per sample, a hash of the argmin element and its quantised weight."""
        pools = [sliding_window_view(pool, self.n_samples) for pool in self._pools]
        offsets = splitmix64(elements).view(np.uint16).reshape(-1, 4)
        log_weights = np.log(weights.astype(np.float64)).astype(np.float32)[:, None]
        sample_ids = np.arange(self.n_samples)
        min_log_cost = np.full(self.n_samples, np.inf, np.float32)
        signature = np.zeros(self.n_samples, np.uint64)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            r, log_c, beta = (pool[offsets[batch, i]] for i, pool in enumerate(pools))
            level = np.floor(log_weights[batch] / r + beta)
            log_cost = log_c - r * (level - beta + 1)
            argmin = log_cost.argmin(axis=0)
            argmin_level = level[argmin, sample_ids].astype(np.int64).view(np.uint64)
            is_new_min = log_cost[argmin, sample_ids] < min_log_cost
            min_log_cost[is_new_min] = log_cost[argmin, sample_ids][is_new_min]
            signature[is_new_min] = combine_hashes(
                elements[batch][argmin], argmin_level
            )[is_new_min]
        return signature

    def band_keys(
        self, elements: np.ndarray, weights: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return one LSH key per band of consecutive samples.

        Samples are salted with their position so that keys from different bands do not collide.
        """
        sample_ids = np.arange(self.n_samples, dtype=np.uint64)
        salted_hashes = splitmix64(
            combine_hashes(self.sample(elements, weights), sample_ids)
        )
        return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
