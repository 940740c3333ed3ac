"""A minimal perfect hash function with vectorized lookups."""

import numpy as np

from rinkstats.llm.arrays import mix64


class PerfectHash:
    """Maps ``n`` distinct 64-bit hashes one-to-one onto ``range(n)`` using hash-and-displace.

    Keys are hashed into ``n`` buckets. A multi-key bucket stores the first seed that maps all its
    keys to free slots. A single-key bucket stores a remaining slot directly, as its bitwise
    complement.
    """

    def __init__(self, hashes: np.ndarray):
        n_keys = len(hashes)
        if len(np.unique(hashes)) < n_keys:
            raise ValueError("the keys' hashes are not distinct")
        self.seeds = np.zeros(n_keys, np.int64)
        is_free = np.ones(n_keys, bool)
        buckets = self._reduce(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        # Place the largest buckets first, while most slots are still free.
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            seed = 0
            while len(pending):
                seed += 1
                slots = self._reduce(mix64(hashes[pending] + seed))
                collision_free = is_free[slots] & (np.bincount(slots)[slots] == 1)
                is_placed = ~np.isin(
                    buckets[pending], buckets[pending[~collision_free]]
                )
                self.seeds[buckets[pending[is_placed]]], is_free[slots[is_placed]] = (
                    seed,
                    False,
                )
                pending = pending[~is_placed]
        self.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys also get a slot, so callers must verify a match."""
        seeds = self.seeds[self._reduce(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._reduce(mix64(hashes + seeds.view(np.uint64)))
        )

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self.seeds)).view(np.int64)
