"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), for many buckets at once.

Multikey quicksort separates the suffixes that differ early. Those still tied after a few words
share a long prefix, and a blind trie orders them with one string comparison each. Every step is
vectorised across all groups, so the work stays inside NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rinkstats.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_run_offsets,
)

WORD_BYTES = 8
SHALLOW_BYTES = 24
# Larger groups are partitioned further by quicksort before being inserted into tries.
MAX_TRIE_LEAVES = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array sorted by bucket and first ``depth`` bytes.

    ``starts`` holds the suffix offsets, grouped by bucket. Suffixes in the same bucket whose first
    ``depth`` bytes are equal are tied and share the lowest of their ranks.
    """
    ranks, tied_idx = _multikey_quicksort(data, starts, bucket_sizes, depth)
    if len(tied_idx):
        tied_idx = tied_idx[np.argsort(ranks[tied_idx])]
        ranks[tied_idx] += _BlindTries(
            data, starts[tied_idx], find_run_offsets(ranks[tied_idx]), depth
        ).smaller_counts()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranks by a shallow prefix, and the indices of tied suffixes for the tries to resolve."""
    words = sliding_window_view(data, WORD_BYTES).view(">u8")[:, 0]
    # A group's last suffix is its pivot, so one initial permutation makes every pivot random.
    suffix = np.random.default_rng(0).permutation(len(starts))
    group = sizes_to_segment_ids(sizes)[suffix]
    offsets = sizes_to_offsets(sizes)[:-1]
    prefix_len = np.zeros_like(sizes)
    ranks = np.empty_like(suffix)
    needs_deep_sort = np.zeros(len(suffix), bool)
    while len(suffix):
        key = words[starts[suffix] + np.minimum(prefix_len, depth - WORD_BYTES)[group]]
        key = key.astype(np.uint64)
        pivots = np.empty(len(offsets), np.uint64)
        pivots[group] = key
        partition = 3 * group + (key >= pivots[group]) + (key > pivots[group])
        partition_sizes = np.bincount(partition, minlength=3 * len(offsets)).reshape(
            -1, 3
        )
        offsets = (
            offsets[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        prefix_len = (prefix_len[:, None] + [0, WORD_BYTES, 0]).ravel()
        sizes = partition_sizes.ravel()

        is_tied = (sizes > 1) & (prefix_len < depth)
        needs_split = is_tied & (
            (prefix_len < SHALLOW_BYTES) | (sizes > MAX_TRIE_LEAVES)
        )
        is_active = needs_split[partition]
        finished = suffix[~is_active]
        finished_partition = partition[~is_active]
        ranks[finished], needs_deep_sort[finished] = (
            offsets[finished_partition],
            is_tied[finished_partition],
        )
        suffix = suffix[is_active]
        group = (np.cumsum(needs_split) - 1)[partition[is_active]]
        offsets = offsets[needs_split]
        prefix_len = prefix_len[needs_split]
    return ranks, np.flatnonzero(needs_deep_sort)


class _BlindTries:
    """One binary Patricia trie per group, whose nodes store only a bit position.

    Inserting suffix ``s`` creates the leaf ``~s`` and the internal node ``s``. A node's children
    are ``links[2 * node]`` and ``links[2 * node + 1]``; the roots are stored at the end of ``links``.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        group_offsets: np.ndarray,
        depth: int,
    ):
        self.data = data
        self.starts = starts
        self.sizes = np.diff(group_offsets)
        self.prefixes = sliding_window_view(data, depth)
        self.tested_bit = np.zeros(len(starts), np.int64)
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_offsets[:-1]]
        )
        self.roots = 2 * len(starts) + np.arange(len(self.sizes))
        for i in range(1, self.sizes.max()):
            active_groups = np.flatnonzero(self.sizes > i)
            self._insert(group_offsets[active_groups] + i, self.roots[active_groups])

    def smaller_counts(self) -> np.ndarray:
        """For each suffix, count the strictly smaller suffixes in its group."""
        counts = np.zeros(len(self.starts), np.int64)
        suffix = np.arange(len(counts))
        node = np.repeat(self.links[self.roots], self.sizes)
        while (is_internal := node >= 0).any():
            suffix = suffix[is_internal]
            node = node[is_internal]
            branch = self._bit(suffix, self.tested_bit[node])
            counts[suffix] += (
                branch * np.bincount(node[branch == 0], minlength=len(counts))[node]
            )
            node = self.links[2 * node + branch]
        return counts

    def _insert(self, suffix: np.ndarray, root: np.ndarray) -> None:
        total_bits = np.full(len(suffix), 8 * self.prefixes.shape[1])
        leaf = ~self.links[self._descend(suffix, root, total_bits)]
        diff_bits = (
            self.prefixes[self.starts[suffix]] ^ self.prefixes[self.starts[leaf]]
        )
        distinct_idx = np.flatnonzero(diff_bits.any(axis=1))
        mismatch_byte = (diff_bits[distinct_idx] != 0).argmax(axis=1)
        suffix = suffix[distinct_idx]
        mismatch_bit = (
            8 * mismatch_byte + _LEADING_ZEROS[diff_bits[distinct_idx, mismatch_byte]]
        )

        link = self._descend(suffix, root[distinct_idx], mismatch_bit)
        branch = self._bit(suffix, mismatch_bit)
        self.tested_bit[suffix] = mismatch_bit
        self.links[2 * suffix + branch] = ~suffix
        self.links[2 * suffix + 1 - branch] = self.links[link]
        self.links[link] = suffix

    def _descend(
        self, suffix: np.ndarray, root: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Return the link to the first leaf, or node testing ``stop_bit`` or later, on a suffix's path."""
        link = root.copy()
        active_idx = np.arange(len(suffix))
        while len(active_idx):
            node = self.links[link[active_idx]]
            should_descend = (node >= 0) & (
                self.tested_bit[node] < stop_bit[active_idx]
            )
            active_idx = active_idx[should_descend]
            node = node[should_descend]
            link[active_idx] = 2 * node + self._bit(
                suffix[active_idx], self.tested_bit[node]
            )
        return link

    def _bit(self, suffix: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffix] + (position >> 3)] >> (7 - (position & 7)) & 1
        )
