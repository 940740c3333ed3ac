"""Byte-level BPE merging, using a heap over a linked list of each pre-token's bytes.

The adjacent pair that forms the lowest-ranked token is merged, leftmost first, until no mergeable
pairs remain. Nearly all pre-tokens are short and are merged in vectorized batches. Long pre-tokens
would stall a batch, so they are merged individually.
"""

from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rinkstats.llm.arrays import (
    TextBuffer,
    lists,
    mix64,
    sizes_to_offsets,
    expand_ranges,
)
from rinkstats.llm.perfect_hash import PerfectHash

# Each short pre-token is padded to the smallest of these widths that exceeds its length.
_WIDTHS = (8, 16, 32, 64, 128)
# Padded bytes per vectorized batch, sized so the linked lists and heaps fit in the CPU cache.
_TOGETHER_BYTES = 1 << 16
# The heap needs on the order of 100 bytes per input byte, so long pre-tokens are merged in chunks.
_CHUNK_BYTES = 1024
_OVERLAP_TOKENS = 4
_NO_TOKEN = 2**31 - 1


class BpeMerger:
    """Applies BPE merges. The vocabulary must contain a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self.ranks = dict(ranks)
        self.pairs = _PairRanks(ranks)
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        bucket_ids = np.searchsorted(_WIDTHS, TextBuffer.of(pretokens).sizes, "right")
        merged = []
        for bucket_id, width in enumerate(_WIDTHS):
            bucket = pretokens.filter(bucket_ids == bucket_id)
            batch_size = _TOGETHER_BYTES // width
            for start in range(0, len(bucket), batch_size):
                merged.append(
                    self._merge_together(
                        TextBuffer.of(bucket.slice(start, batch_size)), width
                    )
                )
        long_pretokens = pretokens.filter(bucket_ids == len(_WIDTHS)).to_pylist()
        long_encodings = [
            np.asarray(self._merge_in_chunks(pretoken)) for pretoken in long_pretokens
        ]
        merged.append(pa.array(long_encodings, pa.list_(pa.int32())))
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(bucket_ids, kind="stable"))
        )

    def _merge_together(self, pretokens: TextBuffer, width: int) -> pa.ListArray:
        positions = np.arange(len(pretokens.sizes) * width)
        byte_positions = expand_ranges(positions[::width], pretokens.sizes)
        # Each token id is stored at the position of the token's first byte.
        token_ids = np.full(len(positions), _NO_TOKEN)
        token_ids[byte_positions] = self.byte_ids[pretokens.data]
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_heap_keys(starts: np.ndarray) -> np.ndarray:
            return (
                self.pairs.of(token_ids[starts], token_ids[next_pos[starts]]) << 32
                | starts
            )

        no_pair_key = _NO_TOKEN << 32
        leaves = np.full(len(positions), no_pair_key)
        leaves[byte_positions] = compute_heap_keys(byte_positions)
        heaps = _TournamentHeaps(leaves, width)
        while len(min_keys := heaps.least[heaps.least < no_pair_key]):
            start = min_keys & 0xFFFFFFFF
            right_start = next_pos[start]
            end = next_pos[right_start]
            token_ids[start], token_ids[right_start] = min_keys >> 32, _NO_TOKEN
            next_pos[start], prev_pos[end] = end, start
            changed_positions = np.concatenate([prev_pos[start], start])
            heaps.replace(right_start, no_pair_key)
            heaps.replace(changed_positions, compute_heap_keys(changed_positions))
        has_token = token_ids != _NO_TOKEN
        return lists(
            token_ids[has_token].astype(np.int32), sizes_to_offsets(has_token)[::width]
        )

    def _merge_in_chunks(self, pretoken: bytes) -> array:
        """Return the same ids as :meth:`_merge_alone`, merging in chunks to bound the heap size.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
        encoding of its own bytes. Each chunk is therefore merged with an overlap of preceding
        tokens. If the first overlapping token is unchanged, all earlier tokens remain valid.
        Otherwise, the merge is retried with twice the overlap.
        """
        token_ids = self._merge_alone(pretoken[:_CHUNK_BYTES])
        for chunk_start in range(_CHUNK_BYTES, len(pretoken), _CHUNK_BYTES):
            overlap = _OVERLAP_TOKENS
            while True:
                start = chunk_start - sum(
                    self.lengths[token_id] for token_id in token_ids[-overlap:]
                )
                merged = self._merge_alone(pretoken[start : chunk_start + _CHUNK_BYTES])
                if start == 0 or merged[0] == token_ids[-overlap]:
                    break
                overlap *= 2
            token_ids[-overlap:] = merged
        return token_ids

    def _merge_alone(self, pretoken: bytes) -> array:
        get_rank, size = self.ranks.get, len(pretoken)
        # Doubly linked list of tokens, indexed by start offset. Removed nodes point to the end.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            right_start = next_pos[start]
            if next_pos[right_start] != end:
                continue
            next_pos[start], next_pos[right_start], prev_pos[end] = end, size, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        token_ids, start = array("i"), 0
        while start < size:
            token_ids.append(get_rank(pretoken[start : next_pos[start]]))
            start = next_pos[start]
        return token_ids


class _PairRanks:
    """Lookup table from token pairs to merged ranks, covering every split into two tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        rank_by_pair = {_NO_TOKEN << 32 | _NO_TOKEN: _NO_TOKEN}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    rank_by_pair[ranks[token[:split]] << 32 | ranks[token[split:]]] = (
                        rank
                    )
        pair_hashes = mix64(np.fromiter(rank_by_pair, np.uint64))
        self.perfect_hash = PerfectHash(pair_hashes)
        slot_order = np.argsort(self.perfect_hash.slots(pair_hashes))
        self.pairs = pair_hashes[slot_order]
        self.ranks = np.fromiter(rank_by_pair.values(), np.int64)[slot_order]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_hashes = mix64((left << 32 | right).view(np.uint64))
        slots = self.perfect_hash.slots(pair_hashes)
        return np.where(self.pairs[slots] == pair_hashes, self.ranks[slots], _NO_TOKEN)


class _TournamentHeaps:
    """One tournament heap per block of ``width`` keys. Each node is the minimum of its children."""

    def __init__(self, keys: np.ndarray, width: int):
        self.levels = [keys]
        for _ in range(width.bit_length() - 1):
            self.levels.append(keys := np.minimum(keys[::2], keys[1::2]))
        self.least = keys

    def replace(self, positions: np.ndarray, keys: np.ndarray | int) -> None:
        self.levels[0][positions] = keys
        for child_level, parent_level in pairwise(self.levels):
            keys = np.minimum(keys, child_level[positions ^ 1])
            positions = positions >> 1
            parent_level[positions] = keys
