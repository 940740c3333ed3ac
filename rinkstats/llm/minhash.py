"""Word shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from rinkstats.llm.arrays import (
    NON_SPACE,
    SpanHashes,
    TextBuffer,
    WordSpans,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    expand_ranges,
)


class Shingles:
    """Shingles of ``width`` consecutive words for a batch of texts.

    A text with fewer than ``width`` words produces one shingle, and an empty text produces none.
    """

    def __init__(self, texts: pa.Array, width: int):
        self.words = WordSpans.of(texts, NON_SPACE)
        self.width = width
        word_counts = self.words.counts
        self.counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        self.offsets = sizes_to_offsets(self.counts)
        self.first = expand_ranges(self.words.offsets[:-1], self.counts)
        self.end = self.first + np.repeat(np.minimum(word_counts, width), self.counts)
        self.hashes = SpanHashes(self.words.hashes()).of(self.first, self.end)

    def set_sizes(self) -> list[int]:
        """Count the distinct shingles in each text, comparing words to rule out hash collisions."""
        text_idx = sizes_to_segment_ids(self.counts)
        words = self.words.to_arrow()
        keys = self.hashes + text_idx.astype(np.uint64)
        order = np.argsort(keys)
        ties = np.flatnonzero(np.diff(keys[order]) == 0)
        prev_idx, dup_idx = order[ties], order[ties + 1]

        def get_words(shingle_idx: np.ndarray) -> pa.Array:
            starts = self.first[shingle_idx]
            return words.take(expand_ranges(starts, self.end[shingle_idx] - starts))

        if np.array_equal(text_idx[prev_idx], text_idx[dup_idx]) and get_words(
            prev_idx
        ).equals(get_words(dup_idx)):
            return (
                self.counts - np.bincount(text_idx[dup_idx], minlength=len(self.counts))
            ).tolist()
        return [len(shingle_ids) for shingle_ids in self.exact_sets()]

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingle ids, dictionary-encoded to avoid hash collisions."""
        word_ids = np.append(
            self.words.to_arrow().dictionary_encode().indices, np.int32(-1)
        )
        shingle_words = np.empty((len(self.first), self.width), np.int32)
        for position in range(self.width):
            word_idx = self.first + position
            shingle_words[:, position] = word_ids[
                np.where(word_idx < self.end, word_idx, -1)
            ]
        rows = TextBuffer(
            shingle_words.ravel().view(np.uint8),
            4 * self.width * np.arange(len(shingle_words) + 1),
        )
        ids = rows.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)
        return [
            _deduplicate_sorted(shingle_ids)
            for shingle_ids in np.split(ids, self.offsets[1:-1])
        ]

    def signatures(self, size: int, seed: int) -> np.ndarray:
        """Compute each text's MinHash signature using ``size`` random permutations."""
        hashes = (self.hashes >> 32).astype(np.uint32)
        non_empty = self.counts > 0
        multipliers = (
            np.random.default_rng(seed).integers(2**32, size=size, dtype=np.uint32) | 1
        )
        starts = self.offsets[:-1][non_empty]
        signatures = np.zeros((len(non_empty), size), np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[non_empty] = np.column_stack(min_hashes)
        return signatures


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. The false negative rate for a pair exactly at the
    threshold is at most ``miss_probability``, split evenly between LSH banding and pruning. There
    are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_rows: int = 6
    batches: int = 8
    batch_size: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @cached_property
    def bands(self) -> int:
        """Number of LSH bands needed to reach the target recall for a pair at the threshold."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability / 2, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum matches to keep a pair after each batch (Satuluri and Parthasarathy, 2012).

        Given ``m`` matches in ``n`` hashes and a uniform prior, the posterior similarity is
        Beta(m+1, n-m+1), and its mass above the threshold is P(Binomial(n+1, threshold) <= m). A
        pair is pruned once that mass falls below a cutoff. Scaling the cutoff by ``1 - threshold``
        turns it into a bound on the false negative rate.
        """
        cutoff = self.miss_probability / 2 / self.batches * (1 - self.threshold)
        min_matches, p = [], self._fraction
        for batch in range(1, self.batches + 1):
            n = batch * self.batch_size + 1
            cdf = accumulate(
                math.comb(n, m) * p**m * (1 - p) ** (n - m) for m in range(n + 1)
            )
            min_matches.append(sum(prob < cutoff for prob in cdf))
        return min_matches

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(str(self.threshold))

    def buckets(self, shingles: Shingles) -> np.ndarray:
        """Compute each text's LSH bucket for every band."""
        signatures = shingles.signatures(self.bands * self.band_rows, seed=1)
        buckets = np.arange(self.bands, dtype=np.uint64) << 32
        for row in np.split(signatures, self.band_rows, axis=1):
            buckets = mix64(buckets ^ row)
        return buckets.view(np.int64)

    def test_signatures(self, shingles: Shingles) -> list[np.ndarray]:
        """Compute the signature batches used for pruning.

        These are independent of the banding signatures, which are biased toward their candidates.
        """
        signatures = shingles.signatures(self.batches * self.batch_size, seed=2)
        return np.split(signatures, self.batches, axis=1)

    def survivors(
        self, batches: list[np.ndarray], text_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` for ``text_idx`` that pass pruning in every signature batch."""
        matches = np.zeros(len(candidates), np.int64)
        for signatures, min_matches in zip(batches, self.least_matches, strict=True):
            if not len(candidates):
                break
            matches += (signatures[candidates] == signatures[text_idx]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def is_similar(self, intersection_size: int, union_size: int) -> bool:
        return (
            intersection_size * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )
