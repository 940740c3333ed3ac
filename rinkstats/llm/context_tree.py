"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modeled as eight binary decisions. Each decision has a tree whose *nodes* are the
contexts of 0 to ``depth`` preceding bytes. Every node averages its own Krichevsky-Trofimov (KT)
estimate with the product of its children's probabilities. Both depend only on counts, not on input
order, so distributed counts of *n-grams* (a byte plus its longest context) give exactly the tree
that a sequential pass over the corpus would build. The tree is not updated during scoring.

Subtrees rooted at two bytes of context are independent and are partitioned across the model's
shards. The top two levels have at most 257 * 255 nodes for any corpus and are sent to every task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from rinkstats.llm.arrays import TextBuffer, lists, mix64, expand_ranges
from rinkstats.llm.batches import Batches
from rinkstats.llm.count_models import CountModel, count_events, deserialize_table

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY = 0xFF
_SHARD_DEPTH = 2
_MAX_DEPTH = 6


def fit_context_tree(
    docs: DataFrame, depth: int = 4, lower_case: bool = False, shards: int | None = None
) -> CountModel:
    """Fit a context-tree model on the full ``text`` of each row, for use with ``score_documents``.

    Scoring returns ``score``, the log10 probability of a text's bytes and end-of-text marker, and
    ``bits_per_byte``, the code length with the marker counted as a byte. Null or empty text
    contributes only the marker, and duplicate rows are counted each time. With no training data,
    every byte costs eight bits.
    """
    if not _SHARD_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_SHARD_DEPTH} to {_MAX_DEPTH} bytes")
    model = count_events(docs, _ContextTreeScorer(depth, lower_case), shards)

    def compute_partial_top_stats(batches: Batches) -> Batches:
        for cell in (cell for batch in batches for cell in batch["cell"]):
            ngrams, counts = (
                column.to_numpy() for column in deserialize_table(cell.as_py()).columns
            )
            yield pa.record_batch(
                _build_shard_levels(ngrams, counts, depth)[1]._asdict()
            )

    stats_schema = "node bigint, zeros double, ones double, log_children double"
    top_stats = (
        model.counts.select("cell")
        .mapInArrow(compute_partial_top_stats, stats_schema)
        .groupBy("node")
    )
    top_stats = top_stats.sum(*_NodeStats._fields[1:]).toArrow().sort_by("node")
    levels, _ = _compute_level_weights(
        _NodeStats(*(c.to_numpy() for c in top_stats.columns)),
        range(_SHARD_DEPTH)[::-1],
    )
    return model._replace(scorer=replace(model.scorer, top_levels=levels))


class _NodeStats(NamedTuple):
    """Sorted node keys with their bit counts and the sum of their children's log probabilities.

    A key's lowest byte is a 1 followed by the bits decided so far. The higher bytes hold the
    context, most recent first, so dropping the highest one gives the parent's key.
    """

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def summed_to(self, depth: int) -> Self:
        keys, inverse = np.unique(
            _truncate_context(self.node, depth), return_inverse=True
        )
        return type(self)(
            keys, *(np.bincount(inverse, values, len(keys)) for values in self[1:])
        )


class _TreeLevel(NamedTuple):
    """The nodes at one depth. ``own`` is the posterior weight of each node's own KT estimate."""

    depth: int
    nodes: _NodeStats
    own: np.ndarray


def _truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys & ((1 << 8 * (depth + 1)) - 1)


def _expand_bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and observed bit for each of the eight decisions in every n-gram."""
    last_byte = ngrams[:, None] & 0xFF
    remaining_bits = np.arange(8, 0, -1)
    leaf_keys = ngrams[:, None] - last_byte + ((0x100 | last_byte) >> remaining_bits)
    return leaf_keys.ravel(), (last_byte >> (remaining_bits - 1) & 1).ravel()


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float)[inverse]


def _log_kt_estimate(nodes: _NodeStats) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of all bits observed at each node."""
    log_numerator = _log_gamma(nodes.zeros + 0.5) + _log_gamma(nodes.ones + 0.5)
    return log_numerator - _log_gamma(nodes.zeros + nodes.ones + 1) - math.log(math.pi)


def _compute_level_weights(
    nodes: _NodeStats, depths: Sequence[int]
) -> tuple[list[_TreeLevel], _NodeStats]:
    """Compute mixture weights bottom-up over ``depths``, starting with ``nodes`` at ``depths[0]``.

    Return the weighted levels and the stats for the parents of the last level.
    """
    levels = []
    for depth in depths:
        log_estimate = _log_kt_estimate(nodes)
        log_total = np.logaddexp(log_estimate, nodes.log_children)
        levels.append(_TreeLevel(depth, nodes, np.exp(log_estimate - log_total)))
        nodes = nodes._replace(log_children=log_total - math.log(2)).summed_to(
            depth - 1
        )
    return levels, nodes


def _build_shard_levels(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[list[_TreeLevel], _NodeStats]:
    (leaf_keys, bits), counts = _expand_bit_decisions(ngrams), np.repeat(counts, 8)
    leaves = _NodeStats(
        leaf_keys, counts * (1 - bits), counts * bits, np.zeros(len(leaf_keys))
    ).summed_to(depth)
    # A leaf uses only its KT estimate, which is equivalent to mixing that estimate with itself.
    leaves = leaves._replace(log_children=_log_kt_estimate(leaves))
    (leaf_level, *levels), top_stats = _compute_level_weights(
        leaves, range(depth, _SHARD_DEPTH - 1, -1)
    )
    return [leaf_level._replace(own=np.ones(len(leaves.node))), *levels], top_stats


def _log10_probabilities(
    ngrams: np.ndarray, levels: Sequence[_TreeLevel]
) -> np.ndarray:
    """Return log10 probabilities by mixing bit estimates bottom-up. Unseen nodes predict 0.5."""
    leaf_keys, bits = _expand_bit_decisions(ngrams)
    probs = np.full(len(leaf_keys), 0.5)
    for depth, nodes, node_weights in levels:
        lookup_keys = _truncate_context(leaf_keys, depth)
        node_idx = np.searchsorted(nodes.node, lookup_keys)
        hits = np.flatnonzero(np.append(nodes.node, -1)[node_idx] == lookup_keys)
        zeros = nodes.zeros[node_idx[hits]]
        ones = nodes.ones[node_idx[hits]]
        weight = node_weights[node_idx[hits]]
        estimate = (np.where(bits[hits], ones, zeros) + 0.5) / (zeros + ones + 1)
        probs[hits] = weight * estimate + (1 - weight) * probs[hits]
    return np.log10(probs).reshape(-1, 8).sum(axis=1)


@dataclass(frozen=True)
class _ContextTreeScorer:
    depth: int
    lower_case: bool
    top_levels: Sequence[_TreeLevel] = ()
    outputs = "score double, bits_per_byte double"

    def events(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = (
            TextBuffer.of(texts).lower() if self.lower_case else TextBuffer.of(texts)
        )
        pad_idx = np.append(np.repeat(offsets[:-1], self.depth), [len(data)] * 8)
        byte_windows = sliding_window_view(np.insert(data, pad_idx, BOUNDARY), 8).view(
            ">u8"
        )[:, 0]
        ngrams = (byte_windows.astype(np.uint64) >> 8 * (7 - self.depth)).view(np.int64)
        row_idx = np.arange(len(offsets))
        starts = expand_ranges(
            offsets[:-1] + self.depth * row_idx[:-1], np.diff(offsets) + 1
        )
        return lists(ngrams[starts], offsets + row_idx)

    def route(self, events: pa.Array) -> np.ndarray:
        return mix64(
            (_truncate_context(events.to_numpy(), _SHARD_DEPTH) >> 8).view(np.uint64)
        )

    def load(
        self, events: pa.Array, counts: np.ndarray
    ) -> Callable[[pa.Array], np.ndarray]:
        levels = [
            *_build_shard_levels(events.to_numpy(), counts, self.depth)[0],
            *self.top_levels,
        ]
        cached_log_probs = np.append(
            _log10_probabilities(events.to_numpy(), levels), np.nan
        )

        def evaluate(query_events: pa.Array) -> np.ndarray:
            idx = pc.index_in(query_events, events).fill_null(-1).to_numpy()
            log_probs = cached_log_probs[idx]
            log_probs[idx < 0] = _log10_probabilities(
                query_events.to_numpy()[idx < 0], levels
            )
            return log_probs

        return evaluate

    def summarize(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        score = np.add.reduceat(values, offsets[:-1])
        return {
            "score": score,
            "bits_per_byte": -score * math.log2(10) / np.diff(offsets),
        }
