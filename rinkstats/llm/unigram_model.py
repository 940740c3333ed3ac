"""Unigram language model with add-one smoothing, used as a baseline for other language models."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.llm.arrays import NON_SPACE, TextBuffer, WordSpans, lists
from rinkstats.llm.count_models import CountModel, count_events


def fit_unigrams(docs: DataFrame, num_shards: int | None = None) -> CountModel:
    """Fit a unigram model on the ``text`` column, for use with ``score_documents``.

    Text is split on ASCII whitespace and A-Z is lowercased. Every text, even a null or empty one,
    gets one end token. Duplicate rows are counted each time. A token seen ``c`` times among ``N``
    tokens, with vocabulary size ``V``, has probability (c + 1) / (N + V + 1).
    Scoring returns ``n_tokens``, ``n_known`` (c > 0), ``train_tokens`` (N) and the log10
    ``base_score``, which is 0 if there was no training text.
    """
    model = count_events(docs, _UnigramScorer(), num_shards)
    total_tokens, vocab_size = model.counts.agg(
        F.sum("total"), F.sum("distinct")
    ).first()
    return model._replace(scorer=_UnigramScorer(total_tokens or 0, vocab_size or 0))


@dataclass(frozen=True)
class _UnigramScorer:
    total: int = 0
    distinct: int = 0
    outputs = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"

    def events(self, texts: pa.Array) -> pa.ListArray:
        words = WordSpans.of(texts, NON_SPACE)
        text_ends = TextBuffer.of(texts).offsets[1:]
        # The end token is the empty string, which cannot collide with a real token.
        tokens = words._replace(
            starts=np.insert(words.starts, words.offsets[1:], text_ends),
            ends=np.insert(words.ends, words.offsets[1:], text_ends),
        )
        return lists(tokens.to_arrow(), words.offsets + np.arange(len(texts) + 1))

    def route(self, events: pa.Array) -> np.ndarray:
        return TextBuffer.of(events).hashes()

    def load(
        self, events: pa.Array, counts: np.ndarray
    ) -> Callable[[pa.Array], np.ndarray]:
        padded_counts = np.append(counts, 0)
        return lambda queries: padded_counts[
            pc.index_in(queries, events).fill_null(-1).to_numpy()
        ]

    def summarize(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        log_probs = np.log10((values + 1) / (self.total + self.distinct + 1))
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(values > 0, offsets[:-1], dtype=np.int64),
            "train_tokens": np.full(len(offsets) - 1, self.total),
            "base_score": np.add.reduceat(log_probs, offsets[:-1]),
        }
