"""Toxicity severity scoring using cumulative-link ordinal regression on sparse term features.

The model is P(grade > k) = sigmoid(weights . features - thresholds[k]), with one set of weights
shared by all the ordered thresholds. Terms are words and their byte prefixes, and each feature is a
term frequency with pivoted length normalisation. Weights are non-negative, so non-toxic words
cannot offset toxic ones.

Spark selects the terms and builds features for a bounded sample, which is used to fit the few
thousand parameters. Scoring is a scan of all documents.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, sqrt, xxhash64

from rinkstats.llm.arrays import (
    ALPHANUMERIC,
    SpanHashes,
    WordSpans,
    lists,
    sizes_to_segment_ids,
    find_run_offsets,
)
from rinkstats.llm.batches import Batches, slices, with_arrow_columns
from rinkstats.llm.documents import pack_doc_columns, text_digest, unpack_doc_columns
from rinkstats.llm.workspace import workspace
from rinkstats.operators.joins import broadcast_if_small
from rinkstats.session import stage

STEM_BYTES = (5, 7)
# The standard slope for pivoted length normalisation.
_LENGTH_SLOPE = 0.75
# A term is a candidate only if its documents' toxic rate is above the base rate by at least this
# factor, or their non-toxic rate is below the overall non-toxic rate by at least this factor.
_MIN_LIFT = 2
_COUNTED_BYTES = 4 << 20
_STEPS, _STEP_SIZE = 400, 0.3


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: hashed ``terms``, their ``weights``, and the ``thresholds`` between ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    mean_bytes: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = _build_features(texts, self.terms, self.mean_bytes).times(
            self.weights, len(texts)
        )
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2000,
    penalty: float = 0.1,
    split_top_grade: int = 1,
) -> SeverityModel:
    """Fit a severity model on at most ``max_examples`` labelled documents.

    ``labels`` has columns (``doc_id``, ``grade``), where 0 is non-toxic and higher is more severe.
    The ``max_terms`` terms most strongly associated with toxicity become features, with an L1
    ``penalty`` on their weights. For binary labels, ``split_top_grade`` ranks the top-grade
    examples using an initial fit and splits them into that many equal-sized grades.

    Labels with a null id or grade are ignored. If an id or text has several labels, the highest is
    used. Examples are deduplicated by text. With no examples, the model always predicts grade 0.
    """
    doc_grades = (
        labels.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade")).dropna()
    )
    sample = doc_grades.orderBy(xxhash64("doc_id")).limit(max_examples)
    with workspace(docs.sparkSession):
        examples = stage(
            docs.select("doc_id", "text")
            .join(broadcast_if_small(sample, max_examples), "doc_id")
            .groupBy(text_digest())
            .agg(first("text").alias("text"), F.max("grade").alias("grade"))
        )
        base_rate, mean_bytes = examples.selectExpr(
            "avg(int(grade > 0))", "greatest(avg(octet_length(text)), 1)"
        ).first()
        if base_rate is None:
            return SeverityModel(
                np.empty(0, np.int64), np.empty(0), np.empty(0), np.zeros(1), 1.0
            )
        terms = _select_terms(examples, base_rate, max_terms)
        features, grades = _collect_features(examples, terms, mean_bytes, max_examples)

    weights, thresholds = _maximize_likelihood(features, grades, len(terms), penalty)
    if split_top_grade > 1 and len(thresholds):
        is_top_grade = grades == grades.max()
        scores = features.times(weights, len(grades))[is_top_grade]
        bin_edges = np.quantile(scores, np.arange(1, split_top_grade) / split_top_grade)
        grades[is_top_grade] += np.searchsorted(bin_edges, scores)
        weights, thresholds = _maximize_likelihood(
            features, grades, len(terms), penalty
        )
    is_nonzero = weights > 0
    return SeverityModel(
        terms[is_nonzero],
        weights[is_nonzero],
        thresholds,
        np.unique(grades),
        mean_bytes,
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add each text's ``expected_severity``, most likely ``grade``, ``p_toxic`` and ``toxic``.

    ``p_toxic`` is the probability of a grade above 0, and a text is toxic if that exceeds
    ``cutoff``. Null and empty texts score the same as a text with none of the model's terms. Rows
    are scored independently. Other columns pass through, unless overwritten by an output column of
    the same name.
    """

    def score_batch(texts: pa.Array) -> tuple:
        probabilities = model.probabilities(texts)
        p_toxic = probabilities[:, model.grades > 0].sum(axis=1)
        predicted_grades = model.grades[probabilities.argmax(axis=1)].astype(np.int32)
        return probabilities @ model.grades, predicted_grades, p_toxic, p_toxic > cutoff

    output_schema = "expected_severity double, grade int, p_toxic double, toxic boolean"
    return with_arrow_columns(docs, ["text"], score_batch, output_schema)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out rows that :func:`score_severity` flags as toxic, preserving all input columns."""
    scored = score_severity(docs.select("text", pack_doc_columns(docs)), model, cutoff)
    return scored.filter("NOT toxic").select(unpack_doc_columns(docs))


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], num_rows)

    def transposed_times(self, values: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.value * values[self.row], num_columns)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and hash of every occurrence of a word or stem."""
    words = WordSpans.of(texts, ALPHANUMERIC)
    span_hashes = SpanHashes(words.data)
    row_ids = sizes_to_segment_ids(words.counts)
    term_rows = [row_ids]
    term_hashes = [span_hashes.of(words.starts, words.ends)]
    for stem_size in STEM_BYTES:
        has_stem = words.ends - words.starts >= stem_size
        starts = words.starts[has_stem]
        term_rows.append(row_ids[has_stem])
        term_hashes.append(~span_hashes.of(starts, starts + stem_size))
    return np.concatenate(term_rows), pa.array(
        np.concatenate(term_hashes).view(np.int64)
    )


def _build_count_matrix(row_ids: np.ndarray, col_ids: np.ndarray) -> _SparseMatrix:
    packed_coords = np.sort(row_ids << 32 | col_ids)
    offsets = find_run_offsets(packed_coords)
    return _SparseMatrix(
        *np.divmod(packed_coords[offsets[:-1]], 1 << 32), np.diff(offsets)
    )


def _build_features(
    texts: pa.Array, terms: np.ndarray, mean_bytes: float
) -> _SparseMatrix:
    row_ids, term_hashes = _extract_terms(texts)
    col_ids = pc.index_in(term_hashes, pa.array(terms)).fill_null(-1).to_numpy()
    counts = _build_count_matrix(row_ids[col_ids >= 0], col_ids[col_ids >= 0])
    relative_length = pc.binary_length(texts).fill_null(0).to_numpy() / mean_bytes
    norm = 1 - _LENGTH_SLOPE + _LENGTH_SLOPE * relative_length
    return counts._replace(value=counts.value / norm[counts.row])


def _select_terms(examples: DataFrame, base_rate: float, max_terms: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch_slice in slices(batches, "text", _COUNTED_BYTES):
            row_ids, term_hashes = _extract_terms(batch_slice["text"])
            term_hashes = term_hashes.dictionary_encode()
            row_ids, term_ids, _ = _build_count_matrix(
                row_ids, term_hashes.indices.to_numpy()
            )
            toxic_counts = np.bincount(
                term_ids, batch_slice["grade"].to_numpy()[row_ids] > 0
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": term_hashes.dictionary,
                    "n": np.bincount(term_ids),
                    "toxic": toxic_counts,
                }
            )

    min_toxic_rate = min(_MIN_LIFT * base_rate, 1 - (1 - base_rate) / _MIN_LIFT)
    top_terms = (
        examples.mapInArrow(
            count_doc_frequencies, "term bigint, n bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), (F.sum("toxic") / F.sum("n")).alias("share"))
        .filter((col("n") > 1) & (col("share") >= min_toxic_rate))
        .orderBy(desc((col("share") - base_rate) * sqrt("n")), "term")
        .limit(max_terms)
    )
    return top_terms.select("term").toArrow()["term"].to_numpy()


def _collect_features(
    examples: DataFrame, terms: np.ndarray, mean_bytes: float, max_examples: int
) -> tuple[_SparseMatrix, np.ndarray]:
    def build_feature_lists(texts: pa.Array) -> tuple:
        row_ids, col_ids, values = _build_features(texts, terms, mean_bytes)
        group_by_row = partial(
            lists, offsets=np.searchsorted(row_ids, np.arange(len(texts) + 1))
        )
        return group_by_row(col_ids.astype(np.int32)), group_by_row(
            values.astype(np.float32)
        )

    features = with_arrow_columns(
        examples,
        ["text"],
        build_feature_lists,
        "columns array<int>, values array<float>",
    )
    table = features.drop("text").limit(max_examples).toArrow().sort_by("digest")
    col_ids, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    row_ids = sizes_to_segment_ids(pc.list_value_length(table["columns"]).to_numpy())
    return _SparseMatrix(row_ids, col_ids.astype(np.int64), values), table[
        "grade"
    ].to_numpy().astype(np.int64)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _maximize_likelihood(
    features: _SparseMatrix, grades: np.ndarray, num_terms: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds using full-batch projected Adam.

    The thresholds are the cumulative sum of an unconstrained first value and positive increments.
    """
    _, level, level_counts = np.unique(grades, return_inverse=True, return_counts=True)
    cumulative_probs = level_counts.cumsum()[:-1] / len(grades)
    increments = np.diff(np.log(cumulative_probs / (1 - cumulative_probs)), prepend=0)
    parameters = np.concatenate([np.zeros(num_terms), increments])
    lower_bounds = np.concatenate(
        [np.zeros(num_terms), np.where(np.arange(len(increments)), 0.01, -np.inf)]
    )
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _STEPS + 1):
        scores = features.times(parameters[:num_terms], len(grades))
        thresholds = np.concatenate(
            [[-np.inf], parameters[num_terms:].cumsum(), [np.inf]]
        )
        # The loss is -log(sigmoid(upper - score) - sigmoid(lower - score)).
        width_term = 1 / np.expm1(np.diff(thresholds))[level]
        grad_upper = _sigmoid(thresholds[level + 1] - scores) - 1 - width_term
        grad_lower = _sigmoid(thresholds[level] - scores) + width_term
        grad_thresholds = (
            np.bincount(level, grad_upper)[:-1] + np.bincount(level, grad_lower)[1:]
        )
        grad_weights = penalty - features.transposed_times(
            grad_upper + grad_lower, num_terms
        )
        gradient = np.concatenate([grad_weights, grad_thresholds[::-1].cumsum()[::-1]])

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - _STEP_SIZE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return parameters[:num_terms], parameters[num_terms:].cumsum()
