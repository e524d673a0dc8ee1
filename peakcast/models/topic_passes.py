"""Evaluate and refine fitted topics using the variational bound and update rule of Spark's online LDA optimizer.

``topics`` is the estimator's topics matrix, with one row per term of the size-limited vocabulary. Each pass is one
Spark job: tasks infer the topic mixtures of their documents, and a group-by sums the expected term counts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, transform, unwrap_udt

from peakcast.columns import N_TOPICS, TOPIC_WEIGHT_COLUMNS
from peakcast.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The prior for both mixtures and topics, and the mean absolute change at which a mixture has converged.
_DIRICHLET_PRIOR = 1 / N_TOPICS
_CONVERGENCE_TOLERANCE = 1e-3
_MIN_DOCS_PER_TASK = 1_000


def bag_of_words_columns() -> list[Column]:
    """Return the ``indices`` and ``values`` columns of a sparse or dense vector from ``topic_vectors``."""
    vector = unwrap_udt("_bag")
    indices = coalesce(
        vector["indices"], transform(vector["values"], lambda _, index: index)
    )
    return [indices.alias("indices"), vector["values"].alias("values")]


def materialize_bags_of_words(vectors: DataFrame, key: str, n_docs: int) -> DataFrame:
    """Materialize the ``bag_of_words_columns`` of ``topic_vectors`` output, in enough files to use all cores."""
    n_partitions = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_docs // _MIN_DOCS_PER_TASK + 1,
    )
    return materialize(
        vectors.repartition(n_partitions, key).select(*bag_of_words_columns())
    )


def update_topics(
    topics: np.ndarray, bags_of_words: DataFrame, learning_rate: float
) -> np.ndarray:
    """Return the topics after one variational update over the full output of ``materialize_bags_of_words``."""
    term_weights = np.exp(_dirichlet_expectation(topics.T)).T

    def compute_sufficient_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(term_weights.shape[::-1])
        for terms, values, mixtures in _infer_batches(batches, term_weights):
            topic_weights = np.exp(_dirichlet_expectation(mixtures))
            normalized = values / _term_normalizers(term_weights[terms], topic_weights)
            for topic, total in enumerate(sums):
                total += np.bincount(
                    terms.ravel(),
                    (normalized * topic_weights[:, [topic]]).ravel(),
                    len(total),
                )
        seen_terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_terms, *np.ascontiguousarray(sums[:, seen_terms])],
            ["term_id", *TOPIC_WEIGHT_COLUMNS],
        )

    schema = ", ".join(
        ["term_id bigint", *(f"{name} double" for name in TOPIC_WEIGHT_COLUMNS)]
    )
    term_ids, *sums = (
        bags_of_words.mapInArrow(compute_sufficient_stats, schema)
        .groupBy("term_id")
        .sum(*TOPIC_WEIGHT_COLUMNS)
        .toArrow()
        .columns
    )
    sufficient_stats = np.zeros(topics.shape)
    sufficient_stats[term_ids.to_numpy()] = np.column_stack(sums)
    return (1 - learning_rate) * topics + learning_rate * (
        sufficient_stats * term_weights + _DIRICHLET_PRIOR
    )


def perplexity_bound(topics: np.ndarray, counts: DataFrame) -> float:
    """Return the variational bound on per-term perplexity for term counts given as ``bag_of_words_columns``.

    Topic mixtures are inferred if ``counts`` has no ``mixture`` column.
    """
    term_weights = np.exp(_dirichlet_expectation(topics.T)).T

    def compute_partial_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_gamma = np.vectorize(math.lgamma)
        for terms, values, mixtures in _infer_batches(batches, term_weights):
            expected_logs = _dirichlet_expectation(mixtures)
            total = (
                values
                * np.log(_term_normalizers(term_weights[terms], np.exp(expected_logs)))
            ).sum()
            total += (
                (_DIRICHLET_PRIOR - mixtures) * expected_logs
                + log_gamma(mixtures)
                - math.lgamma(_DIRICHLET_PRIOR)
            ).sum()
            total += (
                math.lgamma(_DIRICHLET_PRIOR * N_TOPICS)
                - log_gamma(mixtures.sum(axis=1))
            ).sum()
            yield pa.record_batch({"bound": [total], "n_terms": [values.sum()]})

    bounds = counts.mapInArrow(compute_partial_bounds, "bound double, n_terms double")
    return math.exp(-bounds.agg(F.sum("bound") / F.sum("n_terms")).first()[0])


def _infer_batches(
    batches: Iterator[pa.RecordBatch], term_weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length and yield each bucket's term ids, zero-padded values and mixtures."""
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        all_terms, all_values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        starts = lengths.cumsum() - lengths
        buckets = np.frexp(lengths)[1]
        for bucket in np.unique(buckets[lengths > 0]):
            doc_indices = np.flatnonzero(buckets == bucket)[:, None]
            positions = np.arange(lengths[doc_indices].max())
            flat_indices = starts[doc_indices] + np.minimum(
                positions, lengths[doc_indices] - 1
            )
            terms = all_terms[flat_indices]
            values = all_values[flat_indices] * (positions < lengths[doc_indices])
            if "mixture" in batch.schema.names:
                proportions = (
                    batch["mixture"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, N_TOPICS)[doc_indices[:, 0]]
                )
                yield terms, values, proportions * (
                    _DIRICHLET_PRIOR * N_TOPICS + values.sum(axis=1, keepdims=True)
                )
            else:
                yield terms, values, _infer_mixtures(term_weights[terms], values)


def _infer_mixtures(term_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Infer each document's Dirichlet parameters, iterating from a uniform initialization until convergence."""
    mixtures = np.ones((len(values), N_TOPICS))
    doc_indices, current, is_active = (
        np.arange(len(values)),
        mixtures.copy(),
        np.ones(len(values), bool),
    )
    while len(doc_indices):
        topic_weights = np.exp(_dirichlet_expectation(current))
        updated = (
            _DIRICHLET_PRIOR
            + topic_weights
            * (
                (values / _term_normalizers(term_weights, topic_weights))[:, None]
                @ term_weights
            )[:, 0]
        )
        mixtures[doc_indices[is_active]] = updated[is_active]
        is_active &= np.abs(updated - current).mean(axis=1) > _CONVERGENCE_TOLERANCE
        current = updated
        # Compacting the arrays costs about as much as an update, so wait until a quarter of the rows have converged.
        if is_active.mean() < 0.75:
            state = (doc_indices, current, term_weights, values, is_active)
            doc_indices, current, term_weights, values, is_active = [
                array[is_active] for array in state
            ]
    return mixtures


def _term_normalizers(
    term_weights: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    return (term_weights @ topic_weights[:, :, None])[:, :, 0] + 1e-100


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log X] for X ~ Dirichlet(row), for each row of ``alpha``."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with six recurrence steps, combined in pairs, followed by the asymptotic series."""
    shifted, pair_product = x + 6, x * (x + 5)
    inv_square = 1 / (shifted * shifted)
    series = inv_square * (
        1 / 12
        - inv_square
        * (1 / 120 - inv_square * (1 / 252 - inv_square * (1 / 240 - inv_square / 132)))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (2 * x + 5)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )
