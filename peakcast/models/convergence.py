"""Convergence analysis that fits the topic model with an increasing number of passes.

Refitting from scratch reproduces training with that many passes exactly, but repeats all earlier passes because Spark's
estimator does not support warm starts. It is used for the pass count that training uses, and for higher counts while
that stays cheap. After that, ``models.topic_passes`` resumes from the last fit. Every pass reads the same materialized
vectors in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from peakcast.concurrency import run_concurrently
from peakcast.models.sampling import split_train_test, repartition_deterministically
from peakcast.models.topic_passes import (
    update_topics,
    perplexity_bound,
    materialize_bags_of_words,
)
from peakcast.models.topics import (
    LEARNING_DECAY,
    LEARNING_OFFSET,
    PASSES,
    TopicModel,
    Weighting,
    has_known_terms,
    topic_vectors,
)
from peakcast.models.vocabulary import Vocabulary
from peakcast.sources.scratch import materialize
from peakcast.sources.tables import create_small_table

# Maximum document reads (documents times passes) for an additional refit from scratch.
MAX_REFIT_READS = 250_000

_REPORT_SCHEMA = "passes int, perplexity double, improvement double, converged boolean, above_best double"


def fit_until_converged(
    docs: DataFrame,
    key: str,
    weighting: Weighting = "tfidf",
    tolerance: float = 0.01,
    max_passes: float = math.inf,
) -> DataFrame:
    """Fit on 80% of the documents until held-out perplexity improves by less than ``tolerance`` per pass.

    Return one row per number of ``passes``, with the held-out ``perplexity``, its relative ``improvement`` per added
    pass, whether the fit has ``converged``, and its relative gap to the lowest perplexity (``above_best``). The result
    is empty if no held-out term is in the vocabulary.
    """
    rows: list[tuple] = []
    for passes, perplexity in _iter_perplexities(
        split_train_test(docs, key), key, weighting
    ):
        improvement = (
            1 - (perplexity / rows[-1][1]) ** (1 / (passes - rows[-1][0]))
            if rows
            else None
        )
        converged = improvement is not None and improvement < tolerance
        rows.append((passes, perplexity, improvement, converged))
        if converged or 2 * passes > max_passes:
            break
    best_perplexity = min((row[1] for row in rows), default=math.nan)
    return create_small_table(
        docs.sparkSession,
        [(*row, row[1] / best_perplexity - 1) for row in rows],
        _REPORT_SCHEMA,
    )


def _iter_perplexities(
    docs: DataFrame, key: str, weighting: Weighting
) -> Iterator[tuple[int, float]]:
    train = docs.filter("split = 'train'")
    test = docs.filter("split = 'test'")
    vocabulary = Vocabulary.fit(train)
    if not vocabulary:
        return
    held_out = materialize(topic_vectors(vocabulary, test, key, "counts")).filter(
        has_known_terms()
    )
    if not (n_held_out := held_out.count()):
        return
    train_vectors = materialize(topic_vectors(vocabulary, train, key, weighting))
    held_out_counts = repartition_deterministically(held_out, key, n_held_out)

    def fit_and_evaluate(passes: int) -> tuple[TopicModel, float]:
        model = TopicModel.fit_vectors(vocabulary, train_vectors, key, passes)
        return model, model.perplexity(held_out_counts)

    initial_passes = [2**exponent for exponent in range(PASSES.bit_length())]
    fits = run_concurrently(
        docs.sparkSession,
        (partial(fit_and_evaluate, passes) for passes in initial_passes),
    )
    for passes, (model, perplexity) in zip(initial_passes, fits):
        yield passes, perplexity
    while 2 * passes * vocabulary.n_docs <= MAX_REFIT_READS:
        passes *= 2
        model, perplexity = fit_and_evaluate(passes)
        yield passes, perplexity

    topics = model.lda.topicsMatrix().toArray()
    train_bow = materialize_bags_of_words(train_vectors, key, vocabulary.n_docs)
    held_out_bow = materialize_bags_of_words(held_out, key, n_held_out)
    while True:
        for iteration in range(passes + 1, 2 * passes + 1):
            topics = update_topics(
                topics, train_bow, (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
            )
        passes *= 2
        yield passes, perplexity_bound(topics, held_out_bow)
