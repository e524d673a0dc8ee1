"""Compare two topic models by scoring topic coherence and matching corresponding topics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    expr,
    flatten,
    posexplode,
)

from peakcast.functions.arrays import nested_literal, evaluate_once
from peakcast.models.topics import TERMS_PER_TOPIC, TopicModel
from peakcast.sources.tables import create_small_table

# Limited because the topic terms present in a document are encoded as a single integer bitmask.
MAX_COHERENCE_TERMS = 20


def compare_topics(
    first: TopicModel,
    second: TopicModel,
    docs: DataFrame,
    n_terms: int = TERMS_PER_TOPIC,
) -> DataFrame:
    """Return one row per pair of topics from ``first`` and ``second``, which must share a vocabulary.

    Each side has its ``topic``, its top ``terms``, and their ``coherence`` in ``docs``. ``overlap`` is the probability
    mass the two topics share over the full vocabulary. ``is_match`` flags the one-to-one matching that maximizes total
    overlap. Models with an empty vocabulary produce no rows.
    """
    vocabulary = first.vocabulary.names
    spark = docs.sparkSession
    if sorted(vocabulary) != sorted(second.vocabulary.names):
        raise ValueError("only topic models with the same vocabulary can be compared")
    first_probs, second_probs = (
        model.probabilities()[:, np.argsort(model.vocabulary.names)]
        for model in (first, second)
    )
    overlap = np.array(
        [
            np.minimum(topic, second_probs).sum(axis=1).clip(0, 1)
            for topic in first_probs
        ]
    )
    matches = solve_linear_assignment(overlap)
    rows = [
        (i, j, float(shared_mass), matches[i] == j)
        for (i, j), shared_mass in np.ndenumerate(overlap)
    ]
    pairs = create_small_table(
        spark,
        rows,
        "first_topic int, second_topic int, overlap double, is_match boolean",
    )

    term_lists = [*first.top_terms(n_terms), *second.top_terms(n_terms)]
    scores = dict(coherence(term_lists, docs).collect())
    summaries = [
        {"terms": terms, "coherence": scores.get(index)}
        for index, terms in enumerate(term_lists)
    ]
    topics = nested_literal(
        summaries, "array<struct<terms: array<string>, coherence: double>>"
    )
    sides = {
        "first": topics[col("first_topic")],
        "second": topics[col("second_topic") + len(first_probs)],
    }
    detail_cols = (
        topic[field].alias(f"{side}_{field}")
        for field in ("terms", "coherence")
        for side, topic in sides.items()
    )
    return pairs.select(
        "first_topic", "second_topic", *detail_cols, "overlap", "is_match"
    )


def coherence(term_lists: list[list[str]], docs: DataFrame) -> DataFrame:
    """Return the mean pairwise normalised pointwise mutual information (NPMI; Bouma, 2009) of each term list.

    Lists are identified by their index, ``number``. Probabilities are fractions of all ``docs``, which must have a
    ``terms`` array. A pair that never co-occurs scores -1, and a pair present in every document scores 1. Lists with
    fewer than two terms are omitted.

    The documents are scanned once. Each is reduced to one bitmask per list, marking the terms it contains, and term
    pairs are generated only for the distinct bitmasks.
    """
    if any(len(terms) > MAX_COHERENCE_TERMS for terms in term_lists):
        raise ValueError(
            f"coherence is measured on at most {MAX_COHERENCE_TERMS} terms of a topic"
        )
    term_arrays = nested_literal(term_lists, "array<array<string>>")
    matched_terms = docs.select(
        evaluate_once(
            array_intersect(coalesce("terms", array()), flatten(term_arrays))
        ).alias("held")
    )
    bits_sql = "transform(list, (term, place) -> IF(array_contains(held, term), shiftleft(1, place), 0))"
    bitmasks = matched_terms.select(
        "held", posexplode(term_arrays).alias("number", "list")
    ).selectExpr(
        "number",
        "size(list) AS n_terms",
        f"aggregate({bits_sql}, 0, (pattern, bit) -> pattern + bit) AS pattern",
    )
    bitmask_counts = (
        bitmasks.filter("n_terms > 1").groupBy("number", "n_terms", "pattern").count()
    )
    pairs = bitmask_counts.withColumn("a", expr("explode(sequence(1, n_terms - 1))"))
    pairs = pairs.withColumn("b", expr("explode(sequence(0, a - 1))"))
    indicators = {"p_a": "getbit(pattern, a)", "p_b": "getbit(pattern, b)"}
    indicators["p_ab"] = " * ".join(indicators.values())
    prob_exprs = (
        expr(f"sum(count * {bit}) / sum(count) AS {name}")
        for name, bit in indicators.items()
    )
    npmi_sql = "CASE p_ab WHEN 0 THEN -1 WHEN 1 THEN 1 ELSE ln(p_ab / (p_a * p_b)) / -ln(p_ab) END"
    pair_probs = pairs.groupBy("number", "a", "b").agg(*prob_exprs)
    return pair_probs.groupBy("number").agg(expr(f"avg({npmi_sql}) AS coherence"))


def solve_linear_assignment(weights: np.ndarray) -> list[int]:
    """Return each row's column in the maximum-weight assignment of a square matrix, using the Hungarian method.

    Rows are added one at a time, each along the shortest augmenting path to an unassigned column. Column potentials
    keep the reduced costs along these paths non-negative.
    """
    size = len(weights)
    potentials = np.zeros(size)
    row_by_column = np.full(size, -1)
    for row in range(size):
        costs = potentials - weights[row]
        predecessors = np.full(size, -1)
        is_visited = np.zeros(size, bool)
        while (
            row_by_column[column := np.where(is_visited, np.inf, costs).argmin()] >= 0
        ):
            is_visited[column] = True
            row_costs = potentials - weights[row_by_column[column]]
            candidate_costs = costs[column] + row_costs - row_costs[column]
            is_cheaper = ~is_visited & (candidate_costs < costs)
            costs[is_cheaper], predecessors[is_cheaper] = (
                candidate_costs[is_cheaper],
                column,
            )
        potentials[is_visited] += costs[column] - costs[is_visited]
        while predecessors[column] >= 0:
            row_by_column[column], column = (
                row_by_column[predecessors[column]],
                predecessors[column],
            )
        row_by_column[column] = row
    return np.argsort(row_by_column).tolist()
