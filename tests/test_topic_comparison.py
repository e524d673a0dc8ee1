"""Tests for topic coherence and for matching topics between two models."""

import math
import random
from itertools import combinations, permutations
from statistics import mean
from types import SimpleNamespace

import numpy as np
import pytest

from peakcast.models.topic_comparison import (
    solve_linear_assignment,
    coherence,
    compare_topics,
)
from peakcast.models.topics import TopicModel
from peakcast.plans import terms_sql, topics
from tests.support import (
    connect_duckdb,
    make_themed_corpus,
    table,
    collect_sorted_tuples,
)

DOCS_SCHEMA = "doc int, terms array<string>"


def reference_coherence(terms, docs):
    def doc_fraction(*required_terms):
        return mean(set(required_terms) <= doc for doc in docs)

    def npmi(a, b):
        p_joint = doc_fraction(a, b)
        return (
            2 * p_joint - 1
            if p_joint in (0, 1)
            else math.log(p_joint / doc_fraction(a) / doc_fraction(b))
            / -math.log(p_joint)
        )

    return mean(npmi(a, b) for a, b in combinations(terms, 2))


@pytest.fixture(scope="module")
def model(spark):
    return TopicModel.fit(make_themed_corpus(spark), "doc", "counts")


def test_linear_assignment_matches_brute_force_optimum():
    rng = np.random.default_rng(60)
    for size in [0, 1, 2, 3, 4, 5, 6] * 20:
        gains = rng.integers(4, size=(size, size)) + rng.random(
            (size, size)
        ) * rng.integers(2)
        rows, assignment = range(size), solve_linear_assignment(gains)
        max_gain = max(
            sum(gains[pair] for pair in zip(rows, permutation))
            for permutation in permutations(rows)
        )
        assert sorted(assignment) == list(rows) and sum(
            gains[pair] for pair in zip(rows, assignment)
        ) == pytest.approx(max_gain)


def test_coherence_matches_pairwise_reference(spark):
    rng = random.Random(61)
    docs = [
        ["all", "every", *rng.choices("abcdef", k=rng.randrange(6))] for _ in range(100)
    ]
    topic_terms = [
        list("abc"),
        ["a"],
        ["a", "absent"],
        ["all", "every"],
        [],
        list("fedcba"),
    ]
    for corpus in (docs, [*docs, [], None]):
        term_sets = [set(doc or []) for doc in corpus]
        expected = {
            topic: reference_coherence(terms, term_sets)
            for topic, terms in enumerate(topic_terms)
            if len(terms) > 1
        }
        assert dict(
            coherence(
                topic_terms, table(spark, DOCS_SCHEMA, enumerate(corpus))
            ).collect()
        ) == pytest.approx(expected)


def test_recovers_known_permutation_of_topics_and_terms(spark, model):
    permutation = [3, 7, 0, 9, 1, 5, 8, 2, 6, 4]
    permuted_model = SimpleNamespace(
        vocabulary=SimpleNamespace(names=model.vocabulary.names[::-1]),
        probabilities=lambda: model.probabilities()[permutation, ::-1],
        top_terms=lambda n_terms: np.array(model.top_terms(n_terms))[
            permutation
        ].tolist(),
    )
    matches = compare_topics(model, permuted_model, make_themed_corpus(spark)).filter(
        "is_match"
    )
    assert collect_sorted_tuples(matches, "second_topic", "first_topic") == list(
        enumerate(permutation)
    )
    assert all(
        row.overlap == pytest.approx(1) and row.first_terms == row.second_terms
        for row in matches.collect()
    )


def test_empty_vocabulary_returns_no_rows_and_mismatched_vocabulary_raises(
    spark, model
):
    docs = table(spark, DOCS_SCHEMA, [(1, ["rare"])])
    empty_model = TopicModel.fit(docs, "doc")
    assert compare_topics(empty_model, empty_model, docs).isEmpty()
    with pytest.raises(ValueError, match="same vocabulary"):
        compare_topics(model, empty_model, docs)


def test_compares_count_and_tfidf_lyric_models(spark, sample_folder):
    rows = topics.compare_topic_models(spark, sample_folder).collect()
    matches = sorted(row for row in rows if row.is_match)
    assert len(rows) == 100 and all(0 < row.overlap < 1 for row in rows)
    assert (
        [row.count_topic for row in matches]
        == sorted(row.tfidf_topic for row in matches)
        == list(range(10))
    )
    top_terms = collect_sorted_tuples(
        topics.fit_topics_counts(spark, sample_folder), "topic", "term_rank", "term"
    )
    assert [term for row in matches for term in row.count_terms] == [
        term for _, _, term in top_terms
    ]
    corpus = (
        connect_duckdb(sample_folder).sql(terms_sql.PREPROCESSED_CORPUS).select("terms")
    )
    term_sets = [set(terms) for (terms,) in corpus.fetchall()]
    assert matches[0].count_coherence == pytest.approx(
        reference_coherence(matches[0].count_terms, term_sets)
    )
    assert matches[0].tfidf_coherence == pytest.approx(
        reference_coherence(matches[0].tfidf_terms, term_sets)
    )
