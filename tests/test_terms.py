"""Tests for stop words, vocabulary pruning and TF-IDF weights."""

import pytest

from peakcast.inputs import Inputs
from peakcast.models.vocabulary import Vocabulary, VocabularyLimits
from peakcast.operators import terms
from peakcast.sources import schemas
from tests.support import (
    assert_same_rows,
    make_themed_corpus,
    table,
    collect_sorted_tuples,
)

STATISTICS_SCHEMA = "term string, df long, n_occurrences long"


def test_stop_word_and_length_filters_apply_before_stemming(spark):
    word_forms = [
        ("that", True, None),
        ("went", False, "go"),
        ("go", True, "went"),
        ("thats", False, None),
    ]
    rules = terms.WordRules.from_tables(
        table(spark, schemas.WORD_FORMS, word_forms),
        table(spark, schemas.SUFFIX_RULES, [(1, 1, "s", "", 3)]),
    )
    docs = table(
        spark, "n int, lyrics string", [(1, "That cat WENT, cats went: thats"), (2, "")]
    )
    assert collect_sorted_tuples(terms.stem_corpus(docs, rules)) == [
        (1, ["go", "cat", "go", "that"]),
        (2, []),
    ]


def test_stem_becomes_stop_word_above_750_occurrences(spark):
    statistics = table(spark, STATISTICS_SCHEMA, [("at", 1, 750), ("above", 1, 751)])
    assert collect_sorted_tuples(terms.corpus_stop_words(statistics), "term") == [
        ("above",)
    ]
    assert collect_sorted_tuples(terms.build_dictionary(statistics), "term") == [
        ("at",)
    ]


def test_vocabulary_drops_terms_outside_document_frequency_bounds(spark):
    dictionary = table(
        spark,
        STATISTICS_SCHEMA,
        [
            (term, doc_freq, doc_freq)
            for term, doc_freq in zip("abcde", (14, 15, 15, 50, 51))
        ],
    )
    assert collect_sorted_tuples(
        terms.prune_vocabulary(dictionary, 101), "term_id", "term"
    ) == [(0, "d"), (1, "b"), (2, "c")]
    assert collect_sorted_tuples(
        terms.prune_vocabulary(dictionary, 101, keep_n=2), "term"
    ) == [("b",), ("d",)]


def test_weights_use_unsmoothed_base_two_idf(spark):
    bag_of_words = table(
        spark,
        "doc int, term string, tf long, df long",
        [(1, "a", 2, 1), (1, "b", 1, 2)],
    )
    weights = dict(
        collect_sorted_tuples(terms.tfidf(bag_of_words, 4, "doc"), "term", "weight")
    )
    assert weights == pytest.approx({"a": 0.970143, "b": 0.242536}, abs=1e-6)


def test_tfidf_vectors_match_tfidf_table(spark):
    docs = make_themed_corpus(spark)
    vocabulary = Vocabulary.fit(docs)
    weights = terms.tfidf(
        terms.bag_of_words(docs, vocabulary.terms), vocabulary.n_docs, "doc"
    )
    vector_weights = {
        (row.doc, term_id): weight
        for row in vocabulary.tfidf_vectors(docs, "vector").collect()
        for term_id, weight in zip(
            row.vector.indices.tolist(), row.vector.values.tolist()
        )
    }
    assert vector_weights == pytest.approx(
        {
            row[:2]: row[2]
            for row in collect_sorted_tuples(weights, "doc", "term_id", "weight")
        }
    )


def test_rule_set_too_large_to_inline_gives_same_stems(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    rules_df = inputs.table("suffix_rules").union(
        table(spark, schemas.SUFFIX_RULES, [(-1, 99, "", "é", 9)])
    )
    padding_df = spark.range(10**6, 10**6 + terms.MAX_INLINE_RULES).selectExpr(
        "id", "99", "string(id)", "''", "0"
    )
    inline_rules, large_rules = (
        terms.WordRules.from_tables(inputs.table("word_forms"), df)
        for df in (rules_df, rules_df.union(padding_df))
    )
    assert isinstance(inline_rules.suffix_rules, list) and not isinstance(
        large_rules.suffix_rules, list
    )
    assert_same_rows(
        terms.stem_corpus(inputs.english_pages, large_rules),
        terms.stem_corpus(inputs.english_pages, inline_rules),
    )


def test_vocabulary_limits_are_configurable(spark):
    assert (
        len(Vocabulary.fit(make_themed_corpus(spark), VocabularyLimits(max_terms=7)))
        == 7
    )
    assert (
        len(
            Vocabulary.fit(
                make_themed_corpus(spark), VocabularyLimits(max_occurrences=50)
            )
        )
        == 0
    )
