"""Tests for stemming and scoring in Arrow batches. All texts, including the invalid UTF-8 one, are synthetic."""

import random
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest

from peakcast.functions.batches import Stemmer
from peakcast.operators import sentiment, terms
from peakcast.sources import schemas
from tests.support import configured, executed_plan, table, collect_sorted_tuples

WORDS = "good bad very not but BUT isn't οδος İyi went that glowings ies _under a_bcd café😀é x9word ! -- a".split()
LEXICON = [
    *(
        (word, "valence", value)
        for word, value in (
            ("good", 1.9),
            ("bad", -2.5),
            ("οδος", 1.1),
            ("İyi".lower(), 2.0),
        )
    ),
    ("very", "booster", 0.293),
    ("not", "negator", -0.74),
    ("isn't", "negator", -0.74),
]
FORMS = [("that", True, None), ("went", False, "goes")]
RULES = [
    (1, 1, "ies", "y", 1),
    (2, 1, "s", "", 3),
    (3, 2, "ing", "", 3),
    (4, 2, "é", "e", 0),
    (5, 3, "", "+", 5),
]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(0)
    formatters = [str, str, str.upper, "{}!".format, '("{}",'.format]
    separators = [
        " ",
        " ",
        " ",
        "\n",
        "\t ",
        "\xa0",
        "　",
        "\x85",
        "\x1c",
        "\x0b",
        "-",
        "",
    ]
    fragments = [
        formatter(word) + separator
        for word in WORDS
        for formatter in formatters
        for separator in separators
    ]
    random_texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(600)]
    df = table(
        spark,
        "n int, lyrics string",
        enumerate([*[None] * 9, *[""] * 16, "a" * 15, "a" * 16, *random_texts]),
    )
    return df.union(spark.sql("SELECT -1, 'very good ' || string(X'FF') || 'glowings'"))


@pytest.fixture(params=["7", "10000"], ids=["small batches", "large batches"])
def batches(spark, request):
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


@pytest.fixture(scope="module")
def rules(spark):
    return terms.WordRules.from_tables(
        table(spark, schemas.WORD_FORMS, FORMS),
        table(spark, schemas.SUFFIX_RULES, RULES),
    )


def test_batch_stemming_matches_row_wise_stemming(texts, rules, batches):
    by_row = terms.stem_tokens(terms.tokenize_corpus(texts, rules.word_forms), rules)
    assert collect_sorted_tuples(
        terms.stem_corpus(texts, rules)
    ) == collect_sorted_tuples(by_row, "n", "terms")


@pytest.mark.parametrize("entries", [LEXICON, []], ids=["lexicon", "no lexicon"])
def test_batch_scoring_matches_row_wise_scoring(spark, texts, batches, entries):
    lexicon = table(spark, schemas.LEXICON, entries)
    by_batch, by_row = (
        sentiment.score_sentiment(texts, lexicon, "lyrics", mode)
        for mode in ("by_batch", "by_row")
    )
    assert collect_sorted_tuples(by_batch.drop("lyrics")) == collect_sorted_tuples(
        by_row.drop("lyrics")
    )


def test_term_counts_are_aggregated_across_batches(texts, rules, batches):
    docs = terms.stem_corpus(texts, rules)
    stem_lists = [stems or [] for (stems,) in collect_sorted_tuples(docs, "terms")]
    counts = Counter(stem for stems in stem_lists for stem in stems)
    expected = [
        (stem, sum(stem in stems for stems in stem_lists), count)
        for stem, count in sorted(counts.items())
    ]
    assert collect_sorted_tuples(terms.term_statistics(docs)) == expected


def test_each_distinct_word_is_stemmed_once_per_batch(monkeypatch):
    stemmed_words = []
    monkeypatch.setattr(
        Stemmer,
        "stems",
        lambda _, words: stemmed_words.extend(words.to_pylist()) or words,
    )
    result = Stemmer(range(4, 16), [], {}, []).terms(pa.array(["glow rain glow"] * 50))
    assert result.to_pylist() == [["glow", "rain", "glow"]] * 50 and stemmed_words == [
        "glow",
        "rain",
    ]


def test_lyrics_and_opinions_are_processed_in_single_arrow_udf_step(
    spark, texts, rules
):
    lexicon = table(spark, schemas.LEXICON, LEXICON)
    pages = texts.repartition(2)
    opinion = ("Glow", "Ana", date(2020, 1, 4), "good")
    opinions = table(
        spark, "song string, performer string, week date, opinion string", [opinion]
    ).repartition(2)
    sentiment_dfs = sentiment.lyric_sentiment(
        pages, lexicon, ["n"]
    ), sentiment.opinion_shares(opinions, lexicon)
    for result in (terms.stem_corpus(pages, rules), *sentiment_dfs):
        assert executed_plan(result).count("ArrowEvalPython") == 1
