"""Tests for the sentiment scoring rules and the percentages aggregated from the scores."""

import math
import string
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from peakcast.functions.sentiment import sentiment_bucket
from peakcast.operators import sentiment
from peakcast.operators.enrichment import drop_unscored
from peakcast.sources import schemas
from tests.support import evaluate, table, collect_sorted_tuples

VALENCES = {"good": 1.9, "love": 3.2, "bad": -2.5, "meh": -1.9}
BOOSTERS = {"very": 0.293, "barely": -0.293}
NEGATORS = {"not": -0.74, "isn't": -0.74}


@pytest.fixture(scope="module")
def lexicon(spark):
    words_by_kind = {"valence": VALENCES, "booster": BOOSTERS, "negator": NEGATORS}
    return table(
        spark,
        schemas.LEXICON,
        [
            (w, kind, v)
            for kind, words in words_by_kind.items()
            for w, v in words.items()
        ],
    )


def scores(spark, lexicon, texts):
    scored_df = sentiment.score_sentiment(
        table(spark, "n int, text string", enumerate(texts)), lexicon
    )
    return [
        compound for _, compound in collect_sorted_tuples(scored_df, "n", "compound")
    ]


def normalise_score(total):
    return round(total / math.sqrt(total * total + 15), 4)


def reference_score(text):
    tokens = [
        token
        for token in (raw_token.strip(string.punctuation) for raw_token in text.split())
        if token
    ]
    words = [token.lower() for token in tokens]
    total = 0.0
    for index, word in enumerate(words):
        if word not in VALENCES:
            continue
        prev_words = words[max(index - 3, 0) : index][::-1]
        emphasis = sum(
            BOOSTERS.get(prev_word, 0) * weight
            for prev_word, weight in zip(prev_words, (1, 0.95, 0.9))
        )
        emphasis += 0.733 * (tokens[index].isupper() and not text.isupper())
        valence = VALENCES[word] + math.copysign(1, VALENCES[word]) * emphasis
        valence *= math.prod(NEGATORS.get(prev_word, 1) for prev_word in prev_words)
        total += valence * (
            1 if "but" not in words else 0.5 if index < words.index("but") else 1.5
        )
    total = round(total, 9)
    return (
        normalise_score(total + math.copysign(0.292 * min(text.count("!"), 4), total))
        if total
        else 0.0
    )


def test_each_scoring_rule_in_isolation(spark, lexicon):
    expected_totals = {
        "no known words!!": 0,
        "": 0,
        "(good),": 1.9,
        "GOOD song": 1.9 + 0.733,
        "GOOD SONG": 1.9,
        "very bad": -2.5 - 0.293,
        "barely a b good": 1.9 - 0.293 * 0.9,
        "very a b c good": 1.9,
        "isn't ... good": 1.9 * -0.74,
        "not not good": 1.9 * 0.74**2,
        "good BUT bad but": 1.9 * 0.5 - 2.5 * 1.5,
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "good meh!": 0,
    }
    assert scores(spark, lexicon, expected_totals) == [
        normalise_score(total) for total in expected_totals.values()
    ]


words = st.sampled_from(
    [*VALENCES, *BOOSTERS, *NEGATORS, "but", "song", "!", "--", "😀"]
)
word_formatters = st.sampled_from(
    [str.lower, str.upper, str.title, "{}!".format, '"{}",'.format]
)
sentences = st.lists(
    st.builds(lambda word, formatter: formatter(word), words, word_formatters),
    max_size=12,
).map(" ".join)


@given(st.lists(sentences, min_size=40))
def test_combined_rules_match_reference_implementation(spark, lexicon, texts):
    assert scores(spark, lexicon, texts) == [reference_score(text) for text in texts]


def test_long_text_is_not_truncated(spark, lexicon):
    assert scores(spark, lexicon, ["la " * 100_000 + "love", None]) == [
        normalise_score(3.2),
        None,
    ]


def test_positive_and_negative_thresholds_are_inclusive(spark):
    buckets = evaluate(
        spark,
        sentiment_bucket(col("text").cast("double")),
        ["0.5", "0.4999", "-0.4999", "-0.5", None],
    )
    assert buckets == ["positive", "neutral", "neutral", "negative", None]


def test_lyric_sentiment_counts_whitespace_only_and_duplicate_lines(spark, lexicon):
    pages = table(
        spark,
        "lyric_id long, lyrics string",
        [(1, "love\r\n\n \nlove\nbad\n"), (2, "\n\n"), (3, "")],
    )
    sentiment_df = sentiment.lyric_sentiment(pages, lexicon)
    assert collect_sorted_tuples(sentiment_df) == [
        (1, 4, 50.0, 25.0, 25.0),
        (2, 0, 0.0, 0.0, 0.0),
        (3, 0, 0.0, 0.0, 0.0),
    ]
    assert collect_sorted_tuples(drop_unscored(sentiment_df, "lyric"), "lyric_id") == [
        (1,)
    ]


def test_post_sentiment_is_zero_for_song_without_posts(spark, lexicon):
    week = date(2020, 1, 4)
    songs = table(
        spark,
        "song_id string, song string, performer string, week date",
        [("a", "A", "x", week), ("b", "B", "x", week)],
    )
    opinions = table(
        spark,
        "song string, performer string, week date, opinion string",
        [("A", "x", week, text) for text in ("love", "?")],
    )
    assert collect_sorted_tuples(
        sentiment.post_sentiment(songs, opinions, lexicon)
    ) == [("a", 2, 50.0, 50.0, 0.0), ("b", 0, 0, 0, 0)]


def test_lexicon_too_large_to_inline_gives_same_scores(spark, lexicon):
    large_lexicon = lexicon.union(
        spark.range(25_000).selectExpr("'unused' || id", "'valence'", "1D")
    )
    texts = [
        "not very GOOD, but love!",
        "bad\nmeh\n\nlove",
        "bad\nmeh\n\nlove",
        "",
        None,
    ]
    assert scores(spark, large_lexicon, texts) == scores(spark, lexicon, texts)
    pages = table(spark, "lyric_id int, lyrics string", enumerate(texts))
    assert collect_sorted_tuples(
        sentiment.lyric_sentiment(pages, large_lexicon)
    ) == collect_sorted_tuples(sentiment.lyric_sentiment(pages, lexicon))


def test_duplicate_lines_are_scored_once_and_weighted_by_count(
    spark, lexicon, monkeypatch
):
    captured_dfs = []
    original_score = sentiment.score_sentiment
    monkeypatch.setattr(
        sentiment,
        "score_sentiment",
        lambda lines, *args: captured_dfs.append(lines) or original_score(lines, *args),
    )
    pages = table(
        spark, "lyric_id long, lyrics string", [(1, "love\nla\n" * 4 + "bad\nLa")]
    )
    assert collect_sorted_tuples(sentiment.lyric_sentiment(pages, lexicon)) == [
        (1, 10, 40.0, 50.0, 10.0)
    ]
    assert captured_dfs[0].count() == 4
