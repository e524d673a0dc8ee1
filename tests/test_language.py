"""Tests for language identification."""

import math

import pytest

from peakcast.inputs import Inputs
from peakcast.jobs import languages as language_jobs
from peakcast.models.language import LanguageModel, split_by_tag
from peakcast.plans import languages, lyrics_sql, sentiment_sql
from tests.support import assert_same_rows, connect_duckdb, table, collect_sorted_tuples

TEXTS_SCHEMA = "n int, lang string, text string, split string"
TRAINING_ROWS = [
    (1, "en", "the night is young and the lights are shining", "train"),
    (2, "de", "die nacht ist jung und die lichter scheinen schön", "train"),
    (3, "fr", "qqq qqq qqq", "test"),
]


def test_identify_detects_language_from_letters_or_returns_null(spark, store):
    with store.update():
        LanguageModel.fit(table(spark, TEXTS_SCHEMA, TRAINING_ROWS), "text").save(
            store, "model"
        )
    expected = {
        "SHINING!": "en",
        "Schön, und 7": "de",
        "7 " * 50_000 + "jung": "de",
        "qqq": None,
        "12 :)": None,
        None: None,
    }
    texts = table(spark, "n int, text string", enumerate(expected))
    assert (
        dict(
            collect_sorted_tuples(
                LanguageModel.load(store, "model").identify(texts, "n", "text"),
                "text",
                "detected",
            )
        )
        == expected
    )


def test_model_learns_many_language_labels(spark):
    rows = [(n, f"tag{n}", chr(0x4E00 + 67 * n) * 20, "train") for n in range(250)]
    texts = table(spark, TEXTS_SCHEMA, rows)
    predictions = LanguageModel.fit(texts, "text").identify(texts, "n", "text")
    assert collect_sorted_tuples(predictions, "n", "detected") == [
        row[:2] for row in rows
    ]


def test_detects_no_language_without_labelled_texts(spark):
    rows = [
        (1, None, "hello", None),
        (2, "und", "hello", None),
        (3, "en", "123", None),
        (4, "en", None, None),
    ]
    texts = split_by_tag(table(spark, TEXTS_SCHEMA, rows), "n", "text")
    predictions = LanguageModel.fit(texts, "text").identify(texts, "n", "text")
    assert (
        collect_sorted_tuples(predictions, "split", "detected")
        == [("unlabelled", None)] * 4
    )


@pytest.mark.parametrize(
    "query", [languages.identify_post_language, languages.identify_lyric_language]
)
def test_holdout_accuracy_meets_thresholds(spark, rough_folder, query):
    predictions = query(spark, rough_folder).toArrow().to_pandas()
    n_labelled = (predictions.split != "unlabelled").sum()
    test = predictions[predictions.split == "test"]
    non_english = test[test.lang != "en"]
    assert predictions.iloc[:, 0].is_unique
    assert abs(len(test) - n_labelled / 5) <= 2 * math.sqrt(n_labelled)
    assert (test.detected == test.lang).mean() >= 0.9
    assert (non_english.detected == non_english.lang).mean() >= 0.7


def test_pages_detected_as_english_are_stored(spark, store, sample_folder):
    predictions = language_jobs.identify_lyric_language(
        store, Inputs(spark, sample_folder).pages
    )
    assert_same_rows(
        store.read("english_pages").select("lyric_id"),
        predictions.where("detected = 'en'").select("lyric_id"),
    )


def test_detected_language_keeps_english_songs_and_drops_others(
    spark, store, rough_folder
):
    enriched = (
        language_jobs.enrich_by_detected_language(store, Inputs(spark, rough_folder))
        .toArrow()
        .to_pandas()
    )
    conn = connect_duckdb(rough_folder)
    tagged = conn.sql(sentiment_sql.ENRICHED_SONGS).df()
    non_english = conn.sql(lyrics_sql.CURATED_SONGS).filter("lang <> 'en'").df()
    joined = tagged.merge(enriched, on="song_id")
    assert len(joined) >= 0.9 * len(tagged)
    assert non_english.song_id.isin(enriched.song_id).mean() <= 0.5
    assert joined.lyric_positive_x.tolist() == pytest.approx(
        joined.lyric_positive_y.tolist()
    )
    assert enriched.filter(regex="^post_").sum(axis=1).tolist() == pytest.approx(
        [100] * len(enriched)
    )
    assert enriched.n_posts.between(1, 100).all()
    assert (
        store.notes["unjudged"]["lyrics"] > 0 and store.notes["unjudged"]["posts"] > 0
    )
