"""Queries on lyric and post sentiment, and on the songs and candidates enriched with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.columns import (
    CHART_ROW_KEY,
    SONG_PERFORMER_KEY,
    ENRICHED_FEATURES,
    LYRIC_SHARE_COLUMNS,
    POST_SHARE_COLUMNS,
)
from peakcast.inputs import Inputs
from peakcast.jobs.post_index import build_index, create_post_search
from peakcast.jobs.scoring import SOURCE_HIT_TIERS, enrich_both_sources
from peakcast.jobs.training import TrainingRun
from peakcast.operators import charts, enrichment, lateness, reports, sentiment
from peakcast.operators.lyrics import curate_songs, lyric_lines
from peakcast.periods import ALL_WEEKS, SCORING_PERIOD
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore, save_table
from peakcast.sources.tables import repartition_small_scan


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score the sentiment of every raw post with non-null text."""
    inputs = Inputs(spark, folder)
    texts = inputs.table("posts").select("post_id", "text").dropna().distinct()
    return sentiment.score_sentiment(texts, inputs.table("lexicon")).drop("text")


def score_lyric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score the sentiment of every line of the English lyrics."""
    inputs = Inputs(spark, folder)
    return sentiment.score_sentiment(
        lyric_lines(inputs.english_pages), inputs.table("lexicon"), "line"
    )


def lyric_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentages of positive, neutral and negative lines in each English lyric."""
    inputs = Inputs(spark, folder)
    return sentiment.lyric_sentiment(inputs.english_pages, inputs.table("lexicon"))


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and save the percentages of positive, neutral and negative posts for each training song."""
    inputs = Inputs(spark, folder)
    songs = materialize(inputs.training_song_weeks())
    opinions = enrichment.find_english_opinions(songs, inputs.posts_before())
    return save_table(
        sentiment.post_sentiment(songs, opinions, inputs.table("lexicon")),
        "post_sentiment",
    )


def indexed_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each training song's post sentiment from its 100 latest matches in an inverted index of all posts."""
    inputs = Inputs(spark, folder)
    post_search = create_post_search(
        build_index(spark, repartition_small_scan(inputs.table("posts"))).root
    )
    songs = materialize(inputs.training_song_weeks())
    opinions = enrichment.find_english_opinions(
        songs, inputs.posts_before(), search=post_search
    )
    return sentiment.post_sentiment(songs, opinions, inputs.table("lexicon"))


def sentiment_lateness_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the late posts dropped, and the resulting error in sentiment shares, if windows were closed earlier."""
    inputs = Inputs(spark, folder)
    songs = materialize(charts.charted_songs(inputs.history))
    return lateness.measure_late_data_loss(
        songs, inputs.table("posts"), inputs.table("lexicon")
    )


def weekly_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each charted song's post sentiment for the 14 days before each Saturday, in one batch over all posts."""
    inputs = Inputs(spark, folder)
    songs = materialize(charts.charted_songs(inputs.history))
    return sentiment.weekly_post_sentiment(
        songs, inputs.table("posts"), inputs.table("lexicon")
    )


def keyword_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Save, for each charted song and week, the sentiment of the posts that mention the song and its performer."""
    inputs = Inputs(spark, folder)
    song_weeks = materialize(
        inputs.history.select(*SONG_PERFORMER_KEY, "week").distinct()
    )
    post_shares = sentiment.keyword_post_sentiment(
        song_weeks,
        repartition_small_scan(inputs.table("posts")),
        inputs.table("lexicon"),
    )
    return save_table(post_shares, "keyword_post_sentiment")


def sentiment_by_chart_move(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate recent post sentiment by each song's next chart move: up, same, down or out."""
    inputs = Inputs(spark, folder)
    history = materialize(
        inputs.history.select(*CHART_ROW_KEY, *SONG_PERFORMER_KEY, "position")
    )
    songs = charts.charted_songs(history)
    post_shares = sentiment.weekly_post_sentiment(
        songs, inputs.table("posts"), inputs.table("lexicon")
    )
    return reports.sentiment_by_move(charts.chart_moves(history), post_shares)


def enrich_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Run training through enrichment and return the songs with English lyrics and posts, with six sentiment shares."""
    return TrainingRun(
        Inputs(spark, folder), TableStore.create(spark, "training")
    ).result("enrich_songs")


def tier_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the chart, audio and sentiment features of the enriched songs by peak tier."""
    return reports.tier_feature_profile(
        _enriched_songs(Inputs(spark, folder)), ENRICHED_FEATURES
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each feature between the classifier's training songs and the weekly candidates."""
    inputs = Inputs(spark, folder)
    songs = charts.labelled_songs(_enriched_songs(inputs))
    candidates = enrich_both_sources(inputs, SCORING_PERIOD)
    return reports.feature_drift(
        songs, candidates, ENRICHED_FEATURES, list(SOURCE_HIT_TIERS)
    )


def enrich_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Save the scorable chart and playlist candidates with their sentiment, partitioned by week."""
    columns = (
        "source",
        *CHART_ROW_KEY,
        "ordinal",
        *SONG_PERFORMER_KEY,
        "popularity",
        "n_posts",
        *LYRIC_SHARE_COLUMNS,
        *POST_SHARE_COLUMNS,
    )
    enriched = enrich_both_sources(Inputs(spark, folder), ALL_WEEKS)
    return save_table(enriched.select(*columns), "enriched_candidates", by="week")


def _enriched_songs(inputs: Inputs) -> DataFrame:
    songs = materialize(inputs.training_songs())
    lexicon = inputs.table("lexicon")
    curated = curate_songs(songs, inputs.pages, inputs.table("song_edits"))
    post_shares = sentiment.post_sentiment(
        songs, enrichment.find_english_opinions(songs, inputs.posts_before()), lexicon
    )
    return enrichment.enrich_songs(songs, curated, post_shares, lexicon)
