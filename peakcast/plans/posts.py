"""Queries on social media posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.inputs import Inputs
from peakcast.jobs import post_index
from peakcast.operators import keywords, posts, sketches
from peakcast.operators.enrichment import find_english_opinions
from peakcast.sources.scratch import materialize
from peakcast.sources.store import save_table
from peakcast.sources.tables import repartition_small_scan


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate posts, lowercase their text, remove links and mentions, and strip the ``#`` from hashtags."""
    return posts.clean_posts(Inputs(spark, folder).table("posts"))


def newest_song_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training song's 100 latest posts from the two weeks before its chart week."""
    inputs = Inputs(spark, folder)
    songs = materialize(inputs.training_song_weeks())
    latest_posts = posts.cap_posts(
        posts.posts_for_songs(
            songs, inputs.posts_before().select("query", "post_id", "ts")
        )
    )
    song_posts = posts.with_lookback_bounds(songs).join(
        latest_posts, list(posts.SONG_WEEK)
    )
    return song_posts.select(
        "song_id", "post_id", "post_rank", "ts", "since_date", "until_date"
    )


def match_posts_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return all posts that mention a training song and its performer in the two weeks before its chart week."""
    inputs = Inputs(spark, folder)
    return keywords.mentions_before_week(
        materialize(inputs.training_song_weeks()),
        repartition_small_scan(inputs.posts_before()),
    )


def search_post_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index of all posts and use only the index to find training song mentions before the chart week."""
    inputs = Inputs(spark, folder)
    store = post_index.build_index(spark, repartition_small_scan(inputs.table("posts")))
    return post_index.search_song_posts(store, inputs.training_song_weeks()).select(
        "song_id", "post_id", "ts"
    )


def search_posts_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Search the inverted index for posts that mention a training song and at least one of its credited artists."""
    inputs = Inputs(spark, folder)
    store = post_index.build_index(spark, repartition_small_scan(inputs.table("posts")))
    matches = post_index.search_artist_posts(store, inputs.training_song_weeks())
    return matches.select("song_id", "post_id", "ts", "artists")


def purge_post_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index all posts, delete those from accounts that flood the feed, then compact and summarize the index."""
    all_posts = Inputs(spark, folder).table("posts")
    store = post_index.build_index(spark, repartition_small_scan(all_posts))
    post_index.withdraw_posts(store, posts.find_flood_posts(all_posts))
    post_index.compact_index(store)
    return post_index.read_index_summary(store)


def collect_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Save each training song's cleaned English posts as an array, with the title and performer removed from the text."""
    inputs = Inputs(spark, folder)
    songs = materialize(inputs.training_song_weeks())
    post_lists = posts.collect_posts(
        songs, find_english_opinions(songs, inputs.posts_before())
    )
    return save_table(post_lists.select("song_id", "n_posts", "texts"), "song_posts")


def count_unscored(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training songs that have no post sentiment, broken down by reason."""
    inputs = Inputs(spark, folder)
    songs = materialize(inputs.training_song_weeks())
    return posts.count_unscored(songs, posts.newest_posts(songs, inputs.posts_before()))


def approx_song_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct authors who posted about each song in the 14 days before each Saturday."""
    return sketches.estimate_song_reach(
        repartition_small_scan(Inputs(spark, folder).table("posts"))
    )
