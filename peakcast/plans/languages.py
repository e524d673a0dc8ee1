"""Queries that train and apply language detection models for posts and lyrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.inputs import Inputs
from peakcast.jobs import languages
from peakcast.sources.store import TableStore


def identify_post_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's language tag and the language that a saved model predicts from its cleaned text."""
    store = TableStore.create(spark, "post_language")
    scored = languages.identify_post_language(
        store, Inputs(spark, folder).table("posts")
    )
    return scored.select("post_id", "lang", "split", "detected")


def identify_lyric_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lyric page's language tag and the language a saved model predicts, and write the English pages."""
    scored = languages.identify_lyric_language(
        TableStore.create(spark, "lyric_language"), Inputs(spark, folder).pages
    )
    return scored.select("lyric_id", "lang", "split", "detected", "is_english")


def enrich_songs_detected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment shares for the training songs, selecting English texts by detected language, not by tag."""
    return languages.enrich_by_detected_language(
        TableStore.create(spark, "enriched_songs"), Inputs(spark, folder)
    )
