"""Queries that train on all songs in the training period and then score the following weeks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, lit, next_day

from peakcast.columns import (
    CHART_ROW_KEY,
    LYRIC_SHARE_COLUMNS,
    MODEL_FEATURES,
    POST_SHARE_COLUMNS,
)
from peakcast.concurrency import run_concurrently
from peakcast.inputs import Inputs
from peakcast.jobs import forecast, post_index, replay, scoring
from peakcast.jobs.training import train_for_scoring
from peakcast.operators.charts import valid_entries
from peakcast.periods import SCORING_PERIOD, filter_period
from peakcast.sources.scratch import materialize, new_folder_path
from peakcast.sources.store import TableStore, save_table
from peakcast.sources.tables import repartition_small_scan


def predict_candidate_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Predict and save the peak tier of every chart and playlist candidate."""
    inputs = Inputs(spark, folder)
    model_folder, enriched = _train_and_enrich(inputs)
    scored = scoring.predict_tiers(
        enriched, inputs, scoring.Models.load(spark, model_folder, MODEL_FEATURES)
    )
    return save_table(
        scored.select("source", *CHART_ROW_KEY, "label", "prediction", "hit_score"),
        "predictions",
    )


def explain_hit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each candidate's hit score into a base score and a contribution from each of the 33 features."""
    inputs = Inputs(spark, folder)
    model_folder, enriched = _train_and_enrich(inputs)
    return scoring.explain_candidates(inputs, model_folder, enriched=enriched)


def shortlist_from_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a Top 15 digest for every chart edition."""
    tasks = (
        partial(train_for_scoring, spark, folder),
        partial(scoring.prepare_chart, Inputs(spark, folder)),
    )
    model_folder, prepared = run_concurrently(spark, tasks)
    return scoring.shortlist_from_chart(
        spark, folder, model_folder, new_folder_path(spark, "outbox"), prepared=prepared
    )


def shortlist_from_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a Top 5 digest for every week's playlists."""
    model_folder = train_for_scoring(spark, folder)
    return scoring.shortlist_from_playlists(
        spark, folder, model_folder, new_folder_path(spark, "outbox")
    )


def shortlist_as_of(
    spark: SparkSession, folder: str, weekday: str = "Wednesday"
) -> DataFrame:
    """Publish a Top 15 digest per chart from the latest posts, as of the first ``weekday`` on or after each edition."""
    entries = filter_period(
        valid_entries(Inputs(spark, folder).table("chart_entries")), SCORING_PERIOD
    )
    run_dates = [
        run_date
        for (run_date,) in entries.select(next_day(date_sub("week", 1), weekday))
        .distinct()
        .collect()
    ]
    return scoring.shortlist_for_run_dates(
        spark,
        folder,
        train_for_scoring(spark, folder),
        new_folder_path(spark, "outbox"),
        run_dates,
    )


def train_and_shortlist_detected(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score and publish using language detection, so songs and posts without a language tag are included."""
    model_folder = train_for_scoring(spark, folder, detect_language=True)
    scored = scoring.shortlist_both_sources(
        spark, folder, model_folder, new_folder_path(spark, "outbox")
    )
    n_train = (
        lit(TableStore(spark, model_folder).read("training_features").count())
        .cast("bigint")
        .alias("n_train")
    )
    detail_columns = ("lang", *LYRIC_SHARE_COLUMNS, "n_posts")
    return scored.select(
        "source",
        *CHART_ROW_KEY,
        *detail_columns,
        n_train,
        "prediction",
        "hit_score",
        "hit_rank",
    )


def train_and_shortlist_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Index all posts, including the general feed, then train, score and publish using those that mention each song."""
    index_store = post_index.build_index(
        spark, repartition_small_scan(Inputs(spark, folder).table("posts"))
    )
    model_folder = train_for_scoring(spark, folder, post_index=index_store.root)
    scored = scoring.shortlist_both_sources(
        spark, folder, model_folder, new_folder_path(spark, "outbox")
    )
    return scored.select(
        "source", *CHART_ROW_KEY, "n_posts", "prediction", "hit_score", "hit_rank"
    )


def replay_shortlists(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each scoring week on point-in-time data and evaluate its shortlists against the following week."""
    scored = replay.replay_shortlists(
        spark,
        folder,
        train_for_scoring(spark, folder),
        new_folder_path(spark, "replay"),
    )
    detail_columns = (
        "ordinal",
        "fetch_id",
        "popularity",
        "n_posts",
        *POST_SHARE_COLUMNS,
    )
    return scored.select(
        "source",
        *CHART_ROW_KEY,
        *detail_columns,
        "prediction",
        "hit_score",
        "hit_rank",
        "next_position",
    )


def forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each charted candidate's probability of a top 15 rank next week, training on earlier weeks' candidates."""
    return forecast.forecast_next_week(
        spark, folder, new_folder_path(spark, "forecast")
    ).read("forecasts")


def _train_and_enrich(inputs: Inputs) -> tuple[str, DataFrame]:
    """Train and enrich concurrently, returning the model folder and the materialized candidates from both sources."""

    def enrich() -> DataFrame:
        return materialize(scoring.enrich_both_sources(inputs, SCORING_PERIOD))

    return tuple(
        run_concurrently(
            inputs.spark,
            [partial(train_for_scoring, inputs.spark, inputs.folder), enrich],
        )
    )
