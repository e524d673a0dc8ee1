"""Backtest job: recompute each week's shortlists as of that week and evaluate them against the next chart.

Scoring past weeks from the current tables leaks future data, because they include later track popularity and posts
collected since. Here each week uses only the catalogue records and posts fetched by the end of its chart date.
All weeks are replayed in a single pass, using as-of joins rather than a loop.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from peakcast.columns import POST_SHARE_COLUMNS, RUN_KEY
from peakcast.inputs import Inputs
from peakcast.jobs import candidates
from peakcast.jobs.scoring import (
    SOURCE_HIT_TIERS,
    Models,
    build_candidate_features,
    classify,
)
from peakcast.operators import catalog, shortlist
from peakcast.operators.charts import chart_runs, next_week_positions
from peakcast.operators.enrichment import add_lyric_shares, add_post_shares
from peakcast.operators.joins import lookup_join
from peakcast.periods import SCORING_PERIOD, Period, filter_period
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore

REPLAYED_SCORES = "replayed_scores"
REPLAYED_DIGESTS = "replayed_digests"
REPLAYED_OUTCOMES = "replayed_outcomes"


def replay_shortlists(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    output_folder: str,
    weeks: Period = SCORING_PERIOD,
) -> DataFrame:
    """Replay the chart and playlist runs in ``weeks`` and return their candidates with scores and next-week positions.

    Writes the scores and each run's digest and outcome to the output folder, which must not be a live outbox. The
    outcome is whether any song in the digest ranked as predicted a week later, or null if that chart is unavailable.
    A rerun overwrites only the partitions for ``weeks``.
    """
    inputs = Inputs(spark, input_folder)
    models = Models.load(spark, model_folder)
    with scratch_scope(spark), TableStore(spark, output_folder).update() as store:
        store.claim(shortlist="replay")
        history = materialize(
            filter_period(
                inputs.history,
                Period(weeks.start, weeks.end and weeks.end + timedelta(7)),
            )
        )
        source_dfs = {
            "chart": filter_period(history, weeks),
            "playlist": filter_period(inputs.table("playlists"), weeks),
        }
        enriched = materialize(
            get_point_in_time_candidates(inputs, *source_dfs.values(), weeks, models)
        )
        features = build_candidate_features(enriched, inputs, models)
        scored = classify(
            features, models, ("chart_song_id", "fetch_id", *POST_SHARE_COLUMNS)
        )
        next_positions = next_week_positions(history).withColumnRenamed(
            "song_id", "chart_song_id"
        )
        scored = materialize(
            lookup_join(scored, next_positions, [*RUN_KEY, "chart_song_id"], "left")
        )

        results = [
            _evaluate_source(source, chart_runs(df), scored, history)
            for source, df in source_dfs.items()
        ]
        for table_name, dfs in zip(
            (REPLAYED_SCORES, REPLAYED_DIGESTS, REPLAYED_OUTCOMES), zip(*results)
        ):
            weeks_to_overwrite = [
                week
                for week in store.parts(table_name)
                if date.fromisoformat(week) in weeks
            ]
            store.write(
                table_name, reduce(DataFrame.union, dfs), "week", weeks_to_overwrite
            )
    return filter_period(store.read(REPLAYED_SCORES), weeks)


def get_point_in_time_candidates(
    inputs: Inputs,
    history: DataFrame,
    playlists: DataFrame,
    weeks: Period,
    models: Models,
) -> DataFrame:
    """Return chart and playlist candidates enriched with data fetched as of their week, with the ``fetch_id`` used."""
    resolved = candidates.resolve_chart_tracks(history, inputs.search_candidates)
    lexicon = inputs.table("lexicon")
    track_weeks = materialize(
        candidates.get_weekly_tracks(history, resolved, playlists)
        .select("track_id", "week")
        .distinct()
    )
    metadata = materialize(
        catalog.track_metadata_as_of(track_weeks, inputs.table("tracks")).drop(
            "n_known", "fetched_at"
        )
    )
    features = materialize(inputs.audio_features)
    chart_df = candidates.chart_candidates(
        history, resolved, metadata, features
    ).withColumn("source", lit("chart"))
    playlist_df = candidates.playlist_candidates(
        history, playlists, metadata, features
    ).withColumn("source", lit("playlist"))
    candidates_df = lookup_join(
        chart_df.unionByName(playlist_df),
        metadata.select("track_id", "week", "fetch_id"),
        ["track_id", "week"],
    )
    with_lyric_shares = add_lyric_shares(
        candidates_df, inputs.pages, lexicon, models.english
    )
    posts = inputs.posts_before(weeks)
    return add_post_shares(
        with_lyric_shares,
        posts,
        lexicon,
        models.english,
        on_the_day=True,
        search=models.search,
    )


def _evaluate_source(
    source: str, runs: DataFrame, scored: DataFrame, history: DataFrame
) -> list[DataFrame]:
    """Return the ranked candidates, digests and outcomes for the runs of one source."""
    tiers = SOURCE_HIT_TIERS[source]
    source_scores = scored.filter(col("source") == source).drop("source")
    digests = shortlist.format_messages(runs, source_scores, tiers)
    top_hits = shortlist.top_hits(
        shortlist.select_hits(source_scores.drop("next_position"), tiers)
    )
    runs_with_next_chart = chart_runs(next_week_positions(history)).withColumn(
        "is_known", lit(True)
    )
    outcomes = runs.join(
        shortlist.shortlist_backtest(top_hits, history, tiers), list(RUN_KEY), "left"
    )
    outcomes = outcomes.join(runs_with_next_chart, list(RUN_KEY), "left").fillna(
        0, ["n_songs", "n_top"]
    )
    outcomes = outcomes.withColumn(
        "came_true", expr("IF(is_known, n_top > 0, NULL)")
    ).drop("is_known")
    tables = (shortlist.rank_hits(source_scores, tiers), digests, outcomes)
    return [df.select(lit(source).alias("source"), "*") for df in tables]
