"""Queries that match charts and playlists to the track catalog and build the scoring candidates."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakcast.columns import (
    CONTINUOUS_AUDIO_FEATURES,
    SONG_PERFORMER_KEY,
    TRACK_METADATA_COLUMNS,
)
from peakcast.functions.dates import to_utc_date
from peakcast.inputs import Inputs
from peakcast.jobs import candidates as candidate_jobs
from peakcast.jobs.ingest import ingest_audio_payloads
from peakcast.operators import candidates, catalog, resolution, sketches
from peakcast.operators.charts import charted_songs, editions_as_of, max_edition_size
from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore, save_table
from peakcast.sources.tables import repartition_small_scan

log = logging.getLogger(__name__)


def audio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twelve audio features of each track and quarantine malformed payloads."""
    payloads = repartition_small_scan(Inputs(spark, folder).table("audio_payloads"))
    return ingest_audio_payloads(TableStore.create(spark, "audio_features"), payloads)


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed audio payloads, flagging those whose track was recovered from another payload."""
    payloads = repartition_small_scan(Inputs(spark, folder).table("audio_payloads"))
    return catalog.mark_recovered(
        catalog.unreadable_payloads(payloads), catalog.audio_features(payloads)
    )


def approx_feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate boundaries of 32 quantile bins for each continuous audio feature."""
    return sketches.feature_bins(
        Inputs(spark, folder).audio_features, CONTINUOUS_AUDIO_FEATURES
    )


def normalize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title variants used to match each track."""
    return catalog.add_title_variants(Inputs(spark, folder).track_metadata)


def playlist_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tracks in the latest snapshot of each playlist, with their playlist positions."""
    return catalog.playlist_tracks(Inputs(spark, folder).table("playlists"))


def union_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each week's playlists into one ordered, deduplicated track list."""
    return catalog.union_playlists(Inputs(spark, folder).table("playlists"))


def search_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranked results of the latest catalog search for each query."""
    return Inputs(spark, folder).search_candidates


def search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artists and the track and post search queries for each charted song."""
    return resolution.with_search_queries(charted_songs(Inputs(spark, folder).history))


def search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten tracks in the stored catalog for each charted song's search query, ranked by BM25."""
    inputs = Inputs(spark, folder)
    queries = resolution.with_search_queries(charted_songs(inputs.history)).selectExpr(
        "track_query AS query"
    )
    return catalog.search_catalog(queries, inputs.track_metadata)


def tracks_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's chart and playlist tracks with their point-in-time metadata and current popularity."""
    inputs = Inputs(spark, folder)
    history = materialize(inputs.history)
    resolved = candidate_jobs.resolve_chart_tracks(history, inputs.search_candidates)
    tracks = materialize(
        candidate_jobs.get_weekly_tracks(history, resolved, inputs.table("playlists"))
    )
    popularity = inputs.track_metadata.selectExpr(
        "track_id", "popularity AS current_popularity"
    )
    joined = lookup_join(
        catalog.track_metadata_as_of(tracks, inputs.table("tracks")),
        popularity,
        ["track_id"],
        "left",
    )
    metadata_columns = (
        "fetch_id",
        "fetched_at",
        "name",
        "performer",
        *TRACK_METADATA_COLUMNS,
    )
    return joined.select(
        *tracks.columns, "n_known", *metadata_columns, "current_popularity"
    )


def resolve_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each charted song to a catalog track, using the first search hit that matches on title and artists."""
    inputs = Inputs(spark, folder)
    return resolution.resolve_tracks(
        charted_songs(inputs.history), inputs.search_candidates
    )


def resolve_tracks_symmetric(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve tracks ignoring case and accents on both sides, and compare the result with the default resolution."""
    inputs = Inputs(spark, folder)
    songs = materialize(charted_songs(inputs.history))
    hits = inputs.search_candidates
    symmetric = resolution.resolve_tracks(songs, hits, symmetric=True)
    return resolution.compare_resolutions(
        symmetric, resolution.resolve_tracks(songs, hits)
    )


def distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart edition's deduplicated resolved tracks in chart order, for use in fetching metadata."""
    inputs = Inputs(spark, folder)
    history = materialize(inputs.history)
    resolved = resolution.resolve_tracks(
        charted_songs(history), inputs.search_candidates
    )
    return resolution.deduplicate_chart_tracks(
        history, resolved, max_edition_size(history)
    )


def song_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group charted songs that are the same recording under different titles or artist credits."""
    inputs = Inputs(spark, folder)
    songs = materialize(
        inputs.history.select("song_id", *SONG_PERFORMER_KEY).distinct()
    )
    resolved = resolution.resolve_tracks(charted_songs(songs), inputs.search_candidates)
    return resolution.song_identity_groups(songs, inputs.table("song_audio"), resolved)


def match_chart_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Join each chart edition's distinct resolved tracks back to its rows by substring match on title and artist."""
    inputs = Inputs(spark, folder)
    history = materialize(inputs.history)
    resolved = resolution.resolve_tracks(
        charted_songs(history), inputs.search_candidates
    )
    max_size = max_edition_size(history)
    tracks = resolution.deduplicate_chart_tracks(history, resolved, max_size)
    matched = candidates.match_chart_contains(
        tracks, inputs.track_metadata, history, max_size
    )
    return matched.select(*candidates.MATCH_COLUMNS)


def match_chart_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Join each week's playlist tracks to that week's chart by exact match on title and substring match on artist."""
    inputs = Inputs(spark, folder)
    tracks = catalog.union_playlists(inputs.table("playlists"))
    matched = candidates.match_chart_exact(
        tracks, inputs.track_metadata, materialize(inputs.history)
    )
    return matched.select(*candidates.MATCH_COLUMNS)


def playlist_track_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's lead time from first playlist appearance to chart debut, and its subsequent peak and tier."""
    inputs = Inputs(spark, folder)
    tracks = catalog.playlist_tracks(inputs.table("playlists"))
    return candidates.track_outcomes(
        tracks, inputs.track_metadata, materialize(inputs.history)
    )


def chart_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scoring candidates for each chart edition, partitioned by week."""
    inputs = Inputs(spark, folder)
    history = materialize(inputs.history)
    resolved = candidate_jobs.resolve_chart_tracks(history, inputs.search_candidates)
    candidates_df = candidate_jobs.chart_candidates(
        history, resolved, inputs.track_metadata, inputs.audio_features
    )
    with TableStore.create(spark, "chart_candidates").update() as store:
        store.notes["n_resolved_tracks"] = candidate_jobs.count_resolved_tracks(
            resolved
        )
        log.info("resolved the charts to %d tracks", store.notes["n_resolved_tracks"])
        return store.write("candidates", candidates_df, by="week")


def current_candidates(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the scoring candidates for each chart's latest edition, dated ``as_of``.

    ``as_of`` defaults to the date of the latest post fetch, or to the latest chart week if there is none.
    """
    inputs = Inputs(spark, folder)
    as_of = (
        as_of or inputs.table("posts").agg(to_utc_date(F.max("fetched_at"))).first()[0]
    )
    as_of = as_of or inputs.history.agg(F.max("week")).first()[0]
    history = materialize(
        editions_as_of(inputs.history, as_of) if as_of else inputs.history
    )
    resolved = candidate_jobs.resolve_chart_tracks(history, inputs.search_candidates)
    return candidate_jobs.chart_candidates(
        history, resolved, inputs.track_metadata, inputs.audio_features
    )


def playlist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scoring candidates for each week's playlists, partitioned by week."""
    inputs = Inputs(spark, folder)
    history = materialize(inputs.history)
    playlists = inputs.table("playlists")
    candidates_df = candidate_jobs.playlist_candidates(
        history, playlists, inputs.track_metadata, inputs.audio_features
    )
    return save_table(candidates_df, "playlist_candidates", by="week")
