"""Build scoring candidates from two sources: the chart and its monitored playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from peakcast.columns import SONG_PERFORMER_KEY, RUN_KEY
from peakcast.operators import candidates, catalog, charts, resolution
from peakcast.operators.joins import fill_nulls_from_lookup, lookup_join
from peakcast.sources.scratch import materialize


def resolve_chart_tracks(
    history: DataFrame, search_candidates: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Resolve each distinct title and credit in ``history`` to a catalog track, or null if there is no match.

    If ``links`` is given, it is used to fill null track IDs.
    """
    resolved = resolution.resolve_tracks(
        charts.charted_songs(history), search_candidates
    )
    return materialize(
        resolved
        if links is None
        else fill_nulls_from_lookup(resolved, links, SONG_PERFORMER_KEY, "track_id")
    )


def get_weekly_tracks(
    history: DataFrame, resolved: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Return the distinct tracks for each run, tagged with their ``source`` (chart or playlist)."""
    chart_tracks = lookup_join(
        history, resolved.filter("track_id IS NOT NULL"), SONG_PERFORMER_KEY
    )
    chart_tracks, playlist_tracks = (
        df.select(lit(source).alias("source"), *RUN_KEY, "track_id")
        for source, df in (
            ("chart", chart_tracks),
            ("playlist", catalog.playlist_tracks(playlists)),
        )
    )
    return chart_tracks.union(playlist_tracks).distinct()


def count_resolved_tracks(resolved: DataFrame) -> int:
    """Count the distinct non-null track IDs in ``resolved``."""
    return resolved.select("track_id").dropna().distinct().count()


def chart_candidates(
    history: DataFrame, resolved: DataFrame, metadata: DataFrame, features: DataFrame
) -> DataFrame:
    """Build scoring rows for each chart edition from resolved tracks that are rising or match no chart row."""
    edition_size = charts.max_edition_size(history)
    chart_tracks = resolution.deduplicate_chart_tracks(history, resolved, edition_size)
    matched = candidates.match_chart_contains(
        chart_tracks, metadata, history, edition_size
    )
    return candidates.candidate_records(matched, features, edition_size)


def playlist_candidates(
    history: DataFrame, playlists: DataFrame, metadata: DataFrame, features: DataFrame
) -> DataFrame:
    """Build scoring rows for each week from playlist tracks that are uncharted or rising."""
    size = catalog.max_playlist_run_size(playlists)
    matched = candidates.match_chart_exact(
        catalog.union_playlists(playlists, size), metadata, history, run_size=size
    )
    return candidates.candidate_records(matched, features, size)
