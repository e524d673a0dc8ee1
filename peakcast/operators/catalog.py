"""Flatten and deduplicate nested music catalogue records into current-state tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    when,
)

from peakcast.columns import AUDIO_FEATURE_SCHEMA, RUN_KEY, TRACK_METADATA_COLUMNS
from peakcast.functions.arrays import evaluate_once
from peakcast.functions.payloads import parse_first_record, is_json_array
from peakcast.functions.text import fold_accents
from peakcast.functions.titles import (
    normalize_title,
    tokenize_normalized,
    strip_featured,
)
from peakcast.operators.as_of import as_of_join
from peakcast.operators.joins import lookup_join
from peakcast.operators.ranking import (
    MAX_WINDOW_ROWS,
    first_row_per_key,
    latest_row,
    number_rows,
)
from peakcast.operators.retrieval import N_RESULTS, bm25_search

# Playlist titles are truncated only at a "feat" marker; a "(with ...)" suffix is kept.
PLAYLIST_GUEST_MARKERS = ("feat",)


def flatten_fetches(tracks: DataFrame) -> DataFrame:
    """Flatten each fetched record's ``artists`` to an array of names, and add the first name as ``performer``."""
    return tracks.withColumn(
        "artists", _extract_artist_names(col("artists"))
    ).withColumn("performer", get("artists", 0))


def track_metadata(tracks: DataFrame) -> DataFrame:
    """Return the latest fetched metadata for each track."""
    latest = flatten_fetches(latest_row(tracks, ["track_id"], "fetch_id"))
    return latest.select(
        "track_id", "name", "artists", "performer", *TRACK_METADATA_COLUMNS
    )


def track_metadata_as_of(rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join each ``track_id`` and ``week`` to the latest fetch as of the end of that UTC day, and add ``n_known``."""
    return as_of_join(
        rows, flatten_fetches(tracks), ["track_id"], "week", "fetched_at", "fetch_id"
    )


def search_catalog(
    queries: DataFrame, metadata: DataFrame, k: int = N_RESULTS
) -> DataFrame:
    """Return the top ``k`` tracks for each distinct ``query``, matching on name and artists; see ``bm25_search``."""
    tokenized_queries = (
        queries.select("query")
        .distinct()
        .withColumn("words", tokenize_normalized(col("query")))
    )
    documents = metadata.select(
        "track_id",
        tokenize_normalized(concat_ws(" ", "name", "artists")).alias("words"),
    )
    return bm25_search(tokenized_queries, documents, k)


def add_title_variants(metadata: DataFrame) -> DataFrame:
    """Return each track's title variants: without featured artists, normalised to chart spelling, and accent-folded."""
    name = col("name")
    return metadata.select(
        "track_id",
        strip_featured(name).alias("short_title"),
        strip_featured(name, PLAYLIST_GUEST_MARKERS).alias("feat_title"),
        normalize_title(name).alias("norm_title"),
        fold_accents(name).alias("ascii_title"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``is_readable`` and parse readable responses into ``features``. Only unreadable ones keep ``payload``."""
    payload = col("payload")
    is_readable = col("is_readable")
    features = when(is_readable, parse_first_record(payload, AUDIO_FEATURE_SCHEMA))
    flagged = payloads.withColumn("is_readable", evaluate_once(is_json_array(payload)))
    return flagged.withColumn("features", evaluate_once(features)).withColumn(
        "payload", when(~is_readable, payload)
    )


def latest_features(parsed: DataFrame) -> DataFrame:
    """Return each track's latest readable features. A failed retry does not overwrite an earlier success."""
    readable = parsed.filter("is_readable").select(
        "track_id", "payload_id", "features.*"
    )
    return latest_row(readable, ["track_id"], "payload_id")


def audio_features(payloads: DataFrame) -> DataFrame:
    """Parse raw responses and return their ``latest_features``."""
    return latest_features(parse_payloads(payloads))


def unreadable_payloads(payloads: DataFrame) -> DataFrame:
    """Return the responses that are not a JSON array: errors, HTML pages, and truncated or missing payloads."""
    return payloads.filter(~is_json_array(col("payload")))


def mark_recovered(unreadable: DataFrame, features: DataFrame) -> DataFrame:
    """Flag unreadable responses as ``is_recovered`` if their track has features. Other tracks must be refetched."""
    readable = features.select("track_id", lit(True).alias("is_recovered"))
    flagged = lookup_join(unreadable, readable, ["track_id"], "left").fillna(
        {"is_recovered": False}
    )
    return flagged.select(*unreadable.columns, "is_recovered")


def attach_audio(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join the audio features on ``track_id``. Tracks without features get nulls."""
    return lookup_join(tracks, features.drop("payload_id"), ["track_id"], "left")


def search_candidates(search_results: DataFrame) -> DataFrame:
    """Explode the latest response to each query into one row per result, with its position in the response."""
    results = latest_row(search_results, ["query"], "search_id").select(
        "query", posexplode("tracks.items").alias("result_pos", "item")
    )
    return results.filter("item.id IS NOT NULL").select(
        "query",
        "result_pos",
        col("item.id").alias("track_id"),
        "item.name",
        _extract_artist_names(col("item.artists")).alias("artists"),
    )


def current_snapshots(playlists: DataFrame) -> DataFrame:
    """Return the latest snapshot per run and playlist, even if it is empty."""
    return latest_row(playlists, [*RUN_KEY, "list_no"], "snapshot_id")


def max_playlist_run_size(playlists: DataFrame) -> int:
    """Return the largest total item count across the current playlists of any run."""
    sizes = (
        current_snapshots(playlists.withColumn("items", array_size("items")))
        .groupBy(*RUN_KEY)
        .sum("items")
    )
    return sizes.agg(F.max("sum(items)")).first()[0] or 0


def playlist_tracks(playlists: DataFrame) -> DataFrame:
    """Explode each current snapshot into one row per track, with its position. Items with no track id are skipped."""
    return _explode_playlist_items(current_snapshots(playlists))


def union_playlists(playlists: DataFrame, run_size: int | None = None) -> DataFrame:
    """Return each run's distinct playlist tracks, with ``list_rank`` assigned in order of first occurrence.

    ``run_size`` is the ``max_playlist_run_size``, and is computed if omitted. A very large run is spread across many
    tasks. Small runs are repartitioned by run key before the playlists are exploded, which avoids further shuffles.
    """
    run_size = max_playlist_run_size(playlists) if run_size is None else run_size
    snapshots = current_snapshots(playlists)
    order_by = ["list_no", "item_pos"]
    tracks = _explode_playlist_items(
        snapshots.repartition(*RUN_KEY) if run_size <= MAX_WINDOW_ROWS else snapshots
    )
    return number_rows(
        first_row_per_key(tracks, [*RUN_KEY, "track_id"], order_by),
        RUN_KEY,
        order_by,
        "list_rank",
        run_size,
    )


def _explode_playlist_items(snapshots: DataFrame) -> DataFrame:
    items = snapshots.select(
        *RUN_KEY, "list_no", posexplode("items.track.id").alias("item_pos", "track_id")
    )
    return items.filter("track_id IS NOT NULL").select(
        *RUN_KEY, "track_id", "list_no", "item_pos"
    )


def _extract_artist_names(artists: Column) -> Column:
    return coalesce(array_compact(artists["name"]), array())
