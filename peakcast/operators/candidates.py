"""Match listed catalogue tracks to their week's chart and build candidate rows for scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    flatten,
    left,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from peakcast.columns import (
    CHART_AUDIO_FEATURES,
    CHART_ROW_KEY,
    SONG_PERFORMER_KEY,
    RUN_KEY,
)
from peakcast.functions.arrays import let
from peakcast.functions.tiers import peak_tier
from peakcast.functions.titles import (
    FEATURED_ARTIST_MARKERS,
    make_song_id,
    normalize_title,
    strip_featured,
)
from peakcast.operators.catalog import PLAYLIST_GUEST_MARKERS, attach_audio
from peakcast.operators.charts import STANDING_COLUMNS, max_edition_size, rising_at_peak
from peakcast.operators.joins import lookup_join
from peakcast.operators.ranking import MAX_WINDOW_ROWS, first_row_per_key, number_rows
from peakcast.sources.scratch import materialize

MATCH_COLUMNS = (
    *RUN_KEY,
    "track_id",
    "list_rank",
    *SONG_PERFORMER_KEY,
    "chart_song_id",
    "position",
)
CANDIDATE_COLUMNS = (
    *CHART_ROW_KEY,
    "ordinal",
    "track_id",
    "chart_song_id",
    *SONG_PERFORMER_KEY,
    "peak_position",
    *CHART_AUDIO_FEATURES,
)

# Up to this many rows, comparing a track with every row of its edition is cheaper than n-gram blocking.
MAX_SCANNED_EDITION = 250
_NGRAM_LENGTHS = [0, 1, 2, 4, 8, 16, 32]


def match_chart_exact(
    listed_tracks: DataFrame,
    metadata: DataFrame,
    history: DataFrame,
    edition_size: int | None = None,
    run_size: float = math.inf,
) -> DataFrame:
    """Match each listed track to the chart row in its run with the same title and a credit containing its lead artist.

    ``edition_size`` is the row count of the largest edition, and is computed if omitted. In an oversized edition, where
    any number of rows may share a title, an n-gram of the artist's name is added to the join key.
    ``metadata`` has one row per track, or one per track and ``week``.

    ``run_size`` is an upper bound on the tracks per run. If runs and editions are both small, the join uses only the
    run key, so later per-run steps need no shuffle and ``match_chart_contains`` can reuse the history's shuffle.
    """
    tracks = _join_track_records(
        listed_tracks, _prepare_track_titles(metadata, PLAYLIST_GUEST_MARKERS)
    )
    size = max_edition_size(history) if edition_size is None else edition_size
    title_condition = "title = chart_song"
    if size <= MAX_SCANNED_EDITION and run_size <= MAX_WINDOW_ROWS:
        # Avoid an equality predicate, which Spark would turn into a join key.
        title_condition = (
            "startswith(title, chart_song) AND startswith(chart_song, title)"
        )
    return _match_tracks_to_chart(
        tracks.withColumn("title", col("song")), history, title_condition, size
    )


def match_chart_contains(
    listed_tracks: DataFrame, metadata: DataFrame, history: DataFrame, edition_size: int
) -> DataFrame:
    """Like ``match_chart_exact``, but the track's normalised title only needs to contain the chart title.

    A substring predicate provides no equi-join key, so a normal-sized edition is scanned for each of its tracks. An
    oversized one uses n-gram blocking on both title and artist: if one string contains another, its n-grams include
    the other's prefix.
    """
    titles = _prepare_track_titles(metadata, FEATURED_ARTIST_MARKERS).withColumn(
        "title", normalize_title(col("song"))
    )
    return _match_tracks_to_chart(
        _join_track_records(listed_tracks, titles),
        history,
        "contains(title, chart_song)",
        edition_size,
    )


def track_outcomes(
    listed_tracks: DataFrame, metadata: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the first listed week, first charted week and post-listing peak for each chart and listed track.

    Tracks are matched to chart rows by the ``match_chart_exact`` rules, across all weeks. Only a title's distinct
    artists and credits are compared, with n-gram blocking if it has many credits. Matches are then aggregated to the
    best position per week.
    """
    title_keys = ["chart_id", "song"]
    first_listings = listed_tracks.groupBy("chart_id", "track_id").agg(
        F.min("week").alias("first_listed")
    )
    titles = _prepare_track_titles(metadata, PLAYLIST_GUEST_MARKERS).selectExpr(
        "track_id", "song", "performer AS artist"
    )
    tracks = materialize(lookup_join(first_listings, titles, ["track_id"]))

    credits = history.select(*title_keys, "performer").distinct()
    oversized = _find_oversized_groups(credits, title_keys)
    is_oversized = col("crowded")
    ngrams = explode(
        when(is_oversized, _distinct_ngrams(col("performer"))).otherwise(lit([""]))
    )
    prefix = when(is_oversized, _prefix_ngram(col("artist"))).otherwise("")
    credits = lookup_join(credits, oversized, title_keys, "left").select(
        *title_keys, "performer", ngrams.alias("piece")
    )
    artists = (
        lookup_join(tracks, oversized, title_keys, "left")
        .select(*title_keys, "artist", prefix.alias("piece"))
        .distinct()
    )
    matched_credits = artists.join(
        credits.hint("merge"), [*title_keys, "piece"]
    ).filter("contains(performer, artist)")

    chart_rows = lookup_join(matched_credits, history, [*title_keys, "performer"])
    weekly_best = chart_rows.groupBy(*title_keys, "artist", "week").agg(
        F.min("position").alias("position")
    )
    positions = weekly_best.groupBy(*title_keys, "artist").agg(
        collect_list(struct("position", "week")).alias("weeks")
    )
    first_charted = array_min("weeks.week")
    peak = array_min(F.filter("weeks", lambda row: row.week > col("first_listed")))
    return lookup_join(tracks, positions, [*title_keys, "artist"], "left").select(
        "chart_id",
        "track_id",
        "first_listed",
        first_charted.alias("first_charted"),
        datediff(first_charted, "first_listed").alias("lead_days"),
        peak["position"].alias("later_peak"),
        peak["week"].alias("later_peak_week"),
        let(peak["position"], lambda position: peak_tier(position)).alias("later_tier"),
    )


def candidate_records(
    matches: DataFrame, features: DataFrame, run_size: int
) -> DataFrame:
    """Build scoring rows from uncharted or rising tracks, deduplicated by song and joined to their audio features.

    ``ordinal`` numbers the rows in list order within each run, which has at most ``run_size`` tracks.
    """
    eligible = rising_at_peak(matches).withColumn(
        "song_id", make_song_id(col("song"), col("performer"))
    )
    numbered = number_rows(
        first_row_per_key(eligible, CHART_ROW_KEY, ["list_rank"]),
        RUN_KEY,
        ["list_rank"],
        "ordinal",
        run_size,
    )
    return attach_audio(numbered, features).select(*CANDIDATE_COLUMNS)


def _join_track_records(listed_tracks: DataFrame, records: DataFrame) -> DataFrame:
    return lookup_join(
        listed_tracks,
        records,
        [key for key in ("track_id", "week") if key in records.columns],
    )


def _prepare_track_titles(
    metadata: DataFrame, featured_markers: Sequence[str]
) -> DataFrame:
    valid = metadata.filter("name IS NOT NULL AND performer IS NOT NULL")
    return valid.withColumn("song", strip_featured(col("name"), featured_markers)).drop(
        "name", "artists"
    )


def _match_tracks_to_chart(
    tracks: DataFrame, history: DataFrame, title_condition: str, edition_size: int
) -> DataFrame:
    if edition_size <= MAX_SCANNED_EDITION:
        return _keep_lowest_placed_match(
            _join_chart_rows(
                tracks, _select_chart_columns(history), title_condition
            ).drop("title")
        )
    oversized = _find_oversized_groups(history, RUN_KEY)
    tracks = _add_blocking_keys(
        tracks, oversized, containing="title", contained="performer"
    )
    chart = _select_chart_columns(
        _add_blocking_keys(
            history, oversized, containing="performer", contained="song"
        ),
        "piece",
        "opening",
    )
    # Force a sort-merge join: size estimates ignore exploded rows, so Spark could broadcast 100x more than it expects.
    matches = _join_chart_rows(
        tracks,
        chart.hint("merge"),
        f"piece = chart_opening AND opening = chart_piece AND {title_condition}",
    )
    return _keep_lowest_placed_match(
        matches.drop("title", "piece", "opening", "chart_piece", "chart_opening")
    )


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg((count("*") > MAX_SCANNED_EDITION).alias("crowded"))
        .filter("crowded")
    )


def _select_chart_columns(history: DataFrame, *extra_columns: str) -> DataFrame:
    renamed = (
        f"{name} AS chart_{name}"
        for name in ("week", "song_id", *SONG_PERFORMER_KEY, *extra_columns)
    )
    return history.selectExpr("chart_id AS chart", *renamed, *STANDING_COLUMNS)


def _join_chart_rows(
    tracks: DataFrame, chart: DataFrame, title_condition: str
) -> DataFrame:
    condition = f"chart_id = chart AND week = chart_week AND {title_condition} AND contains(chart_performer, performer)"
    return tracks.join(chart, expr(condition), "left").drop(
        "chart", "chart_week", "chart_song"
    )


def _keep_lowest_placed_match(matches: DataFrame) -> DataFrame:
    """Keep each track's lowest-placed matching chart row, and use that row's full credit as ``performer``."""
    deduplicated = first_row_per_key(
        matches, [*RUN_KEY, "track_id"], [desc("position"), desc("chart_song_id")]
    )
    return deduplicated.withColumn(
        "performer", coalesce("chart_performer", "performer")
    ).drop("chart_performer")


def _add_blocking_keys(
    df: DataFrame, oversized_runs: DataFrame, containing: str, contained: str
) -> DataFrame:
    """Explode ``containing`` into n-grams (``piece``) and add the prefix of ``contained`` (``opening``).

    Both keys are empty strings outside ``oversized_runs``.
    """
    ngrams = when(col("crowded"), _distinct_ngrams(col(containing))).otherwise(
        lit([""])
    )
    prefix = when(col("crowded"), _prefix_ngram(col(contained))).otherwise("")
    flagged = lookup_join(df, oversized_runs, RUN_KEY, "left")
    return (
        flagged.withColumn("opening", prefix)
        .withColumn("piece", explode(ngrams))
        .drop("crowded")
    )


def _ngram_lengths(text: Column) -> Column:
    return F.filter(lit(_NGRAM_LENGTHS), lambda length: length <= F.length(text))


def _prefix_ngram(text: Column) -> Column:
    return left(text, array_max(_ngram_lengths(text)))


def _distinct_ngrams(text: Column) -> Column:
    def extract_ngrams(length: Column) -> Column:
        starts = sequence(lit(1), F.length(text) - length + 1)
        return transform(starts, lambda start: substr(text, start, length))

    return array_distinct(flatten(transform(_ngram_lengths(text), extract_ngrams)))
