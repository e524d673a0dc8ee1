"""Entity resolution between chart entries and catalogue tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    isnull,
    lit,
    lower,
    split,
    transform,
    when,
)

from peakcast.columns import SONG_PERFORMER_KEY, RUN_KEY
from peakcast.functions.text import fold_accents, remove_marks
from peakcast.functions.titles import (
    normalize_title,
    post_query,
    split_artists,
    track_query,
)
from peakcast.operators.components import group_by_shared_values
from peakcast.operators.joins import lookup_join
from peakcast.operators.ranking import MAX_WINDOW_ROWS, first_row_per_key, number_rows


def with_search_queries(songs: DataFrame) -> DataFrame:
    """Add each song's ``artists`` and its search queries for the catalogue and for posts."""
    song = col("song")
    performer = col("performer")
    return songs.withColumn("artists", split_artists(performer)).withColumns(
        {
            "track_query": track_query(song, performer, col("artists")),
            "post_query": post_query(song, performer),
        }
    )


def resolve_tracks(
    songs: DataFrame, candidates: DataFrame, symmetric: bool = False
) -> DataFrame:
    """Resolve each of the distinct ``songs`` to its first search result with a matching title and artists, or nulls.

    Titles match if either contains the other. Artists match if the song and the result have one in common, or if the
    result's lead artist equals the song's full credit. By default the chart's spelling is treated as canonical, and
    accents are stripped only on the catalogue side. With ``symmetric``, case and accents are ignored on both sides.
    """
    add_match_columns = (
        _symmetric_match_forms if symmetric else _chart_spelling_match_forms
    )
    song_queries, search_results = add_match_columns(
        with_search_queries(songs), candidates
    )
    join_condition = expr(
        "track_query = query "
        "AND (contains(hit_title, song_title) OR contains(song_title, hit_title)) "
        "AND (arrays_overlap(song_artists, hit_artists) OR hit_lead = song_credit)"
    )
    matches = song_queries.drop("artists").join(
        search_results.drop("artists"), join_condition, "left"
    )
    return first_row_per_key(
        matches.select(*SONG_PERFORMER_KEY, "track_id", "result_pos"),
        SONG_PERFORMER_KEY,
        ["result_pos"],
    )


def compare_resolutions(resolved: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add an ``outcome`` column comparing each song's track to ``baseline``: same, gained, lost or changed."""
    baseline_tracks = baseline.select(
        *SONG_PERFORMER_KEY, col("track_id").alias("baseline_id")
    )
    outcome = (
        when(expr("track_id <=> baseline_id"), "same")
        .when(isnull("baseline_id"), "gained")
        .when(isnull("track_id"), "lost")
        .otherwise("changed")
    )
    return (
        resolved.join(baseline_tracks, list(SONG_PERFORMER_KEY))
        .withColumn("outcome", outcome)
        .drop("baseline_id")
    )


def deduplicate_chart_tracks(
    history: DataFrame, resolved: DataFrame, max_edition_size: int
) -> DataFrame:
    """Deduplicate the resolved tracks of each chart edition and number them in chart order in ``list_rank``.

    ``max_edition_size`` is the row count of the largest edition.
    """
    chart_order = ["position", "song_id"]
    chart_tracks = lookup_join(
        history, resolved.filter("track_id IS NOT NULL"), SONG_PERFORMER_KEY
    )
    if max_edition_size <= MAX_WINDOW_ROWS:
        chart_tracks = chart_tracks.repartition(*RUN_KEY)
    deduplicated = first_row_per_key(
        chart_tracks.select(*RUN_KEY, "track_id", *chart_order),
        [*RUN_KEY, "track_id"],
        chart_order,
    )
    return number_rows(
        deduplicated, RUN_KEY, chart_order, "list_rank", max_edition_size
    ).drop(*chart_order)


def song_identity_groups(
    songs: DataFrame, song_audio: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Group the song ids of the same recording, as connected components over shared tracks.

    ``songs`` contains each id with every title and credit it charted under. ``group_id`` is the group's minimum id.
    """
    song_ids = songs.select("song_id").distinct()
    audio_edges = song_audio.join(song_ids, "song_id", "left_semi").select(
        "song_id", "track_id"
    )
    search_edges = lookup_join(songs, resolved, SONG_PERFORMER_KEY).select(
        "song_id", "track_id"
    )
    non_root_members = group_by_shared_values(
        audio_edges.unionByName(search_edges), "song_id", "track_id"
    )
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = song_ids.join(non_root_members, "song_id", "left").withColumn(
        "group_id", coalesce("group_id", "song_id")
    )
    with_sizes = lookup_join(grouped, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("song_id", "group_id", "group_size")


def _chart_spelling_match_forms(
    wanted: DataFrame, hits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    wanted = wanted.withColumns(
        {
            "song_title": col("song"),
            "song_artists": col("artists"),
            "song_credit": normalize_title(col("performer")),
        }
    )
    hits = hits.withColumn(
        "hit_artists", transform("artists", fold_accents)
    ).withColumns(
        {
            "hit_title": normalize_title(col("name")),
            "hit_lead": normalize_title(get("hit_artists", 0)),
        }
    )
    return wanted, hits


def _symmetric_match_forms(
    wanted: DataFrame, hits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    wanted = wanted.withColumn(
        "forms", _normalize_texts(concat(array("song", "performer"), "artists"))
    ).selectExpr(
        "* EXCEPT (forms)",
        "forms[0] AS song_title",
        "forms[1] AS song_credit",
        "slice(forms, 3, size(forms)) AS song_artists",
    )
    track_name = coalesce("name", lit(""))
    hits = hits.withColumn(
        "forms", _normalize_texts(concat(array(track_name), "artists"))
    ).selectExpr(
        "* EXCEPT (forms)",
        "forms[0] AS hit_title",
        "get(forms, 1) AS hit_lead",
        "slice(forms, 2, size(forms)) AS hit_artists",
    )
    return wanted, hits


def _normalize_texts(texts: Column) -> Column:
    """Normalize, strip diacritics from and lowercase each text. Empty results become null so that they never match.

    The texts are passed to ``remove_marks`` as one newline-delimited string. Normalized texts contain no newlines.
    """
    lines = lower(remove_marks(array_join(transform(texts, normalize_title), "\n")))
    return transform(split(lines, "\n"), lambda line: when(line != "", line))
