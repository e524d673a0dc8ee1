"""Validate and deduplicate raw chart rows into a history, and aggregate the history to one row per song."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from peakcast.columns import CHART_ROW_KEY, SONG_PERFORMER_KEY, RUN_KEY, TRACK_FEATURES
from peakcast.functions.arrays import nested_literal, evaluate_once
from peakcast.functions.dates import truncate_to_month, parse_week
from peakcast.functions.tiers import CHART_SIZE, UNRANKED, peak_tier, tier_name
from peakcast.operators.joins import lookup_join
from peakcast.operators.ranking import (
    MAX_WINDOW_ROWS,
    first_row_per_key,
    max_group_size,
    latest_row,
)

STANDING_COLUMNS = ("position", "previous_position", "peak_position", "weeks_on_chart")
HISTORY_COLUMNS = (*CHART_ROW_KEY, "entry_id", *SONG_PERFORMER_KEY, *STANDING_COLUMNS)
AUDIO_COLUMNS = ("genre", "album", *TRACK_FEATURES)

_SONG_COLUMNS = ("song_id", *SONG_PERFORMER_KEY)
_CHART_SONG_KEYS = ("song_id", "chart_id")


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add the parsed ``week`` and a ``reason`` naming the first failed check, which is null for valid rows."""
    reason = (
        when(isnull("week"), "bad_week")
        .when(
            expr("song_id IS NULL OR song IS NULL OR performer IS NULL"), "missing_key"
        )
        .when(
            expr(f"position IS NULL OR position NOT BETWEEN 1 AND {CHART_SIZE}"),
            "bad_position",
        )
        .when(expr("weeks_on_chart IS NULL OR weeks_on_chart < 1"), "bad_weeks")
    )
    return entries.withColumn(
        "week", evaluate_once(parse_week(col("week_text")))
    ).withColumn("reason", reason)


def valid_entries(entries: DataFrame) -> DataFrame:
    """Return the valid raw rows with their ``week``, including duplicates and superseded rows."""
    return validate_entries(entries).filter("reason IS NULL").select(*HISTORY_COLUMNS)


def invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the invalid raw rows unchanged, each with its rejection ``reason``."""
    return validate_entries(entries).filter("reason IS NOT NULL").drop("week")


def max_rows_per_chart_song(entries: DataFrame) -> int:
    """Return an upper bound on the row count per chart and song, including duplicates and corrections."""
    return max_group_size(
        entries.filter("song_id IS NOT NULL").select(
            xxhash64(*_CHART_SONG_KEYS).alias("stay")
        ),
        ["stay"],
    )


def current_entries(valid: DataFrame, stay_size: float = math.inf) -> DataFrame:
    """Deduplicate to the latest ingested row per chart, week and song, so that corrections take precedence.

    If ``stay_size`` (the ``max_rows_per_chart_song``) is small, rows are partitioned by song and chart. The id, title
    and credit columns then compress very well, and later steps can pre-aggregate each song before shuffling.
    """
    partitioned = (
        valid.repartition(*_CHART_SONG_KEYS) if stay_size <= MAX_WINDOW_ROWS else valid
    )
    return latest_row(partitioned, [*_CHART_SONG_KEYS, "week"], "entry_id")


def chart_history(entries: DataFrame, stay_size: float = math.inf) -> DataFrame:
    """Return the latest valid row per chart, week and song; see ``current_entries``.

    An invalid row never supersedes a valid one.
    """
    return current_entries(valid_entries(entries), stay_size)


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the raw rows excluded from the history, with a ``reason`` and, if superseded, a ``replaced_by`` id."""
    validated = validate_entries(entries)
    valid = validated.filter("reason IS NULL")
    versions = valid.groupBy(*CHART_ROW_KEY).agg(
        F.min("entry_id").alias("oldest"), F.max("entry_id").alias("replaced_by")
    )
    superseded = (
        lookup_join(valid, versions.filter("oldest < replaced_by"), CHART_ROW_KEY)
        .filter("entry_id < replaced_by")
        .withColumn("reason", lit("superseded"))
    )
    rejected = validated.filter("reason IS NOT NULL").unionByName(
        superseded, allowMissingColumns=True
    )
    return rejected.select(*entries.columns, "reason", "replaced_by")


def chart_snapshot(history: DataFrame, week: date | None = None) -> DataFrame:
    """Return the rows for ``week``, defaulting to each chart's latest week."""
    if week is not None:
        return history.filter(col("week") == week)
    return lookup_join(
        history,
        history.groupBy("chart_id").agg(F.max("week").alias("week")),
        RUN_KEY,
        "left_semi",
    )


def with_run_date(rows: DataFrame, as_of: date) -> DataFrame:
    """Set ``week`` to the run date, so that point-in-time lookups use that date as their cutoff."""
    return rows.withColumn("week", lit(as_of))


def editions_as_of(rows: DataFrame, as_of: date) -> DataFrame:
    """Return the rows of each chart's latest edition on or before ``as_of``, with ``week`` set to that date."""
    return with_run_date(chart_snapshot(rows.filter(col("week") <= as_of)), as_of)


def editions_on_days(history: DataFrame, days: Iterable[date]) -> DataFrame:
    """For each chart and ``as_of`` date in ``days``, return the ``week`` of the latest edition on or before it."""
    as_of_dates = nested_literal(
        [day.isoformat() for day in sorted(set(days))], "array<date>"
    )
    next_week = lead("week").over(Window.partitionBy("chart_id").orderBy("week"))
    active_dates = F.filter(
        as_of_dates,
        lambda day: (day >= col("week")) & ~(day >= col("until")).eqNullSafe(True),
    )
    return (
        chart_runs(history)
        .withColumn("until", next_week)
        .select(*RUN_KEY, explode(active_dates).alias("as_of"))
    )


def chart_runs(rows: DataFrame) -> DataFrame:
    """Return the distinct (chart, week) pairs."""
    return rows.select(*RUN_KEY).distinct()


def max_edition_size(history: DataFrame) -> int:
    """Return the maximum row count per chart and week. Songs may share a position, so this can far exceed 100."""
    return max_group_size(history, RUN_KEY)


def charted_songs(history: DataFrame) -> DataFrame:
    """Return the distinct (song, performer) pairs."""
    return history.select(*SONG_PERFORMER_KEY).distinct()


def latest_audio(song_audio: DataFrame) -> DataFrame:
    """Return the latest ingested audio row for each song, even if an older row has fewer nulls."""
    columns = ("song_id", "audio_id", *SONG_PERFORMER_KEY, "track_id", *AUDIO_COLUMNS)
    return latest_row(song_audio.select(*columns), ["song_id"], "audio_id")


def join_chart_audio(chart: DataFrame, audio: DataFrame) -> DataFrame:
    """Inner-join the audio columns to chart rows on song id, title and performer."""
    return lookup_join(chart, audio.drop("audio_id", "track_id"), _SONG_COLUMNS).select(
        *chart.columns, *AUDIO_COLUMNS
    )


def song_chart_summaries(history: DataFrame, fill_peaks: bool = True) -> DataFrame:
    """Return each song's row with the most weeks on chart, plus its ``debut_position`` on that chart.

    Ties are broken by latest week, then by lowest chart id. The debut is the earliest row with ``weeks_on_chart`` of 1,
    and is null if the history has no such row. A single aggregation finds both rows. With ``fill_peaks``, a missing
    peak falls back to the song's best observed position on that chart.
    """
    debut_week = when(col("weeks_on_chart") == 1, col("week"))
    per_chart = history.groupBy(*_SONG_COLUMNS, "chart_id").agg(
        F.max(struct("weeks_on_chart", "week", "peak_position")).alias("latest"),
        min_by("position", debut_week).alias("debut_position"),
        F.min("position").alias("best_position"),
    )
    summaries = per_chart.select(
        *_SONG_COLUMNS, "chart_id", "latest.*", "debut_position", "best_position"
    )
    if fill_peaks:
        summaries = summaries.withColumn(
            "peak_position", expr("IF(peak_position > 0, peak_position, best_position)")
        )
    return first_row_per_key(
        summaries.drop("best_position"),
        _SONG_COLUMNS,
        [desc("weeks_on_chart"), desc("week"), "chart_id"],
    )


def song_summary(history: DataFrame, audio: DataFrame) -> DataFrame:
    """Build one training row per song that debuts within ``history``: its peak, weeks on chart, debut and audio."""
    summaries = song_chart_summaries(history, fill_peaks=False).filter(
        "debut_position IS NOT NULL"
    )
    columns = (
        "song_id",
        *RUN_KEY,
        *SONG_PERFORMER_KEY,
        "peak_position",
        "weeks_on_chart",
        "debut_position",
    )
    # Both sides have one row per song, so there is no key skew and the join can reuse the summaries' partitioning.
    return summaries.join(audio, list(_SONG_COLUMNS)).select(*columns, *AUDIO_COLUMNS)


def with_tier(songs: DataFrame, into: str = "tier") -> DataFrame:
    """Add the tier of ``peak_position`` as the column named by ``into``."""
    return songs.withColumn(into, peak_tier(col("peak_position")))


def labelled_songs(songs: DataFrame) -> DataFrame:
    """Add each song's tier as the training ``label`` and drop unranked songs."""
    return with_tier(songs, "label").filter(col("label") != UNRANKED)


def tier_distribution(songs: DataFrame) -> DataFrame:
    """Count the songs in each tier and rank the tiers by descending size."""
    counts = with_tier(songs).groupBy("tier").agg(count("*").alias("n_songs"))
    size_rank = row_number().over(Window.orderBy(desc("n_songs"), "tier"))
    return counts.select(
        "tier",
        tier_name(col("tier")).alias("tier_name"),
        "n_songs",
        size_rank.alias("size_rank"),
    )


def is_rising() -> Column:
    """Return whether a chart row is at its peak and is new or climbing. Null and 0 are treated as missing.

    The predicate is also true for songs that are not on the chart.
    """
    return expr(
        "coalesce(peak_position, 0) IN (0, position) "
        "AND (coalesce(previous_position, 0) = 0 OR previous_position > position)"
    )


def rising_at_peak(rows: DataFrame) -> DataFrame:
    """Filter to rising rows, using the current position as ``peak_position``.

    ``debut_position`` is set to the previous week's position, falling back to the current one.
    """
    debut = expr("coalesce(nullif(previous_position, 0), position)")
    return rows.filter(is_rising()).withColumns(
        {"peak_position": col("position"), "debut_position": debut}
    )


def rising_lists(history: DataFrame) -> DataFrame:
    """Return each chart edition's row count and the ids of its rising songs in chart order."""
    rising = sort_array(collect_list(when(is_rising(), struct("position", "song_id"))))
    return history.groupBy(*RUN_KEY).agg(
        count("*").alias("n_entries"), rising["song_id"].alias("rising_ids")
    )


def stay_statistics(history: DataFrame) -> DataFrame:
    """Aggregate the weeks charted, best and last positions, and number of weekly streaks per chart and song."""
    prev_week_window = (
        Window.partitionBy("chart_id", "song_id")
        .orderBy(unix_date("week"))
        .rangeBetween(-7, -7)
    )
    return (
        history.withColumn("starts_run", count("*").over(prev_week_window) == 0)
        .groupBy("chart_id", "song_id")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("n_weeks"),
            F.min("position").alias("best_position"),
            max_by("position", "week").alias("last_position"),
            count_if("starts_run").alias("n_runs"),
        )
    )


def monthly_chart_stats(history: DataFrame) -> DataFrame:
    """Compute partial aggregates per chart, song and month for ``merge_monthly_chart_stats``.

    ``days`` is a bitmask of the days of the month that have a chart row.
    """
    return history.groupBy(
        "chart_id", "song_id", truncate_to_month("week").alias("month")
    ).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.min("position").alias("best_position"),
        max_by("position", "week").alias("last_position"),
        expr("bit_or(shiftleft(1L, day(week) - 1)) AS days"),
    )


def merge_monthly_chart_stats(monthly_stats: DataFrame) -> DataFrame:
    """Merge the output of ``monthly_chart_stats`` into the ``stay_statistics`` of the underlying history."""
    month_window = Window.partitionBy("chart_id", "song_id").orderBy("month")
    gap = datediff("month", lag("month").over(month_window))
    # Bitmask of the days that fall one week after a chart row, in this month or at the end of the previous month.
    continuation_mask = (
        "shiftleft(days, 7) | IF(gap <= 31, shiftright(days_before, gap - 7), 0)"
    )
    return (
        monthly_stats.withColumns(
            {"gap": gap, "days_before": lag("days").over(month_window)}
        )
        .groupBy("chart_id", "song_id")
        .agg(
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
            F.sum(bit_count("days")).alias("n_weeks"),
            F.min("best_position").alias("best_position"),
            max_by("last_position", "month").alias("last_position"),
            expr(f"sum(bit_count(days & ~({continuation_mask}))) AS n_runs"),
        )
    )


def next_week_positions(history: DataFrame) -> DataFrame:
    """Return each row's position as ``next_position``, keyed by the previous week."""
    return history.selectExpr(
        "chart_id", "date_sub(week, 7) AS week", "song_id", "position AS next_position"
    )


def chart_moves(history: DataFrame) -> DataFrame:
    """Add each song's ``move`` in next week's edition: up, same, down or out. Rows with no such edition are dropped."""
    next_positions = next_week_positions(history)
    move = (
        when(isnull("next_position"), "out")
        .when(expr("next_position < position"), "up")
        .when(expr("next_position = position"), "same")
        .otherwise("down")
    )
    with_next_edition = lookup_join(
        history, chart_runs(next_positions), RUN_KEY, "left_semi"
    )
    return with_next_edition.join(
        next_positions, list(CHART_ROW_KEY), "left"
    ).withColumn("move", move)
