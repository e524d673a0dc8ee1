"""Queries on chart history and the audio features of charted songs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from peakcast.columns import CHART_ROW_KEY, SONG_PERFORMER_KEY
from peakcast.inputs import Inputs
from peakcast.operators import charts, reports
from peakcast.periods import TRAINING_PERIOD, Period, filter_period
from peakcast.sources.store import save_table


def profile_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the row counts, column types and null counts of the two raw training tables."""
    inputs = Inputs(spark, folder)
    entries_profile, audio_profile = (
        reports.profile_table(inputs.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("chart_entries", "song_audio")
    )
    return entries_profile.unionByName(audio_profile)


def chart_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw chart rows excluded from the history, each with its rejection reason."""
    rejected = save_table(
        charts.rejected_entries(Inputs(spark, folder).table("chart_entries")),
        "chart_quarantine",
    )
    return rejected.select(
        "entry_id", "chart_id", "week_text", "song_id", "reason", "replaced_by"
    )


def chart_snapshot(
    spark: SparkSession, folder: str, week: date | None = None
) -> DataFrame:
    """Return each chart's edition for ``week``, or its latest edition if no week is given."""
    valid_entries = charts.valid_entries(Inputs(spark, folder).table("chart_entries"))
    snapshot = charts.current_entries(charts.chart_snapshot(valid_entries, week))
    return snapshot.select(
        *CHART_ROW_KEY, *SONG_PERFORMER_KEY, *charts.STANDING_COLUMNS
    )


def chart_audio_period(
    spark: SparkSession, folder: str, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Inner join the chart rows in ``period`` with their audio features."""
    inputs = Inputs(spark, folder)
    entries = filter_period(inputs.history, period).drop(
        "entry_id", "previous_position"
    )
    return charts.join_chart_audio(entries, inputs.audio)


def rising_at_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the songs in each chart week that are at their peak position and are either new or rising."""
    rising = charts.rising_at_peak(Inputs(spark, folder).history)
    return rising.select(
        *CHART_ROW_KEY,
        *SONG_PERFORMER_KEY,
        "peak_position",
        "debut_position",
        "weeks_on_chart",
    )


def song_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each charted song's maximum weeks on chart, peak and debut position, including songs without audio."""
    return charts.song_chart_summaries(Inputs(spark, folder).history)


def song_summary(
    spark: SparkSession, folder: str, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Write one row per song that debuted in ``period``, with its peak, weeks on chart, debut and audio features."""
    return save_table(Inputs(spark, folder).training_songs(period), "song_summary")


def tier_distribution(
    spark: SparkSession, folder: str, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """The class balance: how many of the songs that debuted in the period peaked in each tier."""
    return charts.tier_distribution(Inputs(spark, folder).training_songs(period))
