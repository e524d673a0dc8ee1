"""Queries for loading, matching and manually curating lyric pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, year

from peakcast.columns import SONG_PERFORMER_KEY
from peakcast.functions.titles import post_query
from peakcast.inputs import SONG_LINKS, Inputs
from peakcast.jobs import recovery
from peakcast.jobs.ingest import export_lyric_corpus
from peakcast.operators import lyrics, reports
from peakcast.operators.charts import charted_songs
from peakcast.operators.ranking import top_n_rows
from peakcast.operators.resolution import resolve_tracks
from peakcast.sources.scratch import materialize, new_folder_path
from peakcast.sources.store import save_table

# The number of songs the editors can review manually.
WORKING_SET_SIZE = 2_306


def lyric_corpus_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all lyric pages as CSV and read them back."""
    return export_lyric_corpus(
        Inputs(spark, folder).table("lyric_pages"),
        new_folder_path(spark, "lyric_corpus"),
    )


def load_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lyric pages, dropping non-song pages and stripping section headers."""
    return lyrics.load_lyrics(Inputs(spark, folder).table("lyric_pages"))


def suspect_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages that look like tracklists, for manual review."""
    return lyrics.find_tracklist_pages(load_lyrics(spark, folder))


def attach_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Join each charted song to its lyric page, keeping songs that have none."""
    inputs = Inputs(spark, folder)
    return lyrics.attach_lyrics(charted_songs(inputs.history), inputs.pages)


def match_lyrics_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match charted songs to lyric pages on title and artist credit, ranking the matches by similarity."""
    inputs = Inputs(spark, folder)
    return lyrics.find_similar_pages(charted_songs(inputs.history), inputs.pages)


def recover_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Write each charted song's track and lyric page links, using fallback searches where exact lookups fail."""
    return recovery.recover_failed_lookups(
        spark, folder, new_folder_path(spark, "links")
    ).read(SONG_LINKS)


def curate_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training songs that have audio and lyrics, after applying manual corrections and exclusions."""
    inputs = Inputs(spark, folder)
    curated = lyrics.curate_songs(
        inputs.training_songs(), inputs.pages, inputs.table("song_edits")
    )
    return save_table(curated, "curated_songs")


def find_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training songs whose title appears in ``song_edits``."""
    inputs = Inputs(spark, folder)
    matched = lyrics.find_songs_by_title(
        inputs.training_songs(), inputs.table("song_edits"), "n_edits"
    )
    return matched.select(
        "song_id", *SONG_PERFORMER_KEY, "week", "peak_position", "n_edits"
    )


def slice_songs(
    spark: SparkSession, folder: str, size: int = WORKING_SET_SIZE
) -> DataFrame:
    """Select the top ``size`` training songs with lyrics by weeks on chart, for manual cleaning."""
    inputs = Inputs(spark, folder)
    songs = lyrics.attach_lyrics(inputs.training_songs(), inputs.pages).filter(
        "lyric_id IS NOT NULL"
    )
    return top_n_rows(
        songs, [desc("weeks_on_chart"), "song_id"], size, "row_no"
    ).select(
        "song_id",
        "row_no",
        "week",
        *SONG_PERFORMER_KEY,
        "weeks_on_chart",
        "peak_position",
        "lyric_id",
    )


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per chart and year, the charted songs that have audio, a resolved track, lyrics and posts."""
    inputs = Inputs(spark, folder)
    songs = materialize(
        inputs.history.select(
            "chart_id", year("week").alias("year"), *SONG_PERFORMER_KEY
        ).distinct()
    )
    distinct_songs = charted_songs(songs)
    lookups = {
        "n_audio": lyrics.drop_missing_audio(inputs.audio),
        "n_resolved": resolve_tracks(distinct_songs, inputs.search_candidates).filter(
            "track_id IS NOT NULL"
        ),
        "n_lyrics": lyrics.attach_lyrics(distinct_songs, inputs.pages).filter(
            "lyric_id IS NOT NULL"
        ),
    }
    lookups = {name: df.select(*SONG_PERFORMER_KEY) for name, df in lookups.items()}
    lookups["n_posted"] = inputs.table("posts").select("query")
    songs_with_query = songs.withColumn(
        "query", post_query(col("song"), col("performer"))
    )
    return reports.lookup_coverage(songs_with_query, ["chart_id", "year"], lookups)
