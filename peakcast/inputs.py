"""Access to the raw tables in an input folder and the derived tables that most jobs share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peakcast.operators import catalog, charts, lyrics
from peakcast.operators.joins import lookup_join
from peakcast.operators.posts import SONG_WEEK, filter_posts_before_weeks
from peakcast.operators.terms import WordRules, stem_corpus
from peakcast.periods import TRAINING_PERIOD, Period, filter_period
from peakcast.sources.arrivals import filter_files_modified_after
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore
from peakcast.sources.tables import locate_table, read_table, repartition_small_scan

SONG_LINKS = "song_links"
PAGE_LINKS = "page_links"


@dataclass
class Inputs:
    """Reader for the raw tables in ``folder``. All DataFrames are lazy; jobs materialize the ones they reuse.

    Set ``links`` to the repair job's output folder to use the tracks and pages that it recovered.
    ``newer_than`` maps table names to timestamps in milliseconds; only files modified after that time are read.
    """

    spark: SparkSession
    folder: str
    links: str | None = None
    newer_than: Mapping[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        df = read_table(self.spark, self.folder, name)
        return (
            filter_files_modified_after(df, self.newer_than[name])
            if name in self.newer_than
            else df
        )

    def size(self, name: str) -> int:
        """Return the total size of a raw table's files in bytes."""
        return locate_table(self.spark, self.folder, name).size()

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint for detecting changes to a raw table without reading its data."""
        return locate_table(self.spark, self.folder, name).fingerprint()

    @cached_property
    def history(self) -> DataFrame:
        """The latest valid row per chart, week and song. Counts rows per song first to choose a layout."""
        entries = self.table("chart_entries")
        return charts.chart_history(entries, charts.max_rows_per_chart_song(entries))

    @cached_property
    def audio(self) -> DataFrame:
        """The latest audio row per charted song."""
        return charts.latest_audio(self.table("song_audio"))

    @cached_property
    def track_metadata(self) -> DataFrame:
        """The latest metadata row per catalog track."""
        return catalog.track_metadata(self.table("tracks"))

    @cached_property
    def audio_features(self) -> DataFrame:
        """The twelve audio features of each catalog track."""
        return catalog.audio_features(
            repartition_small_scan(self.table("audio_payloads"))
        )

    def catalog_of(self, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``track_metadata`` and ``audio_features`` for the given tracks, parsing only their responses.

        The ``track_id`` values are materialized eagerly.
        """
        track_ids = materialize(tracks.select("track_id").distinct())
        raw_tracks, payloads = (
            lookup_join(self.table(name), track_ids, ["track_id"], "left_semi")
            for name in ("tracks", "audio_payloads")
        )
        return catalog.track_metadata(raw_tracks), catalog.audio_features(payloads)

    @cached_property
    def search_candidates(self) -> DataFrame:
        """The results of the latest catalog search for each query."""
        return catalog.search_candidates(self.table("search_results"))

    @cached_property
    def track_links(self) -> DataFrame | None:
        """The ``track_id`` recovered by the repair job for each title and credit."""
        return self.links and TableStore(self.spark, self.links).read(
            SONG_LINKS
        ).filter("track_source = 'catalog'")

    @cached_property
    def page_links(self) -> DataFrame | None:
        """The ``lyric_id`` recovered by the repair job for each ``song_id``."""
        return self.links and TableStore(self.spark, self.links).read(PAGE_LINKS)

    @cached_property
    def pages(self) -> DataFrame:
        """The lyric pages, with non-song pages and section headers removed."""
        return lyrics.load_lyrics(repartition_small_scan(self.table("lyric_pages")))

    @cached_property
    def english_pages(self) -> DataFrame:
        """The ``lyric_id`` and ``lyrics`` of pages tagged as English."""
        return lyrics.filter_language(self.pages).select("lyric_id", "lyrics")

    @cached_property
    def word_rules(self) -> WordRules:
        """Stop words, lemmas and suffix rules."""
        return WordRules.from_tables(
            self.table("word_forms"), self.table("suffix_rules")
        )

    @cached_property
    def stemmed_pages(self) -> DataFrame:
        """The ``lyric_id`` and stemmed ``terms`` of the English pages."""
        return stem_corpus(self.english_pages, self.word_rules)

    def training_songs(self, period: Period = TRAINING_PERIOD) -> DataFrame:
        """Return one summary row per song that debuted in ``period`` and has audio data."""
        return charts.song_summary(filter_period(self.history, period), self.audio)

    def training_song_weeks(self, period: Period = TRAINING_PERIOD) -> DataFrame:
        """Return the columns needed to look up posts for the training songs: ID, title, credit and week."""
        return self.training_songs(period).select("song_id", *SONG_WEEK)

    def posts_before(self, weeks: Period = TRAINING_PERIOD) -> DataFrame:
        """Return the raw posts in the lookback windows of the given weeks."""
        return filter_posts_before_weeks(self.table("posts"), weeks)
