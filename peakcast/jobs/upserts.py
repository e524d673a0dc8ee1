"""Incremental upserts that keep stored tables up to date as batches arrive.

Each batch commits one new version of its store and writes roughly as many rows as it contains. Rows are appended as
deltas, which the ``read_*`` functions merge on read. Batches may arrive out of order and more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from peakcast.columns import AUDIO_FEATURES, TRACK_METADATA_COLUMNS
from peakcast.functions.dates import truncate_to_month
from peakcast.jobs.ingest import merge_chart_entries, read_chart_history
from peakcast.operators import catalog, charts, lyrics, terms
from peakcast.operators.ranking import latest_row
from peakcast.sources.scratch import scratch_scope
from peakcast.sources.store import TableStore, distinct_partitions

STAY_STATISTICS = "stay_statistics"
TRACK_CATALOG = "track_catalog"
TERM_COUNTS = "term_counts"
COUNTED_PAGES = "counted_pages"

_SONG_MONTH_KEY = ["chart_id", "song_id", "month"]
_FETCHED_COLUMNS = ("name", "performer", *TRACK_METADATA_COLUMNS)


def upsert_chart_batch(store: TableStore, entries: DataFrame) -> None:
    """Merge raw chart rows into the history and recompute statistics for the affected songs.

    Statistics are stored per song and month, so only the months in the batch are read.
    """
    with scratch_scope(store.spark), store.update():
        affected_keys = (
            merge_chart_entries(store, entries).select(*_SONG_MONTH_KEY).distinct()
        )
        history = read_chart_history(
            store, distinct_partitions(affected_keys, "month")
        ).withColumn("month", truncate_to_month("week"))
        monthly_stats = charts.monthly_chart_stats(
            history.join(affected_keys, _SONG_MONTH_KEY, "left_semi")
        )
        store.notes["n_deliveries"] = revision = store.notes.get("n_deliveries", 0) + 1
        store.append(
            STAY_STATISTICS,
            monthly_stats.withColumn("revision", lit(revision)),
            combine=_get_latest_stay_statistics,
        )


def read_stay_statistics(store: TableStore) -> DataFrame:
    """Return the current statistics for each chart and song."""
    return charts.merge_monthly_chart_stats(
        _get_latest_stay_statistics(store.read(STAY_STATISTICS))
    )


def upsert_catalog_batch(
    store: TableStore, tracks: DataFrame, payloads: DataFrame
) -> None:
    """Upsert fetched track records and audio payloads into the catalogue. Features may arrive before their track."""
    fetches = catalog.flatten_fetches(tracks).selectExpr(
        "track_id",
        "fetch_id",
        *_FETCHED_COLUMNS,
        "fetched_at AS first_fetched_at",
        "fetched_at AS last_fetched_at",
    )
    updates = fetches.unionByName(
        catalog.audio_features(payloads), allowMissingColumns=True
    )
    with store.update():
        store.append(
            TRACK_CATALOG, _merge_track_records(updates), combine=_merge_track_records
        )


def read_track_catalog(store: TableStore) -> DataFrame:
    """Return the latest record and audio features for each fetched track."""
    fetched = _merge_track_records(store.read(TRACK_CATALOG)).filter(
        "fetch_id IS NOT NULL"
    )
    return fetched.select(
        "track_id",
        *_FETCHED_COLUMNS,
        *AUDIO_FEATURES,
        "first_fetched_at",
        "last_fetched_at",
    )


def merge_lyric_batch(
    store: TableStore, lyric_pages: DataFrame, rules: terms.WordRules
) -> None:
    """Update the term counts and the ``n_docs`` metadata entry with English pages that have not been counted yet.

    All terms are counted, including corpus stop words, because that set can change as more pages arrive.
    """
    pages = lyrics.filter_language(lyrics.load_lyrics(lyric_pages)).select(
        "lyric_id", "lyrics"
    )
    with scratch_scope(store.spark), store.update():
        new_ids = store.insert_new(
            COUNTED_PAGES, pages.select("lyric_id"), ["lyric_id"]
        )
        new_pages = pages.join(new_ids, "lyric_id", "left_semi").distinct()
        store.append(
            TERM_COUNTS,
            terms.term_statistics(terms.stem_corpus(new_pages, rules)),
            combine=_sum_term_counts,
        )
        store.notes["n_docs"] = store.notes.get("n_docs", 0) + new_ids.count()


def read_dictionary(store: TableStore) -> DataFrame:
    """Return the current dictionary: all counted terms except corpus stop words."""
    return terms.build_dictionary(_sum_term_counts(store.read(TERM_COUNTS)))


def _get_latest_stay_statistics(stays: DataFrame) -> DataFrame:
    return latest_row(stays, _SONG_MONTH_KEY, "revision")


def _merge_track_records(facts: DataFrame) -> DataFrame:
    def latest_by(order_column: str, columns: Sequence[str]) -> Column:
        return max_by(struct(order_column, *columns), order_column)

    merged = facts.groupBy("track_id").agg(
        latest_by("fetch_id", _FETCHED_COLUMNS).alias("record"),
        latest_by("payload_id", AUDIO_FEATURES).alias("features"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return merged.select(
        "track_id", "record.*", "features.*", "first_fetched_at", "last_fetched_at"
    )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("n_occurrences").alias("n_occurrences")
    )
