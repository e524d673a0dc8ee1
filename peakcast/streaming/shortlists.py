"""Streaming job for the weekly playlist shortlist."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from peakcast.columns import (
    AUDIO_FEATURES,
    LYRIC_SHARE_COLUMNS,
    RUN_KEY,
    TRACK_METADATA_COLUMNS,
)
from peakcast.concurrency import run_concurrently
from peakcast.inputs import Inputs
from peakcast.jobs.candidates import playlist_candidates
from peakcast.jobs.scoring import (
    OUTBOX,
    PLAYLIST_HIT_TIERS,
    SCORES,
    Models,
    classify,
    page_features,
)
from peakcast.operators.catalog import current_snapshots, flatten_fetches
from peakcast.operators.charts import chart_runs, current_entries
from peakcast.operators.enrichment import add_post_shares
from peakcast.operators.joins import lookup_join
from peakcast.operators.lyrics import (
    PAGE_KEYS,
    attach_page,
    latest_pages,
    derive_page_keys,
)
from peakcast.operators.posts import filter_posts_before_days
from peakcast.operators.ranking import latest_row
from peakcast.operators.shortlist import format_digest
from peakcast.periods import SCORING_PERIOD, Period, filter_period
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore, distinct_partitions
from peakcast.streaming.feeds import fold_into
from peakcast.streaming.lookups import IncrementalLookup, get_unprocessed_inputs

SNAPSHOTS = "snapshots"
CHARTS = "scored_charts"
CATALOG = "scored_tracks"
PAGES = "page_features"
LINKED_PAGES = "linked_page_features"

_LANGUAGE_TABLES = ("lexicon", "word_forms", "suffix_rules")
_LINK_KEYS = ("chart_song_id",)
_TRACK_COLUMNS = ("name", "artists", "performer", *TRACK_METADATA_COLUMNS)


def start_weekly_shortlist(
    stream_df: DataFrame,
    store: TableStore,
    inputs: Inputs,
    models: Models,
    weeks: Period = SCORING_PERIOD,
    hit_tiers: Sequence[int] = PLAYLIST_HIT_TIERS,
    every: str | None = None,
) -> StreamingQuery:
    """Score playlist snapshots as they arrive, and keep one current digest per chart and week in the outbox.

    A run's two playlists may arrive separately, and a newer snapshot supersedes the previous one. The current snapshots
    are therefore stored, and every run affected by a micro-batch is rescored from them. The chart, catalog and lyrics
    data needed for scoring is also stored, and is refreshed from new files in ``inputs`` at startup and before each
    micro-batch. A late or corrected chart causes its run to be rescored; new track records and lyric pages only apply
    to runs scored afterwards.

    A micro-batch reads only the charts and posts for its own weeks. The catalog and page tables are bucketed by join
    key, so only the batch's keys are shuffled. If ``inputs`` includes the repair job's links, a charted candidate with
    no directly matching page falls back to its linked page, which comes from a third bucketed table.
    """
    catalog, (pages, linked_pages) = catalog_lookup(), _page_lookups(models)

    def refresh_pages() -> None:
        dependencies = [models.folder, *map(inputs.fingerprint, _LANGUAGE_TABLES)]
        pages.refresh(store, inputs, dependencies)
        if inputs.links:
            linked_pages.refresh(
                store,
                inputs,
                [
                    *dependencies,
                    *TableStore(store.spark, inputs.links).current_folders(),
                ],
            )

    def refresh_and_rescore() -> None:
        store.claim(shortlist="playlist")
        tasks = (
            refresh_pages,
            partial(catalog.refresh, store, inputs),
            partial(_ingest_chart_updates, store, inputs, weeks),
        )
        *_, affected_snapshots = run_concurrently(store.spark, tasks)
        if affected_snapshots is not None and not affected_snapshots.isEmpty():
            score_runs(chart_runs(affected_snapshots), affected_snapshots)

    def with_page_features(candidates: DataFrame) -> DataFrame:
        """Join page features. A directly matching page takes precedence over a linked one, even if it is unusable."""
        direct_pages = pages.fetch(store, derive_page_keys(candidates))
        matched = attach_page(candidates, direct_pages)
        if not inputs.links:
            return matched
        unmatched = attach_page(candidates, direct_pages, "left_anti")
        fallback_pages = linked_pages.fetch(store, unmatched.select(*_LINK_KEYS))
        return matched.unionByName(lookup_join(unmatched, fallback_pages, _LINK_KEYS))

    def score_runs(runs: DataFrame, snapshots: DataFrame) -> None:
        affected_weeks = distinct_partitions(runs, "week")
        tracks = lookup_snapshot_tracks(store, snapshots)
        track_tables = tracks.drop(*AUDIO_FEATURES), tracks.select(
            "track_id", *AUDIO_FEATURES
        )
        candidates = materialize(
            playlist_candidates(
                store.read(CHARTS, affected_weeks), snapshots, *track_tables
            )
        )
        with_lyrics = with_page_features(candidates).dropna(
            subset=list(LYRIC_SHARE_COLUMNS)
        )
        posts = filter_posts_before_days(
            inputs.table("posts"), map(date.fromisoformat, affected_weeks)
        )
        with_source = with_lyrics.withColumn("source", lit("playlist"))
        enriched = add_post_shares(
            with_source,
            posts,
            inputs.table("lexicon"),
            models.english,
            search=models.search,
        )
        store.replace_rows(SCORES, classify(enriched, models), runs, "week")
        digests = format_digest(
            runs, store.read(SCORES, affected_weeks), hit_tiers
        ).drop("n_songs")
        store.replace_rows(OUTBOX, digests, runs, "week")

    def process_batch(batch_df: DataFrame) -> None:
        refresh_and_rescore()
        runs = chart_runs(batch_df)
        score_runs(
            runs,
            store.merge(SNAPSHOTS, batch_df, "week", current_snapshots).join(
                runs, list(RUN_KEY), "left_semi"
            ),
        )

    with scratch_scope(store.spark), store.update():
        refresh_and_rescore()
    return fold_into(filter_period(stream_df, weeks), store, process_batch, every)


def read_outbox(store: TableStore) -> DataFrame:
    """Return the current digest for each chart and week."""
    return store.read(OUTBOX)


def catalog_lookup() -> IncrementalLookup:
    """Return a lookup of each track's latest fetch and latest parsable audio response, which may arrive in any order."""

    def build(inputs: Inputs) -> DataFrame:
        fetches = flatten_fetches(
            latest_row(inputs.table("tracks"), ["track_id"], "fetch_id")
        )
        return fetches.select("track_id", "fetch_id", *_TRACK_COLUMNS).join(
            inputs.audio_features, "track_id", "full"
        )

    def merge_latest(df: DataFrame) -> DataFrame:
        record = max_by(struct("fetch_id", *_TRACK_COLUMNS), "fetch_id").alias("record")
        features = max_by(struct("payload_id", *AUDIO_FEATURES), "payload_id").alias(
            "features"
        )
        return (
            df.groupBy("track_id")
            .agg(record, features)
            .select("track_id", "record.*", "features.*")
        )

    return IncrementalLookup(
        CATALOG, ["track_id"], ["tracks", "audio_payloads"], build, merge_latest
    )


def lookup_snapshot_tracks(store: TableStore, snapshots: DataFrame) -> DataFrame:
    """Look up the metadata and audio features of each fetched track in ``snapshots`` in the stored ``catalog_lookup``."""
    tracks = catalog_lookup().fetch(
        store, snapshots.select(explode("items.track.id").alias("track_id"))
    )
    return tracks.filter("fetch_id IS NOT NULL").select(
        "track_id", *_TRACK_COLUMNS, *AUDIO_FEATURES
    )


def _page_lookups(models: Models) -> list[IncrementalLookup]:
    """Return two feature lookups: the latest page per title and performer, and the linked page per song."""

    def build_direct(inputs: Inputs) -> DataFrame:
        return page_features(latest_pages(inputs.pages), inputs, models)

    def build_linked(inputs: Inputs) -> DataFrame:
        links = inputs.page_links.withColumnRenamed("song_id", "chart_song_id")
        return page_features(
            lookup_join(links, inputs.pages.select("lyric_id", "lang"), ["lyric_id"]),
            inputs,
            models,
        )

    return [
        IncrementalLookup(
            name,
            keys,
            ["lyric_pages"],
            build,
            partial(latest_row, keys=keys, landing_id="lyric_id"),
        )
        for name, keys, build in (
            (PAGES, PAGE_KEYS, build_direct),
            (LINKED_PAGES, _LINK_KEYS, build_linked),
        )
    ]


def _ingest_chart_updates(
    store: TableStore, inputs: Inputs, weeks: Period
) -> DataFrame | None:
    """Ingest new chart rows and return the stored snapshots, if any, of the runs whose charts changed."""
    new_inputs = get_unprocessed_inputs(
        store, CHARTS, inputs, ["chart_entries"], [str(weeks)]
    )
    if new_inputs is None:
        return None
    new_entries = filter_period(new_inputs.history, weeks)
    if new_inputs.newer_than:
        new_entries = materialize(new_entries)
        before = store.read(CHARTS, distinct_partitions(new_entries, "week"))
        after = store.merge(CHARTS, new_entries, "week", current_entries)
    else:
        before = store.read(CHARTS) if CHARTS in store else new_entries.limit(0)
        after = store.write(CHARTS, new_entries, "week", store.parts(CHARTS))
    if SNAPSHOTS not in store:
        return None
    changed_runs = materialize(
        chart_runs(
            filter_period(after.subtract(before).union(before.subtract(after)), weeks)
        )
    )
    return materialize(
        store.read(SNAPSHOTS, distinct_partitions(changed_runs, "week")).join(
            changed_runs, list(RUN_KEY), "left_semi"
        )
    )
