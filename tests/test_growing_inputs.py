"""Tests for streams with incrementally arriving charts, catalog and lyric pages. All posts and tracks are synthetic."""

import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from peakcast.cli import main
from peakcast.inputs import Inputs
from peakcast.operators.sentiment import weekly_post_sentiment
from peakcast.periods import Period
from peakcast.sources import schemas
from peakcast.sources.arrivals import Bookmark, advance
from peakcast.sources.store import TableStore
from peakcast.streaming import settled
from peakcast.streaming.shortlists import (
    catalog_lookup,
    lookup_snapshot_tracks,
    start_weekly_shortlist,
)
from tests.support import (
    NO_BROADCAST,
    arrow_table,
    chart_entry,
    configured,
    is_shuffled,
    playlist,
    post,
    table,
    collect_sorted_tuples,
)

START = datetime(2020, 1, 1, tzinfo=UTC)
AUTUMN = Period(date(2020, 10, 1), date(2020, 11, 15))


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, str(tmp_path / "inputs"))


def append_raw_file(inputs, table_name, rows, second=None):
    """Append a Parquet file to a raw table. By default, its mtime is one second after the previous file's."""
    table_dir = Path(inputs.folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_number = len(list(table_dir.iterdir())) + 1
    path = table_dir / f"{file_number}.parquet"
    pq.write_table(arrow_table(schemas.TABLES[table_name], rows), path)
    os.utime(path, (0, START.timestamp() + (file_number if second is None else second)))
    return path


def corrupt_file(path):
    """Overwrite a file with zero bytes so it cannot be parsed, preserving its size and mtime."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(0, original_stat.st_mtime_ns))


def fetch(fetch_id, track_id, popularity):
    return {
        "fetch_id": fetch_id,
        "track_id": track_id,
        "fetched_at": START,
        "popularity": popularity,
    }


def refresh_and_collect_tracks(store, inputs):
    with store.update():
        catalog_lookup().refresh(store, inputs)
    snapshots_df = table(
        store.spark, schemas.PLAYLISTS, [playlist(1, START.date(), 1, [*"abcda", None])]
    )
    return collect_sorted_tuples(
        lookup_snapshot_tracks(store, snapshots_df), "track_id", "popularity", "tempo"
    )


def test_advance_reports_append_only_unless_files_are_backdated_or_deleted(
    spark, inputs
):
    first_file = append_raw_file(inputs, "tracks", [fetch(1, "a", 1)])
    bookmark, _ = advance(spark, inputs.folder, "tracks", Bookmark())
    assert advance(spark, inputs.folder, "tracks", bookmark) == (bookmark, True)
    results = []
    for apply_change in (
        lambda: append_raw_file(inputs, "tracks", []),
        lambda: append_raw_file(inputs, "tracks", [], second=0),
        first_file.unlink,
    ):
        apply_change()
        bookmark, is_append_only = advance(spark, inputs.folder, "tracks", bookmark)
        results.append(is_append_only)
    assert results == [True, False, False]


def test_lookup_reads_each_file_once_and_does_not_shuffle_layers(
    spark, store, inputs, written_plans
):
    filler_rows = [fetch(100 + n, f"other{n}", n) for n in range(3_000)]
    initial_files = [
        append_raw_file(
            inputs, "tracks", [fetch(5, "a", 50), fetch(6, "b", 60), *filler_rows]
        )
    ]
    initial_files.append(
        append_raw_file(
            inputs,
            "audio_payloads",
            [(1, "a", '[{"tempo": 90}]'), (2, "c", '[{"tempo": 70}]')],
        )
    )
    assert refresh_and_collect_tracks(store, inputs) == [("a", 50, 90), ("b", 60, None)]

    for path in initial_files:
        corrupt_file(path)
    base_folders = store.current_folders()
    append_raw_file(
        inputs, "tracks", [fetch(7, "a", None), fetch(4, "b", 40), fetch(8, "c", 80)]
    )
    append_raw_file(
        inputs, "audio_payloads", [(3, "a", "<html>"), (4, "b", '[{"tempo": 120}]')]
    )
    written_plans.clear()
    with configured(spark, NO_BROADCAST):
        assert refresh_and_collect_tracks(store, inputs) == [
            ("a", None, 90),
            ("b", 60, 120),
            ("c", 80, 70),
        ]
    assert len(written_plans) == 2 and not any(
        is_shuffled(plan, "peakcast_buckets") for plan in written_plans
    )
    updated_folders = store.current_folders()
    refresh_and_collect_tracks(store, inputs)
    assert (
        set(base_folders) < set(updated_folders)
        and store.current_folders() == updated_folders
    )


def test_layers_are_compacted_as_they_grow_and_rebuilt_on_file_deletion(store, inputs):
    append_raw_file(inputs, "audio_payloads", [])
    layer_counts = []
    for i in range(6):
        last_file = append_raw_file(inputs, "tracks", [fetch(i, "a", i)])
        assert refresh_and_collect_tracks(store, inputs) == [("a", i, None)]
        layer_counts.append(len(store.current_folders()))
    assert 1 < max(layer_counts) <= 3 and 1 in layer_counts[1:]
    last_file.unlink()
    assert (
        refresh_and_collect_tracks(store, inputs) == [("a", 4, None)]
        and len(store.current_folders()) == 1
    )


def test_new_song_is_added_to_open_windows_but_not_finalized_windows(
    spark, store, inputs
):
    append_raw_file(inputs, "lexicon", [("love", "valence", 3.2)])
    append_raw_file(inputs, "chart_entries", [])
    options = ["--inputs", inputs.folder, "--follow-charts", "--wait-days", "10"]
    # Posts from the first day fall into two windows, which end on days 3 and 10.
    for i, texts in enumerate((["love", "so"], [None, None])):
        fetched_at = START + timedelta(14 + i)
        append_raw_file(
            inputs,
            "posts",
            [
                post(2 * i + n, START, text, fetched_at=fetched_at)
                for n, text in enumerate(texts)
            ],
        )
        main(
            [
                "stream",
                "settled-sentiment",
                f"{inputs.folder}/posts.parquet",
                store.root,
                *options,
            ]
        )
        append_raw_file(inputs, "chart_entries", [chart_entry(i, "1/11/20", "Glow")])
    windows_df = settled.read_settled_sentiment(TableStore(spark, store.root))
    expected = [(date(2020, 1, 4), True, 0, 2), (date(2020, 1, 11), False, 2, 0)]
    assert (
        collect_sorted_tuples(windows_df, "week", "is_settled", "n_posts", "n_missed")
        == expected
    )
