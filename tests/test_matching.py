"""Tests for building weekly scoring candidates from playlists and search results.

All songs and malformed responses are synthetic.
"""

import random
from datetime import date

import pytest

from peakcast.operators import candidates, catalog, resolution
from peakcast.sources import schemas
from tests.support import (
    NO_COALESCING,
    chart_entry,
    configured,
    build_chart_history,
    largest_partition_fraction,
    playlist,
    table,
    collect_sorted_tuples,
)

WEEK = date(2019, 1, 5)
LISTED_SCHEMA = "chart_id long, week date, track_id string, list_rank int"


def resolve_track_id(spark, song, performer, query, hits, symmetric=False):
    songs = table(spark, "song string, performer string", [(song, performer)])
    items = [
        {
            "id": f"t{n}",
            "name": name,
            "artists": [{"name": artist} for artist in artists],
        }
        for n, (name, artists) in enumerate(hits)
    ]
    search_hits = catalog.search_candidates(
        table(spark, schemas.SEARCH_RESULTS, [(1, query, {"items": items})])
    )
    return resolution.resolve_tracks(songs, search_hits, symmetric).first().track_id


def make_listed_tracks(spark, titles_and_artists):
    rows = [
        {
            "fetch_id": n,
            "track_id": f"t{n}",
            "name": name,
            "artists": [{"name": artist}],
        }
        for n, (name, artist) in enumerate(titles_and_artists)
    ]
    listed = table(
        spark,
        LISTED_SCHEMA,
        [(1, WEEK, row["track_id"], n) for n, row in enumerate(rows)],
    )
    return listed, catalog.track_metadata(table(spark, schemas.TRACKS, rows))


def test_playlists_merge_in_order_of_first_occurrence(spark):
    snapshots = [
        playlist(1, WEEK, 1, ["old"]),
        playlist(2, WEEK, 1, ["a", None, "b", "a"]),
        playlist(3, WEEK, 2, ["b", "A"]),
    ]
    merged = catalog.union_playlists(table(spark, schemas.PLAYLISTS, snapshots))
    assert collect_sorted_tuples(
        merged, "list_rank", "track_id", "list_no", "item_pos"
    ) == [
        (0, "a", 1, 0),
        (1, "b", 1, 2),
        (2, "A", 2, 1),
    ]


def test_empty_snapshot_replaces_previous_snapshot(spark):
    snapshots = table(
        spark,
        schemas.PLAYLISTS,
        [playlist(1, WEEK, 1, ["a"]), playlist(2, WEEK, 1, [])],
    )
    assert catalog.union_playlists(snapshots).isEmpty()


def test_failed_retry_does_not_overwrite_valid_response(spark):
    rows = [
        (1, "a", '[{"key": 1}]'),
        (2, "a", "<html>"),
        (3, "b", '[{"key": 2}]'),
        (4, "b", "[null]"),
        (5, "c", None),
    ]
    features = catalog.audio_features(table(spark, schemas.AUDIO_PAYLOADS, rows))
    assert collect_sorted_tuples(features, "track_id", "payload_id", "key") == [
        ("a", 1, 1),
        ("b", 4, None),
    ]


def test_resolves_to_first_hit_matching_title_and_artist(spark):
    hits = [
        ("Glow", ["Cy"]),
        (None, ["Ana"]),
        ("Glow", []),
        ("Dim", ["Ana"]),
        ("GLOW (live)", ["Bó"]),
        ("Glow", ["Ana"]),
    ]
    assert resolve_track_id(spark, "Glow", "Ana & Bo", "Glow Ana Bo", hits) == "t4"


def test_artist_with_irregular_casing_matches_only_as_lead_artist(spark):
    assert (
        resolve_track_id(
            spark,
            "Glow",
            "DJ Bo",
            "Glow DJ Bo",
            [("Glow", ["Cy", "DJ Bo"]), ("Glow", ["DJ Bo"])],
        )
        == "t1"
    )


@pytest.mark.parametrize(
    ("song", "performer", "hit", "usual", "symmetric"),
    [
        ("GLOW", "Ana", ("Glow", ["Ana"]), None, "t0"),
        ("Glow", "Zoé", ("Glow", ["Zoe\N{COMBINING ACUTE ACCENT}"]), None, "t0"),
        ("Свет", "Аня", ("свет", ["АНЯ"]), None, "t0"),
        ("Glow", "Ana", (" ", ["Ana"]), "t0", None),
    ],
)
def test_symmetric_resolution_ignores_case_and_accents_in_chart_names(
    spark, song, performer, hit, usual, symmetric
):
    assert (
        resolve_track_id(spark, song, performer, f"{song} {performer}", [hit]) == usual
    )
    assert (
        resolve_track_id(
            spark, song, performer, f"{song} {performer}", [hit], symmetric=True
        )
        == symmetric
    )


@pytest.mark.parametrize("size", [100, 300], ids=["usual edition", "crowded edition"])
def test_substring_title_matching_equals_brute_force(spark, size):
    rng = random.Random(4)

    def random_title(max_words):
        return " ".join(
            rng.choices(
                ["A", "Go", "Glow", "Glowing", "Afterglowing"],
                k=rng.randint(0, max_words),
            )
        )

    rows = [
        (
            random_title(5),
            rng.choice(["Ana", "Ana & Bo", "Cy"]),
            rng.randint(1, 100),
            f"s{n}",
        )
        for n in range(size)
    ]
    tracks = [
        (
            f"{random_title(2)} {rng.choice(rows)[0]}".strip(),
            rng.choice(["Ana", "Bo", "Di"]),
        )
        for _ in range(150)
    ]
    expected = {}
    for n, (name, artist) in enumerate(tracks):
        matches = [
            (position, song_id)
            for song, credit, position, song_id in rows
            if song in name and artist in credit
        ]
        expected[f"t{n}"] = max(matches, default=(None, None))[1]

    entries = [
        chart_entry(n, "1/5/19", *row[:2], position=row[2], song_id=row[3])
        for n, row in enumerate(rows)
    ]
    matched = candidates.match_chart_contains(
        *make_listed_tracks(spark, tracks), build_chart_history(spark, *entries), size
    )
    assert collect_sorted_tuples(matched, "track_id", "chart_song_id") == sorted(
        expected.items()
    )


def test_candidates_are_uncharted_or_rising_and_deduplicated(spark):
    history = build_chart_history(
        spark,
        chart_entry(1, "1/5/19", "Glow", "Ana & Bo", position=4, previous_position=9),
        chart_entry(2, "1/5/19", "Fade", position=9, previous_position=4),
    )
    tracks = [
        ("Fade", "Ana"),
        ("Glow (feat. Bo)", "Ana"),
        ("Glow", "Bo"),
        (None, "Ana"),
        ("Glow (with Bo)", "Ana"),
    ]
    matched = candidates.match_chart_exact(*make_listed_tracks(spark, tracks), history)
    features = catalog.audio_features(
        table(spark, schemas.AUDIO_PAYLOADS, [(1, "t1", '[{"key": 3}]')])
    )
    records = candidates.candidate_records(matched, features, len(tracks))
    assert collect_sorted_tuples(
        records, "ordinal", "song_id", "debut_position", "key"
    ) == [
        (0, "GlowAna & Bo", 9, 3),
        (1, "Glow (with Bo)Ana", None, None),
    ]


def test_large_playlists_are_merged_and_matched_without_partition_skew(spark):
    ids = [f"t{n}" for n in range(40_000)]
    playlists = table(
        spark,
        schemas.PLAYLISTS,
        [playlist(1, WEEK, 1, ids[:30_000]), playlist(2, WEEK, 2, ids[9_000:])],
    )
    _, metadata = make_listed_tracks(spark, [("Glow", "Ana")] * len(ids))
    with configured(spark, NO_COALESCING):
        merged = catalog.union_playlists(playlists)
        assert collect_sorted_tuples(merged, "list_rank", "track_id") == list(
            enumerate(ids)
        )
        assert largest_partition_fraction(merged, "list_rank") < 0.3
        matched = candidates.match_chart_exact(
            merged,
            metadata,
            build_chart_history(spark, chart_entry(1, "1/5/19", "Glow")),
        )
        assert largest_partition_fraction(matched, "chart_song_id") < 0.3


@pytest.mark.parametrize("size", [100, 300], ids=["usual edition", "crowded edition"])
def test_shared_title_is_disambiguated_by_artist_in_matches_and_outcomes(spark, size):
    rows = [
        (day, f"Ana & Guest {n};", (n + shift) % 100 + 1)
        for shift, day in ((0, 5), (7, 12))
        for n in range(size)
    ]
    entries = [
        chart_entry(n, f"1/{day}/19", "Glow", credit, position=pos)
        for n, (day, credit, pos) in enumerate(rows)
    ]
    args = (
        *make_listed_tracks(spark, [("Glow", "Guest 7;"), ("Glow", "Bo")]),
        build_chart_history(spark, *entries),
    )
    assert collect_sorted_tuples(
        candidates.match_chart_exact(*args), "track_id", "position"
    ) == [("t0", 8), ("t1", None)]
    assert collect_sorted_tuples(candidates.track_outcomes(*args)) == [
        (1, "t0", WEEK, WEEK, 0, 15, date(2019, 1, 12), 2),
        (1, "t1", WEEK, None, None, None, None, -1),
    ]


def test_chart_track_deduplication_is_independent_of_edition_size(spark):
    history = build_chart_history(
        spark,
        *(chart_entry(n, "1/5/19", f"S{n}", position=50 - n // 2) for n in range(40)),
    )
    resolved = table(
        spark,
        "song string, performer string, track_id int",
        [(f"S{n}", "Ana", n % 9) for n in range(40)],
    )
    small, large = (
        collect_sorted_tuples(
            resolution.deduplicate_chart_tracks(history, resolved, size)
        )
        for size in (40, 10**9)
    )
    assert small == large and sorted(row[-1] for row in small) == list(range(9))
