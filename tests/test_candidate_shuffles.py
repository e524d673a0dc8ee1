"""Tests for shuffle behavior during candidate enrichment."""

import re
from datetime import UTC, date, datetime, timedelta

import pytest

from peakcast.operators import candidates, enrichment, posts
from peakcast.operators.joins import HOT_KEY_ROWS
from peakcast.sources import schemas
from tests.support import (
    NO_BROADCAST,
    chart_entry,
    configured,
    executed_plan,
    build_chart_history,
    post,
    table,
    collect_sorted_tuples,
)

WEEK = date(2020, 1, 4)


def test_small_runs_omit_title_from_shuffle_key_but_require_exact_match(spark):
    history_df = build_chart_history(
        spark, chart_entry(1, "1/4/2020", "Glow", chart_id=1)
    )
    tracks = list(enumerate(["Glow", "Glo", "Glowing"]))
    candidates_df = table(
        spark,
        "chart_id long, week date, track_id int",
        [(1, WEEK, n) for n, _ in tracks],
    )
    metadata_df = table(
        spark,
        "track_id int, name string, performer string",
        [(*track, "Ana") for track in tracks],
    )
    with configured(spark, NO_BROADCAST):
        matched_df = candidates.match_chart_exact(
            candidates_df, metadata_df, history_df, run_size=3
        )
        assert not re.search(
            r"hashpartitioning\(chart_id[^)]*(title|track_id)",
            executed_plan(matched_df),
        )
        assert collect_sorted_tuples(
            matched_df.selectExpr("track_id", "isnotnull(position)")
        ) == [(0, True), (1, False), (2, False)]


@pytest.mark.parametrize("is_linked", [False, True], ids=["exact", "linked"])
def test_lyric_page_lookup_deduplicates_songs_across_weeks(
    spark, monkeypatch, is_linked
):
    captured_dfs = []
    original_find_pages = enrichment.find_pages
    monkeypatch.setattr(
        enrichment,
        "find_pages",
        lambda df, *args: captured_dfs.append(df) or original_find_pages(df, *args),
    )
    weekly_rows = [
        (n, *song)
        for n in range(20)
        for song in (("Glow", "Ana", None), ("Glo", "Ana", "g"))
    ]
    songs_df = table(
        spark, "n int, song string, performer string, chart_song_id string", weekly_rows
    )
    page_schema = (
        "lyric_id long, song string, performer string, lang string, lyrics string"
    )
    pages_df = table(spark, page_schema, [(7, "Glow", "Ana", "en", "love")])
    links_df = (
        table(spark, "song_id string, lyric_id long", [("g", 7)]) if is_linked else None
    )
    lexicon_df = table(spark, schemas.LEXICON, [("love", "valence", 3.2)])
    enriched_df = enrichment.add_lyric_shares(
        songs_df, pages_df, lexicon_df, page_links=links_df
    )
    matched_songs = [("Glo", "g"), ("Glow", None)] if is_linked else [("Glow", None)]
    expected = [(n, *song, 100.0) for n in range(20) for song in matched_songs]
    assert (
        collect_sorted_tuples(
            enriched_df, "n", "song", "chart_song_id", "lyric_positive"
        )
        == expected
    )
    assert captured_dfs[0].count() == 2


@pytest.mark.parametrize("n_copies", [3, 2 * HOT_KEY_ROWS], ids=["plain", "salted"])
def test_matched_posts_are_deduplicated_and_capped_in_one_shuffle(
    spark, written_plans, n_copies
):
    songs_df = table(
        spark, "song string, performer string, week date", [("Glow", "Ana", WEEK)]
    )
    rows = [
        post(n, datetime(2020, 1, 3, tzinfo=UTC) - timedelta(minutes=n // 2))
        for n in range(120)
    ]
    posts_df = table(spark, schemas.POSTS, rows + [rows[5]] * n_copies)
    with configured(spark, NO_BROADCAST):
        assert collect_sorted_tuples(
            posts.newest_posts(songs_df, posts_df), "post_id", "post_rank"
        ) == [(n, n + 1) for n in range(100)]
        assert posts.posts_for_songs(songs_df, posts_df, copies=True).count() <= 123
    assert "WindowGroupLimit" in written_plans[-1]
    assert not re.search(r"hashpartitioning\([^)]*post_id", written_plans[-1])
