"""Tests for matching posts to songs by search query and keywords. All posts are synthetic."""

import random
import re
from datetime import UTC, date, datetime, timedelta

import pytest

from peakcast.inputs import Inputs
from peakcast.operators import posts
from peakcast.operators.enrichment import find_english_opinions
from peakcast.periods import Period
from peakcast.sources import schemas
from tests.support import (
    NO_BROADCAST,
    configured,
    executed_plan,
    post,
    shuffled_columns,
    table,
    collect_sorted_tuples,
)

WEEK = date(2020, 1, 18)
MIDNIGHT = datetime(2020, 1, 18, tzinfo=UTC)
SONGS_SCHEMA = "song_id string, song string, performer string, week date"


def test_two_week_window_includes_start_and_excludes_end(spark):
    songs = table(
        spark,
        SONGS_SCHEMA,
        [(f"s{day}", "Glow", "Ana", WEEK + timedelta(day)) for day in range(14)],
    )
    timestamps = [
        MIDNIGHT + timedelta(day, microseconds=offset)
        for day in range(-16, 16)
        for offset in (-1, 0)
    ]
    posts_df = table(
        spark, schemas.POSTS, [post(n, ts) for n, ts in enumerate(timestamps)] * 2
    )
    matched_df = posts.posts_for_songs(
        songs,
        posts.filter_posts_before_weeks(posts_df, Period(WEEK, WEEK + timedelta(13))),
    )
    assert collect_sorted_tuples(matched_df, "week", "post_id") == [
        (WEEK + timedelta(day), n)
        for day in range(14)
        for n, ts in enumerate(timestamps)
        if timedelta(day - 14) <= ts - MIDNIGHT < timedelta(day)
    ]


def test_latest_100_posts_are_selected_before_filtering(spark):
    songs = table(
        spark,
        SONGS_SCHEMA,
        [
            ("a", "Glow", "Ana", WEEK),
            ("b", "Dim", "Bo", WEEK),
            ("c", "Hush", "Cy", WEEK),
        ],
    )
    yesterday = MIDNIGHT - timedelta(1)
    rows = [post(n, yesterday, lang="es") for n in range(96)]
    rows += [post(96, yesterday, "GLOW - Ana"), post(97, yesterday, None)]
    rows += [post(n, yesterday, f"Glow #{n}") for n in (98, 99, 100)] * 2
    rows += [post(101, yesterday, "@someone", query="Dim Bo")]
    posts_df = table(spark, schemas.POSTS, rows)
    post_lists = posts.collect_posts(songs, find_english_opinions(songs, posts_df))
    assert collect_sorted_tuples(post_lists, "song_id", "texts") == [
        ("a", ["98", "99"]),
        ("b", []),
        ("c", []),
    ]
    assert collect_sorted_tuples(
        posts.count_unscored(songs, posts.newest_posts(songs, posts_df))
    ) == [(3, 2, 1, 1)]


def test_scoring_week_filter_is_pushed_down_to_posts_scan(spark, sample_folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            Inputs(spark, sample_folder).posts_before(Period(WEEK, WEEK))
        )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)


def test_post_text_is_shuffled_once_when_joined_to_songs(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    with configured(spark, NO_BROADCAST):
        opinions = find_english_opinions(
            inputs.training_song_weeks(), inputs.posts_before()
        )
        # During deduplication, the post text is shuffled as the aggregate column "first".
        assert (
            sum(
                bool(columns & {"text", "clean_text", "first"})
                for columns in shuffled_columns(opinions)
            )
            == 1
        )
