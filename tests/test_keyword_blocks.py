"""Tests for keyword searches where every token is frequent and only full names are selective. All posts are synthetic."""

import random
import re
from datetime import UTC, date, datetime, timedelta

import pytest

from peakcast.jobs import post_index
from peakcast.operators import postings
from peakcast.sources import schemas
from peakcast.sources.scratch import materialize
from tests.support import post, shuffled_columns, table, collect_sorted_tuples

WEEK = date(2020, 1, 18)
MIDNIGHT = datetime(2020, 1, 18, tzinfo=UTC)
VOCABULARY = [f"w{n}" for n in range(14)]
NAMES = [random.Random(n).sample(VOCABULARY, 2 + n % 4) for n in range(120)]
TEXTS = [random.Random(1_000 + n).sample(VOCABULARY, n % 8) for n in range(300)]
EXPECTED_MATCHES = [
    (song, n)
    for song, name in enumerate(NAMES)
    for n, text in enumerate(TEXTS)
    if set(name) <= set(text)
]


@pytest.fixture(scope="module")
def songs(spark):
    rows = [(n, name[0], " ".join(name[1:]), WEEK) for n, name in enumerate(NAMES)]
    return table(spark, "song_id int, song string, performer string, week date", rows)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        post(n, MIDNIGHT - timedelta(1 + n % 14), " ".join(text))
        for n, text in enumerate(TEXTS)
    ]
    return table(
        spark,
        schemas.POSTS,
        [*rows, *rows[:40], post(-1, MIDNIGHT - timedelta(30), None)],
    )


def shuffles_search_post_pairs(df):
    return any({"search", "post"} <= columns for columns in shuffled_columns(df))


def test_indexing_shuffles_posts_but_not_tokens_or_posting_lists(
    store, feed, written_plans
):
    post_index.merge_post_batch(store, feed)
    assert re.findall(r"Exchange (\w+)partitioning\((\w+)", written_plans[-1]) == [
        ("range", "slot")
    ]


@pytest.fixture(scope="module")
def index(spark, feed):
    return post_index.build_index(spark, feed)


def test_artist_search_shuffles_only_matching_pairs(index, songs):
    results = post_index.search_artist_posts(index, songs)
    assert not shuffles_search_post_pairs(results)
    assert collect_sorted_tuples(results, "song_id", "post_id") == EXPECTED_MATCHES


def test_newest_mentions_shuffles_only_matching_pairs(index, songs, feed, monkeypatch):
    monkeypatch.setattr(post_index, "fetch_texts", lambda selected, posts: selected)
    mentions = post_index.newest_mentions(index.root, songs, feed)
    assert not shuffles_search_post_pairs(mentions)
    assert (
        collect_sorted_tuples(
            mentions.join(songs, ["song", "performer"]), "song_id", "post_id"
        )
        == EXPECTED_MATCHES
    )


def test_skewed_week_does_not_split_posting_lists_of_other_weeks(spark):
    posts = spark.range(2_050).selectExpr(
        "id AS post_id", "int(id div 2000) AS slot", "'all' AS text"
    )
    posting_lists_df = materialize(postings.posting_lists(posts, per_piece=100))
    assert collect_sorted_tuples(posting_lists_df.filter("slot = 1"), "n_posts") == [
        (50,)
    ]
    assert collect_sorted_tuples(
        posting_lists_df.filter("slot = 0").selectExpr(
            "sum(n_posts)", "max(n_posts) <= 100"
        )
    ) == [(2_000, True)]


def test_compaction_shuffles_posting_lists_once_without_exploding(
    store, feed, written_plans, monkeypatch
):
    monkeypatch.setattr(postings, "POSTINGS_PER_MERGE", 200)
    post_index.merge_post_batch(store, feed)
    post_index.withdraw_posts(store, feed.filter("post_id % 3 = 0"))
    post_index.compact_index(store)
    (plan,) = [plan for plan in written_plans if "barred#" in plan]
    assert re.findall(r"Exchange (\w+)partitioning\((\w+)", plan) == [("range", "slot")]
    remaining = store.read(post_index.POSTING_LISTS).selectExpr(
        "token", "explode(posts.post_id)"
    )
    assert collect_sorted_tuples(remaining) == sorted(
        (word, n) for n, text in enumerate(TEXTS) if n % 3 for word in text
    )
