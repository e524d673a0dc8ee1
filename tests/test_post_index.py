"""Tests for the persisted inverted index of posts. All posts are synthetic."""

import random
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from peakcast.cli import main
from peakcast.jobs.post_index import (
    POSTING_LISTS,
    compact_index,
    merge_post_batch,
    newest_mentions,
    read_index_summary,
    search_artist_posts,
    search_posts,
    withdraw_posts,
)
from peakcast.operators.postings import (
    intersect_posting_lists,
    compact_posting_lists,
    posting_lists,
)
from peakcast.operators.posts import find_flood_posts
from peakcast.sources import schemas
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore
from tests.support import (
    deliveries,
    executed_plan,
    failing_write,
    post,
    table,
    collect_sorted_tuples,
)

SATURDAY = datetime(2020, 1, 25, tzinfo=UTC)
SEARCHES_SCHEMA = "n int, query string, since timestamp, until timestamp"
VOCABULARY = ["the", "The", "glow", "glowing", "ANA", "zoé", "zoe", "24", "東京", "?!"]


def words(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(20)
    timestamps = [
        SATURDAY + timedelta(rng.randint(-30, 30), microseconds=rng.randint(-1, 1))
        for _ in range(300)
    ]
    post_rows = [
        post(n, ts, "_".join(rng.choices(VOCABULARY, k=rng.randrange(8))))
        for n, ts in enumerate(timestamps)
    ]
    return [
        *post_rows,
        post(-1, SATURDAY, None),
        post(-2, SATURDAY.replace(year=1969), "glow"),
    ]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory):
    """Build an index from three batches and a replay, each merged by a new job. The second batch fails once."""
    folder = str(tmp_path_factory.mktemp("index"))
    for batch_index, batch in enumerate(
        deliveries(table(spark, schemas.POSTS, rows + rows[:50]), "post_id")
    ):
        if batch_index == 1:
            with failing_write(POSTING_LISTS):
                merge_post_batch(TableStore(spark, folder), batch)
        merge_post_batch(TableStore(spark, folder), batch)
    return TableStore(spark, folder)


def test_each_token_is_indexed_once_per_post(index, rows):
    postings_by_key = defaultdict(list)
    for row in rows:
        for word in words(row["text"]):
            postings_by_key[
                word, row["ts"].date() - timedelta((row["ts"].weekday() - 5) % 7)
            ].append((row["post_id"], row["ts"]))
    expected = [
        (
            *key,
            len(postings),
            min(postings)[0],
            max(postings)[0],
            max(ts for _, ts in postings),
        )
        for key, postings in postings_by_key.items()
    ]
    assert collect_sorted_tuples(read_index_summary(index)) == sorted(expected)


def test_search_matches_full_scan_without_reading_text_column(
    spark, index, rows, written_plans
):
    rng = random.Random(21)
    time_bounds = [
        None,
        None,
        SATURDAY.replace(year=1901),
        *(row["ts"] for row in rows[:12]),
    ]
    queries = [
        None,
        *(
            " ".join(rng.choices([*VOCABULARY, "absent"], k=rng.randrange(6)))
            for _ in range(80)
        ),
    ]
    searches = [
        (n, query, rng.choice(time_bounds), rng.choice(time_bounds))
        for n, query in enumerate(queries)
    ]
    expected = [
        (n, row["post_id"], row["ts"])
        for n, query, since, until in searches
        for row in rows
        if set() < words(query) <= words(row["text"])
        and (since is None or row["ts"] >= since)
        and (until is None or row["ts"] < until)
    ]
    results = search_posts(index, table(spark, SEARCHES_SCHEMA, searches * 2))
    assert len(expected) > 500 and collect_sorted_tuples(
        results, "n", "post_id", "ts"
    ) == sorted(expected)
    assert not re.search(r"\btext#", "".join([*written_plans, executed_plan(results)]))


def test_excluded_words_apply_only_to_their_own_search(spark, index, rows):
    exclusions = [None, "?!", "absent", "the", "GLOW", "zoé 東京 zoé"]
    cases = [
        (query, excluded) for query in ("glow", "ana 24") for excluded in exclusions
    ]
    expected = [
        (n, row["post_id"])
        for n, (query, excluded) in enumerate(cases)
        for row in rows
        if words(query) <= words(row["text"])
        and not words(excluded) & words(row["text"])
    ]
    searches = [
        (n, query, None, None, excluded) for n, (query, excluded) in enumerate(cases)
    ]
    results = search_posts(
        index, table(spark, f"{SEARCHES_SCHEMA}, excluded string", searches)
    )
    assert collect_sorted_tuples(results, "n", "post_id") == sorted(expected)


def test_artist_search_matches_title_and_any_credited_artist(spark, store):
    texts = [
        "glow by ana",
        "Bo Li: GLOW",
        "glow, ana and bo li",
        "glow bo",
        "ana bo li",
        "glow",
    ]
    post_rows = [post(n, SATURDAY - timedelta(1), text) for n, text in enumerate(texts)]
    merge_post_batch(store, table(spark, schemas.POSTS, post_rows))
    credits = ["Ana Featuring Bo Li & Ana & !!!"] * 2 + [None, "!!!"]
    songs = table(
        spark,
        "song string, performer string, week date",
        [("Glow", credit, SATURDAY.date()) for credit in credits],
    )
    expected = [
        (0, credits[0], ["Ana"]),
        (1, credits[0], ["Bo Li"]),
        (2, credits[0], ["Ana", "Bo Li"]),
    ]
    assert (
        collect_sorted_tuples(
            search_artist_posts(store, songs), "post_id", "performer", "artists"
        )
        == expected
    )


def test_search_prunes_month_partitions_and_pushes_token_filter_to_sorted_files(
    spark, index
):
    results = search_posts(
        index,
        table(
            spark, SEARCHES_SCHEMA, [(0, "glow ana", SATURDAY, SATURDAY + timedelta(7))]
        ),
    )
    files = [
        path.removeprefix("file://")
        for path in results.inputFiles()
        if POSTING_LISTS in path
    ]
    assert (
        files
        and all("month=2020-01-01" in path for path in files)
        and "In(token" in executed_plan(results)
    )
    assert all(
        (tokens := pq.ParquetFile(path).read()["token"].to_pylist()) == sorted(tokens)
        for path in files
    )


def test_replayed_batch_adds_no_files(spark, index, rows):
    folders_before = index.current_folders()
    merge_post_batch(index, table(spark, schemas.POSTS, rows[::2]))
    assert index.current_folders() == folders_before


def test_posting_list_of_hot_token_is_split_into_chunks(spark):
    posts = spark.range(6_000).selectExpr(
        "id % 3000 AS post_id", "0 AS slot", "'all n' || id % 3 AS text"
    )
    posting_lists_df = materialize(posting_lists(posts, per_piece=200))
    assert collect_sorted_tuples(
        posting_lists_df.filter("token = 'all'").agg(
            F.sum("n_posts"), F.max("n_posts") < 200
        )
    ) == [(3_000, True)]
    searches = table(
        spark,
        "keywords array<string>, slot int",
        [(["all", "n1"], 0), (["n1", "n2"], 0), (["all"], 1)],
    )
    assert collect_sorted_tuples(
        intersect_posting_lists(posting_lists_df, searches)
    ) == [(n,) for n in range(1, 3_000, 3)]


def test_compaction_merges_small_chunks_and_shards_hot_tokens(spark):
    token_expr = "explode(array('all', 'n' || id % 30)) AS token"
    single_post_exprs = (
        "0 AS slot",
        "0 AS lane",
        "1 AS n_posts",
        "array(named_struct('post_id', id)) AS posts",
    )
    compacted = materialize(
        compact_posting_lists(
            spark.range(3_000).selectExpr(token_expr, *single_post_exprs), per_piece=200
        )
    )
    shard_sizes = dict(
        collect_sorted_tuples(compacted.filter("token = 'all'"), "lane", "n_posts")
    )
    assert (
        list(shard_sizes) == list(range(15))
        and sum(shard_sizes.values()) == 3_000
        and max(shard_sizes.values()) < 260
    )
    assert (
        collect_sorted_tuples(compacted.filter("token != 'all'"), "lane", "n_posts")
        == [(0, 100)] * 30
    )
    searches = table(
        spark,
        "n int, keywords array<string>, slot int",
        [(0, ["all", "n1"], 0), (1, ["all"], 0)],
    )
    assert collect_sorted_tuples(
        intersect_posting_lists(compacted, searches).groupBy("n").count()
    ) == [(0, 100), (1, 3_000)]


def test_month_partition_is_compacted_once_later_batches_exceed_first_in_size(index):
    january = index.read(POSTING_LISTS, ["2020-01-01"])
    assert set(
        collect_sorted_tuples(january.groupBy("token", "slot").count(), "count")
    ) == {(1,)}


def test_withdrawn_posts_are_excluded_before_and_after_compaction(
    spark, store, tmp_path
):
    march = SATURDAY + timedelta(49)
    may = SATURDAY + timedelta(105)
    post_rows = [
        (1, SATURDAY, "glow"),
        (2, SATURDAY, "glow spam"),
        (3, march, "glow"),
        (4, march, "glow"),
        (5, may, "glow"),
    ]
    posts = table(spark, schemas.POSTS, [post(*values) for values in post_rows])

    def assert_withdrawn_posts_excluded():
        index = TableStore(spark, store.root)
        assert collect_sorted_tuples(
            search_posts(
                index, table(spark, SEARCHES_SCHEMA, [(0, "glow", None, None)])
            ),
            "post_id",
        ) == [(1,), (3,)]
        assert collect_sorted_tuples(
            read_index_summary(index), "token", "n_posts", "max_post_id"
        ) == [("glow", 1, 1), ("glow", 1, 3)]

    withdraw_posts(store, table(spark, "post_id int", [(4,), (4,), (None,), (99,)]))
    merge_post_batch(store, posts)
    posting_folders = {
        folder for folder in store.current_folders() if POSTING_LISTS in folder
    }
    (tmp_path / "ids.csv").write_text("post_id\n2\n5\n")
    main(["withdraw", store.root, str(tmp_path / "ids.csv")])
    assert posting_folders <= set(TableStore(spark, store.root).current_folders())
    assert_withdrawn_posts_excluded()

    with failing_write(POSTING_LISTS):
        compact_index(store)
    main(["compact", store.root])
    assert compact_index(store) == []
    merge_post_batch(store, posts)
    assert [
        folder[-10:] for folder in posting_folders & set(store.current_folders())
    ] == ["2020-03-01"]
    assert collect_sorted_tuples(
        store.read(POSTING_LISTS).select(explode("posts.post_id"))
    ) == [(1,), (3,)]
    assert_withdrawn_posts_excluded()


def test_flood_detection_flags_only_authors_far_above_average_post_count(spark):
    authors = [7] * 5 + [8] * 4 + [1, 2, 3, 4, 5] + [None] * 9
    posts = table(
        spark, "post_id bigint, author_id bigint", [*enumerate(authors), *[(9, 1)] * 9]
    )
    assert collect_sorted_tuples(find_flood_posts(posts, factor=2)) == [
        (n,) for n in range(5)
    ]
    assert find_flood_posts(posts.limit(0)).isEmpty()


def test_newest_mentions_returns_latest_posts_and_excludes_late_arrivals_in_as_of_mode(
    spark, store
):
    on_time_posts = [
        post(n, SATURDAY - timedelta(hours=n), "Ana: GLOW", query=None)
        for n in range(2, 110)
    ]
    late_post = post(
        1,
        SATURDAY - timedelta(hours=1),
        "glow, ana",
        fetched_at=SATURDAY + timedelta(1),
    )
    posts = table(
        spark,
        schemas.POSTS,
        [
            *on_time_posts,
            *on_time_posts,
            late_post,
            post(0, SATURDAY - timedelta(minutes=1), "glow"),
        ],
    )
    merge_post_batch(store, posts)
    song_rows = [("Glow", "Ana", SATURDAY.date())] * 2 + [
        (None, "Ana", SATURDAY.date())
    ]
    songs = table(
        spark,
        "song string, performer string, week date",
        [*song_rows, ("Glow", "Ana", None)],
    )
    assert collect_sorted_tuples(
        newest_mentions(store.root, songs, posts), "post_id"
    ) == [(n,) for n in range(1, 101)]
    assert collect_sorted_tuples(
        newest_mentions(store.root, songs, posts, True), "post_id"
    ) == [(n,) for n in range(2, 102)]


def test_cli_searches_index(index, capsys):
    main(["search", index.root, "Glow", "--until", "1970-01-01"])
    assert re.findall(r"\|\s*(-?\d+)\|", capsys.readouterr().out) == ["-2"]
    main(
        ["search", index.root, "Glow", "--until", "1970-01-01", "--without", "ana glow"]
    )
    assert "-2" not in capsys.readouterr().out


def test_cli_streams_posts_into_index(spark, store, tmp_path):
    table(spark, schemas.POSTS, [post(1, SATURDAY, "Glow on")]).write.parquet(
        str(tmp_path / "landing")
    )
    main(["stream", "index", str(tmp_path / "landing"), store.root])
    assert collect_sorted_tuples(
        read_index_summary(TableStore(spark, store.root)), "token", "n_posts"
    ) == [("glow", 1), ("on", 1)]
