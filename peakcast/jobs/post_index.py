"""Incrementally maintain and search an inverted index of the post archive.

For each token and week, the index stores the IDs and timestamps of the posts containing that token. It is partitioned
by month, and its files are sorted by token. Each post's text is read only once, at ingestion.

Batches are append-only; a month partition is compacted once its delta files outgrow its base. Withdrawn posts are
soft-deleted immediately and removed from the posting lists at the next index compaction.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from peakcast.functions.dates import (
    LOOKBACK_DAYS,
    truncate_to_month,
    to_utc_date,
    to_utc_midnight,
    week_number,
    week_start,
)
from peakcast.functions.posts import keywords
from peakcast.functions.titles import split_artist_credit
from peakcast.operators.joins import lookup_join
from peakcast.operators.postings import (
    intersect_posting_lists,
    compact_posting_lists,
    posting_lists,
    subtract_posting_lists,
)
from peakcast.operators.posts import (
    SONG_WEEK,
    PostSearch,
    cap_posts,
    fetch_texts,
    newest_posts,
    with_post_query,
)
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore, distinct_partitions

INDEXED_POSTS = "indexed_posts"
POSTING_LISTS = "posting_lists"
WITHDRAWN_POSTS = "withdrawn_posts"
# Tombstones for withdrawn posts that are still in the posting lists.
HIDDEN_POSTS = "hidden_posts"

# Up to this many keywords are pushed down to the scan so that it can skip the row groups of other tokens.
_MAX_PUSHDOWN_KEYWORDS = 1_000
_FILE_SORT_COLUMNS = ("token", "slot")


def index_posts(store: TableStore, posts: DataFrame) -> None:
    """Add posts to the index, skipping any that are already indexed or withdrawn. Call inside ``store.update()``."""
    store.claim(index="posts")
    new_posts = _add_month_column(
        posts.select(
            "post_id", "ts", "text", week_number(to_utc_date("ts")).alias("slot")
        )
    )
    if INDEXED_POSTS in store:
        new_posts = _exclude_stored_posts(
            new_posts,
            store.read(INDEXED_POSTS, distinct_partitions(new_posts, "month")),
        )
    if WITHDRAWN_POSTS in store:
        new_posts = _exclude_stored_posts(new_posts, store.read(WITHDRAWN_POSTS))
    store.append(
        INDEXED_POSTS, new_posts.select("post_id", "month").distinct(), "month"
    )
    lists = _add_month_column(posting_lists(new_posts.drop("month")))
    store.append(
        POSTING_LISTS,
        lists,
        "month",
        _merge_posting_lists,
        _FILE_SORT_COLUMNS,
        rebalance=False,
    )


def merge_post_batch(store: TableStore, posts: DataFrame) -> None:
    """Index a batch of posts as a single store version. The operation is idempotent."""
    with scratch_scope(store.spark), store.update():
        index_posts(store, posts)


def withdraw_posts(store: TableStore, posts: DataFrame) -> None:
    """Exclude each ``post_id`` from all future searches, even if the post arrives later or is redelivered.

    Only IDs are read, and no posting list is rewritten. Null IDs are ignored.
    """
    with scratch_scope(store.spark), store.update():
        store.claim(index="posts")
        post_ids = materialize(
            posts.select(col("post_id").cast("bigint")).dropna().distinct()
        )
        new_ids = store.insert_new(WITHDRAWN_POSTS, post_ids, ["post_id"])
        if INDEXED_POSTS in store:
            store.append(
                HIDDEN_POSTS,
                store.read(INDEXED_POSTS).join(new_ids, "post_id", "left_semi"),
                "month",
            )


def compact_index(store: TableStore) -> list[str]:
    """Purge withdrawn posts from the posting lists and return the rewritten months. Search results are unaffected."""
    with store.update():
        if months := store.parts(HIDDEN_POSTS):
            lists = _merge_posting_lists(
                store.read(POSTING_LISTS, months), store.read(HIDDEN_POSTS)
            )
            store.write(
                POSTING_LISTS,
                lists,
                "month",
                months,
                _FILE_SORT_COLUMNS,
                rebalance=False,
            )
            store.write(HIDDEN_POSTS, store.read(HIDDEN_POSTS, []), "month", months)
    return months


def read_index_summary(store: TableStore) -> DataFrame:
    """Return the post count, min and max post ID, and latest timestamp per token and week (Saturday to Friday)."""
    stale_months = store.parts(HIDDEN_POSTS)
    lists = store.read(
        POSTING_LISTS,
        [month for month in store.parts(POSTING_LISTS) if month not in stale_months],
    )
    if stale_months:
        lists = lists.unionByName(
            _merge_posting_lists(
                store.read(POSTING_LISTS, stale_months), store.read(HIDDEN_POSTS)
            )
        )
    by_token_week = lists.groupBy("token", week_start(col("slot")).alias("week_start"))
    return by_token_week.agg(
        F.sum("n_posts").alias("n_posts"),
        F.min(array_min("posts.post_id")).alias("min_post_id"),
        F.max(array_max("posts.post_id")).alias("max_post_id"),
        F.max(array_max("posts.ts")).alias("last_ts"),
    )


def search_posts(store: TableStore, searches: DataFrame) -> DataFrame:
    """Return each distinct search with the ``post_id`` and ``ts`` of every post containing all its ``query`` keywords.

    The time range runs from ``since`` (inclusive) to ``until`` (exclusive); null means unbounded. A query with no
    keywords matches nothing. If an ``excluded`` column is present, posts containing any of its keywords are filtered
    out. Only the relevant month partitions are read.
    """
    months = [date.fromisoformat(month) for month in store.parts(POSTING_LISTS)] or [
        date(1970, 1, 1)
    ]
    first_day = greatest(to_utc_date("since"), lit(min(months)))
    last_day = least(
        to_utc_date(col("until") - timedelta(microseconds=1)),
        F.last_day(lit(max(months))) + 6,
    )
    slots = when(
        first_day <= last_day, sequence(week_number(first_day), week_number(last_day))
    )
    weekly_searches = materialize(
        searches.withColumn("keywords", keywords(col("query"))).withColumn(
            "slot", explode(slots)
        )
    )

    search_months = distinct_partitions(
        _add_month_column(weekly_searches.select("slot")), "month"
    )
    lists = store.read(POSTING_LISTS, search_months).drop("month")
    matches = intersect_posting_lists(
        _filter_posting_lists(lists, weekly_searches, "query"), weekly_searches
    )
    matches = matches.filter("(ts < since) IS NOT TRUE AND (ts >= until) IS NOT TRUE")
    if "excluded" in searches.columns:
        matches = materialize(
            matches.withColumn("slot", week_number(to_utc_date("ts")))
        )
        matches = subtract_posting_lists(
            matches,
            _filter_posting_lists(lists, weekly_searches, "excluded"),
            "excluded",
        ).drop("slot")
    if store.parts(HIDDEN_POSTS):
        return matches.join(
            store.read(HIDDEN_POSTS, search_months), "post_id", "left_anti"
        ).select(*matches.columns)
    return matches


def search_song_posts(
    store: TableStore, songs: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Match each song to the indexed posts that mention its title and performer in the ``days`` before its week.

    Songs with a null week are skipped.
    """
    bounds = {
        "since": to_utc_midnight(date_sub("week", days)),
        "until": to_utc_midnight(col("week")),
    }
    searches = with_post_query(songs.filter("week IS NOT NULL")).withColumns(bounds)
    return search_posts(store, searches).drop("query", *bounds)


def search_artist_posts(
    store: TableStore, songs: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Like ``search_song_posts``, but match on the title and any one artist, since few posts use the full credit.

    Returns one row per song and post, with a sorted array of the ``artists`` mentioned. Artist names with no keywords
    never match.
    """
    song_artists = songs.withColumn("credit", col("performer"))
    song_artists = song_artists.withColumn(
        "performer", explode(split_artist_credit(col("credit")))
    )
    matches = search_song_posts(
        store, song_artists.filter(size(keywords(col("performer"))) > 0), days
    )
    mentions = matches.withColumnsRenamed(
        {"performer": "artist", "credit": "performer"}
    )
    return mentions.groupBy(*songs.columns, "post_id", "ts").agg(
        sort_array(collect_set("artist")).alias("artists")
    )


def newest_mentions(
    index_folder: str, songs: DataFrame, posts: DataFrame, on_the_day: bool = False
) -> DataFrame:
    """Like ``newest_posts``, but consider all posts that mention a song, regardless of how they were fetched.

    Matches come from the latest index version. Their text is looked up in ``posts``, which should contain all of them.
    """
    matches = search_song_posts(
        TableStore(songs.sparkSession, index_folder),
        songs.select(*SONG_WEEK).distinct(),
    )
    if on_the_day:
        fetch_times = posts.select("post_id", "fetched_at").distinct()
        matches = lookup_join(matches, fetch_times, ["post_id"]).filter(
            to_utc_date("fetched_at") <= col("week")
        )
    return fetch_texts(cap_posts(matches), posts)


def create_post_search(index_folder: str | None) -> PostSearch:
    """Return a post search that uses the index if given, and otherwise matches on the query that fetched each post."""
    return partial(newest_mentions, index_folder) if index_folder else newest_posts


def build_index(spark: SparkSession, posts: DataFrame) -> TableStore:
    """Index ``posts`` in a new folder under ``spark.checkpoint.dir``."""
    store = TableStore.create(spark, "post_index")
    merge_post_batch(store, posts)
    return store


def _filter_posting_lists(
    lists: DataFrame, searches: DataFrame, column: str
) -> DataFrame:
    """Filter the posting lists to the keywords in a column of ``searches``, unless there are too many to push down."""
    tokens = (
        searches.select(explode(keywords(col(column))))
        .distinct()
        .limit(_MAX_PUSHDOWN_KEYWORDS + 1)
        .collect()
    )
    if len(tokens) > _MAX_PUSHDOWN_KEYWORDS:
        return lists
    return lists.filter(col("token").isin([token for (token,) in tokens]))


def _exclude_stored_posts(posts: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop posts already in ``stored``. The semi join lets Spark broadcast a small batch, avoiding a shuffle."""
    existing_ids = materialize(
        stored.select("post_id").join(
            posts.select("post_id").distinct(), "post_id", "left_semi"
        )
    )
    return posts.join(existing_ids, "post_id", "left_anti")


def _merge_posting_lists(
    lists: DataFrame, hidden: DataFrame | None = None
) -> DataFrame:
    """Merge posting lists. Tombstones only record a month, so ``hidden`` posts are removed from all of its slots."""
    slots = explode(
        sequence(week_number(col("month")), week_number(F.last_day("month")))
    )
    return _add_month_column(
        compact_posting_lists(
            lists, hidden and hidden.select("post_id", slots.alias("slot"))
        )
    )


def _add_month_column(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", truncate_to_month(week_start(col("slot"))))
