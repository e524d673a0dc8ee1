"""Clean social posts and match them to songs within the lookback window before each chart week."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from peakcast.columns import SONG_PERFORMER_KEY
from peakcast.functions.arrays import evaluate_once
from peakcast.functions.dates import LOOKBACK_DAYS, to_utc_date
from peakcast.functions.posts import clean_post, remove_song_mentions
from peakcast.functions.titles import post_query
from peakcast.operators.bitmaps import build_bitmap_filter
from peakcast.operators.joins import lookup_join, salted_join
from peakcast.operators.ranking import top_n_distinct_per_key, top_n_per_key
from peakcast.periods import Period
from peakcast.sources.scratch import materialize

# Number of latest posts used to compute a song's post sentiment.
POSTS_PER_SONG = 100
# Matching depends only on these columns, so a song is looked up once per week even if it is on several charts.
SONG_WEEK = (*SONG_PERFORMER_KEY, "week")
# An account is flooding the feed if its post count exceeds this multiple of the average per account.
FLOOD_FACTOR = 10

# A function with the same signature as ``newest_posts``.
PostSearch = Callable[[DataFrame, DataFrame, bool], DataFrame]


def with_clean_text(posts: DataFrame) -> DataFrame:
    """Add ``clean_text``: the lowercased post with links and mentions removed and hashtags unwrapped."""
    return posts.withColumn("clean_text", clean_post(col("text")))


def clean_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate redelivered posts and return their cleaned text."""
    return with_clean_text(posts.select("post_id", "lang", "text").distinct()).drop(
        "text"
    )


def find_flood_posts(posts: DataFrame, factor: int = FLOOD_FACTOR) -> DataFrame:
    """Return the post ids of accounts with over ``factor`` times the average post count. Null authors are ignored."""
    post_authors = materialize(posts.select("post_id", "author_id").dropna().distinct())
    author_counts = materialize(post_authors.groupBy("author_id").count())
    n_posts, n_authors = author_counts.agg(F.sum("count"), count("*")).fillna(0).first()
    flooding_authors = author_counts.filter(
        col("count") > factor * n_posts // max(n_authors, 1)
    )
    return lookup_join(
        post_authors, flooding_authors, ["author_id"], "left_semi"
    ).select("post_id")


def filter_posts_before_weeks(
    posts: DataFrame, weeks: Period, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep posts in the lookback window of any week in ``weeks``. The time bounds are pushed down to the scan."""
    if weeks.start:
        posts = posts.filter(col("ts") >= _utc_midnight(weeks.start - timedelta(days)))
    if weeks.end:
        posts = posts.filter(col("ts") < _utc_midnight(weeks.end))
    return posts


def filter_posts_before_days(
    posts: DataFrame, end_dates: Iterable[date], days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep posts in the lookback window of any of ``end_dates``. The scan also skips the gaps between windows."""
    ranges: list[list[date]] = []
    for end in sorted(end_dates):
        if ranges and end - timedelta(days) <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([end - timedelta(days), end])
    predicates = (
        (col("ts") >= _utc_midnight(start)) & (col("ts") < _utc_midnight(end))
        for start, end in ranges
    )
    return posts.filter(reduce(or_, predicates, lit(False)))


def with_post_query(songs: DataFrame) -> DataFrame:
    """Add the search ``query`` that was used to fetch each song's posts."""
    return songs.withColumn("query", post_query(col("song"), col("performer")))


def with_lookback_bounds(songs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Add each song's lookback window as ``since_date`` (inclusive) and ``until_date`` (exclusive)."""
    return songs.withColumns(
        {"since_date": date_sub("week", days), "until_date": col("week")}
    )


def time_slot(day: Column, days: int = LOOKBACK_DAYS) -> Column:
    """Bin dates into consecutive slots of ``days`` days. Joining on the slot turns a range join into an equi-join."""
    return floor(unix_date(day) / days)


def explode_lookback_slots(songs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Explode each song into one row for each of the one or two time slots that its lookback window overlaps."""
    slots = sequence(
        time_slot(col("since_date"), days), time_slot(date_sub("until_date", 1), days)
    )
    return with_lookback_bounds(songs, days).withColumn("slot", explode(slots))


def with_day_and_slot(posts: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Add each post's UTC ``day`` and its time ``slot``."""
    return posts.withColumn("day", to_utc_date("ts")).withColumn(
        "slot", time_slot(col("day"), days)
    )


def in_lookback() -> Column:
    """Return a predicate for whether a post's ``day`` is within the bounds added by ``with_lookback_bounds``."""
    return expr("day >= since_date AND day < until_date")


def posts_for_songs(
    songs: DataFrame, posts: DataFrame, days: int = LOOKBACK_DAYS, copies: bool = False
) -> DataFrame:
    """Match each distinct title, performer and week to the distinct posts its query returned in the lookback window.

    The join keys are the query and the time slot. The slot limits each post to a song's nearby weeks, and salting
    handles the skew from viral songs. With ``copies``, some duplicate posts may remain for ``cap_posts`` to drop,
    which saves a shuffle.
    """
    searches = explode_lookback_slots(
        with_post_query(songs.select(*SONG_WEEK).distinct()), days
    )
    joined = salted_join(
        with_day_and_slot(posts, days),
        searches,
        ["query", "slot"],
        "post_id",
        thin_copies=copies,
    )
    matched_posts = joined.filter(in_lookback()).select(
        *SONG_WEEK, *posts.drop("query").columns
    )
    return matched_posts if copies else matched_posts.distinct()


def cap_posts(
    song_posts: DataFrame,
    keys: Sequence[str] = SONG_WEEK,
    n: int = POSTS_PER_SONG,
    copies: bool = False,
) -> DataFrame:
    """Keep the ``n`` latest posts per key, ranked from 1 in ``post_rank``. With ``copies``, also deduplicate rows."""
    order_by = [desc("ts"), "post_id"]
    if not copies:
        return top_n_per_key(song_posts, keys, order_by, n, "post_rank")
    other_cols = song_posts.drop(*keys, "ts", "post_id").columns
    return top_n_distinct_per_key(
        song_posts, keys, [*order_by, *other_cols], n, "post_rank"
    )


def fetch_texts(selected_posts: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``lang`` and ``clean_text`` by ``post_id``. Selected texts are shuffled once; most others are prefiltered."""
    selected_posts = materialize(selected_posts)
    may_be_selected = build_bitmap_filter(selected_posts.select(xxhash64("post_id")))
    texts = posts.filter(may_be_selected(xxhash64("post_id"))).select(
        "post_id", "lang", "text"
    )
    return with_clean_text(
        selected_posts.join(texts.dropDuplicates(["post_id"]), "post_id")
    ).drop("text")


def newest_posts(
    songs: DataFrame, posts: DataFrame, on_the_day: bool = False
) -> DataFrame:
    """Return the 100 latest posts from the two weeks before each song's week, selected by id and timestamp only.

    With ``on_the_day``, only posts fetched by the end of the ``week`` date (UTC) are considered.
    """
    posts_with_query = posts.filter("query IS NOT NULL")
    timestamp_cols = ["ts", "fetched_at"] if on_the_day else ["ts"]
    matched_posts = posts_for_songs(
        songs, posts_with_query.select("query", "post_id", *timestamp_cols), copies=True
    )
    if on_the_day:
        matched_posts = matched_posts.filter(to_utc_date("fetched_at") <= col("week"))
    return fetch_texts(cap_posts(matched_posts, copies=True), posts_with_query)


def match_all_song_posts(
    songs: DataFrame, posts: DataFrame, timestamp_cols: Sequence[str] = ("ts",)
) -> DataFrame:
    """Return the cleaned posts matching each title and performer's query, with no time filter or deduplication."""
    matched_posts = salted_join(posts, with_post_query(songs), ["query"], "post_id")
    return with_clean_text(
        matched_posts.select(*SONG_PERFORMER_KEY, "post_id", *timestamp_cols, "text")
    )


def extract_opinions(song_posts: DataFrame) -> DataFrame:
    """Add ``opinion``, the cleaned text with song mentions removed, and drop posts where it is empty."""
    opinion = remove_song_mentions(col("clean_text"), col("song"), col("performer"))
    return song_posts.withColumn("opinion", evaluate_once(opinion)).filter(
        "opinion != ''"
    )


def collect_posts(songs: DataFrame, opinions: DataFrame) -> DataFrame:
    """Collect each song's opinions into the array ``texts``, newest first. ``cap_posts`` bounds the array size."""
    sorted_opinions = sort_array(collect_list(struct("post_rank", "opinion")))
    song_texts = opinions.groupBy(*SONG_WEEK).agg(
        sorted_opinions["opinion"].alias("texts")
    )
    with_texts = songs.join(song_texts, list(SONG_WEEK), "left").withColumn(
        "texts", coalesce("texts", array())
    )
    return with_texts.withColumn("n_posts", size("texts").cast("bigint"))


def count_unscored(songs: DataFrame, song_posts: DataFrame) -> DataFrame:
    """Count the songs without post sentiment, either because they have no posts or no English opinions."""
    opinion = remove_song_mentions(col("clean_text"), col("song"), col("performer"))
    usable_counts = song_posts.groupBy(*SONG_WEEK).agg(
        count_if((col("lang") == "en") & (opinion != "")).alias("usable")
    )
    return songs.join(usable_counts, list(SONG_WEEK), "left").selectExpr(
        "count(*) AS n_songs",
        "count_if(usable IS NULL OR usable = 0) AS n_unscored",
        "count_if(usable IS NULL) AS n_without_posts",
        "count_if(usable = 0) AS n_all_filtered",
    )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)
