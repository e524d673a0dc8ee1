"""Measure how much lateness to allow for posts before a sentiment window is finalized."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from peakcast.columns import SENTIMENT_BUCKETS
from peakcast.functions.dates import to_utc_date, get_lookback_weeks
from peakcast.operators.posts import SONG_WEEK
from peakcast.operators.sentiment import score_song_posts

ALLOWED_LATENESS_DAYS = (0, 1, 3, 7, 14, 28, 42, 56, 70)


def measure_late_data_loss(
    songs: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    lateness_days: Collection[int] = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Measure the late data that the 14-day windows of the distinct ``songs`` lose for each of ``lateness_days``.

    A window includes the opinions fetched by the end of the UTC day ``wait_days`` after its Saturday, matching the
    finalized stream with daily batches. Each opinion falls in two windows and counts toward ``n_posts`` and
    ``n_missed`` for both. Out of ``n_windows``, ``n_incomplete`` miss some opinions and ``n_empty`` miss all. The
    shift of a non-empty window is the maximum absolute error of its three shares, in percentage points.

    Posts are scored once and all cutoffs are aggregated together, so each task shuffles only one row per window.
    """
    if not lateness_days or min(lateness_days) < 0:
        raise ValueError(
            f"name at least one wait and no negative ones, not {sorted(lateness_days)}"
        )
    scored = score_song_posts(songs, posts, lexicon, ("ts", "fetched_at"))
    by_week = scored.withColumn("week", explode(get_lookback_weeks(to_utc_date("ts"))))
    with_delay = by_week.withColumn(
        "delay", datediff(to_utc_date("fetched_at"), "week")
    )
    cutoff_counts = (
        struct(
            lit(days).alias("wait_days"), _counts(col("delay") <= days).alias("early")
        )
        for days in set(lateness_days)
    )
    windows = with_delay.groupBy(*SONG_WEEK).agg(
        _counts(lit(True)).alias("final"), array(*cutoff_counts).alias("closings")
    )

    errors = (
        F.abs(_bucket_percentage("early", bucket) - _bucket_percentage("final", bucket))
        for bucket in SENTIMENT_BUCKETS
    )
    by_cutoff = windows.select("final", inline("closings")).withColumn(
        "shift", greatest(*errors)
    )
    return by_cutoff.groupBy("wait_days").agg(
        count("*").alias("n_windows"),
        expr("count_if(early.n_posts < final.n_posts) AS n_incomplete"),
        expr("count_if(early.n_posts = 0) AS n_empty"),
        expr("sum(final.n_posts) AS n_posts"),
        expr("sum(final.n_posts - early.n_posts) AS n_missed"),
        avg("shift").alias("mean_shift"),
        F.max("shift").alias("max_shift"),
    )


def _counts(condition: Column) -> Column:
    bucket_counts = (
        count_if(condition & (col("bucket") == bucket)).alias(bucket)
        for bucket in SENTIMENT_BUCKETS
    )
    return struct(count_if(condition).alias("n_posts"), *bucket_counts)


def _bucket_percentage(counts_col: str, bucket: str) -> Column:
    return try_divide(col(counts_col)[bucket], col(counts_col)["n_posts"]) * 100
