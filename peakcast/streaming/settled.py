"""Post sentiment that is published once per window and never revised.

``posts.start_post_sentiment`` counts every post, however late, so its results are never final. Here a window is
finalized once the collection clock is far enough past it. The work is split across two streams:

1. The first scores each micro-batch's new posts, pre-aggregates them by song and week, and hands off the counts with a
   heartbeat: the date up to which windows can be finalized. Even a hot song thus yields one row per week and batch.
2. The second holds the counts of the open windows as keyed state. Only heartbeats drive its watermark, so no post can
   advance it. When the watermark passes a window, the final results are stored and the state is evicted.

No post is dropped. Posts with invalid timestamps are quarantined, and late posts are stored with the window they missed.
Nothing depends on processing time, so the same micro-batches always produce the same result.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from peakcast.columns import SONG_PERFORMER_KEY, POST_SHARE_COLUMNS
from peakcast.functions.dates import to_utc_date, to_utc_midnight, get_lookback_weeks
from peakcast.operators.posts import SONG_WEEK
from peakcast.operators.sentiment import (
    BUCKET_COUNTS,
    with_bucket_shares,
    count_buckets,
)
from peakcast.sources.store import TableStore
from peakcast.sources.tables import create_small_table
from peakcast.streaming import relay
from peakcast.streaming.clock import CollectionClock, ClockState
from peakcast.streaming.feeds import fold_into
from peakcast.streaming.posts import new_post_scorer
from peakcast.streaming.watchlist import Watchlist

SETTLED_SHARES = "settled_shares"
MISDATED_POSTS = "misdated_posts"
MISSED_POSTS = "missed_posts"

# Posts are collected up to two months after they are written.
ALLOWED_LATENESS = timedelta(days=70)

# Initial value of every watermark.
_EPOCH = "1970-01-01"
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in BUCKET_COUNTS)
# A heartbeat is a row in which every column except week is null.
_WEEKLY_COUNTS_SCHEMA = f"song string, performer string, week date, {_COUNTS_SCHEMA}"
_WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def start_settled_sentiment(
    stream_df: DataFrame,
    store: TableStore,
    songs: DataFrame | Watchlist,
    lexicon: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
    clock: CollectionClock = CollectionClock(),
) -> relay.QueryChain:
    """Store each song's sentiment shares for a Saturday once the collection clock is ``lateness`` past it.

    ``songs`` must be distinct. Without ``every``, the first stream processes all available files before the second
    starts. If a song is added to a ``Watchlist`` after some of its windows closed, their posts count as missed.
    """
    if store.spark.conf.get(_WATERMARK_POLICY).lower() != "min":
        raise ValueError(
            f"windows would close too early unless {_WATERMARK_POLICY} is min"
        )
    score_new_posts = new_post_scorer(store, songs, lexicon)

    def aggregate_batch(batch_df: DataFrame) -> None:
        previous_cutoff = _get_settled_until(store)
        collection_date = _advance_clock(
            store, clock, batch_df.filter("ts <= fetched_at")
        )
        cutoff = (
            max(previous_cutoff, collection_date - lateness)
            if collection_date
            else previous_cutoff
        )
        new_posts = score_new_posts(
            _quarantine_misdated_posts(store, batch_df, cutoff + 2 * lateness)
        )
        weekly_posts = new_posts.drop("month").withColumn(
            "week", explode(get_lookback_weeks(to_utc_date("ts")))
        )
        store.append(MISSED_POSTS, weekly_posts.filter(col("week") <= previous_cutoff))
        counts = count_buckets(
            weekly_posts.filter(col("week") > previous_cutoff), SONG_WEEK
        )
        heartbeat = create_small_table(store.spark, [[cutoff.isoformat()]], "week date")
        relay.hand_over(store, counts.unionByName(heartbeat, allowMissingColumns=True))
        store.notes["settled_until"] = cutoff.isoformat()

    relay.publish_handoff(store)
    aggregation_query = fold_into(
        stream_df,
        store,
        aggregate_batch,
        every,
        afterwards=lambda: relay.publish_handoff(store),
    )
    if not every:
        aggregation_query.awaitTermination()
    return relay.QueryChain(
        [aggregation_query, _start_window_finalization(store, every)]
    )


def read_settled_sentiment(store: TableStore) -> DataFrame:
    """Return the shares of every window: final if ``is_settled``, provisional if the window is still open.

    ``n_missed`` counts the posts that arrived too late to be included in the final results.
    """
    final_store = _get_final_store(store)
    state = store.spark.read.format("statestore").load(
        f"{final_store.root}/_checkpoint"
    )
    open_counts = state.select(
        "key.*", col("value").cast(f"struct<{_COUNTS_SCHEMA}>")
    ).select("*", "value.*")
    windows = final_store.read(SETTLED_SHARES).withColumn("is_settled", lit(True))
    windows = windows.unionByName(
        _compute_shares_after(open_counts, _get_settled_until(final_store)).withColumn(
            "is_settled", lit(False)
        )
    )
    missed_counts = (
        store.read(MISSED_POSTS).groupBy(*SONG_WEEK).agg(count("*").alias("n_missed"))
    )
    return windows.join(missed_counts, list(SONG_WEEK), "full").fillna(0).fillna(True)


def _advance_clock(
    store: TableStore, clock: CollectionClock, posts: DataFrame
) -> date | None:
    """Advance the collection clock with ``posts`` and return its date. The state is persisted in ``store.notes``."""
    clock_state = clock.read(
        posts,
        ClockState(
            *(day and date.fromisoformat(day) for day in store.notes.get("clock", []))
        ),
    )
    store.notes["clock"] = [day and day.isoformat() for day in clock_state]
    return clock_state.day


def _quarantine_misdated_posts(
    store: TableStore, batch_df: DataFrame, max_date: date
) -> DataFrame:
    """Quarantine posts dated after their fetch or ``max_date``; return the rest plus quarantined posts now valid."""
    is_valid = (col("ts") <= col("fetched_at")) & (to_utc_date("ts") <= max_date)
    store.insert_new(MISDATED_POSTS, batch_df.filter(~is_valid), ["post_id"])
    quarantined = store.read(MISDATED_POSTS)
    if not quarantined.filter(is_valid).isEmpty():
        store.write(MISDATED_POSTS, quarantined.filter(~is_valid))
    return batch_df.unionByName(quarantined).filter(is_valid)


def _start_window_finalization(store: TableStore, every: str | None) -> StreamingQuery:
    """Start the stream that finalizes windows, with a watermark driven only by heartbeats.

    Spark uses the minimum of the two watermarks, and the one over all rows never lags the one over the heartbeats.
    """
    final_store = _get_final_store(store)
    handoffs = relay.read_handoff_stream(store, _WEEKLY_COUNTS_SCHEMA).withColumn(
        "end", to_utc_midnight(col("week"))
    )
    heartbeats = handoffs.filter("song IS NULL")
    watermarked = handoffs.withWatermark("end", "0 seconds").union(
        heartbeats.withWatermark("end", "0 seconds")
    )
    windows = watermarked.groupBy(*SONG_PERFORMER_KEY, "end").agg(
        *(F.sum(name).alias(name) for name in BUCKET_COUNTS)
    )

    def publish(closed_windows: DataFrame) -> None:
        previous_cutoff = _get_settled_until(final_store)
        shares = final_store.append(
            SETTLED_SHARES, _compute_shares_after(closed_windows, previous_cutoff)
        )
        final_store.notes["settled_until"] = (
            shares.agg(F.max("week")).first()[0] or previous_cutoff
        ).isoformat()

    return fold_into(windows, final_store, publish, every)


def _compute_shares_after(counts: DataFrame, cutoff: date) -> DataFrame:
    windows = counts.withColumn("week", to_utc_date("end")).filter(
        isnotnull("song") & (col("week") > cutoff)
    )
    return with_bucket_shares(windows, "post", "n_posts").select(
        *SONG_WEEK, "n_posts", *POST_SHARE_COLUMNS
    )


def _get_final_store(store: TableStore) -> TableStore:
    """Return the second stream's store, which is separate because a store folder allows only one writer."""
    return TableStore(store.spark, f"{store.root}/final")


def _get_settled_until(store: TableStore) -> date:
    return date.fromisoformat(store.notes.get("settled_until", _EPOCH))
