"""The songs tracked by a sentiment stream, updated incrementally as new charts arrive.

Posts about a song start before it first charts, and those are the posts used to score its debut. The stream therefore
retains the English posts for all search queries, and backfills a song's scores when it first appears on a chart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from peakcast.columns import SONG_PERFORMER_KEY
from peakcast.inputs import Inputs
from peakcast.operators.bitmaps import build_bitmap_filter
from peakcast.operators.charts import charted_songs, valid_entries
from peakcast.operators.lyrics import filter_language
from peakcast.operators.posts import with_post_query
from peakcast.operators.sentiment import score_song_posts
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore
from peakcast.streaming.lookups import get_unprocessed_inputs

WATCHED_SONGS = "watched_songs"
SEARCHED_POSTS = "searched_posts"

# Maximum number of search queries pushed down as an IN filter on the stored posts, whose files are sorted by query.
MAX_PUSHED_SEARCHES = 1_000


@dataclass(frozen=True)
class Watchlist:
    """Tracks every title and performer from a valid chart row in ``inputs``, even if that row is corrected later.

    New chart files take effect in the next micro-batch. Given the same files, a stream eventually scores the same
    posts, regardless of the order in which charts and posts arrive.
    """

    inputs: Inputs

    def score(
        self, store: TableStore, batch_df: DataFrame, lexicon: DataFrame
    ) -> DataFrame:
        """Score ``batch_df`` for all songs and backfill earlier posts for new songs. Call inside a store update."""
        new_inputs = get_unprocessed_inputs(
            store, WATCHED_SONGS, self.inputs, ["chart_entries"]
        )
        new_songs = (
            None
            if new_inputs is None
            else _insert_watched_songs(store, new_inputs.table("chart_entries"))
        )
        earlier_posts = store.read(SEARCHED_POSTS) if SEARCHED_POSTS in store else None
        searched_posts = (
            filter_language(batch_df)
            .filter("query IS NOT NULL")
            .select("query", "post_id", "ts", "lang", "text")
        )
        appended_posts = store.append(SEARCHED_POSTS, searched_posts, order=["query"])
        scored = score_song_posts(store.read(WATCHED_SONGS), appended_posts, lexicon)
        if new_songs is None or earlier_posts is None:
            return scored
        return scored.union(
            score_song_posts(
                new_songs, _prefilter_posts(earlier_posts, new_songs), lexicon
            )
        )


def _insert_watched_songs(store: TableStore, entries: DataFrame) -> DataFrame:
    return store.insert_new(
        WATCHED_SONGS,
        materialize(charted_songs(valid_entries(entries))),
        SONG_PERFORMER_KEY,
    )


def _prefilter_posts(posts: DataFrame, songs: DataFrame) -> DataFrame:
    """Filter out all or most posts about other songs at scan time, to avoid shuffling their text."""
    queries_df = with_post_query(songs).select("query")
    query_values = [
        query for (query,) in queries_df.limit(MAX_PUSHED_SEARCHES + 1).collect()
    ]
    if len(query_values) <= MAX_PUSHED_SEARCHES:
        return posts.filter(col("query").isin(query_values))
    return posts.filter(
        build_bitmap_filter(queries_df.select(xxhash64("query")))(xxhash64("query"))
    )
