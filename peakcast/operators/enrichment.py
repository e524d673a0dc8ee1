"""Enrich training songs and scoring candidates with lyric and post sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from peakcast.columns import (
    SONG_PERFORMER_KEY,
    LYRIC_SHARE_COLUMNS,
    POST_SHARE_COLUMNS,
    RUN_KEY,
    SENTIMENT_BUCKETS,
    TRACK_FEATURES,
)
from peakcast.operators.joins import lookup_join
from peakcast.operators.lyrics import filter_language, find_pages
from peakcast.operators.posts import (
    SONG_WEEK,
    PostSearch,
    newest_posts,
    extract_opinions,
)
from peakcast.operators.ranking import max_group_size, number_rows
from peakcast.operators.sentiment import lyric_sentiment, opinion_shares
from peakcast.sources.scratch import materialize

_SONG_SUMMARY_COLUMNS = (
    "song_id",
    "week",
    *SONG_PERFORMER_KEY,
    "peak_position",
    "weeks_on_chart",
    "debut_position",
)


class EnglishFilter:
    """Filter texts to English. This base implementation relies on their language tags."""

    def lyrics(self, texts: DataFrame, key: str) -> DataFrame:
        """Return the English rows. The input must have a ``lyrics`` column and a unique ``key``."""
        return filter_language(texts)

    def posts(self, song_posts: DataFrame) -> DataFrame:
        """Return the English rows. The input must have ``post_id`` and ``clean_text`` columns."""
        return filter_language(song_posts)


TAG_ENGLISH_FILTER = EnglishFilter()


def find_english_opinions(
    songs: DataFrame,
    posts: DataFrame,
    english_filter: EnglishFilter = TAG_ENGLISH_FILTER,
    on_the_day: bool = False,
    search: PostSearch = newest_posts,
) -> DataFrame:
    """Return the English opinions in each song's 100 latest posts from ``search``. The cap applies before filtering."""
    return extract_opinions(english_filter.posts(search(songs, posts, on_the_day)))


def drop_unscored(shares: DataFrame, prefix: str) -> DataFrame:
    """Drop rows whose three ``lyric`` or ``post`` shares are all 0, which means they had no text to score."""
    return shares.filter(
        " + ".join(f"{prefix}_{bucket}" for bucket in SENTIMENT_BUCKETS) + " > 0"
    )


def join_sentiment(
    english_lyrics: DataFrame, post_shares: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the lyric and post sentiment shares for each ``song_id`` that has both."""
    lyric_shares = drop_unscored(
        lyric_sentiment(english_lyrics, lexicon, ["song_id"]), "lyric"
    )
    return lyric_shares.join(drop_unscored(post_shares, "post"), "song_id")


def enrich_songs(
    songs: DataFrame,
    curated_songs: DataFrame,
    post_shares: DataFrame,
    lexicon: DataFrame,
    english_filter: EnglishFilter = TAG_ENGLISH_FILTER,
) -> DataFrame:
    """Return the summary, track features and six sentiment shares of curated songs with English lyrics and posts."""
    shares = join_sentiment(
        english_filter.lyrics(curated_songs, "song_id"), post_shares, lexicon
    )
    return songs.join(shares, "song_id").select(
        *_SONG_SUMMARY_COLUMNS,
        *TRACK_FEATURES,
        *LYRIC_SHARE_COLUMNS,
        *POST_SHARE_COLUMNS,
    )


def topic_corpus(curated_songs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the lyrics of the enriched songs as the training corpus for the topic model."""
    return curated_songs.join(enriched, "song_id", "left_semi").select(
        "week", *SONG_PERFORMER_KEY, "song_id", "lyrics"
    )


def compute_lyric_shares(english_pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the three lyric sentiment shares for each ``lyric_id`` with at least one line to score."""
    return drop_unscored(lyric_sentiment(english_pages, lexicon), "lyric").drop(
        "n_lines"
    )


def add_post_shares(
    candidates: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    english_filter: EnglishFilter = TAG_ENGLISH_FILTER,
    on_the_day: bool = False,
    search: PostSearch = newest_posts,
) -> DataFrame:
    """Add ``n_posts`` and the post shares to candidates with recent opinions, and drop the other candidates.

    ``ordinal`` is renumbered per source and run. With ``on_the_day``, posts fetched after a candidate's week are
    excluded.
    """
    candidates = materialize(candidates)
    run_keys = ["source", *RUN_KEY]
    shares = opinion_shares(
        find_english_opinions(candidates, posts, english_filter, on_the_day, search),
        lexicon,
    )
    enriched = lookup_join(candidates, shares, SONG_WEEK)
    return number_rows(
        enriched, run_keys, ["ordinal"], "ordinal", max_group_size(candidates, run_keys)
    )


def add_lyric_shares(
    candidates: DataFrame,
    pages: DataFrame,
    lexicon: DataFrame,
    english_filter: EnglishFilter = TAG_ENGLISH_FILTER,
    page_links: DataFrame | None = None,
) -> DataFrame:
    """Add the page id, language tag and three lyric shares to candidates with English lyrics, and drop the others.

    Each song is looked up once and each page is scored once, regardless of how many weeks and charts reference them.
    A charted candidate falls back to its song's entry in ``page_links``.
    """
    candidates = materialize(candidates)
    join_keys = list(SONG_PERFORMER_KEY)
    songs = candidates.select(*join_keys)
    links = page_links and page_links.withColumnRenamed("song_id", "chart_song_id")
    if links is not None:
        # Wrap the id in a struct to make the join null-safe, since uncharted candidates have a null id.
        candidates = candidates.withColumn("_link", struct("chart_song_id"))
        join_keys = [*join_keys, "_link"]
        songs = candidates.select(*join_keys, "chart_song_id")
    matched_songs = materialize(
        find_pages(songs.distinct(), pages, links).drop("chart_song_id")
    )
    matched_pages = pages.join(
        matched_songs.select("lyric_id").distinct(), "lyric_id", "left_semi"
    )
    shares = lookup_join(
        matched_songs,
        compute_lyric_shares(english_filter.lyrics(matched_pages, "lyric_id"), lexicon),
        ["lyric_id"],
    )
    return lookup_join(candidates, shares, join_keys).drop("_link")
