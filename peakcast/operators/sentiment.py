"""Text sentiment scoring, and per-song shares of positive, neutral and negative texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lower,
    transform,
)

from peakcast.columns import SONG_PERFORMER_KEY, POST_SHARE_COLUMNS, SENTIMENT_BUCKETS
from peakcast.functions.dates import to_utc_date, get_lookback_weeks
from peakcast.functions.sentiment import (
    LEXICON_KINDS,
    batch_compound_score,
    compound_score,
    sentiment_bucket,
    tokenize_for_sentiment,
)
from peakcast.operators.keywords import mentions_before_week
from peakcast.operators.lookup import MAX_INLINE_WORDS, map_words
from peakcast.operators.lyrics import filter_language, lyric_lines
from peakcast.operators.posts import (
    SONG_WEEK,
    match_all_song_posts,
    cap_posts,
    fetch_texts,
    extract_opinions,
)
from peakcast.sources.scratch import materialize

BUCKET_COUNTS = tuple(f"n_{bucket}" for bucket in SENTIMENT_BUCKETS)

Method = Literal["by_row", "by_batch"]


def score_sentiment(
    texts: DataFrame, lexicon: DataFrame, column: str = "text", how: Method = "by_row"
) -> DataFrame:
    """Add each text's ``compound`` score and sentiment ``bucket``. Texts with no lexicon words are neutral.

    Rows are scored independently, so no shuffle is needed unless the lexicon is very large. Both methods give the
    same scores: ``by_row`` needs no Python workers, and ``by_batch`` is faster on large inputs.
    """
    entries = lexicon.selectExpr(
        "token",
        *(f"IF(kind = '{kind}', value, NULL) AS {kind}" for kind in LEXICON_KINDS),
    )
    text = col(column)
    tokens = col("_tokens")
    words = col("_words")
    bucket = sentiment_bucket(col("compound"))
    if (
        how == "by_batch"
        and len(lexicon_rows := entries.limit(MAX_INLINE_WORDS + 1).collect())
        <= MAX_INLINE_WORDS
    ):
        return texts.withColumn(
            "compound", batch_compound_score(text, lexicon_rows)
        ).withColumn("bucket", bucket)
    lowercase_tokens = transform(tokens, lambda token: lower(token))
    tokenized = texts.withColumn("_tokens", tokenize_for_sentiment(text)).withColumn(
        "_words", lowercase_tokens
    )
    with_entries = map_words(
        tokenized, words, entries, lambda _, entry: entry, "_entries"
    )
    scored = with_entries.withColumn(
        "compound", compound_score(text, tokens, words, col("_entries"))
    )
    return scored.withColumn("bucket", bucket).drop("_tokens", "_words", "_entries")


def count_buckets(scored: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count the positive, neutral and negative texts per key."""
    counts = (
        expr(f"count_if(bucket = '{bucket}') AS n_{bucket}")
        for bucket in SENTIMENT_BUCKETS
    )
    return scored.groupBy(*keys).agg(*counts)


def with_bucket_shares(counts: DataFrame, prefix: str, total_col: str) -> DataFrame:
    """Add the sum of the bucket counts as ``total_col``, and each bucket's percentage (0 if there are no texts)."""
    shares = (
        f"coalesce(try_divide(n_{bucket}, {total_col}) * 100, 0) AS {prefix}_{bucket}"
        for bucket in SENTIMENT_BUCKETS
    )
    return counts.withColumn(total_col, expr(" + ".join(BUCKET_COUNTS))).selectExpr(
        "*", *shares
    )


def lyric_sentiment(
    pages: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("lyric_id",)
) -> DataFrame:
    """Compute each lyric's line count and its percentages of positive, neutral and negative lines.

    Repeated lines are scored once and weighted by their number of occurrences.
    """
    lines = lyric_lines(
        pages.select(*keys, "lyrics"), keep_empty_pages=True, count_repeats=True
    )
    weighted_counts = (
        expr(f"sum(IF(bucket = '{bucket}', n_sung, 0)) AS n_{bucket}")
        for bucket in SENTIMENT_BUCKETS
    )
    counts = (
        score_sentiment(lines, lexicon, "line", "by_batch")
        .groupBy(*keys)
        .agg(*weighted_counts)
        .fillna(0, BUCKET_COUNTS)
    )
    return with_bucket_shares(counts, "lyric", "n_lines").drop(*BUCKET_COUNTS)


def opinion_shares(opinions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the opinion count and sentiment percentages for each title, credit and week that has opinions."""
    counts = count_buckets(
        score_sentiment(opinions, lexicon, "opinion", "by_batch"), SONG_WEEK
    )
    return with_bucket_shares(counts, "post", "n_posts").drop(*BUCKET_COUNTS)


def post_sentiment(
    songs: DataFrame, opinions: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return ``opinion_shares`` keyed by ``song_id``, with zeros for songs that have no opinions."""
    shares = songs.join(opinion_shares(opinions, lexicon), list(SONG_WEEK), "left")
    return shares.select("song_id", "n_posts", *POST_SHARE_COLUMNS).fillna(0)


def keyword_post_sentiment(
    song_weeks: DataFrame, posts: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the sentiment of the posts that mention each song, per title, credit and week.

    ``song_weeks`` must be materialized and distinct. ``n_found`` counts the matching posts in the preceding two weeks,
    and ``n_feed`` counts those that were not fetched by a search. The shares are based on the English opinions among
    the 100 most recent posts, and are 0 if there are none.
    """
    flagged_posts = posts.withColumn("is_feed", isnull("query"))
    post_columns = ("post_id", "ts", "is_feed")
    mentions = materialize(
        mentions_before_week(
            song_weeks, flagged_posts, keys=SONG_WEEK, post_columns=post_columns
        )
    )
    counts = mentions.groupBy(*SONG_WEEK).agg(
        count("*").alias("n_found"), count_if("is_feed").alias("n_feed")
    )
    shares = opinion_shares(
        extract_opinions(fetch_texts(cap_posts(mentions), filter_language(posts))),
        lexicon,
    )
    return (
        song_weeks.join(counts, list(SONG_WEEK), "left")
        .join(shares, list(SONG_WEEK), "left")
        .fillna(0)
    )


def score_song_posts(
    songs: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    times: Sequence[str] = ("ts",),
) -> DataFrame:
    """Return the ``times`` columns and bucket of each English opinion about the distinct ``songs``, once per post.

    Rows are deduplicated after scoring to avoid shuffling the post texts.
    """
    opinions = extract_opinions(
        match_all_song_posts(songs, filter_language(posts), times)
    )
    return (
        score_sentiment(opinions, lexicon, "opinion")
        .select(*SONG_PERFORMER_KEY, "post_id", *times, "bucket")
        .distinct()
    )


def count_buckets_by_week(scored_posts: DataFrame) -> DataFrame:
    """Count each song's scored posts per bucket over the 14 days before each Saturday."""
    return count_buckets(
        scored_posts.withColumn("week", explode(get_lookback_weeks(to_utc_date("ts")))),
        SONG_WEEK,
    )


def weekly_post_sentiment(
    songs: DataFrame, posts: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute sentiment shares of all opinions on each of the distinct ``songs`` in the 14 days before each Saturday."""
    counts = count_buckets_by_week(score_song_posts(songs, posts, lexicon))
    return with_bucket_shares(counts, "post", "n_posts").drop(*BUCKET_COUNTS)
