"""Load lyric pages, match them to songs, and apply editorial corrections."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    when,
)

from peakcast.columns import SONG_PERFORMER_KEY
from peakcast.functions.arrays import evaluate_once, term_counts
from peakcast.functions.lyrics import is_song_title, remove_section_headers, split_lines
from peakcast.functions.titles import (
    normalize_lookup_key,
    tokenize_normalized,
    strip_featured,
)
from peakcast.operators.joins import fill_nulls_from_lookup, lookup_join
from peakcast.operators.ranking import max_group_size, latest_row, number_rows
from peakcast.operators.similarity import MIN_SIMILARITY, similarity_join
from peakcast.sources.scratch import materialize

MAX_LIST_DASHES = 10
PAGE_KEYS = ("title_key", "performer_key")


def load_lyrics(lyric_pages: DataFrame) -> DataFrame:
    """Filter to pages that contain song lyrics and strip their section headers."""
    song_pages = lyric_pages.dropna(subset=[*SONG_PERFORMER_KEY, "lyrics"]).filter(
        is_song_title(col("song"))
    )
    return song_pages.withColumn("lyrics", remove_section_headers(col("lyrics")))


def filter_language(
    texts: DataFrame, lang: str = "en", column: str = "lang"
) -> DataFrame:
    """Keep texts whose tagged or detected language in ``column`` is ``lang``. Unknown languages are dropped."""
    return texts.filter(col(column) == lang)


def find_tracklist_pages(
    pages: DataFrame, max_dashes: int = MAX_LIST_DASHES
) -> DataFrame:
    """Return pages that look like track lists because they contain `` - `` more than ``max_dashes`` times."""
    dash_counts = pages.select(
        "lyric_id",
        *SONG_PERFORMER_KEY,
        regexp_count("lyrics", lit(" - ")).alias("n_hits"),
    )
    return dash_counts.filter(col("n_hits") > max_dashes)


def lyric_lines(
    pages: DataFrame, keep_empty_pages: bool = False, count_repeats: bool = False
) -> DataFrame:
    """Explode pages into one row per non-empty ``line``, with a zero-based ``line_no``.

    With ``keep_empty_pages``, an empty page yields a row with nulls in both columns. With ``count_repeats``, identical
    lines of a page collapse into one row, which has their count in ``n_sung`` and no ``line_no``.
    """
    lines = split_lines(col("lyrics"))
    if count_repeats:
        exploded_lines = (inline_outer if keep_empty_pages else inline)(
            term_counts(lines)
        ).alias("line", "n_sung")
    else:
        exploded_lines = (posexplode_outer if keep_empty_pages else posexplode)(
            lines
        ).alias("line_no", "line")
    return pages.select("*", exploded_lines).drop("lyrics")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest page per title and performer, keyed by ``PAGE_KEYS`` and without the lyrics."""
    keyed_pages = _with_lookup_keys(pages.drop("lyrics")).filter(
        "title_key != '' AND performer_key != ''"
    )
    return latest_row(keyed_pages.drop(*SONG_PERFORMER_KEY), PAGE_KEYS, "lyric_id")


def attach_page(
    songs: DataFrame, page_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join songs to the output of ``latest_pages``, ignoring case, accents and featured artists."""
    return lookup_join(_with_lookup_keys(songs), page_lookup, PAGE_KEYS, how).drop(
        *PAGE_KEYS
    )


def derive_page_keys(songs: DataFrame) -> DataFrame:
    """Return the keys that join each song to the output of ``latest_pages``."""
    return _with_lookup_keys(songs).select(*PAGE_KEYS)


def find_pages(
    songs: DataFrame,
    pages: DataFrame,
    links: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the columns of each song's latest page, excluding the lyrics.

    Unmatched songs fall back to ``links``, a table that maps a column of ``songs`` to a ``lyric_id``.
    """
    if links is None:
        return attach_page(songs, latest_pages(pages), how)
    with_exact_match = attach_page(
        songs, latest_pages(pages.select("lyric_id", *SONG_PERFORMER_KEY)), "left"
    )
    with_fallback = fill_nulls_from_lookup(
        with_exact_match, links, links.drop("lyric_id").columns, "lyric_id"
    )
    return lookup_join(
        with_fallback, pages.drop(*SONG_PERFORMER_KEY, "lyrics"), ["lyric_id"], how
    )


def find_similar_pages(
    songs: DataFrame, pages: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Fuzzy-match the distinct ``songs`` to all pages with a similar title and performer; see ``similarity_join``.

    Case, accents and featured artists in the title are ignored. ``match_rank`` ranks each song's pages from 1 by
    overall similarity, then title similarity, then recency.
    """
    token_cols = (
        tokenize_normalized(strip_featured(col("song"))).alias("title"),
        tokenize_normalized(col("performer")).alias("credit"),
    )
    pairs = similarity_join(
        songs.select(*SONG_PERFORMER_KEY, *token_cols),
        pages.select("lyric_id", *token_cols),
        threshold,
    )
    pairs = materialize(pairs)
    order_by = [desc(name) for name in ("similarity", "title_similarity", "lyric_id")]
    ranked = number_rows(
        pairs,
        SONG_PERFORMER_KEY,
        order_by,
        "match_rank",
        max_group_size(pairs, SONG_PERFORMER_KEY),
    )
    return ranked.withColumn("match_rank", col("match_rank") + 1).drop("similarity")


def attach_lyrics(
    songs: DataFrame, pages: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Left-join each song to its latest page. The page is selected first, so the lyrics are shuffled only once."""
    with_pages = find_pages(songs, pages, links, "left")
    if "lyrics" not in pages.columns:
        return with_pages
    return lookup_join(
        with_pages, pages.select("lyric_id", "lyrics"), ["lyric_id"], "left"
    ).select(*with_pages.columns, "lyrics")


def apply_lyric_fixes(songs: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite each song's lyrics and language with its latest fix, and flag the affected rows in ``is_fixed``."""
    fixes = latest_row(
        edits.filter("action = 'fix' AND lyrics IS NOT NULL"), ["song_id"], "edit_id"
    )
    joined = songs.join(
        fixes.selectExpr("song_id", "lang AS fixed_lang", "lyrics AS fixed_lyrics"),
        "song_id",
        "left",
    )
    is_fixed = isnotnull("fixed_lyrics")
    return joined.withColumns(
        {
            "lang": when(is_fixed, col("fixed_lang")).otherwise(col("lang")),
            "lyrics": coalesce("fixed_lyrics", "lyrics"),
            "is_fixed": is_fixed,
        }
    ).drop("fixed_lang", "fixed_lyrics")


def exclude_songs(songs: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop songs whose title an editor has blocked, regardless of performer."""
    return lookup_join(
        songs,
        edits.filter("action = 'block'").select("song").distinct(),
        ["song"],
        "left_anti",
    )


def drop_missing_lyrics(songs: DataFrame) -> DataFrame:
    """Drop songs with null lyrics. Empty strings are kept."""
    return songs.filter("lyrics IS NOT NULL")


def drop_missing_audio(songs: DataFrame) -> DataFrame:
    """Drop songs with a null duration, which indicates an empty audio row."""
    return songs.filter("duration_ms IS NOT NULL")


def curate_songs(
    songs: DataFrame, pages: DataFrame, edits: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Return the songs that have audio and lyrics and are not blocked, with editorial fixes applied."""
    eligible_songs = exclude_songs(drop_missing_audio(songs), edits)
    curated_songs = drop_missing_lyrics(
        apply_lyric_fixes(attach_lyrics(eligible_songs, pages, links), edits)
    )
    return curated_songs.select(
        "song_id", "week", *SONG_PERFORMER_KEY, "lang", "lyrics", "is_fixed"
    )


def find_songs_by_title(
    songs: DataFrame, titles: DataFrame, count_col: str = "n_lookups"
) -> DataFrame:
    """Return songs whose title exactly matches a ``song`` in ``titles``, with the match count in ``count_col``."""
    return lookup_join(
        songs, titles.groupBy("song").agg(count("*").alias(count_col)), ["song"]
    )


def _with_lookup_keys(df: DataFrame) -> DataFrame:
    title_key = normalize_lookup_key(strip_featured(col("song")))
    performer_key = normalize_lookup_key(col("performer"))
    return df.withColumn("title_key", evaluate_once(title_key)).withColumn(
        "performer_key", evaluate_once(performer_key)
    )
