"""Normalization of song titles and artist credits for matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from peakcast.functions.posts import tokens
from peakcast.functions.text import (
    WHITESPACE_PATTERN,
    fold_accents,
    remove_marks,
    strip_space,
)

# Words that start a parenthesized featured-artist credit in a catalog title.
FEATURED_ARTIST_MARKERS = ("feat", "with")
# Delimiters between artists in a chart credit.
ARTIST_SEPARATORS = (" Featuring ", " & ", " X ", ", ", " Duet With ")
# Maps typographic punctuation to the ASCII equivalents used in charts.
PUNCTUATION_TO_ASCII = {"‘": "'", "’": "'", "´": "'", "“": '"', "”": '"', "–": "-"}


def strip_featured(
    title: Column, markers: Sequence[str] = FEATURED_ARTIST_MARKERS
) -> Column:
    """The title before its first guest credit: ``Glow (feat. Ana) - Remix`` gives ``Glow``. Case matters."""
    featured_pattern = rf"\((?:{'|'.join(markers)})[^\n)]*\)(?s:.*)"
    return strip_space(regexp_replace(title, featured_pattern, ""))


def normalize_title(title: Column) -> Column:
    """Normalize a title to chart format: ASCII punctuation, single spaces and title case.

    If a word starts with a parenthesis, the character after it is capitalized.
    """
    translated = translate(
        title, "".join(PUNCTUATION_TO_ASCII), "".join(PUNCTUATION_TO_ASCII.values())
    )
    collapsed = trim(regexp_replace(translated, f"{WHITESPACE_PATTERN}+", " "))
    # initcap only starts a word after a space, so temporarily insert one after each leading parenthesis. The tab is a
    # safe sentinel because all other tabs have been replaced by this point.
    padded = regexp_replace(collapsed, r"(\A| )\(", "$1(\t ")
    return replace(initcap(padded), lit("\t "))


def split_artist_credit(credit: Column) -> Column:
    """Split a chart credit into artist names, preserving spelling and order."""
    return split(credit, "|".join(ARTIST_SEPARATORS))


def split_artists(credit: Column) -> Column:
    """Split a chart credit into normalized artist names, preserving order."""
    return transform(split_artist_credit(credit), normalize_title)


def make_song_id(song: Column, performer: Column) -> Column:
    """Build a song ID by concatenating the title and credit."""
    return concat(song, performer)


def post_query(song: Column, performer: Column) -> Column:
    """Build the search query for posts about a song."""
    return concat(song, lit(" "), performer)


def track_query(song: Column, performer: Column, artists: Column) -> Column:
    """Build the catalog search query: the title plus the split artists, or the raw credit for a single artist."""
    return post_query(
        song, when(size(artists) > 1, array_join(artists, " ")).otherwise(performer)
    )


def normalize_lookup_key(text: Column) -> Column:
    """Fold a title or credit to lowercase ASCII and trim surrounding whitespace."""
    return strip_space(lower(fold_accents(text)))


def tokenize_normalized(text: Column) -> Column:
    """Tokenize a title or credit in any script into lowercase, unaccented words, keeping duplicates."""
    return tokens(remove_marks(text))
