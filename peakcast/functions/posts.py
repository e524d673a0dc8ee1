"""Cleaning and tokenization of social media posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from peakcast.functions.text import NON_WHITESPACE_PATTERN, strip_space

# Post markup patterns. Each matches up to the next whitespace character.
_LINK = rf"(?:www\.|https?://){NON_WHITESPACE_PATTERN}+"
_MENTION = rf"@{NON_WHITESPACE_PATTERN}+"
_HASHTAG = rf"#({NON_WHITESPACE_PATTERN}+)"

_KEYWORD_PATTERN = r"[\p{L}\p{Nd}]+"


def clean_post(text: Column) -> Column:
    """Lowercase a post, remove links, then @mentions, and strip the ``#`` from hashtags. Whitespace is preserved."""
    cleaned = lower(text)
    # Guard each regex with a much cheaper substring check, since most posts do not contain that kind of markup.
    for has_marker, pattern, replacement in (
        (text.contains("://") | text.contains("w.") | text.contains("W."), _LINK, ""),
        (text.contains("@"), _MENTION, ""),
        (text.contains("#"), _HASHTAG, "$1"),
    ):
        cleaned = when(
            has_marker, regexp_replace(cleaned, pattern, replacement)
        ).otherwise(cleaned)
    return cleaned


def remove_song_mentions(clean_text: Column, song: Column, performer: Column) -> Column:
    """Remove the song title, performer and all hyphens from a cleaned post, so the title cannot bias its sentiment."""
    remaining_text = replace(replace(clean_text, lower(song)), lower(performer))
    return strip_space(replace(remaining_text, lit("-")))


def tokens(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(_KEYWORD_PATTERN), 0)


def keywords(text: Column) -> Column:
    """Return the distinct ``tokens`` of a text."""
    return array_distinct(tokens(text))
