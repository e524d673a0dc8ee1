"""Cleaning and tokenization of lyric pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lower, regexp_extract_all, regexp_replace

# Pages whose title contains any of these terms are not songs.
NON_SONG_TERMS = (
    "tracklist",
    "track list",
    "album art",
    "liner notes",
    "booklet",
    "credits",
    "interview",
    "skit",
    "instrumental",
    "setlist",
)
MIN_WORD_LENGTH = 4
MAX_WORD_LENGTH = 15

_SECTION_HEADER_PATTERN = r"\[[^\]\n]*\]"
# In Java regexes, \v matches line feed, vertical tab, form feed, carriage return, U+0085, U+2028 and U+2029.
_LINE_PATTERN = r"[^\v\x1C-\x1E]+"
_LONG_WORD_PATTERN = rf"[\p{{L}}_]{{{MIN_WORD_LENGTH},}}"


def is_song_title(title: Column) -> Column:
    """Check whether a page title refers to a song rather than a track list, interview or other non-song page."""
    return ~lower(title).rlike("|".join(NON_SONG_TERMS))


def remove_section_headers(lyrics: Column) -> Column:
    """Remove bracketed section headers such as ``[Chorus]``."""
    return regexp_replace(lyrics, _SECTION_HEADER_PATTERN, "")


def split_lines(lyrics: Column) -> Column:
    """Split text on any line separator and return the non-empty lines, untrimmed and in order."""
    return regexp_extract_all(lyrics, lit(_LINE_PATTERN), 0)


def normalize_lyrics(lyrics: Column) -> Column:
    """Lowercase text and replace non-ASCII characters other than letters with spaces. ``lyric_words`` is unaffected."""
    return regexp_replace(lower(lyrics), r"[^\p{ASCII}\p{L}]", " ")


def lyric_words(lyrics: Column) -> Column:
    """Extract lowercase tokens of 4 to 15 letters or underscores that start with a letter, preserving order."""
    tokens = regexp_extract_all(lower(lyrics), lit(_LONG_WORD_PATTERN), 0)
    return F.filter(
        tokens,
        lambda token: (length(token) <= MAX_WORD_LENGTH) & ~token.startswith("_"),
    )
