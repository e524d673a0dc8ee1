"""Column functions for handling Unicode whitespace and accents."""

from __future__ import annotations

import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, pandas_udf, regexp_replace, translate

# Java regex character classes for Unicode whitespace and its complement.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"

# Python also treats the separators U+001C to U+001F as whitespace; Unicode does not.
_WHITESPACE_CHARS = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)
NON_ASCII_WHITESPACE = "".join(char for char in _WHITESPACE_CHARS if not char.isascii())


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def has_letter(text: Column) -> Column:
    """Check whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def fold_accents(text: Column) -> Column:
    """Decompose the text (NFD) and drop non-ASCII characters: ``Renée Sø`` becomes ``Renee S``."""
    accented_chars, ascii_chars = _build_ascii_folding_table()
    return regexp_replace(
        translate(text, accented_chars, ascii_chars), r"\P{ASCII}", ""
    )


def remove_marks(text: Column) -> Column:
    """Decompose the text (NFD) and remove non-spacing marks, preserving non-Latin letters.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF and cannot be called inside a higher-order
    function.
    """

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return regexp_replace(decompose(text), r"\p{Mn}", "")


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Return the characters whose decomposition starts with an ASCII character, and their ASCII replacements.

    All such characters are in the Basic Multilingual Plane, and no decomposition contains a second ASCII character.
    """
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x10000))
    }
    ascii_mapping = {char: base for char, base in base_chars.items() if base.isascii()}
    return "".join(ascii_mapping), "".join(ascii_mapping.values())
