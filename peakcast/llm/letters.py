"""Tokenize text in any script into words made of letters."""

from __future__ import annotations

import numpy as np
import regex

from peakcast.llm.texts import Texts, Words, to_binary_array

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
# Letters, combining marks (accents and vowel signs), and the zero-width joiners used in Persian and Indic words.
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\u200C\u200D]"
# Chinese and Japanese are written without spaces, and one character carries about as much information as a short word.
_SINGLE_CHAR_WORD_PATTERN = r"(?=\p{L})[\p{Han}\p{Hiragana}\p{Katakana}]"


def tokenize_letter_runs(texts: Texts) -> Words:
    """Return the spans of consecutive letters and combining marks. Each Han or kana character is a separate token."""
    codes = texts.codes.copy()
    non_ascii_positions = np.flatnonzero(codes >= 0x80)
    is_char_start = (codes[non_ascii_positions] >= 0xC0) | (
        np.diff(non_ascii_positions, prepend=-2) > 1
    )
    offsets = np.append(np.flatnonzero(is_char_start), len(non_ascii_positions))
    chars = to_binary_array(
        codes[non_ascii_positions].tobytes(), offsets
    ).dictionary_encode()
    distinct_chars = [
        char.decode(errors="replace") for char in chars.dictionary.to_pylist()
    ]

    def match_chars(pattern: str) -> np.ndarray:
        fullmatch = regex.compile(pattern).fullmatch
        return np.array([bool(fullmatch(char)) for char in distinct_chars], bool)[
            chars.indices.to_numpy()
        ]

    codes[
        non_ascii_positions[
            np.repeat(~match_chars(_WORD_CHAR_PATTERN), np.diff(offsets))
        ]
    ] = ord(" ")
    single_char_indices = np.flatnonzero(match_chars(_SINGLE_CHAR_WORD_PATTERN))
    split_points = np.union1d(
        non_ascii_positions[offsets[single_char_indices]],
        non_ascii_positions[offsets[single_char_indices + 1] - 1] + 1,
    )

    runs = Texts(codes.tobytes(), texts.offsets).words(_ASCII_NON_LETTERS)
    run_indices = np.searchsorted(runs.starts, split_points, "right") - 1
    is_inside_run = (runs.starts[run_indices] < split_points) & (
        split_points < runs.ends[run_indices]
    )
    starts = np.insert(
        runs.starts, run_indices[is_inside_run] + 1, split_points[is_inside_run]
    )
    ends = np.insert(runs.ends, run_indices[is_inside_run], split_points[is_inside_run])
    return Words(
        runs.data,
        _ASCII_NON_LETTERS,
        starts,
        ends,
        np.searchsorted(starts, texts.offsets),
    )
