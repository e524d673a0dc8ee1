"""Tests for column expressions against hand-computed cases and pure-Python references.

The posts, titles and malformed responses in this module are synthetic test data.
"""

import json
import unicodedata
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, regexp_extract_all

from peakcast.functions import (
    arrays,
    dates,
    lyrics,
    payloads,
    posts,
    text,
    tiers,
    titles,
)
from peakcast.functions.numbers import finite
from peakcast.functions.stems import SuffixRule, stem_words
from tests.support import evaluate

# Only use code points that behave the same in every Unicode version in use.
texts = st.lists(
    st.text(
        st.characters(max_codepoint=0x52F) | st.sampled_from("ḝỹÅ≠한が😀"), max_size=20
    ),
    min_size=30,
)


def assert_outputs(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function(F.col("text")), cases))) == cases


def test_parse_week_accepts_two_and_four_digit_years(spark):
    cases = {
        "1/5/2019": date(2019, 1, 5),
        "01/05/19": date(2019, 1, 5),
        "1/5/68": date(2068, 1, 5),
        "1/5/69": date(1969, 1, 5),
        "2/29/00": date(2000, 2, 29),
        "1/1/1900": date(1900, 1, 1),
    }
    assert_outputs(spark, dates.parse_week, cases)


def test_parse_week_returns_null_for_invalid_input(spark):
    invalid_dates = [
        None,
        "",
        "2019-01-05",
        "2/30/2018",
        "13/1/2018",
        "0/1/2018",
        "1/5/019",
        "12/31/1899",
        "2/29/1900",
    ]
    assert_outputs(
        spark,
        dates.parse_week,
        dict.fromkeys(
            [*invalid_dates, " 1/5/19", "1/5/19\n", "１/5/19", "001/5/19", "1/5/0019"]
        ),
    )


def test_to_utc_date_uses_utc_day_boundaries(spark):
    cases = {
        "2020-01-03T23:59:59.999999Z": date(2020, 1, 3),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_outputs(spark, lambda col: dates.to_utc_date(col.cast("timestamp")), cases)


def test_lookback_weeks_are_next_two_saturdays_strictly_after_date(spark):
    cases = {
        "2020-01-03": [date(2020, 1, 4), date(2020, 1, 11)],
        "2020-01-04": [date(2020, 1, 11), date(2020, 1, 18)],
    }
    assert_outputs(spark, lambda day: dates.get_lookback_weeks(day.cast("date")), cases)


def test_strip_featured_removes_featured_artist_credits(spark):
    cases = {
        "Glow (feat. Ana) - Remix": "Glow",
        "Glow (with Ana)\nLive": "Glow",
        "Glow (Feat. Ana)": "Glow (Feat. Ana)",
        "Glow (feat. Ana": "Glow (feat. Ana",
        "Glow (feat.\nAna) (with Bo)": "Glow (feat.\nAna)",
        "\N{NO-BREAK SPACE}Glow\N{IDEOGRAPHIC SPACE}": "Glow",
        None: None,
    }
    assert_outputs(spark, titles.strip_featured, cases)
    assert_outputs(
        spark,
        lambda title: titles.strip_featured(title, ["feat"]),
        {"Glow (with Ana)": "Glow (with Ana)"},
    )


def test_normalize_title_matches_chart_formatting(spark):
    cases = {
        "  don’t  STOP (remix) a–ha": "Don't Stop (Remix) A-ha",
        "( a ((b c(d": "( A ((b C(d",
        "ÉTÉ\tǆungla\N{NO-BREAK SPACE}“x”": 'Été ǅungla "x"',
        "4EVER—now": "4ever—now",
        " \n": "",
        None: None,
    }
    assert_outputs(spark, titles.normalize_title, cases)


def test_split_artists_splits_at_leftmost_separator(spark):
    cases = {
        "Ana Featuring DJ Bo & Cy, Di": ["Ana", "Dj Bo", "Cy", "Di"],
        "Lil Ana X Featuring Bo": ["Lil Ana", "Featuring Bo"],
        "Ana featuring Bo": ["Ana Featuring Bo"],
        "Ana, , Ana, ": ["Ana", "", "Ana", ""],
    }
    assert_outputs(spark, titles.split_artists, cases)


@given(texts)
def test_fold_accents_matches_nfd_decomposition(spark, samples):
    expected = [
        "".join(filter(str.isascii, unicodedata.normalize("NFD", sample)))
        for sample in samples
    ]
    assert evaluate(spark, text.fold_accents(F.col("text")), samples) == expected


def test_remove_marks_strips_diacritics_and_keeps_non_latin_scripts(spark):
    assert_outputs(
        spark,
        text.remove_marks,
        {"Renée Sø": "Renee Sø", "Ёлка が": "Елка か", "": "", None: None},
    )


def test_strip_space_trims_only_unicode_whitespace(spark):
    assert_outputs(
        spark,
        text.strip_space,
        {
            "\x85\N{THIN SPACE} a b\r\n": "a b",
            "\x1fa\N{ZERO WIDTH SPACE}": "\x1fa\N{ZERO WIDTH SPACE}",
        },
    )


def test_clean_post_removes_urls_and_mentions_but_keeps_whitespace(spark):
    cases = {
        "LOVE it @bo #Glow https://t.example/a": "love it  glow ",
        "awww.nice a@b.example @ # ##x#y": "a a @ # #x#y",
        "#@bo @http://x\N{IDEOGRAPHIC SPACE}end": "# @\N{IDEOGRAPHIC SPACE}end",
        None: None,
    }
    assert_outputs(spark, posts.clean_post, cases)


def test_remove_song_mentions_matches_inside_words(spark):
    cases = {"glow - ana": "", "glowing so-so": "ing soso", "aglowna!": "!"}
    assert_outputs(
        spark,
        lambda post: posts.remove_song_mentions(post, lit("Glow"), lit("Ana")),
        cases,
    )


def test_keywords_are_alphanumeric_tokens(spark):
    assert_outputs(
        spark,
        posts.keywords,
        {"Don't STOP_24/7, stop Zoé": ["don", "t", "stop", "24", "7", "zoé"], "?!": []},
    )


def test_remove_section_headers_does_not_match_across_newlines(spark):
    cases = {
        "[Chorus]\nla [x2] la": "\nla  la",
        "[open\nclosed]": "[open\nclosed]",
        "[[a]b]": "b]",
        "[a\rb]": "",
    }
    assert_outputs(spark, lyrics.remove_section_headers, cases)


@given(
    st.lists(
        st.text(
            "ab \t\n\r\v\f\x1c\x1d\x1e\x1f\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
        ),
        min_size=30,
    )
)
def test_split_lines_matches_python_splitlines(spark, samples):
    expected = [list(filter(None, sample.splitlines())) for sample in samples]
    assert evaluate(spark, lyrics.split_lines(F.col("text")), samples) == expected


def test_lyric_words_keeps_tokens_of_four_to_fifteen_characters(spark):
    cases = {
        "The NIGHT's naïve truck2stop so-long": [
            "night",
            "naïve",
            "truck",
            "stop",
            "long",
        ],
        "_hidden snake_case": ["snake_case"],
        f"{'a' * 15} {'b' * 16}": ["a" * 15],
    }
    assert_outputs(spark, lyrics.lyric_words, cases)


def test_stem_words_applies_first_matching_rule_once_per_step(spark):
    rules = [
        SuffixRule(step=2, rule_id=1, suffix="ing", replacement="", min_stem=3),
        SuffixRule(step=1, rule_id=3, suffix="s", replacement="", min_stem=3),
        SuffixRule(step=1, rule_id=2, suffix="ss", replacement="ss", min_stem=1),
        SuffixRule(step=3, rule_id=4, suffix=".*", replacement="$1", min_stem=0),
    ]
    cases = {
        "kiss": "kiss",
        "gas": "gas",
        "sings": "sing",
        "singings": "sing",
        "bringinging": "bringing",
        "é.*": "é$1",
    }
    assert_outputs(spark, lambda word: stem_words(array(word), rules)[0], cases)


def test_tier_boundary_values(spark):
    positions = [0, 1, 2, 5, 6, 15, 16, 30, 31, 50, 51, 75, 76, 100, 101]
    expected = [-1, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, -1]
    assert_outputs(
        spark,
        lambda p: tiers.peak_tier(p.cast("int")),
        {**dict(zip(map(str, positions), expected)), None: -1},
    )
    assert_outputs(
        spark, lambda p: tiers.peak_tier(p.cast("int"), unranked=6), {"101": 6, None: 6}
    )
    assert_outputs(
        spark,
        lambda tier: tiers.tier_name(tier.cast("int")),
        {"-1": None, "0": "Top 1", "6": "Top 100"},
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    cases = {"1.5": 1.5, "NaN": None, "Infinity": None, "-Infinity": None, None: None}
    assert_outputs(spark, lambda number: finite(number.cast("double")), cases)


@given(st.lists(st.text("abc", max_size=12), min_size=30))
def test_term_counts_are_computed_per_row(spark, samples):
    counts = evaluate(
        spark, arrays.term_counts(regexp_extract_all("text", lit("."), 0)), samples
    )
    assert [dict(pairs) for pairs in counts] == [Counter(sample) for sample in samples]


def test_is_json_array_validates_entire_payload(spark):
    valid_payloads = [
        "[]",
        " \n[null] ",
        '[{"a": [1, {"b": "]"}]}]',
        '[{"twice": 1, "twice": 2}]',
    ]
    invalid_payloads = [
        None,
        "",
        "{}",
        "7",
        '"[]"',
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
    ]
    cases = dict.fromkeys(valid_payloads, True) | dict.fromkeys(invalid_payloads, False)
    assert_outputs(spark, payloads.is_json_array, cases)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "double",
            {
                "0.25": 0.25,
                "7": 7.0,
                "-1e-3": -0.001,
                '"0.5"': None,
                "true": None,
                "[1]": None,
                "null": None,
            },
        ),
        (
            "int",
            {
                "4": 4,
                "-2147483648": -(2**31),
                "2147483648": None,
                "4.0": None,
                "4e0": None,
                '"4"': None,
            },
        ),
    ],
)
def test_parse_first_record_requires_json_number_of_declared_type(spark, kind, values):
    cases = {
        f'[{{"F": 1, "f": {literal}, "next": 3}}, {{"f": 2}}]': (value, 3)
        for literal, value in values.items()
    }
    cases |= {
        json.dumps([first, {"f": 2}]): None for first in (None, [{"f": 1}], '{"f": 1}')
    }
    assert_outputs(
        spark,
        lambda payload: payloads.parse_first_record(payload, f"f {kind}, next int"),
        cases,
    )
