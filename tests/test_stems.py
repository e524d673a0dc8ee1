"""Tests for the prefilter that selects which words the suffix rules are applied to."""

from pyspark.sql.functions import array, concat, lit

from peakcast.functions import stems
from tests.support import evaluate

RULES = [
    stems.SuffixRule(1, 1, "s", "", 0),
    stems.SuffixRule(2, 2, "ing", "", 3),
    stems.SuffixRule(2, 3, "é😀", "e", 0),
]


def test_word_without_candidate_suffix_skips_all_stemming_steps(spark, monkeypatch):
    monkeypatch.setattr(
        stems, "_apply_first_fitting", lambda rules: lambda word: concat(word, lit("+"))
    )
    marked_col = stems.stem_words(array("text"), RULES)[0]
    assert evaluate(spark, marked_col, ["glow", "glows", "song", "g", ""]) == [
        "glow",
        "glows++",
        "song++",
        "g",
        "",
    ]


def test_suffixes_of_any_length_match(spark):
    words = ["glowings", "s", "é😀", "glow", "", None]
    assert evaluate(spark, stems.stem_words(array("text"), RULES)[0], words) == [
        "glow",
        "",
        "e",
        "glow",
        "",
        None,
    ]
    appended_col = stems.stem_words(
        array("text"), [stems.SuffixRule(1, 1, "", "x", 0)]
    )[0]
    assert evaluate(spark, appended_col, ["glow", "", None]) == ["glowx", "x", None]
