"""Tests for the pre-check that decides which posts the markup regexes run on."""

from pyspark.sql.functions import col

from peakcast.functions import posts
from tests.support import evaluate

# All posts, links and handles in this module are synthetic.


def test_clean_post_skips_regexes_when_post_has_no_markup(spark, monkeypatch):
    for pattern in ("_LINK", "_MENTION", "_HASHTAG"):
        monkeypatch.setattr(posts, pattern, "(.).*")
    assert evaluate(spark, posts.clean_post(col("text")), ["So Good.", "So #Good"]) == [
        "so good.",
        "s",
    ]


def test_markup_detection_is_case_insensitive(spark):
    texts = [
        "a WWW.X.EXAMPLE b",
        "a wWw.x.example b",
        "a HTTPS://X.EXAMPLE b",
        "#A @Bo #B",
        None,
    ]
    assert evaluate(spark, posts.clean_post(col("text")), texts) == [
        *["a  b"] * 4,
        None,
    ]
