"""Tests for training and batch/streaming scoring with the inverted post index and lyric pages from the repair job."""

from datetime import date

import pytest

from peakcast.cli import main
from peakcast.inputs import PAGE_LINKS, Inputs
from peakcast.jobs import scoring
from peakcast.operators.posts import SONG_WEEK
from peakcast.operators.sentiment import keyword_post_sentiment
from peakcast.periods import Period
from peakcast.plans import sentiment_sql
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore
from peakcast.streaming.shortlists import start_weekly_shortlist
from tests.support import assert_same_rows, connect_duckdb

AUTUMN = Period(date(2020, 9, 1), date(2020, 11, 30))


@pytest.fixture(scope="module")
def models(spark, rough_folder, tmp_path_factory):
    index_dir, models_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("index", "indexed_models")
    )
    main(["merge", "index", rough_folder, index_dir])
    main(["train", rough_folder, models_dir, "--no-holdout", "--post-index", index_dir])
    return TableStore(spark, models_dir)


@pytest.fixture(scope="module")
def linked(spark, rough_folder, tmp_path_factory):
    """Return inputs with synthetic links from every song to one English lyric page, even if it already has a page."""
    inputs = Inputs(spark, rough_folder, str(tmp_path_factory.mktemp("links")))
    lyric_id = (
        inputs.english_pages.filter("length(lyrics) > 200")
        .selectExpr("max(lyric_id)")
        .first()[0]
    )
    with TableStore(spark, inputs.links).update() as store:
        store.write(
            PAGE_LINKS,
            inputs.history.selectExpr("song_id", f"{lyric_id}L AS lyric_id").distinct(),
        )
    return inputs


@pytest.fixture(scope="module")
def batch(spark, models, linked, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("outbox"))
    scoring.shortlist_from_playlists(
        spark, linked.folder, models.root, output_dir, AUTUMN, links=linked.links
    )
    return TableStore(spark, output_dir)


def test_training_computes_sentiment_from_posts_mentioning_each_song(
    models, rough_folder
):
    expected = (
        connect_duckdb(rough_folder)
        .sql(sentiment_sql.MENTION_SENTIMENT)
        .to_arrow_table()
    )
    assert_same_rows(models.read("post_sentiment"), expected)


def test_indexed_scoring_post_counts_match_full_scan(batch, linked):
    scored_df = materialize(
        batch.read(scoring.SCORES).select(*SONG_WEEK, "n_posts").distinct()
    )
    full_scan_df = keyword_post_sentiment(
        scored_df.drop("n_posts"), linked.table("posts"), linked.table("lexicon")
    )
    assert not full_scan_df.filter("n_feed > 0").isEmpty()
    assert_same_rows(scored_df, full_scan_df.select(*scored_df.columns))
