"""Compare each predefined exact query with its reference SQL on data with nulls, duplicates and edge cases."""

from pathlib import Path

import pytest

from peakcast.inputs import Inputs
from peakcast.operators.lyrics import attach_lyrics, load_lyrics
from peakcast.plans import (
    catalog,
    catalog_sql,
    charts,
    charts_sql,
    links_sql,
    lyrics,
    lyrics_sql,
    posts,
    posts_sql,
    sentiment,
    sentiment_sql,
    terms,
    terms_sql,
    training,
    training_sql,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    configured,
    connect_duckdb,
    executed_plan,
    shuffled_columns,
)

REFERENCE_SQL = {
    charts.profile_inputs: charts_sql.INPUT_PROFILE,
    charts.chart_quarantine: charts_sql.CHART_QUARANTINE,
    charts.chart_snapshot: charts_sql.CHART_SNAPSHOT,
    charts.chart_audio_period: charts_sql.CHART_AUDIO_PERIOD,
    charts.rising_at_peak: charts_sql.RISING_AT_PEAK,
    charts.song_careers: charts_sql.SONG_CAREERS,
    charts.song_summary: charts_sql.SONG_SUMMARY,
    charts.tier_distribution: charts_sql.TIER_DISTRIBUTION,
    catalog.audio_features: catalog_sql.AUDIO_FEATURES,
    catalog.payload_quarantine: catalog_sql.UNREADABLE_PAYLOADS,
    catalog.normalize_titles: catalog_sql.TITLE_FORMS,
    catalog.playlist_tracks: catalog_sql.PLAYLIST_TRACKS,
    catalog.union_playlists: catalog_sql.PLAYLIST_UNION,
    catalog.search_candidates: catalog_sql.SEARCH_CANDIDATES,
    catalog.search_queries: catalog_sql.SEARCH_QUERIES,
    catalog.search_catalog: catalog_sql.CATALOG_HITS,
    catalog.tracks_as_of: catalog_sql.TRACKS_AS_OF,
    catalog.resolve_tracks: catalog_sql.RESOLVED_TRACKS,
    catalog.resolve_tracks_symmetric: catalog_sql.SYMMETRIC_RESOLUTION,
    catalog.distinct_tracks: catalog_sql.CHART_TRACKS,
    catalog.song_identity_groups: catalog_sql.SONG_IDENTITY_GROUPS,
    catalog.match_chart_contains: catalog_sql.CONTAINED_TITLE_MATCHES,
    catalog.match_chart_exact: catalog_sql.EXACT_TITLE_MATCHES,
    catalog.playlist_track_outcomes: catalog_sql.TRACK_OUTCOMES,
    catalog.chart_candidates: catalog_sql.CHART_CANDIDATES,
    catalog.current_candidates: catalog_sql.CURRENT_CANDIDATES,
    catalog.playlist_candidates: catalog_sql.PLAYLIST_CANDIDATES,
    lyrics.lyric_corpus_csv: lyrics_sql.LYRIC_CORPUS,
    lyrics.load_lyrics: lyrics_sql.SONG_PAGES,
    lyrics.suspect_lyrics: lyrics_sql.SUSPECT_LYRICS,
    lyrics.attach_lyrics: lyrics_sql.ATTACHED_LYRICS,
    lyrics.match_lyrics_similar: lyrics_sql.SIMILAR_PAGES,
    lyrics.recover_failed_lookups: links_sql.SONG_LINKS,
    lyrics.curate_songs: lyrics_sql.CURATED_SONGS,
    lyrics.find_songs: lyrics_sql.EDITED_SONGS,
    lyrics.slice_songs: lyrics_sql.WORKING_SET,
    lyrics.lookup_coverage: lyrics_sql.LOOKUP_COVERAGE,
    posts.clean_posts: posts_sql.CLEAN_POSTS,
    posts.newest_song_posts: posts_sql.NEWEST_SONG_POSTS,
    posts.match_posts_by_keywords: posts_sql.KEYWORD_MATCHES,
    posts.search_post_index: posts_sql.KEYWORD_MATCHES,
    posts.search_posts_by_artist: posts_sql.ARTIST_MATCHES,
    posts.purge_post_index: posts_sql.PURGED_INDEX_SUMMARY,
    posts.collect_posts: posts_sql.POST_LISTS,
    posts.count_unscored: posts_sql.UNSCORED_COUNTS,
    sentiment.score_sentiment: sentiment_sql.POST_SCORES,
    sentiment.score_lyric_lines: sentiment_sql.LINE_SCORES,
    sentiment.lyric_sentiment: sentiment_sql.LYRIC_SENTIMENT,
    sentiment.post_sentiment: sentiment_sql.POST_SENTIMENT,
    sentiment.indexed_post_sentiment: sentiment_sql.MENTION_SENTIMENT,
    sentiment.sentiment_lateness_costs: sentiment_sql.LATENESS_COSTS,
    sentiment.weekly_post_sentiment: sentiment_sql.WEEKLY_POST_SENTIMENT,
    sentiment.sentiment_by_chart_move: sentiment_sql.SENTIMENT_BY_CHART_MOVE,
    sentiment.enrich_songs: sentiment_sql.ENRICHED_SONGS,
    sentiment.tier_feature_profile: sentiment_sql.TIER_FEATURE_PROFILE,
    sentiment.enrich_candidates: sentiment_sql.ENRICHED_CANDIDATES,
    sentiment.keyword_post_sentiment: sentiment_sql.KEYWORD_POST_SENTIMENT,
    sentiment.feature_drift: sentiment_sql.FEATURE_DRIFT,
    terms.tokenize_lyrics: terms_sql.LYRIC_TOKENS,
    terms.normalize_terms: terms_sql.NORMALIZED_TERMS,
    terms.corpus_stop_words: terms_sql.CORPUS_STOP_WORDS,
    terms.preprocess_corpus: terms_sql.PREPROCESSED_CORPUS,
    terms.build_dictionary: terms_sql.DICTIONARY,
    terms.prune_vocabulary: terms_sql.VOCABULARY,
    terms.bag_of_words: terms_sql.BAG_OF_WORDS,
    terms.lyric_tfidf: terms_sql.TFIDF_WEIGHTS,
    training.split_train_test: training_sql.TRAIN_TEST_SPLIT,
    training.assemble_features: training_sql.ASSEMBLED_FEATURES,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_and_avoids_unscalable_operators(
    spark, rough_folder, written_plans, query
):
    result = query(spark, rough_folder)
    expected = connect_duckdb(rough_folder).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    plans = "".join([*written_plans, executed_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


def test_tier_distribution_prunes_audio_feature_columns(spark, sample_folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(charts.tier_distribution(spark, sample_folder))
    assert (
        "ReadSchema: struct<audio_id:bigint,song_id:string,song:string,performer:string>"
        in plan
    )


@pytest.mark.parametrize("query", [sentiment.score_lyric_lines, terms.tokenize_lyrics])
def test_scoring_and_tokenization_avoid_joins_hash_shuffles_and_python_udfs(
    spark, sample_folder, query
):
    plan = executed_plan(query(spark, sample_folder))
    assert not [
        operator
        for operator in ("hashpartitioning", "Join", "Python")
        if operator in plan
    ]


def test_lyric_text_is_shuffled_once_when_joined_to_songs(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    with configured(spark, NO_BROADCAST):
        songs_with_lyrics = attach_lyrics(
            inputs.history, load_lyrics(inputs.table("lyric_pages"))
        )
        assert (
            sum("lyrics" in columns for columns in shuffled_columns(songs_with_lyrics))
            == 1
        )


def test_current_candidates_fall_back_to_latest_chart_week_without_posts(
    spark, sample_folder, tmp_path
):
    for path in Path(sample_folder).glob("*.parquet"):
        if path.stem != "posts":
            (tmp_path / path.name).symlink_to(path)
    inputs = Inputs(spark, sample_folder)
    inputs.table("posts").limit(0).write.parquet(str(tmp_path / "posts.parquet"))
    weeks = catalog.current_candidates(spark, str(tmp_path)).select("week").distinct()
    assert_same_rows(weeks, inputs.history.selectExpr("max(week) AS week"))
