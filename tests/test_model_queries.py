"""End-to-end tests of the predefined queries that fit models, run on the sample tables."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, expr

from peakcast.columns import CHART_AUDIO_FEATURES, CHART_ROW_KEY, MODEL_FEATURES
from peakcast.jobs.training import train_for_scoring
from peakcast.models.classifier import TierClassifier
from peakcast.operators.metrics import curve_areas
from peakcast.plans import charts_sql, sentiment_sql, shortlists, training
from peakcast.sources.store import TableStore
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_tuples

CANDIDATE_COLUMNS = ["source", *CHART_ROW_KEY]


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def models(spark, sample_folder):
    """Train once on all songs and patch the queries to reuse that run instead of retraining."""
    store = TableStore(spark, train_for_scoring(spark, sample_folder))

    def reuse_or_train(spark, folder, **options):
        return train_for_scoring(spark, folder, **options) if options else store.root

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shortlists, "train_for_scoring", reuse_or_train)
        patch.setattr(
            training, "training_features", lambda *_: store.read("training_features")
        )
        yield store


@pytest.fixture(scope="module")
def enriched(sample_folder):
    candidates = connect_duckdb(sample_folder).sql(sentiment_sql.ENRICHED_CANDIDATES)
    return candidates.filter("week > DATE '2019-12-28'").to_arrow_table()


@pytest.fixture(scope="module")
def predicted(spark, sample_folder, models):
    return shortlists.predict_candidate_tiers(spark, sample_folder)


def test_all_enriched_candidates_get_predictions_and_top_tiers_score_higher(
    predicted, enriched
):
    assert_same_rows(
        predicted.select(*CANDIDATE_COLUMNS), enriched.select(CANDIDATE_COLUMNS)
    )
    rows = to_pandas(predicted)
    assert rows.prediction.between(0, 6).all() and rows.hit_score.between(0, 1).all()
    assert (
        rows[rows.label.between(0, 2)].hit_score.mean()
        > rows[rows.label >= 5].hit_score.mean()
    )


def test_playlist_hits_equal_tier_one_predictions(spark, sample_folder, predicted):
    playlist_predictions = predicted.where("source = 'playlist'")
    assert {(1,), (2,)} <= set(
        collect_sorted_tuples(playlist_predictions, "prediction")
    )
    digests = shortlists.shortlist_from_playlists(spark, sample_folder)
    hits = digests.select("chart_id", "week", explode("hit_ids").alias("song_id"))
    assert_same_rows(
        hits, playlist_predictions.where("prediction = 1").select(*CHART_ROW_KEY)
    )


def test_shortlist_as_of_scores_latest_edition_per_chart_each_wednesday(
    spark, sample_folder, models
):
    digests = shortlists.shortlist_as_of(spark, sample_folder).collect()
    editions = (
        connect_duckdb(sample_folder)
        .sql(charts_sql.CHART_HISTORY)
        .select("chart_id, week")
        .distinct()
        .fetchall()
    )
    as_of_dates = {
        week + timedelta((2 - week.weekday()) % 7)
        for _, week in editions
        if week > date(2019, 12, 28)
    }
    latest = {
        (chart, day): week
        for chart, week in sorted(editions)
        for day in as_of_dates
        if week <= day
    }
    assert {(row.chart_id, row.as_of): row.week for row in digests} == latest and len(
        digests
    ) == len(latest)
    assert all(
        set(row.hit_ids) <= set(row.candidate_ids)
        and row.n_posts >= len(row.candidate_ids)
        for row in digests
    )
    assert (
        0
        < sum(len(row.hit_ids) for row in digests)
        < sum(len(row.candidate_ids) for row in digests)
    )


def test_shortlist_includes_untagged_english_songs(
    spark, sample_folder, models, predicted, tmp_path
):
    for path in Path(sample_folder).glob("*.parquet"):
        if path.stem != "lyric_pages":
            (tmp_path / path.name).symlink_to(path)
    pages = spark.read.parquet(f"{sample_folder}/lyric_pages.parquet")
    half_tagged = pages.withColumn("lang", expr("IF(lyric_id % 2 = 0, lang, NULL)"))
    half_tagged.write.parquet(f"{tmp_path}/lyric_pages.parquet")

    rows = to_pandas(shortlists.train_and_shortlist_detected(spark, str(tmp_path)))
    assert (
        len(rows.merge(to_pandas(predicted), on=CANDIDATE_COLUMNS))
        >= 0.9 * predicted.count()
    )
    assert (rows.n_train >= 0.9 * models.read("training_features").count()).all()
    assert rows[rows.lang.isna()].hit_rank.min() == 1
    is_hit = rows.prediction.between(0, 2).where(
        rows.source == "chart", rows.prediction == 1
    )
    assert rows.hit_rank.notna().tolist() == is_hit.tolist()
    ranks = rows[is_hit].groupby(CANDIDATE_COLUMNS[:3]).hit_rank.agg(sorted)
    assert all(
        group_ranks == list(range(1, len(group_ranks) + 1)) for group_ranks in ranks
    )


def test_forecast_predicts_next_week_top_15_from_earlier_weeks(spark, sample_folder):
    forecasts = shortlists.forecast_next_week(spark, sample_folder)
    history = connect_duckdb(sample_folder).sql(charts_sql.CHART_HISTORY)
    next_positions = {
        row[:3]: row[3]
        for row in history.select("chart_id, week - 7, song_id, position").fetchall()
    }
    labelled_editions = {key[:2] for key in next_positions}
    for row in forecasts.collect():
        is_hit = (
            next_positions.get((row.chart_id, row.week, row.chart_song_id), 101) <= 15
        )
        assert row.label == (
            is_hit if (row.chart_id, row.week) in labelled_editions else None
        )
        assert row.week > date(2019, 12, 28) and row.n_train > 500
    assert (
        curve_areas(forecasts.dropna(), positive=col("label") == 1).first().area_roc
        >= 0.85
    )


def test_weeks_on_chart_ranks_in_top_three_feature_importances(
    spark, sample_folder, models
):
    importances = to_pandas(
        training.feature_importance(spark, sample_folder)
    ).sort_values("importance_rank")
    assert set(importances.feature) == set(MODEL_FEATURES) and "weeks_on_chart" in set(
        importances.feature[:3]
    )
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.sum() == pytest.approx(1)
    )


def test_ablating_chart_features_reduces_accuracy(spark, sample_folder, models):
    ablation = to_pandas(
        training.feature_family_ablation(spark, sample_folder)
    ).set_index("left_out")
    assert ablation.n_features.to_dict() == {
        "none": 33,
        "chart": 31,
        "audio": 18,
        "lyric": 30,
        "post": 30,
        "topic": 23,
    }
    assert ablation.accuracy_drop.tolist() == pytest.approx(
        (ablation.accuracy["none"] - ablation.accuracy).tolist()
    )
    assert ablation.accuracy_drop["chart"] > 0


def test_all_cross_validated_forests_beat_majority_class_baseline(spark, sample_folder):
    results = to_pandas(training.cross_validate_forest(spark, sample_folder))
    labels = to_pandas(training.assemble_features(spark, sample_folder)).label
    assert sorted(zip(results.n_trees, results.max_depth)) == [
        (25, 5),
        (25, 10),
        (50, 5),
        (50, 10),
    ]
    assert (results.n_songs == len(labels)).all() and (
        results.n_correct > labels.value_counts().max()
    ).all()
    assert results[results.is_best].n_correct.tolist() == [results.n_correct.max()]


def test_backtest_excludes_weeks_on_chart_to_avoid_leakage(
    spark, sample_folder, monkeypatch
):
    feature_sets = []
    original_fit = TierClassifier.fit
    monkeypatch.setattr(
        TierClassifier,
        "fit",
        lambda songs, features: feature_sets.append(features)
        or original_fit(songs, features),
    )
    rows = to_pandas(training.walk_forward_backtest(spark, sample_folder))
    assert {frozenset(features.names) for features in feature_sets} == {
        frozenset(CHART_AUDIO_FEATURES) - {"weeks_on_chart"}
    }
    assert sorted(set(rows.year)) == [2016, 2017, 2018, 2019]
    assert (rows.prediction == rows.label).sum() > rows.label.value_counts().max()
