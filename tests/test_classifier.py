"""Tests for features, splits and the tier classifier, using synthetic songs whose chart features encode the tier."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, when, year

from peakcast.columns import MODEL_FEATURES
from peakcast.models import experiments
from peakcast.models.classifier import TierClassifier
from peakcast.models.features import FeatureMismatchError, FeatureSet
from peakcast.models.sampling import assign_folds, split_train_test
from peakcast.plans import training
from tests.support import assert_same_rows, table, collect_sorted_tuples

FEATURE_SUBSET = ["debut_position", "energy", "tempo"]


@pytest.fixture(scope="module")
def songs(spark):
    """Return songs in tiers 0 to 4 across three years. Only ``debut_position`` is predictive; ``mode`` is constant."""
    rng = random.Random(8)
    rows = [
        {name: rng.random() for name in MODEL_FEATURES}
        | {
            "song_id": f"s{n}",
            "week": date(2015 + n % 3, 6, 1),
            "label": n % 5,
            "debut_position": n % 5,
            "mode": 1,
        }
        for n in range(450)
    ]
    feature_schema = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    return table(spark, f"song_id string, week date, label int, {feature_schema}", rows)


@pytest.fixture(scope="module")
def classifier(songs):
    return TierClassifier.fit(songs, FeatureSet.fit(songs, MODEL_FEATURES))


def test_split_assignment_is_independent_of_other_rows(spark):
    ids_df = spark.range(10_000).selectExpr("string(id) AS song_id")
    split_df = split_train_test(ids_df)
    assert abs(split_df.where("split = 'train'").count() - 8_000) <= 200
    assert_same_rows(
        split_train_test(ids_df.where("song_id LIKE '7%'").repartition(3)),
        split_df.where("song_id LIKE '7%'"),
    )
    assert collect_sorted_tuples(
        split_train_test(ids_df, seed=1)
    ) != collect_sorted_tuples(split_df)
    fold_sizes = dict(
        collect_sorted_tuples(assign_folds(ids_df, 3).groupBy("fold").count())
    )
    assert fold_sizes == pytest.approx(dict.fromkeys(range(3), 3_333), abs=200)


def test_imputes_lower_median_but_marks_missing_musical_key_unknown(spark):
    rows = [
        (1, 1.0, 5, True, None),
        (2, 2.0, 5, False, None),
        (3, math.nan, None, None, None),
        (4, math.inf, 5, True, None),
    ]
    incomplete_df = table(
        spark, "n int, tempo double, key int, explicit boolean, energy double", rows
    )
    assembled_df = FeatureSet.fit(
        incomplete_df, ["tempo", "key", "explicit", "energy"]
    ).assemble(incomplete_df)
    assert collect_sorted_tuples(assembled_df, "n", "features", "n_filled") == [
        (1, [1.0, 5.0, 1.0, 0.0], 1),
        (2, [2.0, 5.0, 0.0, 0.0], 1),
        (3, [1.0, -1.0, 1.0, 0.0], 4),
        (4, [1.0, 5.0, 1.0, 0.0], 2),
    ]


def test_predict_returns_probabilities_for_all_seven_tiers(songs, classifier):
    for song in classifier.predict(songs).collect():
        assert song.probabilities[5:] == [0, 0] and sum(
            song.probabilities
        ) == pytest.approx(1)
        assert song.probabilities[song.prediction] == max(song.probabilities)
        assert (
            song.hit_score == pytest.approx(sum(song.probabilities[:3]))
            and song.hit_score <= 1
        )


def test_predictions_are_unchanged_by_repartitioning_and_save_load(
    songs, store, classifier
):
    with store.update():
        TierClassifier.fit(songs.repartition(5), classifier.features).save(store)
    assert_same_rows(
        TierClassifier.load(store, MODEL_FEATURES).predict(songs),
        classifier.predict(songs),
    )
    with pytest.raises(FeatureMismatchError):
        TierClassifier.load(store, MODEL_FEATURES[::-1])


def test_predict_raises_on_missing_feature_column(songs, classifier):
    with pytest.raises(FeatureMismatchError, match="tempo"):
        classifier.predict(songs.withColumnRenamed("tempo", "bpm"))


def test_empty_training_set_yields_uniform_probabilities(songs):
    untrained = TierClassifier.fit(
        songs.limit(0), FeatureSet.fit(songs.limit(0), FEATURE_SUBSET)
    )
    assert untrained.predict(songs).first().probabilities == [1 / 7] * 7
    assert untrained.importances() == dict.fromkeys(FEATURE_SUBSET, 0)


def test_feature_importance_ranks_predictive_feature_first(spark, classifier):
    ranked = experiments.feature_importance(spark, classifier).collect()
    assert (ranked[0].feature, ranked[0].family, ranked[0].importance_rank) == (
        "debut_position",
        "chart",
        1,
    )
    assert tuple(ranked[-1]) == ("mode", "audio", 0, 33)
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_ablation_identifies_predictive_feature_family(songs):
    rows = {row.left_out: row for row in experiments.family_ablation(songs).collect()}
    expected_feature_counts = {
        "none": 33,
        "chart": 31,
        "audio": 18,
        "lyric": 30,
        "post": 30,
        "topic": 23,
    }
    assert {
        family: row.n_features for family, row in rows.items()
    } == expected_feature_counts
    assert rows["none"].accuracy > 0.9 and rows["none"].accuracy_drop == 0
    assert [family for family, row in rows.items() if row.accuracy_drop > 0.5] == [
        "chart"
    ]


def test_cross_validation_does_not_leak_training_rows(songs):
    noise_result = experiments.cross_validate(
        songs, FeatureSet.fit(songs, ["energy", "tempo"]), [5], [10]
    ).first()
    assert noise_result.n_songs == 450 and noise_result.accuracy < 0.35


def test_cross_validation_breaks_ties_by_smallest_hyperparameters(songs):
    results_df = experiments.cross_validate(
        songs, FeatureSet.fit(songs, ["debut_position"]), [3, 2], [1, 5]
    )
    assert collect_sorted_tuples(results_df.where("is_best")) == [
        (2, 5, 450, 450, 1.0, True)
    ]


def test_walk_forward_does_not_leak_test_year_labels(songs):
    relabelled_df = songs.withColumn(
        "label", when(year("week") == 2017, 6).otherwise(col("label"))
    )
    predictions_df = experiments.walk_forward(relabelled_df, FEATURE_SUBSET)
    assert collect_sorted_tuples(predictions_df.groupBy("year", "n_train").count()) == [
        (2016, 150, 150),
        (2017, 300, 150),
    ]
    assert predictions_df.where("prediction = 6").isEmpty()
    assert predictions_df.where("year = 2016 AND prediction = label").count() > 135


def test_audio_forest_beats_majority_class_baseline_on_test_set(spark, rough_folder):
    predictions = training.train_audio_forest(spark, rough_folder).toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert (test.prediction == test.label).mean() >= (
        test.label == train.label.mode()[0]
    ).mean() + 0.05
