"""Tests for accuracy and the areas under the ROC and precision-recall curves."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from peakcast.operators import metrics
from tests.support import configured, table, collect_sorted_tuples

SCORED_SCHEMA = "label int, prediction int, hit_score double, split string"


def test_accuracy_is_reported_overall_and_per_true_tier(spark):
    scored = table(spark, "label int, prediction int", [(0, 0), (0, 1), (6, 6), (6, 6)])
    assert collect_sorted_tuples(metrics.tier_accuracy(scored)) == [
        ("Top 1", 2, 1, 0.5),
        ("Top 100", 2, 2, 1.0),
        ("all", 4, 3, 0.75),
    ]
    assert collect_sorted_tuples(metrics.tier_accuracy(scored.limit(0))) == [
        ("all", 0, 0, None)
    ]


def test_auc_matches_unbinned_spark_evaluator(spark):
    rng = random.Random(6)
    rows = [
        (label, round(rng.gauss(-label, 3), 1) + 0.0)
        for label in rng.choices(range(7), k=2_000)
    ]
    scored = table(spark, "label int, hit_score double", rows)
    binary = scored.selectExpr(
        "double(label <= 2) AS label", "hit_score AS rawPrediction"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        areas = metrics.curve_areas(scored).first()
    for area, metric_name in (
        (areas.area_roc, "areaUnderROC"),
        (areas.area_pr, "areaUnderPR"),
    ):
        assert area == pytest.approx(
            BinaryClassificationEvaluator(metricName=metric_name, numBins=0).evaluate(
                binary
            )
        )


@pytest.mark.parametrize(
    ("labels", "counts"), [([], (0, 0)), ([0, 2], (2, 0)), ([3], (0, 1))]
)
def test_auc_is_null_unless_both_classes_are_present(spark, labels, counts):
    scored = table(
        spark, "label int, hit_score double", [(label, 0.5) for label in labels]
    )
    assert collect_sorted_tuples(metrics.curve_areas(scored)) == [(*counts, None, None)]


def test_baseline_predicts_majority_train_class_and_breaks_ties_by_lowest_label(spark):
    train = [(4, 4, 0.0, "train"), (1, 1, 1.0, "train")]
    test = [
        (1, 1, 0.9, "test"),
        (4, 4, 0.2, "test"),
        (4, 4, 0.1, "test"),
        (4, 5, 0.1, "test"),
    ]
    assert collect_sorted_tuples(
        metrics.evaluate(table(spark, SCORED_SCHEMA, train + test))
    ) == [(6, 4, 0.75, 0.25, 1.0, 1.0)]
    assert collect_sorted_tuples(
        metrics.evaluate(table(spark, SCORED_SCHEMA, train))
    ) == [(2, 0, None, None, None, None)]


def test_predictions_are_joined_by_key_and_sampled_in_key_order(spark):
    songs = table(
        spark,
        "song_id string, label int",
        [("b", 2), ("Z", 1), ("a", 0), ("unpredicted", 3)],
    )
    predictions = [("a", 4, 0.1), ("b", 6, 0.2), ("unknown", 0, 0.3), ("Z", 5, 0.4)]
    joined = metrics.attach_predictions(
        songs,
        table(spark, "song_id string, prediction int, hit_score double", predictions),
        ["song_id"],
    )
    assert collect_sorted_tuples(
        metrics.sample_predictions(joined, ["song_id"], n=2)
    ) == [(0, "Z", 1, 5), (1, "a", 0, 4)]
