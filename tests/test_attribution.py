"""Tests for attributing hit scores to per-feature contributions."""

import random
from datetime import date

import numpy as np
import pytest

from peakcast.columns import MODEL_FEATURES
from peakcast.inputs import Inputs
from peakcast.jobs.scoring import explain_candidates
from peakcast.models.attribution import explain_scores
from peakcast.models.classifier import TierClassifier
from peakcast.models.features import FeatureSet
from peakcast.periods import Period
from tests.support import table

SONGS_SCHEMA = (
    "song_id string, label int, telling double, noise double, constant double"
)
FEATURES = FeatureSet({"telling": 0.25, "noise": 0.5, "constant": 1.0})


def make_synthetic_songs(n):
    rng = random.Random(70)
    return [
        (f"s{i}", int((x := rng.random()) * 6 + rng.random()), x, rng.random(), 1.0)
        for i in range(n)
    ]


def collect_explanations(spark, store, training_rows, scoring_rows):
    with store.update():
        TierClassifier.fit(table(spark, SONGS_SCHEMA, training_rows), FEATURES).save(
            store
        )
    return explain_scores(
        table(spark, SONGS_SCHEMA, scoring_rows), TierClassifier.load(store), store
    ).collect()


def test_contributions_match_traversal_of_saved_trees(spark, store):
    songs = make_synthetic_songs(300)
    rows = collect_explanations(
        spark, store, songs, [*songs[:40], ("gap", 0, None, float("nan"), 1.0)]
    )
    nodes_df = spark.read.parquet(f"{store.model_folder('forest')}/data")
    nodes = {(tree_id, node.id): node for tree_id, node in nodes_df.collect()}

    def hit_probability(node):
        return sum(node.impurityStats[:3]) / sum(node.impurityStats)

    for row in rows:
        expected = [0.0] * 3
        for tree_id in range(25):
            node = nodes[tree_id, 0]
            while node.leftChild >= 0:
                feature_index, (threshold,) = (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold,
                )
                child = nodes[
                    tree_id,
                    (
                        node.leftChild
                        if row.features[feature_index] <= threshold
                        else node.rightChild
                    ),
                ]
                expected[feature_index] += (
                    hit_probability(child) - hit_probability(node)
                ) / 25
                node = child
        assert (
            row.contributions == pytest.approx(expected) and row.contributions[2] == 0
        )
        assert row.base_score + sum(row.contributions) == pytest.approx(row.hit_score)
    assert rows[-1].features == [0.25, 0.5, 1.0]
    signal_importance, noise_importance, _ = np.abs(
        [row.contributions for row in rows]
    ).mean(axis=0)
    assert signal_importance > 5 * noise_importance


@pytest.mark.parametrize("n_examples", [0, 2])
def test_contributions_are_additive_with_no_forest_or_empty_bootstrap_samples(
    spark, store, n_examples
):
    training_rows = [("a", 0, 0.1, 0.1, 1.0), ("b", 6, 0.9, 0.9, 1.0)][:n_examples]
    for row in collect_explanations(
        spark, store, training_rows, make_synthetic_songs(5)
    ):
        assert row.base_score + sum(row.contributions) == pytest.approx(row.hit_score)


def test_top_debut_position_contributes_positively_to_hit_score(
    spark, rough_folder, trained
):
    rows = explain_candidates(
        Inputs(spark, rough_folder), trained.root, Period(date(2020, 6, 1))
    ).collect()
    features, contributions = (
        np.array([row[name] for row in rows]) for name in ("features", "contributions")
    )
    (base_score,) = {row.base_score for row in rows}
    assert np.isfinite(features).all() and features.shape == contributions.shape == (
        len(rows),
        33,
    )
    assert base_score + contributions.sum(axis=1) == pytest.approx(
        [row.hit_score for row in rows], abs=1e-9
    )
    debut_positions, debut_contributions = (
        values[:, MODEL_FEATURES.index("debut_position")]
        for values in (features, contributions)
    )
    assert (
        debut_contributions[debut_positions <= 15].mean()
        > 0
        > debut_contributions[debut_positions > 50].mean()
    )
