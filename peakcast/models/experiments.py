"""Classifier experiments: feature importance, ablation, cross-validation and walk-forward validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peakcast.columns import FEATURE_GROUPS, MODEL_FEATURES
from peakcast.concurrency import run_concurrently
from peakcast.models.classifier import TierClassifier
from peakcast.models.features import FeatureSet
from peakcast.models.sampling import assign_folds, split_train_test
from peakcast.sources.tables import create_small_table


def feature_importance(spark: SparkSession, classifier: TierClassifier) -> DataFrame:
    """Return each feature with its family, importance and 1-based importance rank."""
    family_by_feature = {
        feature: family
        for family, features in FEATURE_GROUPS.items()
        for feature in features
    }
    ranked = sorted(
        classifier.importances().items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (feature, family_by_feature[feature], importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_small_table(
        spark,
        rows,
        "feature string, family string, importance double, importance_rank int",
    )


def family_ablation(songs: DataFrame) -> DataFrame:
    """Compare held-out accuracy with all features (``none``) and with each feature family removed, on the same split."""
    songs = split_train_test(songs)
    train = songs.filter("split = 'train'")
    test = songs.filter("split = 'test'")
    all_features = FeatureSet.fit(train, MODEL_FEATURES)
    variants = {"none": all_features} | {
        family: all_features.without(names) for family, names in FEATURE_GROUPS.items()
    }
    tasks = [
        partial(_count_correct, train, test, feature_set)
        for feature_set in variants.values()
    ]
    correct_counts = run_concurrently(songs.sparkSession, tasks)

    n_songs, n_test = songs.count(), test.count()
    rows = [
        (
            family,
            len(feature_set.names),
            n_songs,
            n_test,
            n_correct,
            correct_counts[0] - n_correct,
        )
        for (family, feature_set), n_correct in zip(variants.items(), correct_counts)
    ]
    schema = "left_out string, n_features int, n_songs bigint, n_test bigint, n_correct bigint, n_lost bigint"
    return create_small_table(songs.sparkSession, rows, schema).selectExpr(
        "* EXCEPT (n_correct, n_lost)",
        "try_divide(n_correct, n_test) AS accuracy",
        "try_divide(n_lost, n_test) AS accuracy_drop",
    )


def cross_validate(
    songs: DataFrame,
    features: FeatureSet,
    tree_counts: Sequence[int] = (25, 50),
    depths: Sequence[int] = (5, 10),
    n_folds: int = 3,
) -> DataFrame:
    """Run a grid search over tree count and depth, and return the out-of-fold accuracy of each combination.

    The best combination has the most correct predictions; ties go to fewer trees, then to lower depth.
    """
    songs_with_folds = assign_folds(songs, n_folds)
    folds = [
        (
            songs_with_folds.filter(f"fold != {fold}"),
            songs_with_folds.filter(f"fold = {fold}"),
        )
        for fold in range(n_folds)
    ]
    param_grid = sorted(product(tree_counts, depths))
    trials = list(product(param_grid, folds))
    tasks = [
        partial(_count_correct, *fold, features, *params) for params, fold in trials
    ]

    correct_counts = dict.fromkeys(param_grid, 0)
    for (params, _), n_correct in zip(
        trials, run_concurrently(songs.sparkSession, tasks)
    ):
        correct_counts[params] += n_correct
    best_params = max(param_grid, key=correct_counts.__getitem__)
    n_songs = songs.count()
    rows = [
        (*params, n_songs, n, n / n_songs if n_songs else None, params == best_params)
        for params, n in correct_counts.items()
    ]
    schema = "n_trees int, max_depth int, n_songs bigint, n_correct bigint, accuracy double, is_best boolean"
    return create_small_table(songs.sparkSession, rows, schema)


def walk_forward(songs: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Predict each ``year`` after the first, fitting imputation medians and a forest on the ``n_train`` earlier songs."""
    songs_with_year = songs.withColumn("year", F.year("week"))
    counts_by_year = dict(songs_with_year.groupBy("year").count().collect())

    def predict_year(year: int) -> DataFrame:
        train = songs_with_year.filter(col("year") < year)
        classifier = TierClassifier.fit(train, FeatureSet.fit(train, feature_names))
        n_train = sum(
            count for other_year, count in counts_by_year.items() if other_year < year
        )
        return classifier.predict(
            songs_with_year.filter(col("year") == year)
        ).selectExpr("song_id", "year", f"{n_train}L AS n_train", "label", "prediction")

    predictions = run_concurrently(
        songs.sparkSession,
        [partial(predict_year, year) for year in sorted(counts_by_year)[1:]],
    )
    empty_df = songs_with_year.selectExpr(
        "song_id", "year", "0L AS n_train", "label", "0 AS prediction"
    ).limit(0)
    return reduce(DataFrame.unionByName, predictions, empty_df)


def _count_correct(
    train: DataFrame, test: DataFrame, features: FeatureSet, *size_and_depth: int
) -> int:
    return (
        TierClassifier.fit(train, features, *size_and_depth)
        .predict(test)
        .filter("prediction = label")
        .count()
    )
