"""Queries that train and evaluate the tier classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.columns import CHART_AUDIO_FEATURES, MODEL_FEATURES
from peakcast.inputs import Inputs
from peakcast.jobs.training import (
    TrainingRun,
    evaluate_with_intervals,
    train_and_evaluate,
)
from peakcast.models import experiments, sampling
from peakcast.models.classifier import TierClassifier
from peakcast.models.features import FeatureSet
from peakcast.operators.charts import labelled_songs
from peakcast.sources.scratch import materialize, new_folder_path
from peakcast.sources.store import TableStore


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training song to a deterministic 80/20 train/test split."""
    return sampling.split_train_test(
        Inputs(spark, folder).training_songs().select("song_id")
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each song's label and 17 imputed chart and audio features, and save the feature order and medians."""
    songs = _materialize_songs(spark, folder)
    feature_set = FeatureSet.fit(songs, CHART_AUDIO_FEATURES)
    with TableStore.create(spark, "features").update() as store:
        feature_set.save(store)
    return feature_set.assemble(songs).select(
        "song_id", "label", "features", "n_filled"
    )


def train_audio_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a classifier on chart and audio features only, then reload it and score all songs."""
    songs = sampling.split_train_test(_materialize_songs(spark, folder))
    with TableStore.create(spark, "audio_forest").update() as store:
        TierClassifier.fit(
            songs.filter("split = 'train'"), FeatureSet.fit(songs, CHART_AUDIO_FEATURES)
        ).save(store)
    predictions = TierClassifier.load(store, CHART_AUDIO_FEATURES).predict(songs)
    return predictions.select(
        "song_id", "label", "split", "prediction", "probabilities"
    )


def cross_validate_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 3-fold cross-validation accuracy of different forest sizes on the chart and audio features."""
    songs = _materialize_songs(spark, folder)
    return experiments.cross_validate(
        songs, FeatureSet.fit(songs, CHART_AUDIO_FEATURES)
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each year on a model trained on earlier years only, excluding ``weeks_on_chart`` to avoid leakage."""
    feature_names = [name for name in CHART_AUDIO_FEATURES if name != "weeks_on_chart"]
    return experiments.walk_forward(_materialize_songs(spark, folder), feature_names)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training pipeline up to the stored feature table: 33 features and the peak tier for each song."""
    return _create_training(spark, folder).result("training_features")


def train_tier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full training job and return predictions for both the train and test splits."""
    return train_and_evaluate(spark, folder, new_folder_path(spark, "training")).read(
        "predictions"
    )


def evaluate_tier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full training job and return its test-set accuracy and AUC metrics."""
    return train_and_evaluate(spark, folder, new_folder_path(spark, "training")).read(
        "evaluation"
    )


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return 95% confidence intervals for test-set accuracy and AUC, and for their gain over the debut baseline."""
    return evaluate_with_intervals(
        train_and_evaluate(spark, folder, new_folder_path(spark, "training"))
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the importance of each of the trained classifier's 33 features."""
    train = sampling.split_train_test(training_features(spark, folder)).filter(
        "split = 'train'"
    )
    return experiments.feature_importance(
        spark, TierClassifier.fit(train, FeatureSet.fit(train, MODEL_FEATURES))
    )


def feature_family_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accuracy drop from removing chart history, audio, lyric sentiment, post sentiment or topics."""
    return experiments.family_ablation(training_features(spark, folder))


def _create_training(spark: SparkSession, folder: str) -> TrainingRun:
    return TrainingRun(Inputs(spark, folder), TableStore.create(spark, "training"))


def _materialize_songs(spark: SparkSession, folder: str) -> DataFrame:
    songs = labelled_songs(Inputs(spark, folder).training_songs())
    return materialize(songs.select("song_id", "week", "label", *CHART_AUDIO_FEATURES))
