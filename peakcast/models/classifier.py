"""Random forest (Breiman, 2001) that classifies songs into peak tiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit, struct

from peakcast.columns import CHART_ROW_KEY
from peakcast.functions.tiers import HIT_TIERS, N_TIERS
from peakcast.models.features import FeatureMismatchError, FeatureSet
from peakcast.models.sampling import SEED, repartition_deterministically
from peakcast.sources.store import TableStore

# Forest hyperparameters: number of trees, maximum depth and maximum bins per feature.
N_TREES = 25
MAX_DEPTH = 10
MAX_BINS = 32


@dataclass(frozen=True)
class TierClassifier:
    """A feature set and its fitted forest. Without training data, ``forest`` is ``None`` and probabilities are uniform."""

    KEYS: ClassVar[Sequence[str]] = ("song_id",)
    N_CLASSES: ClassVar[int] = N_TIERS
    HIT_CLASSES: ClassVar[Sequence[int]] = HIT_TIERS

    features: FeatureSet
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        songs: DataFrame,
        features: FeatureSet,
        n_trees: int = N_TREES,
        max_depth: int = MAX_DEPTH,
    ) -> Self:
        """Fit a forest to predict ``label``. Rows must be unique on ``KEYS``. All features are treated as continuous."""
        n_songs = songs.count()
        if n_songs == 0:
            return cls(features, None)
        # Declare the class count so that all classes are kept, even if the highest has no training examples.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": cls.N_CLASSES}}
        examples = features.assemble(songs).select(
            struct(*cls.KEYS).alias("_key"),
            array_to_vector(col("features")).alias("_vector"),
            col("label").cast("double").alias("label", metadata=label_metadata),
        )
        estimator = RandomForestClassifier(
            featuresCol="_vector",
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="",
            numTrees=n_trees,
            maxDepth=max_depth,
            maxBins=MAX_BINS,
            impurity="gini",
            seed=SEED,
        )
        return cls(
            features,
            estimator.fit(repartition_deterministically(examples, "_key", n_songs)),
        )

    def predict(self, songs: DataFrame) -> DataFrame:
        """Add tier ``probabilities``, the most likely tier as ``prediction`` and the top-15 probability as ``hit_score``."""
        if self.forest is None:
            scored = songs.withColumn(
                "probabilities", array_repeat(lit(1 / self.N_CLASSES), self.N_CLASSES)
            )
        else:
            vectors = self.features.assemble(songs).withColumn(
                "_vector", array_to_vector(col("features"))
            )
            scored = self.forest.transform(vectors).withColumn(
                "probabilities", vector_to_array("_probabilities")
            )
        hit_probability_sql = " + ".join(
            f"probabilities[{tier}]" for tier in self.HIT_CLASSES
        )
        return scored.selectExpr(
            *(f"`{name}`" for name in songs.columns),
            "int(array_position(probabilities, array_max(probabilities)) - 1) AS prediction",
            "probabilities",
            f"least({hit_probability_sql}, 1D) AS hit_score",
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance, as its share of the forest's decrease in impurity."""
        if self.forest is None:
            return dict.fromkeys(self.features.names, 0.0)
        return dict(
            zip(self.features.names, self.forest.featureImportances.toArray().tolist())
        )

    def save(self, store: TableStore) -> None:
        self.features.save(store)
        store.notes["has_forest"] = self.forest is not None
        if self.forest is not None:
            self.forest.save(store.new_model_folder("forest"))

    @classmethod
    def load(
        cls, store: TableStore, expected_features: Sequence[str] | None = None
    ) -> Self:
        """Load a saved classifier and its feature list, raising if that list differs from ``expected_features``."""
        if "has_forest" not in store.notes:
            raise FileNotFoundError(f"{store.root} holds no trained classifier")
        features = FeatureSet.load(store)
        if expected_features is not None and features.names != list(expected_features):
            raise FeatureMismatchError(
                f"{store.root} was trained on {features.names}, not on {list(expected_features)}"
            )
        if not store.notes["has_forest"]:
            return cls(features, None)
        forest = RandomForestClassificationModel.load(store.model_folder("forest"))
        if forest.numClasses != cls.N_CLASSES:
            raise ValueError(
                f"{store.root} holds a forest of {forest.numClasses} classes, not {cls.N_CLASSES}"
            )
        return cls(features, forest)


class NextWeekClassifier(TierClassifier):
    """Binary variant for weekly candidates, where class 1 means the song ranks in next week's top 15."""

    KEYS = CHART_ROW_KEY
    N_CLASSES = 2
    HIT_CLASSES = (1,)
