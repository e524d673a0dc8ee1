"""Decision-path attribution that decomposes a random forest's hit score into per-feature contributions."""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit

from peakcast.models.classifier import TierClassifier
from peakcast.sources.store import TableStore


@dataclass(frozen=True)
class ForestNodes:
    """A forest's nodes as flat arrays, bounded in size by its hyperparameters. A node's value is its hit probability.

    A row goes to the ``left`` child if its feature is at most the threshold. Both children of a leaf point to the leaf.
    """

    roots: np.ndarray
    values: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def load(cls, store: TableStore, classifier: TierClassifier) -> ForestNodes:
        """Load the nodes of the classifier saved in ``store``. Trees with an empty bootstrap sample are skipped."""
        hit_count_sql = " + ".join(
            f"impurityStats[{tier}]" for tier in classifier.HIT_CLASSES
        )
        raw_nodes = store.spark.read.parquet(
            f"{store.model_folder('forest')}/data"
        ).select("treeID", "nodeData.*")
        nodes = raw_nodes.selectExpr(
            "treeID AS tree",
            "id",
            f"try_divide({hit_count_sql}, aggregate(impurityStats, 0D, (total, n) -> total + n)) AS value",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            *(
                f"IF({side}Child < 0, 0, {side}Child - id) AS to_{side}"
                for side in ("left", "right")
            ),
        )
        sorted_nodes = (
            nodes.dropna()
            .toArrow()
            .sort_by([("tree", "ascending"), ("id", "ascending")])
        )
        _, ids, values, features, thresholds, left_offsets, right_offsets = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        indices = np.arange(len(ids))
        return cls(
            np.flatnonzero(ids == 0),
            values,
            features,
            thresholds,
            indices + left_offsets,
            indices + right_offsets,
        )

    def base_score(self) -> float:
        """Return the baseline score before any split: the mean value of the root nodes."""
        return float(self.values[self.roots].mean())

    def contributions(self, vectors: Column) -> Column:
        """Sum the value changes at each feature's splits and average over trees. Vectors must have no missing values."""
        roots, values, features, thresholds, left, right = astuple(self)

        @arrow_udf("array<double>")
        def compute_contributions(batch: pa.Array) -> pa.Array:
            matrix = batch.flatten().to_numpy().reshape(len(batch), -1)
            rows = np.arange(len(batch))
            totals = np.zeros_like(matrix)
            for root in roots:
                nodes = np.full(len(matrix), root)
                while (left[nodes] != nodes).any():
                    children = np.where(
                        matrix[rows, features[nodes]] <= thresholds[nodes],
                        left[nodes],
                        right[nodes],
                    )
                    totals[rows, features[nodes]] += values[children] - values[nodes]
                    nodes = children
            offsets = np.arange(0, totals.size + 1, matrix.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, totals.ravel() / len(roots))

        return compute_contributions(vectors)


def explain_scores(
    songs: DataFrame, classifier: TierClassifier, store: TableStore
) -> DataFrame:
    """Predict with the classifier saved in ``store``, and add ``base_score``, ``features`` and ``contributions``.

    ``features`` holds the model inputs after imputation. The base score and all contributions sum to ``hit_score``.
    Rows are explained independently, so no shuffle is needed. Without a forest, all contributions are zero.
    """
    scored = classifier.features.assemble(classifier.predict(songs))
    if classifier.forest is None:
        zeros = array_repeat(lit(0.0), len(classifier.features.names))
        return scored.withColumns(
            {"base_score": col("hit_score"), "contributions": zeros}
        )
    nodes = ForestNodes.load(store, classifier)
    explanation = {
        "base_score": lit(nodes.base_score()),
        "contributions": nodes.contributions(col("features")),
    }
    return scored.withColumns(explanation)
