"""Evaluation metrics for tier predictions: accuracy, confusion, and areas under the ROC and precision-recall curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, lit, try_divide

from peakcast.columns import CHART_ROW_KEY
from peakcast.functions.tiers import HIT_TIERS, tier_name
from peakcast.operators.ranking import top_n_rows, with_running_totals

SAMPLE_SIZE = 20


def attach_predictions(
    songs: DataFrame, predictions: DataFrame, keys: Sequence[str] = CHART_ROW_KEY
) -> DataFrame:
    """Join stored predictions to their songs by key, so the result does not depend on row order."""
    return songs.join(predictions.select(*keys, "prediction", "hit_score"), list(keys))


def accuracy() -> Column:
    """Return an aggregate for the fraction of rows whose ``prediction`` equals ``label``; null for empty input."""
    return expr("try_divide(count_if(prediction = label), count(*))")


def tier_accuracy(scored: DataFrame) -> DataFrame:
    """Compute the accuracy per true tier, plus the overall accuracy under the scope ``all``."""
    tier_counts = scored.groupBy("label").agg(
        expr("count(*) AS n_rows"), expr("count_if(prediction = label) AS n_correct")
    )
    overall = tier_counts.selectExpr(
        "'all' AS scope", "sum(n_rows) AS n_rows", "sum(n_correct) AS n_correct"
    ).fillna(0)
    per_tier = tier_counts.select(
        tier_name(col("label")).alias("scope"), "n_rows", "n_correct"
    )
    return overall.unionByName(per_tier).withColumn(
        "accuracy", try_divide("n_correct", "n_rows")
    )


def curve_areas(
    scored: DataFrame, score: str = "hit_score", positive: Column | None = None
) -> DataFrame:
    """Return one row with the exact areas under the ROC and precision-recall curves, using the trapezoidal rule.

    Every distinct score is a threshold. By default, a row is positive if its ``label`` is a hit tier. The areas are
    null unless both classes are present.
    """
    if positive is None:
        positive = col("label").isin(*HIT_TIERS)
    thresholds = scored.groupBy(score).agg(
        count_if(positive).alias("pos"), count_if(~positive).alias("neg")
    )
    return areas_at_thresholds(thresholds, score)


def areas_at_thresholds(
    thresholds: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``curve_areas`` per group from the ``pos`` and ``neg`` counts at each distinct score."""
    curve_points = with_running_totals(
        thresholds, [desc(score)], ["pos", "neg"], by
    ).selectExpr(
        *by,
        "pos",
        "neg",
        "running_pos - pos / 2 AS mean_true_positives",
        "try_divide(running_pos, running_pos + running_neg) AS precision",
        "try_divide(running_pos - pos, running_pos + running_neg - pos - neg) AS previous_precision",
    )
    totals = curve_points.groupBy(*by).agg(
        expr("coalesce(sum(pos), 0) AS n_positive"),
        expr("coalesce(sum(neg), 0) AS n_negative"),
        expr("sum(neg * mean_true_positives) AS roc"),
        expr(
            "sum(pos * (precision + coalesce(previous_precision, precision)) / 2) AS pr"
        ),
    )
    return totals.selectExpr(
        *by,
        "n_positive",
        "n_negative",
        "IF(n_positive > 0 AND n_negative > 0, roc / n_positive / n_negative, NULL) AS area_roc",
        "IF(n_positive > 0 AND n_negative > 0, pr / n_positive, NULL) AS area_pr",
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the ``test`` split: accuracy, baseline accuracy and curve areas.

    The baseline always predicts the majority class of the ``train`` split.
    """
    label_counts = scored.filter("split = 'train'").groupBy("label").count()
    majority_class = label_counts.orderBy(desc("count"), "label").first()
    test_df = scored.filter("split = 'test'")
    n_test, test_accuracy, baseline_accuracy = test_df.agg(
        count("*"),
        accuracy(),
        avg(
            (col("label") == (majority_class.label if majority_class else 0)).cast(
                "double"
            )
        ),
    ).first()
    return curve_areas(test_df).select(
        lit(scored.count()).cast("bigint").alias("n_songs"),
        lit(n_test).cast("bigint").alias("n_test"),
        lit(test_accuracy).cast("double").alias("accuracy"),
        lit(baseline_accuracy).cast("double").alias("baseline_accuracy"),
        "area_roc",
        "area_pr",
    )


def sample_predictions(
    scored: DataFrame, keys: Sequence[str] = CHART_ROW_KEY, n: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``n`` label and prediction pairs in key order, for manual inspection."""
    pairs = scored.select(*keys, "label", "prediction")
    return top_n_rows(pairs, keys, n, "row_no").select("row_no", *pairs.columns)
