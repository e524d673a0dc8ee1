"""Confidence intervals for accuracy and ROC/PR AUC, using the Poisson bootstrap (Chamandy et al., 2012).

Sampling with replacement requires collecting all rows in one place. Instead, each row's weight in each replicate is
derived from a hash. All replicates are therefore computed in one pass over the predictions, results do not depend on
partitioning, and scorers compared on the same songs get the same weights.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    struct,
    when,
    xxhash64,
)

from peakcast.functions.arrays import evaluate_once
from peakcast.functions.tiers import HIT_TIERS
from peakcast.operators.joins import lookup_join
from peakcast.operators.metrics import areas_at_thresholds
from peakcast.operators.ranking import with_running_totals
from peakcast.sources.scratch import materialize
from peakcast.sources.tables import create_small_table

N_REPLICATES = 1_000
CONFIDENCE = 0.95
METRICS = ("accuracy", "area_roc", "area_pr")

# The probability of a larger draw is below 1e-13.
_MAX_POISSON_DRAW = 15


def poisson_draw(key: Column, replicate: Column, seed: int) -> Column:
    """Return a deterministic Poisson(1) sample by applying the inverse CDF to a 64-bit hash of the arguments."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(draw) for draw in range(_MAX_POISSON_DRAW)
    )
    hash_value = xxhash64(key, lit(seed), replicate)
    draws = (
        when(hash_value < int(probability * 2**64) - 2**63, draw)
        for draw, probability in enumerate(cdf)
    )
    return coalesce(*draws, lit(_MAX_POISSON_DRAW))


def replicate_metrics(
    scorers: Mapping[str, DataFrame],
    seed: int,
    n_replicates: int = N_REPLICATES,
    key: str = "song_id",
) -> DataFrame:
    """Compute and materialize each ``metric``'s ``value`` per ``scorer`` and ``replicate``, along with ``n_songs``.

    Each scorer's DataFrame needs a unique ``key``, a ``label``, a ``prediction`` and a ``hit_score``. Replicate 0 is
    the original sample. Empty replicates are omitted, and AUCs are null unless a replicate has both hits and non-hits.
    Rows with equal scores, or with no hit at or between their scores, are pre-aggregated before the shuffle.
    """
    columns = (key, "label", "prediction", "hit_score")
    scorer_dfs = (
        df.select(lit(name).alias("scorer"), *columns) for name, df in scorers.items()
    )
    replicate = col("replicate")
    group_keys = ["scorer", "replicate"]
    is_hit = col("label").isin(*HIT_TIERS)
    songs = _coarsen_scores(materialize(reduce(DataFrame.union, scorer_dfs)), is_hit)
    # Repartition explicitly: exploding the replicates makes the workload about 1,000x what the file sizes suggest.
    songs = songs.repartition(
        int(songs.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
    samples = songs.withColumn(
        "replicate", explode(sequence(lit(0), lit(n_replicates)))
    )
    samples = samples.withColumn(
        "draw", evaluate_once(poisson_draw(col(key), replicate, seed))
    )
    samples = samples.withColumn(
        "times", when(replicate == 0, 1).otherwise(col("draw"))
    ).filter("times > 0")

    conditions = {
        "pos": is_hit,
        "neg": ~is_hit,
        "n_right": col("prediction") == col("label"),
    }
    counts = (
        F.sum(when(cond, col("times")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    thresholds = materialize(samples.groupBy(*group_keys, "hit_score").agg(*counts))
    totals = thresholds.groupBy(*group_keys).agg(
        expr("sum(pos + neg) AS n_songs"),
        expr("try_divide(sum(n_right), sum(pos + neg)) AS accuracy"),
    )
    metrics = totals.join(
        areas_at_thresholds(thresholds, "hit_score", group_keys), group_keys
    )
    return materialize(
        metrics.unpivot([*group_keys, "n_songs"], list(METRICS), "metric", "value")
    )


def paired_differences(
    replicates: DataFrame, first: str, second: str, name: str
) -> DataFrame:
    """Return ``first`` minus ``second`` per replicate and metric, as scorer ``name``. Both must use the same songs."""
    baseline = replicates.filter(col("scorer") == second).selectExpr(
        "replicate", "metric", "value AS other"
    )
    paired = replicates.filter(col("scorer") == first).join(
        baseline, ["replicate", "metric"]
    )
    return paired.withColumns(
        {"scorer": lit(name), "value": expr("value - other")}
    ).select(*replicates.columns)


def percentile_intervals(
    replicates: DataFrame, scorers: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Return the full-sample ``estimate`` and percentile interval for each of ``scorers`` and each metric.

    ``n_defined`` is the number of non-null bootstrap values that the interval is based on.
    """
    is_full_sample = col("replicate") == 0
    resampled = when(~is_full_sample, col("value"))
    intervals = replicates.groupBy("scorer", "metric").agg(
        F.max(when(is_full_sample, col("n_songs"))).alias("n_songs"),
        F.max(when(is_full_sample, col("value"))).alias("estimate"),
        count(resampled).cast("int").alias("n_defined"),
        percentile(resampled, (1 - confidence) / 2).alias("ci_low"),
        percentile(resampled, (1 + confidence) / 2).alias("ci_high"),
    )
    all_keys = create_small_table(
        replicates.sparkSession,
        product(scorers, METRICS),
        "scorer string, metric string",
    )
    return all_keys.join(intervals, ["scorer", "metric"], "left").fillna(
        {"n_songs": 0, "n_defined": 0}
    )


def _coarsen_scores(songs: DataFrame, is_hit: Column) -> DataFrame:
    """Bucket consecutive scores that have no hits into one ``hit_score``. This preserves every replicate's AUCs."""
    # Wrap the score in a struct to make the join null-safe.
    songs = songs.withColumn("hit_score", struct("hit_score"))
    keys = ["scorer", "hit_score"]
    scores = songs.groupBy(*keys).agg(
        (count_if(is_hit) > 0).cast("int").alias("has_hit")
    )
    running_totals = with_running_totals(scores, ["hit_score"], ["has_hit"], ["scorer"])
    buckets = running_totals.selectExpr(*keys, "2 * running_has_hit - has_hit AS step")
    return (
        lookup_join(songs, buckets, keys)
        .withColumn("hit_score", col("step"))
        .drop("step")
    )
