"""Approximate aggregations using fixed-size, mergeable sketches, for tables too large to count exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from peakcast.functions.dates import to_utc_date, get_lookback_weeks
from peakcast.functions.numbers import to_finite_array

FREQUENT_SHARE = 0.001
N_BINS = 32
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The distinct-count sketch retains 2^14 hashes: it is exact up to that cardinality, with about 0.8% error above it.
_DISTINCT_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 64


def frequent_terms(docs: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return the terms that make up more than ``min_share`` of all ``terms``, with estimated counts and the exact total.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the total. It is sized for an error of
    ``min_share / 4`` and thresholded at ``0.75 * min_share``, so there are no false negatives and no term below
    ``min_share / 2`` is reported. The sketches are merged in two stages so that no single task receives all of them.
    """
    n_counters = 2 ** math.ceil(math.log2(16 / min_share))
    terms = docs.select(explode_outer("terms").alias("term")).dropna()
    partial_sketches = terms.groupBy(
        (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")
    ).agg(
        expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
        count("*").alias("n_tokens"),
    )
    merged_sketch = partial_sketches.groupBy(lit(0).alias("corpus")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))", "n_tokens"
    )
    frequent = estimates.filter(col("count") >= col("n_tokens") * (0.75 * min_share))
    return frequent.selectExpr(
        "item AS term", "count AS approx_occurrences", "n_tokens"
    )


def feature_bins(
    df: DataFrame, features: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Compute approximate quantiles that split each feature's finite values into ``n_bins`` equal-frequency bins."""
    values = df.select(
        posexplode(to_finite_array(features)).alias("place", "value")
    ).dropna()
    probabilities = [i / n_bins for i in range(1, n_bins)]
    bin_edges = values.groupBy("place").agg(
        percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias("cuts"),
        count("*").alias("n_values"),
    )
    return bin_edges.select(
        get(lit(list(features)), "place").alias("feature"),
        posexplode("cuts").alias("cut_no", "cut_value"),
        "n_values",
    ).withColumn("cut_no", col("cut_no") + 1)


def estimate_song_reach(posts: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors per song query in the 14 days before each Saturday.

    A theta sketch retains the smallest hashes of its values. It stays small for the many songs with few authors, and
    its estimate is unaffected by duplicates or row order.
    """
    valid_posts = posts.filter("query IS NOT NULL AND author_id IS NOT NULL")
    weekly_posts = valid_posts.withColumn(
        "week", explode(get_lookback_weeks(to_utc_date("ts")))
    )
    approx_authors = theta_sketch_estimate(
        theta_sketch_agg("author_id", _DISTINCT_SKETCH_BITS)
    )
    return weekly_posts.groupBy("query", "week").agg(
        approx_authors.alias("approx_authors")
    )
