"""Summary reports: input profiles, lookup coverage and feature distributions across songs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    year,
)

from peakcast.columns import TOPIC_WEIGHT_COLUMNS
from peakcast.functions.numbers import to_finite_array
from peakcast.operators.charts import with_tier
from peakcast.operators.joins import lookup_join
from peakcast.operators.posts import SONG_WEEK
from peakcast.operators.ranking import with_running_totals
from peakcast.sources.scratch import materialize
from peakcast.sources.tables import create_small_table


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, the table's row count and its null count, in a single scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            expr("count(*) AS n_rows"),
            expr(f"count(*) - count(`{name}`) AS n_null"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def lookup_coverage(
    songs: DataFrame, keys: Sequence[str], lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the ``songs`` per key: in total, matched by each lookup table, and matched by all of them.

    ``lookups`` maps each output count column to its lookup table, which is joined on all of its columns.
    """
    for name, lookup_df in lookups.items():
        songs = lookup_join(
            songs,
            lookup_df.distinct().withColumn(name, lit(True)),
            lookup_df.columns,
            "left",
        )
    return songs.groupBy(*keys).agg(
        count("*").alias("n_songs"),
        *(count(name).alias(name) for name in lookups),
        count_if(expr(" AND ".join(lookups))).alias("n_complete"),
    )


def tier_feature_profile(songs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, min and max of each feature's finite values per tier."""
    values = with_tier(songs).select(
        "tier", posexplode(to_finite_array(features)).alias("place", "value")
    )
    profile = values.groupBy("tier", "place").agg(
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return profile.withColumn(
        "place", get(lit(list(features)), "place")
    ).withColumnRenamed("place", "feature")


def feature_drift(
    train: DataFrame,
    scoring: DataFrame,
    features: Sequence[str],
    sources: Sequence[str],
) -> DataFrame:
    """Measure each feature's drift between the training data and the scoring data of each ``source``.

    Reports the finite count, missing count and mean for both sides. ``distance`` is the exact Kolmogorov-Smirnov
    statistic: the maximum absolute difference between the two empirical CDFs, or null if either side has no values.
    """
    sides = ("train", "scoring")
    keys = ["source", "place"]
    values = posexplode(to_finite_array(features)).alias("place", "value")
    train = train.withColumn("source", explode(lit(list(sources))))
    unpivoted = (
        df.select("source", lit(side).alias("side"), values)
        for side, df in zip(sides, (train, scoring))
    )
    by_value = DataFrame.union(*unpivoted).groupBy(*keys, "value")
    counts = materialize(
        by_value.agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )

    summaries = counts.groupBy(*keys).agg(
        *(
            expr(f"sum({side}) FILTER (WHERE value IS NOT NULL) AS n_{side}")
            for side in sides
        ),
        *(
            expr(f"sum({side}) FILTER (WHERE value IS NULL) AS n_{side}_missing")
            for side in sides
        ),
        *(
            expr(
                f"try_divide(sum({side} * value), sum(nvl2(value, {side}, 0))) AS mean_{side}"
            )
            for side in sides
        ),
    )
    cdf_diff = expr(
        "abs(try_divide(running_train, total_train) - try_divide(running_scoring, total_scoring))"
    )
    distances = (
        with_running_totals(counts.dropna(), ["value"], sides, keys)
        .groupBy(*keys)
        .agg(F.max(cdf_diff).alias("distance"))
    )

    source_features = [
        (source, index, feature)
        for source in sources
        for index, feature in enumerate(features)
    ]
    report = create_small_table(
        train.sparkSession, source_features, "source string, place int, feature string"
    )
    report = (
        report.join(summaries, keys, "left").join(distances, keys, "left").drop("place")
    )
    return report.fillna(0, [name for name in report.columns if name.startswith("n_")])


def sentiment_by_move(moves: DataFrame, weekly_shares: DataFrame) -> DataFrame:
    """Compute the mean post sentiment in the two weeks before a chart move, per chart and move."""
    return (
        lookup_join(moves, weekly_shares, SONG_WEEK, "left")
        .groupBy("chart_id", "move")
        .agg(
            count("*").alias("n_entries"),
            count("n_posts").alias("n_scored"),
            avg("post_positive").alias("mean_positive"),
            avg("post_negative").alias("mean_negative"),
        )
    )


def topics_by_tier_and_year(songs: DataFrame) -> DataFrame:
    """Compute each topic's mean weight per year and tier, and count the songs in which it is the dominant topic."""
    weights = array(*TOPIC_WEIGHT_COLUMNS)
    per_topic = with_tier(songs).select(
        year("week").alias("year"),
        "tier",
        (array_position(weights, array_max(weights)) - 1).alias("heaviest"),
        posexplode(weights).alias("topic", "weight"),
    )
    return per_topic.groupBy("year", "tier", "topic").agg(
        count("*").alias("n_songs"),
        avg("weight").alias("mean_weight"),
        expr("count_if(topic = heaviest) AS n_leading"),
    )
