"""Point-in-time (as-of) joins against versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from peakcast.functions.dates import to_utc_date
from peakcast.operators.joins import lookup_join


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    known_at_col: str,
    landing_id: str,
) -> DataFrame:
    """Join each row to the version of its key that was current at the end of its UTC date, and add ``n_known``.

    A version is visible from its ``known_at_col`` timestamp, and ``n_known`` counts the visible versions. The current
    one has the highest ``landing_id``, which must be unique, and supplies all the joined columns. Rows with no visible
    version, or with a null key or date, get nulls and an ``n_known`` of 0.

    To avoid a many-to-many join, both inputs are first aggregated to one row per key and date, so even a heavily skewed
    key produces a timeline of only a few thousand rows. ``df`` is scanned twice.
    """
    lookup_events = df.select(*keys, date_col, lit(True).alias("is_asked"))
    version_events = versions.select(
        *keys, to_utc_date(known_at_col).alias(date_col), landing_id
    )
    events = lookup_events.unionByName(version_events, allowMissingColumns=True).dropna(
        subset=[*keys, date_col]
    )
    timeline = events.groupBy(*keys, date_col).agg(
        F.max("is_asked").alias("is_asked"),
        count(landing_id).alias("n_known"),
        F.max(landing_id).alias(landing_id),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        "n_known": F.sum("n_known").over(running_window),
        landing_id: F.max(landing_id).over(running_window),
    }
    current_versions = (
        timeline.withColumns(running_cols)
        .filter("is_asked")
        .drop("is_asked")
        .join(versions.drop(*keys), landing_id)
    )
    return lookup_join(df, current_versions, [*keys, date_col], "left").fillna(
        {"n_known": 0}
    )
