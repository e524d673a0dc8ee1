"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key.

None of these joins forces a broadcast. Spark may still choose one when it knows that the table is small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from peakcast.sources.scratch import materialize

HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 10_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. A table just aggregated to one row per key breaks the first condition, because the join
    reuses its partitioning. An extra join key that is always 0, but that the optimizer cannot constant-fold, satisfies
    both conditions.
    """
    zero_salt = _opaque_zero(keys[0])
    return _join_with_salt(rows, zero_salt, table, zero_salt, keys, how).drop("_salt")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    hot_rows: int = HOT_KEY_ROWS,
    thin_copies: bool = False,
) -> DataFrame:
    """Run an inner equi-join that salts hot keys to distribute their rows across tasks.

    A first pass counts the keys, so ``rows`` should be a plain scan. The salt is derived from the ``spread_by`` column
    and the input partition id, so exact duplicates are distributed too. Rows of ``table`` are replicated only for the
    hottest keys; AQE can handle any remaining skew. The join keys must have the same types on both sides.

    ``thin_copies`` is for callers that deduplicate downstream. If there are hot keys, each task then deduplicates its
    own rows, which reduces millions of duplicates of a row to a few.
    """
    rows = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_hash = xxhash64(*keys)
    hot_key_counts = (
        rows.groupBy(key_hash.alias("digest"))
        .agg(count("*").alias("size"))
        .filter(col("size") > hot_rows)
    )
    hot_keys = hot_key_counts.orderBy(desc("size")).limit(_MAX_HOT_KEYS).collect()
    if not hot_keys:
        return lookup_join(rows, table, keys)
    salts_per_hot_key = min(math.ceil(hot_keys[0].size / hot_rows), _MAX_SALTS)
    n_salts = when(
        key_hash.isin([key.digest for key in hot_keys]), salts_per_hot_key
    ).otherwise(1)
    row_salt = pmod(F.hash(spread_by, spark_partition_id()), n_salts)
    table_salt = explode(sequence(lit(0), n_salts - 1))
    joined = _join_with_salt(rows, row_salt, table, table_salt, keys, "inner")
    return (joined.distinct() if thin_copies else joined).drop("_salt")


def fetch_rows_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` with ``keys`` on all columns of ``keys`` and materialize the result.

    The keys are deduplicated, so none is hot. If the table is bucketed by these columns, only the keys are shuffled.
    The deduplication includes a zero salt; otherwise Spark might reuse its partitioning and shuffle the table to match.
    """
    distinct_keys = (
        keys.withColumn("_salt", _opaque_zero(keys.columns[0])).distinct().drop("_salt")
    )
    return materialize(table.join(distinct_keys, keys.columns, "left_semi"))


def fill_nulls_from_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` from a lookup table with at most one row per key."""
    joined = lookup_join(
        rows, table.select(*keys, col(column).alias("_offered")), keys, "left"
    )
    return joined.withColumn(column, coalesce(column, "_offered")).select(*rows.columns)


def _opaque_zero(key: str) -> Column:
    return F.hash(key).bitwiseAND(0)


def _join_with_salt(
    rows: DataFrame,
    row_salt: Column,
    table: DataFrame,
    table_salt: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    salted = rows.withColumn("_salt", row_salt)
    return salted.join(table.withColumn("_salt", table_salt), [*keys, "_salt"], how)
