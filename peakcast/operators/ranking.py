"""Ranking, top-N and running total operators that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    rank,
    spark_partition_id,
)

from peakcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]

MAX_WINDOW_ROWS = 50_000


def row_index_in_group(keys: Sequence[str], order_by: SortOrder) -> Column:
    """Return the 0-based row index within each group. Use only for groups that are known to be small."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at most ``n`` rows
    per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def top_n_distinct_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Like ``top_n_per_key``, but deduplicate rows that tie on ``order_by``. Still needs only one shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rank_functions = {
        rank_col: dense_rank(),
        "_first_copy": rank(),
        "_place": F.row_number(),
    }
    ranked = rows.withColumns(
        {name: function.over(window) for name, function in rank_functions.items()}
    )
    return ranked.filter(f"{rank_col} <= {n} AND _place = _first_copy").drop(
        "_place", "_first_copy"
    )


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def latest_row(rows: DataFrame, keys: Sequence[str], landing_id: str) -> DataFrame:
    """Return the most recently ingested row per key, without merging in values from older rows."""
    return first_row_per_key(rows, keys, [desc(landing_id)])


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    group_size: float,
) -> DataFrame:
    """Add a 0-based row index per key, where ``group_size`` is an upper bound on the rows per key.

    Small groups are each sorted in a single task. If a group can be large, the index is computed as a running total
    over range partitions.
    """
    if group_size <= MAX_WINDOW_ROWS:
        return rows.withColumn(output_col, row_index_in_group(keys, order_by))
    running_counts = with_running_totals(
        rows.withColumn("rows", lit(1)), order_by, ["rows"], keys
    )
    numbered = running_counts.select(*rows.columns, "running_rows").withColumn(
        output_col, expr("int(running_rows - 1)")
    )
    return numbered.drop("running_rows")


def top_n_rows(
    rows: DataFrame, order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the global top ``n`` rows with a 0-based index. Only those ``n`` rows go through the global window."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_index_in_group([], order_by))
    )


def with_running_totals(
    rows: DataFrame,
    order_by: SortOrder,
    columns: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add each column's cumulative sum as ``running_<column>`` and its group total as ``total_<column>``.

    A plain window would process a whole group in one task. Instead, the rows are range-partitioned, each partition is
    summed independently, and only the partition sums are accumulated in a single task. ``order_by`` must have no ties
    within a group, and ``group_keys`` must not contain nulls.
    """
    # Range boundaries are sampled, so materialize to ensure that both uses below see the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*group_keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*group_keys, "_slice"]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = partition_sums.select(
        *partition_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_offsets = partitioned.join(
        materialize(offsets), partition_keys
    ).repartitionById(n_partitions, "_slice")
    return with_offsets.withColumns(running_totals).drop("_slice")


def lower_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values per key, using the lower middle value for even counts."""
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    upper_half = with_running_totals(counts, [column], ["count"], keys).filter(
        "2 * running_count >= total_count"
    )
    return upper_half.groupBy(*keys).agg(F.min(column).alias("median"))
