"""DataFrame helpers shared by the corpus operators. Temporary columns never collide with the caller's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peakcast.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 48


def get_unused_column_name(rows: DataFrame, *reserved_names: str) -> str:
    """Return a temporary column name that is not in ``rows`` or ``reserved_names``."""
    used_names = {name.lower() for name in (*rows.columns, *reserved_names)}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in used_names
    )


def expand_struct(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add every field of a struct as a column, evaluating the struct only once."""
    temp_col = get_unused_column_name(rows)
    rows = rows.withColumn(temp_col, struct_expr)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def add_lookup_column(
    rows: DataFrame, key: Column, table: DataFrame, into: str
) -> DataFrame:
    """Add the column ``into`` by looking up ``key`` in ``table``, which has two columns: unique keys and their values.

    The join is null-safe, and unmatched keys give null. The lookup table is materialized and its size estimated. Up to
    ``MAX_BROADCAST_BYTES``, it is broadcast to avoid shuffling the document text. A larger table is joined directly
    from its files, which lets adaptive query execution split skewed keys.
    """
    key_col = get_unused_column_name(rows, into)
    value_col = get_unused_column_name(rows, into, key_col)
    table = materialize(table.toDF(key_col, value_col))
    entry_bytes = (
        octet_length(to_json(struct(key_col, value_col))) + _ENTRY_OVERHEAD_BYTES
    )
    if (table.agg(F.sum(entry_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        table = broadcast(table)
    joined_df = rows.join(table, key.eqNullSafe(col(key_col)), "left")
    return joined_df.withColumn(into, col(value_col)).drop(key_col, value_col)


def split_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by whether ``key`` is in the single-column DataFrame ``keys``."""
    match_col = get_unused_column_name(rows)
    flagged_df = add_lookup_column(
        rows, key, keys.distinct().select("*", lit(True)), match_col
    )
    return flagged_df.where(isnotnull(match_col)).drop(match_col), flagged_df.where(
        isnull(match_col)
    ).drop(match_col)


def stream_groups(
    rows: DataFrame,
    order: Sequence[Column | str],
    process_group: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Group by the first column, stream each group to ``process_group`` sorted by ``order``, and return its output.

    Unlike ``applyInPandas``, this never loads a whole group into memory. Output batches hold up to ``batch_rows`` rows.
    """
    key = rows.columns[0]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            result
            for _, group in groupby(records, itemgetter(0))
            for result in process_group(group)
        )
        for chunk in batched(results, batch_rows):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )
