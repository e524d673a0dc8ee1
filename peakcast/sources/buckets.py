"""Parquet tables bucketed and sorted by a key, so that joins on that key do not shuffle them.

Spark only reads bucketing metadata from a catalog. Each folder is registered as an external table just long enough to
write or open it, so no persistent metastore is required and no catalog entries are left behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTES_PER_BUCKET = 128 * 1024 * 1024

_MAX_BUCKETS = 100_000


def estimate_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the number of buckets for a table built from ``n_bytes`` of input files."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes * 16 // BYTES_PER_BUCKET
    )
    return min(max(n_bytes // BYTES_PER_BUCKET, parallelism, 2), _MAX_BUCKETS)


def write_buckets(
    rows: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write one sorted file per bucket into a new folder."""
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(rows.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a folder written by ``write_buckets`` in any session. ``keys`` and ``n_buckets`` must match the write."""
    columns = ", ".join(f"`{key}`" for key in keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    layout = f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {n_buckets} BUCKETS"
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {layout} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which does not delete its files."""
    name = f"peakcast_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
