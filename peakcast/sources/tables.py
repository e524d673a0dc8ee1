"""Readers for the raw tables in an input folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from peakcast.functions.arrays import nested_literal
from peakcast.sources.files import read_csv_table, read_json_table
from peakcast.sources.filesystem import SharedPath
from peakcast.sources.schemas import TABLES

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def locate_table(spark: SparkSession, folder: str, name: str) -> SharedPath:
    """Return the first existing file or folder among ``name.parquet``, ``name.csv`` and ``name.json``."""
    for file_format in ("parquet", "csv", "json"):
        if (path := SharedPath(spark, f"{folder}/{name}.{file_format}")).exists():
            return path
    raise FileNotFoundError(
        f"{folder} holds no {name}.parquet, {name}.csv or {name}.json"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` with its declared schema."""
    path = locate_table(spark, folder, name).location
    schema = TABLES[name]
    if path.endswith(".csv"):
        return read_csv_table(spark, path, schema)
    if path.endswith(".json"):
        return read_json_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its files are too small to use them all. Large inputs are unchanged.

    Even a few megabytes of compressed text take seconds to process token by token.
    """
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) < cores
        and sum(SharedPath(spark, unquote(f)).size() for f in files)
        < cores * _MIN_SPLIT_BYTES
    ):
        return scan.repartition(cores)
    return scan


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = nested_literal(
        [dict(zip(struct_type.names, row)) for row in rows],
        ArrayType(struct_type).simpleString(),
    )
    return spark.range(1, numPartitions=1).select(inline(records))
