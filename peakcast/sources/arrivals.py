"""Detect new files in a raw table from file metadata, without reading their contents or storing a file list."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from peakcast.sources.tables import locate_table


class Bookmark(NamedTuple):
    """A table's high-water mark: its fingerprint, latest file modification time (ms) and file listing digest."""

    fingerprint: str = ""
    modified: int = 0
    digest: int = 0


def advance(
    spark: SparkSession, folder: str, name: str, previous: Bookmark
) -> tuple[Bookmark, bool]:
    """Return the table's current bookmark and whether ``filter_files_modified_after`` covers all changes to it.

    The flag is false if the table has changed since ``previous`` and a file was rewritten or deleted, a new file has
    an old modification time, or the table is not Parquet.
    """
    path = locate_table(spark, folder, name)
    fingerprint = path.fingerprint()
    if fingerprint == previous.fingerprint:
        return previous, True
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path.location)
    )
    mtime = unix_millis("modificationTime")
    file_hash = xxhash64("path", "length", mtime)
    aggregates = (
        F.max(mtime),
        bit_xor(file_hash),
        bit_xor(when(mtime <= previous.modified, file_hash)),
    )
    max_mtime, digest, old_digest = (
        value or 0 for value in files.agg(*aggregates).first()
    )
    return Bookmark(
        fingerprint, max_mtime, digest
    ), old_digest == previous.digest and path.location.endswith(".parquet")


def filter_files_modified_after(scan: DataFrame, modified_ms: int) -> DataFrame:
    """Keep rows from Parquet files modified after ``modified_ms``. Other files are pruned without being opened."""
    return scan.filter(
        col("_metadata.file_modification_time") > timestamp_millis(lit(modified_ms))
    )
