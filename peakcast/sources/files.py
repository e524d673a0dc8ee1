"""CSV and JSON readers and writers that round-trip values losslessly."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would be dropped from any value that also contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and the empty string as "". Spark only distinguishes them on read if nullValue
# is non-empty, so use a random sentinel that does not occur in any file.
_EMPTY_FIELD = uuid4().hex
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "nullValue": _EMPTY_FIELD}
# Column names that libraries such as pandas use for a saved row index.
_INDEX_HEADERS = ("", "Unnamed: 0")
# Spark's writers truncate timestamps to milliseconds by default.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Multiline CSV files are not splittable, so each file must be small enough for a single task.
_ROWS_PER_CSV_FILE = 250_000


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def write_csv_table(df: DataFrame, path: str, index: bool = False) -> None:
    """Write UTF-8 CSV files with a header row into a new folder.

    Arrays, maps and structs are serialized as JSON. ``index`` adds an unnamed leading column of unique row IDs.
    """
    columns = [
        to_json(field.name).alias(field.name) if _is_nested(field) else field.name
        for field in df.schema
    ]
    if index:
        columns.insert(0, monotonically_increasing_id().alias(""))
    writer = df.select(*columns).write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE
    )
    writer.csv(path, timestampFormat=_TIMESTAMP_FORMAT)


def read_csv_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files with a header row, dropping any saved index column.

    Columns in ``schema`` are matched by name and all others are ignored. Values that cannot be parsed as their
    declared type become null. Missing columns or inconsistent headers across files raise an error. Without a schema,
    types are inferred in an extra pass.
    """
    header_row = spark.read.text(path, lineSep="\n").first()
    header_line = header_row.value if header_row else ""
    headers = next(csv.reader([header_line]))
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    reader = spark.read.options(**CSV_READ_OPTIONS).option("lineSep", line_sep)

    if schema is None:
        df = reader.csv(path, inferSchema=True)
        return df.drop(
            *(
                name
                for name, header in zip(df.columns, headers)
                if header in _INDEX_HEADERS
            )
        )

    target_schema = StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if name not in headers]
    if missing:
        raise MissingColumnsError(
            f"{path} lacks the required columns {', '.join(missing)}"
        )
    if header_line.startswith(","):
        headers[0] = _EMPTY_FIELD
    flat_types = {
        field.name: field.dataType for field in target_schema if not _is_nested(field)
    }
    file_schema = StructType(
        [
            StructField(header, flat_types.get(header, StringType()))
            for header in headers
        ]
    )
    return reader.csv(path, schema=file_schema, enforceSchema=False).select(
        *(
            from_json(f.name, f.dataType).alias(f.name) if _is_nested(f) else f.name
            for f in target_schema
        )
    )


def write_json_table(df: DataFrame, path: str) -> None:
    """Write JSON Lines files with microsecond-precision timestamps into a new folder."""
    df.write.json(path, timestampFormat=_TIMESTAMP_FORMAT)


def read_json_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines files, failing fast on any record that does not match the schema."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def conform_columns(
    df: DataFrame,
    schema: str,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, Column | str | float | None] | None = None,
) -> DataFrame:
    """Conform a DataFrame from an external source to a declared schema.

    Apply ``renames``, fill missing columns from ``defaults`` and drop columns that are not in the schema. Values that
    cannot be cast to their declared type become null.
    """
    renamed_df = df.withColumnsRenamed(dict(renames or {}))
    exprs = {name: lit(value) for name, value in (defaults or {}).items()}
    target_schema = StructType.fromDDL(schema)
    exprs.update(
        {name: col(name) for name in target_schema.names if name in renamed_df.columns}
    )
    missing = [name for name in target_schema.names if name not in exprs]
    if missing:
        raise MissingColumnsError(f"no column or default for {', '.join(missing)}")
    return renamed_df.select(
        *(
            exprs[field.name].try_cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))
