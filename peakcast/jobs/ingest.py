"""Ingest landed files into stored tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from peakcast.functions.dates import truncate_to_month
from peakcast.operators import catalog, charts
from peakcast.sources import schemas
from peakcast.sources.files import conform_columns, read_csv_table, write_csv_table
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore

CHART_HISTORY = "chart_history"
CHART_QUARANTINE = "chart_quarantine"
PAYLOAD_QUARANTINE = "payload_quarantine"


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a set of CSV files: a header-to-column mapping, plus ``defaults`` for missing columns.

    Each default is a constant or an expression over the mapped columns.
    """

    path: str
    columns: Mapping[str, str]
    defaults: Mapping[str, Column | str | float | None] = field(default_factory=dict)


def conform_csv_files(
    store: TableStore, name: str, schema: str, layouts: Iterable[CsvLayout]
) -> DataFrame:
    """Conform CSV files with different layouts to ``schema``, write them as one table, and return it.

    Unmapped columns are dropped, and files missing a mapped header are rejected. Types are not inferred, so strings
    are preserved exactly.
    """

    def read_layout(layout: CsvLayout) -> DataFrame:
        csv_schema = ", ".join(
            "`{}` string".format(header.replace("`", "``")) for header in layout.columns
        )
        df = read_csv_table(store.spark, layout.path, csv_schema).toDF(
            *layout.columns.values()
        )
        return conform_columns(df, schema, defaults=layout.defaults)

    with store.update():
        return store.write(name, reduce(DataFrame.union, map(read_layout, layouts)))


def import_csv_table(
    spark: SparkSession,
    csv_path: str,
    table: str,
    input_folder: str,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, str | None] | None = None,
) -> None:
    """Import CSV files with custom headers as the raw ``table`` of an input folder. The table must not already exist.

    Rows without a landing ID are assigned increasing IDs in file order.
    """
    schema = schemas.TABLES[table]
    first_column = StructType.fromDDL(schema).names[0]
    id_default = (
        {first_column: monotonically_increasing_id()}
        if first_column.endswith("_id")
        else {}
    )
    df = conform_columns(
        read_csv_table(spark, csv_path),
        schema,
        renames,
        {**id_default, **(defaults or {})},
    )
    df.write.parquet(f"{input_folder}/{table}.parquet")


def merge_chart_entries(store: TableStore, entries: DataFrame) -> DataFrame:
    """Merge raw chart rows into the stored history, quarantine the invalid rows, and return the valid ones.

    Call inside ``store.update()``. Rows are appended to their month partitions and supersede older versions on read.
    The merge is idempotent.
    """
    validated = materialize(charts.validate_entries(entries))
    store.insert_new(
        CHART_QUARANTINE,
        validated.filter("reason IS NOT NULL").drop("week"),
        ["entry_id"],
    )
    valid = validated.filter("reason IS NULL").select(
        *charts.HISTORY_COLUMNS, truncate_to_month("week").alias("month")
    )
    store.append(CHART_HISTORY, valid, "month", charts.current_entries)
    return valid


def read_chart_history(
    store: TableStore, months: Iterable[str] | None = None
) -> DataFrame:
    """Read the latest row per chart, week and song, optionally limited to the given month partitions."""
    return charts.current_entries(store.read(CHART_HISTORY, months)).drop("month")


def ingest_chart_files(store: TableStore, csv_path: str) -> DataFrame:
    """Merge chart CSV files with headers into the stored history, and return the full history."""
    with scratch_scope(store.spark), store.update():
        merge_chart_entries(
            store, read_csv_table(store.spark, csv_path, schemas.CHART_ENTRIES)
        )
    return read_chart_history(store)


def ingest_audio_files(store: TableStore, csv_path: str) -> DataFrame:
    """Load audio CSV files with headers into a typed table with the latest row per song, and return it."""
    with store.update():
        raw_audio = read_csv_table(store.spark, csv_path, schemas.SONG_AUDIO)
        return store.write("song_audio", charts.latest_audio(raw_audio))


def ingest_audio_payloads(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Write and return each track's audio features. Malformed payloads are quarantined with their raw text."""
    with scratch_scope(store.spark), store.update():
        parsed = materialize(catalog.parse_payloads(payloads))
        store.write(
            PAYLOAD_QUARANTINE,
            parsed.filter("NOT is_readable").select(*payloads.columns),
        )
        return store.write("audio_features", catalog.latest_features(parsed))


def export_lyric_corpus(pages: DataFrame, csv_path: str) -> DataFrame:
    """Export lyric pages to indexed CSV files for manual cleaning, and read them back as a later run would."""
    write_csv_table(pages, csv_path, index=True)
    return read_csv_table(pages.sparkSession, csv_path, schemas.LYRIC_PAGES)
