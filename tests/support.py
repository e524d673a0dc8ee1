"""Shared test helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peakcast.operators.charts import chart_history
from peakcast.sources.schemas import CHART_ENTRIES, TABLES
from peakcast.sources.store import TableStore

WORDS_PER_THEME = 12
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def data_folder(name: str) -> str:
    """Return the path to a folder of sample tables under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: str, rows: Iterable[Mapping[str, Any] | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    """Build a small DataFrame. See ``arrow_table`` for the accepted row formats."""
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def chart_entry(
    entry_id: int,
    week_text: str | None,
    song: str,
    performer: str = "Ana",
    **overrides: Any,
) -> dict:
    """Build a raw chart row, defaulting to a song's first week on chart 1."""
    song_fields = {"song_id": song + performer, "song": song, "performer": performer}
    chart_fields = {
        "chart_id": 1,
        "week_text": week_text,
        "position": 50,
        "weeks_on_chart": 1,
    }
    return {"entry_id": entry_id, **song_fields, **chart_fields, **overrides}


def build_chart_history(spark: SparkSession, *entries: dict) -> DataFrame:
    """Build the chart history from raw chart rows."""
    return chart_history(table(spark, CHART_ENTRIES, entries))


def playlist(
    snapshot_id: int, week: date, list_no: int, track_ids: list[str | None]
) -> dict:
    """Build a playlist snapshot row for chart 1."""
    items = [{"track": {"id": track_id}} for track_id in track_ids]
    return {
        "snapshot_id": snapshot_id,
        "chart_id": 1,
        "week": week,
        "list_no": list_no,
        "items": items,
    }


def post(
    post_id: int, ts: datetime, text: str | None = "fine", **overrides: Any
) -> dict:
    """Build a post row, defaulting to an English post fetched at ``ts`` by the query "Glow Ana"."""
    return {
        "post_id": post_id,
        "ts": ts,
        "fetched_at": ts,
        "query": "Glow Ana",
        "lang": "en",
        "text": text,
        **overrides,
    }


def make_themed_corpus(spark: SparkSession) -> DataFrame:
    """Generate documents from ten topics with disjoint vocabularies. The last digit of ``doc`` is the topic."""
    rng = random.Random(0)
    docs = [
        (n, [f"theme{n % 10}word{rng.randrange(WORDS_PER_THEME)}" for _ in range(40)])
        for n in range(400)
    ]
    return table(spark, "doc int, terms array<string>", docs)


def deliveries(df: DataFrame, landing_id: str) -> list[DataFrame]:
    """Split rows into three batches by ID hash, ignoring event time, then repeat the first as a redelivery."""
    return [
        df.where(pmod(F.hash(landing_id), lit(3)) == bucket) for bucket in (0, 1, 2, 0)
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_write(table_name: str) -> Iterator[None]:
    """Inject a failure right after the files for ``table_name`` are written, and expect the block to raise it."""
    original_write_files = TableStore._write_files

    def write_then_fail(store: TableStore, name: str, *args: Any) -> dict[str, str]:
        written = original_write_files(store, name, *args)
        if name == table_name:
            raise InterruptedError("stopped for the test")
        return written

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(TableStore, "_write_files", write_then_fail)
        yield


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. If ``df`` has been collected, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def is_shuffled(plan: str, scan: str) -> bool:
    """Return whether the plan has an Exchange between its root and the first node containing ``scan``."""
    ancestors: list[tuple[int, str]] = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [*(node for node in ancestors if node[0] < depth), (depth, line)]
        if scan in line:
            return any("Exchange" in node for _, node in ancestors)
    raise AssertionError(f"the plan does not read {scan}")


def largest_partition_fraction(df: DataFrame, column: str) -> float:
    """Return the fraction of rows in the largest partition.

    Selecting ``column`` prevents the optimizer from pruning the step that computes it.
    """
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), column).collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", stdout.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression over a ``text`` column holding ``texts`` and return the results in input order."""
    rows = (
        table(spark, "n int, text string", enumerate(texts))
        .select("n", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.n)]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both have the same columns and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _to_sorted_tuples(data: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return non_float_key, repr(row)

    float_mask = [pa.types.is_floating(field.type) for field in data.schema]
    return sorted(zip(*(column.to_pylist() for column in data.columns)), key=sort_key)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
