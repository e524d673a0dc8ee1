"""Small corpora and helpers shared by the corpus operator tests. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "é 😀 世界   \x00 end",
    "...",
    "tie tie",
    "tie tie",
    "x" * 70_000,
]
# Column names that could collide with an operator's internal columns or that need quoting.
CLASHING_COLUMNS = [
    "_work0",
    "_WORK1",
    "key",
    "value",
    "count",
    "node",
    "size",
    "weight",
    "label",
    "a.b",
    "it`s",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, DOCS_SCHEMA, enumerate(texts))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from ``EDGE_CASE_TEXTS``, plus a duplicate row and two rows with null ids."""
    return table(
        spark,
        DOCS_SCHEMA,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), (None, None)],
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_are_intact(df: DataFrame) -> None:
    collected = df.toArrow()
    assert collected.num_rows > 0
    assert all(
        set(collected[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS
    )
    assert [
        name for name in df.columns if name.lower().startswith("_work")
    ] == CLASHING_COLUMNS[:2]


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by ``doc_id``, which must be unique."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def read_sample_table(folder: str, name: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        if Path(folder, f"{name}.parquet").exists():
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n)
    ]
