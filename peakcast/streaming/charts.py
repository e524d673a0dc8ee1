"""Streaming ingestion of chart entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peakcast.functions.dates import truncate_to_month
from peakcast.jobs.ingest import merge_chart_entries, read_chart_history
from peakcast.operators.charts import rising_lists
from peakcast.sources.store import TableStore, distinct_partitions
from peakcast.streaming.feeds import fold_into

RISING_LISTS = "rising_lists"


def start_rising_songs(
    stream: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates chart history and each edition's rising songs, handling late data and corrections."""

    def process_batch(batch: DataFrame) -> None:
        months = distinct_partitions(merge_chart_entries(store, batch), "month")
        rising_songs = rising_lists(read_chart_history(store, months))
        store.write(
            RISING_LISTS,
            rising_songs.withColumn("month", truncate_to_month("week")),
            "month",
        )

    return fold_into(stream, store, process_batch, trigger_interval)


def read_rising_songs(store: TableStore) -> DataFrame:
    """Read the size of each chart edition and the IDs of its rising songs."""
    return store.read(RISING_LISTS).drop("month")
