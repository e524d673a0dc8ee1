"""Exactly-once handoff of rows from one streaming job to the next.

The upstream job commits a handoff in the same store version as the rest of its micro-batch. Only after that commit is
it published atomically to a numbered folder, which the downstream job reads as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peakcast.sources.filesystem import SharedPath
from peakcast.sources.store import TableStore

HANDOFF = "hand_over"


@dataclass(frozen=True)
class QueryChain:
    """A chain of streaming queries, each feeding the next, managed as a single query."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def hand_over(store: TableStore, df: DataFrame) -> None:
    """Stage the next handoff inside a store update. Call ``publish_handoff`` after the update commits."""
    publish_handoff(store)
    store.write(HANDOFF, df)
    store.notes["n_hand_overs"] = store.notes.get("n_hand_overs", 0) + 1


def publish_handoff(store: TableStore) -> None:
    """Publish the staged handoff to the downstream job. Does nothing if it is already published."""
    folder = SharedPath(
        store.spark, f"{store.root}/_relay/{store.notes.get('n_hand_overs', 0):010d}"
    )
    if HANDOFF in store and not folder.exists():
        folder.publish(store.read(HANDOFF).write.parquet)


def read_handoff_stream(store: TableStore, schema: str) -> DataFrame:
    """Read the published handoffs as a stream. A handoff is never split across micro-batches."""
    folder = SharedPath(store.spark, f"{store.root}/_relay")
    folder.make_folder()
    return (
        store.spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder.location)
    )
