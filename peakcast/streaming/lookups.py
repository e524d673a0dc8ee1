"""Lookup tables for streaming jobs, maintained incrementally as their raw inputs grow.

New files are processed separately and stored as an additional bucketed layer. A layer is compacted with all newer
layers once their combined size exceeds its own. This keeps the number of layers logarithmic, and a row is rewritten
only once the data compacted with it has doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from peakcast.inputs import Inputs
from peakcast.operators.joins import fetch_rows_by_keys
from peakcast.sources.arrivals import Bookmark, advance
from peakcast.sources.buckets import estimate_bucket_count
from peakcast.sources.store import TableStore


def get_unprocessed_inputs(
    store: TableStore,
    name: str,
    inputs: Inputs,
    tables: Sequence[str],
    dependencies: Sequence[str] = (),
) -> Inputs | None:
    """Return the data in the raw ``tables`` not yet processed into table ``name``, or ``None`` if it is up to date.

    Call this inside a store update. If files were only appended, the result has ``newer_than`` set and reads just the
    new files. Otherwise it reads the tables in full. A change in ``dependencies``, which identifies everything else
    that the stored table depends on, also forces a full read.
    """
    state = store.notes.get(f"{name}_inputs", {})
    can_resume = state.get("origin") == list(dependencies)
    previous = (
        [Bookmark(*bookmark) for bookmark in state["bookmarks"]]
        if can_resume
        else [Bookmark()] * len(tables)
    )
    bookmarks, append_only = zip(
        *(
            advance(inputs.spark, inputs.folder, *table)
            for table in zip(tables, previous)
        )
    )
    if list(bookmarks) == previous:
        return None
    store.notes[f"{name}_inputs"] = {
        "origin": list(dependencies),
        "bookmarks": bookmarks,
    }
    modified_times = {
        table: bookmark.modified for table, bookmark in zip(tables, previous)
    }
    return replace(
        inputs, newer_than=modified_times if can_resume and all(append_only) else {}
    )


@dataclass(frozen=True)
class IncrementalLookup:
    """A lookup table with one row per value of ``keys``, derived from the raw ``tables`` by ``build``.

    Applying ``combine`` to the results built from separate sets of files must match a full build from all the files.
    """

    name: str
    keys: Sequence[str]
    tables: Sequence[str]
    build: Callable[[Inputs], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def refresh(
        self, store: TableStore, inputs: Inputs, dependencies: Sequence[str] = ()
    ) -> None:
        """Process input changes since the last refresh. Call inside a store update; see ``get_unprocessed_inputs``."""
        unprocessed = get_unprocessed_inputs(
            store, self.name, inputs, self.tables, dependencies
        )
        if unprocessed is None:
            return
        layers = self.layers(store)
        sizes = self._sizes(store) if unprocessed.newer_than else []
        total_bytes = sum(map(inputs.size, self.tables))
        compaction_candidates = (
            i
            for i, size in enumerate(sizes)
            if size < total_bytes - sum(sizes[: i + 1])
        )
        start = next(compaction_candidates, len(sizes))
        df = self._combined(
            [self.build(unprocessed), *map(store.read, layers[start : len(sizes)])]
        )
        size = total_bytes - sum(sizes[:start])
        store.notes[f"{self.name}_layers"] = [*sizes[:start], size]
        store.write_bucketed(
            self.layers(store)[-1],
            df,
            self.keys,
            estimate_bucket_count(store.spark, size),
        )
        for obsolete_layer in layers[start + 1 :]:
            store.forget(obsolete_layer)

    def fetch(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Return the current row for each of ``keys`` that has a match, without shuffling the stored layers."""
        return self._combined(
            [
                fetch_rows_by_keys(store.read(layer), keys)
                for layer in self.layers(store)
            ]
        )

    def layers(self, store: TableStore) -> list[str]:
        """Return the table names of the stored layers, oldest first."""
        return [
            f"{self.name}_{i}" if i else self.name
            for i in range(len(self._sizes(store)))
        ]

    def _sizes(self, store: TableStore) -> list[int]:
        """Return the size in bytes of the raw input files covered by each layer."""
        return store.notes.get(f"{self.name}_layers", [])

    def _combined(self, dfs: list[DataFrame]) -> DataFrame:
        return (
            self.combine(reduce(DataFrame.unionByName, dfs)) if len(dfs) > 1 else dfs[0]
        )
