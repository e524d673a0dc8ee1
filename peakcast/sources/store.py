"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and a small JSON manifest, published last, lists the current subfolders::

    outbox/write=3f9c.../week=2020-01-04/part-....parquet
    outbox/write=b210.../week=2020-01-11/part-....parquet
    _versions/0000000002.json

A job that fails at any point leaves the last committed version readable, and files are never overwritten or deleted.
Each store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from peakcast.sources.buckets import read_buckets, write_buckets
from peakcast.sources.filesystem import SharedPath
from peakcast.sources.scratch import new_folder_path

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_PARTITION = 64
_UNPARTITIONED = ""

CombineFn = Callable[[DataFrame], DataFrame]


class SettingsMismatchError(ValueError):
    """A folder already holds the output of a job with other settings."""


class TableStore:
    """Manages the tables, saved models and ``notes`` (small JSON metadata values) in one output folder.

    A table can be partitioned ``by`` a date or integer column, and is then updated one partition at a time. Changes
    become visible to other readers when the enclosing ``update`` block commits.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        names = SharedPath(spark, f"{self.root}/_versions").children()
        self._version = max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
        self._load_latest_version()

    @classmethod
    def create(cls, spark: SparkSession, prefix: str) -> TableStore:
        """An empty store in a new folder under ``spark.checkpoint.dir``."""
        store = cls(spark, new_folder_path(spark, prefix))
        log.info("storing %s in %s", prefix, store.root)
        return store

    @contextmanager
    def update(self) -> Iterator[TableStore]:
        """Commit all changes made in the block as one version, or roll them back if the block raises."""
        self._load_latest_version()
        try:
            yield self
            manifest = {
                "tables": self._tables,
                "models": self._models,
                "notes": self.notes,
            }
            self._version_file(self._version + 1).publish_text(json.dumps(manifest))
            self._version += 1
        except BaseException:
            self._load_latest_version()
            raise

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def claim(self, **settings: Any) -> None:
        """Note whose output this is, refusing a folder that was claimed with other settings."""
        stored_settings = self.notes.setdefault("settings", settings)
        if stored_settings != settings:
            raise SettingsMismatchError(
                f"{self.root} holds a run with other settings: {stored_settings}"
            )

    def parts(self, name: str) -> list[str]:
        """Return a table's sorted partition values, or an empty list if it does not exist."""
        return sorted(self._tables[name]["parts"]) if name in self else []

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the partitions in ``parts``."""
        if name not in self._tables:
            raise FileNotFoundError(
                f"{self.root} holds no table {name!r}, only {sorted(self._tables)}"
            )
        table = self._tables[name]
        if "buckets" in table:
            path = SharedPath(
                self.spark, f"{self.root}/{name}/{table['parts'][_UNPARTITIONED][0]}"
            ).qualified()
            return read_buckets(
                self.spark,
                path,
                StructType.fromJson(table["schema"]),
                **table["buckets"],
            )
        selected_parts = table["parts"] if parts is None else parts
        return self._scan(
            name,
            [
                folder
                for part in selected_parts
                for folder in table["parts"].get(part, [])
            ],
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        by: str | None = None,
        parts: Iterable[str] = (),
        order: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table or, with ``by``, only the partitions present in ``rows`` or listed in ``parts``.

        Return the written rows, read back from storage. Each file is sorted by the ``order`` columns. Disable
        ``rebalance`` to save a shuffle if the rows are already clustered by partition in reasonably sized tasks.
        """
        written = self._write_files(name, rows, by, order, rebalance)
        partitions = self._tables[name]["parts"]
        for part in parts if by else list(partitions):
            partitions.pop(part, None)
        partitions.update({part: [folder] for part, folder in written.items()})
        return self._scan(name, list(written.values()))

    def write_bucketed(
        self, name: str, rows: DataFrame, keys: Sequence[str], n_buckets: int
    ) -> None:
        """Overwrite a table, bucketing it by ``keys``. Any other kind of write drops the bucketing metadata."""
        folder = f"write={uuid4().hex}"
        buckets = {"keys": list(keys), "n_buckets": n_buckets}
        write_buckets(
            rows,
            SharedPath(self.spark, f"{self.root}/{name}/{folder}").qualified(),
            **buckets,
        )
        self._tables[name] = {
            "parts": {_UNPARTITIONED: [folder]},
            "schema": rows.schema.jsonValue(),
            "buckets": buckets,
        }

    def insert_new(
        self, name: str, rows: DataFrame, keys: Sequence[str], by: str | None = None
    ) -> DataFrame:
        """Insert one row for each key that is not already in the table, and return the inserted rows.

        Rows with the same key must be exact duplicates. Only the partitions present in ``rows`` are checked.
        """
        new_rows = rows.dropDuplicates(list(keys))
        if name in self:
            stored_rows = self.read(name, distinct_partitions(rows, by) if by else None)
            # Semi-join first so that a small batch can be broadcast, which avoids shuffling the stored keys.
            existing_rows = stored_rows.join(
                rows.select(*keys).distinct(), list(keys), "left_semi"
            )
            new_rows = new_rows.join(existing_rows, list(keys), "left_anti").select(
                *rows.columns
            )
        return self.append(name, new_rows, by)

    def append(
        self,
        name: str,
        rows: DataFrame,
        by: str | None = None,
        combine: CombineFn | None = None,
        order: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``rows`` in new folders without modifying existing files, and return the appended rows.

        With ``combine``, the table is merge-on-read: a base plus deltas, to which readers apply ``combine``. The
        function must preserve the columns and give the same result if some of the rows were already combined.

        A partition is fully compacted when its deltas exceed its base in size. If it only has too many folders, the
        newest ones are compacted. In both cases a row is rewritten only once the data compacted with it has doubled.

        Each file is sorted by the ``order`` columns to enable data skipping. ``rebalance`` works as in ``write`` and
        also applies to the output of ``combine``.
        """
        written = self._write_files(name, rows, by, order, rebalance)
        partitions = self._tables[name]["parts"]
        to_compact = {}
        for part, folder in written.items():
            folders = partitions.setdefault(part, [])
            folders.append(folder)
            is_fragmented = len(folders) > MAX_FOLDERS_PER_PARTITION
            if is_fragmented or (combine and len(folders) > 2):
                start = self._first_outgrown(name, folders)
                if start == 0 or (is_fragmented and start is not None):
                    to_compact[part] = start
        if to_compact:
            df = self._scan(
                name,
                [
                    folder
                    for part, start in to_compact.items()
                    for folder in partitions[part][start:]
                ],
            )
            compacted = self._write_files(
                name, combine(df) if combine else df, by, order, rebalance
            )
            for part, start in to_compact.items():
                partitions[part][start:] = (
                    [compacted[part]] if part in compacted else []
                )
        return self._scan(name, list(written.values()))

    def merge(
        self, name: str, rows: DataFrame, by: str, combine: CombineFn
    ) -> DataFrame:
        """Merge ``rows`` into their partitions using ``combine``, and return the rewritten partitions."""
        if name in self:
            rows = rows.unionByName(
                self.read(name, distinct_partitions(rows, by)).select(*rows.columns)
            )
        return self.write(name, combine(rows), by)

    def replace_rows(
        self, name: str, rows: DataFrame, delete_keys: DataFrame, by: str
    ) -> None:
        """Delete the stored rows that match ``delete_keys`` on all of its columns, and insert ``rows``."""
        parts: list[str] = []
        if name in self:
            parts = distinct_partitions(delete_keys, by)
            rows = rows.unionByName(
                self.read(name, parts).join(
                    delete_keys, delete_keys.columns, "left_anti"
                )
            )
        self.write(name, rows, by, parts)

    def forget(self, name: str) -> None:
        """Drop a table from the next version. Its files are left for retention cleanup."""
        del self._tables[name]

    def new_model_folder(self, name: str) -> str:
        """Register and return a new folder path for saving the model ``name``."""
        self._models[name] = f"{name}/write={uuid4().hex}"
        return self.model_folder(name)

    def model_folder(self, name: str) -> str:
        """Return the folder in which the model ``name`` was last saved."""
        return f"{self.root}/{self._models[name]}"

    def current_folders(self) -> list[str]:
        """List the folders in the latest version. All other table and model folders are left for retention cleanup."""
        table_folders = (
            f"{name}/{folder}"
            for name, table in self._tables.items()
            for folders in table["parts"].values()
            for folder in folders
        )
        return sorted(
            f"{self.root}/{folder}"
            for folder in (*table_folders, *self._models.values())
        )

    def _write_files(
        self,
        name: str,
        rows: DataFrame,
        by: str | None,
        order: Sequence[str] = (),
        rebalance: bool = True,
    ) -> dict[str, str]:
        """Write ``rows`` to a new subfolder of the table and return a mapping of partition value to folder."""
        folder = f"write={uuid4().hex}"
        path = f"{self.root}/{name}/{folder}"
        if by and rebalance:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            rows = rows.hint("rebalance", by)
        if order:
            rows = rows.sortWithinPartitions(*filter(None, [by, *order]))
        if by is None:
            rows.write.parquet(path)
            written = {_UNPARTITIONED: folder}
        else:
            rows.write.partitionBy(by).parquet(path)
            children = [
                child
                for child in SharedPath(self.spark, path).children()
                if child.startswith(f"{by}=")
            ]
            written = {
                child.removeprefix(f"{by}="): f"{folder}/{child}" for child in children
            }
        self._tables.setdefault(name, {"parts": {}})["schema"] = rows.schema.jsonValue()
        self._tables[name].pop("buckets", None)
        return written

    def _first_outgrown(self, name: str, folders: list[str]) -> int | None:
        """Return the index of the first folder that is smaller than all later folders combined, or ``None``."""
        sizes = [
            SharedPath(self.spark, f"{self.root}/{name}/{folder}").size()
            for folder in folders
        ]
        return next(
            (i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])), None
        )

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        base = f"{self.root}/{name}"
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*(f"{base}/{f}" for f in folders))
        )
        return rows.selectExpr(*(f"`{column}`" for column in schema.names))

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _load_latest_version(self) -> None:
        while self._version_file(self._version + 1).exists():
            self._version += 1
        manifest = (
            json.loads(self._version_file(self._version).read_text())
            if self._version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._models: dict[str, str] = manifest.get("models", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})


def distinct_partitions(rows: DataFrame, by: str) -> list[str]:
    """Collect the distinct partition values in ``rows`` as strings: at most one per date or shard."""
    return [
        row[0]
        for row in rows.select(by).distinct().select(col(by).cast("string")).collect()
    ]


def save_table(rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``rows`` as the only table in a new store, and return them read back from storage."""
    with TableStore.create(rows.sparkSession, name).update() as store:
        return store.write(name, rows, by)
