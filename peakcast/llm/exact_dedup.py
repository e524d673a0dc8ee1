"""Exact deduplication using a cuckoo filter index of the live documents' digests.

Digests are hash-partitioned into buckets, each with its own filter. A digest that misses the filter is new, so its text
is never shuffled. Only texts with a filter hit are grouped by digest and compared in full, so neither a false positive
nor a hash collision can mark different texts as duplicates.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from peakcast.llm.cuckoo import CuckooFilter
from peakcast.llm.frames import add_lookup_column, split_by_keys, stream_groups
from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore
from peakcast.sources.tables import create_small_table

KEYS_PER_BUCKET = 50_000
KEY_HEX_DIGITS = 15

_BUCKET_SCHEMA = "bucket int, filter binary, counts binary, hits array<bigint>"


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. Single spaces are not rewritten."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build an index and return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are duplicates if their full texts are equal after ``normalize_whitespace``, which treats null as empty. Each
    group keeps the row with the smallest id. Every row is counted, and exactly one per group is kept even if its id is
    repeated. A null id is kept only if all ids in the group are null. Other columns are ignored, and an empty input
    returns no rows.
    """
    return DigestIndex.of(docs).duplicates()


@dataclass(frozen=True)
class _PendingChanges:
    """Inserts (``docs``, ``entries``) and deleted entries (``gone``) since the save identified by ``stamp``."""

    stamp: str
    docs: DataFrame
    entries: DataFrame
    gone: DataFrame

    def adding(self, docs: DataFrame, entries: DataFrame) -> _PendingChanges:
        return replace(
            self, docs=self.docs.union(docs), entries=self.entries.union(entries)
        )

    def removing(self, deleted: DataFrame) -> _PendingChanges:
        docs, entries = (
            _split_by_ids(df, deleted)[1] for df in (self.docs, self.entries)
        )
        return _PendingChanges(self.stamp, docs, entries, self.gone.union(deleted))


@dataclass(frozen=True)
class DigestIndex:
    """A deduplication index of live ``docs``, their ``entries`` (id and digest), and the ``buckets`` of their keys.

    Each bucket holds a cuckoo filter, the live document count per key, and the keys that had a filter hit.
    ``insert`` and ``delete`` return a new index and rewrite only the affected buckets. Texts are read lazily from the
    input DataFrames, whose data must not change until the index is saved.
    """

    docs: DataFrame
    entries: DataFrame
    buckets: DataFrame
    n_buckets: int
    unsaved: _PendingChanges | None = None

    @classmethod
    def of(cls, docs: DataFrame) -> DigestIndex:
        """Build an index from ``docs``."""
        return cls._build(docs.select("doc_id", "text"), _entries(docs))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        """Load the latest version of the index from ``folder``."""
        store = TableStore(spark, folder)
        docs, entries = (
            _exclude_deleted_rows(store.read(name), store.read("deletions"))
            for name in ("docs", "entries")
        )
        buckets = _get_latest_buckets(store.read("buckets")).drop("version")
        no_changes = _PendingChanges(
            store.notes["stamp"], docs.limit(0), entries.limit(0), entries.limit(0)
        )
        return cls(docs, entries, buckets, store.notes["n_buckets"], no_changes)

    def save(self, folder: str) -> DigestIndex:
        """Write the index and its texts to ``folder`` as a new version, and return the reloaded index.

        An index loaded from the folder's latest version is saved incrementally, appending only new texts, deleted ids
        and the affected buckets. The folder is overwritten for any other index, or if the index was rebucketed or at
        least half of its stored texts were deleted. Deleted texts remain in the files until such an overwrite.
        """
        with TableStore(self.docs.sparkSession, folder).update() as store:
            version = store.notes.get("version", 0) + 1
            if self._continues(store):
                self._append_changes(store, lit(version).alias("version"))
            else:
                self._write_whole(store, lit(version).alias("version"))
            store.notes.update(
                version=version, stamp=uuid4().hex, n_buckets=self.n_buckets
            )
        return self.load(self.docs.sparkSession, folder)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Insert documents, rebucketing the entries if the buckets have grown far beyond their target size."""
        new_docs = docs.select("doc_id", "text")
        new_entries = _entries(docs)
        docs = self.docs.union(new_docs)
        entries = self.entries.union(new_entries)
        if entries.count() > 4 * KEYS_PER_BUCKET * self.n_buckets:
            return self._build(docs, entries)
        buckets = _update_bucket_counts(self.buckets, self.n_buckets, new_entries, 1)
        return DigestIndex(
            docs,
            entries,
            buckets,
            self.n_buckets,
            self.unsaved and self.unsaved.adding(new_docs, new_entries),
        )

    def delete(self, ids: DataFrame) -> DigestIndex:
        """Delete documents whose ``doc_id`` is in ``ids``. Keys with no documents left are removed from the filters."""
        deleted, entries = _split_by_ids(self.entries, ids)
        deleted = materialize(deleted)
        _, docs = _split_by_ids(self.docs, deleted)
        buckets = _update_bucket_counts(self.buckets, self.n_buckets, deleted, -1)
        return DigestIndex(
            docs,
            entries,
            buckets,
            self.n_buckets,
            self.unsaved and self.unsaved.removing(deleted),
        )

    def duplicates(self) -> DataFrame:
        """Return the ``find_exact_duplicates`` result for the live documents."""
        hits = self.buckets.select(explode("hits").alias("key"))
        candidate_ids = materialize(
            lookup_join(self.entries, hits, ["key"]).select("doc_id")
        )
        _, unique_entries = _split_by_ids(self.entries, candidate_ids)
        candidate_texts = _get_normalized_texts(self.docs, candidate_ids)
        verified = lookup_join(
            candidate_texts, _groups(candidate_texts), ["digest", "content"]
        )
        verified = verified.selectExpr(
            "digest", "doc_id", "keep_id", "group_size", "row = keep_row AS kept"
        )
        singletons = unique_entries.selectExpr(
            "digest", "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
        )
        sha256 = lower(F.hex("digest")).alias("text_sha256")
        return singletons.unionByName(verified).select(
            "doc_id", "keep_id", "group_size", "kept", sha256
        )

    def match(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with the ``keep_id`` and ``group_size`` of its live duplicates, or nulls if none.

        Does not modify the index, and reads only the filters from the buckets.
        """
        probes = _entries(docs)
        rows = _union_keys_with_buckets(
            probes.select("key").distinct(),
            self.buckets.select("bucket", "filter"),
            self.n_buckets,
        )
        hits = materialize(stream_groups(rows, ["key"], _probe_bucket, "key bigint"))
        probe_texts = _get_normalized_texts(
            docs, lookup_join(probes, hits, ["key"]).select("doc_id")
        )
        indexed_texts = _get_normalized_texts(
            self.docs, lookup_join(self.entries, hits, ["key"]).select("doc_id")
        )
        matches = lookup_join(
            probe_texts, _groups(indexed_texts), ["digest", "content"]
        )
        join_key = struct("doc_id", "digest")
        duplicate_groups = matches.select(
            join_key, struct("keep_id", "group_size")
        ).distinct()
        return add_lookup_column(probes, join_key, duplicate_groups, "copies").select(
            "doc_id", "copies.*"
        )

    def _continues(self, store: TableStore) -> bool:
        """Return whether appending the pending changes to the store reproduces this index without too many dead rows."""
        if not self.unsaved or self.unsaved.stamp != store.notes.get("stamp"):
            return False
        return store.read("entries").count() < 2 * (
            self.entries.count() - self.unsaved.entries.count()
        )

    def _append_changes(self, store: TableStore, version: Column) -> None:
        changed_entries = self.unsaved.entries.union(self.unsaved.gone)
        affected_buckets = self.buckets.join(
            changed_entries.select(_bucket_id(self.n_buckets)).distinct(),
            "bucket",
            "left_semi",
        )
        store.append("docs", self.unsaved.docs.select("*", version))
        store.append("entries", self.unsaved.entries.select("*", version))
        store.append(
            "deletions", self.unsaved.gone.select("doc_id", version).distinct()
        )
        store.append(
            "buckets",
            affected_buckets.select("*", version),
            combine=_get_latest_buckets,
        )

    def _write_whole(self, store: TableStore, version: Column) -> None:
        store.write("docs", self.docs.select("*", version))
        store.write("entries", self.entries.select("*", version))
        store.write("deletions", self.entries.select("doc_id", version).limit(0))
        store.write("buckets", self.buckets.select("*", version))

    @classmethod
    def _build(cls, docs: DataFrame, entries: DataFrame) -> DigestIndex:
        spark = docs.sparkSession
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(math.ceil(entries.count() / KEYS_PER_BUCKET), 4 * n_partitions)
        return cls(
            docs,
            entries,
            _update_bucket_counts(
                create_small_table(spark, [], _BUCKET_SCHEMA), n_buckets, entries, 1
            ),
            n_buckets,
        )


class Bucket:
    """The mutable in-memory state of one index bucket while a task updates it."""

    def __init__(
        self,
        serialized_filter: bytes | None = None,
        counts: bytes = b"",
        hits: Iterable[int] = (),
    ) -> None:
        self.filter = (
            CuckooFilter(serialized_filter) if serialized_filter else CuckooFilter()
        )
        pairs = array("q", counts)
        self.counts = dict(zip(pairs[::2], pairs[1::2]))
        self.hits = set(hits)

    def add(self, key: int, n_docs: int) -> None:
        """Increase a key's document count. Only keys that hit the filter or occur repeatedly can be duplicates."""
        is_hit = key in self.filter
        if is_hit or n_docs > 1:
            self.hits.add(key)
        if is_hit and key in self.counts:
            self.counts[key] += n_docs
            return
        self.counts[key] = n_docs
        if not self.filter.insert(key):
            self.filter = CuckooFilter.holding(self.counts, 2 * self.filter.n_rows)

    def remove(self, key: int, n_docs: int) -> None:
        """Decrease a live key's document count, removing the key when it reaches zero."""
        self.counts[key] -= n_docs
        if self.counts[key] <= 1:
            self.hits.discard(key)
        if not self.counts[key]:
            del self.counts[key]
            self.filter.delete(key)

    def stored(self) -> tuple[bytes, bytes, list[int]]:
        counts = array("q", (value for pair in self.counts.items() for value in pair))
        return bytes(self.filter), counts.tobytes(), sorted(self.hits)


def _compute_digest(content: Column) -> Column:
    return unhex(sha2(content, 256)).alias("digest")


def _entries(docs: DataFrame) -> DataFrame:
    """Return each row's id, the SHA-256 ``digest`` of its normalized text, and the digest prefix as integer ``key``."""
    entries = materialize(
        docs.select("doc_id", _compute_digest(normalize_whitespace()))
    )
    return entries.withColumn(
        "key",
        conv(substring(F.hex("digest"), 1, KEY_HEX_DIGITS), 16, 10).cast("bigint"),
    )


def _split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_keys(rows, col("doc_id"), ids.select("doc_id"))


def _exclude_deleted_rows(stored: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the stored rows whose id was not deleted in a later version."""
    with_deletions = add_lookup_column(
        stored,
        col("doc_id"),
        deletions.groupBy("doc_id").agg(F.max("version")),
        "deleted_in",
    )
    return with_deletions.filter("deleted_in IS NULL OR deleted_in <= version").drop(
        "version", "deleted_in"
    )


def _get_latest_buckets(stored: DataFrame) -> DataFrame:
    latest_versions = stored.groupBy("bucket").agg(F.max("version").alias("version"))
    return stored.join(latest_versions, ["bucket", "version"], "left_semi").select(
        *stored.columns
    )


def _get_normalized_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the normalized text, digest and a unique ``row`` id for each document in ``ids``."""
    matched_docs, _ = _split_by_ids(docs.select("doc_id", "text"), ids)
    texts = matched_docs.select("doc_id", normalize_whitespace().alias("content"))
    return materialize(
        texts.select(
            "*",
            _compute_digest(col("content")),
            monotonically_increasing_id().alias("row"),
        )
    )


def _groups(texts: DataFrame) -> DataFrame:
    """Return one row per distinct text. Partial aggregation combines duplicates within each task before the shuffle."""
    canonical_row = expr(
        "min(struct(doc_id IS NULL, doc_id AS keep_id, row AS keep_row)) AS keeper"
    )
    groups = texts.groupBy("digest", "content").agg(
        canonical_row, count("*").alias("group_size")
    )
    return groups.select(
        "digest", "content", "keeper.keep_id", "keeper.keep_row", "group_size"
    )


def _bucket_id(n_buckets: int) -> Column:
    return (col("key") % n_buckets).cast("int").alias("bucket")


def _union_keys_with_buckets(
    keys: DataFrame, buckets: DataFrame, n_buckets: int
) -> DataFrame:
    """Union the keys with the stored buckets they map to. Bucket rows have a null key, so they sort first by key."""
    keys = keys.select(_bucket_id(n_buckets), "*")
    affected_buckets = buckets.join(
        keys.select("bucket").distinct(), "bucket", "left_semi"
    )
    return keys.unionByName(affected_buckets, allowMissingColumns=True)


def _update_bucket_counts(
    buckets: DataFrame, n_buckets: int, entries: DataFrame, sign: int
) -> DataFrame:
    """Return the buckets after adding (``sign=1``) or removing (``sign=-1``) ``entries``.

    Counts are pre-aggregated so that a hot key is shuffled only once per batch of rows.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = pc.value_counts(batch["key"]).flatten()
            yield pa.record_batch({"key": keys, "change": pc.multiply(counts, sign)})

    deltas = materialize(
        entries.select("key").mapInArrow(count_keys, "key bigint, change bigint")
    )
    rows = _union_keys_with_buckets(deltas, buckets, n_buckets)
    updated_buckets = materialize(
        stream_groups(rows, ["key"], _update_bucket, _BUCKET_SCHEMA, batch_rows=8)
    )
    return updated_buckets.union(
        buckets.join(updated_buckets.select("bucket"), "bucket", "left_anti")
    )


def _update_bucket(rows: Iterator[tuple]) -> Iterator[tuple]:
    bucket = Bucket()
    for bucket_id, key, delta, *bucket_state in rows:
        if key is None:
            bucket = Bucket(*bucket_state)
        elif delta > 0:
            bucket.add(key, delta)
        else:
            bucket.remove(key, -delta)
    yield bucket_id, *bucket.stored()


def _probe_bucket(rows: Iterator[tuple]) -> Iterator[tuple]:
    cuckoo_filter = CuckooFilter()
    for _, key, serialized_filter in rows:
        if key is None:
            cuckoo_filter = CuckooFilter(serialized_filter)
        elif key in cuckoo_filter:
            yield (key,)
