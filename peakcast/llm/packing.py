"""Fixed-length sequence packing with best-fit decreasing, following Ding et al. (2024), "Fewer Truncations Improve
Language Modeling".

Documents are hash-partitioned into pools of a few megabytes, and each pool is packed independently. This costs one
shuffle of the texts, and makes the output depend only on the corpus, not on its file layout or the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from peakcast.llm.texts import (
    MEGABYTE,
    Texts,
    to_binary_array,
    group_values_by_row,
    concat_ranges,
    records,
    make_text_udf,
)
from peakcast.llm.tokenizer import Tokenizer

SEQUENCE_SCHEMA = (
    "pool bigint, sequence int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: bigint, doc_no: int, piece: int>>"
)

# Per-row overhead added to the text size when sizing pools.
_ROW_BYTES = 16
_POOLS_PER_TASK = 16


class Batch(NamedTuple):
    """A training batch: token id and position matrices with one row per sequence, and each row's segment boundaries."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    pool_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, one per row, keyed by ``pool`` and ``sequence``.

    A document that fits in a sequence is never split. A longer one is split into full-length chunks and a remainder,
    and no tokens are dropped. The first ``n_tokens`` positions hold segments and the rest are padding:

    - ``input_ids`` and ``position_ids`` are rows of the id and position matrices, as ``tokenizer.dtype`` bytes;
      positions restart from 0 in every segment;
    - ``cu_seqlens`` holds the cumulative lengths of the segments, from 0 to ``n_tokens``;
    - ``segments`` holds each segment's document id, that document's index within the pool, and the chunk index.

    A null or empty text becomes a segment with only the end-of-text token. Every row is packed, even if its id is null
    or duplicated, and chunks of equal length are placed in id order. The result is independent of input row order and
    partitioning. Other columns are ignored, and empty input gives no sequences.
    """
    if not 0 < length <= np.iinfo(tokenizer.dtype).max + 1:
        raise ValueError(
            f"positions of a sequence of {length} tokens do not fit {tokenizer.dtype}"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in groupby(
            _split_into_pools(batches, 2 * pool_bytes), itemgetter(0)
        ):
            yield _pack_pool(
                pa.concat_batches([batch for _, batch in pool_batches]),
                pool_id,
                tokenizer,
                length,
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    weighted = texts.withColumns(
        {
            "weight": octet_length("text") + _ROW_BYTES,
            "digest": xxhash64("doc_id", "text"),
        }
    )
    n_pools = (weighted.agg(F.sum("weight")).first()[0] or 0) // pool_bytes + 1
    bucketed = weighted.withColumn("lot", pmod("digest", lit(n_pools)).cast("int"))
    n_partitions = min(
        n_pools,
        max(
            n_pools // _POOLS_PER_TASK,
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    partitioned = bucketed.repartitionById(n_partitions, "lot").sortWithinPartitions(
        "lot", "doc_id", "digest"
    )
    return partitioned.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_sequences(
    sequences: DataFrame, path: str, max_records_per_file: int = 65_536
) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads from it."""
    sequences.write.options(maxRecordsPerFile=max_records_per_file).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def to_training_batch(sequences: pa.RecordBatch, dtype: np.dtype) -> Batch:
    """Convert packed sequences from ``pyarrow.parquet.ParquetFile.iter_batches`` into a training batch."""
    input_ids, position_ids = (
        np.frombuffer(Texts.of(sequences[column], end=b"").data, dtype).reshape(
            len(sequences), -1
        )
        for column in ("input_ids", "position_ids")
    )
    return Batch(input_ids, position_ids, sequences["cu_seqlens"].to_pylist())


def unpack_documents(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reconstruct each packed document's ``doc_id`` and ``text``. The inverse of ``pack_documents``, for audits."""

    def decode(documents: pa.Array) -> pa.Array:
        texts = [
            tokenizer.decode(np.frombuffer(token_ids, tokenizer.dtype))
            for token_ids in documents.to_pylist()
        ]
        return pa.array(texts, pa.string())

    segments = sequences.select(
        "pool", "input_ids", "cu_seqlens", posexplode("segments").alias("at", "segment")
    )
    start, end = (
        get("cu_seqlens", col("at") + offset) * tokenizer.dtype.itemsize
        for offset in (0, 1)
    )
    chunk = struct(
        "segment.piece", substring("input_ids", start + 1, end - start).alias("ids")
    )
    documents = segments.groupBy("pool", "segment.doc_no", "segment.doc_id").agg(
        collect_list(chunk).alias("pieces")
    )
    token_ids = aggregate(
        sort_array("pieces")["ids"], lit(b""), lambda acc, x: concat(acc, x)
    )
    return documents.select(
        "doc_id", make_text_udf(decode, "string", MEGABYTE)(token_ids).alias("text")
    )


class CapacityTree:
    """Segment tree of open sequences indexed by free space. Each node tracks whether its subtree holds a sequence."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._first_leaf)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` tokens and return its id and free space, or None if none fits."""
        node = self._first_leaf + size
        while not self._occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node + (not self._occupied[2 * node])
        free_space = node - self._first_leaf
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        occupied = bool(self._sequences[free_space])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            occupied = occupied or self._occupied[node ^ 1]
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each chunk's sequence id, placing chunks longest first in the best-fit sequence or else a new one."""
    tree, n_sequences = CapacityTree(capacity), 0
    assignments = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for index, size in zip(order.tolist(), sizes[order].tolist()):
        sequence_id, free_space = tree.take_tightest(size) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        assignments[index] = sequence_id
        tree.put(sequence_id, free_space - size)
    return assignments


def _split_into_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield batch slices with their pool id. A hash bucket (``lot``) is one pool unless duplicates make it too large."""
    current_bucket, bucket_bytes = None, 0
    for batch in batches:
        pool_ids = []
        for bucket, row_bytes in zip(
            batch["lot"].to_numpy().tolist(), batch["weight"].to_numpy().tolist()
        ):
            if bucket != current_bucket:
                current_bucket, bucket_bytes = bucket, 0
            pool_ids.append(current_bucket << 32 | bucket_bytes // max_bytes)
            bucket_bytes += row_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(pool_ids, prepend=-1)), len(pool_ids)]
        ):
            yield pool_ids[start], batch[start:end]


def _pack_pool(
    pool: pa.RecordBatch, pool_id: int, tokenizer: Tokenizer, length: int
) -> pa.RecordBatch:
    tokens, offsets = tokenizer.encode(pool["text"])
    n_chunks = -(-np.diff(offsets) // length)
    doc_indices = np.repeat(np.arange(len(pool)), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    starts = offsets[doc_indices] + chunk_indices * length
    sizes = np.minimum(offsets[doc_indices + 1] - starts, length)
    sequence_ids = best_fit_decreasing(sizes, length)
    order = np.lexsort((-sizes, sequence_ids))

    n_sequences = int(sequence_ids.max()) + 1
    input_ids = np.full((n_sequences, length), tokenizer.end_of_text, tokenizer.dtype)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(length).astype(input_ids.dtype)
    cu_seqlens = [[0] for _ in range(n_sequences)]
    for row, start, size in zip(
        sequence_ids[order].tolist(), starts[order].tolist(), sizes[order].tolist()
    ):
        span = slice(cu_seqlens[row][-1], cu_seqlens[row][-1] + size)
        input_ids[row, span], position_ids[row, span] = (
            tokens[start : start + size],
            position_range[:size],
        )
        cu_seqlens[row].append(span.stop)

    row_offsets = np.arange(n_sequences + 1) * input_ids.strides[0]
    doc_indices = doc_indices[order].astype(np.int32)
    chunk_indices = chunk_indices[order].astype(np.int32)
    segments = records(
        doc_id=pool["doc_id"].take(doc_indices), doc_no=doc_indices, piece=chunk_indices
    )
    return pa.record_batch(
        {
            "pool": np.full(n_sequences, pool_id, np.int64),
            "sequence": np.arange(n_sequences, dtype=np.int32),
            "n_tokens": pa.array([row[-1] for row in cu_seqlens], pa.int32()),
            "input_ids": to_binary_array(input_ids.tobytes(), row_offsets).cast(
                pa.binary()
            ),
            "position_ids": to_binary_array(position_ids.tobytes(), row_offsets).cast(
                pa.binary()
            ),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "segments": group_values_by_row(sequence_ids[order], segments, n_sequences),
        }
    )
