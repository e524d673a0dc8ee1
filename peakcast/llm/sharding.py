"""Deterministic shuffling into balanced shards. Row positions come from a permutation instead of a global sort."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from peakcast.llm.frames import add_lookup_column, get_unused_column_name
from peakcast.llm.texts import splitmix64_mix
from peakcast.operators.ranking import with_running_totals
from peakcast.sources.scratch import materialize

MAX_RANGE_ROWS = 10_000

_FEISTEL_ROUNDS = 8
_RANGE_BITS = 16


@dataclass(frozen=True)
class Permutation:
    """A keyed bijection of ``range(size)``: a balanced Feistel network with cycle walking (Black and Rogaway, 2002).

    The network permutes the integers below the next power of four. Out-of-range results are fed back in until they
    are in range, which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(f"shuffle {self.seed}".encode()).digest(
                8 * _FEISTEL_ROUNDS
            ),
            "<u8",
        )

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"a number lies outside the {self.size} rows; did the input change while it was read?"
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (splitmix64_mix(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` column and a zero-based ``slot`` that is contiguous within each shard.

    Each row gets a global row number, which ``Permutation`` maps to the position ``slot * n_shards + shard``. Shard
    sizes therefore differ by at most one row, and the result depends on the data and the seed but not on partitioning.

    Rows with a null or duplicate ``doc_id`` get distinct positions, with the other columns as a tiebreaker. Fully
    identical rows may swap positions, which does not affect the result. Texts of any length and nulls pass through
    unchanged. Existing columns with these names are replaced. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    position_col = get_unused_column_name(docs)
    numbered, n_rows = _assign_row_numbers(docs, position_col)
    permutation = Permutation(n_rows, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted = numbered.withColumn(position_col, permute(position_col))
    shard = expr(f"int({position_col} % {n_shards})")
    slot = expr(f"{position_col} div {n_shards}")
    return permuted.withColumns({"shard": shard, "slot": slot}).drop(position_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new folder, with one Parquet file per ``shard=S/part=P`` partition.

    Slot ``n`` is row ``n % rows_per_file`` of part ``n // rows_per_file``, so readers can seek without an index and
    multiple tasks can write one shard in parallel. An existing ``part`` column is replaced.
    """
    partitioned = sharded.withColumn(
        "part", expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _assign_row_numbers(docs: DataFrame, into: str) -> tuple[DataFrame, int]:
    """Assign zero-based row numbers in id hash order, and return the numbered DataFrame and its row count.

    The hash space is split into 65,536 ranges. A pass over just the ids computes each range's start offset, and the
    ranges are then numbered independently. If a skewed id would cause a straggler task, the rows are range-partitioned
    on sampled bounds instead, which is slower but can split even identical rows. Both paths give the same numbers.
    """
    hash_range = shiftright(xxhash64("doc_id"), 64 - _RANGE_BITS)
    range_counts = materialize(docs.groupBy(hash_range.alias("range")).count())
    n_rows, max_range_count = (
        value or 0 for value in range_counts.agg(F.sum("count"), F.max("count")).first()
    )
    row_struct = struct(
        *(col("`{}`".format(name.replace("`", "``"))) for name in docs.columns)
    )
    sort_cols = (xxhash64("doc_id"), col("doc_id"), xxhash64(row_struct.cast("string")))

    if max_range_count > MAX_RANGE_ROWS + 4 * (n_rows >> _RANGE_BITS):
        sort_key = struct(*sort_cols, monotonically_increasing_id()).alias("rank")
        packed = materialize(
            docs.select(row_struct.alias("row"), sort_key, lit(1).alias("n"))
        )
        return (
            with_running_totals(packed, ["rank"], ["n"]).selectExpr(
                "row.*", f"running_n - 1 AS {into}"
            ),
            n_rows,
        )

    cumulative_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = range_counts.select(
        "range", F.sum("count").over(cumulative_window) - col("count")
    )
    index_in_range = (
        row_number().over(Window.partitionBy(hash_range).orderBy(*sort_cols)) - 1
    )
    return (
        add_lookup_column(docs, hash_range, offsets, into).withColumn(
            into, col(into) + index_in_range
        ),
        n_rows,
    )
