import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from peakcast.llm import queries, sharding
from peakcast.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import (
    NO_COALESCING,
    assert_same_rows,
    configured,
    largest_partition_fraction,
    table,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 1_000, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, seed=7)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_spreads_adjacent_indices_uniformly_over_large_domain():
    size, indices = 10**13 + 1, np.arange(40_000)
    positions = Permutation(size).forward(indices)
    assert list(Permutation(size).backward(positions)) == list(indices)
    assert (
        np.bincount(positions * 10 // size).min() > 3_700
        and np.bincount(positions % 40).min() > 850
    )
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.02
    with pytest.raises(ValueError):
        Permutation(5).forward(np.array([5]))


def test_report_matches_reference_feistel_permutation_of_sorted_rows(
    spark, sample_folder
):
    hashed_df = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        xxhash64("doc_id"), "doc_id"
    )
    doc_ids = [doc_id for _, doc_id in collect_sorted_tuples(hashed_df)]
    round_keys = hashlib.shake_128(b"shuffle 0").digest(64)
    half_range = next(2**n for n in range(32) if 4**n >= len(doc_ids))

    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def permute(index):
        left, right = divmod(index, half_range)
        for offset in range(0, 64, 8):
            left, right = (
                right,
                left
                ^ mix64(
                    (right + int.from_bytes(round_keys[offset : offset + 8], "little"))
                    % 2**64
                )
                % half_range,
            )
        return (
            right * half_range + left
            if right * half_range + left < len(doc_ids)
            else permute(right * half_range + left)
        )

    expected = sorted(
        (doc_id, *divmod(permute(index), 40)) for index, doc_id in enumerate(doc_ids)
    )
    assert (
        collect_sorted_tuples(
            queries.shard_layout(spark, sample_folder), "doc_id", "slot", "shard"
        )
        == expected
    )


def test_edge_case_rows_are_sharded_evenly_regardless_of_partitioning(spark):
    docs = with_clashing_columns(edge_case_documents(spark)).withColumn(
        "slot", create_map(lit(1), lit(2))
    )
    sharded_df = assign_shards(docs, 5)
    assert_clashing_columns_are_intact(sharded_df)
    assert sorted(
        slot * 5 + shard
        for shard, slot in collect_sorted_tuples(sharded_df, "shard", "slot")
    ) == list(range(docs.count()))
    assert collect_sorted_tuples(sharded_df) == collect_sorted_tuples(
        assign_shards(docs.repartition(7), 5)
    )
    assert collect_sorted_tuples(sharded_df) != collect_sorted_tuples(
        assign_shards(docs, 5, seed=1)
    )
    assert assign_shards(documents(spark, []), 5).collect() == []


def test_hot_key_is_split_across_tasks_without_changing_assignments(spark, monkeypatch):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [
            (n, "own") if n % 2 else (None, "copy" if n % 10 else str(n))
            for n in range(2_000)
        ],
    )
    with configured(spark, NO_COALESCING):
        baseline_df = assign_shards(with_clashing_columns(docs), 7)
        monkeypatch.setattr(sharding, "MAX_RANGE_ROWS", 100)
        split_df = assign_shards(with_clashing_columns(docs), 7)
        assert_same_rows(split_df, baseline_df)
        assert (
            largest_partition_fraction(split_df, "slot")
            < 0.25
            < largest_partition_fraction(baseline_df, "slot")
        )


def test_slot_determines_output_file_and_row_position(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, "abcdefghijklmnopqrst"), 2),
        str(tmp_path / "shards"),
        rows_per_file=4,
    )
    (part_file,) = (tmp_path / "shards" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.read_table(part_file)["slot"].to_pylist() == [4, 5, 6, 7]
    assert pq.read_table(tmp_path / "shards").num_rows == 20


def test_report_sizes_checksums_and_slots_on_sample_data(spark, sample_folder):
    report = collect_sorted_by_id(queries.shard_layout(spark, sample_folder))
    payloads = [doc["text"].encode() for doc in read_sample_table(sample_folder)]
    assert [(row["size"], row["text_crc32"]) for row in report] == [
        (len(payload) + 16, zlib.crc32(payload)) for payload in payloads
    ]
    assert sorted((row["slot"], row["shard"]) for row in report) == [
        divmod(n, 40) for n in range(len(payloads))
    ]
    assert {(row["law"], row["grown_shard"]) for row in report} == {("rows", None)}
