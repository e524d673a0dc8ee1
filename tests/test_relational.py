"""Tests for generic operators: ranking, running totals, medians, skew joins, word lookups and connected components."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64

from peakcast.operators import bitmaps, ranking
from peakcast.operators.components import group_by_shared_values
from peakcast.operators.joins import lookup_join, salted_join
from peakcast.operators.lookup import map_words
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    assert_same_rows,
    configured,
    executed_plan,
    largest_partition_fraction,
    table,
    collect_sorted_tuples,
)


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which about half of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 999) AS key"
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_n_per_key(
        make_skewed_df(spark, 1_000), ["key"], [desc("id")], 2, "place"
    ).filter("key = 0")
    assert collect_sorted_tuples(top_df) == [(998, 0, 2), (999, 0, 1)]
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (group, position, rng.randrange(10))
        for group in "ab"
        for position in range(200)
    ]
    expected = []
    for _, group_rows in itertools.groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)[::-1]
        running_sums = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(group_rows, running_sums)
        ]

    with configured(spark, NO_COALESCING):
        unordered_df = table(
            spark, "name string, place int, n long", rng.sample(rows, len(rows))
        )
        totals = ranking.with_running_totals(
            unordered_df, [desc("place")], ["n"], ["name"]
        )
        assert collect_sorted_tuples(
            totals, "name", "place", "n", "running_n", "total_n"
        ) == sorted(expected)


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole table", "per key"])
def test_number_rows_spreads_large_groups_across_partitions_with_same_result(
    spark, keys
):
    df = make_skewed_df(spark, 2_000)
    assert ranking.max_group_size(df, keys) == (1_001 if keys else 2_000)
    with configured(spark, NO_COALESCING):
        small_df, large_df = (
            ranking.number_rows(df, keys, [desc("id")], "place", size)
            for size in (2_000, math.inf)
        )
        assert_same_rows(large_df, small_df)
        assert (
            largest_partition_fraction(large_df, "place")
            < 0.5
            < largest_partition_fraction(small_df, "place")
        )


def test_lower_medians_are_exact(spark):
    rng = random.Random(2)
    values = {
        "even": [4.0, 1.0, 3.0, 2.0],
        "tied": [0.0] * 90 + [9.0] * 89,
        "many": [rng.random() for _ in range(998)],
    }
    rows = [
        (name, value) for name, numbers in values.items() for value in [*numbers, None]
    ] + [("none", None)]
    with configured(spark, NO_COALESCING):
        medians = ranking.lower_medians(
            table(spark, "name string, value double", rows), ["name"], "value"
        )
        assert dict(collect_sorted_tuples(medians)) == {
            name: statistics.median_low(numbers) for name, numbers in values.items()
        }


def test_salted_join_spreads_hot_key_and_preserves_matches(spark):
    skewed_df = make_skewed_df(spark, 20_000)
    names_df = spark.range(1_000).selectExpr("id % 500 AS key", "id AS name")
    with configured(spark, NO_BROADCAST | NO_COALESCING):
        unsalted_df = skewed_df.join(names_df, "key")
        salted_df = salted_join(skewed_df, names_df, ["key"], "id", hot_rows=100)
        assert_same_rows(salted_df, unsalted_df)
        assert largest_partition_fraction(unsalted_df, "name") > 0.6
        assert largest_partition_fraction(salted_df, "name") < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_key", [None, -1], ids=["nullable keys", "required keys"])
def test_lookup_join_triggers_aqe_skew_handling_without_force_flag(
    spark, how, null_key
):
    join_key = coalesce("key", lit(null_key)).alias("key")
    skewed_df = (
        make_skewed_df(spark, 20_000)
        .union(spark.sql("SELECT -1, NULL"))
        .select("id", join_key)
    )
    lookup_df = (
        spark.range(1_000)
        .withColumn("key", col("id") % 500)
        .groupBy(join_key)
        .agg(F.max("id").alias("name"))
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, NO_BROADCAST | skew_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize(("max_inline", "is_shuffled"), [(100, False), (99, True)])
def test_map_words_gives_same_result_for_inlined_and_joined_lookups(
    spark, max_inline, is_shuffled
):
    lookup_df = table(
        spark, "word string, number int", [(f'w"{n}', n) for n in range(100)]
    )
    word_lists = [['w"7', "?", 'w"99', 'w"7'], ["?"], [], None, ['w"0'], ['w"0']]
    df = table(spark, "n int, words array<string>", enumerate(word_lists))
    mapped_df = map_words(
        df, col("words"), lookup_df, lambda _, entry: entry.number, "words", max_inline
    )
    assert collect_sorted_tuples(mapped_df) == list(
        enumerate([[7, None, 99, 7], [None], [], None, [0], [0]])
    )
    assert ("Exchange" in executed_plan(mapped_df)) == is_shuffled


def test_connected_components_handle_long_chains(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    rows = [
        (node, f"link {position + offset}")
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in range(1_000, 1_500)] * 2
    rows += [(2_000, None), (2_001, None), (2_002, "alone")]
    components = group_by_shared_values(
        table(spark, "node int, value string", rows), "node", "value"
    )
    assert dict(collect_sorted_tuples(components)) == dict.fromkeys(
        range(1, 300), 0
    ) | dict.fromkeys(range(1_001, 1_500), 1_000)


@pytest.mark.parametrize(
    ("max_words", "most_passed"),
    [(1 << 17, 1_400), (4, 10_000)],
    ids=["roomy", "overfull"],
)
def test_bitmap_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(bitmaps, "MAX_WORDS", max_words)
    might_contain = bitmaps.build_bitmap_filter(
        spark.range(1_000).select(xxhash64("id"))
    )
    filtered_df = spark.range(10_000).filter(might_contain(xxhash64("id")))
    assert (
        filtered_df.filter("id < 1000").count() == 1_000
        and filtered_df.count() <= most_passed
    )
