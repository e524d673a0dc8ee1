"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import array, expr

from peakcast.operators import sketches
from peakcast.plans import catalog, catalog_sql, posts, posts_sql, terms, terms_sql
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_tuples


def assert_frequent_terms(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = dict(
        collect_sorted_tuples(estimates_df, "term", "approx_occurrences")
    )
    assert collect_sorted_tuples(estimates_df.select("n_tokens").distinct()) == [
        (total,)
    ]
    assert {
        term for term, count in exact_counts.items() if count > 0.001 * total
    } <= set(approx_counts)
    for term, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[term]) <= 0.0005 * total <= exact_counts[term]
        )


def assert_quantile_cuts(cuts, values):
    assert [cut.cut_no for cut in cuts] == list(range(1, 32))
    values = sorted(values)
    for cut in cuts:
        assert cut.n_values == len(values) and cut.cut_value in values
        assert (
            bisect_left(values, cut.cut_value)
            <= (cut.cut_no / 32 + 0.005) * len(values) + 1
        )
        assert (
            bisect_right(values, cut.cut_value)
            >= (cut.cut_no / 32 - 0.005) * len(values) - 1
        )


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term = expr(
        "IF(id % 2 = 0, 'rare' || id, 'common' || int(sqrt(id * 7919 % 360000)))"
    )
    docs = spark.range(600_000, numPartitions=70).select(array(term).alias("terms"))
    assert_frequent_terms(
        sketches.frequent_terms(docs),
        dict(collect_sorted_tuples(docs.groupBy(docs.terms[0]).count())),
    )


def test_frequent_lyric_stems_are_within_error_bounds(spark, rough_folder):
    exact_counts = dict(
        connect_duckdb(rough_folder).sql(terms_sql.STEM_COUNTS).fetchall()
    )
    assert_frequent_terms(
        terms.approx_frequent_stems(spark, rough_folder), exact_counts
    )


def test_feature_bins_ignore_non_finite_values(spark):
    df = spark.range(50_000).selectExpr(
        "IF(id < 20000, 0D, sqrt(id)) AS tied", "double('nan') AS broken"
    )
    bins = sketches.feature_bins(
        df.union(spark.sql("SELECT double('inf'), NULL")), ["tied", "broken"]
    )
    assert_quantile_cuts(
        bins.collect(), [value for (value,) in collect_sorted_tuples(df, "tied")]
    )


def test_audio_feature_bins_are_within_error_bounds(spark, rough_folder):
    features = (
        connect_duckdb(rough_folder).sql(catalog_sql.AUDIO_FEATURES).to_arrow_table()
    )
    bins = catalog.approx_feature_bins(spark, rough_folder).collect()
    assert len(bins) == 9 * 31
    for name in {cut.feature for cut in bins}:
        assert_quantile_cuts(
            [cut for cut in bins if cut.feature == name],
            features[name].drop_null().to_pylist(),
        )


def test_song_reach_is_exact_at_low_cardinality(spark, rough_folder):
    reach = posts.approx_song_reach(spark, rough_folder).withColumnRenamed(
        "approx_authors", "n_authors"
    )
    assert_same_rows(
        reach, connect_duckdb(rough_folder).sql(posts_sql.SONG_REACH).to_arrow_table()
    )


def test_high_cardinality_reach_estimate_is_independent_of_duplicates_and_order(spark):
    posts_df = spark.range(200_000).selectExpr(
        "'Glow Ana' AS query",
        "id AS author_id",
        "timestamp'2020-01-04T00:00:00Z' AS ts",
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_song_reach(posts_df.coalesce(1)), "week", "approx_authors"
    )
    assert estimates == [
        (date(2020, 1, day), pytest.approx(200_000, rel=0.03)) for day in (11, 18)
    ]
    assert (
        collect_sorted_tuples(
            sketches.estimate_song_reach(posts_df.union(posts_df).repartition(23)),
            "week",
            "approx_authors",
        )
        == estimates
    )
