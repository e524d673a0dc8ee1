"""Tests for bucketed tables and for limiting reads to the rows a micro-batch needs."""

from datetime import UTC, date, datetime, timedelta

from peakcast.operators.joins import fetch_rows_by_keys
from peakcast.operators.posts import filter_posts_before_days
from peakcast.sources import schemas
from peakcast.sources.buckets import BYTES_PER_BUCKET, estimate_bucket_count
from peakcast.sources.store import TableStore
from tests.support import (
    NO_BROADCAST,
    configured,
    is_shuffled,
    post,
    table,
    collect_sorted_tuples,
)


def test_bucketed_table_joins_without_shuffle_in_new_session(
    spark, tmp_path, written_plans
):
    store_dir = str(tmp_path / "it's a store")
    records_df = spark.range(1_000).selectExpr("'k' || id AS key", "array(id) AS ids")
    with TableStore(spark, store_dir).update() as store:
        store.write_bucketed("records", records_df, ["key"], 5)
    new_session = spark.newSession()
    with configured(new_session, NO_BROADCAST):
        keys_df = table(
            new_session,
            "key string",
            [("k7",)] * 500 + [("k999",), ("other",), (None,)],
        )
        assert collect_sorted_tuples(
            fetch_rows_by_keys(
                TableStore(new_session, store_dir).read("records"), keys_df
            )
        ) == [("k7", [7]), ("k999", [999])]
    (plan,) = written_plans
    assert is_shuffled(plan, "LocalTableScan") and not is_shuffled(
        plan, "peakcast_buckets"
    )
    assert not new_session.catalog.listTables()


def test_bucketed_table_supports_empty_writes_and_unbucketed_appends(spark, store):
    with store.update():
        store.write_bucketed("records", spark.range(0), ["id"], 3)
        assert store.read("records").isEmpty()
        store.write_bucketed("records", spark.range(3), ["id"], 3)
        store.append("records", spark.range(3, 5))
    assert collect_sorted_tuples(
        fetch_rows_by_keys(store.read("records"), spark.range(2, 9))
    ) == [(2,), (3,), (4,)]


def test_bucket_count_scales_with_table_size(spark):
    assert [estimate_bucket_count(spark, n * BYTES_PER_BUCKET) for n in (0, 5_000)] == [
        2,
        5_000,
    ]


def test_posts_outside_lookback_windows_are_filtered_out(spark):
    posts_df = table(
        spark,
        schemas.POSTS,
        [post(n, datetime(2020, 1, 1, tzinfo=UTC) + timedelta(n)) for n in range(100)],
    )
    weeks = [date(2020, 1, 1) + timedelta(n) for n in (90, 20, 27)]
    assert collect_sorted_tuples(
        filter_posts_before_days(posts_df, weeks), "post_id"
    ) == [(n,) for n in (*range(6, 27), *range(76, 90))]
    assert filter_posts_before_days(posts_df, []).isEmpty()
