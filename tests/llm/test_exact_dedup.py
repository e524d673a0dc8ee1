import hashlib
import random
import re

import pytest

from peakcast.llm import exact_dedup, queries, queries_sql
from peakcast.llm.cuckoo import CuckooFilter
from peakcast.llm.exact_dedup import Bucket, DigestIndex, find_exact_duplicates
from peakcast.sources.store import TableStore
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples


def brute_force_exact_dedup(rows):
    contents = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc_id, text in rows
    }
    for doc_id, content in sorted(contents.items()):
        group = [other_id for other_id in contents if contents[other_id] == content]
        yield doc_id, min(group), len(group), doc_id == min(group), hashlib.sha256(
            content.encode()
        ).hexdigest()


def test_cuckoo_filter_reaches_high_load_factor_with_few_false_positives():
    rng = random.Random(10)
    cuckoo = CuckooFilter(bytes(8 * 1024))
    keys = []
    while cuckoo.insert(key := rng.getrandbits(60)):
        keys.append(key)
    assert len(keys) > 0.9 * 4096
    rebuilt = CuckooFilter(bytes(CuckooFilter.holding(keys, 1)))
    assert all(key in rebuilt for key in keys)
    assert sum(rng.getrandbits(60) in rebuilt for _ in range(50_000)) < 25


def test_bucket_resizes_and_deletes_without_losing_live_keys():
    bucket, keys = Bucket(), range(0, 60_000 * 48, 48)
    for key in keys:
        bucket.add(key, 1)
    assert bucket.filter.n_rows >= 15_000
    assert 0 < len(bucket.hits) < 60, "only false positives are hits"
    bucket = Bucket(*bucket.stored())
    for key in keys[::2]:
        bucket.remove(key, 1)
    assert all(key in bucket.filter for key in keys[1::2])
    assert sum(key in bucket.filter for key in keys[::2]) < 20


@pytest.mark.parametrize("key_digits", [15, 1])
def test_groups_match_brute_force_despite_key_collisions(
    spark, monkeypatch, key_digits
):
    monkeypatch.setattr(exact_dedup, "KEY_HEX_DIGITS", key_digits)
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("aA \t\n\x0b ", k=rng.randrange(5))) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, texts))
    ) == list(brute_force_exact_dedup(enumerate(texts)))


def test_index_tracks_inserts_and_deletes_across_save_and_load(spark, tmp_path):
    first = [(1, "a b"), (2, "a  b"), (3, "c"), (4, "d")]
    second = [(5, "a\nb"), (6, "c"), (7, "e")]
    DigestIndex.of(table(spark, DOCS_SCHEMA, first)).insert(
        table(spark, DOCS_SCHEMA, second)
    ).save(str(tmp_path))
    index = DigestIndex.load(spark, str(tmp_path))
    assert collect_sorted_tuples(index.duplicates()) == list(
        brute_force_exact_dedup(first + second)
    )

    index = index.delete(table(spark, "doc_id bigint", [(1,), (4,), (6,), (6,), (99,)]))
    assert collect_sorted_tuples(index.duplicates()) == list(
        brute_force_exact_dedup(
            row for row in first + second if row[0] not in (1, 4, 6)
        )
    )
    assert sum(len(Bucket(*row[1:]).counts) for row in index.buckets.collect()) == 3
    probes = documents(spark, ["a\tb", "d", "new"])
    assert collect_sorted_tuples(index.match(probes)) == [
        (0, 2, 2),
        (1, None, None),
        (2, None, None),
    ]


def test_incremental_save_writes_only_changes(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(n, f"text {n % 150}") for n in range(200)]
    index = DigestIndex.of(table(spark, DOCS_SCHEMA, [*rows, (None, "no id")])).save(
        folder
    )
    base_folders = set(TableStore(spark, folder).current_folders())

    index = index.insert(
        table(spark, DOCS_SCHEMA, [(200, "text 1"), (201, "short-lived")])
    )
    index = index.delete(table(spark, "doc_id bigint", [(0,), (1,), (201,), (None,)]))
    index = index.insert(table(spark, DOCS_SCHEMA, [(0, "text 2")])).save(folder)

    store = TableStore(spark, folder)
    assert base_folders < set(store.current_folders())
    assert collect_sorted_tuples(
        store.read("docs").filter("version = 2"), "doc_id", "text"
    ) == [(0, "text 2"), (200, "text 1")]
    assert store.read("buckets").filter("version = 2").count() <= 5
    assert collect_sorted_tuples(index.duplicates()) == list(
        brute_force_exact_dedup([(0, "text 2"), *rows[2:], (200, "text 1")])
    )
    assert (
        sum(sum(Bucket(*row[1:]).counts.values()) for row in index.buckets.collect())
        == 200
    )


def test_saving_mostly_deleted_or_stale_index_overwrites_stored_index(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(1, "a"), (2, "a"), (3, "b")]
    full_index = DigestIndex.of(table(spark, DOCS_SCHEMA, rows)).save(folder)
    full_index.delete(table(spark, "doc_id bigint", [(1,), (3,)])).save(folder)
    assert collect_sorted_tuples(
        TableStore(spark, folder).read("docs"), "doc_id", "text"
    ) == [(2, "a")]
    assert collect_sorted_tuples(full_index.save(folder).duplicates()) == list(
        brute_force_exact_dedup(rows)
    )


def test_index_is_rebucketed_when_over_capacity(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_BUCKET", 1)
    rows = [(n, str(n % 150)) for n in range(200)]
    small_index = DigestIndex.of(table(spark, DOCS_SCHEMA, rows[:5]))
    large_index = small_index.insert(table(spark, DOCS_SCHEMA, rows[5:]))
    assert large_index.n_buckets > small_index.n_buckets
    assert collect_sorted_tuples(large_index.duplicates()) == list(
        brute_force_exact_dedup(rows)
    )


def test_handles_edge_case_rows_extra_columns_and_empty_table(spark):
    result = find_exact_duplicates(
        with_clashing_columns(edge_case_documents(spark))
    ).filter("doc_id = 3 OR doc_id IS NULL")
    assert collect_sorted_tuples(result, "doc_id", "keep_id", "group_size", "kept") == [
        (3, 3, 2, False),
        (3, 3, 2, True),
        (None, 0, 3, False),
        (None, None, 1, True),
    ]
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql_on_sample(spark, sample_folder):
    expected = run_sql(sample_folder, queries_sql.EXACT_COPY_GROUPS)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_copy_groups(spark, sample_folder), expected)
