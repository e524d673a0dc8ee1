import random
from itertools import combinations

import pyarrow as pa
import pytest

from peakcast.llm import near_dedup, queries, queries_sql, tiles
from peakcast.llm.components import connected_components
from peakcast.llm.frames import stream_groups
from peakcast.llm.minhash import MinHashConfig
from peakcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_are_intact,
    documents,
    edge_case_documents,
    random_words,
    spaced_words,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_near_dedup(texts):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(spaced_words, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [
        (n, len(shingle_sets[n]), component, n == component)
        for n, component in enumerate(
            reference_connected_components(len(shingle_sets), edges)
        )
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1)[0]
    return words


def make_adversarial_corpus():
    """Build a corpus that stresses near-duplicate detection.

    It contains a large cluster with near misses and exact duplicates, a chain of successive edits,
    documents that share boilerplate, and isolated pairs.
    """
    rng = random.Random(5)
    base = random_words(rng, 90)
    boilerplate = random_words(rng, 70)
    chain = [random_words(rng, 80)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    docs = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(200)] + chain
    docs += [boilerplate + random_words(rng, rng.randrange(5, 40)) for _ in range(120)]
    for words in (random_words(rng, 50) for _ in range(30)):
        docs += [words, apply_random_edits(rng, words, rng.randrange(3))]
    rng.shuffle(docs)
    return [" ".join(words) for words in docs]


@pytest.mark.parametrize(
    "tile_load, crowded_tiles", [(1 << 18, 8), (5_000, 1_000), (5_000, 2)]
)
def test_clusters_match_brute_force_regardless_of_bucket_tiling(
    spark, monkeypatch, tile_load, crowded_tiles
):
    monkeypatch.setattr(tiles, "TILE_LOAD", tile_load)
    monkeypatch.setattr(tiles, "CROWDED_TILES", crowded_tiles)
    texts = make_adversarial_corpus()
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_dedup(texts)


def test_large_cluster_and_shared_boilerplate_take_linear_work_in_small_tiles(
    spark, monkeypatch
):
    rng, tile_sizes = random.Random(16), []
    base = random_words(rng, 100)
    boilerplate = random_words(rng, 70)
    docs = [
        (
            apply_random_edits(rng, base, 1)
            if n % 2
            else boilerplate + random_words(rng, 30)
        )
        for n in range(3_000)
    ]

    def record_tile_sizes(df, *args):
        tile_sizes.extend(
            size for _, size in collect_sorted_tuples(df.groupBy("tile").count())
        )
        return stream_groups(df, *args)

    monkeypatch.setattr(tiles, "TILE_LOAD", 3_000)
    monkeypatch.setattr(near_dedup, "stream_groups", record_tile_sizes)
    result_df = find_near_duplicates(documents(spark, map(" ".join, docs)))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (n, 1 if n % 2 else n) for n in range(len(docs))
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 2 * len(docs)


def test_templated_near_duplicate_pairs_need_few_tile_rows_per_document(
    spark, monkeypatch
):
    rng, row_counts = random.Random(18), []
    template = random_words(rng, 70)
    pages = [template + random_words(rng, 30) for _ in range(1_500)]

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return stream_groups(df, *args)

    monkeypatch.setattr(tiles, "TILE_LOAD", 10_000)
    monkeypatch.setattr(near_dedup, "stream_groups", record_row_count)
    texts = [
        " ".join(words)
        for page in pages
        for words in (page, apply_random_edits(rng, page, 1))
    ]
    actual = collect_sorted_tuples(find_near_duplicates(documents(spark, texts)))
    assert [component for _, _, component, _ in actual] == [
        n - n % 2 for n in range(len(texts))
    ]
    assert actual[:200] == brute_force_near_dedup(texts[:200]) and sum(
        row_counts
    ) < 3 * len(texts)


def test_texts_larger_than_a_tile_are_compared_without_truncation(spark):
    words = [f"w{n}" for n in range(tiles.TILE_LOAD + 10_000)]
    texts = [
        " ".join(doc_words) for doc_words in (words, words[20_000:], words[:150_000])
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts)), "component_id"
    ) == [(0,), (0,), (2,)]


def test_jaccard_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    words_a = random_words(random.Random(6), 104)
    words_b = random_words(random.Random(7), 104)
    texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:78])
    ]
    texts += ["A b", "a\tB ", "b a", "É b", "é b", "", " ", None]
    actual = collect_sorted_tuples(find_near_duplicates(documents(spark, texts)))
    assert [component for _, _, component, _ in actual] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]
    assert actual == brute_force_near_dedup(texts)


def test_minhash_agreement_estimates_jaccard_similarity():
    rng, minhash = random.Random(8), MinHashConfig()
    pairs = [
        (words, words[:79]) for words in (random_words(rng, 104) for _ in range(300))
    ]
    texts = pa.array([" ".join(words) for pair in pairs for words in pair])
    signatures = minhash.signatures(minhash.shingle_sets(texts))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx((0.75 * 0.25 / 240) ** 0.5, rel=0.2)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(9)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(100, 150)),
        (160, 160),
        (170, 171),
        (171, 170),
    ]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, (180, None)])
    )
    assert collect_sorted_tuples(components_df) == [
        (n, component)
        for n, component in enumerate(reference_connected_components(200, edges))
        if n != component
    ]


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    docs = with_clashing_columns(edge_case_documents(spark))
    deduplicated_df = drop_near_duplicates(docs)
    assert_clashing_columns_are_intact(deduplicated_df)
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (n,) for n in (0, 1, 2, 3, 3, 4, 5, 6, 8, None, None)
    ]
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_duplicate_id_is_one_document_linked_through_any_of_its_texts(spark):
    text_a, text_b = (
        " ".join(random_words(random.Random(seed), 60)) for seed in (1, 2)
    )
    rows = [(5, text_a + " a")] * 50 + [
        (5, text_b + " b"),
        (7, text_a),
        (3, text_b),
        (9, "alone"),
    ]
    result_df = find_near_duplicates(table(spark, DOCS_SCHEMA, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (3, 3),
        *[(5, 3)] * 51,
        (7, 3),
        (9, 9),
    ]


def test_report_matches_reference_sql_on_sample_data(spark, sample_folder):
    expected = run_sql(sample_folder, queries_sql.NEAR_COPY_GROUPS)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_copy_groups(spark, sample_folder), expected)
