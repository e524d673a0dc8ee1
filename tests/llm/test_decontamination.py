import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peakcast.llm import decontamination, queries
from peakcast.llm.decontamination import decontaminate, find_contamination
from peakcast.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import executed_plan, table, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOL_LISTS = st.lists(st.integers(1, 4), max_size=150)


def brute_force_contamination(texts, items, window=13):
    """Yield the word count, matched word count and sorted matching item ids for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, ids_by_ngram))
    for words in map(tokenize, texts):
        matches = [
            (pos, n)
            for n in lengths
            for pos in range(len(words) - n + 1)
            if words[pos : pos + n] in ids_by_ngram
        ]
        ids = {
            str(item_id)
            for pos, n in matches
            for item_id in ids_by_ngram[words[pos : pos + n]]
            if item_id is not None
        }
        yield len(words), len(
            {pos + offset for pos, n in matches for offset in range(n)}
        ), sorted(ids)


@settings(max_examples=200)
@given(SYMBOL_LISTS, st.sampled_from([1, 1 << 28]))
def test_suffix_array_is_sorted(symbols, scale):
    symbols = [symbol * scale for symbol in symbols] + [0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@settings(max_examples=200)
@given(SYMBOL_LISTS, st.lists(st.integers(1, 5), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    index = FMIndex(np.array(symbols, int), 6, sample_rate=5)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("block_bytes, shard_bytes", [(1 << 20, 1 << 20), (70, 300)])
def test_hits_match_brute_force_regardless_of_block_and_shard_size(
    spark, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    rng = random.Random(1)

    def random_text(n):
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "_"]) for _ in range(n)
        )

    texts = (
        [random_text(rng.randrange(60)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + ["a " * 30_000]
    )
    items = [
        *enumerate(random_text(n) for n in (2, 3, 4, 9, 30)),
        (10, "a a a a a"),
        (9, "A-a-a-a"),
        (9, "A-a-a-a"),
    ]
    items += [(20, None), (21, "?!"), (None, "tie"), (22, "ONE")]
    result = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), table(spark, ITEMS_SCHEMA, items), window=4
        )
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in result] == list(
        brute_force_contamination(texts, items, 4)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["x red green", "blue y"]).coalesce(1)
    assert collect_sorted_tuples(
        find_contamination(docs, table(spark, ITEMS_SCHEMA, [(1, "red green blue")])),
        "n_hit",
    ) == [(0,), (0,)]


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    items = table(spark, ITEMS_SCHEMA, [(1, "red green"), (2, "green blue")])
    texts = [
        "😀é Red, green blue!" + " w" * 56,
        "😀é Red, green blue!" + " w" * 57,
        "red only",
        None,
    ]
    assert collect_sorted_by_id(find_contamination(documents(spark, texts), items))[0][
        "spans"
    ] == [{"start": 3, "end": 18, "first_word": 1, "n_words": 3}]
    cleaned = decontaminate(documents(spark, texts), items)
    assert collect_sorted_tuples(cleaned) == [
        (1, "😀é !" + " w" * 57),
        (2, "red only"),
        (3, None),
    ]
    assert (
        "Exchange" not in executed_plan(cleaned)
        and executed_plan(cleaned).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 16])
def test_drops_documents_where_span_removal_creates_new_match(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 1)
    phrases = ["red green", "salt pepper", "up down"]
    nested = [
        outer.replace(" ", f" {inner} ") for outer in phrases for inner in phrases
    ]
    texts = [text + " w" * 99 for text in ["red up down pepper", *nested, "green red"]]
    cleaned = decontaminate(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(phrases))
    )
    assert collect_sorted_tuples(cleaned) == [
        (0, "red  pepper" + " w" * 99),
        (10, texts[10]),
    ]


@pytest.mark.parametrize("blocks_per_pass, n_passes", [(4, 1), (2, 2)])
def test_batches_blocks_per_pass_without_materializing_text(
    spark, monkeypatch, written_plans, blocks_per_pass, n_passes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 25)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", blocks_per_pass)
    items = table(spark, ITEMS_SCHEMA, [(n, f"phrase {n}") for n in range(10)])
    result = find_contamination(
        documents(spark, [f"a phrase {n}" for n in range(20)]), items
    )
    assert collect_sorted_tuples(result.filter("contaminated"), "doc_id") == [
        (n,) for n in range(10)
    ]
    assert (
        "".join([*written_plans, executed_plan(result)]).count("ArrowEvalPython")
        == n_passes
    )
    assert not any(
        "text" in spark.read.parquet(path).columns for path in result.inputFiles()
    )


def test_handles_edge_case_rows_extra_columns_and_empty_tables(spark):
    items = table(spark, ITEMS_SCHEMA, [(1, "one")])
    docs = with_clashing_columns(edge_case_documents(spark))
    assert_clashing_columns_are_intact(find_contamination(docs, items))
    assert collect_sorted_tuples(
        find_contamination(docs, items).filter("contaminated"), "doc_id"
    ) == [(3,), (3,)]
    assert decontaminate(docs, items).columns == docs.columns
    assert decontaminate(docs, items.limit(0)).count() == docs.count()
    assert find_contamination(documents(spark, []), items).collect() == []


def test_report_matches_brute_force_on_sample(spark, sample_folder):
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_table(sample_folder, "benchmark")
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for n_words, n_hit, ids in brute_force_contamination(
            [doc["text"] for doc in read_sample_table(sample_folder)], items
        )
    ]
    report = collect_sorted_by_id(queries.benchmark_contamination(spark, sample_folder))
    assert [tuple(row.values())[1:6] for row in report] == expected
    assert any(row["contaminated"] for row in report)
