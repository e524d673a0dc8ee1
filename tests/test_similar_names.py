"""Tests that fuzzy lookups prefilter their join inputs when matching a few songs against a large table."""

from peakcast.operators import retrieval, similarity
from peakcast.operators.joins import salted_join
from tests.support import table, collect_sorted_tuples


def capture_join_inputs(monkeypatch, module):
    join_inputs = []
    monkeypatch.setattr(
        module,
        "salted_join",
        lambda df, *args: join_inputs.append(df) or salted_join(df, *args),
    )
    return join_inputs


def test_names_are_indexed_only_by_queried_word_pairs(spark, monkeypatch):
    join_inputs = capture_join_inputs(monkeypatch, similarity)
    name_schema = "title array<string>, credit array<string>"
    left = table(spark, f"song int, {name_schema}", [(1, ["w7", "love"], ["ana"])])
    right = table(
        spark, f"page int, {name_schema}", [(n, [f"w{n}"], ["ana"]) for n in range(300)]
    )
    assert collect_sorted_tuples(
        similarity.similarity_join(left, right), "song", "page"
    ) == [(1, 7)]
    assert join_inputs[0].count() < 10


def test_documents_are_indexed_only_by_queried_word_pairs(spark, monkeypatch):
    join_inputs = capture_join_inputs(monkeypatch, retrieval)
    query_tails = table(
        spark,
        "terms array<struct<word: int>>, needed int",
        [([{"word": 1}, {"word": 7}], 2)],
    )
    docs = table(
        spark, "doc int, words array<int>", [(n, [1, n]) for n in range(2, 300)]
    )
    assert collect_sorted_tuples(
        retrieval.tails_with_documents(query_tails, docs, max_readers=0), "doc"
    ) == [(7,)]
    assert join_inputs[0].count() < 10
