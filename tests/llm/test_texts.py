import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from peakcast.llm import frames
from peakcast.llm.texts import WHITE_SPACE, Texts, split_into_chunks
from tests.llm.support import spaced_words
from tests.support import configured, executed_plan, table, collect_sorted_tuples

TEXT_LISTS = st.lists(
    st.none() | st.text("abAB \t\n\x00é😀", max_size=40), min_size=1, max_size=6
)


@settings(max_examples=200)
@given(TEXT_LISTS)
def test_word_ids_counts_hashes_and_spans_match_reference(texts):
    buffer = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).lower()
    words = buffer.words(WHITE_SPACE)
    expected = [word for text in texts for word in spaced_words(text)]
    word_ids, vocabulary = words.numbered()

    assert [word.decode() for word in vocabulary.take(word_ids).to_pylist()] == expected
    assert words.counts.tolist() == [len(spaced_words(text)) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )
    spans = buffer.spans(words.rows, words.starts, words.ends)
    assert [
        texts[row][start:end].lower()
        for row, start, end in zip(words.rows, *spans.values())
    ] == expected


def test_long_word_hash_depends_on_last_byte_and_block_order():
    long_words = [
        "x" * 9_999 + "a",
        "x" * 9_999 + "b",
        "11111111" "22222222" "33333333",
        "11111111" "33333333" "22222222",
    ]
    assert len(set(Texts.of(pa.array(long_words)).words(WHITE_SPACE).hashes())) == 4


def test_chunks_cover_each_text_once_and_stay_near_size_limit():
    column = pa.array(["a" * 10] * 50 + [None, "b" * 1_000] + ["c" * 10] * 50)
    chunks = split_into_chunks(column, 100)
    assert np.concatenate(
        [np.arange(len(column))[chunk] for chunk in chunks]
    ).tolist() == list(range(len(column)))
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 12
    assert split_into_chunks(column[:0], 100) == []


@pytest.mark.parametrize(
    "limit, join", [(1_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_below_size_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    df = table(spark, "k string, v int", [("a", 1), (None, 2), ("c", 3)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = frames.add_lookup_column(
            df,
            col("k"),
            table(spark, "k string, v int", [("a", 10), (None, 20)]),
            "found",
        )
        assert join in executed_plan(joined_df)
        assert collect_sorted_tuples(joined_df, "v", "found") == [
            (1, 10),
            (2, 20),
            (3, None),
        ]
