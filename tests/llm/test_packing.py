import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from peakcast.llm import queries
from peakcast.llm.packing import (
    to_training_batch,
    best_fit_decreasing,
    pack_documents,
    unpack_documents,
    write_sequences,
)
from peakcast.llm.tables import read_documents
from peakcast.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_words,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, shuffled_columns, collect_sorted_tuples

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "à",
    "è",
    "😀",
    "'s",
    "|",
    "| ",
    "12",
    "the",
    "<|endoftext|>",
]


def reference_bin_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_fit_load)] += size
    return sorted(loads)


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def tokenizer(rank_file):
    return Tokenizer(str(rank_file))


@pytest.fixture(scope="module")
def plain_encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_distinct_words_matches_encoding_full_texts(
    tokenizer, plain_encoding, texts
):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        plain_encoding.encode_ordinary(text or "") + [tokenizer.end_of_text]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@settings(max_examples=200)
@given(
    st.sampled_from([1, 7, 16]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), min_size=1))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    ) == reference_bin_loads(sizes, capacity)


def test_edge_case_rows_round_trip(spark, tokenizer):
    docs = edge_case_documents(spark)
    packed_df = pack_documents(
        with_clashing_columns(docs), tokenizer, length=16, pool_bytes=40
    )
    assert_same_rows(unpack_documents(packed_df, tokenizer), docs.fillna({"text": ""}))


def test_written_sequences_reset_position_ids_and_split_only_overlong_documents(
    spark, tokenizer, tmp_path
):
    docs = documents(spark, [" a" * n for n in (18, 4, 2, 1, 5)]).coalesce(1)
    written_df = write_sequences(
        pack_documents(docs, tokenizer, length=8), str(tmp_path / "packed")
    )
    batch = to_training_batch(
        next(ds.dataset(tmp_path / "packed").to_batches()), tokenizer.dtype
    )

    assert batch.cu_seqlens == [[0, 8], [0, 8], [0, 6, 8], [0, 5, 8], [0, 3]]
    assert batch.position_ids[2:].tolist() == [
        [0, 1, 2, 3, 4, 5, 0, 1],
        [0, 1, 2, 3, 4, 0, 1, 2],
        [0, 1, 2] + [0] * 5,
    ]
    assert (batch.input_ids[4] == tokenizer.end_of_text).tolist() == [False] * 2 + [
        True
    ] * 6
    segment_keys = [
        [(segment.doc_id, segment.piece) for segment in row.segments]
        for row in written_df.orderBy("sequence").collect()
    ]
    assert segment_keys == [
        [(0, 0)],
        [(0, 1)],
        [(4, 0), (3, 0)],
        [(1, 0), (0, 2)],
        [(2, 0)],
    ]


def test_empty_input_yields_no_sequences_and_oversized_length_raises(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), tokenizer, length=70_000)


def test_packing_uses_one_shuffle_and_is_independent_of_partitioning(spark, tokenizer):
    rng = random.Random(3)
    docs = documents(
        spark, [" ".join(random_words(rng, rng.randrange(40))) for _ in range(300)]
    )
    assert len(shuffled_columns(pack_documents(docs, tokenizer))) == 1
    layouts = [
        pack_documents(docs.repartition(n), tokenizer, 64, 5_000)
        .orderBy("pool", "sequence")
        .collect()
        for n in (1, 4, 32)
    ]
    assert (
        layouts[0] == layouts[1] == layouts[2]
        and len({row.pool for row in layouts[0]}) > 5
    )


def test_duplicate_rows_do_not_skew_pool_sizes(spark, tokenizer):
    packed_df = pack_documents(
        spark.range(3_000).selectExpr("7 AS doc_id", "'same' AS text"),
        tokenizer,
        16,
        1_000,
    )
    pool_sizes = [
        n for _, n in packed_df.groupBy("pool").agg(F.sum(F.size("segments"))).collect()
    ]
    assert sum(pool_sizes) == 3_000 and max(pool_sizes) <= 100


def test_report_token_counts_match_reference_packer(
    spark, plain_encoding, sample_folder
):
    lengths = [
        len(plain_encoding.encode_ordinary(doc["text"] or "")) + 1
        for doc in read_sample_table(sample_folder)
    ]
    sizes = [
        min(length - start, 2048)
        for length in lengths
        for start in range(0, length, 2048)
    ]
    loads = collect_sorted_tuples(
        queries.packed_sequences(spark, sample_folder), "n_tokens"
    )
    assert [load for (load,) in loads] == reference_bin_loads(sizes, 2048)


def test_sample_corpus_packs_tightly_and_losslessly(spark, tokenizer, sample_folder):
    packed_df = queries.packed_sequences(spark, sample_folder)
    assert packed_df.agg(avg("n_tokens")).first()[0] > 0.98 * 2048
    assert packed_df.select("pool", "sequence").distinct().count() == packed_df.count()
    assert_same_rows(
        unpack_documents(packed_df, tokenizer),
        read_documents(spark, sample_folder).select("doc_id", "text"),
    )


@pytest.mark.parametrize("char", [" ", "\n", "\u3000", "x", "7", "."])
def test_run_of_over_a_million_characters_round_trips(tokenizer, char):
    text = f"before{char * 1_100_000}after"
    token_ids, _ = tokenizer.encode(pa.array([text]))
    assert tokenizer.decode(token_ids) == text
