import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from peakcast.llm import queries, token_alignment
from peakcast.llm.token_alignment import LinkCounts, align_documents, count_links
from peakcast.llm.tokenizer_pair import TokenizerPair, WordCache
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST, configured, table, collect_sorted_tuples

ALIGNMENT_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
TEXT_FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x85\xa0 　᠎​﻿�",
    *(
        "the",
        " the",
        "'s",
        "'",
        "s",
        "1234",
        "é",
        "é",
        "ﬁ",
        "世界",
        "😀",
        "Привет",
        "...",
        "xx",
        "tokenization",
    ),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


class ReferenceAligner:
    """Brute-force aligner that runs both tokenizer libraries on whole texts and enumerates every link."""

    def __init__(self, a_file, b_file):
        self.a = tokenizers.Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.groups = cache(self._groups)

    def _groups(self, text):
        if not text:
            return []
        a_encoding = self.a.encode(" " + text, add_special_tokens=False)
        b_ids = self.b.encode(text)
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b_ids, map(self.b.id_to_piece, b_ids))
        ]
        if b"".join(b_bytes) != f" {text}".encode():
            return []
        # Byte-level tokens use one character per byte, so their string length is their byte length.
        end_offsets = [
            list(accumulate(map(len, tokens)))
            for tokens in (a_encoding.tokens, b_bytes)
        ]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = []
        for ids, side_offsets in zip((a_encoding.ids, b_ids), end_offsets):
            groups_by_side.append([[]])
            for token_id, end in zip(ids, side_offsets):
                groups_by_side[-1][-1].append(token_id)
                if end in shared_boundaries:
                    groups_by_side[-1].append([])
        return list(zip(*groups_by_side))[:-1]

    def links(self, groups):
        return Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)

    def counts(self, texts):
        return Counter(pair for text in texts for pair in self.links(self.groups(text)))

    def figures(self, texts, counts=None):
        counts, max_counts, rows = counts or self.counts(texts), Counter(), []
        for (a, _), count in counts.items():
            max_counts[a] = max(max_counts[a], count)
        for groups in map(self.groups, texts):
            links = self.links(groups)
            token_counts = (
                sum(len(group[side]) for group in groups) for side in (0, 1)
            )
            n_best = sum(
                occurrences
                for pair, occurrences in links.items()
                if 0 < counts[pair] == max_counts[pair[0]]
            )
            count_sum = sum(
                occurrences * counts[pair] for pair, occurrences in links.items()
            )
            rows.append(
                (
                    *token_counts,
                    len(groups),
                    links.total(),
                    n_best,
                    count_sum,
                    format_groups(groups),
                )
            )
        return rows


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def make_edge_case_texts(n):
    rng = random.Random(n)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(n)
    ] + [" ", "a ", "a▁b c", "▁"]


def extract_alignment_values(rows):
    return [tuple(row[name] for name in ALIGNMENT_COLUMNS) for row in rows]


@pytest.fixture(scope="module")
def files():
    return [
        str(Path(os.environ["TOKENIZER_DIR"], name))
        for name in queries.ALIGNED_TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair(*files)


@pytest.fixture(scope="module")
def plain(files):
    return ReferenceAligner(*files)


def test_per_word_alignment_matches_whole_text_alignment(pair, plain):
    texts = make_edge_case_texts(5000)
    assert pair.align(pa.array(texts)).spelled_groups().to_pylist() == [
        format_groups(plain.groups(text)) for text in texts
    ]


def test_exact_match_prefers_regular_piece_over_byte_fallback(pair, plain):
    exact_matches = {
        token: pair.twins[plain.a.token_to_id(token)]
        for token in ("Ġthe", "a", "Ċ", "Ġunbelievable")
    }
    assert list(exact_matches.values()) == [
        *map(plain.b.piece_to_id, ("▁the", "a", "<0x0A>")),
        -1,
    ]


def test_counts_pairs_once_per_document_and_stores_exact_matches_separately(
    spark, pair, plain, monkeypatch
):
    monkeypatch.setattr(token_alignment, "_CHUNK_BYTES", 200)
    monkeypatch.setattr(token_alignment, "_MAX_PENDING_PAIRS", 150)
    texts = make_edge_case_texts(300)
    counts = count_links(documents(spark, texts).coalesce(3), pair)
    assert collect_sorted_tuples(counts.table()) == sorted(
        (*ids, n_docs) for ids, n_docs in plain.counts(texts).items()
    )
    irregular_pairs = [
        divmod(key, pair.n_b_ids)
        for (key,) in collect_sorted_tuples(counts.irregular, "key")
    ]
    assert (
        counts.twins.any()
        and irregular_pairs
        and all(pair.twins[a] != b for a, b in irregular_pairs)
    )


def test_incrementally_stored_counts_give_same_scores_as_full_corpus(
    spark, store, pair, plain
):
    texts = make_edge_case_texts(120)
    batches = {
        "first": texts[:20],
        "second": texts[20:70],
        "empty": [],
        "third": texts[70:],
    }
    for name in [*batches, "first"]:
        count_links(documents(spark, batches[name]).coalesce(1), pair).add_to(
            store, name
        )
    counts = LinkCounts.load(store, pair)
    assert extract_alignment_values(
        collect_sorted_by_id(align_documents(documents(spark, texts), counts))
    ) == plain.figures(texts)
    mismatched_pair = SimpleNamespace(
        n_a_ids=pair.n_a_ids, n_b_ids=pair.n_b_ids, twins=pair.twins[::-1]
    )
    with pytest.raises(ValueError, match="other settings"):
        LinkCounts.load(store, mismatched_pair)


def test_projection_normalizes_and_ranks_link_counts_per_token_id(spark, pair, plain):
    texts = make_edge_case_texts(60)
    counts, expected = plain.counts(texts), []
    for a_id in {a for a, _ in counts}:
        ranked_links = sorted(
            (-n_docs, b) for (a, b), n_docs in counts.items() if a == a_id
        )
        total = sum(n for n, _ in ranked_links)
        expected += [
            (a_id, b, -n, n / total, rank)
            for rank, (n, b) in enumerate(ranked_links, start=1)
        ]
    assert collect_sorted_tuples(
        count_links(documents(spark, texts), pair).projection()
    ) == sorted(expected)


@pytest.mark.parametrize("max_shared_pairs", [0, 40, 10**6])
def test_scores_match_brute_force_for_any_max_shared_pairs(
    spark, pair, plain, max_shared_pairs
):
    texts = make_edge_case_texts(200) + ["tokenization 1234 tokenization"] * 100
    docs_df = documents(spark, texts)
    with configured(spark, NO_BROADCAST):
        aligned_df = align_documents(
            docs_df, count_links(docs_df, pair), max_shared_pairs=max_shared_pairs
        )
        assert extract_alignment_values(
            collect_sorted_by_id(aligned_df)
        ) == plain.figures(texts)


def test_links_missing_from_corpus_have_zero_count(spark, pair, plain):
    corpus = ["the tokenization"]
    unseen_texts = ["the Привет 1234 tokenization of"]
    aligned_df = align_documents(
        documents(spark, unseen_texts), count_links(documents(spark, corpus), pair)
    )
    assert extract_alignment_values(collect_sorted_by_id(aligned_df)) == plain.figures(
        unseen_texts, plain.counts(corpus)
    )


def test_large_group_does_not_materialize_every_link(pair, plain):
    texts = ["bg" * 50_000]
    alignment = pair.align(pa.array(texts))
    n_links = [
        sum(len(a_ids) * len(b_ids) for a_ids, b_ids in plain.groups(text))
        for text in texts
    ]
    assert max(n_links) > 2**31
    assert sum(links.times.sum() for links in alignment.links()) == sum(n_links)
    assert len(alignment.links()[1].keys) < 100


def test_very_long_whitespace_runs_get_exact_token_ids(pair, plain):
    texts = ["first \t" + "\n" * 1_000_001 + "x mid " + "\r\n\n" * 30_000 + "y last"]
    assert pair.align(pa.array(texts)).spelled_groups().to_pylist() == [
        format_groups(plain.groups(texts[0]))
    ]


@pytest.mark.parametrize("max_shared_pairs", [0, 10**6])
def test_handles_edge_case_rows_and_clashing_columns(
    spark, pair, plain, max_shared_pairs
):
    docs_df = with_clashing_columns(edge_case_documents(spark)).withColumn(
        "n_best", lit("old")
    )
    aligned_df = align_documents(
        docs_df, count_links(docs_df, pair), max_shared_pairs=max_shared_pairs
    )
    ids, texts = zip(*collect_sorted_tuples(docs_df, "doc_id", "text"))
    expected = Counter((doc_id, *row) for doc_id, row in zip(ids, plain.figures(texts)))
    assert (
        Counter(collect_sorted_tuples(aligned_df, "doc_id", *ALIGNMENT_COLUMNS))
        == expected
    )
    assert_clashing_columns_are_intact(aligned_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_has_no_links(spark, pair, rows):
    docs_df = table(spark, DOCS_SCHEMA, rows)
    counts = count_links(docs_df, pair)
    assert counts.table().count() == 0
    assert collect_sorted_tuples(align_documents(docs_df, counts)) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_rejects_unsupported_pre_tokenizer(files):
    with pytest.raises(ValueError, match="ByteLevel"):
        TokenizerPair(str(Path(files[0]).with_name("word_bpe_49k.json")), files[1])


def test_report_matches_brute_force(spark, plain, sample_folder):
    docs = read_sample_table(sample_folder)
    expected = [
        (
            doc["doc_id"],
            *metrics,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc, (*metrics, groups) in zip(
            docs, plain.figures([doc["text"] for doc in docs])
        )
    ]
    report_df = queries.token_alignments(spark, sample_folder)
    assert report_df.columns == ["doc_id", *ALIGNMENT_COLUMNS[:-1], "groups_sha256"]
    assert collect_sorted_tuples(report_df) == expected


@pytest.mark.parametrize("max_bytes", [0, 2_000, 10**6])
def test_cached_alignment_matches_reference_for_any_cache_size(pair, plain, max_bytes):
    texts = make_edge_case_texts(300)
    word_cache = WordCache(pair, max_bytes)
    for batch in (
        [None],
        *(texts[start : start + 40] for start in range(0, 304, 10)),
        texts[-4:],
        [""],
        texts,
    ):
        groups = pair.align(pa.array(batch, pa.string()), word_cache).spelled_groups()
        assert groups.to_pylist() == [
            format_groups(plain.groups(text)) for text in batch
        ]


def test_encodes_only_cache_misses_and_resets_full_cache(pair, monkeypatch):
    encode_calls = []
    original_encode = TokenizerPair.encode
    word_cache = WordCache(pair, max_bytes=6)

    def spy_encode(self, words):
        encode_calls.append(b"".join(words.to_pylist()))
        return original_encode(self, words)

    monkeypatch.setattr(TokenizerPair, "encode", spy_encode)
    for text in ("a b a", "b c", "c d", "a d"):
        pair.align(pa.array([text]), word_cache)
    assert encode_calls == [b" a b", b" c", b" d", b" a"]
