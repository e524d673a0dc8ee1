"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and runs a backward search for the
benchmark n-grams. N-grams are indexed by suffix and skipped if that suffix is absent from the shard, so the cost per
shard barely grows with benchmark size. The index matches words exactly, and no document text is shuffled or persisted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    substring,
    when,
    xxhash64,
    zip_with,
)

from peakcast.llm.fm_index import FMIndex
from peakcast.llm.frames import add_lookup_column, get_unused_column_name
from peakcast.llm.texts import (
    MEGABYTE,
    NOT_ALPHANUMERIC,
    Texts,
    group_values_by_row,
    counts_to_offsets,
    concat_ranges,
    records,
    rolling_hashes,
    make_text_udf,
)
from peakcast.sources.scratch import materialize

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 4 * MEGABYTE
BENCHMARK_BLOCK_BYTES = 16 * MEGABYTE
# Maximum number of blocks a task holds in memory. Each takes about three times the size of its text.
BLOCKS_PER_PASS = 4

_SUFFIX_WORDS = 4
_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_HITS_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, closes_up boolean"
# FM-index symbols besides the terminator: end of document, out-of-vocabulary word, and the first vocabulary word.
_END, _ABSENT, _FIRST_WORD = 1, 2, 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. An n-gram is any
    ``window`` consecutive words of an item, or the whole item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total number of words and the number covered by a matching n-gram;
    - ``item_ids``: the distinct ids of the items with a matching n-gram, as sorted strings;
    - ``spans``: the matches as end-exclusive code point ranges, merged where they overlap or are adjacent;
    - ``contaminated``: whether at least one word, and at least ``threshold_percent`` percent of all words, matched.

    Results depend only on a document's full text, so null and duplicate ids have no effect. Null or empty text has no
    words. Items without words never match, items with a null id match but are not listed, and duplicate items count
    once. There are no hits if either input is empty. Existing columns with the same names are overwritten.
    """
    docs, hits_col = _add_benchmark_hits(docs, benchmark, window)
    hits = col(hits_col)
    hit_columns = {
        field: hits[field] for field in ("n_words", "n_hit", "item_ids", "spans")
    }
    return docs.withColumns(
        {**hit_columns, "contaminated": _is_contaminated(hits, threshold_percent)}
    ).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, and remove matched spans from the rest.

    The result contains no benchmark n-grams: if removing a span would join the surrounding text into a new match,
    the document is also dropped.

    Rows without hits, including those with null text, are unchanged. ``n_chars``, if present, is updated to match.
    """
    docs, hits_col = _add_benchmark_hits(docs, benchmark, window, check_cuts=True)
    hits = col(hits_col)
    docs = docs.filter(~_is_contaminated(hits, threshold_percent) & ~hits["closes_up"])
    for column, new_value in (
        ("text", _remove_spans(col("text"), hits["spans"])),
        ("n_chars", length("text")),
    ):
        if column in docs.columns:
            docs = docs.withColumn(
                column, when(hits["n_hit"] > 0, new_value).otherwise(col(column))
            )
    return docs.drop(hits_col)


def _is_contaminated(hits: Column, threshold_percent: float) -> Column:
    return (hits["n_hit"] > 0) & (
        100 * hits["n_hit"] >= threshold_percent * hits["n_words"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    return array_join(
        zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        ),
        "",
    )


def _add_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, check_cuts: bool = False
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary column of benchmark hits, and the name of that column.

    A benchmark with more than ``BLOCKS_PER_PASS`` blocks takes multiple passes, with only the hits carried between
    them. Checking whether span removal creates new matches requires all spans, so with ``check_cuts`` the earlier
    blocks are searched again against the documents that have hits.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    hits_col = get_unused_column_name(docs)
    passes = list(batched(_blocks(benchmark), BLOCKS_PER_PASS))
    temp_col = get_unused_column_name(docs, hits_col)
    text_key = sha2("text", 256)
    prev_hits = col(hits_col)
    item_ids, spans = (
        coalesce(prev_hits[field], array()) for field in ("item_ids", "spans")
    )
    result = docs.withColumn(hits_col, lit(None).cast(f"struct<{_HITS_SCHEMA}>"))
    for pass_idx, blocks in enumerate(passes + passes[:-1] if check_cuts else passes):
        if pass_idx:
            hits = (
                result.filter(prev_hits["n_hit"] > 0)
                .select(text_key.alias(temp_col), hits_col)
                .dropDuplicates([temp_col])
            )
            result = add_lookup_column(docs, text_key, hits, hits_col)
        ngrams = [BenchmarkNgrams(items.toArrow(), window) for items in blocks]
        search_udf = make_text_udf(
            ShardSearcher(ngrams, check_cuts and pass_idx >= len(passes) - 1).search,
            _HITS_SCHEMA,
            SHARD_BYTES,
        )
        text = (
            col("text")
            if pass_idx < len(passes)
            else when(size(spans) > 0, col("text"))
        )
        merged = col(temp_col).withField(
            "item_ids", array_sort(array_union(item_ids, col(temp_col)["item_ids"]))
        )
        merged = merged.withField(
            "closes_up",
            prev_hits["closes_up"].eqNullSafe(True) | col(temp_col)["closes_up"],
        )
        result = (
            result.withColumn(temp_col, search_udf(text, spans))
            .withColumn(hits_col, merged)
            .drop(temp_col)
        )
    return result, hits_col


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks small enough to send to every task."""
    items = materialize(
        benchmark.select(col("item_id").cast("string"), "text").distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES)
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]


class BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as offsets into its word ids and indexed by suffix hash."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Texts.of(items["text"].combine_chunks()).lower().words(NOT_ALPHANUMERIC)
        self._words, self._vocabulary = words.numbered()
        self._item_ids = items["item_id"].combine_chunks()
        self._bounds = words.bounds
        self._lengths, word_hashes = np.minimum(words.counts, window), _hash_words(
            self._words, self._vocabulary
        )
        # Maps suffix length to (sorted suffix hashes, start offsets of the corresponding n-grams).
        self.by_ending: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        suffix_lengths = np.minimum(self._lengths, _SUFFIX_WORDS)
        for suffix_len in np.unique(suffix_lengths[suffix_lengths > 0]).tolist():
            ngram_counts = (words.counts - self._lengths + 1) * (
                suffix_lengths == suffix_len
            )
            starts = concat_ranges(words.bounds[:-1], ngram_counts)
            suffixes = _hash_suffixes(word_hashes, suffix_len)[
                starts + np.repeat(self._lengths - suffix_len, ngram_counts)
            ]
            order = np.argsort(suffixes)
            self.by_ending[suffix_len] = suffixes[order], starts[order].astype(np.int32)

    def ending_in(
        self, shard_suffixes: dict[int, np.ndarray], vocabulary: pa.Array
    ) -> tuple:
        """Return the shard symbols, lengths and item ids of the n-grams whose suffix is in ``shard_suffixes``."""
        candidate_starts = [np.empty(0, np.int32)]
        for suffix_len, (suffixes, starts) in self.by_ending.items():
            first = np.searchsorted(suffixes, shard_suffixes[suffix_len])
            first = np.unique(
                first[suffixes.take(first, mode="clip") == shard_suffixes[suffix_len]]
            )
            candidate_starts.append(
                starts[
                    concat_ranges(
                        first,
                        np.searchsorted(suffixes, suffixes[first], "right") - first,
                    )
                ]
            )
        starts = np.concatenate(candidate_starts)
        item_idx = np.searchsorted(self._bounds, starts, "right") - 1
        word_ids, inverse = np.unique(
            self._words[concat_ranges(starts, self._lengths[item_idx])],
            return_inverse=True,
        )
        shard_word_ids = (
            pc.index_in(self._vocabulary.take(word_ids), vocabulary)
            .fill_null(_ABSENT - _FIRST_WORD)
            .to_numpy()
        )
        return (
            shard_word_ids[inverse] + _FIRST_WORD,
            self._lengths[item_idx],
            self._item_ids.take(item_idx),
        )


@dataclass(frozen=True)
class ShardSearcher:
    """Builds one FM-index per shard and searches it for the n-grams of all ``blocks``."""

    blocks: list[BenchmarkNgrams]
    check_cuts: bool = False

    def search(self, shard: pa.Array, prev_spans: pa.ListArray) -> pa.StructArray:
        """Return the hits for each text in the shard, merged with the spans from previous passes."""
        texts = Texts.of(shard).lower()
        words = texts.words(NOT_ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        # Start offset of each document in the indexed sequence, where every document is followed by an end symbol.
        doc_offsets = words.bounds + np.arange(len(texts) + 1)
        symbols = np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _END)
        index, low, high, lengths, item_ids = self._find_windows(symbols, vocabulary)

        # Identical n-grams share an index row range and length, so deduplicate them and locate each only once.
        ngram_keys = np.stack([low, high - low, lengths])
        (low, n_rows, lengths), ngram_ids = np.unique(
            ngram_keys, axis=1, return_inverse=True
        )
        hit_ngrams = np.repeat(np.arange(len(low)), n_rows)
        positions = index.locate(concat_ranges(low, n_rows))
        hit_docs = np.searchsorted(doc_offsets, positions, "right") - 1

        flat_prev_spans = prev_spans.flatten()
        prev_span_docs = pc.list_parent_indices(prev_spans).to_numpy()
        starts, ends = _merge_intervals(
            np.concatenate(
                [
                    positions,
                    doc_offsets[prev_span_docs]
                    + flat_prev_spans.field("first_word").to_numpy(),
                ]
            ),
            np.concatenate(
                [lengths[hit_ngrams], flat_prev_spans.field("n_words").to_numpy()]
            ),
        )
        span_docs = np.searchsorted(doc_offsets, starts, "right") - 1
        spans = records(
            **texts.spans(
                span_docs,
                words.starts[starts - span_docs],
                words.ends[ends - span_docs - 1],
            ),
            first_word=(starts - doc_offsets[span_docs]).astype(np.int32),
            n_words=(ends - starts).astype(np.int32),
        )
        has_new_match = np.zeros(len(texts), bool)
        if self.check_cuts and len(span_docs):
            keep_mask = np.repeat(
                np.bincount(span_docs, minlength=len(texts)) > 0, words.counts + 1
            )
            keep_mask[concat_ranges(starts, ends - starts)] = False
            index, low, high, *_ = self._find_windows(symbols[keep_mask], vocabulary)
            low, high = np.unique(np.stack([low, high]), axis=1)
            new_positions = np.flatnonzero(keep_mask)[
                index.locate(concat_ranges(low, high - low))
            ]
            has_new_match[np.searchsorted(doc_offsets, new_positions, "right") - 1] = (
                True
            )
        return records(
            n_words=words.counts,
            n_hit=np.bincount(span_docs, ends - starts, len(texts)).astype(np.int64),
            item_ids=_group_item_ids_by_text(
                np.stack([hit_ngrams, hit_docs]), ngram_ids, item_ids, len(texts)
            ),
            spans=group_values_by_row(span_docs, spans, len(texts)),
            closes_up=has_new_match,
        )

    def _find_windows(self, symbols: np.ndarray, vocabulary: pa.Array) -> tuple:
        """Return an FM-index of ``symbols`` and the row range, length and item id of each n-gram found in it."""
        word_hashes = _hash_words(
            symbols[symbols >= _FIRST_WORD] - _FIRST_WORD, vocabulary
        )
        suffix_lengths = {
            suffix_len for block in self.blocks for suffix_len in block.by_ending
        }
        shard_suffixes = {
            suffix_len: np.sort(_hash_suffixes(word_hashes, suffix_len))
            for suffix_len in suffix_lengths
        }
        patterns, lengths, item_ids = zip(
            *(block.ending_in(shard_suffixes, vocabulary) for block in self.blocks)
        )
        index = FMIndex(symbols, len(vocabulary) + _FIRST_WORD)
        lengths = np.concatenate(lengths)
        low, high = index.search(
            np.concatenate(patterns), counts_to_offsets(lengths)[:-1], lengths
        )
        matched = np.flatnonzero(low < high)
        return (
            index,
            low[matched],
            high[matched],
            lengths[matched],
            pa.concat_arrays(item_ids).take(matched),
        )


def _hash_words(word_ids: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    return Texts.of(vocabulary).words(b"\n").hashes()[word_ids]


def _hash_suffixes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    return rolling_hashes(word_hashes, n_words).astype(np.uint32)


def _group_item_ids_by_text(
    hits: np.ndarray, ngram_ids: np.ndarray, item_ids: pa.Array, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct item ids by joining (n-gram, text) hits to (n-gram, item) pairs."""
    hit_ngrams, doc_idx = _deduplicate_pairs(*hits)
    encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
    item_ngrams, item_idx = _deduplicate_pairs(
        ngram_ids, encoded_ids.indices.to_numpy()
    )
    start = np.searchsorted(item_ngrams, hit_ngrams)
    stop = np.searchsorted(item_ngrams, hit_ngrams, "right")
    doc_idx, item_idx = _deduplicate_pairs(
        np.repeat(doc_idx, stop - start), item_idx[concat_ranges(start, stop - start)]
    )
    matched_ids = encoded_ids.dictionary.take(item_idx)
    return group_values_by_row(
        doc_idx[np.asarray(matched_ids.is_valid())], matched_ids.drop_null(), n_texts
    )


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]
