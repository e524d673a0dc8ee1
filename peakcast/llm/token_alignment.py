"""Link the tokens of two tokenizers that cover the same bytes, and count each link's document frequency in a corpus.

These counts are the basis for transferring a model or its logits to another vocabulary. Most links connect a token to
its exact match (its "twin"), the token with identical bytes. Each task counts those in a dense, vocabulary-sized
vector; only the remaining (irregular) pairs are shuffled, after map-side aggregation. Texts are never shuffled or
persisted: they are scanned once for counting and once for scoring.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
)

from peakcast.functions.arrays import nested_literal
from peakcast.llm.frames import get_unused_column_name, expand_struct
from peakcast.llm.texts import (
    MEGABYTE,
    split_into_chunks,
    group_values_by_row,
    records,
    make_text_udf,
)
from peakcast.llm.tokenizer_pair import (
    Alignment,
    Links,
    TokenizerPair,
    WordCache,
    segment_sums,
)
from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore

# At two 64-bit integers per pair, this caps the broadcast at 32 MB.
MAX_BROADCAST_PAIRS = 2_000_000

_CHUNK_BYTES = 4 * MEGABYTE
_MAX_PENDING_PAIRS = 2_000_000
_LINKS_TABLE = "token_links"
_PARTIAL_COUNTS_SCHEMA = (
    "twins array<bigint>, pairs array<struct<key: bigint, n_docs: bigint>>"
)
_ALIGNMENT_METRICS_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


@dataclass(frozen=True)
class LinkCounts:
    """Document frequency of each linked pair of token ids.

    ``twins`` holds the count of each A id with its exact match in B. ``irregular`` is a materialized DataFrame of all
    other linked pairs, with columns ``key`` and ``n_docs``.
    """

    pair: TokenizerPair
    twins: np.ndarray
    irregular: DataFrame

    def table(self) -> DataFrame:
        """Return all linked pairs, with columns ``a_id``, ``b_id`` and ``n_docs``."""
        seen_ids = np.flatnonzero(self.twins)
        exact_links = pa.table(
            {
                "a_id": seen_ids.astype(np.int32),
                "b_id": self.pair.twins[seen_ids],
                "n_docs": self.twins[seen_ids],
            }
        )
        return self._irregular_ids().unionByName(
            self.irregular.sparkSession.createDataFrame(exact_links)
        )

    def highest(self) -> np.ndarray:
        """Return the maximum link count for each A id."""
        return np.maximum(
            self.twins,
            _to_dense_vector(
                self._irregular_ids().groupBy("a_id").max("n_docs"), len(self.twins)
            ),
        )

    def commonest(self, limit: int) -> tuple[np.ndarray, np.ndarray, bool]:
        """Collect up to ``limit`` of the most frequent irregular pairs.

        Returns their sorted keys, their counts, and whether all irregular pairs were included.
        """
        bit_length = F.length(F.bin("n_docs"))
        histogram = sorted(
            self.irregular.groupBy(bit_length).count().collect(), reverse=True
        )
        n_top_bins = np.searchsorted(
            np.cumsum([n_pairs for _, n_pairs in histogram]), limit, "right"
        )
        is_complete = n_top_bins == len(histogram)
        top_pairs = (
            self.irregular.filter(
                bit_length > (0 if is_complete else histogram[n_top_bins][0])
            )
            .toArrow()
            .sort_by("key")
        )
        return top_pairs["key"].to_numpy(), top_pairs["n_docs"].to_numpy(), is_complete

    def projection(self) -> DataFrame:
        """Return ``table`` as a sparse matrix that projects probabilities or embeddings from vocabulary A to B.

        For each A id, ``weight`` sums to 1 and ``rank`` orders the links from 1, by descending count and then by B id.
        The number of links per A id is bounded by B's vocabulary size, regardless of corpus size.
        """
        window = Window.partitionBy("a_id")
        weight = col("n_docs") / F.sum("n_docs").over(window)
        rank = row_number().over(window.orderBy(desc("n_docs"), "b_id"))
        return self.table().withColumns({"weight": weight, "rank": rank})

    def add_to(self, store: TableStore, delivery: str) -> None:
        """Add these counts to ``store``, so that a growing corpus can be counted incrementally.

        Idempotent: a ``delivery`` that is already recorded is skipped. A store for other vocabularies is rejected.
        """
        with store.update():
            _claim_store(store, self.pair)
            if delivery not in store.notes.setdefault("deliveries", []):
                store.append(_LINKS_TABLE, self.table(), combine=_sum_link_counts)
                store.notes["deliveries"].append(delivery)

    @classmethod
    def load(cls, store: TableStore, pair: TokenizerPair) -> LinkCounts:
        """Load the counts from ``store``, summed over all deliveries."""
        _claim_store(store, pair)
        links = materialize(_sum_link_counts(store.read(_LINKS_TABLE)))
        is_exact = col("b_id") == get(
            nested_literal(pair.twins.tolist(), "array<int>"), "a_id"
        )
        irregular = links.filter(~is_exact).selectExpr(
            f"a_id * {pair.n_b_ids}L + b_id AS key", "n_docs"
        )
        exact_counts = _to_dense_vector(
            links.filter(is_exact).select("a_id", "n_docs"), pair.n_a_ids
        )
        return cls(pair, exact_counts, materialize(irregular))

    def _irregular_ids(self) -> DataFrame:
        n_ids = self.pair.n_b_ids
        return self.irregular.selectExpr(
            f"int(key div {n_ids}) AS a_id", f"int(key % {n_ids}) AS b_id", "n_docs"
        )


def count_links(docs: DataFrame, pair: TokenizerPair) -> LinkCounts:
    """For each (A id, B id) pair, count the rows of ``docs`` whose full text links the two tokens.

    Rows are not deduplicated by id or text. Texts without tokens contribute nothing, and an empty input has no links.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact_counts, pending, cache = (
            np.zeros(pair.n_a_ids, np.int64),
            [],
            WordCache(pair),
        )
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in split_into_chunks(batch["text"], _CHUNK_BYTES)
        ):
            if sum(len(keys) for keys, _ in pending) > _MAX_PENDING_PAIRS:
                yield _build_partial_counts_batch(None, pending)
                pending = []
            alignment = pair.align(texts, cache)
            exact_links, irregular_links = alignment.links()
            np.add.at(exact_counts, *alignment.count_texts(exact_links))
            pending.append(alignment.count_texts(irregular_links))
        if pending:
            yield _build_partial_counts_batch(exact_counts, pending)

    partial_counts = materialize(
        docs.select("text").mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA)
    )
    irregular_df = (
        partial_counts.select(inline("pairs"))
        .groupBy("key")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    exact_df = (
        partial_counts.select(posexplode("twins"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
    )
    return LinkCounts(
        pair, _to_dense_vector(exact_df, pair.n_a_ids), materialize(irregular_df)
    )


def align_documents(
    docs: DataFrame,
    counts: LinkCounts,
    render_groups: Callable[[Column], Column] = lambda groups: groups,
    max_shared_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``text`` with the alignment ``groups`` of the full text and link metrics based on ``counts``.

    A group ends where an A token and a B token end at the same offset, and links each of its A tokens to each of its B
    tokens. ``groups`` serializes their ids as ``a1,a2|b1;a3|b2,b3``. This is several times larger than the text, so
    ``render_groups`` can shrink it before anything is materialized. ``n_links`` is the number of links, ``n_best`` is
    how many of them have the maximum count for their A id (ties included), and ``count_sum`` is the sum of all link
    counts. ``n_a``, ``n_b`` and ``n_groups`` are the token and group counts.

    Special token strings are treated as plain text. A text that is null, empty or does not round-trip byte for byte
    through both tokenizers gets zeros and empty groups. An unseen link has count 0 and is never best. Document ids are
    ignored, so duplicate rows get identical results. Existing columns with the output names are overwritten, and an
    empty input produces an empty output.

    Counts for up to ``max_shared_pairs`` of the most frequent pairs are broadcast to the tasks. Rarer pairs are joined,
    and the join is not skewed because all hot keys are broadcast. The limit does not affect the result.
    """
    keys, n_docs, is_complete = counts.commonest(max_shared_pairs)
    # Append a sentinel key so that binary search results always stay in bounds.
    lookup = _LinkCountLookup(
        counts.twins,
        counts.highest(),
        np.append(keys, np.iinfo(np.int64).max),
        np.append(n_docs, 0),
    )
    pair = counts.pair
    cache = WordCache(counts.pair)
    unmatched_col = get_unused_column_name(docs, get_unused_column_name(docs))

    def score(texts: pa.Array) -> pa.StructArray:
        return _score_texts(pair.align(texts, cache), pair, lookup, unmatched_col)

    score_udf = make_text_udf(
        score,
        f"{_ALIGNMENT_METRICS_SCHEMA}, {unmatched_col} array<struct<key: bigint, times: bigint>>",
        _CHUNK_BYTES,
    )
    scored = (
        expand_struct(docs, score_udf("text"))
        .drop("text")
        .withColumn("groups", render_groups(col("groups")))
    )
    return (
        scored.drop(unmatched_col)
        if is_complete
        else _add_rare_links(scored, unmatched_col, counts, lookup.highest)
    )


@dataclass(frozen=True)
class _LinkCountLookup:
    """Counts shipped to each task: exact-match and maximum counts by A id, and frequent pair counts by sorted key."""

    twins: np.ndarray
    highest: np.ndarray
    keys: np.ndarray
    n_docs: np.ndarray


def _claim_store(store: TableStore, pair: TokenizerPair) -> None:
    store.claim(
        vocabularies=[
            pair.n_a_ids,
            pair.n_b_ids,
            zlib.crc32(pair.twins.astype("<i8").tobytes()),
        ]
    )


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))


def _to_dense_vector(df: DataFrame, length: int) -> np.ndarray:
    """Collect (A id, value) rows with unique ids into a dense vector, filling missing ids with 0."""
    vector, (ids, values) = np.zeros(length, np.int64), df.toArrow().columns
    vector[ids.to_numpy()] = values.to_numpy()
    return vector


def _build_partial_counts_batch(
    twins: np.ndarray | None, pending: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*pending))
    keys, key_indices = np.unique(keys, return_inverse=True)
    pairs = records(
        key=keys, n_docs=np.bincount(key_indices, counts, len(keys)).astype(np.int64)
    )
    vector = pa.array([twins], pa.list_(pa.int64()))
    return pa.record_batch(
        {"twins": vector, "pairs": pa.ListArray.from_arrays([0, len(pairs)], pairs)}
    )


def _score_texts(
    alignment: Alignment,
    pair: TokenizerPair,
    lookup: _LinkCountLookup,
    unmatched_col: str,
) -> pa.StructArray:
    """Compute per-text metrics from ``lookup``, returning links missing from it in the ``unmatched_col`` field."""
    exact_links, irregular_links = alignment.links()
    positions = np.searchsorted(lookup.keys, irregular_links.keys)
    is_matched = lookup.keys[positions] == irregular_links.keys

    def sum_word_metrics(
        links: Links, a_ids: np.ndarray, n_docs: np.ndarray
    ) -> np.ndarray:
        is_best = (n_docs > 0) & (n_docs == lookup.highest[a_ids])
        return np.stack(
            [
                segment_sums(links.times * weight, links.counts)
                for weight in (1, is_best, n_docs)
            ]
        )

    word_metrics = sum_word_metrics(
        exact_links, exact_links.keys, lookup.twins[exact_links.keys]
    )
    word_metrics += sum_word_metrics(
        irregular_links,
        irregular_links.keys // pair.n_b_ids,
        lookup.n_docs[positions] * is_matched,
    )
    n_links, n_best, count_sum = map(alignment.per_text, word_metrics)
    unmatched_links = irregular_links.only(~is_matched)
    row_indices, link_indices, word_freqs = alignment.occurrences(unmatched_links)
    unmatched_records = records(
        key=unmatched_links.keys[link_indices],
        times=unmatched_links.times[link_indices] * word_freqs,
    )
    return records(
        n_a=alignment.per_text(alignment.a.counts),
        n_b=alignment.per_text(alignment.b.counts),
        n_groups=alignment.per_text(alignment.n_groups),
        n_links=n_links,
        n_best=n_best,
        count_sum=count_sum,
        groups=alignment.spelled_groups(),
        **{
            unmatched_col: group_values_by_row(
                row_indices, unmatched_records, len(n_links)
            )
        },
    )


def _add_rare_links(
    scored: DataFrame, unmatched_col: str, counts: LinkCounts, max_counts: np.ndarray
) -> DataFrame:
    """Join the links in ``unmatched_col`` to their counts and add the results to ``n_best`` and ``count_sum``."""
    row_id_col = get_unused_column_name(scored)
    delta_col = get_unused_column_name(scored, get_unused_column_name(scored))
    scored = materialize(scored.withColumn(row_id_col, monotonically_increasing_id()))
    links = scored.select(row_id_col, inline(unmatched_col))
    # Small enough to broadcast: one row per vocabulary id.
    max_counts_df = broadcast(
        scored.sparkSession.createDataFrame(
            pa.table({"a_id": np.arange(len(max_counts)), "top": max_counts})
        )
    )
    matched = lookup_join(links, counts.irregular, ["key"]).join(
        max_counts_df, expr(f"key div {counts.pair.n_b_ids} = a_id")
    )
    deltas = expr(
        "struct(sum(IF(n_docs = top, times, 0)) AS n_best, sum(times * n_docs) AS count_sum)"
    )
    joined = scored.join(
        matched.groupBy(row_id_col).agg(deltas.alias(delta_col)), row_id_col, "left"
    )
    totals = {
        name: col(name) + coalesce(col(delta_col)[name], lit(0))
        for name in ("n_best", "count_sum")
    }
    return joined.withColumns(totals).drop(row_id_col, unmatched_col, delta_col)
