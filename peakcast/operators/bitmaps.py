"""Prefilter rows before a shuffle using a bitmap of join key hashes (a single-hash Bloom filter)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, getbit, shiftright, xxhash64

from peakcast.functions.arrays import nested_literal

MAX_WORDS = 1 << 17
_MIN_WORDS = 256
_BITS_PER_KEY = 32
# Up to this many keys, the false positive rate stays within about 3%.
MAX_SELECTIVE_KEYS = MAX_WORDS * 64 // _BITS_PER_KEY


def build_bitmap_filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """Build an approximate membership predicate from a single-column DataFrame of 64-bit hashes.

    The bitmap is capped at 1 MiB. False positives increase with millions of keys, but there are no false negatives.
    """
    word_index_sql = f"pmod(shiftright(hash, 6), {MAX_WORDS})"
    bit_mask_sql = "shiftleft(1L, int(hash & 63))"
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(expr(word_index_sql))
        .agg(expr(f"bit_or({bit_mask_sql})"))
        .toArrow()
    )
    n_words = min(
        max(1 << (len(nonzero_words) * _BITS_PER_KEY // 64).bit_length(), _MIN_WORDS),
        MAX_WORDS,
    )
    words = [0] * n_words
    for word_index, bits in zip(
        *(column.to_pylist() for column in nonzero_words.columns)
    ):
        words[word_index % n_words] |= bits
    bitmap = nested_literal(words, "array<bigint>")

    def might_contain(value: Column) -> Column:
        word_index = shiftright(value, 6).bitwiseAND(n_words - 1).cast("int")
        return getbit(get(bitmap, word_index), value.bitwiseAND(63).cast("int")) == 1

    return might_contain


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``lookup_df``, plus some false positives. Key types must match on both sides."""
    key_hash = xxhash64(*keys)
    return rows.filter(build_bitmap_filter(lookup_df.select(key_hash))(key_hash))
