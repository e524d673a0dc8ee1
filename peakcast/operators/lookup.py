"""Look up each word of a text in a table, avoiding a shuffle of the texts where possible."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    get,
    map_from_entries,
    struct,
    transform,
    xxhash64,
)

from peakcast.functions.arrays import nested_literal
from peakcast.operators.joins import lookup_join

MAX_INLINE_WORDS = 20_000

Rewrite = Callable[[Column, Column], Column]


def map_words(
    df: DataFrame,
    words: Column,
    table: DataFrame,
    rewrite: Rewrite,
    output_col: str,
    max_inline: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add the array column ``output_col`` with ``rewrite(word, entry)`` for each element of the array ``words``.

    The first column of ``table`` must hold distinct words. A word's entry is a struct of the remaining columns, or
    null if the word is not in the table.

    A table of up to ``max_inline`` rows is inlined into the query plan as a literal, so ``df`` is not shuffled. A
    larger table is joined with the distinct words of each text.
    """
    word_col, *value_cols = table.columns
    entries = table.select(
        col(word_col).alias("word"), struct(*value_cols).alias("entry")
    )
    head_rows = (
        entries.withColumn("hash", F.hash("word")).limit(max_inline + 1).collect()
    )
    if len(head_rows) > max_inline:
        return _map_by_join(df, words, entries, rewrite, output_col)
    get_entry = _build_inline_lookup(
        head_rows, entries.schema["entry"].dataType.simpleString()
    )
    return df.withColumn(
        output_col, transform(words, lambda word: rewrite(word, get_entry(word)))
    )


def _build_inline_lookup(
    entries: list[Row], entry_type: str
) -> Callable[[Column], Column]:
    """Build a literal hash table with about one map per word, because Spark's map lookup is a linear scan."""
    buckets: list[dict] = [{} for _ in range(1 << len(entries).bit_length())]
    for row in entries:
        buckets[row.hash % len(buckets)][row.word] = row.entry.asDict()
    maps = nested_literal(buckets, f"array<map<string, {entry_type}>>")
    return lambda word: get(maps, F.hash(word).bitwiseAND(len(buckets) - 1))[word]


def _map_by_join(
    df: DataFrame, words: Column, entries: DataFrame, rewrite: Rewrite, output_col: str
) -> DataFrame:
    """Map words by joining each text to the entries it needs. Hash collisions between texts only add unused entries."""
    words_col, hash_col, entries_col = (
        f"_{name}_{uuid4().hex}" for name in ("words", "digest", "entries")
    )
    texts = df.withColumn(words_col, words).withColumn(hash_col, xxhash64(words_col))
    matched_entries = lookup_join(
        texts.select(hash_col, explode(array_distinct(words_col)).alias("word")),
        entries,
        ["word"],
    )
    entry_maps = matched_entries.groupBy(hash_col).agg(
        map_from_entries(collect_set(struct("word", "entry"))).alias(entries_col)
    )
    rewritten = transform(words_col, lambda word: rewrite(word, col(entries_col)[word]))
    return (
        lookup_join(texts, entry_maps, [hash_col], "left")
        .withColumn(output_col, rewritten)
        .drop(hash_col, words_col, entries_col)
    )
