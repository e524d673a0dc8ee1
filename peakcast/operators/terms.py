"""Lyrics preprocessing: tokenization, stemming, stop word removal, vocabulary building, term counts and TF-IDF.

Each document stays in a single row as an array for as long as possible. Only per-term totals are shuffled, and they
are pre-aggregated within each partition, so high-frequency words do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    log2,
    sequence,
    sqrt,
    try_divide,
    when,
)

from peakcast.functions.arrays import term_counts
from peakcast.functions.batches import Stemmer, term_totals
from peakcast.functions.lyrics import (
    MAX_WORD_LENGTH,
    MIN_WORD_LENGTH,
    normalize_lyrics,
    lyric_words,
)
from peakcast.functions.stems import SuffixRule, stem_words
from peakcast.operators.joins import lookup_join
from peakcast.operators.lookup import MAX_INLINE_WORDS, map_words
from peakcast.operators.ranking import top_n_rows
from peakcast.sources.scratch import materialize

# Stems whose corpus frequency exceeds this threshold are treated as stop words.
MAX_OCCURRENCES = 750
# Vocabulary limits: minimum and maximum document frequency, and maximum vocabulary size.
MIN_DOCUMENTS = 15
MAX_DOCUMENT_SHARE = 0.5
MAX_VOCABULARY = 100_000
# Up to this many suffix rules are inlined in the query plan. Larger rule sets are applied with a join.
MAX_INLINE_RULES = 1_000


@dataclass(frozen=True)
class WordRules:
    """The stop words, lemmas and suffix rules of a language."""

    word_forms: DataFrame
    suffix_rules: Sequence[SuffixRule] | DataFrame

    @classmethod
    def from_tables(cls, word_forms: DataFrame, suffix_rules: DataFrame) -> WordRules:
        rows = (
            suffix_rules.select(*SuffixRule._fields)
            .limit(MAX_INLINE_RULES + 1)
            .collect()
        )
        return cls(
            word_forms,
            (
                suffix_rules
                if len(rows) > MAX_INLINE_RULES
                else [SuffixRule(*rule) for rule in rows]
            ),
        )


def remove_stop_words(docs: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Remove the words in the first column of ``stop_words`` from an array column, preserving order and duplicates."""
    lookup = stop_words.select(stop_words.columns[0], lit(True).alias("is_stop"))
    masked = map_words(
        docs,
        col(column),
        lookup,
        lambda word, entry: when(entry.isNull(), word),
        column,
    )
    return masked.withColumn(column, array_compact(column))


def tokenize_corpus(docs: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Replace ``lyrics`` with ``tokens``, an array of lowercase words excluding the predefined stop words."""
    tokenized = docs.withColumn("tokens", lyric_words(col("lyrics"))).drop("lyrics")
    return remove_stop_words(tokenized, "tokens", word_forms.filter("is_stop"))


def stem_tokens(docs: DataFrame, rules: WordRules) -> DataFrame:
    """Lemmatize ``tokens`` into a ``lemmas`` column, then stem the lemmas into a ``terms`` column."""
    lemmas = rules.word_forms.filter("lemma IS NOT NULL").select("token", "lemma")
    docs = map_words(
        docs,
        col("tokens"),
        lemmas,
        lambda token, entry: coalesce(entry.lemma, token),
        "lemmas",
    )
    if not isinstance(rules.suffix_rules, DataFrame):
        return docs.withColumn("terms", stem_words(col("lemmas"), rules.suffix_rules))
    stems = _stem_by_join(
        docs.select(explode("lemmas").alias("word")).distinct(), rules.suffix_rules
    )
    return map_words(docs, col("lemmas"), stems, lambda _, entry: entry.stem, "terms")


def stem_corpus(docs: DataFrame, rules: WordRules) -> DataFrame:
    """Replace ``lyrics`` with ``terms``, an array of stemmed tokens in their original order.

    If the rules are small enough to ship to the executors, each word is stemmed once per Arrow batch rather than once
    per occurrence.
    """
    word_forms = rules.word_forms.limit(MAX_INLINE_WORDS + 1).collect()
    if len(word_forms) > MAX_INLINE_WORDS or isinstance(rules.suffix_rules, DataFrame):
        return stem_tokens(tokenize_corpus(docs, rules.word_forms), rules).drop(
            "tokens", "lemmas"
        )
    stemmer = Stemmer(
        range(MIN_WORD_LENGTH, MAX_WORD_LENGTH + 1),
        [form.token for form in word_forms if form.is_stop],
        {form.token: form.lemma for form in word_forms if form.lemma is not None},
        [tuple(rule) for rule in rules.suffix_rules],
    )

    @arrow_udf("array<string>")
    def stem_batch(texts: pa.Array) -> pa.Array:
        return stemmer.terms(texts)

    return docs.withColumn("terms", stem_batch(normalize_lyrics(col("lyrics")))).drop(
        "lyrics"
    )


def normalize_terms(docs: DataFrame, rules: WordRules) -> DataFrame:
    """Return each distinct token in ``tokens`` with its lemma, stem and occurrence count."""
    counts = (
        docs.select(explode_outer("tokens").alias("token"))
        .dropna()
        .groupBy("token")
        .count()
    )
    stemmed = stem_tokens(counts.withColumn("tokens", array("token")), rules)
    return stemmed.selectExpr(
        "token", "lemmas[0] AS lemma", "terms[0] AS stem", "count AS n_occurrences"
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per document and distinct ``term``, with its term frequency ``tf``."""
    return docs.select("*", inline(term_counts(col("terms")))).drop("terms")


def term_statistics(docs: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and corpus frequency (``n_occurrences``)."""
    partial_counts = docs.select("terms").mapInArrow(
        term_totals, "term string, df bigint, n_occurrences bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("n_occurrences").alias("n_occurrences")
    )


def corpus_stop_words(
    term_stats: DataFrame, max_count: int = MAX_OCCURRENCES
) -> DataFrame:
    """Return the terms that occur more than ``max_count`` times in the corpus and are too common to signal a topic."""
    return term_stats.filter(col("n_occurrences") > max_count).select(
        "term", "n_occurrences"
    )


def build_dictionary(
    term_stats: DataFrame, max_count: int = MAX_OCCURRENCES
) -> DataFrame:
    """Return the term statistics, excluding corpus stop words."""
    return term_stats.filter(col("n_occurrences") <= max_count).select(
        "term", "df", "n_occurrences"
    )


def prune_vocabulary(
    dictionary: DataFrame,
    n_docs: int,
    no_below: int = MIN_DOCUMENTS,
    no_above: float = MAX_DOCUMENT_SHARE,
    keep_n: int = MAX_VOCABULARY,
) -> DataFrame:
    """Keep the top ``keep_n`` terms by document frequency within the bounds, and assign a zero-based ``term_id``."""
    eligible_terms = dictionary.filter(
        col("df").between(no_below, int(no_above * n_docs))
    )
    return top_n_rows(eligible_terms, [desc("df"), "term"], keep_n, "term_id").select(
        "term", "term_id", "df"
    )


def bag_of_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return per-document counts of the terms in ``vocabulary``, with their ``term_id`` and ``df``."""
    return lookup_join(count_terms(docs), vocabulary, ["term"])


def tfidf(bow: DataFrame, n_docs: int, doc_id_col: str) -> DataFrame:
    """Add the TF-IDF ``weight``, ``tf * log2(n_docs / df)``, L2-normalized per document."""
    weighted = bow.withColumn("weight", col("tf") * log2(n_docs / col("df")))
    l2_norm = sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy(doc_id_col)))
    return weighted.withColumn("weight", try_divide("weight", l2_norm))


def _stem_by_join(words: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``stem`` of each distinct ``word`` by joining its suffixes to the rules, one step at a time."""
    stems = materialize(words.withColumn("stem", col("word")))
    for (step,) in sorted(rules.select("step").distinct().collect()):
        splits = stems.withColumn("kept", explode(sequence(lit(0), length("stem"))))
        suffixes = splits.withColumn("suffix", expr("substr(stem, kept + 1)"))
        matches = lookup_join(
            suffixes, rules.filter(col("step") == step), ["suffix"]
        ).filter("kept >= min_stem")
        updates = matches.groupBy("word").agg(
            expr("min_by(left(stem, kept) || replacement, rule_id) AS changed")
        )
        stems = materialize(
            stems.join(updates, "word", "left").selectExpr(
                "word", "coalesce(changed, stem) AS stem"
            )
        )
    return stems
