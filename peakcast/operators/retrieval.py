"""Exact BM25 top-k retrieval (Robertson and Zaragoza, 2009) for large batches of short queries.

Query words are sorted by ascending document frequency. A matching document contains at least half of them, so its
first matching word is in the rarer half, and all its matching words are in the query *suffix* (the ``tail`` column)
that starts there. A query's top results are therefore among the top results of its suffixes. Common words sort last,
so suffixes that start with them are shared by many queries, and each distinct suffix is searched only once. If many
suffixes still start with the same word, a second word is added to the join key. Words are encoded as their frequency
ranks, so a document is indexed only once under each pair of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from peakcast.functions.arrays import evaluate_once
from peakcast.operators.bitmaps import prefilter_by_keys
from peakcast.operators.joins import lookup_join, salted_join
from peakcast.operators.ranking import number_rows, top_n_per_key
from peakcast.sources.scratch import materialize

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75
N_RESULTS = 10
# Scores that are equal when rounded to this many decimals count as ties.
SCORE_DECIMALS = 6
# A word's posting list is read once per suffix that starts with it. Above this many suffixes, the word is a hot key.
MAX_READERS = 16

# Maximum number of words for a text to be indexed by word pairs.
_MAX_PAIRED_WORDS = 24
# Sentinels for the second join key: all documents that contain the first word, and only the long ones.
_ANY, _LONG = -1, -2


def bm25_search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = N_RESULTS,
    max_readers: int = MAX_READERS,
) -> DataFrame:
    """Return the top ``k`` documents per query, with a 0-based ``result_pos`` by descending ``score``, then by key.

    Both tables must have a ``words`` array and a unique key as their first column, with different key names. A document
    matches if it contains at least half of the query's distinct words, and at least one. Empty documents are included
    in the corpus statistics.
    """
    query_key = queries.columns[0]
    doc_key = docs.columns[0]
    docs = materialize(
        docs.select(doc_key, sort_array(coalesce("words", array())).alias("words"))
    )
    n_docs, avg_doc_length = docs.agg(count("*"), avg(size("words"))).first()
    doc_frequencies = materialize(
        _explode_postings(docs).groupBy("word").agg(count("*").alias("df"))
    )
    word_ranks = materialize(
        number_rows(
            doc_frequencies, [], ["df", "word"], "rank", doc_frequencies.count()
        )
    )
    query_suffixes = materialize(_with_query_suffixes(queries, word_ranks))
    occurrences = lookup_join(
        docs.select(doc_key, explode("words").alias("word")), word_ranks, ["word"]
    )
    encoded_docs = occurrences.groupBy(doc_key).agg(
        sort_array(collect_list("rank")).alias("words")
    )

    # Documents with the same words always tie, so only the first k of them can be returned.
    candidate_docs = top_n_per_key(encoded_docs, ["words"], [doc_key], k, "place").drop(
        "place"
    )
    candidates = tails_with_documents(
        query_suffixes.drop(query_key).dropDuplicates(["tail"]),
        candidate_docs,
        max_readers,
    )
    matches = candidates.filter("size(array_intersect(terms.word, words)) >= needed")
    scored = matches.select(
        "tail",
        doc_key,
        evaluate_once(_bm25_score(n_docs, avg_doc_length or 1.0)).alias("score"),
    )

    order_by = [F.round("score", SCORE_DECIMALS).desc(), doc_key]
    # A document can join a suffix on several second words. dense_rank counts it once, and is limited before the shuffle.
    ranked = scored.withColumn(
        "place", dense_rank().over(Window.partitionBy("tail").orderBy(*order_by))
    )
    suffix_top_k = (
        ranked.filter(col("place") <= k)
        .groupBy("tail")
        .agg(collect_set(struct(doc_key, "score")).alias("best"))
    )
    query_matches = (
        lookup_join(query_suffixes.select(query_key, "tail"), suffix_top_k, ["tail"])
        .select(query_key, "best")
        .repartition(query_key)
    )
    query_matches = query_matches.select(query_key, inline("best"))
    results = top_n_per_key(
        query_matches.groupBy(query_key, doc_key).agg(F.max("score").alias("score")),
        [query_key],
        order_by,
        k,
        "place",
    )
    return results.select(query_key, expr("place - 1 AS result_pos"), doc_key, "score")


def tails_with_documents(
    suffixes: DataFrame, docs: DataFrame, max_readers: int
) -> DataFrame:
    """Join each suffix to the documents that contain its first word and, for hot keys, a possible second word.

    Words in both inputs must be encoded as ranks and sorted in ascending order.
    """
    suffixes = materialize(suffixes.withColumn("word", expr("terms[0].word")))
    first_words = materialize(
        suffixes.groupBy("word").agg((count("*") > max_readers).alias("is_crowded"))
    )

    use_pair_key = col("is_crowded") & size("terms").between(2, _MAX_PAIRED_WORDS)
    second_words = array_append(
        expr("slice(terms.word, 2, size(terms) - needed + 1)"), _LONG
    )
    suffix_second_key = explode(when(use_pair_key, second_words).otherwise(lit([_ANY])))
    probes = (
        lookup_join(suffixes, first_words, ["word"])
        .withColumn("second", suffix_second_key)
        .drop("is_crowded")
    )

    is_long = size("words") > _MAX_PAIRED_WORDS
    more_frequent_words = F.filter(
        array_distinct("words"), lambda rank: rank > col("word")
    )
    doc_second_words = when(is_long, lit([_LONG])).otherwise(more_frequent_words)
    doc_second_key = explode(
        array_append(when(col("is_crowded"), doc_second_words).otherwise(array()), _ANY)
    )
    postings = materialize(
        lookup_join(_explode_postings(docs), first_words, ["word"])
    ).withColumn("second", doc_second_key)
    postings = prefilter_by_keys(postings, probes, ["word", "second"])
    # Force a sort-merge join: size estimates ignore exploded rows, so Spark could broadcast far more than it expects.
    return salted_join(
        postings.drop("is_crowded"),
        probes.hint("merge"),
        ["word", "second"],
        docs.columns[0],
    )


def _explode_postings(texts: DataFrame) -> DataFrame:
    return texts.withColumn("word", explode(array_distinct("words")))


def _with_query_suffixes(queries: DataFrame, word_ranks: DataFrame) -> DataFrame:
    """Return one row per query suffix: its ``terms``, the number of matches ``needed``, and both as the key ``tail``.

    A two-word query needs only one match. It is expanded into each single word plus the pair, so that every
    multi-word suffix needs at least two matches.
    """
    query_key = queries.columns[0]
    distinct_words = queries.select(
        query_key, evaluate_once(array_distinct("words")).alias("words")
    )
    query_words = _explode_postings(distinct_words).select(
        query_key, "word", expr("int(ceil(size(words) / 2)) AS half")
    )
    known_words = (
        lookup_join(query_words, word_ranks, ["word"])
        .withColumn("word", col("rank"))
        .groupBy(query_key, "half")
    )
    encoded_queries = known_words.agg(
        sort_array(collect_list(struct("df", "word"))).alias("known")
    ).filter("size(known) >= half")

    def build_suffix(
        start: Column | int, length: Column | int, n_required: Column
    ) -> Column:
        return struct(
            F.slice("known", start, length).alias("terms"), n_required.alias("needed")
        )

    n_known = size("known")
    min_matches = col("half")
    default_suffixes = transform(
        sequence(lit(1), n_known - min_matches + 1),
        lambda start: build_suffix(start, n_known, min_matches),
    )
    two_word_suffixes = array(
        build_suffix(1, 1, min_matches),
        build_suffix(2, 1, min_matches),
        build_suffix(1, 2, n_known),
    )
    suffixes = encoded_queries.select(
        query_key,
        inline(
            when((min_matches == 1) & (n_known == 2), two_word_suffixes).otherwise(
                default_suffixes
            )
        ),
    )
    return suffixes.withColumn("tail", concat_ws(" ", "needed", "terms.word"))


def _bm25_score(n_docs: int, avg_doc_length: float) -> Column:
    """Compute the BM25 score of a document's ``words`` for ``terms``, summing in term order for determinism."""

    def add_term_score(acc: Column, term: Column) -> Column:
        tf = size("words") - size(array_remove("words", term.word))
        idf = log(1 + (n_docs - term.df + 0.5) / (term.df + 0.5))
        return acc + idf * (K1 + 1) * tf / (
            tf + K1 * (1 - B + B * size("words") / avg_doc_length)
        )

    return aggregate("terms", lit(0.0), add_term_score)
