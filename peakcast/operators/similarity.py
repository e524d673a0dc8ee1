"""Fuzzy matching of songs across two tables by word overlap in their titles and credits.

This is an exact set-similarity join with prefix and position filters (Xiao et al., 2008). Words are sorted by ascending
frequency. If the first word shared by two names (title and credit pairs) comes late in either, too few words remain to
reach the threshold. Each name is therefore indexed only by its prefix words, using a composite blocking key of one
title word and one credit word, so that neither a common title nor a prolific artist creates a large block. Rows with
identical word sets are deduplicated before comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from peakcast.operators.bitmaps import prefilter_by_keys
from peakcast.operators.joins import lookup_join, salted_join
from peakcast.sources.scratch import materialize

MIN_SIMILARITY = Fraction(1, 2)

_FIELDS = ("title", "credit")


def similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all row pairs whose ``similarity`` is at least ``threshold``, which must be greater than 0.

    Both tables must have the word arrays ``title`` and ``credit``; the result has all their other columns. The
    similarity is the product of ``title_similarity`` (the Jaccard index of the titles) and ``credit_similarity`` (the
    overlap coefficient of the credits). It is compared as an exact fraction, and equal fractions give equal doubles.
    Word order and duplicate words are ignored, and a row with an empty title or credit never matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    left, right = (materialize(_with_word_sets(df)) for df in (left, right))
    names = materialize(_sort_words_by_frequency(left, right))
    pairs = candidate_pairs(names, threshold)
    for side in ("left", "right"):
        aliased_names = names.selectExpr(
            *(f"{column} AS {side}_{column}" for column in ("name", *_FIELDS))
        )
        pairs = lookup_join(pairs, aliased_names, [f"{side}_name"])

    title_overlap, credit_overlap = (
        _size(array_intersect(f"left_{field}", f"right_{field}")) for field in _FIELDS
    )
    title_union_size = _size("left_title") + _size("right_title") - title_overlap
    min_credit_size = least(_size("left_credit"), _size("right_credit"))
    scores = {
        "title_similarity": title_overlap / title_union_size,
        "credit_similarity": credit_overlap / min_credit_size,
        "similarity": title_overlap
        * credit_overlap
        / (title_union_size * min_credit_size),
    }
    matches = pairs.filter(
        _meets_threshold(
            title_overlap * credit_overlap,
            title_union_size * min_credit_size,
            threshold,
        )
    ).withColumns(scores)
    for side, df in (("left", left), ("right", right)):
        with_join_keys = matches.withColumns(
            {field: sort_array(f"{side}_{field}") for field in _FIELDS}
        )
        matches = lookup_join(df, with_join_keys, _FIELDS)
    return matches.select(
        *left.drop(*_FIELDS).columns, *right.drop(*_FIELDS).columns, *scores
    )


def candidate_pairs(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``left_name`` and ``right_name`` pairs that pass the prefix and position filters.

    Only the shorter credit bounds the overlap of two credits, so each name is indexed twice: by its prefix words in
    case its credit is the shorter one, and by all its credit words for the other case. Most right-side entries with no
    matching key on the left are filtered out before the shuffle.
    """
    postings = names.select(
        "name",
        "sides",
        *(_size(field).alias(f"n_{field}") for field in _FIELDS),
        *_FIELDS,
    )
    for field in _FIELDS:
        postings = postings.select(
            "*", posexplode(field).alias("place", f"{field}_word")
        )
        postings = postings.withColumn(
            f"{field}_left", col(f"n_{field}") - col("place")
        ).drop(field, "place")
    postings = postings.filter(
        _meets_threshold(col("title_left"), col("n_title"), threshold)
    )
    is_in_prefix = _meets_threshold(
        expr("title_left * credit_left"), expr("n_title * n_credit"), threshold
    )
    join_keys = ["title_word", "credit_word", "shorter"]
    sizes = struct("n_title", "n_credit", "title_left", "credit_left")

    def get_side_postings(side: str, other_side: str) -> DataFrame:
        shorter_side = explode(
            when(is_in_prefix, lit([side, other_side])).otherwise(lit([other_side]))
        )
        side_postings = postings.filter(array_contains("sides", side)).withColumn(
            "shorter", shorter_side
        )
        return side_postings.select(
            *join_keys, col("name").alias(f"{side}_name"), sizes.alias(side[0])
        )

    left = get_side_postings("left", "right")
    right = get_side_postings("right", "left")
    # Force a sort-merge join: size estimates ignore exploded rows, so Spark could broadcast far more than it expects.
    joined = salted_join(
        prefilter_by_keys(right, left, join_keys),
        left.hint("merge"),
        join_keys,
        "right_name",
    )
    max_title_overlap, max_credit_overlap = (
        least(f"l.{field}_left", f"r.{field}_left") for field in _FIELDS
    )
    min_denominator = (expr("l.n_title + r.n_title") - max_title_overlap) * least(
        "l.n_credit", "r.n_credit"
    )
    shorter_side_matches = expr("(shorter = 'left') = (l.n_credit <= r.n_credit)")
    candidates = joined.filter(
        shorter_side_matches
        & _meets_threshold(
            max_title_overlap * max_credit_overlap, min_denominator, threshold
        )
    )
    return candidates.select("left_name", "right_name").distinct()


def _with_word_sets(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {field: sort_array(array_distinct(field)) for field in _FIELDS}
    )


def _sort_words_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct names with an id in ``name``, the ``sides`` they appear on, and their words rarest first."""
    combined = left.select(*_FIELDS, lit("left").alias("side")).union(
        right.select(*_FIELDS, lit("right"))
    )
    names = combined.filter("size(title) > 0 AND size(credit) > 0").groupBy(*_FIELDS)
    names = names.agg(sort_array(collect_set("side")).alias("sides"))
    names = materialize(names.withColumn("name", monotonically_increasing_id()))
    fields = names.select(
        "name", "sides", posexplode(array(*_FIELDS)).alias("field", "words")
    )
    words = fields.withColumn("word", explode("words")).drop("words")
    with_counts = lookup_join(
        words, words.groupBy("word", "field").count(), ["word", "field"]
    )
    sorted_words = (
        sort_array(collect_list(when(col("field") == index, struct("count", "word"))))[
            "word"
        ].alias(field)
        for index, field in enumerate(_FIELDS)
    )
    return with_counts.groupBy("name", "sides").agg(*sorted_words)


def _size(words: Column | str) -> Column:
    return size(words).cast("bigint")


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
