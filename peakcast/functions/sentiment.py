"""Rule-based sentiment, based on Hutto and Gilbert (2014), "A Parsimonious Rule-based Model for Sentiment Analysis"."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrow_udf,
    coalesce,
    get,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    signum,
    sqrt,
    struct,
    transform,
    when,
)

from peakcast.functions.arrays import let
from peakcast.functions.batches import SentimentScorer
from peakcast.functions.text import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    NON_ASCII_WHITESPACE,
)

LEXICON_KINDS = ("valence", "booster", "negator")

# Rule weights from the paper.
CAPITALS_EMPHASIS = 0.733
BOOSTER_WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
WEIGHT_BEFORE_BUT = 0.5
WEIGHT_AFTER_BUT = 1.5
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15

# Scores >= threshold are classified as positive, and scores <= -threshold as negative.
BUCKET_THRESHOLD = 0.5

_TOKEN_BOUNDARY_PATTERN = rf"[^{WHITESPACE_PATTERN}\p{{Punct}}]"
_TOKEN_PATTERN = (
    rf"{_TOKEN_BOUNDARY_PATTERN}(?:{NON_WHITESPACE_PATTERN}*{_TOKEN_BOUNDARY_PATTERN})?"
)
_LOWERCASE_LETTER_PATTERN = r"\p{Ll}"


def tokenize_for_sentiment(text: Column) -> Column:
    """Split text on whitespace and strip leading and trailing ASCII punctuation from each token. Case is preserved."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def compound_score(
    text: Column, tokens: Column, lower_tokens: Column, entries: Column
) -> Column:
    """Compute the compound sentiment score of a text, from -1 to 1, rounded to four decimal places.

    ``lower_tokens`` holds the lowercased ``tokens``, and ``entries`` the lexicon entry for each token, or null. Each
    entry has exactly one non-null field: a ``valence``, a ``booster`` increment or a ``negator`` factor.
    """
    facts = struct(
        tokens.alias("tokens"),
        entries.alias("entries"),
        text.rlike(_LOWERCASE_LETTER_PATTERN).alias("mixed_case"),
        array_position(lower_tokens, "but").alias("but_place"),
    )
    return let(
        let(facts, _sum_valences),
        lambda total: when(total == 0, 0.0).otherwise(_normalize_score(total, text)),
    )


def batch_compound_score(text: Column, entries: Iterable[Row]) -> Column:
    """Compute ``compound_score`` with an Arrow UDF that looks up each distinct word once per batch.

    ``entries`` are lexicon rows, each with a ``token`` and its ``valence``, ``booster`` and ``negator`` fields.
    """
    entry_type = pa.struct(
        {"token": pa.string(), **dict.fromkeys(LEXICON_KINDS, pa.float64())}
    )
    lexicon = pa.array(
        list({entry.token: entry.asDict() for entry in entries}.values()), entry_type
    )
    weights = (
        CAPITALS_EMPHASIS,
        BOOSTER_WEIGHT_BY_DISTANCE,
        (WEIGHT_BEFORE_BUT, WEIGHT_AFTER_BUT),
    )
    scorer = SentimentScorer(lexicon, NON_ASCII_WHITESPACE, *weights)

    @arrow_udf("double")
    def sum_valences(texts: pa.Array, mixed_case: pa.Array) -> pa.Array:
        return scorer.totals(texts, mixed_case)

    valence_sum = sum_valences(
        make_valid_utf8(text), text.rlike(_LOWERCASE_LETTER_PATTERN)
    )
    return let(
        valence_sum,
        lambda total: when(total == 0, 0.0).otherwise(_normalize_score(total, text)),
    )


def sentiment_bucket(compound: Column, threshold: float = BUCKET_THRESHOLD) -> Column:
    """Label a score ``positive`` (>= threshold), ``negative`` (<= -threshold) or ``neutral``. Nulls propagate."""
    return (
        when(compound >= threshold, "positive")
        .when(compound > -threshold, "neutral")
        .when(compound <= -threshold, "negative")
    )


def _normalize_score(total: Column, text: Column) -> Column:
    n_exclamations = least(
        octet_length(text) - octet_length(replace(text, lit("!"))),
        lit(MAX_EXCLAMATIONS),
    )
    # Round to nine decimals so that exclamation marks do not amplify floating-point error when valences cancel out.
    adjusted_total = let(
        F.round(total, 9),
        lambda value: value + signum(value) * n_exclamations * EXCLAMATION_EMPHASIS,
    )
    return F.round(
        let(
            adjusted_total,
            lambda value: value / sqrt(value * value + NORMALIZATION_ALPHA),
        ),
        4,
    )


def _sum_valences(facts: Column) -> Column:
    valences = transform(
        facts.entries,
        lambda entry, i: when(
            entry.valence.isNotNull(), _adjust_valence(facts, entry.valence, i)
        ).otherwise(0.0),
    )
    return aggregate(valences, lit(0.0), lambda acc, valence: acc + valence)


def _adjust_valence(facts: Column, valence: Column, index: Column) -> Column:
    """Apply the capitalization, booster, negation and contrast rules to the valence of the token at ``index``."""
    is_all_caps = facts.mixed_case & ~get(facts.tokens, index).rlike(
        _LOWERCASE_LETTER_PATTERN
    )
    emphasis = when(is_all_caps, CAPITALS_EMPHASIS).otherwise(0.0)
    negation = lit(1.0)
    for distance, weight in BOOSTER_WEIGHT_BY_DISTANCE.items():
        prev_entry = get(facts.entries, index - distance)
        emphasis += coalesce(prev_entry.booster * weight, lit(0.0))
        negation *= coalesce(prev_entry.negator, lit(1.0))

    but_index = facts.but_place - 1
    contrast = (
        when(index < but_index, WEIGHT_BEFORE_BUT)
        .when((but_index >= 0) & (index > but_index), WEIGHT_AFTER_BUT)
        .otherwise(1.0)
    )
    return (valence + signum(valence) * emphasis) * negation * contrast
