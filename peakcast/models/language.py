"""Language identification by naive Bayes on trigrams, after Dunning (1994), "Statistical Identification of Language".

The model is trained on the language tags that most texts already have. Trigrams are extracted from the UTF-8 bytes of
a text's words and hashed to a fixed number of features, so model size is independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    get,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_replace,
    struct,
    transform,
    when,
)

from peakcast.functions.arrays import nested_literal, evaluate_once
from peakcast.functions.text import has_letter
from peakcast.models.sampling import split_train_test
from peakcast.models.trigrams import N_FEATURES, count_features, sum_weights
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore

UNKNOWN_TAG = "und"
# Maximum number of tags scored in one aggregation. Additional tags require additional aggregations.
TAGS_PER_PASS = 64

_SMOOTHING = 0.1
# Log-probabilities are stored as scaled integers so that their sums do not depend on summation order.
_LOG_SCALE = 10_000
# Matches any run of non-letters other than a single space.
_NON_LETTER_RUN_PATTERN = r"\P{L}(?:\P{L}+|(?<! ))"


def split_by_tag(texts: DataFrame, key: str, text_col: str) -> DataFrame:
    """Add ``split``: ``train`` or ``test`` (80/20) for tagged texts that contain a letter, otherwise ``unlabelled``."""
    is_labelled = (col("lang") != UNKNOWN_TAG) & has_letter(col(text_col))
    return split_train_test(texts, key).withColumn(
        "split", when(is_labelled, col("split")).otherwise("unlabelled")
    )


@dataclass(frozen=True)
class LanguageModel:
    """The log prior of each language tag, and a ``profile`` table of log-likelihoods by feature and tag."""

    priors: dict[str, int]
    profile: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, text_col: str) -> LanguageModel:
        """Fit one class per ``lang`` value on the texts whose ``split`` is ``train``."""
        normalized = _normalize_to_bytes(
            texts.filter("split = 'train'"), "lang", text_col
        )
        partial_counts = normalized.mapInArrow(
            count_features, "lang string, feature int, n bigint, n_texts bigint"
        )
        sum_exprs = (F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts"))
        counts = materialize(partial_counts.groupBy("lang", "feature").agg(*sum_exprs))
        totals = counts.groupBy("lang").agg(*sum_exprs)
        languages = totals.orderBy(desc("n_texts"), "lang").collect()
        n_texts = sum(language.n_texts for language in languages)
        priors = {
            language.lang: int(math.log(language.n_texts / n_texts) * _LOG_SCALE)
            for language in languages
        }

        def log_probability(language: Column) -> Column:
            smoothed = coalesce(col("counts")[language.lang], lit(0)) + _SMOOTHING
            return (
                log(smoothed / (language.n + _SMOOTHING * N_FEATURES)) * _LOG_SCALE
            ).cast("int")

        tag_totals = nested_literal(
            [language.asDict() for language in languages],
            "array<struct<lang: string, n: bigint>>",
        )
        counts_by_tag = map_from_entries(collect_list(struct("lang", "n"))).alias(
            "counts"
        )
        weights = transform(tag_totals, log_probability).alias("weights")
        return cls(
            priors,
            counts.groupBy("feature").agg(counts_by_tag).select("feature", weights),
        )

    def identify(self, texts: DataFrame, key: str, text_col: str) -> DataFrame:
        """Add ``detected``, the predicted language of each full text, or null if it has no letters or known trigrams.

        ``key`` must be unique. Trigram weights are summed map-side, so only one row per text is shuffled.
        """
        if not self.priors:
            return texts.withColumn("detected", lit(None).cast("string"))
        scored = _normalize_to_bytes(texts, key, text_col).select(
            key, evaluate_once(self._summed_weights("bytes")).alias("weights")
        )
        matched = scored.filter(element_at("weights", -1) > 0)
        best_per_batch = [
            _select_best_tag(matched, key, tags)
            for tags in batched(enumerate(self.priors.values()), TAGS_PER_PASS)
        ]
        best = reduce(DataFrame.union, best_per_batch)
        if len(best_per_batch) > 1:
            best = best.groupBy(key).agg(F.min("best").alias("best"))
        predicted_tag = get(
            nested_literal(list(self.priors), "array<string>"), col("best.place")
        )
        return texts.join(
            best.select(key, predicted_tag.alias("detected")), key, "left"
        )

    def save(self, store: TableStore, name: str) -> None:
        store.notes[name] = self.priors
        store.write(name, self.profile)

    @classmethod
    def load(cls, store: TableStore, name: str) -> LanguageModel:
        return cls(store.notes[name], store.read(name))

    def _summed_weights(self, bytes_col: str) -> Column:
        """Return an array of a text's total weight per tag, followed by its count of trigrams found in the profile."""
        profile = self.profile.toArrow()
        weight_matrix = np.zeros((len(self.priors) + 1, N_FEATURES), np.int32)
        feature_ids = profile["feature"].to_numpy()
        weight_matrix[:-1, feature_ids] = (
            profile["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.priors))
            .T
        )
        weight_matrix[-1, feature_ids] = 1

        @arrow_udf("array<bigint>")
        def sum_weights_udf(texts: pa.Array) -> pa.Array:
            return sum_weights(texts, weight_matrix)

        return sum_weights_udf(bytes_col)


def _select_best_tag(
    scored: DataFrame, key: str, tags: Iterable[tuple[int, int]]
) -> DataFrame:
    """Return the lowest-``cost`` tag for each text as ``best``. ``tags`` holds (index, log prior) pairs."""
    costs = (
        expr(f"struct(-(sum(weights[{index}]) + {prior}) AS cost, {index} AS place)")
        for index, prior in tags
    )
    return scored.groupBy(key).agg(array_min(array(*costs)).alias("best"))


def _normalize_to_bytes(
    texts: DataFrame, passthrough_col: str, text_col: str
) -> DataFrame:
    """Encode each text as ``bytes`` of lowercase words with a space on both sides. Drop texts without letters."""
    words = regexp_replace(
        concat(lit(" "), lower(text_col), lit(" ")), _NON_LETTER_RUN_PATTERN, " "
    )
    return texts.filter(has_letter(col(text_col))).select(
        passthrough_col, words.cast("binary").alias("bytes")
    )
