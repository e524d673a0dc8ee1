"""Language-agnostic text quality classification with an interpretable additive model over surface features."""

from __future__ import annotations

import json
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from peakcast.llm.additive_model import AdditiveModel, Term
from peakcast.llm.frames import add_lookup_column
from peakcast.llm.texts import (
    MEGABYTE,
    WHITE_SPACE,
    Texts,
    counts_to_offsets,
    records,
    rolling_hashes,
    make_text_udf,
)
from peakcast.sources.filesystem import SharedPath
from peakcast.sources.scratch import materialize

MAX_EXAMPLES = 50_000

_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "non_ascii": bytes(range(0x80, 0x100)),
    "stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "symbols": rb"#$%&*+/<=>@[\]^_`{|}~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "n_words",
    "word_length",
    "words_per_line",
    "short_words",
    "long_words",
    "words_led_by_letters",
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model over ``FEATURES``. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

        At most ``max_examples`` are sampled by a seeded hash of the id, and only their features are collected to the
        driver. Labels with a null id or any other value are ignored, and conflicting labels resolve to the minimum.
        Duplicate rows count once. With no training examples, every text scores 0.5.
        """
        sample_hash = xxhash64("doc_id", lit(f"quality {seed}"))
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = matched_labels.orderBy(sample_hash, "doc_id").limit(max_examples)
        labelled = add_lookup_column(
            docs.select("doc_id", "text"), col("doc_id"), sample, "label"
        ).filter("label IS NOT NULL")

        features_udf = make_text_udf(
            _measure_columns, ", ".join(f"{name} double" for name in FEATURES), MEGABYTE
        )
        featurized = materialize(
            labelled.select("doc_id", "label", features_udf("text").alias("features"))
        )
        examples = (
            featurized.distinct()
            .orderBy(sample_hash, "features")
            .limit(max_examples)
            .select("label", "features.*")
        )
        label, *features = (column.to_numpy() for column in examples.toArrow().columns)
        return cls(AdditiveModel.fit(np.stack(features, axis=1), label.astype(float)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        payload = json.loads(SharedPath(spark, path).read_text())
        terms = [
            Term(tuple(map(FEATURES.index, term["features"])), np.array(term["table"]))
            for term in payload["terms"]
        ]
        return cls(
            AdditiveModel(
                [np.array(payload["edges"][name]) for name in FEATURES],
                payload["intercept"],
                terms,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bin edges and lookup tables to a new JSON file, identifying features by name."""
        terms = [
            {
                "features": [FEATURES[feature] for feature in term.features],
                "table": term.table.tolist(),
            }
            for term in self.model.terms
        ]
        edges = {
            name: values.tolist() for name, values in zip(FEATURES, self.model.edges)
        }
        payload = {"edges": edges, "intercept": self.model.intercept, "terms": terms}
        SharedPath(spark, path).publish_text(json.dumps(payload))

    def probability(self, text: Column | str = "text") -> Column:
        """Return the predicted probability of label 1. Null and empty texts are scored as having no words."""
        model = self.model

        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(model.predict(extract_text_features(texts)))

        return make_text_udf(score_quality, "double", MEGABYTE)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, and ``predicted``, which is 1 when the score is at least 0.5.

        Features are computed on the full text, so duplicate rows get the same score, and null text is treated as
        empty. Existing columns with these names are replaced. Empty input produces empty output.
        """
        return docs.withColumn("score", self.probability()).withColumn(
            "predicted", expr("int(score >= 0.5)")
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self.probability() >= min_score)


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` on each full text, one row per text. Most are fractions of its byte or word count."""
    texts = Texts.of(column)
    codes = texts.codes
    spans = pairwise(texts.offsets.tolist())
    histogram = np.array(
        [np.bincount(codes[start : end - 1], minlength=256) for start, end in spans]
    )
    n_bytes = np.maximum(histogram.sum(axis=1), 1)
    byte_freqs = histogram / n_bytes[:, None]
    features = {
        name: histogram[:, list(members)].sum(axis=1) / n_bytes
        for name, members in _BYTE_CLASSES.items()
    }

    words = texts.lower().words(WHITE_SPACE)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    rows = words.rows
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[words.bounds]) / n_words

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return the fraction of words that start an n-gram already seen in the same text."""
        ngram_starts = np.flatnonzero(
            rows[n - 1 :] == rows[: max(len(rows) - n + 1, 0)]
        )
        keys = np.sort(
            rows[ngram_starts].astype(np.uint64) << 40
            | rolling_hashes(hashes, n)[ngram_starts] >> 24
        )
        duplicate_rows = keys[1:].compress(keys[1:] == keys[:-1]) >> 40
        return (
            np.bincount(duplicate_rows.astype(np.int64), minlength=len(texts)) / n_words
        )

    repeats_previous = np.zeros(len(rows), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    features.update(
        byte_entropy=-(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        n_words=words.counts,
        word_length=mean_per_text(lengths),
        words_per_line=words.counts / (histogram[:, ord("\n")] + 1),
        short_words=mean_per_text(lengths <= 3),
        long_words=mean_per_text(lengths >= 12),
        words_led_by_letters=mean_per_text(
            np.isin(codes[words.starts], list(_LETTERS))
        ),
        echoed_words=mean_per_text(repeats_previous),
        repeated_words=duplicate_ngram_ratio(1),
        repeated_phrases=duplicate_ngram_ratio(3),
    )
    return np.stack([features[name] for name in FEATURES], axis=1)


def _measure_columns(texts: pa.Array) -> pa.StructArray:
    return records(**dict(zip(FEATURES, extract_text_features(texts).T)))
