"""Counting and weighing trigrams a batch of texts at a time."""

from collections import Counter

import numpy as np
import pyarrow as pa

from peakcast.models import trigrams
from peakcast.models.language import LanguageModel, _normalize_to_bytes
from tests.support import executed_plan, table, collect_sorted_tuples

TEXTS = [" a ", " schön 夜 😀 ", " the night " * 9, " b "]


def test_features_are_those_of_sparks_hash_and_never_span_two_texts(spark, monkeypatch):
    monkeypatch.setattr(trigrams, "_BYTES_AT_ONCE", 16)
    hashed = "transform(sequence(1, length(bytes) - 2), start -> pmod(hash(substring(bytes, start, 3)), 65536))"
    rows = table(spark, "n int, text string", enumerate(TEXTS)).selectExpr(
        "n", "binary(text) AS bytes"
    )
    expected = [
        features
        for _, features in collect_sorted_tuples(
            rows.selectExpr("n", f"{hashed} AS features")
        )
    ]
    batch = pa.record_batch(
        {"lang": ["en"] * 5, "bytes": [text.encode() for text in ["cut off", *TEXTS]]}
    ).slice(1)

    sums = trigrams.sum_weights(
        batch["bytes"], np.arange(trigrams.N_FEATURES, dtype=np.int32)[None]
    )
    assert sums.to_pylist() == [[sum(features)] for features in expected]
    (counts,) = trigrams.count_features(iter([batch]))
    n = Counter(np.concatenate(expected).tolist())
    n_texts = Counter(features[0] for features in expected)
    assert [tuple(row.values()) for row in counts.to_pylist()] == [
        ("en", f, n[f], n_texts[f]) for f in sorted(n)
    ]


def test_whatever_parts_two_words_becomes_one_space(spark):
    texts = table(
        spark,
        "n int, text string",
        enumerate(["a b", "A-b", " a  b ", "7a, b!", "a😀b", "a -\nb😀"]),
    )
    assert collect_sorted_tuples(
        _normalize_to_bytes(texts, "n", "text").selectExpr("string(bytes)").distinct()
    ) == [(" a b ",)]


def test_no_text_becomes_a_row_per_trigram(spark, written_plans):
    texts = table(
        spark,
        "n int, lang string, text string, split string",
        [(1, "en", "the night", "train")],
    )
    judged = LanguageModel.fit(texts, "text").identify(texts, "n", "text")
    assert collect_sorted_tuples(judged, "detected") == [("en",)]
    assert "explode(sequence" not in "".join([*written_plans, executed_plan(judged)])
