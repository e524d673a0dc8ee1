import json
import math
import random
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from peakcast.llm import queries
from peakcast.llm.additive_model import AdditiveModel
from peakcast.llm.quality import FEATURES, QualityModel, extract_text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    random_words,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import executed_plan, table, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_clean_and_corrupted_texts(n):
    """Return n synthetic texts: clean at odd indices and deliberately corrupted at even indices."""
    rng = random.Random(12)
    corruptions = [
        lambda words: words[:2] * 20,
        lambda words: [word + "$$$" for word in words],
    ]
    word_lists = (random_words(rng, rng.randrange(20, 80)) for _ in range(n))
    return [
        " ".join(words if i % 2 else rng.choice(corruptions)(words))
        for i, words in enumerate(word_lists)
    ]


def test_pairwise_terms_learn_interactions_that_main_effects_cannot():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def held_out_accuracy(model):
        return ((model.predict(features[3_000:]) >= 0.5) == labels[3_000:]).mean()

    pairwise_model = AdditiveModel.fit(features[:3_000], labels[:3_000], n_pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and held_out_accuracy(pairwise_model) > 0.95
    )
    assert (
        held_out_accuracy(
            AdditiveModel.fit(features[:3_000], labels[:3_000], n_pairs=0)
        )
        < 0.6
    )


def test_lookup_table_fits_non_monotonic_effect():
    features = np.random.default_rng(1).uniform(-1, 1, (2_000, 2))
    signal_term, noise_term = AdditiveModel.fit(
        features, (abs(features[:, 0]) < 0.5).astype(float), n_pairs=0
    ).terms
    assert (
        signal_term.table[2] < -2
        and signal_term.table[32] > 2
        and signal_term.table[-3] < -2
        and abs(noise_term.table).max() < 1
    )


def test_scores_match_reference_computed_from_saved_lookup_tables(spark, tmp_path):
    texts = make_clean_and_corrupted_texts(120)
    model = QualityModel.fit(
        documents(spark, texts),
        table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(80)]),
    )
    model.save(spark, str(tmp_path / "model.json"))
    saved_model = json.loads((tmp_path / "model.json").read_text())

    def reference_score(text):
        values = dict(zip(FEATURES, extract_text_features(pa.array([text]))[0]))
        log_odds = saved_model["intercept"]
        for term in saved_model["terms"]:
            entry = term["table"]
            for name in term["features"]:
                entry = entry[
                    bisect_left(saved_model["edges"][name], values[name])
                    * len(entry)
                    // 64
                ]
            log_odds += entry
        return 1 / (1 + math.exp(-log_odds))

    scores = [
        row["score"]
        for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ]
    assert scores == pytest.approx([reference_score(text) for text in texts])


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(["Go go go go!\n| 12", "12 go go", *EDGE_CASE_TEXTS])
    batch_features = extract_text_features(texts)
    assert np.isfinite(batch_features).all()
    assert batch_features.tolist() == [
        extract_text_features(texts[i : i + 1])[0].tolist() for i in range(len(texts))
    ]
    first_features = dict(zip(FEATURES, batch_features[0]))
    expected = {
        "n_words": 6,
        "words_per_line": 3,
        "echoed_words": 2 / 6,
        "repeated_words": 2 / 6,
        "digits": 2 / 17,
    }
    assert {name: first_features[name] for name in expected} == pytest.approx(expected)


def test_model_fit_on_capped_sample_with_edge_case_labels_generalizes(spark, tmp_path):
    docs = documents(spark, make_clean_and_corrupted_texts(300))
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(200)] + [(None, 1), (201, None), (0, 1), (999, 0)],
    )
    model = QualityModel.fit(docs, labels, max_examples=100)
    assert collect_sorted_tuples(model.keep_good(docs), "doc_id") == [
        (n,) for n in range(1, 300, 2)
    ]
    assert (
        executed_plan(model.score(docs).filter("predicted = 1")).count(
            "ArrowEvalPython"
        )
        == 1
    )

    QualityModel.fit(docs.union(docs).repartition(3), labels, max_examples=100).save(
        spark, str(tmp_path / "model")
    )
    assert collect_sorted_by_id(
        QualityModel.load(spark, str(tmp_path / "model")).score(docs)
    ) == collect_sorted_by_id(model.score(docs))


@pytest.mark.parametrize("labels", [[], [(3, 1)]])
def test_keeps_all_edge_case_rows_without_negative_examples(spark, labels):
    docs = with_clashing_columns(edge_case_documents(spark)).withColumn(
        "score", lit("old")
    )
    model = QualityModel.fit(docs, table(spark, LABELS_SCHEMA, labels))
    assert_clashing_columns_are_intact(model.score(docs))
    assert (
        model.score(docs).filter("score BETWEEN 0.5 AND 1 AND predicted = 1").count()
        == docs.count()
    )
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_labels_are_predicted_and_do_not_leak_into_training(
    spark, sample_folder, tmp_path
):
    report = collect_sorted_by_id(queries.quality_scores(spark, sample_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in report
    )
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_sample_table(sample_folder, "labels")
    }
    labeled_rows = [
        (row, labels[row["doc_id"]]) for row in report if row["doc_id"] in labels
    ]
    assert (
        np.mean(
            [
                row["predicted"] == label
                for row, label in labeled_rows
                if row["held_out"]
            ]
        )
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    flipped_labels = [
        (row["doc_id"], label ^ row["held_out"]) for row, label in labeled_rows
    ]
    table(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path))) == report
