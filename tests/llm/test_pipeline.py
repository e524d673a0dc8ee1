import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from peakcast.llm import frames, queries
from peakcast.llm.m_tree import TopKSearch
from peakcast.llm.minhash import MinHashConfig
from peakcast.llm.quality import QualityModel
from peakcast.llm.surrogates import SurrogateGenerator
from peakcast.llm.tables import read_documents, read_labels
from peakcast.llm.tokenizer_pair import TokenizerPair
from peakcast.llm.word_tagger import LanguageTagger
from peakcast.sources.store import TableStore, SettingsMismatchError
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_sorted_by_id,
    edge_case_documents,
    read_sample_table,
    spaced_words,
    with_clashing_columns,
)
from tests.llm.test_decontamination import brute_force_contamination as contamination
from tests.llm.test_near_dedup import brute_force_near_dedup as near_copies
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    configured,
    data_folder,
    failing_write,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def stages(spark, sample_folder, tmp_path_factory):
    """Return the stored stage outputs of a run that failed in its third stage and was resumed."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    with failing_write("decontamination"):
        corpus_pipeline.run(spark, sample_folder, output_dir)
    completed_folders = TableStore(spark, output_dir).current_folders()
    corpus_pipeline.run(spark, sample_folder, output_dir)
    assert len(completed_folders) == 2 and set(completed_folders) < set(
        TableStore(spark, output_dir).current_folders()
    )
    return TableStore(spark, output_dir)


def test_every_stage_preserves_document_schema(spark, sample_folder, stages):
    input_dtypes = read_documents(spark, sample_folder).dtypes
    *intermediate_dtypes, final_dtypes = (
        stages.read(name).dtypes for name, _ in corpus_pipeline.STAGES
    )
    assert intermediate_dtypes == [input_dtypes] * 4 and final_dtypes == [
        *input_dtypes,
        ("shard", "int"),
        ("slot", "bigint"),
    ]


def test_resuming_with_different_inputs_raises(spark, stages):
    with pytest.raises(SettingsMismatchError, match="modified at"):
        corpus_pipeline.run(spark, data_folder("sf0.001"), stages.root)


def test_quality_filter_agrees_with_labels(sample_folder, stages):
    retained_ids = {
        row["doc_id"] for row in collect_sorted_by_id(stages.read("quality"))
    }
    labels = read_sample_table(sample_folder, "labels")
    assert sum(
        (label["doc_id"] in retained_ids) == label["quality"] for label in labels
    ) > 0.98 * len(labels)


def test_near_dedup_keeps_one_document_per_cluster(stages):
    before = collect_sorted_by_id(stages.read("quality"))
    expected = [
        doc
        for doc, row in zip(before, near_copies(doc["text"] for doc in before))
        if row[-1]
    ]
    assert collect_sorted_by_id(stages.read("near_dedup")) == expected != before


def test_decontamination_removes_benchmark_passages_and_preserves_clean_documents(
    sample_folder, stages
):
    benchmark_items = [
        (item["item_id"], item["text"])
        for item in read_sample_table(sample_folder, "benchmark")
    ]
    before = collect_sorted_by_id(stages.read("near_dedup"))
    after = collect_sorted_by_id(stages.read("decontamination"))
    docs_with_overlap = list(
        zip(before, contamination([doc["text"] for doc in before], benchmark_items))
    )
    assert [doc["doc_id"] for doc in after] == [
        doc["doc_id"]
        for doc, (n_total, n_hits, _) in docs_with_overlap
        if not n_hits or 20 * n_hits < n_total
    ]
    assert len(after) < len(before) and all(
        doc in after for doc, (_, n_hits, _) in docs_with_overlap if not n_hits
    )
    assert not any(
        n_hits
        for _, n_hits, _ in contamination(
            [doc["text"] for doc in after], benchmark_items
        )
    )
    assert all(doc["n_chars"] == len(doc["text"]) for doc in after)


def test_mixing_preserves_word_count_and_every_upsampled_row_gets_a_slot(stages):
    before, mixed = (
        collect_sorted_tuples(stages.read(name), "doc_id", "text")
        for name in ("decontamination", "mixing")
    )
    n_words_before, n_words_mixed = (
        sum(len(spaced_words(text)) for _, text in rows) for rows in (before, mixed)
    )
    assert n_words_mixed == pytest.approx(n_words_before, rel=0.03)
    assert set(mixed) < set(before) and 1 < max(Counter(mixed).values()) <= 3
    assert collect_sorted_tuples(stages.read("sharding"), "doc_id", "text") == mixed
    assert collect_sorted_tuples(stages.read("sharding"), "slot", "shard") == [
        divmod(n, 40) for n in range(len(mixed))
    ]


def test_shards_are_unchanged_with_broadcast_joins_disabled(
    spark, sample_folder, stages, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, NO_BROADCAST):
        assert_same_rows(
            corpus_pipeline.run(spark, sample_folder), stages.read("sharding")
        )


@pytest.mark.parametrize(
    "report",
    [queries.surrogate_texts, queries.exact_copy_groups, queries.document_languages],
)
def test_report_is_unchanged_with_broadcast_joins_disabled(spark, monkeypatch, report):
    expected = collect_sorted_by_id(report(spark, data_folder("sf0.001")))
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, NO_BROADCAST):
        assert collect_sorted_by_id(report(spark, data_folder("sf0.001"))) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_folder, name, stage
):
    null_columns = (
        "string(null) AS lang",
        "string(null) AS source",
        "bigint(null) AS n_chars",
    )
    long_doc_df = table(
        spark, DOCS_SCHEMA, [(9, " ".join(f"w{n}" for n in range(300_000)))]
    )
    docs = with_clashing_columns(
        edge_case_documents(spark).union(long_doc_df).selectExpr("*", *null_columns)
    )
    result_df = stage(spark, docs, sample_folder).drop("shard", "slot")
    assert result_df.dtypes == docs.dtypes
    # Mixing and decontamination are no-ops here: there is only one source, and no text overlaps the benchmark.
    expected_df = (
        docs.filter("doc_id IS DISTINCT FROM 7") if name == "near_dedup" else docs
    )
    if name == "quality":
        scored_df = QualityModel.fit(docs, read_labels(spark, sample_folder)).score(
            docs
        )
        assert (
            scored_df.selectExpr("coalesce(text, '')", "score").distinct().count() == 9
        )
        expected_df = scored_df.filter("predicted = 1").drop("score", "predicted")
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df) != []
    assert stage(spark, docs.limit(0), sample_folder).collect() == []


def test_executor_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [
            MinHashConfig(),
            SurrogateGenerator(b"test key"),
            LanguageTagger,
            TokenizerPair,
            TopKSearch,
        ]
    )
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; sys.modules['peakcast'] = None; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=pickled, cwd=tmp_path, check=True)
