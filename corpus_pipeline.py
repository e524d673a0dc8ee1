"""Build shuffled training shards from raw documents in five ``peakcast.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark.
Its output is written as Parquet and read back as the input of the next stage.

Every stage processes the full text, passes extra columns through unchanged, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.llm.decontamination import decontaminate
from peakcast.llm.mixing import assign_cyclic_weights, mix_sources
from peakcast.llm.near_dedup import drop_near_duplicates
from peakcast.llm.quality import QualityModel
from peakcast.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from peakcast.llm.sharding import assign_shards
from peakcast.llm.tables import read_benchmark, read_documents, read_labels
from peakcast.sources.filesystem import SharedPath
from peakcast.sources.scratch import new_folder_path, scratch_scope
from peakcast.sources.store import TableStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and filter out the documents it rejects.

    Null text is treated as empty, and duplicate rows get the same result. If no document is labelled, all are kept.
    """
    return QualityModel.fit(docs, read_labels(spark, sf_dir)).keep_good(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove isolated benchmark passages from the rest.

    Rows with no benchmark match, including null and empty texts, are unchanged. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Upsampled rows keep their id.

    Null counts as a separate source, and sources with no words are dropped. Rows that share an id are sampled together.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates.

    Nulls are treated like any other value. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_source_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sharded dataset.

    Each stage's result is persisted in the store at ``output``, by default a new one under ``spark.checkpoint.dir``.
    Given the same store, an interrupted run resumes after its last completed stage. A store that was created from
    different input files is rejected.
    """
    store = TableStore(spark, output or new_folder_path(spark, "corpus"))
    with store.update():
        input_paths = (
            SharedPath(spark, f"{sf_dir}/{name}.parquet")
            for name in ("documents", "labels", "benchmark")
        )
        store.claim(job="corpus", inputs=[path.fingerprint() for path in input_paths])
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in store:
            with scratch_scope(spark), store.update():
                store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
