"""Predefined reports that run each operator with its production settings over all documents in a corpus folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    transform,
    when,
)

from peakcast.llm.decontamination import find_contamination
from peakcast.llm.exact_dedup import find_exact_duplicates
from peakcast.llm.filter_audit import audit_filters, evaluate_quality_filters
from peakcast.llm.language_id import fit_language_tagger, label_languages
from peakcast.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from peakcast.llm.near_dedup import find_near_duplicates
from peakcast.llm.packing import pack_documents, write_sequences
from peakcast.llm.quality import QualityModel
from peakcast.llm.secret_scan import RULES, scan_secrets
from peakcast.llm.sharding import assign_shards
from peakcast.llm.surrogates import replace_personal_data
from peakcast.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from peakcast.llm.token_alignment import align_documents, count_links
from peakcast.llm.tokenizer import Tokenizer
from peakcast.llm.tokenizer_pair import TokenizerPair
from peakcast.llm.vector_search import VectorIndex, quantize
from peakcast.sources.scratch import materialize, new_folder_path

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
AUDITED_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}
N_NEIGHBOURS = 5
# Every Nth vector is used as a query and compared with all other vectors.
QUERY_SPACING = 50
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.peakcast.surrogates.secret"
# This key is public, so use it only for demos and testing.
SAMPLE_SURROGATE_KEY = "peakcast sample key"


def packed_sequences(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Write the corpus as packed 2,048-token sequences. The vocabulary defaults to one in ``TOKENIZER_DIR``."""
    tokenizer = Tokenizer(rank_file or _resolve_vocabulary_path(RANK_FILE))
    return write_sequences(
        pack_documents(read_documents(spark, folder), tokenizer),
        new_folder_path(spark, "sequences"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark, the matched items, and the spans to remove."""
    contamination = find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated", "spans"
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in every text, using the key in the session's ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, SAMPLE_SURROGATE_KEY)
    replaced = replace_personal_data(read_documents(spark, folder), key.encode())
    return replaced.select(
        "doc_id",
        "text",
        F.size("surrogates").cast("bigint").alias("n_replaced"),
        "surrogates",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the rule-based findings, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    sizes = materialize(
        read_documents(spark, folder).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), col("size"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies").alias("taken"),
        "copies",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 75% on five-word shingles."""
    return find_near_duplicates(read_documents(spark, folder))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content).cast("bigint") + 16).alias("size")
    doc_stats = read_documents(spark, folder).select(
        "doc_id", size, crc32(content).alias("text_crc32")
    )
    sharded = assign_shards(doc_stats.withColumn("law", lit("rows")), N_SHARDS)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return find_exact_duplicates(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs = read_documents(spark, folder)
    held_out = _is_in_fold(1, 3)
    scored = QualityModel.fit(docs, read_labels(spark, folder).filter(~held_out)).score(
        docs
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language segments, holding out a quarter of the documents from training."""
    docs = read_documents(spark, folder)
    held_out = _is_in_fold(2, 4)
    labelled = label_languages(docs, fit_language_tagger(docs.filter(~held_out)))
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of five filters removes per source, at every step of all 120 filter orderings."""
    filter_results = evaluate_quality_filters(
        read_documents(spark, folder), keep=["source"]
    )
    label_aggs = (
        expr("bool_or(quality = 1) AS is_good"),
        expr("bool_or(toxic = 1) AS is_toxic"),
    )
    labelled = filter_results.join(
        read_labels(spark, folder).groupBy("doc_id").agg(*label_aggs), "doc_id", "left"
    )
    fail_conditions = {
        letter: col(flag_col) for letter, flag_col in AUDITED_FILTERS.items()
    }
    loss_conditions = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    report = audit_filters(labelled, fail_conditions, col("source"), loss_conditions)
    return report.select(*report.drop("filter").columns, "filter")


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and report the corpus-wide support for their links."""

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    pair = TokenizerPair(
        *(
            _resolve_vocabulary_path(name, tokenizer_folder)
            for name in ALIGNED_TOKENIZER_FILES
        )
    )
    docs = read_documents(spark, folder).select("doc_id", "text")
    return align_documents(
        docs, count_links(docs, pair), hash_groups
    ).withColumnRenamed("groups", "groups_sha256")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product, with vectors quantized to 1/256."""
    vectors = read_embeddings(spark, folder).select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), N_NEIGHBOURS
    )


def _resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
