"""Readers for the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.sources.tables import repartition_small_scan


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is small."""
    return repartition_small_scan(spark.read.parquet(f"{corpus_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
