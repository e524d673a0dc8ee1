"""Word-level language identification, with support for mixed-language documents."""

from __future__ import annotations

import base64
import io
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, pmod, posexplode, xxhash64

from peakcast.functions.text import has_letter
from peakcast.llm.frames import split_by_keys, expand_struct
from peakcast.llm.texts import MEGABYTE, make_text_udf
from peakcast.llm.word_tagger import LanguageTagger, cut_into_runs, train_tagger
from peakcast.operators.ranking import top_n_per_key
from peakcast.sources.filesystem import SharedPath
from peakcast.sources.scratch import materialize

MAX_DOCUMENTS = 4_000

_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<start: int, end: int, lang: string, n_words: int>>"


def fit_language_tagger(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, seed: int = 0
) -> LanguageTagger:
    """Train a tagger on every ``lang`` that has a document containing letters. Rows with a null label are ignored.

    ``max_documents`` is split evenly across languages, with at least one each. Documents are sampled by a seeded hash
    of their text, so duplicates count once. There is no other size limit: every word of a sampled document is used.
    """
    sample_hash = xxhash64("text", "lang", lit(f"language {seed}"))
    labeled_df = docs.select("lang", "text").filter(
        isnotnull("lang") & has_letter(col("text"))
    )
    hashes_df = materialize(
        labeled_df.select("lang", sample_hash.alias("draw")).distinct()
    )
    quota = max(max_documents // max(hashes_df.select("lang").distinct().count(), 1), 1)
    sampled_df, _ = split_by_keys(
        labeled_df, sample_hash, _sample_per_language(hashes_df, quota)
    )

    runs_udf = make_text_udf(cut_into_runs, "array<array<string>>", MEGABYTE)
    runs_df = sampled_df.select(
        "lang", sample_hash.alias("draw"), runs_udf("text").alias("runs")
    ).distinct()
    sample = runs_df.select(
        "lang", "draw", posexplode("runs").alias("number", "run")
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("number", "ascending")])
    return train_tagger(
        sample["lang"].to_pylist(),
        sample["run"].combine_chunks(),
        np.random.default_rng(seed),
    )


def label_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns for each text.

    The prediction is the language with the highest expected fraction of words, and the score is that fraction. Ties
    are broken in code point order. A segment is a run of words with the same most likely ``lang``, with ``start`` and
    ``end`` offsets in code points. Null texts and texts without letters get ``und``, a score of 0 and no segments, as
    do all texts if the tagger has no languages. Results depend only on the full text, so duplicate rows get identical
    results. Existing columns with these names are overwritten, and empty input gives empty output.
    """
    chunk_bytes = 24 * MEGABYTE // max(len(tagger.languages), 4)
    return expand_struct(
        docs, make_text_udf(tagger.label_texts, _PREDICTION_SCHEMA, chunk_bytes)("text")
    )


def save_tagger(spark: SparkSession, tagger: LanguageTagger, path: str) -> None:
    """Save the tagger to a new file as a Base64-encoded NumPy archive."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **vars(tagger))
    SharedPath(spark, path).publish_text(base64.b64encode(archive.getvalue()).decode())


def load_tagger(spark: SparkSession, path: str) -> LanguageTagger:
    """Load a tagger written by ``save_tagger``."""
    return LanguageTagger(
        **np.load(io.BytesIO(base64.b64decode(SharedPath(spark, path).read_text())))
    )


def _sample_per_language(hashes_df: DataFrame, quota: int) -> DataFrame:
    """Sample approximately ``quota`` hashes per language, never exceeding it.

    Up to ten are taken from each hash bucket, so that no single task has to rank an entire language.
    """
    n_buckets = math.ceil(quota / 10)
    bucketed_df = hashes_df.withColumn("lot", pmod("draw", lit(n_buckets)))
    return top_n_per_key(
        bucketed_df, ["lang", "lot"], ["draw"], quota // n_buckets, "rank"
    ).select("draw")
