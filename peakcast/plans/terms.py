"""Text preprocessing queries on the English lyrics, from tokenization to TF-IDF weighting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, size

from peakcast.inputs import Inputs
from peakcast.models.vocabulary import Vocabulary
from peakcast.operators import sketches, terms
from peakcast.operators.ranking import number_rows
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore


def tokenize_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Split each lyric into lowercase tokens, dropping short tokens and predefined stop words."""
    inputs = Inputs(spark, folder)
    return terms.tokenize_corpus(inputs.english_pages, inputs.table("word_forms"))


def normalize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct token in the lyrics with its lemma and stem."""
    return terms.normalize_terms(
        tokenize_lyrics(spark, folder), Inputs(spark, folder).word_rules
    )


def corpus_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stems that are too frequent to distinguish topics, ranked by descending frequency."""
    stop_words = terms.corpus_stop_words(
        terms.term_statistics(Inputs(spark, folder).stemmed_pages)
    )
    ranked = number_rows(
        stop_words,
        [],
        [desc("n_occurrences"), "term"],
        "term_rank",
        group_size=math.inf,
    )
    return ranked.withColumn("term_rank", col("term_rank") + 1)


def approx_frequent_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, in a single pass, which stems account for more than 0.1% of the tokens in the lyrics."""
    return sketches.frequent_terms(Inputs(spark, folder).stemmed_pages)


def preprocess_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each lyric to the ordered list of stems used for topic modelling."""
    docs = materialize(Inputs(spark, folder).stemmed_pages)
    stop_words = materialize(terms.corpus_stop_words(terms.term_statistics(docs)))
    return terms.remove_stop_words(docs, "terms", stop_words).withColumn(
        "n_terms", size("terms")
    )


def build_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency and occurrence count of every term that is not a corpus stop word."""
    return terms.build_dictionary(
        terms.term_statistics(Inputs(spark, folder).stemmed_pages)
    )


def prune_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the topic vocabulary, along with the corpus stop words and the document count."""
    with TableStore.create(spark, "vocabulary").update() as store:
        Vocabulary.fit(Inputs(spark, folder).stemmed_pages).save(store)
    return Vocabulary.load(store).terms


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each lyric."""
    docs = materialize(Inputs(spark, folder).stemmed_pages)
    return terms.bag_of_words(docs, Vocabulary.fit(docs).terms).select(
        "lyric_id", "term_id", "term", "tf"
    )


def lyric_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF weight of each vocabulary term in each lyric."""
    docs = materialize(Inputs(spark, folder).stemmed_pages)
    vocabulary = Vocabulary.fit(docs)
    weights = terms.tfidf(
        terms.bag_of_words(docs, vocabulary.terms), vocabulary.n_docs, "lyric_id"
    )
    return weights.select("lyric_id", "term_id", "term", "weight")
