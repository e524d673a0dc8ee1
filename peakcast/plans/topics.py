"""Topic modelling queries on the English lyrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.inputs import Inputs
from peakcast.jobs.training import TrainingRun
from peakcast.models import topics
from peakcast.models.convergence import fit_until_converged
from peakcast.models.topic_comparison import compare_topics
from peakcast.models.topics import TopicModel, Weighting
from peakcast.operators import reports
from peakcast.operators.joins import lookup_join
from peakcast.operators.lyrics import attach_lyrics, filter_language
from peakcast.operators.terms import stem_corpus
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore


def fit_topics_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a ten-topic model on term counts, and return each topic's top terms."""
    return _fit_and_reload(Inputs(spark, folder), "counts").describe()


def fit_topics_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a ten-topic model on TF-IDF weights, as used by the classifier, and return each topic's top terms."""
    return _fit_and_reload(Inputs(spark, folder), "tfidf").describe()


def compare_topic_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the coherence of the term count and TF-IDF models, and match their corresponding topics."""
    docs = materialize(Inputs(spark, folder).stemmed_pages)
    comparison = compare_topics(
        _fit_saved_model(docs, "counts"), _fit_saved_model(docs, "tfidf"), docs
    )
    return comparison.toDF(
        *(
            name.replace("first_", "count_").replace("second_", "tfidf_")
            for name in comparison.columns
        )
    )


def topic_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lyric's topic distribution as ten feature columns."""
    docs = materialize(Inputs(spark, folder).stemmed_pages)
    return topics.topic_columns(TopicModel.fit(docs, "lyric_id").infer(docs))


def rank_unseen_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Infer and rank the topics of editor-corrected lyrics, which the saved model was not trained on."""
    inputs = Inputs(spark, folder)
    fixes = filter_language(inputs.table("song_edits")).filter(
        "action = 'fix' AND lyrics IS NOT NULL"
    )
    docs = stem_corpus(fixes.select("edit_id", "lyrics"), inputs.word_rules)
    return topics.rank_topics(_fit_and_reload(inputs, "tfidf").infer(docs))


def explain_unseen_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics and their terms for each lyric outside the training set, using the classifier's topic model."""
    inputs = Inputs(spark, folder)
    store = TableStore.create(spark, "training")
    training_song_ids = (
        TrainingRun(inputs, store).result("training_features").select("song_id")
    )
    songs = store.read("song_summary").join(training_song_ids, "song_id", "left_semi")
    training_lyric_ids = (
        attach_lyrics(songs, inputs.pages.drop("lyrics"))
        .select("lyric_id")
        .dropna()
        .distinct()
    )
    unseen_pages = inputs.english_pages.join(
        training_lyric_ids, "lyric_id", "left_anti"
    )
    return TopicModel.load(store).explain(stem_corpus(unseen_pages, inputs.word_rules))


def topics_by_tier_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize topics by peak tier and year to show which are associated with high chart peaks."""
    inputs = Inputs(spark, folder)
    songs = attach_lyrics(inputs.training_songs(), inputs.pages)
    return reports.topics_by_tier_and_year(
        lookup_join(songs, topic_columns(spark, folder), ["lyric_id"])
    )


def topic_fit_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report the topic model's held-out perplexity over an increasing number of passes, until it stops improving."""
    return fit_until_converged(
        materialize(Inputs(spark, folder).stemmed_pages), "lyric_id"
    )


def _fit_and_reload(inputs: Inputs, weighting: Weighting) -> TopicModel:
    return _fit_saved_model(materialize(inputs.stemmed_pages), weighting)


def _fit_saved_model(docs: DataFrame, weighting: Weighting) -> TopicModel:
    with TableStore.create(docs.sparkSession, "topics").update() as store:
        TopicModel.fit(docs, "lyric_id", weighting).save(store)
    return TopicModel.load(store)
