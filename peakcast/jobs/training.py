"""Training job: build and save the topic and tier models from raw tables, in resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from peakcast.columns import MODEL_FEATURES
from peakcast.functions.tiers import CHART_SIZE, peak_tier
from peakcast.inputs import Inputs
from peakcast.jobs.languages import (
    ModelEnglishFilter,
    load_english_filter,
    record_unclassified_counts,
)
from peakcast.jobs.post_index import create_post_search
from peakcast.models.classifier import TierClassifier
from peakcast.models.features import FeatureSet, impute_key
from peakcast.models.sampling import SEED, split_train_test
from peakcast.models.topics import PASSES, TopicModel, Weighting, topic_columns
from peakcast.models.vocabulary import VocabularyLimits
from peakcast.operators import bootstrap, charts, enrichment, lyrics, metrics, sentiment
from peakcast.operators.terms import stem_corpus
from peakcast.periods import TRAINING_PERIOD, Period, filter_period
from peakcast.sources.files import read_csv_table
from peakcast.sources.scratch import materialize, new_folder_path, scratch_scope
from peakcast.sources.store import TableStore

log = logging.getLogger(__name__)

# Writes a stage's output table and returns it as read back from the store.
SaveFn = Callable[[DataFrame], DataFrame]


@dataclass
class TrainingRun:
    """A training run persisted in ``store``.

    Each stage commits a table named after it, along with any auxiliary tables and models, as one version of the store.
    Stages are therefore atomic, and a rerun resumes from the first incomplete stage.

    With ``holdout``, 20% of the songs are held out to evaluate the random forest. Otherwise it is trained on all songs.
    ``weighting``, ``passes`` and ``limits`` set the topic model's term weighting, number of passes and vocabulary limits.
    With ``detect_language``, English text is identified by language detection models, which are also saved for scoring.
    With ``post_index``, the folder of an inverted index, training and scoring use every post that mentions a song.
    """

    inputs: Inputs
    store: TableStore
    period: Period = TRAINING_PERIOD
    holdout: bool = True
    weighting: Weighting = "tfidf"
    passes: int = PASSES
    limits: VocabularyLimits = VocabularyLimits()
    detect_language: bool = False
    post_index: str | None = None

    def run(self, until: str | None = None) -> dict[str, bool]:
        """Run all stages, or those up to and including ``until``, and return whether each was already complete."""
        stages = self._stages()
        if until is not None and until not in stages:
            raise ValueError(
                f"unknown stage {until!r}; the stages are {', '.join(stages)}"
            )
        self._claim_store()

        reused = {}
        for name, run_stage in stages.items():
            reused[name] = name in self.store
            log.info(
                "stage %s: %s", name, "already finished" if reused[name] else "running"
            )
            if not reused[name]:
                with scratch_scope(self.store.spark), self.store.update():
                    self._claim_store()
                    run_stage(partial(self.store.write, name))
            if name == until:
                break
        return reused

    def result(self, stage: str) -> DataFrame:
        """Return a stage's output table, first running any incomplete stages up to and including it."""
        self.run(until=stage)
        return self.store.read(stage)

    def _claim_store(self) -> None:
        settings = {
            "weighting": self.weighting,
            "passes": self.passes,
            **asdict(self.limits),
        }
        settings |= {
            "period": str(self.period),
            "holdout": self.holdout,
            "detect_language": self.detect_language,
        }
        settings |= (
            {"links": self.inputs.links.rstrip("/")} if self.inputs.links else {}
        )
        settings |= (
            {"post_index": self.post_index.rstrip("/")} if self.post_index else {}
        )
        self.store.claim(inputs=self.inputs.folder.rstrip("/"), **settings)

    def _stages(self) -> dict[str, Callable[[SaveFn], None]]:
        stages = {
            "chart_ingest": self._ingest_charts,
            "song_summary": self._summarise_songs,
            "curate_songs": self._curate_songs,
            "post_sentiment": self._score_posts,
            "enrich_songs": self._enrich_songs,
            "training_features": self._fit_topics,
            "predictions": self._fit_classifier,
        }
        return stages | {"evaluation": self._evaluate} if self.holdout else stages

    def _ingest_charts(self, save: SaveFn) -> None:
        self.store.write(
            "chart_quarantine",
            charts.invalid_entries(self.inputs.table("chart_entries")),
        )
        save(self.inputs.history)

    def _summarise_songs(self, save: SaveFn) -> None:
        save(
            charts.song_summary(
                filter_period(self.store.read("chart_ingest"), self.period),
                self.inputs.audio,
            )
        )

    def _curate_songs(self, save: SaveFn) -> None:
        songs = self.store.read("song_summary")
        edits = self.inputs.table("song_edits")
        save(
            lyrics.curate_songs(songs, self.inputs.pages, edits, self.inputs.page_links)
        )

    def _score_posts(self, save: SaveFn) -> None:
        english_filter = (
            ModelEnglishFilter.fit(self.store, self.inputs)
            if self.detect_language
            else enrichment.TAG_ENGLISH_FILTER
        )
        songs = self.store.read("song_summary")
        posts = self.inputs.posts_before(self.period)
        opinions = enrichment.find_english_opinions(
            songs, posts, english_filter, search=create_post_search(self.post_index)
        )
        save(sentiment.post_sentiment(songs, opinions, self.inputs.table("lexicon")))
        record_unclassified_counts(self.store, english_filter)

    def _enrich_songs(self, save: SaveFn) -> None:
        songs, curated, post_shares = map(
            self.store.read, ("song_summary", "curate_songs", "post_sentiment")
        )
        english_filter = load_english_filter(self.store)
        enriched = save(
            enrichment.enrich_songs(
                songs,
                curated,
                post_shares,
                self.inputs.table("lexicon"),
                english_filter,
            )
        )
        self.store.write("topic_corpus", enrichment.topic_corpus(curated, enriched))
        self.store.notes["n_unscored"] = curated.count() - enriched.count()
        log.info("dropped %d curated songs as unscored", self.store.notes["n_unscored"])
        record_unclassified_counts(self.store, english_filter)

    def _fit_topics(self, save: SaveFn) -> None:
        songs = impute_key(charts.labelled_songs(self.store.read("enrich_songs")))
        corpus = (
            self.store.read("topic_corpus")
            .join(songs, "song_id", "left_semi")
            .select("song_id", "lyrics")
        )
        docs = materialize(stem_corpus(corpus, self.inputs.word_rules))
        model = TopicModel.fit(
            docs, "song_id", self.weighting, self.passes, self.limits
        )
        model.save(self.store)
        save(
            songs.join(topic_columns(model.infer(docs)), "song_id").select(
                "song_id", *MODEL_FEATURES, "label"
            )
        )

    def _fit_classifier(self, save: SaveFn) -> None:
        songs = self.store.read("training_features")
        songs = (
            split_train_test(songs)
            if self.holdout
            else songs.withColumn("split", lit("train"))
        )
        predictions = _fit_and_predict(self.store, songs, MODEL_FEATURES)
        save(predictions.select("song_id", "label", "split", "prediction", "hit_score"))

    def _evaluate(self, save: SaveFn) -> None:
        save(metrics.evaluate(self.store.read("predictions")))


def train_and_evaluate(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    period: Period = TRAINING_PERIOD,
    holdout: bool = True,
    weighting: Weighting = "tfidf",
    passes: int = PASSES,
    limits: VocabularyLimits = VocabularyLimits(),
    detect_language: bool = False,
    links: str | None = None,
    post_index: str | None = None,
) -> TableStore:
    """Run or resume the full training job and return its output store, from which the scoring jobs load models.

    If ``links`` is set to an output folder of the repair job, songs also get the lyrics that job matched to them.
    """
    inputs = Inputs(spark, input_folder, links)
    store = TableStore(spark, output_folder)
    TrainingRun(
        inputs,
        store,
        period,
        holdout,
        weighting,
        passes,
        limits,
        detect_language,
        post_index,
    ).run()
    return store


def train_for_scoring(
    spark: SparkSession,
    input_folder: str,
    detect_language: bool = False,
    post_index: str | None = None,
) -> str:
    """Train on all songs, holding none out, in a new folder under ``spark.checkpoint.dir``, and return that folder."""
    base_args = (spark, input_folder, new_folder_path(spark, "training"))
    return train_and_evaluate(
        *base_args,
        holdout=False,
        detect_language=detect_language,
        post_index=post_index,
    ).root


def evaluate_with_intervals(
    store: TableStore, n_replicates: int = bootstrap.N_REPLICATES
) -> DataFrame:
    """Return accuracy and AUC metrics with 95% confidence intervals for a completed training run and a naive baseline.

    The ``forest`` scorer is evaluated on the test set. The untrained ``debut`` baseline predicts that a song peaks at
    its debut position and is evaluated on all songs. ``gain`` is the forest's improvement over it on the test set.
    """
    test_df = store.read("predictions").filter("split = 'test'")
    debut = col("debut_position")
    baseline_columns = {
        "prediction": peak_tier(debut),
        "hit_score": (CHART_SIZE + 1 - debut) / CHART_SIZE,
    }
    baseline_df = store.read("training_features").withColumns(baseline_columns)
    scorers = {
        "forest": test_df,
        "debut": baseline_df,
        "rival": baseline_df.join(test_df, "song_id", "left_semi"),
    }
    replicates = bootstrap.replicate_metrics(scorers, SEED, n_replicates)
    gains = bootstrap.paired_differences(replicates, "forest", "rival", "gain")
    return bootstrap.percentile_intervals(
        replicates.union(gains), ["forest", "debut", "gain"]
    )


def train_from_feature_table(
    spark: SparkSession,
    csv_path: str,
    features: Sequence[str],
    output_folder: str,
    topics_from: str | None = None,
) -> TableStore:
    """Train and evaluate on the selected ``features`` of a CSV table with a ``song_id`` and a ``label`` for each song.

    Writes ``predictions`` and ``evaluation`` to the output folder, which the scoring jobs can use as a model folder.
    With topic features, scoring also needs the topic model that produced the table, which is copied from ``topics_from``.
    """
    if not features or len(set(features) - {"song_id", "label"}) < len(features):
        raise ValueError(
            f"features must be distinct columns other than song_id and label, not {list(features)}"
        )
    feature_schema = ", ".join(f"`{name}` string" for name in features)
    cast_exprs = (
        f"coalesce(try_cast(`{n}` AS DOUBLE), double(try_cast(`{n}` AS BOOLEAN))) AS `{n}`"
        for n in features
    )
    raw_df = read_csv_table(
        spark, csv_path, f"song_id string, label int, {feature_schema}"
    )

    with scratch_scope(spark), TableStore(spark, output_folder).update() as store:
        store.claim(feature_table=csv_path, features=list(features))
        songs = materialize(
            split_train_test(raw_df.selectExpr("song_id", "label", *cast_exprs))
        )
        feature_array = array(*(f"`{name}`" for name in features)).alias("features")
        predictions = _fit_and_predict(store, songs, features)
        store.write(
            "predictions",
            predictions.select(
                "song_id", "label", feature_array, "split", "prediction", "hit_score"
            ),
        )
        store.write("evaluation", metrics.evaluate(store.read("predictions")))
        if topics_from:
            TopicModel.load(TableStore(spark, topics_from)).save(store)
    return store


def _fit_and_predict(
    store: TableStore, songs: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit and save a classifier on the ``train`` split, and return predictions for all songs."""
    train_df = songs.filter("split = 'train'")
    classifier = TierClassifier.fit(train_df, FeatureSet.fit(train_df, features))
    classifier.save(store)
    return classifier.predict(songs)
