"""The training job from end to end."""

from datetime import date

import pytest

from peakcast.columns import MODEL_FEATURES, TOPIC_WEIGHT_COLUMNS
from peakcast.inputs import Inputs
from peakcast.jobs.scoring import Models
from peakcast.jobs.training import TrainingRun
from peakcast.models.topics import topic_columns
from peakcast.operators.terms import stem_corpus
from peakcast.periods import Period
from peakcast.plans import charts_sql, lyrics_sql, sentiment_sql
from peakcast.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    data_folder,
    connect_duckdb,
    failing_write,
    collect_sorted_tuples,
)

PREPARATION_SQL = {
    "chart_ingest": charts_sql.CHART_HISTORY,
    "song_summary": charts_sql.SONG_SUMMARY,
    "curate_songs": lyrics_sql.CURATED_SONGS,
    "post_sentiment": sentiment_sql.POST_SENTIMENT,
    "enrich_songs": sentiment_sql.ENRICHED_SONGS,
}


def test_the_model_beats_a_constant_guess_on_held_out_songs(trained):
    evaluation = trained.read("evaluation").first()
    test = trained.read("predictions").filter("split = 'test'")
    assert evaluation.accuracy == pytest.approx(
        test.filter("prediction = label").count() / test.count()
    )
    assert evaluation.accuracy >= evaluation.baseline_accuracy + 0.05
    assert evaluation.area_roc >= 0.8


def test_the_feature_table_holds_every_enriched_song_with_a_tier(trained):
    features = trained.read("training_features")
    assert features.columns == ["song_id", *MODEL_FEATURES, "label"]
    without_topics = features.drop("label", *TOPIC_WEIGHT_COLUMNS)
    ranked = (
        trained.read("enrich_songs")
        .filter("peak_position BETWEEN 1 AND 100")
        .fillna({"key": -1})
    )
    assert_same_rows(without_topics, ranked.select(*without_topics.columns))


def test_what_was_dropped_is_accounted_for(trained, rough_folder):
    invalid = connect_duckdb(rough_folder).sql(
        f"SELECT entry_id, reason FROM ({charts_sql.VALIDATED_ENTRIES}) WHERE reason NOT NULL"
    )
    assert_same_rows(
        trained.read("chart_quarantine").select("entry_id", "reason"),
        invalid.to_arrow_table(),
    )
    n_curated = trained.read("curate_songs").count()
    n_scored = trained.read("topic_corpus").count()
    assert trained.notes["n_unscored"] == n_curated - n_scored > 0


def test_the_saved_models_predict_the_same_from_the_lyrics_on(
    spark, trained, rough_folder
):
    models = Models.load(spark, trained.root)
    docs = stem_corpus(
        trained.read("topic_corpus").select("song_id", "lyrics"),
        Inputs(spark, rough_folder).word_rules,
    )
    topics = topic_columns(models.topics.infer(docs))
    songs = (
        trained.read("training_features")
        .drop(*TOPIC_WEIGHT_COLUMNS)
        .join(topics, "song_id")
    )
    stored = trained.read("predictions").drop("split")
    assert_same_rows(models.classifier.predict(songs).select(*stored.columns), stored)


def test_a_stopped_run_goes_on_from_its_finished_stages(spark, store):
    inputs = Inputs(spark, data_folder("sf0.001"))
    with failing_write("post_sentiment"):
        TrainingRun(inputs, store, holdout=False).run()
    finished = store.current_folders()

    resumed = TableStore(spark, store.root)
    reused = TrainingRun(inputs, resumed, holdout=False).run()
    assert [stage for stage in reused if reused[stage]] == [
        "chart_ingest",
        "song_summary",
        "curate_songs",
    ]
    assert set(finished) < set(resumed.current_folders())
    for stage, sql in PREPARATION_SQL.items():
        assert_same_rows(
            resumed.read(stage), connect_duckdb(inputs.folder).sql(sql).to_arrow_table()
        )
    assert collect_sorted_tuples(
        resumed.read("predictions").select("split").distinct()
    ) == [("train",)]


def test_stages_of_other_settings_are_not_reused(spark, trained, rough_folder):
    with pytest.raises(ValueError, match="other settings"):
        TrainingRun(
            Inputs(spark, rough_folder), trained, Period(date(2016, 1, 1))
        ).run()
    with pytest.raises(ValueError, match="unknown stage"):
        TrainingRun(Inputs(spark, rough_folder), trained).run(until="publish")
