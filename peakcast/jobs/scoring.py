"""Weekly scoring jobs: score candidates with saved models and publish one digest per chart and week."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from peakcast.columns import (
    CHART_ROW_KEY,
    SONG_PERFORMER_KEY,
    LYRIC_SHARE_COLUMNS,
    RUN_KEY,
    TOPIC_WEIGHT_COLUMNS,
)
from peakcast.functions.tiers import CHART_SIZE, HIT_TIERS, UNRANKED
from peakcast.inputs import Inputs
from peakcast.jobs import candidates
from peakcast.jobs.languages import load_english_filter, record_unclassified_counts
from peakcast.jobs.post_index import create_post_search
from peakcast.models.attribution import explain_scores
from peakcast.models.classifier import TierClassifier
from peakcast.models.topics import TopicModel, topic_columns
from peakcast.operators import catalog, charts, metrics
from peakcast.operators.enrichment import (
    TAG_ENGLISH_FILTER,
    EnglishFilter,
    add_lyric_shares,
    add_post_shares,
    compute_lyric_shares,
)
from peakcast.operators.joins import lookup_join
from peakcast.operators.posts import PostSearch, newest_posts
from peakcast.operators.resolution import with_search_queries
from peakcast.operators.shortlist import format_digest, format_messages, rank_hits
from peakcast.operators.terms import stem_corpus
from peakcast.periods import SCORING_PERIOD, Period, filter_period
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore, distinct_partitions

log = logging.getLogger(__name__)

SCORES = "scores"
OUTBOX = "outbox"
# Playlist songs are shortlisted if they are predicted to peak at positions 2 to 5.
PLAYLIST_HIT_TIERS = (1,)
# Uncharted songs default to zero weeks on the chart and a debut position just below the last chart position.
UNCHARTED_FEATURE_DEFAULTS = {"weeks_on_chart": 0, "debut_position": CHART_SIZE + 1}
SOURCE_HIT_TIERS = {"chart": HIT_TIERS, "playlist": PLAYLIST_HIT_TIERS}

_CANDIDATE_COLUMNS = (
    "source",
    *CHART_ROW_KEY,
    "ordinal",
    *SONG_PERFORMER_KEY,
    "popularity",
)
SCORE_COLUMNS = (
    *_CANDIDATE_COLUMNS,
    "lang",
    *LYRIC_SHARE_COLUMNS,
    "n_posts",
    "label",
    "prediction",
    "hit_score",
)


@dataclass(frozen=True)
class Models:
    """Artifacts saved in ``folder`` by one training run. Topic IDs are not comparable across runs.

    Scoring uses the classifier's feature list, so ``topics`` is ``None`` if that list has no topic features. It also
    uses the same English filter and post search as training.
    """

    folder: str
    topics: TopicModel | None
    classifier: TierClassifier
    english: EnglishFilter
    search: PostSearch = newest_posts

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str] | None = None
    ) -> Models:
        """Load the models, raising an error if ``features`` is given and does not match the saved feature list."""
        store = TableStore(spark, folder)
        classifier = TierClassifier.load(store, features)
        topics = (
            TopicModel.load(store)
            if set(TOPIC_WEIGHT_COLUMNS) & set(classifier.features.names)
            else None
        )
        search = create_post_search(store.notes.get("settings", {}).get("post_index"))
        return cls(store.root, topics, classifier, load_english_filter(store), search)


def enrich(
    rows: DataFrame,
    inputs: Inputs,
    weeks: Period,
    english: EnglishFilter = TAG_ENGLISH_FILTER,
    search: PostSearch = newest_posts,
) -> DataFrame:
    """Add sentiment features to candidates in ``weeks`` that have a ``source``, dropping those that cannot be scored.

    Posts are looked up only for candidates whose lyrics could be scored.
    """
    lexicon = inputs.table("lexicon")
    with_lyric_shares = add_lyric_shares(
        rows, inputs.pages, lexicon, english, inputs.page_links
    )
    return add_post_shares(
        with_lyric_shares, inputs.posts_before(weeks), lexicon, english, search=search
    )


def get_charted_candidates(inputs: Inputs, history: DataFrame) -> DataFrame:
    """Return the candidates for the editions in the materialized ``history``, with ``source`` set to ``chart``."""
    resolved = _resolve_tracks(inputs, history)
    candidates_df = candidates.chart_candidates(
        history, resolved, *inputs.catalog_of(resolved)
    )
    return candidates_df.withColumn("source", lit("chart"))


def enrich_both_sources(
    inputs: Inputs,
    weeks: Period,
    english: EnglishFilter = TAG_ENGLISH_FILTER,
    search: PostSearch = newest_posts,
) -> DataFrame:
    """Return the enriched chart and playlist candidates for ``weeks``. Data shared by both sources is scored once."""
    history = materialize(filter_period(inputs.history, weeks))
    playlists = filter_period(inputs.table("playlists"), weeks)
    resolved = _resolve_tracks(inputs, history)
    catalog_dfs = inputs.catalog_of(
        resolved.unionByName(
            catalog.playlist_tracks(playlists), allowMissingColumns=True
        )
    )
    chart_df = candidates.chart_candidates(history, resolved, *catalog_dfs).withColumn(
        "source", lit("chart")
    )
    playlist_df = candidates.playlist_candidates(
        history, playlists, *catalog_dfs
    ).withColumn("source", lit("playlist"))
    return enrich(chart_df.unionByName(playlist_df), inputs, weeks, english, search)


def page_features(rows: DataFrame, inputs: Inputs, models: Models) -> DataFrame:
    """Add the sentiment shares and topic weights for each row's ``lyric_id``, or nulls if the page cannot be scored."""
    rows = materialize(rows)
    pages = models.english.lyrics(
        inputs.pages.join(rows, "lyric_id", "left_semi"), "lyric_id"
    )
    features = _add_topic_weights(
        compute_lyric_shares(pages, inputs.table("lexicon")), pages, inputs, models
    )
    return lookup_join(rows, features, ["lyric_id"], "left")


def classify(
    features: DataFrame, models: Models, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Predict tiers for candidates with a complete feature set. ``label`` is the candidate's current tier."""
    predictions = models.classifier.predict(features.fillna(UNCHARTED_FEATURE_DEFAULTS))
    return charts.with_tier(predictions, "label").select(*SCORE_COLUMNS, *extra_columns)


def build_candidate_features(
    enriched: DataFrame, inputs: Inputs, models: Models
) -> DataFrame:
    """Add topic weights to a materialized DataFrame of enriched candidates."""
    pages = inputs.pages.join(
        enriched.select("lyric_id").distinct(), "lyric_id", "left_semi"
    )
    return _add_topic_weights(enriched, pages, inputs, models)


def predict_tiers(enriched: DataFrame, inputs: Inputs, models: Models) -> DataFrame:
    """Add topic weights to a materialized DataFrame of enriched candidates and ``classify`` them."""
    return classify(build_candidate_features(enriched, inputs, models), models)


def explain_candidates(
    inputs: Inputs,
    model_folder: str,
    weeks: Period = SCORING_PERIOD,
    enriched: DataFrame | None = None,
) -> DataFrame:
    """Return per-feature hit score contributions for chart and playlist candidates in ``weeks``; see ``explain_scores``.

    Pass ``enriched`` to reuse the materialized result of ``enrich_both_sources`` for the same weeks and models.
    """
    models = Models.load(inputs.spark, model_folder)
    if enriched is None:
        enriched = materialize(
            enrich_both_sources(inputs, weeks, models.english, models.search)
        )
    features = build_candidate_features(enriched, inputs, models)
    model_store = TableStore(inputs.spark, model_folder)
    explained = explain_scores(
        features.fillna(UNCHARTED_FEATURE_DEFAULTS), models.classifier, model_store
    )
    return explained.select(
        "source", *CHART_ROW_KEY, "hit_score", "base_score", "features", "contributions"
    )


def score_candidates(
    rows: DataFrame, source: str, inputs: Inputs, models: Models, weeks: Period
) -> DataFrame:
    """Enrich the candidates from one source and predict their tiers. The candidates must fall within ``weeks``."""
    enriched = enrich(
        rows.withColumn("source", lit(source)),
        inputs,
        weeks,
        models.english,
        models.search,
    )
    return predict_tiers(materialize(enriched), inputs, models)


def write_outbox(store: TableStore, digests: DataFrame) -> DataFrame:
    """Write digests partitioned by week, overwriting only the weeks they contain. Call inside ``store.update()``."""
    return store.write(OUTBOX, digests, by="week")


def publish(
    store: TableStore, runs: DataFrame, scored: DataFrame, hit_tiers: Sequence[int]
) -> DataFrame:
    """Write the scores and digests for the weeks in ``runs`` and return the digests. Call inside ``store.update()``."""
    weeks = distinct_partitions(runs, "week") if SCORES in store else []
    scores = store.write(SCORES, scored, by="week", parts=weeks)
    store.notes["accuracy"] = (
        scores.filter(col("label") != UNRANKED).agg(metrics.accuracy()).first()[0]
    )
    log.info(
        "accuracy against the current tiers of the charted candidates: %s",
        store.notes["accuracy"],
    )
    return write_outbox(store, format_digest(runs, scores, hit_tiers).drop("n_songs"))


def prepare_chart(
    inputs: Inputs,
    weeks: Period = SCORING_PERIOD,
    as_of: date | None = None,
    english: EnglishFilter = TAG_ENGLISH_FILTER,
    search: PostSearch = newest_posts,
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the chart history and enriched candidates that ``shortlist_from_chart`` scores."""
    history = materialize(_select_runs(inputs.history, weeks, as_of))
    candidates_df = get_charted_candidates(inputs, history)
    return history, materialize(
        enrich(
            candidates_df,
            inputs,
            Period(as_of, as_of) if as_of else weeks,
            english,
            search,
        )
    )


def shortlist_from_chart(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    outbox_folder: str,
    weeks: Period = SCORING_PERIOD,
    hit_tiers: Sequence[int] = HIT_TIERS,
    as_of: date | None = None,
    links: str | None = None,
    prepared: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Score the rising songs of every chart edition in ``weeks``, then publish and return the digests.

    With ``as_of``, only each chart's latest edition up to that date is scored. It is assigned that date and scored
    with posts from the preceding two weeks. ``links`` is an output folder of the repair job. ``prepared`` is the result
    of ``prepare_chart`` for the same weeks and models, if it was precomputed during training.
    """
    inputs = Inputs(spark, input_folder, links)
    models = Models.load(spark, model_folder)
    with scratch_scope(spark), TableStore(spark, outbox_folder).update() as store:
        store.claim(shortlist="chart")
        history, enriched = prepared or prepare_chart(
            inputs, weeks, as_of, models.english, models.search
        )
        scored = predict_tiers(enriched, inputs, models)
        record_unclassified_counts(store, models.english)
        return publish(store, charts.chart_runs(history), scored, hit_tiers)


def shortlist_from_playlists(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    outbox_folder: str,
    weeks: Period = SCORING_PERIOD,
    hit_tiers: Sequence[int] = PLAYLIST_HIT_TIERS,
    as_of: date | None = None,
    links: str | None = None,
) -> DataFrame:
    """Score the uncharted and rising tracks of the playlists in ``weeks``, then publish and return the digests.

    With ``as_of``, only each chart's latest playlists up to that date are scored, against its latest edition.
    ``links`` is an output folder of the repair job.
    """
    inputs = Inputs(spark, input_folder, links)
    models = Models.load(spark, model_folder)
    with scratch_scope(spark), TableStore(spark, outbox_folder).update() as store:
        store.claim(shortlist="playlist")
        history = materialize(_select_runs(inputs.history, weeks, as_of))
        playlists = _select_runs(inputs.table("playlists"), weeks, as_of)
        catalog_dfs = inputs.catalog_of(catalog.playlist_tracks(playlists))
        candidates_df = candidates.playlist_candidates(history, playlists, *catalog_dfs)
        scored = score_candidates(
            candidates_df,
            "playlist",
            inputs,
            models,
            Period(as_of, as_of) if as_of else weeks,
        )
        record_unclassified_counts(store, models.english)
        return publish(store, charts.chart_runs(playlists), scored, hit_tiers)


def shortlist_both_sources(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    outbox_folder: str,
    weeks: Period = SCORING_PERIOD,
) -> DataFrame:
    """Publish a digest per source, chart and week, and return the scored candidates with their ``hit_rank``."""
    inputs = Inputs(spark, input_folder)
    models = Models.load(spark, model_folder)
    with scratch_scope(spark), TableStore(spark, outbox_folder).update() as store:
        store.claim(shortlist="both")
        enriched = materialize(
            enrich_both_sources(inputs, weeks, models.english, models.search)
        )
        scored = materialize(predict_tiers(enriched, inputs, models))
        record_unclassified_counts(store, models.english)
        ranked, digests = [], []
        for source, source_df in (
            ("chart", inputs.history),
            ("playlist", inputs.table("playlists")),
        ):
            source_scores, runs = scored.filter(
                col("source") == source
            ), charts.chart_runs(filter_period(source_df, weeks))
            ranked.append(rank_hits(source_scores, SOURCE_HIT_TIERS[source]))
            digests.append(
                format_messages(
                    runs, source_scores, SOURCE_HIT_TIERS[source]
                ).withColumn("source", lit(source))
            )
        published = write_outbox(store, reduce(DataFrame.union, digests))
        return store.write(
            SCORES,
            reduce(DataFrame.union, ranked),
            "week",
            distinct_partitions(published, "week"),
        )


def load_editions_to_score(
    inputs: Inputs, run_days: Collection[date]
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return ``editions_on_days`` and their history. Other weeks are filtered out before any shuffle.

    Corrections never move a row between editions, so the editions can be selected before corrections are applied.
    """
    editions = materialize(
        charts.editions_on_days(
            charts.valid_entries(inputs.table("chart_entries")), run_days
        )
    )
    weeks = [date.fromisoformat(week) for week in distinct_partitions(editions, "week")]
    history = lookup_join(
        inputs.history.filter(col("week").isin(weeks)), editions, RUN_KEY, "left_semi"
    )
    return editions, materialize(history)


def shortlist_for_run_dates(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    outbox_folder: str,
    run_days: Collection[date],
) -> DataFrame:
    """For each date in ``run_days``, score each chart's latest edition with posts from the preceding two weeks.

    Scores and digests are partitioned by run date (``as_of``), and a rerun overwrites only its own partitions. Returns
    the digests, which also include the IDs of all candidates and their total post count.
    """
    inputs = Inputs(spark, input_folder)
    models = Models.load(spark, model_folder)
    period = Period(min(run_days, default=None), max(run_days, default=None))
    partitions = [day.isoformat() for day in run_days]
    # Use the run date as the week column during scoring, so that every lookup window ends on that date.
    to_scoring_names = {"week": "edition", "as_of": "week"}
    to_storage_names = {"week": "as_of", "edition": "week"}

    with scratch_scope(spark), TableStore(spark, outbox_folder).update() as store:
        store.claim(shortlist="run days")
        editions, history = load_editions_to_score(inputs, run_days)
        candidates_df = lookup_join(
            get_charted_candidates(inputs, history), editions, RUN_KEY
        ).withColumnsRenamed(to_scoring_names)
        runs = editions.withColumnsRenamed(to_scoring_names)
        scored = lookup_join(
            score_candidates(candidates_df, "chart", inputs, models, period),
            runs,
            RUN_KEY,
        )
        scored = store.write(
            SCORES, scored.withColumnsRenamed(to_storage_names), "as_of", partitions
        ).withColumnsRenamed(to_scoring_names)
        record_unclassified_counts(store, models.english)

        ordered_ids = sort_array(collect_list(struct("ordinal", "song_id")))["song_id"]
        run_summary = scored.groupBy(*RUN_KEY).agg(
            ordered_ids.alias("ids"), F.sum("n_posts").alias("n_posts")
        )
        digests = (
            format_digest(runs, scored)
            .join(runs, list(RUN_KEY))
            .join(run_summary, list(RUN_KEY), "left")
            .fillna(0)
        )
        digests = digests.withColumn(
            "candidate_ids", coalesce("ids", array())
        ).withColumnsRenamed(to_storage_names)
        columns = (
            "chart_id",
            "as_of",
            "week",
            "candidate_ids",
            "n_posts",
            "hit_ids",
            "message",
        )
        return store.write(OUTBOX, digests.select(*columns), "as_of", partitions)


def _resolve_tracks(inputs: Inputs, history: DataFrame) -> DataFrame:
    """Resolve charted songs to tracks, flattening and comparing only the search results for those songs."""
    queries = with_search_queries(charts.charted_songs(history)).selectExpr(
        "track_query AS query"
    )
    responses = lookup_join(
        inputs.table("search_results"), materialize(queries), ["query"], "left_semi"
    )
    return candidates.resolve_chart_tracks(
        history, catalog.search_candidates(responses), inputs.track_links
    )


def _add_topic_weights(
    rows: DataFrame, pages: DataFrame, inputs: Inputs, models: Models
) -> DataFrame:
    if models.topics is None:
        return rows
    docs = stem_corpus(pages.select("lyric_id", "lyrics"), inputs.word_rules)
    return lookup_join(rows, topic_columns(models.topics.infer(docs)), ["lyric_id"])


def _select_runs(rows: DataFrame, weeks: Period, as_of: date | None) -> DataFrame:
    rows = filter_period(rows, weeks)
    return charts.editions_as_of(rows, as_of) if as_of else rows
