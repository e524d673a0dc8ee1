"""Forecast the outcome that the digest reports on: which of a week's candidates will rank in next week's top 15.

The tier classifier trains on songs at the end of their chart run. This job trains on past candidates as they appear at
scoring time, so later chart weeks do not leak into the features. It does use current catalog records and posts,
however; see ``jobs.replay`` for a point-in-time view of the fetched data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from peakcast.columns import CHART_ROW_KEY, ENRICHED_FEATURES, RUN_KEY
from peakcast.functions.tiers import HIT_TIERS
from peakcast.inputs import Inputs
from peakcast.jobs.scoring import get_charted_candidates, enrich
from peakcast.models.classifier import NextWeekClassifier
from peakcast.models.features import FeatureSet
from peakcast.operators.charts import chart_runs, next_week_positions
from peakcast.operators.joins import lookup_join
from peakcast.operators.metrics import curve_areas
from peakcast.operators.shortlist import max_hit_position
from peakcast.periods import ALL_WEEKS, TRAINING_PERIOD
from peakcast.sources.scratch import materialize, scratch_scope
from peakcast.sources.store import TableStore

FORECAST_FEATURES = ("peak_position", *ENRICHED_FEATURES)


def label_next_week(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the song is in its chart's top 15 the following week, 0 if not, and null if unknown."""
    next_week = next_week_positions(history).withColumnRenamed(
        "song_id", "chart_song_id"
    )
    flagged = lookup_join(
        candidates,
        chart_runs(next_week).withColumn("is_known", lit(True)),
        RUN_KEY,
        "left",
    )
    is_hit = (col("next_position") <= max_hit_position(HIT_TIERS)).eqNullSafe(True)
    label = when(col("is_known"), is_hit.cast("int")).alias("label")
    return flagged.join(next_week, [*RUN_KEY, "chart_song_id"], "left").select(
        *candidates.columns, label
    )


def forecast_next_week(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    known_until: date = TRAINING_PERIOD.end,
) -> TableStore:
    """Train on charted candidates whose outcome was known by ``known_until``, and forecast those after that date.

    Writes the labeled ``examples``, the model, the ``forecasts`` and an ``evaluation`` of the forecasts with known
    outcomes to the output folder. If the training set is empty, ``hit_score`` is null.
    """
    inputs = Inputs(spark, input_folder)
    with scratch_scope(spark), TableStore(spark, output_folder).update() as store:
        store.claim(forecast="next week")
        history = materialize(inputs.history)
        charted = get_charted_candidates(inputs, history).filter(
            "chart_song_id IS NOT NULL"
        )
        enriched = enrich(charted, inputs, ALL_WEEKS).select(
            *CHART_ROW_KEY, "chart_song_id", *FORECAST_FEATURES
        )
        examples = store.write("examples", label_next_week(enriched, history))

        train = examples.filter(
            isnotnull("label") & (col("week") <= known_until - timedelta(weeks=1))
        )
        classifier = NextWeekClassifier.fit(
            train, FeatureSet.fit(train, FORECAST_FEATURES)
        )
        n_train = train.count()
        classifier.save(store)

        scored = classifier.predict(examples.filter(col("week") > known_until))
        output_exprs = (
            f"{n_train}L AS n_train",
            "label",
            f"IF({n_train} > 0, hit_score, NULL) AS hit_score",
        )
        forecasts = store.write(
            "forecasts",
            scored.selectExpr(*CHART_ROW_KEY, "chart_song_id", *output_exprs),
        )
        store.write(
            "evaluation", curve_areas(forecasts.dropna(), positive=col("label") == 1)
        )
    return store
