"""Build weekly shortlists and digest messages from scored candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from peakcast.columns import SONG_PERFORMER_KEY, RUN_KEY
from peakcast.functions.tiers import HIT_TIERS, TIER_BOUNDS
from peakcast.operators.charts import chart_runs, next_week_positions
from peakcast.operators.ranking import max_group_size, number_rows, top_n_per_key

SHORTLIST_LENGTH = 5
# Header template for every message. The placeholder is the worst chart position in the hit tiers.
DIGEST_HEADER = (
    "One of these songs will rank in the Top {} Songs of Next Week's Chart:\n\n"
)


def max_hit_position(tiers: Sequence[int]) -> int:
    """Return the worst chart position that counts as a hit."""
    if not tiers or not all(0 <= tier < len(TIER_BOUNDS) for tier in tiers):
        raise ValueError(
            f"hit tiers must be one or more of 0 to {len(TIER_BOUNDS) - 1}, not {list(tiers)}"
        )
    return TIER_BOUNDS[max(tiers)]


def select_hits(scored: DataFrame, tiers: Sequence[int] = HIT_TIERS) -> DataFrame:
    """Return the candidates that are predicted to peak in one of ``tiers``."""
    return scored.filter(col("prediction").isin(*tiers))


def top_hits(hits: DataFrame, k: int = SHORTLIST_LENGTH) -> DataFrame:
    """Return the ``k`` most popular hits per run with a 1-based ``hit_rank``, breaking ties by candidate order."""
    return top_n_per_key(hits, RUN_KEY, _shortlist_order(), k, "hit_rank")


def format_digest(
    runs: DataFrame, scored: DataFrame, tiers: Sequence[int] = HIT_TIERS
) -> DataFrame:
    """Return one row per run with its candidate count, all hit ids, and a ``message`` listing the top five hits.

    ``n_songs`` is the number of songs listed. For a run without hits, the message contains only the header.
    """
    hit_struct = when(
        col("prediction").isin(*tiers),
        struct(*_shortlist_order(), "song_id", *SONG_PERFORMER_KEY),
    )
    hits_by_run = scored.groupBy(*RUN_KEY).agg(
        count("*").alias("n_candidates"),
        sort_array(collect_list(hit_struct)).alias("hits"),
    )
    hits = coalesce("hits", array())
    shortlist = F.slice(hits, 1, SHORTLIST_LENGTH)
    lines = transform(
        shortlist, lambda hit: concat(hit.song, lit(" by "), hit.performer, lit("\n"))
    )
    return runs.join(hits_by_run, list(RUN_KEY), "left").select(
        *RUN_KEY,
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
        hits["song_id"].alias("hit_ids"),
        size(shortlist).alias("n_songs"),
        concat(
            lit(DIGEST_HEADER.format(max_hit_position(tiers))), array_join(lines, "")
        ).alias("message"),
    )


def format_messages(
    runs: DataFrame, scored: DataFrame, tiers: Sequence[int] = HIT_TIERS
) -> DataFrame:
    """Return only the ``n_songs`` and ``message`` of each run's digest, collecting at most five hits per run."""
    return format_digest(runs, top_hits(select_hits(scored, tiers)), tiers).select(
        *RUN_KEY, "n_songs", "message"
    )


def rank_hits(scored: DataFrame, tiers: Sequence[int] = HIT_TIERS) -> DataFrame:
    """Add ``hit_rank``: the 1-based rank of each hit within its run in shortlist order, or null for non-hits."""
    hits = select_hits(scored, tiers)
    ranked = number_rows(
        hits, RUN_KEY, _shortlist_order(), "hit_rank", max_group_size(hits, RUN_KEY)
    )
    non_hits = scored.filter(~col("prediction").isin(*tiers))
    return ranked.withColumn("hit_rank", col("hit_rank") + 1).unionByName(
        non_hits, allowMissingColumns=True
    )


def shortlist_backtest(
    shortlists: DataFrame, history: DataFrame, tiers: Sequence[int] = HIT_TIERS
) -> DataFrame:
    """Check whether any song on each shortlist reached a hit position the next week; null if that chart is missing."""
    next_positions = next_week_positions(history).withColumnRenamed(
        "song_id", "chart_song_id"
    )
    outcomes = (
        shortlists.join(next_positions, [*RUN_KEY, "chart_song_id"], "left")
        .groupBy(*RUN_KEY)
        .agg(
            count("*").cast("int").alias("n_songs"),
            count_if(col("next_position") <= max_hit_position(tiers))
            .cast("int")
            .alias("n_top"),
            F.min("next_position").alias("best_next_position"),
        )
    )
    flagged_outcomes = outcomes.join(
        chart_runs(next_positions).withColumn("is_known", lit(True)),
        list(RUN_KEY),
        "left",
    )
    return flagged_outcomes.withColumn(
        "came_true", when(col("is_known"), col("n_top") > 0)
    ).drop("is_known")


def _shortlist_order() -> list[Column]:
    """Return ascending sort keys that put the most popular first and nulls last, with ties in candidate order."""
    return [isnull("popularity"), -col("popularity").cast("bigint"), col("ordinal")]
