"""Tests for selecting weekly hits, formatting the digest and backtesting the shortlist."""

from datetime import date

import pytest

from peakcast.operators import shortlist
from tests.support import chart_entry, build_chart_history, table, collect_sorted_tuples

WEEK = date(2020, 1, 4)
SCORED_SCHEMA = (
    "chart_id long, week date, ordinal int, song_id string, song string, performer string, "
    "popularity int, prediction int"
)


@pytest.fixture
def scored(spark):
    candidates = [
        (None, 0),
        (80, 1),
        (90, 2),
        (80, 2),
        (99, 3),
        (70, 0),
        (60, 1),
        (50, 2),
    ]
    return table(
        spark,
        SCORED_SCHEMA,
        [
            (1, WEEK, n, f"s{n}", f"Song {n}", "Ana", *values)
            for n, values in enumerate(candidates)
        ],
    )


def test_popularity_ties_are_broken_by_candidate_order(scored):
    top_df = shortlist.top_hits(shortlist.select_hits(scored))
    assert collect_sorted_tuples(top_df, "hit_rank", "ordinal") == [
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 5),
        (5, 6),
    ]


def test_digest_has_all_hit_ids_and_top_five_in_message(spark, scored):
    runs = table(spark, "chart_id long, week date", [(1, WEEK), (2, WEEK)])
    header = (
        "One of these songs will rank in the Top 15 Songs of Next Week's Chart:\n\n"
    )
    lines = "".join(f"Song {n} by Ana\n" for n in (2, 1, 3, 5, 6))
    assert collect_sorted_tuples(shortlist.format_digest(runs, scored)) == [
        (1, WEEK, 8, ["s2", "s1", "s3", "s5", "s6", "s7", "s0"], 5, header + lines),
        (2, WEEK, 0, [], 0, header),
    ]


def test_digest_header_reflects_hit_tiers(scored):
    digest = shortlist.format_digest(
        scored.select("chart_id", "week").distinct(), scored, [1]
    ).first()
    assert digest.message.startswith("One of these songs will rank in the Top 5 Songs")
    assert digest.hit_ids == ["s1", "s6"]
    with pytest.raises(ValueError, match="hit tiers"):
        shortlist.max_hit_position([7])


def test_backtest_outcome_is_null_until_next_chart_is_available(spark):
    shortlist_rows = [
        (chart_id, WEEK, song_id)
        for chart_id in (1, 2, 3)
        for song_id in ("GlowAna", None)
    ]
    history = build_chart_history(
        spark,
        chart_entry(1, "1/11/20", "Glow", position=15),
        chart_entry(2, "1/11/20", "Glow", position=16, chart_id=2),
    )
    outcomes = shortlist.shortlist_backtest(
        table(spark, "chart_id long, week date, chart_song_id string", shortlist_rows),
        history,
    )
    assert collect_sorted_tuples(outcomes) == [
        (1, WEEK, 2, 1, 15, True),
        (2, WEEK, 2, 0, 16, False),
        (3, WEEK, 2, 0, None, None),
    ]
