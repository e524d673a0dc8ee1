"""Tests for chart entry validation and per-song aggregation."""

from datetime import date

import pytest

from peakcast.operators import charts
from peakcast.periods import Period, filter_period
from peakcast.sources import schemas
from tests.support import chart_entry, build_chart_history, table, collect_sorted_tuples


def test_only_valid_corrections_supersede_earlier_entries(spark):
    rows = [
        chart_entry(1, "1/5/2019", "Glow", position=9),
        chart_entry(2, "01/05/19", "Glow", position=8),
        chart_entry(3, "1/5/19", "Glow", position=101),
        chart_entry(4, "1/5/19", "Glow", weeks_on_chart=0),
        chart_entry(5, "1/5/19", "Glow", position=None, song_id=None),
        chart_entry(6, "soon", "Glow", song_id=None),
        chart_entry(7, "1/5/19", "", performer="", position=8),
    ]
    entries_df = table(spark, schemas.CHART_ENTRIES, rows)
    assert collect_sorted_tuples(
        charts.chart_history(entries_df), "entry_id", "position"
    ) == [(2, 8), (7, 8)]
    assert collect_sorted_tuples(
        charts.rejected_entries(entries_df), "entry_id", "reason", "replaced_by"
    ) == [
        (1, "superseded", 2),
        (3, "bad_position", None),
        (4, "bad_weeks", None),
        (5, "missing_key", None),
        (6, "bad_week", None),
    ]


def test_snapshot_uses_latest_week_per_chart(spark):
    history_df = build_chart_history(
        spark,
        chart_entry(3, "9/7/2019", "A"),
        chart_entry(2, "10/5/2019", "B"),
        chart_entry(1, "9/7/2019", "C", chart_id=2),
    )
    assert collect_sorted_tuples(charts.chart_snapshot(history_df), "song") == [
        ("B",),
        ("C",),
    ]
    assert collect_sorted_tuples(
        charts.chart_snapshot(history_df, date(2019, 9, 7)), "song"
    ) == [("A",), ("C",)]


@pytest.mark.parametrize(
    ("position", "peak", "previous", "expected"),
    [
        (4, 4, 9, [(4, 9)]),
        (4, None, 9, [(4, 9)]),
        (4, 0, 0, [(4, 4)]),
        (4, None, None, [(4, 4)]),
        (None, None, None, [(None, None)]),
        (1, 1, 1, []),
        (4, 2, 9, []),
        (4, None, 2, []),
    ],
)
def test_rising_at_peak_keeps_new_or_climbing_songs_at_their_peak(
    spark, position, peak, previous, expected
):
    df = table(
        spark,
        "position int, peak_position int, previous_position int",
        [(position, peak, previous)],
    )
    assert (
        collect_sorted_tuples(
            charts.rising_at_peak(df), "peak_position", "debut_position"
        )
        == expected
    )


def test_song_summary_requires_audio_and_debut_on_chart_with_longest_stay(spark):
    history_df = build_chart_history(
        spark,
        chart_entry(1, "1/5/19", "Kept", position=40),
        chart_entry(
            2, "1/12/19", "Kept", position=30, weeks_on_chart=2, peak_position=29
        ),
        chart_entry(3, "1/19/19", "Kept", position=70),
        chart_entry(4, "1/12/19", "Kept", position=3, weeks_on_chart=2, chart_id=2),
        chart_entry(5, "12/29/18", "Early"),
        chart_entry(6, "1/5/19", "Early", weeks_on_chart=2),
        chart_entry(7, "1/5/19", "Early", chart_id=2),
        chart_entry(8, "1/5/19", "Miscredited"),
    )
    performers = {"Kept": "Ana", "Early": "Ana", "Miscredited": "ANA"}
    rows = [
        {"audio_id": 1, "song_id": f"{song}Ana", "song": song, "performer": name}
        for song, name in performers.items()
    ]
    audio_df = charts.latest_audio(table(spark, schemas.SONG_AUDIO, rows))
    summary_df = charts.song_summary(
        filter_period(history_df, Period(date(2019, 1, 5), date(2019, 1, 19))), audio_df
    )
    assert collect_sorted_tuples(
        summary_df, "song", "chart_id", "week", "peak_position", "debut_position"
    ) == [("Kept", 1, date(2019, 1, 12), 29, 40)]


def test_chart_run_continues_only_from_entry_exactly_one_week_earlier(spark):
    positions_by_date = {"1/5/19": 9, "1/8/19": 2, "1/12/19": 5, "1/26/19": 7}
    history_df = build_chart_history(
        spark,
        *(
            chart_entry(n, day, "A", position=p)
            for n, (day, p) in enumerate(positions_by_date.items())
        ),
    )
    assert collect_sorted_tuples(charts.stay_statistics(history_df)) == [
        (1, "AAna", date(2019, 1, 5), date(2019, 1, 26), 4, 2, 7, 3)
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period(date(2020, 1, 2), date(2020, 1, 1))
