"""Tests for finalizing sentiment windows: the collection clock, keyed state and stream stops. All posts are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest

from peakcast.operators.lateness import measure_late_data_loss
from peakcast.operators.sentiment import weekly_post_sentiment
from peakcast.streaming.clock import CollectionClock, ClockState
from tests.support import post, table, collect_sorted_tuples

START = datetime(2020, 1, 1, tzinfo=UTC)
LATENESS = timedelta(10)
LEAP_LIMITED_CLOCK = CollectionClock(max_leap=timedelta(30))


def compute_clock_day(**post_counts):
    """Return the clock date in days since ``START``, or None. Each ``dN`` argument is the post count fetched on day N."""
    day = CollectionClock().tell(
        {START.date() + timedelta(int(name[1:])): n for name, n in post_counts.items()}
    )
    return day and (day - START.date()).days


def daily_posts(days):
    return [
        post(3 * day + n, START + timedelta(day), text)
        for day in days
        for n, text in enumerate(("love", "so"))
    ]


def test_clock_ignores_far_future_fetch_times():
    assert (
        compute_clock_day(d0=50, d1=50, d2=1)
        == compute_clock_day(d0=50, d1=50, d2=1, d2000=1, d3000=90)
        == 1
    )


def test_clock_ignores_small_fraction_of_near_future_fetch_times():
    assert compute_clock_day(d0=5, d20=1) == compute_clock_day(d0=10_000, d20=99) == 0
    assert compute_clock_day(d0=10_000, d20=200) == 20


def test_clock_ignores_isolated_posts_but_allows_collection_gaps():
    assert (
        compute_clock_day()
        is compute_clock_day(d2000=1)
        is compute_clock_day(d0=1, d2000=1)
        is None
    )
    assert compute_clock_day(d0=3, d500=10) == 500


@pytest.mark.parametrize(
    ("fetch_days", "expected"),
    [
        ([0, 2000, 2000, 5, 2001], [0, 0, 0, 5, 5]),
        ([0, 500, 501, 490], [0, 0, 501, 501]),
        ([0, 90, 180, 270], [0, 0, 90, 180]),
        ([0, 2000, 100, 130], [0, 0, 100, 130]),
    ],
    ids=[
        "misdated deliveries",
        "a pause",
        "quarterly collection",
        "misdated within a pause",
    ],
)
def test_large_clock_jumps_require_confirmation_by_next_batch(fetch_days, expected):
    state, clock_days = ClockState(), []
    for day in fetch_days:
        state = LEAP_LIMITED_CLOCK.advance(state, {START.date() + timedelta(day): 100})
        clock_days.append((state.day - START.date()).days)
    assert clock_days == expected
