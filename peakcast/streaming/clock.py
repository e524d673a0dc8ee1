"""Estimate a collection watermark from batches of posts, tolerating incorrect fetch timestamps."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from peakcast.functions.dates import to_utc_date


class ClockState(NamedTuple):
    """The current watermark (``day``) and an unconfirmed, much later date seen only in the last batch (``leap``)."""

    day: date | None = None
    leap: date | None = None


@dataclass(frozen=True)
class CollectionClock:
    """Tracks the collection watermark: the latest fetch date supported by enough posts.

    Dates after the batch median are valid only if connected to it by gaps of at most ``max_gap``, so a minority of
    far-future outliers has no effect. Of the valid posts, at least ``witnesses`` posts and a fraction ``share`` must be
    fetched on or after a date, so a few slightly skewed timestamps cannot advance the watermark too far.

    An entire batch can also be misdated. If ``max_leap`` is set and a longer gap separates the batch's date from
    earlier dates, the watermark jumps only as far as the next batch confirms. The first batch that yields a date is
    accepted without confirmation.
    """

    witnesses: int = 2
    share: float = 0.01
    max_gap: timedelta = timedelta(days=30)
    max_leap: timedelta = timedelta.max

    def read(self, posts: DataFrame, state: ClockState) -> ClockState:
        """Return the updated state after a batch of posts. Duplicate posts are counted once."""
        daily_counts = posts.groupBy(to_utc_date("fetched_at")).agg(
            count_distinct("post_id")
        )
        return self.advance(state, dict(daily_counts.collect()))

    def advance(
        self, state: ClockState, daily_counts: Mapping[date, int]
    ) -> ClockState:
        """Return the updated state from post counts per fetch date. A replayed batch cannot confirm its own jump."""
        candidate = self.tell(daily_counts)
        if candidate in (None, state.leap):
            return state
        confirmed = max(state.day or candidate, min(state.leap or date.min, candidate))
        day_pairs = pairwise(
            [
                confirmed,
                *sorted(day for day in daily_counts if confirmed < day <= candidate),
            ]
        )
        if any(next_day - day > self.max_leap for day, next_day in day_pairs):
            return ClockState(confirmed, candidate)
        return ClockState(max(confirmed, candidate))

    def tell(self, daily_counts: Mapping[date, int]) -> date | None:
        """Return the candidate watermark for a single batch, or ``None`` if it has too few posts."""
        days = sorted(daily_counts)
        median = _first_day_reaching_count(
            days, daily_counts, sum(daily_counts.values()) / 2
        )
        gap_starts = (
            day
            for day, next_day in pairwise(days)
            if day >= median and next_day - day > self.max_gap
        )
        last_valid_day = next(gap_starts, date.max)
        valid_days = [day for day in reversed(days) if day <= last_valid_day]
        min_count = max(
            self.witnesses,
            math.ceil(self.share * sum(daily_counts[day] for day in valid_days)),
        )
        return _first_day_reaching_count(valid_days, daily_counts, min_count)


def _first_day_reaching_count(
    days: list[date], daily_counts: Mapping[date, int], min_count: float
) -> date | None:
    running_totals = accumulate(daily_counts[day] for day in days)
    return next(
        (day for day, total in zip(days, running_totals) if total >= min_count), None
    )
