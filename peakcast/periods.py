"""Date ranges for filtering chart weeks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"period {self} ends before it starts")

    def __contains__(self, day: date) -> bool:
        return (self.start or day) <= day <= (self.end or day)

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"


ALL_WEEKS = Period()
TRAINING_PERIOD = Period(date(2015, 1, 1), date(2019, 12, 28))
SCORING_PERIOD = Period(start=date(2019, 12, 29))


def filter_period(df: DataFrame, period: Period) -> DataFrame:
    """Filter to the rows whose ``week`` falls within ``period``."""
    if period.start:
        df = df.filter(col("week") >= period.start)
    if period.end:
        df = df.filter(col("week") <= period.end)
    return df
