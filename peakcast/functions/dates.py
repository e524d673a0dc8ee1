"""Date expressions and UTC conversions. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    length,
    lit,
    next_day,
    replace,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

# Length of the lookback window for posts preceding a song's chart week.
LOOKBACK_DAYS = 14

_MONTH_DAY_YEAR_PATTERN = (
    r"\A[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|19[0-9]{2}|[2-9][0-9]{3})\z"
)
_TWO_DIGIT_YEAR_PIVOT = "69"
_SECONDS_PER_DAY = 86_400
# The first Saturday of 1970, in days since the Unix epoch.
_FIRST_SATURDAY_EPOCH_DAY = 2


def parse_week(text: Column) -> Column:
    """Parse a ``month/day/year`` string as a date. Return null for invalid input or years before 1900.

    Two-digit years from 69 to 99 map to 19xx, and all others to 20xx.
    """
    year = substring_index(text, "/", -1)
    century = (
        when(length(year) == 4, "")
        .when(year >= _TWO_DIGIT_YEAR_PIVOT, "19")
        .otherwise("20")
    )
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN),
        concat(century, year, lit("-"), month_day).try_cast("date"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def week_number(day: Column) -> Column:
    """Return the index of the Saturday-to-Friday week that contains ``day``."""
    return floor((unix_date(day) - _FIRST_SATURDAY_EPOCH_DAY) / 7).cast("int")


def week_start(week_index: Column) -> Column:
    """Return the start date (Saturday) for a week index from ``week_number``."""
    return date_from_unix_date(week_index * 7 + _FIRST_SATURDAY_EPOCH_DAY)


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def get_lookback_weeks(day: Column | str) -> Column:
    """Return the two Saturdays whose 14-day lookback windows contain ``day``."""
    saturday = next_day(day, "Saturday")
    return array(saturday, date_add(saturday, 7))
