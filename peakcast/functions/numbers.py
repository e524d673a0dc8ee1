"""Conversion of feature columns to finite numeric values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform, when


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null. One comparison covers both, as Spark orders NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def to_finite_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles. Booleans become 1 or 0, and non-finite values become null."""
    return transform(
        expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})"), finite
    )
