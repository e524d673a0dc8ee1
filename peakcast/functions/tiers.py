"""The seven peak chart position tiers that the classifier predicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

# Inclusive upper bound on chart position for tiers 0 to 6.
TIER_BOUNDS = (1, 5, 15, 30, 50, 75, 100)
N_TIERS = len(TIER_BOUNDS)
CHART_SIZE = TIER_BOUNDS[-1]
UNRANKED = -1
# Tiers of songs that reach the top 15.
HIT_TIERS = (0, 1, 2)


def peak_tier(position: Column, unranked: int = UNRANKED) -> Column:
    """Map a chart position to its tier, or to ``unranked`` if it is null or out of range."""
    tier = when(position < 1, unranked)
    for tier_index, bound in enumerate(TIER_BOUNDS):
        tier = tier.when(position <= bound, tier_index)
    return tier.otherwise(unranked)


def tier_name(tier: Column) -> Column:
    """Return the tier's display name (``Top 1`` to ``Top 100``), or null for an unranked song."""
    return get(lit([f"Top {bound}" for bound in TIER_BOUNDS]), tier)
