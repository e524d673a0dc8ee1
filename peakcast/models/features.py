"""Assemble imputed numeric feature vectors in a fixed, persisted order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, coalesce, posexplode, size, zip_with

from peakcast.functions.arrays import nested_literal
from peakcast.functions.numbers import to_finite_array
from peakcast.operators.ranking import lower_medians
from peakcast.sources.store import TableStore

UNKNOWN_KEY = -1


class FeatureMismatchError(ValueError):
    """The input features do not match those the model was trained on."""


def impute_key(songs: DataFrame) -> DataFrame:
    """Fill null musical keys with the catalogue's sentinel value for an unknown key."""
    return songs.fillna({"key": UNKNOWN_KEY})


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered features and the imputation value for each."""

    fills: dict[str, float]

    @classmethod
    def fit(cls, songs: DataFrame, names: Sequence[str]) -> FeatureSet:
        """Learn imputation values: the exact median, 0 for an empty feature, or ``UNKNOWN_KEY`` for the musical key."""
        values = songs.select(
            posexplode(to_finite_array(names)).alias("place", "value")
        )
        medians = {
            names[row.place]: row.median
            for row in lower_medians(values, ["place"], "value").collect()
        }
        medians["key"] = float(UNKNOWN_KEY)
        return cls({name: medians.get(name, 0.0) for name in names})

    @property
    def names(self) -> list[str]:
        return list(self.fills)

    def without(self, names: Iterable[str]) -> FeatureSet:
        excluded = set(names)
        return FeatureSet(
            {name: fill for name, fill in self.fills.items() if name not in excluded}
        )

    def assemble(self, songs: DataFrame) -> DataFrame:
        """Add the ``features`` array and ``n_filled``, the number of null or non-finite values that were imputed."""
        missing = [name for name in self.names if name not in songs.columns]
        if missing:
            raise FeatureMismatchError(
                f"the songs lack the features {', '.join(missing)}"
            )
        values = to_finite_array(self.names)
        fill_values = nested_literal(list(self.fills.values()), "array<double>")
        return songs.withColumns(
            {
                "features": zip_with(
                    values, fill_values, lambda value, fill: coalesce(value, fill)
                ),
                "n_filled": len(self.fills) - size(array_compact(values)),
            }
        )

    def save(self, store: TableStore) -> None:
        store.notes["features"] = [
            {"name": name, "fill": fill} for name, fill in self.fills.items()
        ]

    @classmethod
    def load(cls, store: TableStore) -> FeatureSet:
        return cls(
            {feature["name"]: feature["fill"] for feature in store.notes["features"]}
        )
