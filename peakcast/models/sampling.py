"""Deterministic splits and partitioning, based on row keys and independent of the data's physical layout."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, floor, lit, md5, substring, when

# Random seed for splits and random forests, and the fraction of songs used for training.
SEED = 13579
TRAIN_SHARE = 0.8

_MIN_TASKS = 8
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 100_000


def uniform_draw(key: str, seed: int = SEED) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the key and the seed."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def split_train_test(
    df: DataFrame,
    key: str = "song_id",
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_share``, else ``test``. Splits are stable as the table grows."""
    return df.withColumn(
        "split", when(uniform_draw(key, seed) < train_share, "train").otherwise("test")
    )


def assign_folds(
    df: DataFrame, n_folds: int, key: str = "song_id", seed: int = SEED
) -> DataFrame:
    """Add ``fold``, uniformly distributed from 0 to ``n_folds - 1``."""
    return df.withColumn("fold", floor(uniform_draw(key, seed) * n_folds))


def repartition_deterministically(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by a unique key and sort within each partition.

    Spark's estimators draw random numbers per partition, in row order. With a fixed layout, the same rows and seed
    produce the same model on any cluster, and a lost partition is recomputed identically.
    """
    n_partitions = max(
        min(_MIN_TASKS, math.ceil(n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
        1,
    )
    return df.repartition(n_partitions, key).sortWithinPartitions(key)
