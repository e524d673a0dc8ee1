"""Co-locate members of shared buckets in size-bounded tiles, without materializing candidate pairs.

Each member is on the build side of its heaviest bucket (its ``home``) and also probes the heavier home buckets of the
members it shares a bucket with. A small group therefore lands in one tile no matter how many buckets it shares, while
a very large group is split across as many tiles as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from peakcast.llm.frames import add_lookup_column
from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize

# Target weight for one side of a tile, and the tile count above which a bucket is considered crowded (skewed).
TILE_LOAD = 1 << 18
CROWDED_TILES = 8


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the (``key``, ``weight``, ``bucket``) rows of multi-member buckets, adding the total weight as ``load``."""
    bucket_loads = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"), count("*").alias("n")
    )
    shared_buckets = bucket_loads.filter("n > 1").drop("n")
    return materialize(
        lookup_join(
            members.select("key", "weight", "bucket"), shared_buckets, ["bucket"]
        )
    )


def exceeds_tile_capacity() -> Column:
    """Return a predicate that is true when ``load`` does not fit in one tile."""
    return col("load") > TILE_LOAD


def is_crowded() -> Column:
    """Return a predicate that is true when ``load`` needs so many tiles that pruning the bucket first is worthwhile."""
    return col("load") > CROWDED_TILES * TILE_LOAD


def assign_tiles(members: DataFrame, scouting: bool = False) -> DataFrame:
    """Assign members to tiles so that any two that share a bucket also share a tile, unless they share a ``core``.

    The build side of each home bucket is hash-partitioned into ``pieces`` and its probe side into ``batches``. A tile
    is one (piece, batch) combination. With ``scouting``, a member probes only the first piece of the heaviest home
    bucket it can reach, which keeps the work linear.
    """

    def count_splits(name: str) -> Column:
        """Compute the split count. Crowded buckets get tiles up to 4x larger, since each split is replicated."""
        n_tiles = F.sum("weight") / TILE_LOAD
        return (
            ceil(greatest(least(n_tiles, lit(CROWDED_TILES)), n_tiles / 4))
            .cast("int")
            .alias(name)
        )

    def hash_to_split(count_col: str) -> Column:
        return pmod(xxhash64("key", lit(count_col)), col(count_col)).cast("int")

    def explode_range(n: Column) -> Column:
        return explode(when(n > 0, sequence(lit(0), n - 1)))

    if "core" not in members.columns:
        members = members.withColumn("core", lit(None).cast("bigint"))
    home_bucket = F.max(struct("load", "bucket", "core")).alias("home")
    build_side = materialize(
        members.groupBy("key").agg(home_bucket, F.max("weight").alias("weight"))
    )
    members_with_home = members.select("key", "bucket").join(build_side, "key")
    probe_targets = members_with_home.select(
        "bucket", col("home").alias("host")
    ).distinct()
    probes = lookup_join(members_with_home, probe_targets, ["bucket"]).filter(
        "host >= home AND (host.core = home.core) IS NOT TRUE"
    )
    member_cols = ("key", "weight", "home")
    probes = (
        probes.groupBy(*member_cols).agg(F.max("host").alias("host"))
        if scouting
        else probes.select(*member_cols, "host")
    )
    probe_side = materialize(probes.distinct()).withColumn("stays", lit(False))

    both_sides = probe_side.unionByName(
        build_side.withColumns({"host": col("home"), "stays": lit(True)})
    )
    split_counts = (
        both_sides.groupBy("host")
        .pivot("stays", [True, False])
        .agg(count_splits("n"))
        .toDF("host", "pieces", "batches")
    )
    both_sides = lookup_join(both_sides, split_counts.dropna(), ["host"])

    # Replicate build rows to every batch. In its home bucket, a probe row needs only the pieces before its own.
    is_build = col("stays")
    piece = hash_to_split("pieces")
    n_replicas = (
        when(is_build, col("batches"))
        .when(col("host") == col("home"), piece)
        .otherwise(col("pieces"))
    )
    if scouting:
        n_replicas = when(~is_build, least(n_replicas, lit(1))).when(
            piece == 0, n_replicas
        )
    replica = col("seat")
    tile = when(is_build, xxhash64("host", piece, replica)).otherwise(
        xxhash64("host", replica, hash_to_split("batches"))
    )
    return both_sides.withColumn("seat", explode_range(n_replicas)).select(
        "key",
        tile.alias("tile"),
        is_build,
        (~is_build | (replica == 0)).alias("probes"),
        "home.core",
    )


def join_tile_assignments(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each row's tile assignments as the ``seats`` array column, dropping rows that have none."""
    assignments_by_key = assignments.groupBy("key").agg(
        collect_list(struct("tile", "stays", "probes", "core"))
    )
    return add_lookup_column(rows, col("key"), assignments_by_key, "seats").filter(
        "seats IS NOT NULL"
    )
