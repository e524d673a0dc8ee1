"""Weighted source mixing with a cap on epochs per source, using only DataFrame operations.

Only a narrow table of sizes is aggregated. Documents are joined to a lookup table with one row per source, so a skewed
source is never collected into a single task, and the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from peakcast.llm.frames import add_lookup_column, get_unused_column_name
from peakcast.operators.ranking import number_rows
from peakcast.sources.scratch import materialize

MAX_EPOCHS = 3
_SAMPLING_KEY_BITS = 56
_BITS_PER_STEP = 8


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with null last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(
        sources, [], [asc_nulls_last("source")], "place", sources.count()
    )
    return numbered.select(
        "source",
        get(lit(list(map(float, weights))), col("place") % len(weights)).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size, and the number of ``copies`` of each document in the mix.

    The budget is ``total_share`` times the total size (in words by default), split between sources in proportion to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed by weight until no source exceeds its cap. If all are capped, the mix is under budget.

    Every document gets one copy per full epoch of its source. For the fractional epoch, documents are sampled in an
    order determined by ``seed`` and ``doc_id``, until the source is within half a document of its target.

    Null is treated as a regular source. A source with no positive weight or with zero size gets no copies, and
    duplicate weights for a source are summed. A null size or text counts as 0, and texts are never truncated. Rows with
    the same source and id, including null, are sampled as one document. Existing columns with the output names are
    overwritten, and empty input gives empty output.
    """
    docs, plan_col_name = _add_sampling_plan(
        docs, weights, size, total_share, max_epochs, seed
    )
    plan = col(plan_col_name)
    columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": _compute_copy_count(plan, seed),
    }
    return docs.withColumns(columns).drop(plan_col_name)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with each row repeated unchanged according to its ``copies`` from ``plan_mix``."""
    docs, plan_col_name = _add_sampling_plan(
        docs, weights, size, total_share, max_epochs, seed
    )
    return docs.withColumn(
        plan_col_name,
        explode(array_repeat(lit(0), _compute_copy_count(col(plan_col_name), seed))),
    ).drop(plan_col_name)


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` to a materialized table of ``source_size`` and ``weight``, using capped water-filling.

    Each iteration clamps the sources that have reached their cap and splits the remaining budget among the others.
    """
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= level * col("weight")
        totals = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, capped_size, uncapped_weight = totals.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, level * col("weight")))
        level = max(level, (budget - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that determines a document's sampling order within its source."""
    return shiftrightunsigned(
        xxhash64("doc_id", lit(f"mix {seed}")), 64 - _SAMPLING_KEY_BITS
    )


def _compute_copy_count(plan: Column, seed: int) -> Column:
    return (
        plan["epochs"] + when(_sampling_key(seed) < plan["cutoff"], 1).otherwise(0)
    ).cast("int")


def _add_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    total_share: float,
    max_epochs: float,
    seed: int,
) -> tuple[DataFrame, str]:
    """Add a temporary column with the sampling plan of each document's source. Return the DataFrame and column name."""
    if total_share < 0 or max_epochs < 0:
        raise ValueError("neither the share nor the epochs of a mix can be negative")
    # Wrap the join key in a struct to make the joins null-safe.
    source_key = struct("source").alias("source")
    size = word_count() if size is None else coalesce(size, lit(0))
    doc_sizes = materialize(
        docs.select(source_key, _sampling_key(seed).alias("ticket"), size.alias("size"))
    )

    weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = materialize(
        sources.join(weights.filter("weight > 0"), "source", "left").fillna(
            {"weight": 0.0}
        )
    )
    total_size, max_docs_per_source = sources.agg(
        F.sum("source_size"), F.max("n_docs")
    ).first()

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = allocate_targets(
        sources, total_share * (total_size or 0), max_epochs
    ).withColumn("epochs", epochs)
    remainders = targets.select(
        "source", expr("target - epochs * source_size").alias("wanted")
    )
    plan = targets.join(
        _compute_sampling_cutoffs(doc_sizes, remainders, max_docs_per_source or 0),
        "source",
        "left",
    )
    plan_col_name = get_unused_column_name(docs)
    plan_lookup = plan.select(
        "source.source", struct("source_size", "target", "epochs", "cutoff")
    )
    return (
        add_lookup_column(docs, col("source"), plan_lookup, plan_col_name),
        plan_col_name,
    )


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, remainders: DataFrame, max_docs_per_source: int
) -> DataFrame:
    """For each source, find the sampling key (``ticket``) below which the total size is closest to ``wanted``.

    This is a weighted radix selection. Each step sums a source's sizes into 256 buckets by key prefix and descends into
    the bucket where the running total reaches ``wanted``, so only a few hundred rows per source are sorted at a time.
    """
    n_steps = max(max_docs_per_source.bit_length() - 1, 0) // _BITS_PER_STEP
    shifts = [_SAMPLING_KEY_BITS - _BITS_PER_STEP * step for step in range(n_steps + 1)]
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_size = col("wanted") - coalesce(
        F.sum("size").over(preceding_window), lit(0)
    )

    cutoff_buckets = remainders.withColumn("cell", lit(0))
    for prefix_shift, bucket_shift in zip(shifts, [*shifts[1:], 0]):
        joined = add_lookup_column(
            doc_sizes,
            col("source"),
            cutoff_buckets.select("source", struct("cell", "wanted")),
            "border",
        )
        candidates = joined.filter(
            shiftright("ticket", prefix_shift) == col("border.cell")
        )
        buckets = candidates.groupBy(
            "source", "border.wanted", shiftright("ticket", bucket_shift).alias("cell")
        )
        buckets = buckets.agg(F.sum("size").alias("size")).withColumn(
            "wanted", remaining_size
        )
        cutoff_buckets = buckets.filter("wanted > 0 AND wanted <= size")
    return cutoff_buckets.select(
        "source", expr("cell + int(2 * wanted >= size)").alias("cutoff")
    )
