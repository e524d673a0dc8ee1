"""Audit how many documents each filter removes, for every possible filter order.

Filter results are independent of each other, so the corpus is evaluated only once. Each part is aggregated into a
contingency tensor with one pass/fail axis per filter. Every metric for every order is then a contraction of that
tensor with one selector per axis: passing documents, failing documents, or all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from peakcast.functions.arrays import evaluate_once
from peakcast.llm.frames import get_unused_column_name
from peakcast.sources.scratch import materialize

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7
AUDIT_METRICS = ("kept", "removed", "redundant", "unique_fails")

_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]], np.int64)
_ROWS_PER_BATCH = 100_000


def evaluate_quality_filters(
    docs: DataFrame,
    keep: Sequence[str] = (),
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capitals_percent: int = 2,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, and five common quality flags computed on each full text.

    ``is_short`` and ``is_repetitive`` are based on case-sensitive, whitespace-delimited words. ``is_shouting`` is based
    on the fraction of code points in A-Z, and ``has_symbols`` is true if the text matches the ``symbols`` regex.
    ``is_copy`` is true if a row with a smaller id has the same text (by SHA-256), even if that row fails other filters.

    Null text is treated as empty. Identical rows get identical flags. A row with a null id is never flagged as a copy
    and never causes another row to be flagged.
    """
    text = coalesce("text", lit(""))
    hash_col = get_unused_column_name(docs)
    words_col = get_unused_column_name(docs, get_unused_column_name(docs))
    filter_exprs = {
        "is_short": size(words_col) < min_words,
        "is_repetitive": size(array_distinct(words_col)) * _bigint_literal(100)
        < size(words_col) * _bigint_literal(min_distinct_percent),
        "is_shouting": regexp_count(text, lit("[A-Z]")) * _bigint_literal(100)
        > length(text) * _bigint_literal(max_capitals_percent),
        "has_symbols": text.rlike(symbols),
        hash_col: unhex(sha2(text, 256)),
    }
    tokenized_df = docs.withColumn(
        words_col, evaluate_once(regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0))
    )
    flagged_df = materialize(
        tokenized_df.withColumns(filter_exprs).select(
            *dict.fromkeys(["doc_id", *keep, *filter_exprs])
        )
    )

    # Including the id in the join key prevents large duplicate groups from skewing the join.
    originals_df = flagged_df.groupBy(hash_col).agg(
        F.min("doc_id").alias("doc_id"), lit(False).alias("is_copy")
    )
    joined_df = (
        flagged_df.drop("is_copy")
        .join(originals_df, ["doc_id", hash_col], "left")
        .drop(hash_col)
    )
    return joined_df.withColumn("is_copy", coalesce("is_copy", isnotnull("doc_id")))


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``fail_conditions`` maps each filter's letter to its failure condition. The metrics are row counts within the part:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the step's ``filter`` but were removed by an earlier step;
    - ``unique_fails``: rows that fail only that filter;
    - one column per name in ``losses``: rows removed by the step that also meet that condition;
    - ``shapley``: rows removed by the filter, summed over all orders. Divide by the number of orders to get its
      Shapley value.

    A null condition is treated as false, and a null part as the empty string. Duplicate rows are counted separately,
    other columns are ignored, and empty input gives empty output. Tasks shuffle only aggregated tensor cells,
    regardless of the size of a part.
    """
    letters, losses = sorted(fail_conditions), dict(losses or {})
    if not 0 < len(letters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in letters
    ):
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters by one character each, not {letters}"
        )

    cell_index = sum(
        when(fail_conditions[letter], 1 << axis).otherwise(0)
        for axis, letter in enumerate(reversed(letters))
    )
    flags = array(lit(True), *losses.values())
    indexed_df = df.select(
        coalesce(part.cast("string"), lit("")), cell_index, flags
    ).toDF("part", "cell", "flags")
    counts = array(*(count_if(col("flags")[layer]) for layer in range(len(losses) + 1)))
    cell_counts_df = indexed_df.groupBy("part", "cell").agg(counts.alias("counts"))
    tensors_df = cell_counts_df.groupBy("part").agg(
        collect_list(struct("cell", "counts")).alias("cells")
    )
    metric_names = [*AUDIT_METRICS, *losses, "shapley"]

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = FilterSteps(letters)
        parts_per_batch = max(_ROWS_PER_BATCH // len(steps), 1)
        for batch in batches:
            for start in range(0, len(batch), parts_per_batch):
                parts = batch.slice(start, parts_per_batch)
                metrics = steps.figures(_to_dense_tensors(parts["cells"], len(letters)))
                yield pa.record_batch(
                    steps.labels(parts["part"])
                    | dict(zip(metric_names, map(np.ravel, metrics)))
                )

    metrics_ddl = ", ".join(f"`{name}` bigint" for name in metric_names)
    return tensors_df.mapInArrow(
        compute_metrics,
        f"part string, filter_order string, step int, filter string, {metrics_ddl}",
    )


def find_cheapest_filter_orders(
    audit_df: DataFrame, costs: Mapping[str, float]
) -> DataFrame:
    """Return the ``filter_order`` with the lowest ``cost`` for each ``part`` of an ``audit_filters`` result.

    All orders keep the same rows, but each filter only evaluates the rows that passed earlier steps. ``costs`` maps
    filter letters to their cost per row, defaulting to zero. Ties are broken lexicographically. ``worst_cost`` is the
    cost of the most expensive order.
    """
    cost_exprs = (
        when(col("filter") == letter, float(row_cost))
        for letter, row_cost in costs.items()
    )
    total_cost = F.sum(coalesce(*cost_exprs, lit(0.0)) * (col("kept") + col("removed")))
    order_costs_df = audit_df.groupBy("part", "filter_order").agg(
        total_cost.alias("cost")
    )
    cheapest = F.min(struct("cost", "filter_order"))
    return order_costs_df.groupBy("part").agg(
        cheapest["filter_order"].alias("filter_order"),
        cheapest["cost"].alias("cost"),
        F.max("cost").alias("worst_cost"),
    )


class FilterSteps:
    """All steps of all filter orders, with the selectors that compute their metrics from a contingency tensor."""

    def __init__(self, letters: Sequence[str]) -> None:
        n_filters = len(letters)
        orders = np.repeat(list(permutations(range(n_filters))), n_filters, axis=0)
        step_indices = np.resize(np.arange(n_filters, dtype=np.int32), len(orders))
        filter_positions = np.argsort(orders, axis=1)
        self._is_own = filter_positions == step_indices[:, None]
        self._is_earlier = filter_positions < step_indices[:, None]
        order_names = ["".join(letters[axis] for axis in order) for order in orders]
        step_letters = [
            name[step_index] for name, step_index in zip(order_names, step_indices)
        ]
        self._labels = pa.record_batch(
            {
                "filter_order": order_names,
                "step": step_indices + 1,
                "filter": step_letters,
            }
        )

    def __len__(self) -> int:
        return len(self._labels)

    def labels(self, parts: pa.Array) -> dict[str, pa.Array]:
        """Return the label columns for every combination of part and step."""
        part_indices, step_indices = np.divmod(
            np.arange(len(parts) * len(self)), len(self)
        )
        return {"part": parts.take(part_indices)} | dict(
            zip(self._labels.column_names, self._labels.take(step_indices).columns)
        )

    def figures(self, tensors: np.ndarray) -> list[np.ndarray]:
        """Compute the ``AUDIT_METRICS``, losses and Shapley sums, each as a matrix of shape (parts, steps).

        The axes of ``tensors`` are layer, part, and one per filter. Layer 0 counts all rows; the rest count losses.
        """

        def contract(
            layers: np.ndarray,
            earlier: np.ndarray,
            current: np.ndarray,
            later: np.ndarray,
        ) -> np.ndarray:
            selectors = np.select(
                [self._is_earlier.T[..., None], self._is_own.T[..., None]],
                [earlier, current],
                later,
            )
            axes = "abcdefg"[: len(selectors)]
            subscripts = f"...{axes},{','.join(f's{axis}' for axis in axes)}->...s"
            return np.einsum(
                subscripts,
                layers,
                *selectors,
                optimize=("greedy", len(self) << len(axes)),
            )

        row_counts = tensors[0]
        removed, *loss_counts = contract(tensors, _PASS, _FAIL, _ALL)
        kept = contract(row_counts, _PASS, _PASS, _ALL)
        redundant = contract(row_counts, _ALL, _FAIL, _ALL) - removed
        unique_fails = contract(row_counts, _PASS, _FAIL, _PASS)
        shapley = removed @ self._is_own @ self._is_own.T
        return [kept, removed, redundant, unique_fails, *loss_counts, shapley]


def _to_dense_tensors(cells: pa.ListArray, n_filters: int) -> np.ndarray:
    """Convert each part's sparse cell list to dense tensors, with one layer per element of ``counts``."""
    flat_cells = cells.flatten()
    counts = (
        flat_cells.field("counts").flatten().to_numpy().reshape(len(flat_cells), -1).T
    )
    part_indices = np.repeat(np.arange(len(cells)), cells.value_lengths())
    dense = np.zeros((len(counts), len(cells), 1 << n_filters), np.int64)
    dense[:, part_indices, flat_cells.field("cell").to_numpy()] = counts
    return dense.reshape(*dense.shape[:2], *[2] * n_filters)


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
