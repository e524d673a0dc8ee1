"""Helpers for array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an expression used inside a higher-order function is re-evaluated for every array element.
    """
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once, even if a later filter references it.

    Predicate pushdown through a plain projection duplicates the expression, but the optimizer does not push the filter
    through a generator.
    """
    return explode(array(value))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def term_counts(terms: Column) -> Column:
    """Count the term frequencies in each row's string array, returning one ``(term, tf)`` struct per distinct term."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(
                ends,
                lambda end, run_idx: struct(
                    get(sorted_terms, end).alias("term"),
                    (end - coalesce(get(ends, run_idx - 1), lit(-1)))
                    .cast("bigint")
                    .alias("tf"),
                ),
            ),
        )

    return let(sort_array(terms), run_length_encode)
