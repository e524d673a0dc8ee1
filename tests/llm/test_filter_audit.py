import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from peakcast.llm import queries, queries_sql
from peakcast.llm.filter_audit import (
    audit_filters,
    find_cheapest_filter_orders,
    evaluate_quality_filters,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    configured,
    shuffled_columns,
    table,
    collect_sorted_tuples,
)


def reference_audit(rows, letters):
    """Compute the expected audit by applying the filters in every order to (group, failed filters, is_good) rows."""
    report, shapley = [], Counter()
    for group in {group for group, _, _ in rows}:
        group_rows = [
            (failed, is_good)
            for row_group, failed, is_good in rows
            if row_group == group
        ]
        for order in permutations(letters):
            remaining = group_rows
            for step, letter in enumerate(order, start=1):
                dropped = [is_good for failed, is_good in remaining if letter in failed]
                remaining = [
                    (failed, is_good)
                    for failed, is_good in remaining
                    if letter not in failed
                ]
                n_redundant = sum(letter in failed for failed, _ in group_rows) - len(
                    dropped
                )
                n_exclusive = sum(failed == {letter} for failed, _ in group_rows)
                report.append(
                    (
                        group,
                        "".join(order),
                        step,
                        letter,
                        len(remaining),
                        len(dropped),
                        n_redundant,
                        n_exclusive,
                        sum(dropped),
                    )
                )
                shapley[group, letter] += len(dropped)
    return sorted((*row, shapley[row[0], row[3]]) for row in report)


def failed_filters(row):
    return "".join(
        letter
        for letter, flag_column in queries.AUDITED_FILTERS.items()
        if row[flag_column]
    )


@pytest.mark.parametrize("letters", ["x", "ABC", "ABCDE"])
def test_audit_matches_applying_filters_in_every_order(spark, letters):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["web", "", None]),
            "".join(c for c in letters if rng.random() < 0.3),
            is_good,
        )
        for is_good in rng.choices([True, False, None], k=300)
    ]
    df = with_clashing_columns(
        table(
            spark,
            "cell string, flags string, part boolean",
            [*rows, ("odd", None, None)],
        )
    )
    fail_conditions = {
        letter: col("flags").contains(letter) for letter in reversed(letters)
    }
    report = audit_filters(df, fail_conditions, col("cell"), {"good_lost": col("part")})
    normalized_rows = [
        (group or "", set(failed), bool(is_good)) for group, failed, is_good in rows
    ]
    assert collect_sorted_tuples(report) == reference_audit(
        [*normalized_rows, ("odd", set(), False)], letters
    )


def test_cheapest_order_matches_brute_force_per_row_cost(spark):
    divisors = {"A": 7, "B": 2, "C": 3, "D": 5}
    costs = {"A": 1, "B": 8, "C": 2.5}

    def compute_row_cost(order, row_id):
        n_evaluated = next(
            (
                step
                for step, letter in enumerate(order, start=1)
                if row_id % divisors[letter] == 0
            ),
            4,
        )
        return sum(costs.get(letter, 0) for letter in order[:n_evaluated])

    expected = []
    for group in range(3):
        order_costs = [
            (
                sum(compute_row_cost(order, n) for n in range(group, 500, 3)),
                "".join(order),
            )
            for order in permutations(divisors)
        ]
        expected.append((str(group), *reversed(min(order_costs)), max(order_costs)[0]))
    fail_conditions = {
        letter: col("id") % divisor == 0 for letter, divisor in divisors.items()
    }
    assert (
        collect_sorted_tuples(
            find_cheapest_filter_orders(
                audit_filters(spark.range(500), fail_conditions, col("id") % 3), costs
            )
        )
        == expected
    )


def test_many_groups_are_reported_in_batches(spark):
    fail_conditions = {
        letter: col("id") % divisor == 0
        for letter, divisor in zip("ABCDE", (2, 3, 5, 7, 11))
    }
    report = audit_filters(spark.range(2310), fail_conditions, col("id") % 401)
    totals = (
        report.filter("step = 5").groupBy("filter_order").agg(F.sum("kept"), count("*"))
    )
    assert {tuple(row[1:]) for row in totals.collect()} == {(480, 401)}


def test_each_filter_fails_just_past_its_threshold(spark):
    words = [f"w{number}" for number in range(200)]
    valid_text = " ".join(words).ljust(1000, "😀")
    cases = {
        valid_text: "",
        " ".join(words[:199]): "A",
        " ".join(words[:199]) + "\N{NO-BREAK SPACE}glued": "A",
        "\x0b".join(words[:100] * 2): "",
        "\t".join(words[:100] * 2 + ["w0"]): "B",
        "\n".join(words[:100] * 2 + ["W0"]): "",
        valid_text.replace("w", "W", 20): "",
        valid_text.replace("w", "W", 21): "C",
        valid_text.replace("w", "É", 21): "",
        **{valid_text + symbol: "D" for symbol in "#$%&*|"},
        " ".join(f"w{number}" for number in range(300_000)): "",
    }
    result = collect_sorted_by_id(
        evaluate_quality_filters(
            documents(spark, [*cases, valid_text, valid_text + " "])
        )
    )
    assert [failed_filters(row) for row in result] == [*cases.values(), "E", ""]


def test_edge_case_rows_fail_expected_filters(spark):
    docs = with_clashing_columns(edge_case_documents(spark)).withColumn(
        "is_copy", lit("mine")
    )
    result = evaluate_quality_filters(docs, keep=["_work0"]).collect()
    assert Counter(
        (row.doc_id, failed_filters(row), row["_work0"]) for row in result
    ) == Counter(
        (doc_id, "AE" if doc_id in (1, 7) else "A", "mine")
        for doc_id in [*range(9), 3, None, None]
    )


def test_empty_table_produces_empty_audit(spark):
    flags_df = evaluate_quality_filters(table(spark, DOCS_SCHEMA, []))
    assert audit_filters(flags_df, {"A": col("is_short")}, col("doc_id")).count() == 0


def test_text_column_is_not_shuffled(spark, sample_folder):
    with configured(spark, NO_BROADCAST):
        shuffles = shuffled_columns(queries.filter_interactions(spark, sample_folder))
    assert shuffles and not any("text" in columns for columns in shuffles)


@pytest.mark.parametrize("names", [[], ["long"], list("ABCDEFGH")])
def test_rejects_invalid_filter_names_or_count(spark, names):
    with pytest.raises(ValueError, match="one character each"):
        audit_filters(spark.range(1), dict.fromkeys(names, lit(True)), col("id"))


def test_report_matches_reference_sql_on_sample(spark, sample_folder):
    expected = run_sql(sample_folder, queries_sql.FILTER_INTERACTIONS)
    assert_same_rows(queries.filter_interactions(spark, sample_folder), expected)
