"""Tests for bootstrap confidence intervals against a pure-Python reference implementation."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from peakcast.jobs.training import evaluate_with_intervals
from peakcast.operators import bootstrap
from peakcast.operators.bootstrap import (
    METRICS,
    paired_differences,
    percentile_intervals,
    poisson_draw,
    replicate_metrics,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples

SCORED_SCHEMA = "song_id string, label int, prediction int, hit_score double"
INTERVALS_SCHEMA = "scorer string, metric string, n_songs long, estimate double, n_defined int, ci_low double, ci_high double"


def reference_metrics(rows):
    accuracy = (
        sum(label == prediction for _, label, prediction, _ in rows) / len(rows)
        if rows
        else math.nan
    )
    n_hits = sum(label <= 2 for _, label, _, _ in rows)
    if not 0 < n_hits < len(rows):
        return [accuracy, math.nan, math.nan]
    points = []
    for threshold in sorted({row[3] for row in rows}, reverse=True):
        hit_flags = [label <= 2 for _, label, _, score in rows if score >= threshold]
        points.append(
            (
                sum(hit_flags) / n_hits,
                hit_flags.count(False) / (len(rows) - n_hits),
                sum(hit_flags) / len(hit_flags),
            )
        )
    segments = list(pairwise([(0, 0, points[0][2]), *points]))
    area_roc = sum((b[1] - a[1]) * (a[0] + b[0]) / 2 for a, b in segments)
    return [
        accuracy,
        area_roc,
        sum((b[0] - a[0]) * (a[2] + b[2]) / 2 for a, b in segments),
    ]


def test_draws_are_poisson_distributed_and_uncorrelated(spark):
    song = expr("'song' || id div 400")
    replicate = expr("int(id % 400)")
    draws = (
        poisson_draw(song, replicate + offset, seed)
        for offset, seed in ((0, 1), (1, 1), (0, 2))
    )
    baseline, next_replicate, other_seed = map(
        np.array, spark.range(200_000).select(*draws).toDF(*"abc").toArrow().columns
    )
    expected = [math.exp(-1) / math.factorial(n) for n in range(6)]
    assert np.bincount(baseline)[:6] / len(baseline) == pytest.approx(
        expected, abs=0.004
    )
    correlations = np.corrcoef(
        [baseline, next_replicate, other_seed, np.roll(baseline, 400)]
    )[0, 1:]
    assert np.abs(correlations).max() < 0.01


@pytest.mark.parametrize(("n_songs", "n_partitions"), [(3, 1), (40, 1), (40, 7)])
def test_intervals_match_reference_regardless_of_partitioning(
    spark, n_songs, n_partitions
):
    rng, scorers = random.Random(50), {}
    for name in ("one", "other"):
        scorers[name] = [
            (f"s{n}", 3 * n % 7, rng.randrange(4), rng.randrange(9) / 8)
            for n in range(n_songs)
        ]
    scored_dfs = {
        name: table(spark, SCORED_SCHEMA, rows).repartition(n_partitions)
        for name, rows in scorers.items()
    }
    pairs_df = scored_dfs["one"].select(
        "song_id", explode(sequence(lit(1), lit(100))).alias("replicate")
    )
    weights = defaultdict(lambda: 1)
    for song_id, replicate, n in pairs_df.withColumn(
        "n", poisson_draw(pairs_df.song_id, pairs_df.replicate, 7)
    ).collect():
        weights[song_id, replicate] = n

    metrics_by_scorer = {
        name: np.array(
            [
                reference_metrics(
                    [row for row in rows for _ in range(weights[row[0], r])]
                )
                for r in range(101)
            ]
        )
        for name, rows in scorers.items()
    }
    metrics_by_scorer["lead"] = metrics_by_scorer["one"] - metrics_by_scorer["other"]
    expected = [
        (
            name,
            metric,
            n_songs,
            values[0],
            np.isfinite(values[1:]).sum(),
            *np.nanpercentile(values[1:], [2.5, 97.5]),
        )
        for name, matrix in metrics_by_scorer.items()
        for metric, values in zip(METRICS, matrix.T)
    ]
    replicates_df = replicate_metrics(scored_dfs, 7, 100)
    replicates_df = replicates_df.union(
        paired_differences(replicates_df, "one", "other", "lead")
    )
    assert_same_rows(
        percentile_intervals(replicates_df, list(metrics_by_scorer)),
        table(spark, INTERVALS_SCHEMA, expected),
    )


def test_scores_between_consecutive_hits_collapse_to_one_threshold(spark, monkeypatch):
    captured_dfs = []
    original_areas = bootstrap.areas_at_thresholds
    monkeypatch.setattr(
        bootstrap,
        "areas_at_thresholds",
        lambda *args: captured_dfs.append(args[0]) or original_areas(*args),
    )
    rows = [(f"s{n}", 0 if n in (0, 90, 150) else 5, 5, n / 200) for n in range(200)]
    songs_df = table(spark, SCORED_SCHEMA, [(*rows[0][:3], None), *rows[1:]])
    estimates = dict(
        collect_sorted_tuples(
            replicate_metrics({"one": songs_df}, 7, 10).filter("replicate = 0"),
            "metric",
            "value",
        )
    )
    assert [estimates[metric] for metric in METRICS] == pytest.approx(
        reference_metrics(rows)
    )
    assert captured_dfs[0].filter("replicate = 0").count() == 6


def test_scorer_with_empty_input_returns_null_intervals(spark):
    intervals_df = percentile_intervals(
        replicate_metrics({"idle": table(spark, SCORED_SCHEMA, [])}, 7), ["idle"]
    )
    assert collect_sorted_tuples(intervals_df) == [
        ("idle", metric, 0, None, 0, None, None) for metric in sorted(METRICS)
    ]


def test_training_run_intervals_contain_evaluation_metrics(trained):
    rows = {
        (row.scorer, row.metric): row
        for row in evaluate_with_intervals(trained).collect()
    }
    evaluation = trained.read("evaluation").first()
    assert len(rows) == 9 and all(
        row.ci_low <= row.estimate <= row.ci_high for row in rows.values()
    )
    for metric in METRICS:
        assert rows["forest", metric].estimate == pytest.approx(evaluation[metric])
        sample_sizes = [
            rows[scorer, metric].n_songs for scorer in ("forest", "gain", "debut")
        ]
        assert sample_sizes == [
            evaluation.n_test,
            evaluation.n_test,
            evaluation.n_songs,
        ]
    assert rows["debut", "area_roc"].n_defined == 1_000
