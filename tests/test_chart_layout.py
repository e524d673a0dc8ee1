"""Tests for how chart history is partitioned for per-song aggregations."""

import re

import pytest

from peakcast.inputs import Inputs
from peakcast.operators import charts
from peakcast.sources import schemas
from tests.support import chart_entry, executed_plan, table, collect_sorted_tuples


@pytest.mark.parametrize(
    ("most_rows", "is_together"), [(3, True), (2, False)], ids=["usual", "crowded"]
)
def test_song_weeks_share_a_partition_unless_row_limit_is_exceeded(
    spark, tmp_path, monkeypatch, most_rows, is_together
):
    monkeypatch.setattr(charts, "MAX_WINDOW_ROWS", most_rows)
    rows = [
        chart_entry(n, week, "Glow")
        for n, week in enumerate(["1/4/2020", "1/11/2020", "1/4/2020"])
    ]
    table(spark, schemas.TABLES["chart_entries"], rows).write.parquet(
        str(tmp_path / "chart_entries.parquet")
    )
    history_df = Inputs(spark, str(tmp_path)).history
    (partition_keys,) = set(
        re.findall(r"Exchange hashpartitioning\((.*?)\)", executed_plan(history_df))
    )
    assert ("week" not in partition_keys) == is_together
    assert collect_sorted_tuples(history_df, "entry_id") == [(1,), (2,)]
