"""Tests for selecting the chart rows needed for given run dates."""

import re
from datetime import date

from peakcast.inputs import Inputs
from peakcast.jobs.scoring import load_editions_to_score
from peakcast.sources import schemas
from tests.support import chart_entry, table, collect_sorted_tuples


def test_history_is_filtered_to_scored_weeks_before_shuffle(
    spark, tmp_path, written_plans
):
    weeks = ["1/4/2020", "1/11/2020", "1/11/2020", "1/18/2020"]
    rows = [chart_entry(n, week, "Glow") for n, week in enumerate(weeks)]
    rows.append(chart_entry(9, "1/13/2020", "Glow", position=None))
    table(spark, schemas.TABLES["chart_entries"], rows).write.parquet(
        str(tmp_path / "chart_entries.parquet")
    )
    editions, history = load_editions_to_score(
        Inputs(spark, str(tmp_path)), [date(2020, 1, 15)]
    )
    assert collect_sorted_tuples(editions, "week", "as_of") == [
        (date(2020, 1, 11), date(2020, 1, 15))
    ]
    assert collect_sorted_tuples(history, "entry_id") == [(2,)]
    assert re.search(
        r"(?s)Exchange hashpartitioning\(song_id.*Filter [^\n]*2020-01-11",
        written_plans[-1],
    )
