"""Tests that training and scoring skip unnecessary work and run independent steps concurrently. All data is synthetic."""

from threading import Barrier

import pytest

from peakcast.inputs import Inputs
from peakcast.jobs import scoring
from peakcast.jobs.training import TrainingRun
from peakcast.operators import catalog, resolution
from peakcast.plans import shortlists
from peakcast.sources import schemas
from peakcast.sources.scratch import materialize
from tests.support import chart_entry, table, collect_sorted_tuples

ANA = [{"name": "Ana"}]
TRACKS = list(enumerate([("g", "Glow"), ("r", "Rain")]))


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Return inputs for a two-song catalog in which only Glow has a valid chart row."""
    folder = tmp_path_factory.mktemp("two_songs")
    search_responses = {
        track_id: {"items": [{"id": track_id, "name": name, "artists": ANA}]}
        for _, (track_id, name) in TRACKS
    }
    tables = {
        "chart_entries": [
            chart_entry(1, "1/4/2020", "Glow", peak_position=50),
            chart_entry(2, "soon", "Rain"),
        ],
        "tracks": [
            {"fetch_id": n, "track_id": track_id, "name": name, "artists": ANA}
            for n, (track_id, name) in TRACKS
        ],
        "audio_payloads": [
            (n, track_id, '[{"tempo": 90}]') for n, (track_id, _) in TRACKS
        ],
        "search_results": [
            (n, f"{name} Ana", search_responses[track_id])
            for n, (track_id, name) in TRACKS
        ],
        "playlists": [],
    }
    for name, rows in tables.items():
        table(spark, schemas.TABLES[name], rows).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return Inputs(spark, str(folder))


def test_parses_audio_payloads_only_for_candidates(inputs, monkeypatch):
    captured_dfs = []
    original_parse = catalog.parse_payloads
    monkeypatch.setattr(
        catalog,
        "parse_payloads",
        lambda payloads: captured_dfs.append(payloads) or original_parse(payloads),
    )
    assert collect_sorted_tuples(
        scoring.get_charted_candidates(inputs, materialize(inputs.history)),
        "track_id",
        "tempo",
    ) == [("g", 90)]
    assert collect_sorted_tuples(captured_dfs[0], "track_id") == [("g",)]


def test_resolves_search_results_only_for_charted_songs(inputs, monkeypatch):
    captured_dfs = []
    original_resolve = resolution.resolve_tracks
    monkeypatch.setattr(
        resolution,
        "resolve_tracks",
        lambda songs, hits: captured_dfs.append(hits) or original_resolve(songs, hits),
    )
    assert collect_sorted_tuples(
        scoring.get_charted_candidates(inputs, materialize(inputs.history)), "track_id"
    ) == [("g",)]
    assert collect_sorted_tuples(captured_dfs[0], "query") == [("Glow Ana",)]


def test_training_does_not_materialize_raw_charts(inputs, store, written_plans):
    assert collect_sorted_tuples(
        TrainingRun(inputs, store).result("chart_ingest"), "entry_id"
    ) == [(1,)]
    assert collect_sorted_tuples(
        store.read("chart_quarantine"), "entry_id", "reason"
    ) == [(2, "bad_week")]
    assert len(written_plans) == 2


@pytest.mark.parametrize(
    "query", ["explain_hit_scores", "predict_candidate_tiers", "shortlist_from_chart"]
)
def test_candidate_enrichment_runs_concurrently_with_training(
    inputs, monkeypatch, query
):
    barrier = Barrier(2, timeout=120)

    def wait_then_raise(*_):
        barrier.wait()
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(shortlists, "train_for_scoring", wait_then_raise)
    monkeypatch.setattr(scoring, "enrich", wait_then_raise)
    with pytest.raises(InterruptedError):
        getattr(shortlists, query)(inputs.spark, inputs.folder)
