"""Loading files and merging deliveries: in any order, more than once, and after a stop.

The rows written out here, the broken ones included, are made up for the tests.
"""

import random
from datetime import date, timedelta

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from peakcast.inputs import Inputs
from peakcast.jobs import ingest, upserts
from peakcast.operators import catalog, charts, terms
from peakcast.plans import catalog_sql, charts_sql, terms_sql
from peakcast.sources import schemas
from peakcast.sources.files import write_csv_table
from peakcast.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    chart_entry,
    deliveries,
    connect_duckdb,
    failing_write,
    build_chart_history,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def inputs(spark, rough_folder):
    return Inputs(spark, rough_folder)


def run_reference_sql(inputs, sql):
    return connect_duckdb(inputs.folder).sql(sql).to_arrow_table()


def test_loading_chart_files_again_adds_no_rows(inputs, store, tmp_path):
    entries = inputs.table("chart_entries")
    path = str(tmp_path / "landed")
    write_csv_table(entries, path)
    for _ in range(2):
        assert_same_rows(
            ingest.ingest_chart_files(store, path),
            run_reference_sql(inputs, charts_sql.CHART_HISTORY),
        )
        assert_same_rows(
            store.read(ingest.CHART_QUARANTINE), charts.invalid_entries(entries)
        )


def test_audio_files_keep_their_values_and_types(inputs, store, tmp_path):
    write_csv_table(inputs.table("song_audio"), str(tmp_path / "landed"))
    assert_same_rows(
        ingest.ingest_audio_files(store, str(tmp_path / "landed")),
        run_reference_sql(inputs, charts_sql.CURRENT_AUDIO),
    )


def test_unreadable_payloads_are_kept_with_their_text(spark, store):
    ingest.ingest_audio_payloads(
        store,
        table(
            spark,
            schemas.AUDIO_PAYLOADS,
            [(1, "a", "[]"), (2, "a", "[{"), (3, "b", None)],
        ),
    )
    assert collect_sorted_tuples(store.read(ingest.PAYLOAD_QUARANTINE)) == [
        (2, "a", "[{"),
        (3, "b", None),
    ]


def test_chart_statistics_do_not_depend_on_the_deliveries(spark, store):
    chance = random.Random(9)
    days = ["1/19/19", "01/26/2019", "2/2/19", "3/2/19", "never"]
    rows = [
        chart_entry(
            n,
            chance.choice(days),
            chance.choice("ABCDEFGH"),
            position=chance.randint(0, 99),
        )
        for n in range(60)
    ]
    entries = table(spark, schemas.CHART_ENTRIES, rows)
    for delivery in deliveries(entries, "entry_id"):
        upserts.upsert_chart_batch(TableStore(spark, store.root), delivery)

    store = TableStore(spark, store.root)
    history = charts.chart_history(entries)
    assert_same_rows(ingest.read_chart_history(store), history)
    assert_same_rows(
        upserts.read_stay_statistics(store), charts.stay_statistics(history)
    )


def test_a_correction_leaves_no_trace_and_a_stop_no_half_merge(spark, store):
    first = [
        chart_entry(1, "1/5/19", "Glow", position=1),
        chart_entry(2, "6/1/19", "Glow", position=20),
    ]
    correction = table(
        spark, schemas.CHART_ENTRIES, [chart_entry(3, "1/5/19", "Glow", position=30)]
    )
    upserts.upsert_chart_batch(store, table(spark, schemas.CHART_ENTRIES, first))
    june = store.read(ingest.CHART_HISTORY, ["2019-06-01"]).inputFiles()

    with failing_write(upserts.STAY_STATISTICS):
        upserts.upsert_chart_batch(store, correction)
    assert collect_sorted_tuples(
        ingest.read_chart_history(TableStore(spark, store.root)), "position"
    ) == [(1,), (20,)]

    upserts.upsert_chart_batch(store, correction)
    assert collect_sorted_tuples(
        upserts.read_stay_statistics(store), "n_weeks", "best_position"
    ) == [(2, 20)]
    assert store.read(ingest.CHART_HISTORY, ["2019-06-01"]).inputFiles() == june


def test_the_catalogue_does_not_depend_on_the_deliveries(inputs, store):
    tracks = inputs.table("tracks")
    for delivery in zip(
        deliveries(tracks, "fetch_id"),
        deliveries(inputs.table("audio_payloads"), "payload_id"),
    ):
        upserts.upsert_catalog_batch(store, *delivery)

    assert_same_rows(
        inputs.track_metadata, run_reference_sql(inputs, catalog_sql.TRACK_METADATA)
    )
    times = tracks.groupBy("track_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    records = catalog.attach_audio(
        inputs.track_metadata.drop("artists"), inputs.audio_features
    )
    assert_same_rows(upserts.read_track_catalog(store), records.join(times, "track_id"))


def test_the_dictionary_does_not_depend_on_the_deliveries(inputs, store):
    for delivery in deliveries(inputs.table("lyric_pages"), "lyric_id"):
        upserts.merge_lyric_batch(store, delivery, inputs.word_rules)
    assert_same_rows(
        upserts.read_dictionary(store), run_reference_sql(inputs, terms_sql.DICTIONARY)
    )
    assert store.notes["n_docs"] == inputs.english_pages.count()


def test_a_term_leaves_the_dictionary_when_it_becomes_a_stop_word(spark, store):
    rules = terms.WordRules(table(spark, schemas.WORD_FORMS, []), [])
    first = (1, "A", "Ana", "en", "love " * 750 + "rain")
    second = (2, "B", "Bo", "en", "love rain")
    upserts.merge_lyric_batch(
        store, table(spark, schemas.LYRIC_PAGES, [first, first]), rules
    )
    assert collect_sorted_tuples(upserts.read_dictionary(store)) == [
        ("love", 1, 750),
        ("rain", 1, 1),
    ]
    upserts.merge_lyric_batch(
        store, table(spark, schemas.LYRIC_PAGES, [first, second]), rules
    )
    assert collect_sorted_tuples(upserts.read_dictionary(store)) == [("rain", 2, 2)]


def test_monthly_statistics_add_up_across_the_ends_of_months(spark):
    chance = random.Random(15)
    days = [date(2019, 12, 1) + timedelta(n) for n in range(200)]
    weeks = [
        (song, day)
        for song, share in zip("ABC", (0.8, 0.3, 0.03))
        for day in days
        if chance.random() < share
    ]
    entries = (
        chart_entry(n, f"{day:%m/%d/%Y}", song, position=n % 97 + 1)
        for n, (song, day) in enumerate(weeks)
    )
    history = build_chart_history(spark, *entries)
    assert_same_rows(
        charts.merge_monthly_chart_stats(charts.monthly_chart_stats(history)),
        charts.stay_statistics(history),
    )


@pytest.mark.parametrize("name", ["chart_entries", "tracks", "lyric_pages"])
def test_a_small_delivery_writes_about_its_own_rows_and_keeps_all_others(
    inputs, store, name
):
    def merge(rows):
        if name == "chart_entries":
            upserts.upsert_chart_batch(store, rows)
        elif name == "tracks":
            upserts.upsert_catalog_batch(
                store, rows, inputs.table("audio_payloads").limit(0)
            )
        else:
            upserts.merge_lyric_batch(store, rows, inputs.word_rules)
        return set(store.current_folders())

    rows = inputs.table(name)
    base = merge(rows)
    forty = rows.limit(40).withColumns(
        {rows.columns[0]: rows[0] + 10**9, "lyrics": lit("rain")}
    )
    current = merge(forty.select(*rows.columns))
    assert base < current
    assert 30 <= sum(ds.dataset(folder).count_rows() for folder in current - base) <= 80
