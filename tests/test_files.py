"""Tests for CSV and JSON I/O and for reading raw tables from an input directory.

The malformed strings in this module are synthetic test data.
"""

import itertools
import math
from datetime import UTC, date, datetime
from uuid import uuid4

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from peakcast.jobs.ingest import CsvLayout, conform_csv_files, import_csv_table
from peakcast.sources import files, schemas
from peakcast.sources.tables import read_table, repartition_small_scan
from tests.support import assert_same_rows, executed_plan, table, collect_sorted_tuples

SONG_POSITION_SCHEMA = "song string, position int"
edge_case_strings = st.none() | st.text(
    '",\\\r\n\t #\0\N{BYTE ORDER MARK}\x85a😀', max_size=6
)


@given(st.lists(st.tuples(edge_case_strings, edge_case_strings), min_size=50))
@example(
    [
        (None, None),
        ("", ""),
        ("N/A", "Null"),
        ('""', "a\r\nb\r"),
        ("la " * 500_000, " "),
    ]
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, pairs):
    df = table(spark, "a string, b string", pairs)
    path = str(tmp_path / uuid4().hex)
    files.write_csv_table(df, path, index=True)
    assert_same_rows(files.read_csv_table(spark, path, "a string, b string"), df)


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product('",\\\r\n \0a', repeat=length)
    ]
    df = table(spark, "a string, b string", zip(strings, strings))
    path = str(tmp_path / "mixes")
    files.write_csv_table(df, path)
    assert_same_rows(files.read_csv_table(spark, path, "a string, b string"), df)


def test_csv_round_trip_preserves_arrays_and_typed_values(spark, tmp_path):
    schema = "n int, texts array<string>, share double, week date, explicit boolean"
    rows = [
        (1, ['a "b"', "c,\n"], 0.1, date(2019, 1, 5), True),
        (2, [], math.nan, None, None),
        (3, None, -math.inf, None, False),
    ]
    df = table(spark, schema, rows)
    path = str(tmp_path / "stage")
    files.write_csv_table(df, path)
    assert_same_rows(files.read_csv_table(spark, path, schema), df)


@pytest.mark.parametrize(
    "content",
    [
        "position,extra,song\n4,x,Glow\nlow,x,Dim\n",
        ",song,position\n0,Glow,4\n1,Dim,\n",
        "position,song\r\n4,Glow\r\n,Dim\r\n",
        "\N{BYTE ORDER MARK}song,position\r\nGlow,4\r\nDim,\r\n",
        "\N{BYTE ORDER MARK},song,position\r\n0,Glow,4\r\n1,Dim,\r\n",
    ],
    ids=["reordered", "indexed", "crlf", "spreadsheet", "indexed spreadsheet"],
)
def test_external_csv_columns_are_resolved_by_header(spark, tmp_path, content):
    path = tmp_path / "songs.csv"
    path.write_bytes(content.encode())
    assert collect_sorted_tuples(
        files.read_csv_table(spark, str(path), SONG_POSITION_SCHEMA)
    ) == [("Dim", None), ("Glow", 4)]


def test_read_csv_without_schema_infers_types_and_drops_index(spark, tmp_path):
    (tmp_path / "songs.csv").write_text(",Unnamed: 0,song,position\n0,0,Glow,4\n")
    assert files.read_csv_table(spark, str(tmp_path)).dtypes == [
        ("song", "string"),
        ("position", "int"),
    ]


def test_read_csv_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("song,rank\nGlow,4\n")
    with pytest.raises(files.MissingColumnsError, match="position"):
        files.read_csv_table(spark, str(tmp_path), SONG_POSITION_SCHEMA)

    (tmp_path / "b.csv").write_text("song,position\n" + "Glow,4\n" * 10)
    with pytest.raises(Exception, match="CSV header does not conform"):
        files.read_csv_table(spark, str(tmp_path), SONG_POSITION_SCHEMA).collect()


def test_json_round_trip_preserves_nested_records(spark, tmp_path):
    fetched_at = datetime(2020, 1, 1, 1, 2, 3, 456789, UTC)
    artists = [None, [], [None, {"name": None}, {"name": "Zoé\n"}]]
    rows = [
        {"fetch_id": n, "fetched_at": fetched_at, "name": "", "artists": names}
        for n, names in enumerate(artists)
    ]
    files.write_json_table(
        table(spark, schemas.TRACKS, rows), str(tmp_path / "tracks.json")
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "tracks"), table(spark, schemas.TRACKS, rows)
    )


def test_missing_input_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="posts.parquet"):
        read_table(spark, str(tmp_path), "posts")


def test_imports_external_csv_as_input_table(spark, tmp_path):
    path = tmp_path / "scraped.csv"
    path.write_text('Title,Main Artist,lyrics,views\nGlow,Ana,"la\nla",7\nDim,Bo,,8\n')
    args = (
        spark,
        str(path),
        "lyric_pages",
        str(tmp_path),
        {"Title": "song", "Main Artist": "performer"},
    )
    with pytest.raises(files.MissingColumnsError, match="lang"):
        import_csv_table(*args)
    import_csv_table(*args, {"lang": "en"})
    imported_df = read_table(spark, str(tmp_path), "lyric_pages")
    assert collect_sorted_tuples(imported_df) == [
        (0, "Glow", "Ana", "en", "la\nla"),
        (1, "Dim", "Bo", "en", None),
    ]


def test_csv_layouts_are_conformed_without_type_inference(spark, store, tmp_path):
    (tmp_path / "old.csv").write_text('Notes,Week Position,Song\nx,0,007\nx,,""\n')
    (tmp_path / "new.csv").write_text("title,rank\n N/A,3\n")
    old_layout = CsvLayout(
        str(tmp_path / "old.csv"),
        {"Song": "song", "Week Position": "position"},
        {"origin": "old"},
    )
    new_layout = CsvLayout(
        str(tmp_path / "new.csv"),
        {"rank": "position", "title": "song"},
        {"origin": lower("song")},
    )
    schema = "song string, position int, origin string"
    expected = [("", None, "old"), (" N/A", 3, " n/a"), ("007", 0, "old")]
    assert (
        collect_sorted_tuples(
            conform_csv_files(store, "songs", schema, [old_layout, new_layout])
        )
        == expected
    )
    with pytest.raises(ValueError, match="rank"):
        conform_csv_files(
            store, "songs", schema, [CsvLayout(old_layout.path, new_layout.columns)]
        )


def test_repartitions_only_scans_of_few_small_files(spark, tmp_path):
    for n_files in (1, spark.sparkContext.defaultParallelism + 1):
        spark.range(1_000, numPartitions=n_files).write.parquet(
            path := str(tmp_path / f"{n_files} files")
        )
        assert (
            "Exchange"
            in executed_plan(df := repartition_small_scan(spark.read.parquet(path)))
        ) == (n_files == 1)
        assert df.count() == 1_000
