"""Tests for the command-line interface."""

import pytest

from peakcast.cli import main
from peakcast.plans import charts
from peakcast.sources import schemas
from peakcast.sources.files import read_csv_table
from tests.support import assert_same_rows, chart_entry, data_folder, table


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["tier_distribution"].startswith("The class balance")
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_exports_result_to_csv(spark, tmp_path):
    input_dir = data_folder("sf0.001")
    output_dir = str(tmp_path / "tiers")
    main(
        [
            "query",
            "tier_distribution",
            input_dir,
            "--output",
            output_dir,
            "--format",
            "csv",
        ]
    )
    assert_same_rows(
        read_csv_table(spark, output_dir), charts.tier_distribution(spark, input_dir)
    )


def test_import_merge_and_show_external_chart_file(spark, tmp_path, capsys):
    csv_path = tmp_path / "top.csv"
    input_dir = str(tmp_path / "inputs")
    store_dir = str(tmp_path / "store")
    csv_path.write_text(
        "Week,song_id,song,performer,Rank,weeks_on_chart\n1/5/2019,GlowAna,Glow,Ana,4.0,1\n"
    )
    null_defaults = [
        f"--default={name}="
        for name in ("previous_position", "peak_position", "instance", "url")
    ]
    renames = ["--rename=Week=week_text", "--rename=Rank=position"]
    main(
        [
            "import",
            "chart_entries",
            str(csv_path),
            input_dir,
            *renames,
            "--default=chart_id=1",
            *null_defaults,
        ]
    )
    main(["merge", "charts", input_dir, store_dir])
    main(["show", store_dir, "stay_statistics"])
    assert (
        "|1|GlowAna|2019-01-05|2019-01-05|1|4|4|1|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_completed_training_run_is_reported_and_used_for_shortlist(
    rough_folder, trained, tmp_path, capsys
):
    main(["train", rough_folder, trained.root])
    assert "baseline_accuracy" in capsys.readouterr().out
    options = ["--tiers", "0", "1", "--as-of", "2020-04-07"]
    main(
        ["shortlist", "playlists", rough_folder, trained.root, str(tmp_path), *options]
    )
    assert (
        "Chart 1, 2020-04-07\nOne of these songs will rank in the Top 5 Songs"
        in capsys.readouterr().out
    )


def test_stream_processes_files_in_landing_directory(spark, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    table(
        spark, schemas.CHART_ENTRIES, [chart_entry(1, "1/5/19", "Glow")]
    ).write.parquet(landing_dir)
    main(["stream", "rising-songs", landing_dir, store_dir])
    main(["show", store_dir, "rising_lists"])
    assert "[GlowAna]" in capsys.readouterr().out


def test_stream_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "shortlist", "landing", "store", "--inputs", "inputs"])
    assert "needs --models" in capsys.readouterr().err


def test_missing_table_exits_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["query", "clean_posts", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == f"peakcast: {tmp_path} holds no posts.parquet, posts.csv or posts.json\n"
    )
