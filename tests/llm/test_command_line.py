import pytest

from peakcast.llm.__main__ import main
from tests.llm.support import read_sample_table


def test_help_lists_reports_with_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert (
        "near_copy_groups" in (help_text := capsys.readouterr().out)
        and "75%" in help_text
    )


def test_writes_report_to_output_path(spark, sample_folder, tmp_path):
    main(["shard_layout", sample_folder, "--output", str(tmp_path / "layout.parquet")])
    assert len(read_sample_table(str(tmp_path), "layout")) == len(
        read_sample_table(sample_folder)
    )
