"""Tests for the command-line interface."""

import pytest

from claimloom.cli import find_jobs, main
from claimloom.sources.csv_files import read_csv
from claimloom.sources.exports import CLAIMS
from tests.support import write_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert {"full-refresh", "profile-report", "link-members", "stream-ingest"} <= set(
        find_jobs()
    )
    assert all(name in help_text for name in find_jobs())


def test_passes_options_to_job_and_does_not_overwrite_output(
    spark, awkward_data, tmp_path
):
    output_path = str(tmp_path / "preview.csv")
    args = ["preview-consultations", "--data-dir", awkward_data, "--rows", "2"]
    args += ["--output", output_path]
    main(args)
    assert read_csv(spark, output_path).count() == 2
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_strict_job_exits_with_validation_error(spark, awkward_data, tmp_path):
    with pytest.raises(SystemExit, match="cannot be read strictly"):
        main(
            [
                "clean-claims",
                f"--data-dir={awkward_data}",
                f"--lake-root={tmp_path}",
                "--strict",
            ]
        )


def test_streaming_job_prints_output_table(spark, tmp_path, capsys):
    write_rows(tmp_path / "in" / "1.parquet", CLAIMS, [{"cve_mes": 202401}])
    main(
        [
            "stream-monthly-profile",
            f"--landing={tmp_path}/in",
            f"--lake-root={tmp_path}/lake",
        ]
    )
    assert "202401" in capsys.readouterr().out
