"""Tests for running jobs by name from the command line."""

import pytest

from rillet.__main__ import main
from rillet.jobs.catalog import JOBS
from tests.expected_results import EXPECTED
from tests.helpers import assert_same_rows, run_sql


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in JOBS.items()
    )


def test_result_is_printed_or_written_to_parquet(spark, sample_tables, folder, capsys):
    main(["nb_log_priors", sample_tables])
    assert "class_index" in capsys.readouterr().out
    main(
        [
            "nb_merge_stats",
            sample_tables,
            "--work-dir",
            folder,
            "--output",
            f"{folder}/result",
        ]
    )
    expected = run_sql(EXPECTED["nb_merge_stats"], sample_tables)
    assert_same_rows(spark.read.parquet(f"{folder}/result"), expected)
