"""Tests for the command-line interface."""

from datetime import date

import pytest

from ledgerloom.catalog import STREAM_JOBS, get_all_queries
from ledgerloom.cli import main
from ledgerloom.sources.queries import account_template_scan, journal_scan
from tests.support.compare import collect_sorted_rows
from tests.support.tables import line, write_rows


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {*get_all_queries(), *STREAM_JOBS} <= set(help_tokens)


def test_writes_report_to_output_directory(spark, worked_dir, store):
    args = ["--as-of", "2024-02-01", "--output", str(store.root / "outlook")]
    assert main(["full_year_outlook", worked_dir, *args], spark) == 0
    assert ("Ventes", 500 + 520) in collect_sorted_rows(
        store.read("outlook"), "category", "outlook"
    )


def test_stream_processes_available_files_and_stops(spark, worked_dir, tmp_path, store):
    for line_id in (1, 2):
        write_rows(
            tmp_path / f"new/{line_id}.parquet",
            "journal_lines",
            [line(line_id, "70", -5)],
        )
    source_args = ["--arrivals", str(tmp_path / "new"), "--files-per-batch", "1"]
    command = [
        "stream_monthly_totals",
        worked_dir,
        "--target",
        str(store.root),
        *source_args,
    ]
    assert main(command, spark) == 0
    assert collect_sorted_rows(store.read("monthly_totals"), "category", "amount") == [
        ("Ventes", 10)
    ]


def test_invalid_schema_prints_error_and_returns_exit_code_1(spark, tmp_path, capsys):
    spark.range(1).write.parquet(str(tmp_path / "journal_lines.parquet"))
    assert main(["trial_balance", str(tmp_path)], spark) == 1
    assert "journal_lines: date is missing" in capsys.readouterr().err


def test_rejects_missing_table_or_empty_target(spark, tmp_path, worked_dir, capsys):
    assert main(["trial_balance", str(tmp_path)], spark) == 1
    assert "journal_lines.parquet" in capsys.readouterr().err
    assert main(["accounts_publish", worked_dir, "--target", ""], spark) == 1
    assert "target location is empty" in capsys.readouterr().err
