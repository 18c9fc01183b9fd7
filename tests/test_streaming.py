"""Tests that streaming results match batch results across restarts and replayed batches."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.books import LedgerDataset
from ledgerloom.changes.journal import StoredJournal
from ledgerloom.changes.queries import journal_upsert
from ledgerloom.ledger.queries import scenario_measures
from ledgerloom.reports.queries import budget_variance
from ledgerloom.streaming.alerts import BudgetAlerts
from ledgerloom.streaming.job import StreamJob, read_file_stream
from ledgerloom.streaming.totals import ChangeTotals
from ledgerloom.streaming.workbooks import WorkbookIntake
from tests.support.compare import collect_sorted_rows
from tests.support.metrics import count_rows_read
from tests.support.tables import (
    make_change,
    get_parquet_mtimes,
    line,
    mapping_sheet,
    write_input_tables,
    write_rows,
)
from tests.support.worked_example import WORKED_EXAMPLE
from tests.support.xlsx import plan, make_workbook_row


def ingest_rows(job: StreamJob, rows: list[dict]) -> None:
    landing_dir = Path(str(job.store.root)).with_name("landing")
    write_rows(
        landing_dir / f"{len(get_parquet_mtimes(landing_dir))}.parquet", job.reads, rows
    )
    job.catch_up(read_file_stream(job.store.spark, str(landing_dir), job.reads))


def test_total_is_removed_when_its_last_line_is_deleted(spark, tmp_path, store):
    dataset = LedgerDataset(
        spark, write_input_tables(tmp_path / "books", journal_lines=[line(1, "60", 5)])
    )
    job = ChangeTotals(store, dataset)
    assert collect_sorted_rows(job.read()) == [("", "", date(2024, 1, 1), 1, -5)]
    ingest_rows(job, [make_change(1, "delete", 1, day=1)])
    assert job.read().isEmpty()


def test_change_batch_scans_stored_journal_once(spark, tmp_path, store):
    lines = [line(line_id, "60", 1) for line_id in range(5000)]
    job = ChangeTotals(
        store,
        LedgerDataset(
            spark, write_input_tables(tmp_path / "books", journal_lines=lines)
        ),
    )
    changes = [
        make_change(1, "delete", 0, day=1),
        make_change(2, "delete", 4999, day=1),
    ]

    assert count_rows_read(spark, lambda: ingest_rows(job, changes)) // len(lines) == 1
    assert collect_sorted_rows(job.read(), "line_count", "amount") == [(4998, -4998)]


def test_change_totals_handle_null_keys_duplicates_and_null_timestamps(
    spark, tmp_path, store
):
    lines = [
        *[line(None, None, 1), line(1, "60", None, None)] * 2,
        *[line(None, "", 2), line(2, "60", 3), line(2, "60", 4, "")],
    ]
    job = ChangeTotals(
        store,
        LedgerDataset(
            spark, write_input_tables(tmp_path / "books", journal_lines=lines)
        ),
    )
    null_ts_change = make_change(1, "update", 1, day=1, balance=5, changed_at=None)
    null_id_change = make_change(None, "update", 1, day=9, balance=6)
    null_key_total = ("", "", date(2024, 1, 1), 2, -3)

    ingest_rows(
        job,
        [
            null_ts_change,
            make_change(2, "delete", None, day=1),
            *[make_change(3, "delete", 2, day=1)] * 2,
        ],
    )
    assert collect_sorted_rows(job.read()) == [("", "", None, 1, -5), null_key_total]
    ingest_rows(job, [null_id_change, make_change(4, None, 9, day=1)])
    stored_change_count = job.state.read("journal_changes").count()
    ingest_rows(
        job, [null_ts_change, null_id_change, make_change(5, "delete", 1, day=8)]
    )
    assert collect_sorted_rows(job.read()) == [("", "", None, 1, -6), null_key_total]
    assert job.state.read("journal_changes").count() == stored_change_count


def test_crash_between_totals_write_and_journal_merge_loses_no_changes(
    spark, tmp_path, store, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise RuntimeError("crash made up for the test")

    dataset = LedgerDataset(
        spark, write_input_tables(tmp_path / "books", journal_lines=[line(1, "60", 5)])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(StoredJournal, "merge", simulate_crash)
        ingest_rows(
            ChangeTotals(store, dataset),
            [make_change(1, "update", 1, day=1, balance=7)],
        )

    job = ChangeTotals(store, dataset)
    ingest_rows(job, [make_change(2, "update", 1, day=2, balance=9)])
    assert collect_sorted_rows(job.read()) == [("", "", None, 1, -9)]


def test_retraction_uses_original_labels_after_mapping_change(spark, tmp_path, store):
    tables = {**WORKED_EXAMPLE, "journal_lines": [line(1, "60", 5), line(2, "60", 7)]}
    ChangeTotals(
        store, LedgerDataset(spark, write_input_tables(tmp_path / "first", **tables))
    )

    remapped_tables = {**tables, "account_map": mapping_sheet((60, "Bilan", "Stocks"))}
    job = ChangeTotals(
        store,
        LedgerDataset(spark, write_input_tables(tmp_path / "later", **remapped_tables)),
    )
    ingest_rows(job, [make_change(1, "delete", 1, day=1)])
    assert collect_sorted_rows(job.read(), "category", "line_count", "amount") == [
        ("Achats", 1, -7)
    ]


def test_credit_clears_budget_alert(spark, tmp_path, store):
    tables = {
        **WORKED_EXAMPLE,
        "budget_sheet": [{"account_number": 60, "p_2024_01_01": -100}],
    }
    job = BudgetAlerts(
        store, LedgerDataset(spark, write_input_tables(tmp_path / "books", **tables))
    )
    ingest_rows(job, [line(1, "606", 75)] * 2)
    assert collect_sorted_rows(job.read()) == [
        ("Achats", date(2024, 1, 1), -100, -150, 50, 1.5)
    ]
    ingest_rows(job, [line(2, "606", -50)])
    assert job.read().isEmpty()


def test_workbook_ingestion_keeps_initial_mapping_and_deduplicates_by_path(
    spark, tmp_path, worked_dir, store
):
    revision = make_workbook_row(
        1, "unit/budget.xlsx", 1, plan(["2025-01-01"], ["a", None, 60, None, 5])
    )
    ingest_rows(WorkbookIntake(store, LedgerDataset(spark, worked_dir)), [revision])

    remapped_dir = write_input_tables(
        tmp_path / "later", account_map=mapping_sheet((60, "Bilan", "Stocks"))
    )
    job = WorkbookIntake(store, LedgerDataset(spark, remapped_dir))
    ingest_rows(job, [revision])

    assert collect_sorted_rows(job.read(), "category", "amount") == [("Achats", 5)]
    assert store.read("current_revisions").count() == 1
