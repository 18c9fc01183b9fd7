"""Tests for incremental updates of stored tables from the change feed and mapping edits."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.books import LedgerDataset
from ledgerloom.changes import monthly_ledger
from ledgerloom.changes.feed import get_latest_line_states
from ledgerloom.changes.journal import StoredJournal
from ledgerloom.changes.monthly_ledger import MonthlyLedger
from ledgerloom.changes.queries import journal_upsert, ledger_incremental_refresh
from ledgerloom.mapping.history import merge_edits
from ledgerloom.operators import lookup
from ledgerloom.sqlspec import load_specs
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.metrics import count_rows_read
from tests.support.tables import (
    make_change,
    get_parquet_mtimes,
    line,
    write_input_tables,
)
from tests.support.worked_example import WORKED_EXAMPLE

SPECS = load_specs()

# Overlapping, out-of-order batches: later changes arrive first.
BATCH_FILTERS = ("change_id >= 70", "change_id < 100", "change_id % 2 = 0")


def test_upsert_ignores_late_update_after_delete_and_preserves_other_buckets(
    spark, tmp_path, store
):
    def upsert(name: str, *changes: dict) -> list[tuple]:
        lines = [line(1, "60", 1), line(25_000, "60", 2)]
        data_dir = write_input_tables(
            tmp_path / name, journal_lines=lines, journal_changes=changes
        )
        return collect_sorted_rows(
            journal_upsert(spark, data_dir, str(store.root)), "id"
        )

    assert upsert("none") == [(1,), (25_000,)]
    first_bucket_mtimes = get_parquet_mtimes(store.root / "journal/bucket=0")
    assert upsert("delete", make_change(1, "delete", 25_000, day=9)) == [(1,)]
    assert upsert("late", make_change(2, "update", 25_000, day=8, balance=3)) == [(1,)]
    assert first_bucket_mtimes and first_bucket_mtimes == get_parquet_mtimes(
        store.root / "journal/bucket=0"
    )


def test_refresh_rewrites_only_affected_partitions_and_clears_empty_ones(
    spark, tmp_path, store
):
    def refresh(name: str, *changes: dict) -> list[tuple]:
        days = ["2024-02-03", "2023-05-05", "2023-06-06", "n/a"]
        lines = [
            line(line_id, "70", -10, day) for line_id, day in enumerate(days, start=1)
        ]
        tables = {**WORKED_EXAMPLE, "forecast_sheet": [], "journal_lines": lines}
        data_dir = write_input_tables(
            tmp_path / name, **tables, journal_changes=changes
        )
        totals_df = ledger_incremental_refresh(spark, data_dir, str(store.root))
        return collect_sorted_rows(totals_df, "month", "version", "rewritten")

    assert not any(rewritten for *_, rewritten in refresh("none"))
    june_mtimes = get_parquet_mtimes(store.root / "ledger_by_month/period=2023-06")

    # The only budget line also has ID 1.
    changes = [
        make_change(1, "update", 1, day=1, date="2024-03-01"),
        make_change(2, "delete", 4, day=1),
    ]
    expected = [
        (date(2023, 5, 1), "Actuals", False),
        (date(2023, 6, 1), "Actuals", False),
        (date(2024, 1, 1), "Budget", False),
        (date(2024, 2, 1), "Budget", True),
        (date(2024, 3, 1), "Actuals", True),
    ]
    assert refresh("moved", *changes) == expected
    remaining = refresh("emptied", make_change(3, "delete", 2, day=1))
    assert remaining == [(month, version, False) for month, version, _ in expected[1:]]
    assert june_mtimes and june_mtimes == get_parquet_mtimes(
        store.root / "ledger_by_month/period=2023-06"
    )


def count_stored_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("journal_rows", [1000, 10_000])
def test_upsert_writes_only_changed_rows_and_is_idempotent(
    spark, tmp_path, store, journal_rows
):
    lines = [line(line_id, "60", 1) for line_id in range(journal_rows)]
    changes = [
        make_change(n, "update", n * journal_rows // 10, day=1) for n in range(10)
    ]
    data_dir = write_input_tables(
        tmp_path / "books", journal_lines=lines, journal_changes=changes
    )
    StoredJournal.open(store, LedgerDataset(spark, data_dir).journal)
    initial_mtimes = get_parquet_mtimes(store.root)

    for _ in range(2):
        assert journal_upsert(spark, data_dir, str(store.root)).count() == journal_rows
        assert initial_mtimes.items() <= get_parquet_mtimes(store.root).items()
        assert (
            count_stored_rows(get_parquet_mtimes(store.root).keys() - initial_mtimes)
            == 10
        )


def test_ledger_update_prunes_partitions_and_replay_adds_no_rows(
    spark, tmp_path, store
):
    lines = [line(1, "70", -10, "2023-05-05"), line(2, "70", -10, "2023-06-06")]
    changes = [make_change(1, "update", 1, day=1, date="2023-07-07")]
    dataset = LedgerDataset(
        spark,
        write_input_tables(
            tmp_path / "a", journal_lines=lines, journal_changes=changes
        ),
    )
    ledger = MonthlyLedger(store, dataset.mapping)
    ledger.load(dataset.journal, dataset.plans())
    june_files = get_parquet_mtimes(store.root / "ledger_by_month/period=2023-06")
    for file in june_files:
        file.write_text("damaged for the test, so that reading it would fail")

    for expected_periods in (["2023-05", "2023-07"], ["2023-07"]):
        assert (
            ledger.apply(get_latest_line_states(dataset.changes, dataset.accounts))
            == expected_periods
        )
        assert (
            count_stored_rows(get_parquet_mtimes(store.root).keys() - june_files)
            == 1 + 2 + 1
        )


def count_shuffles_after_scans(plan: str, column: str) -> list[int]:
    """Count the shuffles downstream of each scan of `column` in a physical plan string."""
    path, counts = [], []
    for plan_line in plan.splitlines():
        node = plan_line.lstrip(" :+-")
        depth = len(plan_line) - len(node)
        path = [*(entry for entry in path if entry[0] < depth), (depth, node)]
        if node.startswith("FileScan") and f"{column}#" in node:
            counts.append(sum(ancestor.startswith("Exchange") for _, ancestor in path))
    return counts


@pytest.mark.parametrize("write", [0, 1], ids=["load", "rewrite"])
def test_ledger_write_shuffles_each_row_once(
    spark, tmp_path, store, monkeypatch, capsys, write
):
    # Set a threshold that allows broadcasting the mapping but not the changed IDs.
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT", 5000)
    lines = [line(line_id, "70", -10, "2024-02-03") for line_id in range(1000)] * 2
    changes = [
        make_change(n, "update", n, day=1, date="2024-03-01") for n in range(1, 1000, 2)
    ]
    tables = {**WORKED_EXAMPLE, "journal_lines": lines, "journal_changes": changes}
    data_dir = write_input_tables(tmp_path / "books", **tables)
    physical_plans = []
    original_overwrite = store._overwrite

    def explain_and_overwrite(table, df, *args):
        if table == "ledger_by_month":
            df.explain()
            physical_plans.append(capsys.readouterr().out)
        original_overwrite(table, df, *args)

    monkeypatch.setattr(store, "_overwrite", explain_and_overwrite)
    dataset = LedgerDataset(spark, data_dir)
    ledger = MonthlyLedger(store, dataset.mapping)
    ledger.load(dataset.journal, dataset.plans())
    rewritten_periods = ledger.apply(
        get_latest_line_states(dataset.changes, dataset.accounts)
    )

    assert_matches_sql(
        ledger.totals(rewritten_periods), SPECS["ledger_incremental_refresh"], data_dir
    )
    assert set(count_shuffles_after_scans(physical_plans[write], "debit")) == {1}


def test_heavily_duplicated_line_is_deduplicated_before_shuffle(
    spark, tmp_path, store, monkeypatch
):
    lines = [line(line_id, "70", -10) for line_id in range(100)] + [
        line(7, "70", -10)
    ] * 30_000
    dataset = LedgerDataset(
        spark, write_input_tables(tmp_path / "books", journal_lines=lines)
    )
    shuffled_row_counts = []
    original_arranged = monthly_ledger._arranged

    def count_and_arrange(df, size):
        shuffled_row_counts.append(df.count())
        return original_arranged(df, size)

    monkeypatch.setattr(monthly_ledger, "_arranged", count_and_arrange)
    ledger = MonthlyLedger(store, dataset.mapping)
    ledger.load(dataset.journal, dataset.plans())
    assert shuffled_row_counts == [100]
    assert_rows(ledger.read().select("id"), [(str(line_id),) for line_id in range(100)])


def test_ledger_load_and_update_each_take_three_scans(spark, tmp_path, store):
    lines = [
        line(line_id, "70", -10, f"2024-0{line_id % 2 + 1}-03")
        for line_id in range(5000)
    ]
    changes = [
        make_change(1, "update", 0, day=1, date="2024-02-04"),
        make_change(2, "update", 4999, day=1, date="2024-01-04"),
    ]
    dataset = LedgerDataset(
        spark,
        write_input_tables(
            tmp_path / "a", journal_lines=lines, journal_changes=changes
        ),
    )
    ledger = MonthlyLedger(store, dataset.mapping)
    states_df = get_latest_line_states(dataset.changes, dataset.accounts)

    # One scan counts the lines, one writes them, and one is for the line-to-partition index.
    assert (
        count_rows_read(spark, lambda: ledger.load(dataset.journal, dataset.plans()))
        // len(lines)
        == 3
    )
    assert count_rows_read(spark, lambda: ledger.apply(states_df)) // len(lines) == 3


def test_partitions_stay_balanced_with_skewed_month_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(monthly_ledger, "LINES_PER_TASK", 5000)
    lines_df = spark.range(150_000).selectExpr("least(id, 100001) AS id")
    dated_df = lines_df.selectExpr(
        "id", "if(id % 2 = 0, '2024-01', '2023-0' || id % 10) AS period"
    )

    deduplicated_df = monthly_ledger._deduplicate_lines(
        dated_df, *monthly_ledger._get_partition_stats(dated_df)
    )

    partition_sizes = [
        count
        for _, count in deduplicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_002
    assert len(partition_sizes) >= 20
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / len(partition_sizes)


def test_ledger_handles_null_keys_duplicates_and_null_timestamps(
    spark, tmp_path, store
):
    def apply_changes(name: str, *changes: dict) -> list[str]:
        feed = LedgerDataset(
            spark, write_input_tables(tmp_path / name, journal_changes=changes)
        )
        return ledger.apply(get_latest_line_states(feed.changes, feed.accounts))

    lines = [
        *[line(None, None, 1, "2023-05-05"), line(1, "70", None, None)] * 2,
        *[
            line(None, "", 2, "2023-05-06"),
            line(2, "70", 3, "2023-06-06"),
            line(2, "70", 4, ""),
        ],
    ]
    dataset = LedgerDataset(
        spark, write_input_tables(tmp_path / "books", journal_lines=lines)
    )
    ledger = MonthlyLedger(store, dataset.mapping)
    ledger.load(dataset.journal, dataset.plans())
    null_ts_change = make_change(
        1, "update", 1, day=1, date="2023-05-07", balance=5, changed_at=None
    )
    null_id_change = make_change(None, "update", 1, day=9, date="2023-07-07", balance=6)

    assert apply_changes("none") == []
    assert apply_changes(
        "untimed", null_ts_change, make_change(2, "delete", None, day=1)
    ) == ["2023-05", "undated"]
    assert apply_changes("deleted", *[make_change(3, "delete", 2, day=1)] * 2) == [
        "2023-06",
        "undated",
    ]
    assert apply_changes("unnumbered", null_id_change) == ["2023-05", "2023-07"]
    assert (
        apply_changes(
            "late",
            null_ts_change,
            make_change(4, "delete", 1, day=8),
            make_change(5, None, 9, day=1),
        )
        == []
    )
    assert_rows(
        ledger.read().select("id", "period", "balance"),
        [(None, "2023-05", -1), (None, "2023-05", -2), ("1", "2023-07", -6)],
    )
