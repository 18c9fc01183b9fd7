"""Test reports and controls on small datasets against manually calculated results."""

import json
from datetime import date, timedelta

import pytest

from ledgerloom.controls import queries as controls
from ledgerloom.ledger.queries import year_end_close
from ledgerloom.reports import queries as reports
from ledgerloom.schemas import CASH_FLOW
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import AS_OF, line, mapping_sheet, write_input_tables
from tests.support.worked_example import WORKED_EXAMPLE


@pytest.fixture
def books(tmp_path):
    def write_books(*lines: dict, **tables) -> str:
        tables = {
            "account_map": WORKED_EXAMPLE["account_map"],
            "journal_lines": lines,
            **tables,
        }
        return write_input_tables(tmp_path / "books", **tables)

    return write_books


def january(day: int) -> date:
    return date(2024, 1, day)


def make_january_line(
    day: int | None, line_id: int, code: str, balance, **overrides
) -> dict:
    return line(line_id, code, balance, day and str(january(day)), **overrides)


@pytest.mark.parametrize(
    "report, code, periods",
    [
        (reports.daily_cash_position, "51", (january(15) - date(224, 1, 15)).days + 1),
        (reports.debt_rollforward, "16", 1800 * 12 + 1),
        (reports.month_end_balance_sheet, "41", 1800 * 12 + 1),
        (reports.pnl_period_comparison, "70", 1800 * 12 + 1),
    ],
)
def test_mistyped_year_only_extends_date_range(spark, books, report, code, periods):
    assert (
        report(spark, books(line(1, code, 5, "0224-01-15"), line(2, code, 5))).count()
        == periods
    )


def test_daily_cash_position_has_no_date_gaps_in_october_1582(spark, books):
    data_dir = books(line(1, "51", 5, "1582-10-10"), line(2, "51", 5, "1582-10-25"))
    days = collect_sorted_rows(reports.daily_cash_position(spark, data_dir), "date")
    assert days == [(date(1582, 10, day),) for day in range(10, 26)]


def test_cash_projection_earns_interest_until_overdrawn(spark, books):
    forecast = [{"account_number": 51, "p_2025_07_01": 1201, "p_2025_09_01": -500}]
    lines = [
        line(1, "51", 900),
        line(2, "51", 100, None),
        line(3, "51", 77, "2025-07-01"),
    ]
    data_dir = books(*lines, forecast_sheet=forecast)
    assert collect_sorted_rows(reports.cash_projection(spark, data_dir, AS_OF)) == [
        ("Banques", date(2025, 7, 1), 1000, -1201, 1, -200, True),
        ("Banques", date(2025, 8, 1), -200, 0, -1, -201, True),
        ("Banques", date(2025, 9, 1), -201, 500, -1, 298, False),
    ]


@pytest.mark.parametrize(
    "report, code, sign",
    [(reports.receivables_ageing, "411", 1), (reports.payables_ageing, "401", -1)],
)
def test_ageing_applies_payments_to_oldest_charges_first(
    spark, books, report, code, sign
):
    amounts_by_age = {0: 999, 1: -75, 30: 10, 31: 20, 90: 30, 91: 40}
    lines = [
        line(age, code, sign * amounts_by_age[age], str(AS_OF - timedelta(age)))
        for age in amounts_by_age
    ]
    lines += [line(8, code, sign * 50, None), line(9, code, -sign, account_id=2)]
    assert collect_sorted_rows(report(spark, books(*lines), AS_OF)) == [
        (1, 75, 10, 20, 30, 15)
    ]


def test_payment_matching_allocates_payments_across_invoices(spark, books):
    invoices = [
        make_january_line(None, 9, "411", 100),
        make_january_line(5, 1, "411", 50),
        make_january_line(20, 2, "411", 70),
    ]
    payments = [
        make_january_line(10, 3, "411", -120),
        make_january_line(10, 3, "411", -120),
        make_january_line(12, 4, "411", -30),
    ]
    supplier_lines = [
        make_january_line(8, 5, "401", -10),
        make_january_line(6, 6, "401", 25),
    ]
    assert_rows(
        reports.payment_matching(spark, books(*invoices, *payments, *supplier_lines)),
        [
            ("customer", 1, 9, 3, None, january(10), 100, None),
            ("customer", 1, 1, 3, january(5), january(10), 20, 5),
            ("customer", 1, 1, 4, january(5), january(12), 30, 7),
            ("customer", 1, 2, None, january(20), None, 70, None),
            ("supplier", 1, 5, 6, january(8), january(6), 10, -2),
            ("supplier", 1, None, 6, None, january(6), 15, None),
        ],
    )


def test_reversal_matches_oldest_preceding_open_accrual(spark, books):
    balances = [250, -250, -250, 250, 100, 250, 250, -250]
    lines = [
        make_january_line(day, day, "408", balance)
        for day, balance in enumerate(balances, start=1)
    ]
    prepaid_lines = [
        make_january_line(None, 2, "486", 9),
        make_january_line(1, 1, "486", -9),
    ]
    data_dir = books(*lines, lines[1], subsidiary_lines=prepaid_lines)
    assert collect_sorted_rows(controls.accrual_reversals(spark, data_dir)) == [
        ("journal_lines", 2, 1, january(2), -250, 4, january(4), 2),
        ("journal_lines", 3, 1, january(3), -250, 6, january(6), 3),
        ("journal_lines", 8, 1, january(8), -250, None, None, None),
        ("subsidiary_lines", 2, 1, None, 9, 1, january(1), None),
    ]


def test_rerunning_year_end_close_overwrites_closing_entries(spark, books, store):
    year_end_close(
        spark, books(line(1, "51", 999, "2022-01-01")), str(store.root), AS_OF
    )
    sales = [line(1, "70", -100, "2022-03-01"), line(2, "70", -10, None)]
    sales.append(line(3, "70", -7, "2025-01-01"))
    cash_lines = [
        line(4, "51", 30, "2022-05-01", account_id=2),
        line(5, "51", -30, account_id=2),
    ]
    year_end_close(
        spark, books(*sales, *cash_lines, line(6, "60", 110)), str(store.root), AS_OF
    )
    assert collect_sorted_rows(
        store.read("closing_entries"), "year", "entry_kind", "account_id", "amount"
    ) == [
        (2022, "carry", 2, 30),
        (2022, "clear", 1, 110),
        (2022, "result", None, -110),
        (2022, "retained", None, -110),
        (2023, "carry", 2, 30),
        (2023, "retained", None, -110),
        (2024, "clear", 1, -110),
        (2024, "result", None, 110),
    ]


def test_duplicate_postings_match_earlier_entries_within_three_days(spark, books):
    data_dir = books(
        make_january_line(10, 1, "60", 5, name="Loyer"),
        make_january_line(10, 2, "60", 5, name="Loyer", move_id=1),
        make_january_line(13, 3, "60", 5, name=" LOYER "),
        make_january_line(14, 4, "60", 5, name="loyer"),
        make_january_line(14, 5, "60", 6, name="loyer"),
        make_january_line(18, 6, "60", 5, name="loyer"),
    )
    duplicates_df = controls.duplicate_postings(spark, data_dir)
    assert collect_sorted_rows(duplicates_df, "id", "original_id", "twin_count") == [
        (3, 1, 2),
        (4, 3, 1),
    ]


def test_audit_sample_selects_lines_containing_sampling_points(spark, books):
    lines = [
        line(line_id, "60", amount)
        for line_id, amount in enumerate([12_499, 1, 24_999, -50_001, 0, 7])
    ]
    sample_df = controls.audit_sample(spark, books(*lines, lines[0]))
    assert collect_sorted_rows(sample_df, "id", "cumulative_amount", "hits") == [
        (1, 12_500, 1),
        (3, 87_500, 3),
    ]


@pytest.mark.parametrize(
    "other_accounts", [0, 1000], ids=["busy account", "ordinary account"]
)
def test_outliers_are_more_than_ten_mads_above_median(spark, books, other_accounts):
    lines = [
        line(line_id, "60", amount)
        for line_id, amount in enumerate([*range(1, 19), 60, -61])
    ]
    lines += [line(n, "60", 1, account_id=n) for n in range(100, 100 + other_accounts)]
    outliers_df = controls.posting_outliers(spark, books(*lines * 2))
    assert collect_sorted_rows(outliers_df) == [(19, 1, -61, 10, 5, 10.2)]


def test_finds_gaps_in_entry_and_line_numbering(spark, books):
    lines = [
        line(line_id, "60", 1, move_id=entry_id)
        for line_id, entry_id in [(1, 7), (2, 7), (6, 9)]
    ]
    gaps_df = controls.numbering_gaps(spark, books(*lines))
    assert collect_sorted_rows(gaps_df) == [("entry", 8, 8), ("line", 3, 5)]


def test_finds_each_type_of_account_list_mismatch(spark, books):
    accounts = [
        {"id": account_id, "name": "Banque", "code": "51"} for account_id in range(4)
    ]
    referenced_accounts = [
        (0, "51", "Banque"),
        (1, "52", "Banque"),
        (2, "51", "Caisse"),
        (9, "51", "Banque"),
    ]
    lines = [
        line(n, code, -3, account_id=n, account_name=name)
        for n, code, name in referenced_accounts
    ]
    mismatches_df = controls.account_list_mismatches(
        spark, books(*lines, erp_accounts=accounts)
    )
    assert collect_sorted_rows(
        mismatches_df, "account_id", "problem", "gross_amount"
    ) == [
        (1, "other_code", 3),
        (2, "other_name", 3),
        (3, "unused", 0),
        (9, "unknown_account", 3),
    ]


def test_less_frequent_spelling_is_reported_as_label_variant(spark, books):
    sheet = mapping_sheet((51, CASH_FLOW), (53, "tresorerie "))
    data_dir = books(
        line(1, "51", 1), line(2, "51", 1), line(3, "53", -8), account_map=sheet
    )
    expected = [("statement", "tresorerie ", 1, 8, CASH_FLOW)]
    assert collect_sorted_rows(controls.label_variants(spark, data_dir)) == expected


def test_validation_quarantines_invalid_rows_per_failed_rule(spark, books, store):
    lines = [
        *[line(1, "60", 5, debit=5)] * 3,
        line(2, "6X", 0, "n/a"),
        line(3, None, 4, debit=5),
    ]
    controls.input_validation(spark, books(*lines), str(store.root))
    quarantined_rows = collect_sorted_rows(store.read("quarantine/validation"))
    assert [
        (rule, json.loads(row)["id"], count) for rule, row, count in quarantined_rows
    ] == [
        ("journal_bad_code", 2, 1),
        ("journal_bad_date", 2, 1),
        ("journal_balance_mismatch", 3, 1),
        ("journal_no_code", 3, 1),
        ("journal_repeated_id", 1, 2),
    ]
