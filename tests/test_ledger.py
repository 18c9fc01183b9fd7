"""Tests for the labelling and ledger rules against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException

from ledgerloom.books import LedgerDataset
from ledgerloom.errors import SchemaError, RejectedRowsError
from ledgerloom.ledger.queries import (
    classified_actuals,
    forecast_cutoff,
    scenario_measures,
)
from ledgerloom.mapping.queries import load_dimension
from ledgerloom.plans.sheets import normalize_plan, round_plans, unpivot_periods
from ledgerloom.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    CUMULATIVE_DEBT,
    LABELS,
    PROFIT_AND_LOSS,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import line, mapping_sheet, write_input_tables

PNL = PROFIT_AND_LOSS
FIXED_COLUMNS = "id string, statement string, account_number bigint, description string"


def test_each_label_uses_longest_matching_prefix_that_defines_it(spark, worked_dir):
    assert collect_sorted_rows(
        classified_actuals(spark, worked_dir), "id", *LABELS, "balance"
    ) == [
        (1, PNL, "Achats", "Énergie", "Électricité", -100),
        (2, PNL, "Achats", "Fournitures", "Achats non stockés", -40),
        (3, PNL, "Ventes", "Services", "Ventes", 500),
        (4, CASH_FLOW, "Banques", "Comptes courants", "Banques", -500),
        (
            5,
            CUMULATIVE_DEBT,
            "Emprunts",
            "Plan de financement",
            "Emprunts et dettes",
            1000,
        ),
        (6, BALANCE_SHEET, "Clients", "", "Clients", 0),
        (7, PNL, "Charges financières", "Frais financiers", "Charges financières", -10),
        (8, PNL, "Maintenance", "Déficit", "Entretien", -25),
        (9, "", "", "", "", -5),
        (10, "", "", "", "", -7),
        (11, PNL, "Achats", "Fournitures", "Achats non stockés", -3),
    ]


def test_plans_use_exact_match_and_preserve_empty_cells(spark, worked_dir):
    plans_df = scenario_measures(spark, worked_dir).filter("version != 'Actuals'")
    assert collect_sorted_rows(
        plans_df, "name", "account_code", "statement", "budget", "actuals_forecast"
    ) == [
        ("00-Budget", "706000", PNL, None, None),
        ("00-Budget", "706000", PNL, 450, None),
        ("00-Forecast", "51", CASH_FLOW, None, 10),
        ("00-Forecast", "51", CASH_FLOW, None, 20),
        ("00-Forecast", "70", PNL, None, Decimal("480.125")),
        ("00-Forecast", "70", PNL, None, 520),
    ]


@pytest.mark.parametrize(
    "as_of, kept", [([date(2024, 1, 1)], 4), ([date(2024, 2, 1)], 2), ([], 0)]
)
def test_forecast_cutoff_is_inclusive_and_defaults_to_today(
    spark, worked_dir, as_of, kept
):
    row_counts = dict(
        forecast_cutoff(spark, worked_dir, *as_of).groupBy("version").count().collect()
    )
    assert (
        row_counts["Actuals"],
        row_counts["Budget"],
        row_counts.get("Forecast", 0),
    ) == (9, 2, kept)


def test_plan_amounts_round_half_to_even(spark):
    amounts = [
        (Decimal(amount),) for amount in ("-0.125", "0.375", "480.125", "480.1251")
    ]
    rounded_df = round_plans(spark.createDataFrame(amounts, "balance decimal(18,4)"))
    assert [float(row[0]) for row in collect_sorted_rows(rounded_df)] == [
        -0.12,
        0.38,
        480.12,
        480.13,
    ]
    assert collect_sorted_rows(round_plans(rounded_df), "rounding") == [(0,)] * 4


def test_rounding_largest_amount_does_not_overflow(spark):
    largest_amount_df = spark.createDataFrame(
        [(Decimal("-99999999999999.995"),)], "balance decimal(18,4)"
    )
    assert collect_sorted_rows(round_plans(largest_amount_df)) == [
        (-(10**14), Decimal("-0.005"))
    ]


def test_quarantines_invalid_and_duplicate_mapping_rows(spark, tmp_path, store):
    sheet = mapping_sheet(
        (625.9, "first", "kept?"), (None, "x"), (625, " "), (float("nan"), "x")
    )
    data_dir = write_input_tables(tmp_path, account_map=sheet)

    mapping_df = load_dimension(spark, data_dir, str(store.root))
    assert collect_sorted_rows(
        mapping_df, "account_number", "statement", "category"
    ) == [(625, " ", None)]
    assert collect_sorted_rows(
        store.read("quarantine/account_map"), "sheet_row", "reason", "overruled_by"
    ) == [
        (1, "map_repeated_number", 3),
        (2, "map_bad_number", None),
        (4, "map_bad_number", None),
    ]
    with pytest.raises(RejectedRowsError) as exc_info:
        load_dimension(spark, data_dir, strict=True)
    assert exc_info.value.failures == {"map_bad_number": 2, "map_repeated_number": 1}


def test_reports_invalid_account_codes(spark, tmp_path, store):
    codes = ["41A000", "41100A", "", None]
    data_dir = write_input_tables(
        tmp_path,
        journal_lines=[line(*id_and_code, 1) for id_and_code in enumerate(codes)],
    )
    assert classified_actuals(spark, data_dir, str(store.root)).count() == len(codes)
    assert collect_sorted_rows(
        store.read("quarantine/journal_lines"), "account_code"
    ) == [("",), ("41A000",)]
    with pytest.raises(RejectedRowsError, match="journal_bad_code"):
        classified_actuals(spark, data_dir, strict=True)


@pytest.mark.parametrize(
    "column", ["Total", "p_2024_02_30", "20240101", "p_2024_01_01_old"]
)
def test_unpivot_rejects_invalid_period_column_name(spark, column):
    sheet_df = spark.createDataFrame([], f"{FIXED_COLUMNS}, `{column}` double")
    with pytest.raises(SchemaError, match=column):
        unpivot_periods(sheet_df, "Budget")


def test_period_columns_accept_mixed_types_but_reject_non_numeric_values(
    spark, worked_dir
):
    def build_budget(cell: str):
        schema = f"{FIXED_COLUMNS}, `2024-03-01` string, p_2024_04_01 double"
        sheet_df = spark.createDataFrame([("a", None, 70, None, cell, 2.5)], schema)
        return normalize_plan(
            sheet_df, LedgerDataset(spark, worked_dir).mapping, "Budget"
        )

    assert collect_sorted_rows(build_budget("7"), "date", "balance", "category") == [
        (date(2024, 3, 1), 7, "Ventes"),
        (date(2024, 4, 1), 2.5, "Ventes"),
    ]
    with pytest.raises(NumberFormatException):
        build_budget("abc").collect()
