"""Detect input rows that would fail a refresh, be double-counted, or get no date or labels."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ledgerloom.books import LedgerDataset
from ledgerloom.functions.codes import is_invalid_code
from ledgerloom.functions.dates import parse_date
from ledgerloom.ledger.actuals import BAD_CODE
from ledgerloom.mapping.dimension import (
    BAD_NUMBER,
    DUPLICATE_NUMBER,
    find_rejected_rows,
)
from ledgerloom.operators.lookup import lookup
from ledgerloom.storage.quarantine import QUARANTINE
from ledgerloom.storage.store import TableStore

_DUPLICATE_ID_RULE = "journal_repeated_id"
_UNKNOWN_NUMBER_RULES = {
    "budget_sheet": "budget_unknown_number",
    "forecast_sheet": "forecast_unknown_number",
}


def validate(dataset: LedgerDataset, store: TableStore) -> DataFrame:
    """Per rule, the rows checked and failed. The failures go to `quarantine/validation`.

    There each is a `rule_name`, the `row` as JSON, and the number of input rows it stands for.
    """
    line_rules = {
        "journal_bad_date": parse_date("date").isNull(),
        "journal_no_code": isnull("account_code"),
        BAD_CODE: is_invalid_code(),
        "journal_no_balance": isnull("balance"),
        "journal_balance_mismatch": expr("balance != nvl(debit, 0) - nvl(credit, 0)"),
    }
    journal = dataset.journal
    account_map = dataset.table("account_map")
    failed_rules = array(
        *[when(condition, rule) for rule, condition in line_rules.items()]
    )
    invalid_lines = journal.withColumn("rule_name", explode(failed_rules)).dropna(
        subset="rule_name"
    )
    failures = [
        _to_quarantine_rows(
            find_rejected_rows(account_map).withColumnRenamed("reason", "rule_name"),
            account_map,
        ),
        _to_quarantine_rows(invalid_lines, journal),
        _find_duplicate_lines(journal),
    ]
    mapped_numbers = dataset.mapping.select("account_number")
    for table, rule in _UNKNOWN_NUMBER_RULES.items():
        unmatched = lookup(
            dataset.table(table), mapped_numbers, "account_number", "anti"
        )
        failures.append(
            _to_quarantine_rows(
                unmatched.withColumn("rule_name", lit(rule)), dataset.table(table)
            )
        )
    quarantined = store.section(QUARANTINE).replace(
        "validation", reduce(DataFrame.union, failures)
    )

    rules_by_table = {
        "account_map": [BAD_NUMBER, DUPLICATE_NUMBER],
        "journal_lines": [_DUPLICATE_ID_RULE, *line_rules],
        **{table: [rule] for table, rule in _UNKNOWN_NUMBER_RULES.items()},
    }
    checked_counts = [
        dataset.table(table)
        .agg(count("*").alias("checked_rows"))
        .withColumn("rule_name", explode(lit(rule_names)))
        for table, rule_names in rules_by_table.items()
    ]
    failed_counts = quarantined.groupBy("rule_name").agg(
        F.sum("row_count").alias("failed_rows")
    )
    return (
        reduce(DataFrame.union, checked_counts)
        .join(failed_counts, "rule_name", "left")
        .fillna(0)
    )


def _to_quarantine_rows(
    failed_df: DataFrame, source_df: DataFrame, row_count: str = "1L"
) -> DataFrame:
    row_json = to_json(struct(*source_df.columns)).alias("row")
    return failed_df.select("rule_name", row_json, expr(row_count).alias("row_count"))


def _find_duplicate_lines(journal: DataFrame) -> DataFrame:
    """Return one quarantine row per duplicated line, with `row_count` n - 1 for n occurrences."""
    duplicate_ids = journal.groupBy("id").count().filter("count > 1")
    duplicates = lookup(journal, duplicate_ids, "id").withColumn(
        "rule_name", lit(_DUPLICATE_ID_RULE)
    )
    return _to_quarantine_rows(duplicates, journal, row_count="count - 1").distinct()
