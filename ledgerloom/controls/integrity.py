"""Integrity checks that detect an incomplete, stale or malformed journal extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, translate, when

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import total
from ledgerloom.operators.cumulative import add_cumulative_measures, running_max
from ledgerloom.sources.erp import with_account
from ledgerloom.storage.scratch import materialize


def find_numbering_gaps(journal: DataFrame) -> DataFrame:
    """Return gaps in the entry and line id sequences, caused by deleted or unextracted rows."""
    # Gaps and islands: each n emits +1 at n and -1 at n + 1, which cancel except at boundaries.
    boundaries = materialize(
        journal.selectExpr("stack(2, 'entry', move_id, 'line', id) AS (series, number)")
        .distinct()
        .selectExpr(
            "series", "stack(2, number, 1, try_add(number, 1), -1) AS (number, step)"
        )
        .groupBy("series", "number")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    gap_start = running_max(expr("if(step < 0, number, NULL)"))
    return (
        add_cumulative_measures(
            boundaries, by=["series"], order_by=["number"], first_missing=gap_start
        )
        .filter("step > 0 AND first_missing IS NOT NULL")
        .selectExpr("series", "first_missing", "number - 1 AS last_missing")
    )


def find_account_list_mismatches(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return mismatches between the journal and the ERP's account list, classified by `problem`.

    Lines are labelled by their own account code, so a stale one can map to the wrong statement.
    """
    journal_accounts = journal.groupBy(
        "account_id",
        col("account_code").alias("journal_code"),
        col("account_name").alias("journal_name"),
    ).agg(count("*").alias("line_count"), total(F.abs("balance")).alias("gross_amount"))
    problem = """CASE WHEN NOT account_found THEN 'unknown_account'
                      WHEN journal_code IS DISTINCT FROM account_code THEN 'other_code'
                      WHEN journal_name IS DISTINCT FROM account_name THEN 'other_name' END"""
    mismatches = (
        with_account(journal_accounts.filter("account_id IS NOT NULL"), accounts)
        .withColumn("problem", expr(problem))
        .filter("problem IS NOT NULL")
        .drop("account_found")
    )
    unused_accounts = accounts.selectExpr(
        "id AS account_id",
        "name AS account_name",
        "code AS account_code",
        "'unused' AS problem",
    ).join(journal.select("account_id").distinct(), "account_id", "anti")
    return mismatches.unionByName(unused_accounts, allowMissingColumns=True).fillna(0)


def profile_date_formats(journal: DataFrame) -> DataFrame:
    """Profile journal date strings by pattern (digits masked as 9) and count unparseable values."""
    is_undated = parse_date("date").isNull()
    return journal.groupBy(translate("date", "012345678", "9" * 9).alias("shape")).agg(
        count("*").alias("line_count"),
        count_if(is_undated).alias("undated_lines"),
        total(F.abs("balance"), where=is_undated).alias("undated_amount"),
        F.min(when(is_undated, col("date"))).alias("undated_example"),
    )
