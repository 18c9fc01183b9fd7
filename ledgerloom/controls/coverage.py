"""Mapping coverage checks for the journal and the plans."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collate,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    isnull,
    lit,
    trim,
    when,
)

from ledgerloom.functions.codes import (
    PREFIX_DEPTHS,
    code_stem,
    is_invalid_code,
    prefix_number,
)
from ledgerloom.functions.labels import in_statement
from ledgerloom.functions.money import total
from ledgerloom.mapping.labelling import label_by_prefix
from ledgerloom.operators.lookup import lookup
from ledgerloom.plans.sheets import build_period_cells_sql
from ledgerloom.schemas import LABELS, TOTAL


def find_unmapped_accounts(actuals: DataFrame) -> DataFrame:
    """Return account codes not mapped to any of the four statements, with reasons and totals."""
    reason = (
        when(isnull("account_code"), "no_code")
        .when(is_invalid_code(), "bad_code")
        .when(col("statement") == "", "no_statement")
        .otherwise("other_statement")
    )
    return (
        actuals.filter(~in_statement())
        .groupBy("account_code", reason.alias("reason"), "statement")
        .agg(
            count("*").alias("line_count"),
            total("balance").alias("amount"),
            total(F.abs("balance")).alias("gross_amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_dropped_plan_lines(
    sheets: Mapping[str, DataFrame], mapping: DataFrame
) -> DataFrame:
    """Return plan account numbers with no statement, suggesting the longest prefix that has one."""
    sheet_totals = [
        sheet.selectExpr(
            "account_number",
            f"""aggregate({build_period_cells_sql(sheet)}, CAST(0 AS {TOTAL}),
                (amount, cell) -> CAST(amount + nvl(cell.balance, 0) AS {TOTAL})) AS amount""",
        ).withColumn("version", lit(version))
        for version, sheet in sheets.items()
    ]
    mapped = mapping.selectExpr(
        "account_number", "statement IS NOT NULL AS has_statement"
    )
    reason = """CASE WHEN account_number IS NULL THEN 'no_number'
                     WHEN has_statement IS NULL THEN 'no_match' ELSE 'no_statement' END"""
    dropped = (
        reduce(DataFrame.union, sheet_totals)
        .groupBy("version", "account_number")
        .agg(count("*").alias("sheet_rows"), total("amount").alias("amount"))
        .transform(lookup, mapped, "account_number", "left")
        .filter("has_statement IS NOT TRUE")
        .selectExpr(
            "version", "account_number", f"{reason} AS reason", "sheet_rows", "amount"
        )
    )
    prefixes = """if(account_number >= 10,
                     transform(sequence(1, length(account_number) - 1),
                               digits -> bigint(left(account_number, digits))), NULL)"""
    return (
        dropped.withColumn("prefix", explode_outer(expr(prefixes)))
        .transform(
            lookup,
            mapped.withColumnRenamed("account_number", "prefix"),
            "prefix",
            "left",
        )
        .groupBy(*dropped.columns)
        .agg(expr("max(prefix) FILTER (WHERE has_statement)").alias("suggested_number"))
    )


def count_mapping_usage(
    journal: DataFrame, sheets: Mapping[str, DataFrame], mapping: DataFrame
) -> DataFrame:
    """Count the journal lines each mapping row matches and labels, and the plan rows using it."""
    # Pre-aggregate by stem: it determines the labels, and there are only about 100,000 values.
    stem_counts = journal.groupBy(code_stem().alias("account_code")).count()
    # Replace label values with account numbers to trace each label to its mapping row.
    label_sources = mapping.selectExpr(
        "account_number",
        *[f"nvl2({label}, account_number, NULL) AS {label}" for label in LABELS],
    )
    prefixes = array(*[prefix_number("account_code", depth) for depth in PREFIX_DEPTHS])
    journal_usage = (
        label_by_prefix(stem_counts, label_sources, default="NULL")
        .withColumn("account_number", explode(array_distinct(prefixes)))
        .groupBy("account_number")
        .agg(
            F.sum("count").alias("matched_lines"),
            *[
                expr(
                    f"sum(count) FILTER (WHERE {label} = account_number) AS {label}_lines"
                )
                for label in LABELS
            ],
        )
    )
    plan_accounts = reduce(
        DataFrame.union, [sheet.select("account_number") for sheet in sheets.values()]
    )
    plan_usage = plan_accounts.groupBy("account_number").agg(
        count("*").alias("plan_rows")
    )
    return (
        mapping.select("account_number")
        .join(journal_usage, "account_number", "left")
        .join(plan_usage, "account_number", "left")
        .fillna(0)
    )


def find_plan_label_conflicts(plans: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return plan accounts whose exact-match labels differ from actuals' prefix-match labels."""
    plan_totals = (
        plans.filter("statement IS NOT NULL")
        .groupBy(
            "version",
            "account_code",
            col("statement").alias("plan_statement"),
            expr("nvl(category, '')").alias("plan_category"),
        )
        .agg(count("*").alias("cell_count"), total("balance").alias("amount"))
    )
    return (
        label_by_prefix(plan_totals, mapping, ["statement", "category"])
        .filter("plan_statement != statement OR plan_category != category")
        .selectExpr(
            "version",
            "account_code",
            "plan_statement",
            "plan_category",
            "statement AS actual_statement",
            "category AS actual_category",
            "cell_count",
            "amount",
        )
    )


def find_label_variants(ledger: DataFrame) -> DataFrame:
    """Return labels that differ from a more common one only in case, accents or surrounding spaces.

    Reports match labels exactly, so a variant splits a total or is left out of its statement.
    """
    label_columns = ["statement", "category", "sub_category"]
    spellings = (
        ledger.groupBy(*label_columns)
        .agg(count("*").alias("rows"), F.sum(F.abs("balance")).alias("gross"))
        .unpivot(["rows", "gross"], label_columns, "label", "spelling")
        .filter("trim(spelling) != ''")
        .groupBy("label", "spelling")
        .agg(F.sum("rows").alias("row_count"), total("gross").alias("gross_amount"))
    )
    variant_window = Window.partitionBy(
        "label", collate(trim("spelling"), "UNICODE_CI_AI")
    )
    most_common = first("spelling").over(
        variant_window.orderBy(desc("row_count"), "spelling")
    )
    return spellings.withColumn("usual_spelling", most_common).filter(
        "spelling != usual_spelling"
    )
