"""Match payments to the invoices they settle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, least, struct, when

from ledgerloom.functions.dates import parse_date
from ledgerloom.operators.cumulative import (
    add_cumulative_measures,
    group_sum,
    running_max,
    running_sum,
)
from ledgerloom.reports.accounts import CUSTOMER_ACCOUNTS, SUPPLIER_ACCOUNTS
from ledgerloom.schemas import MONEY, TOTAL
from ledgerloom.storage.scratch import materialize

_ACCOUNT_KEY = ["side", "account_id"]


def match_payments(journal: DataFrame) -> DataFrame:
    """Allocate each account's payments to its invoices in FIFO order, splitting as needed.

    Separate running totals for an account's invoices and payments map each line to an interval of
    cumulative amount. A segment begins at each interval start and at the end of either series, and
    belongs to one invoice, one payment, or one of each. This avoids joining invoices to payments
    or processing a whole account in a single task.
    """
    is_customer = col("account_code").startswith(CUSTOMER_ACCOUNTS)
    is_supplier = col("account_code").startswith(SUPPLIER_ACCOUNTS)
    valid_lines = journal.filter("account_id IS NOT NULL AND balance != 0")
    lines = valid_lines.filter(is_customer | is_supplier).select(
        when(is_customer, "customer").otherwise("supplier").alias("side"),
        "account_id",
        "id",
        parse_date("date").alias("date"),
        (is_customer == (col("balance") > 0)).alias("is_invoice"),
        F.abs("balance").alias("size"),
    )
    intervals = add_cumulative_measures(
        materialize(lines.distinct()),
        by=[*_ACCOUNT_KEY, "is_invoice"],
        order_by=["date", "id"],
        end=running_sum("size"),
        all=group_sum("size"),
    ).withColumn("end", col("end").cast(TOTAL))
    # `turn` breaks ties between boundaries at the same point: only the greatest emits the segment.
    boundaries = intervals.selectExpr(
        *_ACCOUNT_KEY,
        "is_invoice",
        "struct(end, id, date) AS line",
        "explode(if(end = all, array(end - size, end), array(end - size))) AS point",
    ).withColumn("turn", struct("point", "is_invoice"))
    segments = add_cumulative_measures(
        materialize(boundaries),
        by=_ACCOUNT_KEY,
        order_by=["point"],
        invoice=running_max(expr("if(is_invoice, line, NULL)")),
        payment=running_max(expr("if(is_invoice, NULL, line)")),
        last_turn=running_max("turn"),
    )

    def get_open_line(column: str) -> Column:
        return when(col(column)["end"] > col("point"), col(column))

    invoice = get_open_line("invoice")
    payment = get_open_line("payment")
    amount = (least(invoice["end"], payment["end"]) - col("point")).cast(MONEY)
    return segments.filter(
        (col("turn") == col("last_turn")) & amount.isNotNull()
    ).select(
        *_ACCOUNT_KEY,
        invoice["id"].alias("invoice_id"),
        payment["id"].alias("payment_id"),
        invoice["date"].alias("invoice_date"),
        payment["date"].alias("payment_date"),
        amount.alias("amount"),
        datediff(payment["date"], invoice["date"]).alias("days_to_pay"),
    )
