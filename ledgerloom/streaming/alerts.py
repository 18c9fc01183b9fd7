"""Alerts on cost categories that have exceeded their monthly budget."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.books import LedgerDataset
from ledgerloom.functions.dates import month_of
from ledgerloom.functions.labels import is_dated_in_statement
from ledgerloom.functions.money import ratio, total
from ledgerloom.ledger.actuals import classify_actuals
from ledgerloom.ledger.statements import get_report_rows
from ledgerloom.plans.sheets import label_cells
from ledgerloom.schemas import BUDGET, PROFIT_AND_LOSS, TOTAL
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.store import TableStore
from ledgerloom.streaming.job import SMALL_STATE_SETTINGS, StreamJob

_ALERTS_SCHEMA = {
    "category": "string",
    "month": "date",
    **dict.fromkeys(("budget", "actual", "overrun"), TOTAL),
    "used_ratio": "double",
}


class BudgetAlerts(StreamJob):
    """Maintains a table of open alerts, removing an alert if later credits offset the overrun.

    The state is one running total per category and month, so each batch can recheck every total.
    """

    name = "budget_alerts"
    reads = "journal_lines"
    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, store: TableStore, books: LedgerDataset):
        super().__init__(store, books)
        budget_df = label_cells(books.plan_cells(BUDGET), self.mapping)
        self._cost_budget = materialize(
            _aggregate_monthly(budget_df, "budget").filter("budget < 0")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _aggregate_monthly(classify_actuals(stream_df, self.mapping), "actual")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        over_budget_df = self._cost_budget.join(batch_df, ["category", "month"]).filter(
            "actual < budget"
        )
        overrun_metrics = {
            "overrun": expr(f"CAST(budget - actual AS {TOTAL})"),
            "used_ratio": ratio("actual", "budget"),
        }
        self.store.replace(self.name, over_budget_df.withColumns(overrun_metrics))

    def read(self) -> DataFrame:
        return self.store.read_or_empty(self.name, _ALERTS_SCHEMA)


def _aggregate_monthly(df: DataFrame, output_col: str) -> DataFrame:
    report_df = get_report_rows(df, is_dated_in_statement(PROFIT_AND_LOSS))
    return report_df.groupBy("category", month_of()).agg(
        total("balance").alias(output_col)
    )
