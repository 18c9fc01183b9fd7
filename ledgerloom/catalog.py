"""Registry of built-in queries and streaming jobs, keyed by CLI command name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

from ledgerloom.streaming.alerts import BudgetAlerts
from ledgerloom.streaming.feed_monitor import FeedMonitor
from ledgerloom.streaming.statements import StatementRouter
from ledgerloom.streaming.totals import ChangeTotals, MonthlyTotals
from ledgerloom.streaming.workbooks import WorkbookIntake

AREAS = (
    "refresh",
    "ledger",
    "mapping",
    "plans",
    "sources",
    "changes",
    "controls",
    "reports",
    "models",
)

STREAM_JOBS = {
    "stream_statements": StatementRouter,
    "stream_monthly_totals": MonthlyTotals,
    "stream_change_totals": ChangeTotals,
    "stream_budget_alerts": BudgetAlerts,
    "stream_workbook_intake": WorkbookIntake,
    "stream_feed_monitor": FeedMonitor,
}


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = import_module(f"ledgerloom.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
