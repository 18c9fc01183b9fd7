"""Access to a data directory's input tables and the base DataFrames that most jobs use."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger.actuals import classify_actuals
from ledgerloom.ledger.statements import build_ledger
from ledgerloom.mapping.dimension import load_dimension
from ledgerloom.mapping.history import build_history
from ledgerloom.plans.sheets import label_cells, unpivot_periods
from ledgerloom.schemas import BUDGET, FORECAST
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.workbooks import read_workbook_folder
from ledgerloom.storage.paths import SharedPath

PLAN_SHEETS = {FORECAST: "forecast_sheet", BUDGET: "budget_sheet"}


class LedgerDataset:
    """Lazy access to a data directory. Only the tables that a job reads need to exist.

    A table passed by keyword, such as `journal_lines=read_journal_csv(...)`, overrides the one
    in the directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._given = overrides
        self._tables = dict(overrides)

    def table(self, name: str) -> DataFrame:
        """Return an input table, read with its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def as_delivered(self, name: str) -> DataFrame:
        """Return an input table with its source schema instead of the declared one."""
        if name in self._given or name in PLAN_SHEETS.values():
            return self.table(name)
        return self.spark.read.parquet(table_path(self.data_dir, name))

    def location(self, name: str) -> str | None:
        """Return an input table's path, or None if it was passed in as a DataFrame."""
        return None if name in self._given else table_path(self.data_dir, name)

    @property
    def journal(self) -> DataFrame:
        return self.table("journal_lines")

    @property
    def changes(self) -> DataFrame:
        return self.table("journal_changes")

    @property
    def accounts(self) -> DataFrame:
        return self.table("erp_accounts")

    @property
    def exports(self) -> DataFrame:
        return self.table("erp_exports")

    @property
    def workbook_location(self) -> str:
        """The path of the `workbooks` table if it exists, else the data directory (xlsx files)."""
        path = table_path(self.data_dir, "workbooks")
        return path if SharedPath(self.spark, path).exists() else self.data_dir

    @property
    def workbooks(self) -> DataFrame:
        if "workbooks" in self._given or self.workbook_location != self.data_dir:
            return self.table("workbooks")
        return read_workbook_folder(self.spark, self.data_dir)

    @property
    def sheets(self) -> dict[str, DataFrame]:
        """The wide-format plan sheets, keyed by version."""
        return {version: self.table(name) for version, name in PLAN_SHEETS.items()}

    @cached_property
    def mapping(self) -> DataFrame:
        """The mapping dimension, with one row of labels per account number or prefix."""
        return load_dimension(self.table("account_map"))

    @cached_property
    def mapping_history(self) -> DataFrame:
        return build_history(self.mapping, self.table("map_edits"))

    @cached_property
    def actuals(self) -> DataFrame:
        """Labelled journal with parsed dates and negated balances. Keeps `move_id`, `write_date`."""
        return classify_actuals(self.journal, self.mapping)

    def plan_cells(self, *versions: str) -> DataFrame:
        """Return the unpivoted, unlabelled cells of the given plan versions (default: both)."""
        cell_dfs = [
            unpivot_periods(self.table(PLAN_SHEETS[version]), version)
            for version in versions or PLAN_SHEETS
        ]
        return reduce(DataFrame.unionByName, cell_dfs)

    def plans(self, *versions: str) -> DataFrame:
        """Return the labelled rows of the given plan versions (default: both)."""
        return label_cells(self.plan_cells(*versions), self.mapping)

    def ledger(self, *versions: str) -> DataFrame:
        """Return the union of the actuals and the given plan versions (default: both)."""
        return build_ledger(self.actuals, self.plans(*versions))
