"""Read and validate input tables, each a `<table>.parquet` file or folder in one data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.errors import SchemaError

INPUT_TABLES = {
    "journal_lines": schemas.JOURNAL_LINES,
    "subsidiary_lines": schemas.JOURNAL_LINES,
    "journal_changes": schemas.JOURNAL_CHANGES,
    "erp_accounts": schemas.ERP_ACCOUNTS,
    "erp_exports": schemas.ERP_EXPORTS,
    "account_templates": schemas.ACCOUNT_TEMPLATES,
    "account_map": schemas.ACCOUNT_MAP,
    "map_edits": schemas.MAP_EDITS,
    "budget_sheet": schemas.PLAN_SHEET,
    "forecast_sheet": schemas.PLAN_SHEET,
    "workbooks": schemas.WORKBOOKS,
}

_schema_errors_cache: ContextVar[dict[str, dict[str, str]] | None] = ContextVar(
    "faults", default=None
)


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Plan sheets use inference to keep period columns."""
    schema = INPUT_TABLES[table]
    if (errors_by_table := _schema_errors_cache.get()) is not None:
        df = spark.read.parquet(table_path(data_dir, table))
        errors_by_table[table] = _find_schema_errors(df, schema)
        return df.drop(*errors_by_table[table], *_find_extra_columns(df, schema))
    reader = (
        spark.read
        if schema is schemas.PLAN_SHEET
        else spark.read.schema(schemas.to_ddl(schema))
    )
    return reader.parquet(table_path(data_dir, table))


@contextmanager
def checked_reads() -> Iterator[None]:
    """Raise SchemaError if a job in the block uses a column that is missing or of the wrong type.

    Unused tables and columns are ignored. Outside it, `read_table` reads missing columns as null.
    """
    errors_by_table: dict[str, dict[str, str]] = {}
    token = _schema_errors_cache.set(errors_by_table)
    try:
        yield
    except AnalysisException as exc:
        messages = [
            _format_schema_errors(table, errors)
            for table, errors in errors_by_table.items()
            if errors
        ]
        if messages and (exc.getCondition() or "").startswith("UNRESOLVED"):
            raise SchemaError("\n".join(messages)) from exc
        raise
    finally:
        _schema_errors_cache.reset(token)


def validate_schema(df: DataFrame, schema: dict[str, str], table: str) -> None:
    """Raise SchemaError listing any `schema` columns that are missing or mistyped in `df`."""
    if errors := _find_schema_errors(df, schema):
        raise SchemaError(_format_schema_errors(table, errors))


def _find_schema_errors(df: DataFrame, schema: dict[str, str]) -> dict[str, str]:
    actual_types = dict(df.dtypes)
    return {
        name: f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    }


def _find_extra_columns(df: DataFrame, schema: dict[str, str]) -> set[str]:
    return set() if schema is schemas.PLAN_SHEET else set(df.columns) - set(schema)


def _format_schema_errors(table: str, errors: dict[str, str]) -> str:
    return f"{table}: {'; '.join(errors.values())}"
