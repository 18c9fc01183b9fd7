"""Command-line interface, with one subcommand per built-in query and streaming job."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import LedgerDataset
from ledgerloom.catalog import STREAM_JOBS, get_all_queries
from ledgerloom.errors import InputError
from ledgerloom.mapping.workbook import MAPPING_WORKSHEET
from ledgerloom.plans.workbooks import PLAN_WORKSHEET
from ledgerloom.refresh.inputs import Sources
from ledgerloom.refresh.publish import RefreshOptions
from ledgerloom.session import get_session
from ledgerloom.sources.tables import checked_reads
from ledgerloom.storage.database import Database
from ledgerloom.storage.store import TableStore
from ledgerloom.streaming.job import StreamJob, read_file_stream

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PROPERTIES_ARGUMENT = {
    "type": Path,
    "help": "file of key=value lines, such as user and password",
}
_TABLE_NAMES_ARGUMENT = {"nargs": "+", "default": [], "metavar": "TABLE=NAME"}

# argparse settings for each option that a command may accept, keyed by parameter name.
_OPTIONS = {
    "output": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
    "target": {
        "required": True,
        "help": "folder for the tables and reports that the job stores",
    },
    "strict": {"action": "store_true", "help": "stop if any input row is at fault"},
    "as_of": {**_DATE_ARGUMENT, "help": "day to report on (default: today)"},
    "sheet": {
        "default": PLAN_WORKSHEET,
        "help": "name of the worksheet (default: %(default)s)",
    },
    "workbook_dir": {"help": "folder of the mapping and plan workbooks"},
    "mapping_sheet": {
        "default": MAPPING_WORKSHEET,
        "help": "mapping worksheet (%(default)s)",
    },
    "export_dir": {
        "help": "take the journal and templates from the ERP exports in this folder"
    },
    "csv_dir": {"help": "take the journal from the CSV extracts in this folder"},
    "json_dir": {"help": "take the journal from the JSON extracts in this folder"},
    "erp_url": {
        "help": "take the journal and the templates from the database at this JDBC URL"
    },
    "erp_properties": _PROPERTIES_ARGUMENT,
    "erp_tables": {
        **_TABLE_NAMES_ARGUMENT,
        "help": "the ERP's names for journal_lines, account_templates",
    },
    "forecast_from": {
        **_DATE_ARGUMENT,
        "help": "leave earlier forecasts out of the statements",
    },
    "round_plans": {"action": "store_true", "help": "round plan amounts to cents"},
    "legacy_labels": {
        "action": "store_true",
        "help": "label actuals in the old spellings",
    },
    "jdbc_url": {"help": "JDBC URL of the reporting database"},
    "jdbc_properties": _PROPERTIES_ARGUMENT,
    "table_names": {
        **_TABLE_NAMES_ARGUMENT,
        "help": "other names for tables in the reporting database",
    },
    "arrivals": {"required": True, "help": "folder in which new Parquet files land"},
    "every": {"help": "keep running with a batch every so often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
}

_REFRESH_OPTIONS = [field.name for field in fields(RefreshOptions)]
_DATABASE_OPTIONS = ["jdbc_url", "jdbc_properties", "table_names"]
_FOLDER_OPTIONS = [field.name for field in fields(Sources) if field.name != "erp"]
_ERP_OPTIONS = ["erp_url", "erp_properties", "erp_tables"]
_STREAM_OPTIONS = ["target", "arrivals", "every", "files_per_batch"]

# Query parameters that are built from multiple CLI options.
_OPTION_GROUPS = {
    "options": _REFRESH_OPTIONS,
    "sources": [*_FOLDER_OPTIONS, *_ERP_OPTIONS],
    "database": _DATABASE_OPTIONS,
    "target_database": _DATABASE_OPTIONS,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = spark or get_session()
    try:
        with checked_reads():
            result = arguments.run(arguments.job, spark, arguments)
        if arguments.output is None:
            result.show(truncate=40)
        else:
            result.write.parquet(arguments.output)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerloom", description="Financial reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, runner: Callable, options: list[str]
    ) -> None:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for option in [*options, "output"]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
        subparser.set_defaults(job=job, run=runner)

    for name, query in get_all_queries().items():
        options = [
            option
            for param in _get_query_parameters(query)
            for option in _OPTION_GROUPS.get(param, [param])
        ]
        add_command(name, query, _run_query, options)
    for name, job in STREAM_JOBS.items():
        add_command(name, job, _run_stream, _STREAM_OPTIONS)
    return parser


def _get_query_parameters(query: Callable) -> list[str]:
    """Return a query's parameter names, excluding the session and the data directory."""
    return list(signature(query).parameters)[2:]


def _run_query(query: Callable, spark: SparkSession, arguments: Namespace) -> DataFrame:
    def get_option_values(options: list[str]) -> list:
        return [getattr(arguments, option) for option in options]

    def resolve_parameter(name: str):
        if name == "options":
            return RefreshOptions(*get_option_values(_REFRESH_OPTIONS))
        if name == "sources":
            return Sources(
                *get_option_values(_FOLDER_OPTIONS),
                _build_database(spark, *get_option_values(_ERP_OPTIONS)),
            )
        if name == "database" and not arguments.jdbc_url:
            raise InputError("This command needs --jdbc-url")
        if name in ("database", "target_database"):
            return _build_database(spark, *get_option_values(_DATABASE_OPTIONS))
        return getattr(arguments, name)

    return query(
        spark, arguments.data_dir, *map(resolve_parameter, _get_query_parameters(query))
    )


def _run_stream(
    kind: type[StreamJob], spark: SparkSession, arguments: Namespace
) -> DataFrame:
    job = kind(
        TableStore(spark, arguments.target), LedgerDataset(spark, arguments.data_dir)
    )
    input_stream = read_file_stream(
        spark, arguments.arrivals, job.reads, arguments.files_per_batch
    )
    job.start(input_stream, arguments.every).awaitTermination()
    return job.read()


def _build_database(
    spark: SparkSession,
    url: str | None,
    properties_path: Path | None,
    table_names: Sequence[str],
) -> Database | None:
    if not url:
        return None
    lines = (
        properties_path.read_text(encoding="utf-8").splitlines()
        if properties_path
        else []
    )
    return Database(
        spark, url, _parse_key_values(lines), _parse_key_values(table_names)
    )


def _parse_key_values(lines: Sequence[str]) -> dict[str, str]:
    pairs = [
        line.split("=", 1)
        for line in lines
        if line.strip() and not line.startswith("#")
    ]
    if any(len(pair) != 2 for pair in pairs):
        raise InputError(
            "Database properties and table names must have the form key=value"
        )
    return {key.strip(): value.strip() for key, value in pairs}
