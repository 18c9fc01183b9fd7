"""Run one corpus job and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from ledgerloom.llm import queries
from ledgerloom.session import get_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="python -m ledgerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in getmembers(queries, isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument("data_dir", help="folder of the input tables")
            subparser.add_argument("output", help="new Parquet folder for the result")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
