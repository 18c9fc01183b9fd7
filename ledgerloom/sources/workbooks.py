"""Read worksheets from multiple xlsx files into one DataFrame.

Workbooks are not splittable, so the unit of parallelism is the file. Each is decoded once into
string rows that include the sheet header; naming, casting and validation are column expressions.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, get, row_number, size

from ledgerloom.schemas import WORKBOOKS, to_ddl
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources import xlsx
from ledgerloom.sources.xlsx import HEADER_ROW
from ledgerloom.storage.paths import SharedPath

SHEET_ROWS = {
    "file_id": "bigint",
    "path": "string",
    "modified_at": "timestamp_ntz",
    "problem": "string",
    "row_no": "int",
    "header": "array<string>",
    "cells": "array<string>",
}

# Serialize the decoder with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the xlsx files under `folder` into the `workbooks` table schema.

    `path` is relative to the folder, and `file_id` is a hash of the path and modification time.
    """
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.xlsx"
    )
    return files.selectExpr(
        "shiftrightunsigned(xxhash64(path, modificationTime), 1) AS file_id",
        f"substring(path, {len(SharedPath(spark, folder).uri()) + 2}) AS path",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        " AS modified_at",
        "content",
    )


def sheet_rows(workbooks: DataFrame, sheet: str) -> DataFrame:
    """Return the non-empty rows of `sheet` in each workbook, with the SHEET_ROWS schema.

    `cells[i]` and `header[i]` map to column i + 1 and are null if empty. Every file emits a row
    for HEADER_ROW; if the file is unreadable or lacks the sheet, its `problem` holds the reason.
    """
    # Decoding costs far more per byte than reading, so the scan's input splits are too coarse.
    return (
        workbooks.select(*WORKBOOKS)
        .repartition(shuffle_partitions(workbooks.sparkSession), "file_id")
        .mapInArrow(partial(xlsx.decode_files, sheet=sheet), to_ddl(SHEET_ROWS))
    )


def drop_header_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("row_no") > HEADER_ROW)


def get_skipped_files(df: DataFrame) -> DataFrame:
    """Return the files that are unreadable or lack the sheet, with the reason."""
    return df.filter("problem IS NOT NULL").selectExpr(
        "file_id", "path", "problem AS reason"
    )


def explode_sheet_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its position and column header."""
    return (
        drop_header_rows(df)
        .selectExpr(
            "file_id", "row_no", "header", "posexplode(cells) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            "file_id",
            "row_no",
            "place + 1 AS column_no",
            "get(header, place) AS header",
            "value",
        )
    )


def preview_sheets(
    df: DataFrame, columns: dict[str, str], num_rows: int = 5
) -> DataFrame:
    """Return each sheet's first data rows as strings. `columns` maps headers to output names."""

    def get_first_value(header: str) -> Column:
        matching_cells = F.filter(
            "cells", lambda _, index: get("header", index) == header
        )
        return get(array_compact(matching_cells), 0)

    row_rank = row_number().over(Window.partitionBy("file_id").orderBy("row_no"))
    return (
        drop_header_rows(df)
        .withColumn("place", row_rank)
        .filter(col("place") <= num_rows)
        .select(
            "file_id",
            "row_no",
            "path",
            *[get_first_value(header).alias(name) for header, name in columns.items()],
            size(array_compact("cells")).alias("filled_cells"),
        )
    )
