"""File sinks and readers at the edges of the jobs: text manifests and spreadsheet CSV.

Between jobs everything is Parquet; CSV and text appear only where people or other tools read
the output.  Outputs are folders of part files written in order, never one file funnelled
through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOM = "﻿"


def write_manifest(df: DataFrame, column: str, path: str, order=(), mode: str = "overwrite") -> bool:
    """Write one value of ``column`` per line, in ``order``.

    With ``mode="append"`` nothing is written when ``df`` has no rows.  Returns whether a write
    happened.
    """
    if mode == "append" and df.isEmpty():
        return False
    out = df.orderBy(*order) if order else df
    out.select(column).write.mode(mode).text(path)
    return True


def csv_options() -> dict[str, str]:
    """Spreadsheet CSV: RFC 4180 quoting, values written exactly (no trimming), empty strings
    quoted so they read back as empty text while nulls read back as null."""
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
        "encoding": "UTF-8",
    }


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", bom: bool = True, order=()) -> None:
    """Write a UTF-8 CSV folder with a header; with ``bom`` each part starts with U+FEFF."""
    out = df.orderBy(*order) if order else df
    if bom and out.columns:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**csv_options()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema; quoted values may
    span lines."""
    opts = csv_options()
    # Unquoted empty fields (how nulls are written) read back as null on their own; a null
    # marker that never occurs keeps quoted empty strings as empty text.
    opts.update({"multiLine": "true", "nullValue": "\u0001", "emptyValue": "", "mode": "FAILFAST"})
    return spark.read.schema(schema).options(**opts).csv(path)
