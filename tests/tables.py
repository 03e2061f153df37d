"""Small input tables written to a temporary folder, for jobs that read a tables folder."""

import datetime

from trackprep.sources.tables import SCHEMAS, table_path

T0 = datetime.datetime(2026, 1, 5, 12, 0, 0)


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


def media(name, content):
    return (name, len(content), T0, bytearray(content))
