"""Copying operational tables to the warehouse: export chosen columns, then fully reload.

``export_table`` reads a database table through JDBC in parallel slices of a numeric column, so
no single task (and never the driver) holds the table, and stages the chosen columns as CSV.
``full_refresh`` replaces a catalog table's contents with a staged export: it truncates and
reloads, never appends, so running it twice leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelflow.sources import files as IO


def read_jdbc_slices(
    spark: SparkSession,
    url: str,
    table: str,
    slice_column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict | None = None,
) -> DataFrame:
    """A database table read in ``slices`` parallel range queries over ``slice_column``."""
    return spark.read.jdbc(
        url,
        table,
        column=slice_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )


def export_table(source: DataFrame, columns: Sequence[str], path: str, mode: str = "errorifexists") -> int:
    """Stage the chosen columns of a table as CSV with header; returns the rows written."""
    chosen = source.select(*columns)
    IO.write_csv(chosen, path, mode=mode)
    return chosen.sparkSession.read.schema(IO.text_schema(chosen.schema)).options(**IO.CSV_READ_OPTIONS).csv(path).count()


def full_refresh(spark: SparkSession, staged_csv: str, table: str, schema: T.StructType) -> DataFrame:
    """Truncate ``table`` and reload it from a staged CSV export, cast to the table's types."""
    rows = IO.cast_text(IO.read_csv(spark, staged_csv, IO.text_schema(schema)), schema)
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)
