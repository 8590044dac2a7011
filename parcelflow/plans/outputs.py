"""Writing a job's result in place of the last one and handing back exactly what was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.sources import published as P


def written(df: DataFrame, name: str) -> DataFrame:
    """Replace the published table ``name`` by ``df`` and return the rows read back from it."""
    P.publish(df, name)
    return P.published(df.sparkSession, name, df.schema)


def written_csv(df: DataFrame, name: str) -> DataFrame:
    """Replace the published CSV export ``name`` by ``df`` and return the rows read back from it."""
    P.publish(df, name, as_csv=True)
    return P.published(df.sparkSession, name, df.schema, as_csv=True)


def written_view(df: DataFrame, name: str, view: str) -> DataFrame:
    """Replace the published table ``name`` and make it readable in SQL as ``view``."""
    out = written(df, name)
    P.register(df.sparkSession, name, view)
    return out


def content_columns(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for equal bags of rows: their number and sums of two hashes of each row."""
    row = [F.col(f"`{c}`") for c in df.columns]
    missing = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in row))  # hashes skip NULLs
    halves = [F.sum(F.xxhash64(F.lit(k), missing, *row).cast("decimal(28,0)")).alias(f"hash_{k}") for k in (1, 2)]
    return [F.count(F.lit(1)).alias("row_count"), *halves]


def content(df: DataFrame) -> DataFrame:
    """One row of ``content_columns``."""
    return df.agg(*content_columns(df))
