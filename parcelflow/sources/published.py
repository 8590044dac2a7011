"""Published tables: outputs with a stable name whose content is replaced, extended or patched.

A table is a list of parts, each a folder of files that never changes once written. A log, itself a
small Parquet table, records which folder holds which part in each version. Writing puts new folders
beside the old ones and then adds one entry to the log, so readers see the old version or the new one,
never a mixture, and a reader of the old one can finish. A failed write leaves no trace in the log.
Old folders stay until someone clears them.

Tables live below ``parcelflow.output.dir``, or below the shared checkpoint folder without that setting.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.sources import files as IO
from parcelflow.sources.tables import shared_work_root

WHOLE = "whole"
_LOG = "version long, part string, folder string"
_PART = "_part"


def published_root(spark: SparkSession) -> str:
    named = spark.conf.get("parcelflow.output.dir", None)
    return named.rstrip("/") if named else f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_work_root(spark)).rstrip('/')}/parcelflow-published"


def _parts(spark: SparkSession, name: str, until: int | None = None) -> tuple[int, dict[str, str]]:
    """The latest version of a table, or the latest up to ``until``, and the folder of each of its parts; 0 and none
    if it was never written."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{published_root(spark)}/{name}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    latest = log.where(F.lit(until is None) | (F.col("version") <= (until or 0))).groupBy("part").agg(F.max(F.struct("version", "folder")).alias("last")).select("part", "last.*").collect()
    return max((r.version for r in latest), default=0), {r.part: r.folder for r in latest if r.folder is not None}


def _record(spark: SparkSession, name: str, version: int, parts: dict[str, str | None]) -> None:
    rows = [(version, part, folder) for part, folder in parts.items()]
    spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{published_root(spark)}/{name}/log")


def _written(df: DataFrame, name: str, part: Column | None, as_csv: bool) -> dict[str, str]:
    folder = f"{published_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    if part is not None:
        df.withColumn(_PART, part).repartition(_PART).write.partitionBy(_PART).parquet(folder)
        try:
            found = df.sparkSession.read.parquet(folder).select(F.col(_PART).cast("string")).distinct().collect()
            return {r[0]: f"{folder}/{_PART}={r[0]}" for r in found}
        except AnalysisException as missing:  # no rows, so no part
            if missing.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        folder += "-empty"
    (IO.write_csv if as_csv else IO.write_parquet)(df, folder)
    return {WHOLE: folder}


def publish(df: DataFrame, name: str, part: Column | None = None, as_csv: bool = False, version: int | None = None) -> None:
    """Replace the whole table by ``df``, in parts of one value of ``part`` each (short plain text).

    A ``version`` that is written again, as when a stream repeats a batch, replaces itself.
    """
    spark = df.sparkSession
    new = _written(df, name, part, as_csv)
    last, old = _parts(spark, name)
    _record(spark, name, last + 1 if version is None else version, {**dict.fromkeys(old), **new})


def publish_folders(spark: SparkSession, name: str, folders: list[str]) -> None:
    """Replace the table by Parquet folders that exist already, without copying them."""
    version, old = _parts(spark, name)
    _record(spark, name, version + 1, {**dict.fromkeys(old), **{f"{WHOLE}-{k}": folder for k, folder in enumerate(folders)}})


def append(df: DataFrame, name: str) -> None:
    """Add rows to a table; what it holds already isn't touched."""
    new = _written(df, name, None, False)[WHOLE]
    version, _ = _parts(df.sparkSession, name)
    _record(df.sparkSession, name, version + 1, {f"added-{version + 1}": new})


def patch(df: DataFrame, name: str, part: Column, parts: list[str]) -> None:
    """Replace only the given ``parts`` of a table by ``df``."""
    new = _written(df, name, part, False) if parts else {}
    if new:
        version, _ = _parts(df.sparkSession, name)
        _record(df.sparkSession, name, version + 1, {**dict.fromkeys(parts), **new})


def published(spark: SparkSession, name: str, schema: T.StructType | None = None, as_csv: bool = False, until: int | None = None) -> DataFrame:
    """The current version of a table, or the latest up to ``until``. What is read later from the result stays
    this version."""
    _, parts = _parts(spark, name, until)
    if not parts:
        raise LookupError(f"no table named {name} has been published")
    folders = sorted(parts.values())
    if as_csv:
        return spark.read.schema(schema).options(**IO.CSV_READ_OPTIONS).csv(folders)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


def register(spark: SparkSession, name: str, view: str) -> None:
    """Make the current version of a table readable in SQL as ``view``, in place of an earlier version."""
    folders = sorted(_parts(spark, name)[1].values())
    rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in folders)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {rows}")
