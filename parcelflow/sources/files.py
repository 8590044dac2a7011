"""File and catalog sources and sinks.

Readers always take a declared schema (no inference pass over the data). Writers take an
explicit save mode and never replace files; ``published`` gives outputs a stable name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions import guarantee_flag, parse_event_ts, parse_iso_date
from parcelflow.schemas import BILLING, SCAN_EVENTS_RAW, SHIPMENTS_RAW, SHIPMENTS_TYPED

# CSV dialect shared by every writer and reader here: RFC 4180 quoting (a quote inside a value
# is doubled), NULL as an empty unquoted field, the empty string as a quoted empty field, and
# surrounding spaces kept as data.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field yields the parser's null token and a quoted one the empty
# string; the null token must differ from the empty string for the two to stay apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


#: Rows of a CSV file. A file whose values may hold line breaks is read by one task, so files stay small.
CSV_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line; see ``CSV_OPTIONS`` for how NULL and text are encoded."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Every CSV file of a folder with header lines, typed by a declared schema.

    Without ``line_breaks`` inside values, large files are read by several tasks.
    """
    return spark.read.schema(schema).options(**{**CSV_READ_OPTIONS, "multiLine": str(line_breaks).lower()}).csv(path)


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])


def cast_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to a table schema: flags by the accepted spellings, timestamps by the
    ISO rule, everything else by ``try_cast`` (bad values become NULL instead of failing)."""
    cols = []
    for f in schema:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = guarantee_flag(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = parse_event_ts(c)
        elif isinstance(f.dataType, T.DateType):
            c = parse_iso_date(c)
        else:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_shipments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed shipments from a folder of CSV exports (flag as boolean, decimals at scale 2)."""
    return cast_text(read_csv(spark, path, text_schema(SHIPMENTS_RAW)), SHIPMENTS_TYPED)


def read_billing_csv(spark: SparkSession, path: str) -> DataFrame:
    return cast_text(read_csv(spark, path, text_schema(BILLING)), BILLING)


def read_events_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines scan events from nested folders, with the fixed eight-field schema; absent
    fields are NULL and timestamps stay text until parsed."""
    return spark.read.schema(SCAN_EVENTS_RAW).option("recursiveFileLookup", "true").json(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a typed Parquet table at a location."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows by column position after aligning them to the table's columns."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.insertInto(name)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make a Parquet folder queryable by name, its schema discovered from the files."""
    return spark.catalog.createTable(name, path=path, source="parquet")
