"""Pipeline stages with side effects: bronze and silver layers, unloads, catalog registration,
previews, audits, rate-card checks and the live booking append.

Outputs with a name of their own replace those of the last run (``sources.published``); others go into
a new folder. Each job returns a small DataFrame describing what it wrote, computed by reading it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import guarantee_flag, parse_event_ts, parse_iso_date
from parcelflow.operators import bookings as BK
from parcelflow.operators import delivery as D
from parcelflow.operators import pricing as P
from parcelflow.operators import quality as Q
from parcelflow.operators.reports import CREDIT_BY_TIER_SQL
from parcelflow.plans import batch as B
from parcelflow.plans.batch import FACT_VIEW
from parcelflow.plans.outputs import content, content_columns, written, written_csv
from parcelflow.schemas import (
    BILLING,
    BILLING_COLS,
    EVENT_COLS,
    EVENT_ID,
    FACT,
    REASON_BAD_DATE,
    REASON_DUPLICATE,
    REASON_ORPHANED,
    SCAN_EVENTS_RAW,
    SHIPMENT_COLS,
    SHIPMENT_ID,
    SHIPMENTS_RAW,
    SHIPMENTS_TYPED,
)
from parcelflow.sources import files as IO
from parcelflow.sources.landed import parse_landed_objects
from parcelflow.sources.published import append, publish_folders, published
from parcelflow.sources.tables import checkpointed, fresh_folder, read_table, table_path
from pyspark.sql import types as T


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------------ bronze


def typed_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw sources read with declared schemas and typed; no row is dropped."""
    ships = spark.read.schema(SHIPMENTS_RAW).parquet(table_path(data_dir, "shipments"))
    bill = spark.read.schema(BILLING).parquet(table_path(data_dir, "billing"))
    ev = spark.read.schema(SCAN_EVENTS_RAW).parquet(table_path(data_dir, "scan_events"))
    return {
        "shipments": ships.withColumn("is_guaranteed", guarantee_flag("is_guaranteed")),
        "billing": bill,
        "scan_events": ev.withColumn("event_timestamp", parse_event_ts("event_timestamp")).withColumn(
            "ingestion_date", parse_iso_date("ingestion_date")
        ),
    }


MAIN_TIMESTAMP = {"shipments": "booking_timestamp", "billing": "invoice_date", "scan_events": "event_timestamp"}


def bronze_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed sources as Parquet and report rows written and NULL main timestamps."""
    parts = []
    for name, df in typed_sources(spark, data_dir).items():
        back = written(df, f"bronze-{name}")
        parts.append(
            back.agg(
                F.count(F.lit(1)).alias("rows_written"),
                F.count_if(F.col(MAIN_TIMESTAMP[name]).isNull()).alias("null_timestamps"),
            ).select(F.lit(name).alias("source"), "rows_written", "null_timestamps")
        )
    return _union_all(parts)


# ------------------------------------------------------------------------------ silver


def silver_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight silver outputs, sharing one checkpointed flag table per source."""
    s = B.load_sources(spark, data_dir)
    ships_f = checkpointed(Q.flag_shipments(s.shipments))
    bill_f = checkpointed(Q.flag_billing(s.billing, s.shipments))
    ev_f = checkpointed(Q.flag_quality(s.scan_events, EVENT_ID, s.shipments, SHIPMENT_ID))
    dedup = Q.dedupe_events(ev_f.where(~F.col("is_orphan")).select(*EVENT_COLS))
    events = checkpointed(Q.drop_double_delivered(dedup).select(*EVENT_COLS))
    return {
        "quarantined_billing": Q.quarantine(bill_f, BILLING_COLS, [("is_orphan", REASON_ORPHANED), ("is_duplicate", REASON_DUPLICATE)]),
        "quarantined_events": Q.quarantine(ev_f, EVENT_COLS, [("is_orphan", REASON_ORPHANED), ("is_duplicate", REASON_DUPLICATE)]),
        "quarantined_shipments": Q.quarantine(ships_f, SHIPMENT_COLS, [("is_duplicate", REASON_DUPLICATE), ("is_bad_date", REASON_BAD_DATE)]),
        "clean_billing": bill_f.where(~F.col("is_duplicate") & ~F.col("is_orphan")).select(*BILLING_COLS),
        "clean_events": events,
        "clean_shipments": ships_f.where(~F.col("is_duplicate") & ~F.col("is_bad_date")).select(*SHIPMENT_COLS),
        "first_attempts": D.first_attempt_outcomes(events).drop("carrier_hub"),
        "actual_delivery": D.actual_deliveries(events),
    }


# Silver outputs keyed by shipment; the load stage joins exactly these on ``shipment_id``.
BUCKETED_OUTPUTS = ("clean_shipments", "clean_billing", "first_attempts", "actual_delivery")


def write_silver(spark: SparkSession, data_dir: str, buckets: int | None = None) -> dict[str, str]:
    """Write every silver output into a new folder; return output name -> table or folder.

    The four outputs the load stage joins are written as tables bucketed and sorted by
    ``shipment_id`` with one bucket count, so the load join reads them co-partitioned instead
    of shuffling them again. The others are plain Parquet folders.
    """
    out = fresh_folder(spark, "silver")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = f"silver_{uuid.uuid4().hex[:12]}"
    places: dict[str, str] = {}
    for name, df in silver_outputs(spark, data_dir).items():
        if name in BUCKETED_OUTPUTS:
            table = f"{prefix}_{name}"
            (
                df.repartition(n, SHIPMENT_ID)
                .write.bucketBy(n, SHIPMENT_ID)
                .sortBy(SHIPMENT_ID)
                .option("path", f"{out}/{name}")
                .saveAsTable(table)
            )
            places[name] = table
        else:
            IO.write_parquet(df, f"{out}/{name}")
            places[name] = f"{out}/{name}"
    return places


def read_silver(spark: SparkSession, places: dict[str, str], name: str) -> DataFrame:
    where = places[name]
    return spark.table(where) if name in BUCKETED_OUTPUTS else spark.read.parquet(where)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all silver outputs and report rows per output and quarantine reason."""
    places = write_silver(spark, data_dir)
    parts = []
    for name in places:
        back = read_silver(spark, places, name)
        reason = F.col("quarantine_reason") if name.startswith("quarantined_") else F.lit(None).cast("string")
        parts.append(
            back.groupBy(reason.alias("quarantine_reason"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("output"), "quarantine_reason", "row_count")
        )
    return _union_all(parts).where(F.col("row_count") > 0)


def load_fact(spark: SparkSession, places: dict[str, str]) -> DataFrame:
    """Load stage: the default-policy fact from the silver tables.

    The inputs are bucketed by ``shipment_id`` with one bucket count, so the three left joins
    run bucket by bucket without an exchange.
    """
    outcomes = read_silver(spark, places, "first_attempts").select(
        SHIPMENT_ID, "fda", "fda_data_quality_flag", "first_attempt_date"
    ).join(read_silver(spark, places, "actual_delivery").select(SHIPMENT_ID, "actual_delivery_date"), SHIPMENT_ID, "left")
    return D.assemble_fact(
        read_silver(spark, places, "clean_shipments"), outcomes, read_silver(spark, places, "clean_billing")
    )


def shipment_fact_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform then load as two stages: write the silver layer, then build the fact from it."""
    return load_fact(spark, write_silver(spark, data_dir))


# ------------------------------------------------------------------------------ unload


def quarantine_schema(columns_schema: T.StructType) -> T.StructType:
    return T.StructType(list(columns_schema) + [T.StructField("quarantine_reason", T.StringType())])


def unload_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unload the fact and the quarantine tables as CSV with header, then read each back with
    its declared schema."""
    s = B.load_sources(spark, data_dir)
    tables = {
        "shipment_fact": (D.shipment_fact(s.shipments, s.billing, s.scan_events), FACT),
        "quarantined_billing": (Q.quarantine_billing(s.billing, s.shipments), quarantine_schema(BILLING)),
        "quarantined_events": (Q.quarantine_events(s.scan_events, s.shipments), quarantine_schema(SCAN_EVENTS_RAW)),
        "quarantined_shipments": (Q.quarantine_shipments(s.shipments), quarantine_schema(SHIPMENTS_RAW)),
    }
    parts = []
    for name, (df, schema) in tables.items():
        rows = df.select(*(F.col(f.name).cast(f.dataType) for f in schema))
        before = Observation()
        back = written_csv(rows.observe(before, *content_columns(rows)), f"unload-{name}")
        after = content(back).first().asDict()
        if before.get != after:
            raise ValueError(f"{name} reads back other rows than were written: {before.get}, {after}")
        parts.append((name, before.get["row_count"], after["row_count"]))
    return spark.createDataFrame(parts, "output string, rows_written long, rows_read_back long")


# ------------------------------------------------------------------------------ catalog


def credit_by_tier_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact, make it readable by name, and answer through SQL text."""
    B.shipment_fact(spark, data_dir)
    return spark.sql(CREDIT_BY_TIER_SQL.format(table=FACT_VIEW))


# ------------------------------------------------------------------------------ previews and audits

PREVIEW_ROWS = 2000


def first_rows(df: DataFrame, order: list, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in an explicit total order, with ``position`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows); the numbering
    window then runs over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of each raw source; returns the scan-event sample."""
    s = B.load_sources(spark, data_dir)
    out = fresh_folder(spark, "samples")
    for name, df in (("shipments", s.shipments), ("billing", s.billing)):
        sample = first_rows(df, [F.col(c).asc_nulls_last() for c in df.columns])
        IO.write_csv(sample.drop("position"), f"{out}/{name}")
    ev = s.scan_events.withColumn("_ts", parse_event_ts("event_timestamp"))
    order = [F.col("_ts").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in EVENT_COLS]
    sample = first_rows(ev, order).select("position", *EVENT_COLS)
    IO.write_csv(sample, f"{out}/scan_events")
    return sample


def notebook_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each quality finding as CSV with header, in place of the last audit's, and return the
    per-check counts."""
    s = B.load_sources(spark, data_dir)
    repeated = B.repeated_events(s.scan_events)
    dedup = Q.deduplicated_events(s.scan_events, s.shipments, repeated)
    exports = {
        "billing_quarantine_distinct": Q.billing_quarantine_distinct(s.billing, s.shipments),
        "conflicting_duplicate_events": Q.conflicting_duplicate_events(repeated, s.shipments),
        "invalid_attempt_results": Q.invalid_attempt_results(dedup),
        "zero_scan_shipments": Q.zero_scan_shipments(s.shipments, s.scan_events),
        "timestamp_anomalies": Q.timestamp_anomalies(dedup, s.shipments),
        "double_delivered_events": Q.split_double_delivered(dedup).where("removed").drop("removed"),
    }
    for name, df in exports.items():
        written_csv(df, f"audit-{name}")
    return B.quality_summary(spark, data_dir, repeated)


# ------------------------------------------------------------------------------ rate card


def promise_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.promise_date_audit(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "tier_rules"))


def base_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.base_rate_quotes(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "tier_rules"))


def fuel_surcharge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fuel_surcharge_lookup(read_table(spark, data_dir, "billing"), read_table(spark, data_dir, "fuel_index"))


def invoice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = B.load_sources(spark, data_dir)
    return P.invoice_audit(
        Q.clean_billing(s.billing, s.shipments),
        Q.clean_shipments(s.shipments),
        read_table(spark, data_dir, "fuel_index"),
        read_table(spark, data_dir, "tier_rules"),
    )


def assign_shipment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.assign_shipment_ids(read_table(spark, data_dir, "booking_batches"), read_table(spark, data_dir, "shipments"))


# ------------------------------------------------------------------------------ live bookings


BOOKED_SHIPMENTS, BOOKED_INVOICES = "operational-shipments", "operational-billing"


def append_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables of shipments and invoices with the rows of all accepted runs added; returns the
    report on every run. The tables' own files are taken as they are and not copied."""
    report, accepted = BK.validate_booking_runs(read_table(spark, data_dir, "booking_batches"), read_table(spark, data_dir, "shipments"))
    report, accepted = checkpointed(report), checkpointed(accepted)  # both tables get the same runs
    for table, source, schema in ((BOOKED_SHIPMENTS, "shipments", SHIPMENTS_RAW), (BOOKED_INVOICES, "billing", BILLING)):
        publish_folders(spark, table, [table_path(data_dir, source)])
        append(accepted.select(*(F.col(f.name).cast(f.dataType) for f in schema)), table)
    return report


def live_booking_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every booking run against the rules, then append accepted runs' shipment and
    invoice columns to the two tables; returns the per-run report."""
    return append_bookings(spark, data_dir)


# ------------------------------------------------------------------------------ warehouse

WAREHOUSE = {"shipments": (BOOKED_SHIPMENTS, SHIPMENTS_TYPED, "weight_kg"), "billing": (BOOKED_INVOICES, BILLING, "total_billed")}


def reload_warehouse(spark: SparkSession, staged: dict[str, str]) -> dict[str, DataFrame]:
    """Replace each warehouse table by its staged CSV export. Queries that are reading the old content
    can finish."""
    return {name: written(IO.cast_text(IO.read_csv(spark, folder, IO.text_schema(WAREHOUSE[name][1])), WAREHOUSE[name][1]), f"warehouse-{name}") for name, folder in staged.items()}


def warehouse_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the operational tables, live bookings included, and reload the warehouse from the files.

    The warehouse first holds the tables without the live bookings. It is reloaded twice, and both times
    must give the same rows. Returns a line for each table.
    """
    sources = B.load_sources(spark, data_dir)
    written(sources.shipments.withColumn("is_guaranteed", guarantee_flag("is_guaranteed")), "warehouse-shipments")
    written(sources.billing, "warehouse-billing")
    append_bookings(spark, data_dir)
    staged = {name: fresh_folder(spark, f"staged-{name}") for name in WAREHOUSE}
    for name, folder in staged.items():
        IO.write_csv(published(spark, WAREHOUSE[name][0]), folder)
    first = {name: content(rows).first() for name, rows in reload_warehouse(spark, staged).items()}
    parts = []
    for name, rows in reload_warehouse(spark, staged).items():
        if content(rows).first() != first[name]:
            raise ValueError(f"a second reload of {name} gives other rows")
        missing = sum((F.col(c).isNull().cast("long") for c in rows.columns), F.lit(0))
        parts.append(rows.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_distinct(SHIPMENT_ID).alias("distinct_ids"),
            F.coalesce(F.sum(missing), F.lit(0)).alias("null_values"), F.coalesce(F.sum(WAREHOUSE[name][2]), F.lit(0)).cast("decimal(20,2)").alias("amount_total"),
        ))
    return _union_all(parts)


# ------------------------------------------------------------------------------ landed objects


def parse_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed_objects(read_table(spark, data_dir, "landed_records"))


# ------------------------------------------------------------------------------ backfill


def historical_backfill(spark: SparkSession, shipments_csv: str, billing_csv: str, location: str) -> DataFrame:
    """One-time history load: create the typed tables if absent, then append the CSV exports
    (header skipped, values cast to the table types). No key is checked."""
    database = f"backfill_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")
    sources = {
        "shipments": (IO.read_shipments_csv(spark, shipments_csv), SHIPMENTS_TYPED),
        "billing": (IO.read_billing_csv(spark, billing_csv), BILLING),
    }
    parts = []
    for name, (rows, schema) in sources.items():
        table = f"{database}.{name}"
        IO.create_table(spark, table, schema, f"{location}/{name}")
        staged = checkpointed(rows)
        IO.append_to_table(staged, table)
        parts.append(
            staged.agg(F.count(F.lit(1)).alias("rows_appended"))
            .crossJoin(spark.table(table).agg(F.count(F.lit(1)).alias("rows_in_table")))
            .select(F.lit(name).alias("table_name"), "rows_appended", "rows_in_table")
        )
    return checkpointed(_union_all(parts))
