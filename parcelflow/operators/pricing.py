"""Rate-card rules: promise dates, base-rate quotes, invoice checks, fuel index and new ids.

The rule card and the fuel index are small dimension tables; they are joined with plain joins
and Spark broadcasts them when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import format_shipment_id, guarantee_flag
from parcelflow.operators.quality import parent_keys
from parcelflow.schemas import BILLING_COLS
from parcelflow.sources.tables import checkpointed


def promise_date_audit(shipments: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Recompute each promise from the tier rule: booking date plus the tier offset, or the next
    day when the tier has a cutoff hour and the booking is at or after it."""
    rules = tier_rules.select("service_tier", "promise_offset_days", "cutoff_hour")
    booked = F.to_date("booking_timestamp")
    late = F.col("cutoff_hour").isNotNull() & (F.hour("booking_timestamp") >= F.col("cutoff_hour"))
    expected = F.when(late, F.date_add(booked, 1)).otherwise(F.date_add(booked, F.col("promise_offset_days")))
    return (
        shipments.join(rules, "service_tier", "left")
        .withColumn("expected_promised_date", expected)
        .select(
            "shipment_id",
            "service_tier",
            "booking_timestamp",
            "promised_delivery_date",
            "expected_promised_date",
            (F.col("expected_promised_date") == F.col("promised_delivery_date")).alias("matches"),
        )
    )


RATE_COLUMNS = ("per_kg_rate", "minimum_rate", "annual_escalation", "effective_from")


def quoted_base_rate() -> F.Column:
    """``max(minimum, kg x per-kg) x (1 + escalation) ^ (days since effective / 365)`` in cents."""
    base = F.greatest(F.col("minimum_rate"), F.col("weight_kg") * F.col("per_kg_rate"))
    years = F.datediff(F.to_date("booking_timestamp"), F.col("effective_from")).cast("double") / F.lit(365.0)
    factor = F.pow(F.lit(1.0) + F.col("annual_escalation").cast("double"), years)
    quote = F.round(base.cast("double") * factor, 2).cast("decimal(10,2)")
    return F.when(F.col("weight_kg").isNotNull() & F.col("per_kg_rate").isNotNull(), quote)


def base_rate_quotes(shipments: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Every booking's base rate by the rate card."""
    return shipments.join(tier_rules.select("service_tier", *RATE_COLUMNS), "service_tier", "left").select(
        "shipment_id", "service_tier", "weight_kg", quoted_base_rate().alias("quoted_base_rate")
    )


def fuel_amount(base_rate: str, pct: str) -> F.Column:
    return F.round(F.col(base_rate) * F.col(pct), 2).cast("decimal(10,2)")


def guarantee_fee(rule_fee: str) -> F.Column:
    """The tier's fee for a guaranteed booking, else 0; NULL for a tier without a rule."""
    fee = F.when(F.col(rule_fee).isNull(), F.lit(None)).when(guarantee_flag("is_guaranteed"), F.col(rule_fee)).otherwise(F.lit(0))
    return fee.cast("decimal(10,2)")


def draft_invoices(clean_shipments: DataFrame, billing: DataFrame, fuel_index: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Invoices for the bookings that have none, dated on the booking day and priced by the rate card and the
    fuel index. A booking that can't be priced stays, with NULL amounts."""
    rules = tier_rules.select("service_tier", *RATE_COLUMNS, F.col("guarantee_fee").alias("_rule_fee"))
    unbilled = clean_shipments.join(parent_keys(billing, "shipment_id"), "shipment_id", "left_anti")
    priced = (
        unbilled.join(rules, "service_tier", "left")
        .select("shipment_id", F.to_date("booking_timestamp").alias("invoice_date"), quoted_base_rate().alias("base_rate"), guarantee_fee("_rule_fee").alias("guarantee_fee"))
    )
    total = F.col("base_rate") + F.col("fuel_surcharge_amount") + F.col("guarantee_fee")
    return (
        with_index_pct(priced, fuel_index)
        .withColumnRenamed("index_pct", "fuel_surcharge_pct")
        .withColumn("fuel_surcharge_amount", fuel_amount("base_rate", "fuel_surcharge_pct"))
        .withColumn("total_billed", total.cast("decimal(10,2)"))
        .select(*BILLING_COLS)
    )


def with_index_pct(billing: DataFrame, fuel_index: DataFrame) -> DataFrame:
    """Attach the fuel index of the invoice month; NULL where the index lacks that month."""
    idx = fuel_index.select(F.col("month").alias("_month"), F.col("fuel_surcharge_pct").alias("index_pct"))
    return (
        billing.withColumn("_month", F.trunc("invoice_date", "month"))
        .join(idx, "_month", "left")
        .drop("_month")
    )


def fuel_surcharge_lookup(billing: DataFrame, fuel_index: DataFrame) -> DataFrame:
    return with_index_pct(billing, fuel_index).select("shipment_id", "invoice_date", "fuel_surcharge_pct", "index_pct")


def invoice_audit(clean_billing: DataFrame, clean_shipments: DataFrame, fuel_index: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Check each clean invoice: fuel index, fuel amount, guarantee fee and total."""
    rules = tier_rules.select("service_tier", F.col("guarantee_fee").alias("_rule_fee"))
    joined = (
        clean_billing.join(clean_shipments.select("shipment_id", "service_tier", "is_guaranteed"), "shipment_id", "inner")
        .join(rules, "service_tier", "left")
    )
    return (
        with_index_pct(joined, fuel_index)
        .withColumn("expected_fuel_amount", fuel_amount("base_rate", "fuel_surcharge_pct"))
        .withColumn("expected_fee", guarantee_fee("_rule_fee"))
        .withColumn(
            "expected_total",
            (F.col("base_rate") + F.col("expected_fuel_amount") + F.col("expected_fee")).cast("decimal(12,2)"),
        )
        .select(
            "shipment_id",
            "index_pct",
            "expected_fuel_amount",
            "expected_fee",
            "expected_total",
            (F.col("index_pct") == F.col("fuel_surcharge_pct")).alias("pct_matches"),
            (F.col("expected_total") == F.col("total_billed")).alias("total_matches"),
        )
    )


def row_positions(df: DataFrame, order: list) -> DataFrame:
    """Add ``position`` = 1, 2, ... in a global order without moving all rows into one task.

    Rows are range-partitioned and sorted; a tiny per-partition count table (one row per
    partition) gives each partition its offset, which is broadcast back. This is the
    DataFrame form of ``zipWithIndex``.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(parts), *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    starts = ordered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = starts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn("position", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_n", "_offset")
    )


def max_numeric_shipment_id(shipments: DataFrame) -> DataFrame:
    """One row: the largest number among ids of the form ``SHP-<digits>`` (0 when none)."""
    num = F.when(F.col("shipment_id").rlike(r"^SHP-[0-9]+\z"), F.substr("shipment_id", F.lit(5)).try_cast("decimal(38,0)"))
    return shipments.agg(F.coalesce(F.max(num), F.lit(0).cast("decimal(38,0)")).alias("_max_id"))


def assign_shipment_ids(batches: DataFrame, shipments: DataFrame) -> DataFrame:
    """New ids continue after the highest existing numeric id, ranked by run time, batch and
    line, so they never collide with existing ids even after deletions."""
    ranked = row_positions(batches, [F.col("run_ts").asc_nulls_last(), F.col("batch_id").asc_nulls_last(), F.col("line_no").asc_nulls_last()])
    return ranked.crossJoin(F.broadcast(max_numeric_shipment_id(shipments))).select(
        "batch_id",
        "line_no",
        "shipment_id",
        format_shipment_id(F.col("_max_id") + F.col("position")).alias("new_shipment_id"),
    )
