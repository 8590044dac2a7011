"""The credit owed for late deliveries, kept current while delivery scans stream in.

Spark's own keyed state counts the successful scans of each shipment. A shipment that a micro-batch
brings scans of is written to a log with its new count and what is owed for it, and the totals are
published anew from that log. A second scan casts doubt on a delivery and takes its credit back. A batch
that is repeated after a restart writes the same lines and totals again, so none counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import parse_event_ts
from parcelflow.operators import delivery as D
from parcelflow.operators import quality as Q
from parcelflow.operators.reports import total_credit
from parcelflow.schemas import SHIPMENT_ID
from parcelflow.sources.published import publish, published
from parcelflow.streaming.landing import changelog_sink


def delivery_terms(shipments: DataFrame, billing: DataFrame) -> DataFrame:
    """What decides on a delivery's credit, for each clean shipment."""
    billed = Q.clean_billing(billing, shipments).select(SHIPMENT_ID, "total_billed")
    promised = D.normalize_guarantee(Q.clean_shipments(shipments)).select(SHIPMENT_ID, "service_tier", "promised_delivery_date", "is_guaranteed")
    return promised.join(billed, SHIPMENT_ID, "left")


def delivery_scans(deduped: DataFrame) -> DataFrame:
    """Successful scans per shipment so far, to be read in update mode. The state has one short row for each
    delivered shipment."""
    return (
        deduped.where(Q.is_success_attempt() & F.col(SHIPMENT_ID).isNotNull())
        .groupBy(SHIPMENT_ID)
        .agg(F.count(F.lit(1)).alias("scans"), F.max(F.to_date(parse_event_ts("event_timestamp"))).alias("actual_delivery_date"))
    )


def exposure(log: DataFrame) -> DataFrame:
    """Deliveries, breaches and credit owed per delivery day and tier, from the log's latest line of each shipment."""
    latest = log.groupBy(SHIPMENT_ID).agg(F.max_by(F.struct(*log.columns), "scans").alias("_last")).select("_last.*")
    return (
        latest.where("scans = 1 AND actual_delivery_date IS NOT NULL")
        .groupBy(F.col("actual_delivery_date").alias("delivery_date"), "service_tier")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("is_breached").alias("breaches"), total_credit())
    )


def exposure_sink(name: str, terms: str, log_path: str):
    """``foreachBatch`` writer for ``delivery_scans``: adds to the log and publishes the totals as ``name``.

    ``terms`` names the published ``delivery_terms``; they are looked up when a shipment's scans change.
    """
    append = changelog_sink(log_path)

    def write(scans: DataFrame, batch: int) -> None:
        spark: SparkSession = scans.sparkSession
        known = scans.join(published(spark, terms), SHIPMENT_ID)
        append(D.calculate_credit_liability(D.calculate_is_breached(known)), batch)
        publish(exposure(spark.read.parquet(log_path)), name, version=batch + 1)

    return write
