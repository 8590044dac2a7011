"""Alerts for shipments whose promise passes without a delivery, while scans stream in.

The clock is the stream's own: a promise has passed once an object arrives at or after the midnight that
ends the promised day. What is known of each watched shipment is a table that every micro-batch brings
up to date in one job; its versions carry the number of the batch. A batch that is repeated after a
restart starts from the same version again, so no alert is lost or raised twice, and how the stream is
cut into batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import parse_event_ts
from parcelflow.operators import quality as Q
from parcelflow.schemas import DELIVERY_ATTEMPT, SHIPMENT_ID, SUCCESS
from parcelflow.sources.landed import parse_landed_objects
from parcelflow.sources.published import publish, published

STATE = (
    "shipment_id string, service_tier string, promised_delivery_date date, alert_ts timestamp_ntz, resolved_ts timestamp_ntz, "
    "last struct<ts:timestamp_ntz,id:string,type:string>, raised_in bigint"
)


def _delivered() -> F.Column:
    return (F.col("event_type") == DELIVERY_ATTEMPT) & (F.col("attempt_result") == SUCCESS)


def watch_list(shipments: DataFrame, events: DataFrame, since: F.Column) -> DataFrame:
    """Clean shipments whose promise ends after ``since`` and that were not delivered before it."""
    before = events.where(_delivered() & (parse_event_ts("event_timestamp") < since)).select(SHIPMENT_ID).distinct()
    open_ = Q.clean_shipments(shipments).where(F.date_add("promised_delivery_date", 1).cast("timestamp_ntz") > since).join(before, SHIPMENT_ID, "left_anti")
    nothing = {"alert_ts": "timestamp_ntz", "resolved_ts": "timestamp_ntz", "last": "struct<ts:timestamp_ntz,id:string,type:string>", "raised_in": "bigint"}
    return open_.select(SHIPMENT_ID, "service_tier", "promised_delivery_date", *(F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()))


def advance(watched: DataFrame, objects: DataFrame, batch: int) -> DataFrame:
    """``watched`` after ``objects`` arrived; shipments delivered in time drop out."""
    # The first arrival of each day is all that matters, as promises end at midnight.
    daily = objects.groupBy(F.to_date("arrival_ts")).agg(F.min("arrival_ts").alias("_first"))
    arrivals = F.broadcast(daily.agg(F.collect_list("_first").alias("_arrivals")))
    ends = F.date_add("promised_delivery_date", 1).cast("timestamp_ntz")
    due = watched.crossJoin(arrivals).withColumn("_alert", F.coalesce("alert_ts", F.array_min(F.filter("_arrivals", lambda t: t >= ends))))

    in_time = F.col("_alert").isNull() | (F.col("arrival_ts") <= F.col("_alert"))
    ts = parse_event_ts("event_timestamp")
    scans = (
        parse_landed_objects(objects).join(due.select(SHIPMENT_ID, "_alert"), SHIPMENT_ID)
        .groupBy(SHIPMENT_ID)
        .agg(
            F.max(_delivered() & in_time).alias("_in_time"),
            F.min(F.when(_delivered() & ~in_time, F.col("arrival_ts"))).alias("_later"),
            F.max(F.when(ts.isNotNull() & in_time, F.struct(ts.alias("ts"), F.col("event_id").alias("id"), F.col("event_type").alias("type")))).alias("_last"),
        )
    )
    raised = F.col("alert_ts").isNull() & F.col("_alert").isNotNull()
    return due.join(scans, SHIPMENT_ID, "left").where("alert_ts IS NOT NULL OR NOT coalesce(_in_time, false)").select(
        SHIPMENT_ID, "service_tier", "promised_delivery_date", F.col("_alert").alias("alert_ts"), F.coalesce("resolved_ts", "_later").alias("resolved_ts"),
        F.greatest("last", "_last").alias("last"), F.when(raised, F.lit(batch).cast("bigint")).otherwise(F.col("raised_in")).alias("raised_in"),
    )


def alert_sink(name: str, notify=None):
    """``foreachBatch`` writer that keeps the watch list ``name`` up to date, which must have been published as
    version 0. ``notify`` gets the alerts that a batch raises and the batch's number; a repeated batch passes
    the same ones under the same number."""

    def write(objects: DataFrame, batch: int) -> None:
        spark = objects.sparkSession
        publish(advance(published(spark, name, STATE, until=batch), objects, batch), name, version=batch + 1)
        if notify is not None:
            notify(alerts(spark, name).where(F.col("raised_in") == batch), batch)

    return write


def alerts(spark: SparkSession, name: str) -> DataFrame:
    """All alerts so far, with the last scan that was known when each was raised and the later delivery."""
    return published(spark, name, STATE).where("alert_ts IS NOT NULL").select(
        SHIPMENT_ID, "service_tier", "promised_delivery_date", "alert_ts", F.col("last.type").alias("last_event_type"), F.col("last.ts").alias("last_event_ts"), "resolved_ts", "raised_in",
    )
