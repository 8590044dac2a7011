"""Structured Streaming over landed scan-event objects.

A landed object is one flushed file of the delivery stream: ``object_key``, ``arrival_ts`` and a
``payload`` of JSON records written back to back. Streams read such objects from a folder of
Parquet files (``landed_object_stream``) in arrival order and feed:

* ``land_scan_events``     raw records, unchanged, partitioned by arrival date and hour
* ``dedupe_records``       each event id once, from its first occurrence (state with a 7-day TTL)
* ``hub_hourly_scans``     scans per hub and event-time hour, emitted once final (watermark)
* ``late_arrivals``        records that arrived more than an hour after they happened
* ``first_attempts``       each shipment's first delivery attempt, corrected by late arrivals

Spark watermarks need instant timestamps, while event and arrival times are zone-less; they are
mapped to instants by reading them as UTC, which keeps hour windows aligned with local hours
whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.functions import parse_event_ts
from parcelflow.operators.delivery import fda_columns
from parcelflow.schemas import DELIVERY_ATTEMPT, LANDED_OBJECTS, SCAN_EVENTS_RAW
from parcelflow.sources.landed import parse_landed_objects

DEDUP_RETENTION = "7 days"
HUB_LATENESS = "4 days"
LATE_AFTER_SECONDS = 3600


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_since_epoch(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ntz)


def as_utc_instant(ntz: Column) -> Column:
    return F.timestamp_micros(micros_since_epoch(ntz))


def instant_as_ntz(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def landed_object_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed objects as a stream; files are picked up oldest first."""
    reader = spark.readStream.schema(LANDED_OBJECTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def record_stream(objects: DataFrame) -> DataFrame:
    """Every record of every object, with its object's key, arrival time and position."""
    return parse_landed_objects(objects)


# ------------------------------------------------------------------------------ landing


def landing_rows(records: DataFrame) -> DataFrame:
    return records.select(
        *[f.name for f in SCAN_EVENTS_RAW],
        F.to_date("arrival_ts").alias("arrival_date"),
        F.hour("arrival_ts").alias("arrival_hour"),
    )


def land_scan_events(
    objects: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every record unchanged to Parquet partitioned by arrival date and hour.

    The file sink commits each micro-batch in its metadata log together with the checkpoint,
    so a restart neither loses nor repeats records. Flushes every 60 seconds by default.
    """
    return (
        landing_rows(record_stream(objects))
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_date", "arrival_hour")
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


# ------------------------------------------------------------------------------ de-duplication


def with_seen(records: DataFrame, retention: str) -> DataFrame:
    """Add the time of the micro-batch as ``_seen``, with a watermark on it. State can then expire, and yet
    no record is ever too late, however old the object that brings it."""
    return records.withColumn("_seen", F.current_timestamp()).withWatermark("_seen", retention)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first copy of each event id among one task's records of a micro-batch."""
    held = list(batches)
    if not held:
        return
    records = pa.Table.from_batches(held)
    place = records.select(["event_id", "arrival_ts", "object_key", "position"]).to_pandas().sort_values(["arrival_ts", "object_key", "position"])
    first = ~place.duplicated("event_id").sort_index()
    yield from records.filter(pa.array(first)).to_batches()


def dedupe_records(records: DataFrame) -> DataFrame:
    """Each non-NULL event id once, from its first occurrence by arrival time, object key and
    position. Copies are recognised for seven days after the stream read the first; the state then
    expires. Objects from a backlog of any age are kept.

    Spark's own de-duplication keeps the state, but may take any copy of a micro-batch. So all copies
    that come together meet in one task first, and only the earliest goes on."""
    known = records.where(F.col("event_id").isNotNull()).select(*[f.name for f in SCAN_EVENTS_RAW], "arrival_ts", "object_key", "position")
    first = known.repartition("event_id").mapInArrow(_first_copies, known.schema)
    new = with_seen(first, DEDUP_RETENTION).dropDuplicatesWithinWatermark(["event_id"])
    return new.select(*[f.name for f in SCAN_EVENTS_RAW], "arrival_ts")


# ------------------------------------------------------------------------------ hub counts


def hub_hourly_scans(deduped: DataFrame, lateness: str = HUB_LATENESS) -> DataFrame:
    """Scans per hub in tumbling event-time hours; each window is emitted once, when the
    watermark (latest event time minus ``lateness``) passes its end."""
    timed = (
        deduped.withColumn("_ts", parse_event_ts("event_timestamp"))
        .where(F.col("_ts").isNotNull())
        .withColumn("_event_instant", as_utc_instant(F.col("_ts")))
        .withWatermark("_event_instant", lateness)
    )
    return (
        timed.groupBy("carrier_hub", F.window("_event_instant", "1 hour"))
        .agg(F.count(F.lit(1)).alias("scan_count"))
        .select("carrier_hub", instant_as_ntz(F.col("window.start")).alias("window_start"), "scan_count")
    )


# ------------------------------------------------------------------------------ late arrivals


def late_arrivals(records: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Record occurrences that arrived more than ``threshold_seconds`` after their event time."""
    timed = records.withColumn("event_ts", parse_event_ts("event_timestamp")).where(F.col("event_ts").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("arrival_ts"))
    return (
        timed.withColumn("lateness_seconds", F.floor(micros / F.lit(1_000_000)).cast("long"))
        .where(F.col("lateness_seconds") > threshold_seconds)
        .select("object_key", "position", "event_id", "event_ts", "arrival_ts", "lateness_seconds")
    )


# ------------------------------------------------------------------------------ first attempts


FIRST_RETENTION = "7 days"


def first_attempts(deduped: DataFrame) -> DataFrame:
    """Each shipment's first delivery attempt, kept current: a changed first attempt is emitted
    again (update mode), so a late, earlier attempt replaces the one shown before. Per-shipment
    state lives in the checkpoint, for attempts read within the same seven days, and expires seven
    days after these. The first attempt read after that is emitted as well, so a reader has to take
    the earliest one of the changelog, as ``first_from_changelog`` does."""
    timed = deduped.where((F.col("event_type") == DELIVERY_ATTEMPT) & F.col("shipment_id").isNotNull()).select(
        "shipment_id", "event_id", "attempt_result", parse_event_ts("event_timestamp").alias("attempt_ts")
    )
    attempts = with_seen(timed, FIRST_RETENTION)
    order = F.struct(F.col("attempt_ts").isNull(), "attempt_ts", "event_id")
    first = F.min_by(F.struct("event_id", "attempt_result", "attempt_ts", "_seen"), order)
    best = attempts.groupBy("shipment_id", F.window("_seen", FIRST_RETENTION)).agg(first.alias("_first")).select("shipment_id", "_first.*")
    changed = best.where(F.col("_seen") == F.current_timestamp())
    return changed.select("shipment_id", "event_id", "attempt_result", *fda_columns(F.col("attempt_result"), F.col("attempt_ts")), "attempt_ts")


def changelog_sink(out_path: str):
    """``foreachBatch`` writer for update-mode results: each micro-batch's changed rows are
    appended with their batch id. A batch replayed after a restart appends the same rows again
    under the same id, which ``first_from_changelog`` collapses, so nothing is overwritten."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    return write


def first_from_changelog(spark: SparkSession, out_path: str) -> DataFrame:
    """Each shipment's first attempt in a changelog written by ``changelog_sink``: the earliest by
    time (NULL last), then event id, whichever batch it came in."""
    log = spark.read.parquet(out_path).drop("batch")
    order = F.struct(F.col("attempt_ts").isNull(), "attempt_ts", "event_id")
    first = log.groupBy("shipment_id").agg(F.min_by(F.struct(*log.columns), order).alias("first"))
    return first.select("first.*").drop("attempt_ts")
