"""The scan log beside the scans that the stream has landed: do they agree, and what does one lack?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import parse_event_ts
from parcelflow.operators import quality as Q
from parcelflow.schemas import EVENT_COLS, EVENT_ID


def first_occurrences(records: DataFrame) -> DataFrame:
    """One row for each event id of the landed ``records``: the one that arrived first, with its ``arrival_ts``.
    Of one arrival time, the smaller object key and then the earlier position counts. Records without an id
    are left out."""
    kept = [*EVENT_COLS, "arrival_ts"]
    first = F.min_by(F.struct(*kept), F.struct("arrival_ts", "object_key", "position"))
    return records.where(F.col(EVENT_ID).isNotNull()).groupBy(EVENT_ID).agg(first.alias("_first")).select("_first.*")


def log_against_stream(log: DataFrame, landed: DataFrame) -> DataFrame:
    """How many event ids per day are in the log only, in the stream only, the same in both or different.

    Both sides hold each event id once. Times are compared to the second, since the two sources write
    them with different precision.
    """
    ts = parse_event_ts("event_timestamp")
    compared = F.struct(F.date_trunc("second", ts), "shipment_id", "event_type", "carrier_hub", "attempt_number", "attempt_result")
    sides = [side.where(F.col(EVENT_ID).isNotNull()).select(EVENT_ID, compared.alias(name), F.to_date(ts).alias(f"{name}_date")) for side, name in ((log, "log"), (landed, "stream"))]
    status = (
        F.when(F.col("stream").isNull(), "log_only").when(F.col("log").isNull(), "stream_only")
        .when(F.col("log") == F.col("stream"), "same").otherwise("different")
    )
    return (
        sides[0].join(sides[1], EVENT_ID, "full")
        .groupBy(F.coalesce("log_date", "stream_date").alias("event_date"), status.alias("status"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def history_with_status(history: DataFrame, store: DataFrame) -> DataFrame:
    """Every row of ``history`` with what a backfill into ``store`` does with it, as ``status``:

    * ``rejected``: it has a time that can't be read, or no event id
    * ``already_landed``: the store holds its event id
    * ``loaded``: the first row of its event id among the others, in the order of ``dedupe_events``
    * ``repeated``: any other row
    """
    unreadable = F.col("event_timestamp").isNotNull() & F.col("event_ts").isNull()
    held = store.select(EVENT_ID).distinct().withColumn("_held", F.lit(True))
    refused = F.when(unreadable | F.col(EVENT_ID).isNull(), "rejected").when(F.col("_held"), "already_landed")
    rows = Q.with_event_ts(history).join(held, EVENT_ID, "left").withColumn("_refused", refused)
    order = Window.partitionBy(EVENT_ID).orderBy(*Q.event_total_order())
    # Refused rows need no number, and those without an id would all meet in one task.
    numbered = rows.where("_refused IS NULL").withColumn("status", F.when(F.row_number().over(order) == 1, "loaded").otherwise("repeated"))
    out = [*history.columns, "event_ts", "status"]
    return numbered.select(*out).unionByName(rows.where("_refused IS NOT NULL").withColumn("status", F.col("_refused")).select(*out))
