"""Data-quality operators: duplicates, orphans, implausible dates, quarantine and cleaning.

Design notes for scale:

* Key counts are computed with an aggregation (partial, map-side combine) and joined back,
  never with a window over the key: a single hot key (the conveyor test tag owns a tenth of all
  scans) would otherwise land whole in one task. Adaptive execution can split the hot key in
  the join and broadcasts the usually tiny set of repeated keys once its size is known.
* Parent checks use semi and anti joins against the *distinct* parent keys, so the parent side
  never multiplies rows.
* Events are never sorted by shipment: joins with one row per shipment hash that side instead, so
  the hot tag's scans pass through a task without being held there.
* NULL keys are never duplicates (``count(key)`` ignores them) and always orphans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import parse_event_ts
from parcelflow.schemas import (
    DELIVERY_ATTEMPT,
    EVENT_COLS,
    EVENT_ID,
    REASON_BAD_DATE,
    REASON_DUPLICATE,
    REASON_ORPHANED,
    SHIPMENT_ID,
    SUCCESS,
    VALID_ATTEMPT_RESULTS,
)


# --------------------------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------------------------


def key_counts(df: DataFrame, key: str, count_col: str = "key_count") -> DataFrame:
    """(key, count) for keys occurring more than once; NULL keys excluded."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def find_duplicates(df: DataFrame, key: str, count_col: str = "key_count") -> DataFrame:
    """Every row whose key occurs more than once, all copies, with the number of copies."""
    return df.join(key_counts(df, key, count_col), key, "inner").select(*df.columns, count_col)


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).where(F.col(key).isNotNull()).distinct()


def find_orphans(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose key matches no parent row; a NULL key matches nothing and is an orphan."""
    return df.join(parent_keys(parent, key), key, "left_anti")


def keep_with_parent(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return df.join(parent_keys(parent, key).hint("shuffle_hash"), key, "left_semi")


def flag_quality(
    df: DataFrame,
    dup_key: str,
    parent: DataFrame | None = None,
    parent_key: str = SHIPMENT_ID,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_count`` (NULL unless repeated), ``is_duplicate`` and, with a parent, ``is_orphan``.

    Computing the flags once lets quarantine and clean outputs share one scan and shuffle. ``repeated``
    may give the rows whose key occurs more than once, if they are known already.
    """
    out = df.join(key_counts(df if repeated is None else repeated, dup_key), dup_key, "left").withColumn(
        "is_duplicate", F.col("key_count").isNotNull()
    )
    if parent is not None:
        marks = parent_keys(parent, parent_key).withColumn("_has_parent", F.lit(True)).hint("shuffle_hash")
        out = out.join(marks, parent_key, "left").withColumn(
            "is_orphan", F.col("_has_parent").isNull()
        ).drop("_has_parent")
    return out


def quarantine(flagged: DataFrame, columns: Sequence[str], reasons: Sequence[tuple[str, str]]) -> DataFrame:
    """One output row per (row, failed check): ``reasons`` maps a boolean column to its reason."""
    tags = F.filter(
        F.array(*[F.when(F.col(flag), F.lit(reason)) for flag, reason in reasons]),
        lambda r: r.isNotNull(),
    )
    return flagged.select(*columns, F.explode(tags).alias("quarantine_reason"))


# --------------------------------------------------------------------------------------------
# Shipments
# --------------------------------------------------------------------------------------------


def is_bad_promise() -> F.Column:
    """Promised before the calendar day of booking; a same-day promise is valid."""
    return F.col("promised_delivery_date") < F.to_date("booking_timestamp")


def bad_date_shipments(shipments: DataFrame) -> DataFrame:
    return shipments.where(is_bad_promise())


def flag_shipments(shipments: DataFrame) -> DataFrame:
    return flag_quality(shipments, SHIPMENT_ID).withColumn(
        "is_bad_date", F.coalesce(is_bad_promise(), F.lit(False))
    )


def quarantine_shipments(shipments: DataFrame) -> DataFrame:
    return quarantine(
        flag_shipments(shipments),
        shipments.columns,
        [("is_duplicate", REASON_DUPLICATE), ("is_bad_date", REASON_BAD_DATE)],
    )


def clean_shipments(shipments: DataFrame) -> DataFrame:
    """Drop every copy of a repeated id and every booking promised before it was booked."""
    return flag_shipments(shipments).where(~F.col("is_duplicate") & ~F.col("is_bad_date")).select(
        *shipments.columns
    )


# --------------------------------------------------------------------------------------------
# Billing
# --------------------------------------------------------------------------------------------


def flag_billing(billing: DataFrame, shipments: DataFrame) -> DataFrame:
    return flag_quality(billing, SHIPMENT_ID, shipments, SHIPMENT_ID)


def quarantine_billing(billing: DataFrame, shipments: DataFrame) -> DataFrame:
    return quarantine(
        flag_billing(billing, shipments),
        billing.columns,
        [("is_orphan", REASON_ORPHANED), ("is_duplicate", REASON_DUPLICATE)],
    )


def clean_billing(billing: DataFrame, shipments: DataFrame) -> DataFrame:
    """Invoices with a known parent whose id occurs once in billing (orphans counted)."""
    return flag_billing(billing, shipments).where(~F.col("is_duplicate") & ~F.col("is_orphan")).select(
        *billing.columns
    )


def billing_quarantine_distinct(billing: DataFrame, shipments: DataFrame) -> DataFrame:
    """Set union of orphaned and duplicated invoices, untagged; NULLs compare equal."""
    return (
        flag_billing(billing, shipments)
        .where(F.col("is_duplicate") | F.col("is_orphan"))
        .select(*billing.columns)
        .distinct()
    )


# --------------------------------------------------------------------------------------------
# Scan events
# --------------------------------------------------------------------------------------------


def with_event_ts(events: DataFrame) -> DataFrame:
    return events.withColumn("event_ts", parse_event_ts("event_timestamp"))


def quarantine_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    flagged = flag_quality(events, EVENT_ID, shipments, SHIPMENT_ID)
    return quarantine(
        flagged,
        events.columns,
        [("is_orphan", REASON_ORPHANED), ("is_duplicate", REASON_DUPLICATE)],
    )


def event_total_order(ts_col: str = "event_ts") -> list:
    """Parsed time, then every raw column, ascending with NULL last: a total order on rows."""
    rest = [c for c in EVENT_COLS if c != EVENT_ID]
    return [F.col(ts_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id, the first in a fixed total order; NULL ids pass through.

    Planned as a top-1 window (``WindowGroupLimit``) on ``event_id``; event ids are near unique
    so no partition is hot.
    """
    cols = events.columns
    timed = with_event_ts(events)
    keyed = timed.where(F.col(EVENT_ID).isNotNull())
    w = Window.partitionBy(EVENT_ID).orderBy(*event_total_order())
    first = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)
    return first.unionByName(timed.where(F.col(EVENT_ID).isNull()).select(*cols))


def deduplicated_events(events: DataFrame, shipments: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Orphans removed, then one row per event id: what later checks call deduplicated events.

    With ``repeated``, the stored ``repeated_events``, only these are compared; the others pass by."""
    if repeated is None:
        return dedupe_events(keep_with_parent(events, shipments, SHIPMENT_ID))
    first = dedupe_events(keep_with_parent(repeated, shipments, SHIPMENT_ID))
    single = events.join(repeated.select(EVENT_ID).distinct(), EVENT_ID, "left_anti").select(*events.columns)
    # An inner join with distinct keys keeps the same rows as a semi join, but Spark doesn't split it among the
    # parts of the union, so the rows stay grouped by shipment for what follows.
    known = parent_keys(shipments, SHIPMENT_ID).hint("shuffle_hash")
    return single.unionByName(first).join(known, SHIPMENT_ID)


def repeated_hashes(events: DataFrame) -> DataFrame:
    """Hashes that more than one event's id has, as ``_id_hash``."""
    return key_counts(events.where(F.col(EVENT_ID).isNotNull()).select(F.xxhash64(EVENT_ID).alias("_id_hash")), "_id_hash").select("_id_hash")


def repeated_events(events: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """Every event whose id occurs more than once, and the rare one whose id only shares a hash with another.

    Counting short hashes takes a fraction of the memory that whole ids or rows do, and the join holds
    only the repeated ones, so what comes after it works on few rows. With ``hashes``, the stored
    ``repeated_hashes``, Spark knows their size, and events needn't be shuffled if they are few."""
    keyed = events.where(F.col(EVENT_ID).isNotNull()).withColumn("_id_hash", F.xxhash64(EVENT_ID))
    repeated = repeated_hashes(events).hint("shuffle_hash") if hashes is None else hashes
    return keyed.join(repeated, "_id_hash", "left_semi").select(*events.columns)


def conflicting_duplicate_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows sharing an event id with another row but identical to none (copies A, A, B give B)."""
    kept = keep_with_parent(repeated_events(events), shipments, SHIPMENT_ID)
    exact = kept.groupBy(*EVENT_COLS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = exact.groupBy(EVENT_ID).agg(F.sum("_copies").alias("_rows")).where(F.col("_rows") > 1)
    return exact.where(F.col("_copies") == 1).join(per_id, EVENT_ID, "left_semi").select(*EVENT_COLS)


def is_success_attempt() -> F.Column:
    return (F.col("event_type") == DELIVERY_ATTEMPT) & (F.col("attempt_result") == SUCCESS)


def double_deliveries(dedup: DataFrame) -> DataFrame:
    """Shipments with two or more exact ``SUCCESS`` attempts and how many they have.

    A plain aggregation: partial aggregation collapses a hot shipment before the shuffle.
    """
    return (
        dedup.where(is_success_attempt())
        .groupBy(SHIPMENT_ID)
        .agg(F.count(F.lit(1)).alias("successful_scan_count"))
        .where(F.col("successful_scan_count") >= 2)
    )


def split_double_delivered(dedup: DataFrame) -> DataFrame:
    """Every event with ``removed`` true when its shipment was delivered more than once."""
    marks = double_deliveries(dedup).select(SHIPMENT_ID).withColumn("_dd", F.lit(True)).hint("shuffle_hash")
    return dedup.join(marks, SHIPMENT_ID, "left").select(
        *dedup.columns, F.coalesce(F.col("_dd"), F.lit(False)).alias("removed")
    )


def drop_double_delivered(dedup: DataFrame) -> DataFrame:
    return dedup.join(double_deliveries(dedup).select(SHIPMENT_ID), SHIPMENT_ID, "left_anti")


def clean_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Default-policy clean events: known shipment, one row per id, no double deliveries."""
    return drop_double_delivered(deduplicated_events(events, shipments)).select(*events.columns)


def job_policy_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """The batch job's rule: known shipment, and every copy of a repeated event id dropped."""
    repeated = key_counts(events, EVENT_ID).select(EVENT_ID)
    return keep_with_parent(events, shipments, SHIPMENT_ID).join(repeated, EVENT_ID, "left_anti")


def invalid_attempt_results(dedup: DataFrame, valid: Sequence[str] = VALID_ATTEMPT_RESULTS) -> DataFrame:
    """Attempts whose result is NULL or not exactly one of the trusted results."""
    res = F.col("attempt_result")
    return dedup.where((F.col("event_type") == DELIVERY_ATTEMPT) & (res.isNull() | ~res.isin(*valid)))


def zero_scan_shipments(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct booked ids with no scan at all; the event side is reduced to distinct ids first."""
    scanned = parent_keys(events, SHIPMENT_ID)
    return (
        shipments.select(SHIPMENT_ID)
        .where(F.col(SHIPMENT_ID).isNotNull())
        .distinct()
        .join(scanned, SHIPMENT_ID, "left_anti")
    )


def latest_booking(shipments: DataFrame) -> DataFrame:
    """One-row frame holding the latest booking time; safe to broadcast (exactly one row)."""
    return shipments.agg(F.max("booking_timestamp").alias("_latest_booking"))


def earliest_booking_per_shipment(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy(SHIPMENT_ID).agg(F.min("booking_timestamp").alias("booking_timestamp"))


def timestamp_flags(dedup: DataFrame, shipments: DataFrame) -> DataFrame:
    """Deduplicated events with ``event_ts``, their shipment's booking, ``is_future`` and
    ``is_pre_booking``: one pass serves the future, pre-booking and combined reports."""
    booked = earliest_booking_per_shipment(shipments).hint("shuffle_hash")
    return (
        with_event_ts(dedup)
        .join(booked, SHIPMENT_ID, "left")
        .crossJoin(F.broadcast(latest_booking(shipments)))
        .withColumn("is_future", F.coalesce(F.col("event_ts") > F.col("_latest_booking"), F.lit(False)))
        .withColumn(
            "is_pre_booking", F.coalesce(F.col("event_ts") < F.col("booking_timestamp"), F.lit(False))
        )
        .drop("_latest_booking")
    )


def future_events(dedup: DataFrame, shipments: DataFrame) -> DataFrame:
    latest = F.broadcast(latest_booking(shipments))
    return (
        with_event_ts(dedup)
        .crossJoin(latest)
        .where(F.col("event_ts") > F.col("_latest_booking"))
        .select(*dedup.columns, "event_ts")
    )


def pre_booking_events(dedup: DataFrame, shipments: DataFrame) -> DataFrame:
    booked = earliest_booking_per_shipment(shipments)
    return (
        with_event_ts(dedup)
        .join(booked, SHIPMENT_ID, "inner")
        .where(F.col("event_ts") < F.col("booking_timestamp"))
        .select(*dedup.columns, "event_ts", "booking_timestamp")
    )


def timestamp_anomalies(dedup: DataFrame, shipments: DataFrame) -> DataFrame:
    return (
        timestamp_flags(dedup, shipments)
        .where(F.col("is_future") | F.col("is_pre_booking"))
        .select(*dedup.columns, "is_future", "is_pre_booking")
    )


def attempt_result_counts(dedup: DataFrame) -> DataFrame:
    """Frequency of each stored attempt result, NULL included, ranked most frequent first.

    The ranking window runs over the handful of distinct result codes, not over events.
    """
    counts = (
        dedup.where(F.col("event_type") == DELIVERY_ATTEMPT)
        .groupBy("attempt_result")
        .agg(F.count(F.lit(1)).alias("attempt_count"))
    )
    w = Window.orderBy(F.col("attempt_count").desc(), F.col("attempt_result").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))
