"""Keeping the stored shipment fact up to date without building it anew.

New bookings, invoices and scans change the fact rows of few shipments: those they name, and those that
share an event id with one of them, since one copy of an event id counts. Only these rows are computed
again, from all events that can matter to them, and only the booking months in which a row really
changed are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import delivery as D
from parcelflow.schemas import EVENT_ID, FACT, FACT_COLS, SHIPMENT_ID
from parcelflow.sources.published import patch, publish, published, register
from parcelflow.sources.tables import Sources, checkpointed


def _month() -> Column:
    return F.coalesce(F.date_format("booking_timestamp", "yyyy-MM"), F.lit("none"))


def _ids(*tables: DataFrame, key: str = SHIPMENT_ID) -> DataFrame:
    out = tables[0].select(key)
    for table in tables[1:]:
        out = out.union(table.select(key))
    return out.where(F.col(key).isNotNull()).distinct()


def enlarged(before: Sources, added: Sources) -> Sources:
    return Sources(*(getattr(before, t).unionByName(getattr(added, t)) for t in ("shipments", "billing", "scan_events")))


def affected_shipments(now: Sources, added: Sources) -> DataFrame:
    """Ids whose fact row may differ after ``added`` came in."""
    named = _ids(added.shipments, added.billing, added.scan_events)
    theirs = _ids(now.scan_events.join(named, SHIPMENT_ID, "left_semi"), added.scan_events, key=EVENT_ID)
    return _ids(named, now.scan_events.join(theirs, EVENT_ID, "left_semi"))


def recomputed(now: Sources, affected: DataFrame) -> DataFrame:
    """The fact rows of ``affected`` shipments, from every copy of every event they have."""
    theirs = _ids(now.scan_events.join(affected, SHIPMENT_ID, "left_semi"), key=EVENT_ID)
    events = now.scan_events.join(theirs, EVENT_ID, "left_semi")
    # Copies under other shipments count only if those shipments exist, so these are looked up as well.
    known = _ids(affected, events)
    fact = D.shipment_fact(now.shipments.join(known, SHIPMENT_ID, "left_semi"), now.billing.join(affected, SHIPMENT_ID, "left_semi"), events)
    return fact.join(affected, SHIPMENT_ID, "left_semi").select(*FACT_COLS)


def store_fact(fact: DataFrame, name: str, view: str) -> None:
    """Publish a fact in parts by booking month, readable in SQL as ``view``."""
    publish(fact, name, _month())
    register(fact.sparkSession, name, view)


def refresh_fact(spark: SparkSession, name: str, view: str, before: Sources, added: Sources) -> DataFrame:
    """Bring the stored fact from the state of ``before`` to that with ``added``.

    Returns the rows that changed: ``change`` is inserted, updated or deleted. Doing it again changes nothing.
    """
    now = enlarged(before, added)
    affected = checkpointed(affected_shipments(now, added))
    stored = published(spark, name, FACT)
    rows = F.struct(*FACT_COLS)
    old = stored.join(affected, SHIPMENT_ID, "left_semi").select(SHIPMENT_ID, rows.alias("old"))
    new = recomputed(now, affected).select(SHIPMENT_ID, rows.alias("new"))
    changed = checkpointed(old.join(new, SHIPMENT_ID, "full").where(~F.col("old").eqNullSafe(F.col("new"))))

    months = changed.select("old.booking_timestamp").where("old IS NOT NULL").union(changed.select("new.booking_timestamp").where("new IS NOT NULL"))
    touched = [r[0] for r in months.select(_month()).distinct().collect()]  # as many as there are booking months
    kept = stored.where(_month().isin(touched)).join(changed.select(SHIPMENT_ID), SHIPMENT_ID, "left_anti").select(*FACT_COLS)
    patch(kept.unionByName(changed.where("new IS NOT NULL").select("new.*")), name, _month(), touched)
    register(spark, name, view)
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return changed.select(
        SHIPMENT_ID, change.alias("change"), F.col("old.actual_delivery_date").alias("old_delivery_date"), F.col("new.actual_delivery_date").alias("new_delivery_date"),
        F.col("old.credit_liability").alias("old_credit"), F.col("new.credit_liability").alias("new_credit"),
    )
