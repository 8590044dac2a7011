"""Laws of the controls that comparing single results with SQL can't show."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from conftest import data_root
from parcelflow.operators import credit as C
from parcelflow.operators.delivery import shipment_fact
from parcelflow.plans import controls
from parcelflow.plans.batch import fact_for
from parcelflow.schemas import BILLING, EVENT_COLS, SCAN_EVENTS_RAW, SHIPMENTS_RAW
from parcelflow.sources.published import published
from parcelflow.sources.tables import load_sources


def test_a_second_backfill_loads_nothing_and_ids_stay_unique(spark):
    folder = os.path.join(data_root(), "sf0.001")
    controls.scan_history_backfill(spark, folder)
    store = published(spark, controls.EVENT_STORE)
    size = store.count()
    assert size == store.select("event_id").distinct().count()
    history = load_sources(spark, folder).scan_events
    assert controls.backfill_history(spark, history).where("status = 'loaded'").count() == 0
    assert published(spark, controls.EVENT_STORE).count() == size
    rejected = published(spark, controls.REJECTED_HISTORY)
    assert rejected.columns == EVENT_COLS and rejected.where("event_timestamp IS NULL").count() == 0


def _made_up(spark, successes, total=Decimal("10.00")):
    """One guaranteed booking promised for 20 January, with successful scans at the given times; made up."""
    ships = spark.createDataFrame([("S1", dt.datetime(2025, 1, 18, 9), dt.date(2025, 1, 20), None, None, "GROUND", "t", None)], SHIPMENTS_RAW)
    bill = spark.createDataFrame([("S1", dt.date(2025, 1, 18), total, None, None, None, total)], BILLING)
    scans = [(f"e{k}", "S1", "DELIVERY_ATTEMPT", ts, None, None, 1, "SUCCESS") for k, ts in enumerate(successes)]
    return ships, bill, spark.createDataFrame(scans, SCAN_EVENTS_RAW)


def test_credit_is_posted_when_found_and_taken_back_when_doubted(spark):
    def postings(*times):
        return sorted((r.posting_month.month, r.booking_month.month, r.shipments, float(r.credit_change)) for r in C.credit_accruals(*_made_up(spark, times)).collect())

    assert postings("2025-01-25T10:00:00") == [(1, 1, 1, 5.0)]
    assert postings("2025-02-03T10:00:00", "2025-04-01T00:00:00", "2025-05-01T00:00:00") == [(2, 1, 1, 5.0), (4, 1, 1, -5.0)]
    assert postings("2025-02-03T10:00:00", "2025-02-28T23:59:59") == []
    assert postings("2025-01-20T23:59:59", "unknown") == []


def test_without_scans_every_month_is_never_scanned(spark):
    ships, bill, scans = _made_up(spark, [])
    rows = C.unresolved_outcomes(shipment_fact(ships, bill, scans), scans, scans).collect()
    assert [(r.reason, r.shipments, r.share, float(r.credit_at_stake)) for r in rows] == [("never_scanned", 1, 1.0, 5.0)]


def test_margin_and_fact_agree_on_the_credit(spark):
    fact = fact_for(spark, os.path.join(data_root(), "sf0.001"))
    total = lambda df, column: df.selectExpr(f"sum({column})").first()[0]
    assert total(C.guarantee_margin(fact), "total_credit_liability") == total(fact, "credit_liability")
