"""Copies of events are looked for among the repeated ids alone."""

from __future__ import annotations

import re
from collections import Counter

from parcelflow.operators import quality as Q
from parcelflow.plans import batch
from parcelflow.schemas import SCAN_EVENTS_RAW


def operators(df, name):
    """How often the physical plan of ``df`` has an operator of that name."""
    return len(re.findall(rf"\b{name}\b", df._jdf.queryExecution().sparkPlan().toString()))


def test_stored_repeats_give_the_same_events_in_one_shuffle(spark, tmp_path):
    def event(event_id, shipment, hub="A", result=None):
        values = {"event_id": event_id, "shipment_id": shipment, "event_type": "DELIVERY_ATTEMPT", "carrier_hub": hub, "attempt_result": result}
        return tuple(values.get(f.name) for f in SCAN_EVENTS_RAW)

    rows = [event(None, "S1"), event(None, "S1"), event("once", "S1", result="SUCCESS"), event("lost", "unknown"), event("none", None)]
    rows += [event("twice", "S2", "B"), event("twice", "S2", "A"), event("moved", "unknown", "A"), event("moved", "S1", "B", "SUCCESS")]
    ids = "shipment_id string, booking_timestamp timestamp_ntz"
    for name, df in (("events", spark.createDataFrame(rows, SCAN_EVENTS_RAW)), ("shipments", spark.createDataFrame([("S1", None), ("S1", None), ("S2", None)], ids))):
        df.write.parquet(f"{tmp_path}/{name}")
    events, shipments = spark.read.parquet(f"{tmp_path}/events"), spark.read.parquet(f"{tmp_path}/shipments")
    repeated = batch.repeated_events(events)
    assert sorted(r.event_id for r in repeated.collect()) == ["moved"] * 2 + ["twice"] * 2
    found = Q.deduplicated_events(events, shipments, repeated)
    assert Counter(found.collect()) == Counter(Q.deduplicated_events(events, shipments).collect())
    assert [(r.shipment_id, r.carrier_hub) for r in found.where("event_id IN ('twice', 'moved')").orderBy("event_id").collect()] == [("S1", "B"), ("S2", "A")]
    assert Counter(Q.flag_quality(events, "event_id", shipments, repeated=repeated).collect()) == Counter(Q.flag_quality(events, "event_id", shipments).collect())
    # Sorting by shipment would hold all scans of the busiest one in one task.
    assert operators(Q.timestamp_flags(found, shipments), "SortMergeJoin") == 0


def test_only_repeated_ids_are_compared_row_by_row(spark):
    def event(event_id, hub, shipment="S1"):
        values = {"event_id": event_id, "shipment_id": shipment, "event_type": "HUB_SCAN", "carrier_hub": hub}
        return tuple(values.get(f.name) for f in SCAN_EVENTS_RAW)

    rows = [event("once", "A"), event(None, "A"), event(None, "B"), event("aab", "A"), event("aab", "A"), event("aab", "B"), event("orphan", "A"), event("orphan", "B", "unknown")]
    events = spark.createDataFrame(rows, SCAN_EVENTS_RAW)
    assert sorted(r.event_id for r in Q.repeated_events(events).collect()) == ["aab"] * 3 + ["orphan"] * 2
    shipments = spark.createDataFrame([("S1",), ("S1",)], "shipment_id string")
    assert [(r.event_id, r.carrier_hub) for r in Q.conflicting_duplicate_events(events, shipments).collect()] == [("aab", "B")]
