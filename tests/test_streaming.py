"""Streaming jobs on made-up landed objects, run in two steps from one checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from parcelflow.schemas import LANDED_OBJECTS
from parcelflow.sources.published import publish, published
from parcelflow.sources.tables import fresh_folder
from parcelflow.streaming import landing as L
from parcelflow.streaming.exposure import delivery_scans, exposure_sink


def _record(event_id, shipment, ts, result="SUCCESS", etype="DELIVERY_ATTEMPT"):
    return (
        '{"event_id": "%s", "shipment_id": "%s", "event_type": "%s", "event_timestamp": "%s", '
        '"carrier_hub": "H1", "attempt_result": "%s"}' % (event_id, shipment, etype, ts, result)
    )


def _land(spark, folder, key, arrival, records):
    # made-up landed object: records written back to back without a delimiter
    spark.createDataFrame([(key, arrival, "".join(records))], LANDED_OBJECTS).coalesce(1).write.mode("append").parquet(folder)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_dedupe_emits_once_and_first_attempt_is_corrected(spark):
    root = fresh_folder(spark, "stream-test")
    source, deduped, changelog = f"{root}/source", f"{root}/deduped", f"{root}/first"
    t0 = dt.datetime(2025, 1, 1, 12)

    def step():
        objects = L.landed_object_stream(spark, source)
        _run(
            L.dedupe_records(L.record_stream(objects))
            .writeStream.format("parquet")
            .option("path", deduped)
            .option("checkpointLocation", f"{root}/ck-dedupe")
            .trigger(availableNow=True)
            .start()
        )
        stream = spark.readStream.schema(spark.read.parquet(deduped).schema).parquet(deduped)
        _run(
            L.first_attempts(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{root}/ck-first")
            .foreachBatch(L.changelog_sink(changelog))
            .trigger(availableNow=True)
            .start()
        )

    _land(spark, source, "obj-1", t0, [_record("e2", "S1", "2025-01-01T10:00:00"), _record("x", "S2", "2025-01-01T09:00:00", "FAILED_REFUSED")])
    step()
    first = {r.shipment_id: (r.event_id, r.fda) for r in L.first_from_changelog(spark, changelog).collect()}
    assert first == {"S1": ("e2", 1), "S2": ("x", 0)}

    late = [
        _record("e1", "S1", "2025-01-01T08:00:00", "FAILED_NO_ONE_HOME"),
        _record("e2", "S1", "2025-01-01T10:00:00.5", "SUCCESS"),
    ]
    _land(spark, source, "obj-2", t0 + dt.timedelta(hours=5), late)
    step()
    first = {r.shipment_id: (r.event_id, r.fda) for r in L.first_from_changelog(spark, changelog).collect()}
    assert first == {"S1": ("e1", 0), "S2": ("x", 0)}
    ids = sorted(r.event_id for r in spark.read.parquet(deduped).collect())
    assert ids == ["e1", "e2", "x"]
    kept = spark.read.parquet(deduped).where("event_id = 'e2'").collect()[0]
    assert kept.event_timestamp == "2025-01-01T10:00:00" and kept.arrival_ts == t0


def test_an_attempt_after_its_state_expired_does_not_replace_the_first(spark):
    log = f"{fresh_folder(spark, 'stream-test')}/first"
    columns = "shipment_id string, event_id string, attempt_result string, fda_data_quality_flag boolean, fda int, first_attempt_date date, attempt_ts timestamp_ntz"
    for batch, (event, result, day) in enumerate([("e1", "FAILED_REFUSED", 1), ("e2", "SUCCESS", 28)]):
        ts = dt.datetime(2025, 1, day, 9)
        L.changelog_sink(log)(spark.createDataFrame([("S1", event, result, False, batch, ts.date(), ts)], columns), batch)
    assert [(r.event_id, r.fda) for r in L.first_from_changelog(spark, log).collect()] == [("e1", 0)]


def test_dedupe_keeps_objects_from_an_old_backlog(spark):
    root = fresh_folder(spark, "stream-test")
    t0 = dt.datetime(2025, 1, 1, 12)
    for n, (event, days) in enumerate([("new", 0), ("newer", 1), ("backlog", -60)]):
        _land(spark, f"{root}/source", f"obj-{n}", t0 + dt.timedelta(days), [_record(event, "S1", "2025-01-01T10:00:00")])
        records = L.record_stream(L.landed_object_stream(spark, f"{root}/source"))
        _run(L.dedupe_records(records).writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    assert sorted(r.event_id for r in spark.read.parquet(f"{root}/out").collect()) == ["backlog", "new", "newer"]


def test_credit_is_taken_back_after_a_second_delivery_scan(spark):
    root = fresh_folder(spark, "stream-test")
    name = root.rsplit("/", 1)[1]
    # made-up booking: guaranteed, promised for 1 January
    terms = [("S1", "GROUND", dt.date(2025, 1, 1), True, Decimal("10.00"))]
    publish(spark.createDataFrame(terms, "shipment_id string, service_tier string, promised_delivery_date date, is_guaranteed boolean, total_billed decimal(10,2)"), f"{name}-terms")
    totals = []
    for event, ts in [("e1", "2025-01-03T10:00:00"), ("e2", "unknown")]:
        _land(spark, f"{root}/source", event, dt.datetime(2025, 1, 4), [_record(event, "S1", ts)])
        records = L.record_stream(L.landed_object_stream(spark, f"{root}/source"))
        sink = exposure_sink(name, f"{name}-terms", f"{root}/log")
        _run(delivery_scans(records).writeStream.outputMode("update").option("checkpointLocation", f"{root}/ck").foreachBatch(sink).trigger(availableNow=True).start())
        totals.append([(r.delivery_date.day, r.deliveries, r.breaches, float(r.total_credit_liability)) for r in published(spark, name).collect()])
    assert totals == [[(3, 1, 1, 5.0)], []]


def _operators(query):
    _run(query)
    return {state.operatorName for progress in query.recentProgress for state in progress.stateOperators}


def test_state_is_kept_by_spark_and_the_first_copy_of_a_batch_wins(spark):
    root = fresh_folder(spark, "stream-test")
    t0 = dt.datetime(2025, 1, 1, 12)
    for key, hours, result in [("obj-2", 2, "FAILED_REFUSED"), ("obj-1", 1, "SUCCESS"), ("obj-3", 3, "FAILED_NO_ACCESS")]:
        _land(spark, f"{root}/source", key, t0 + dt.timedelta(hours=hours), [_record("e1", "S1", "2025-01-01T10:00:00", result)] * 2)
    records = L.record_stream(L.landed_object_stream(spark, f"{root}/source"))
    deduped = L.dedupe_records(records).writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck")
    assert _operators(deduped.trigger(availableNow=True).start()) == {"dedupeWithinWatermark"}
    assert [(r.attempt_result, r.arrival_ts) for r in spark.read.parquet(f"{root}/out").collect()] == [("SUCCESS", t0 + dt.timedelta(hours=1))]


def test_only_a_changed_first_attempt_is_emitted_again(spark):
    root = fresh_folder(spark, "stream-test")
    operators = set()
    for event, hour in [("e2", 10), ("e3", 11), ("e1", 9)]:
        _land(spark, f"{root}/source", event, dt.datetime(2025, 1, 1, 12), [_record(event, "S1", f"2025-01-01T{hour:02d}:00:00")])
        records = L.record_stream(L.landed_object_stream(spark, f"{root}/source"))
        first = L.first_attempts(records).writeStream.outputMode("update").option("checkpointLocation", f"{root}/ck")
        operators |= _operators(first.foreachBatch(L.changelog_sink(f"{root}/first")).trigger(availableNow=True).start())
    assert operators == {"stateStoreSave"}
    assert sorted(r.event_id for r in spark.read.parquet(f"{root}/first").collect()) == ["e1", "e2"]
