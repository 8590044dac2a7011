"""Business rules on small hand-made rows: duplicates, orphans, breach, credit and FDA."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelflow.operators import delivery as D
from parcelflow.operators import quality as Q
from parcelflow.schemas import BILLING, SCAN_EVENTS_RAW, SHIPMENTS_RAW


def ships(spark, rows):
    return spark.createDataFrame(rows, SHIPMENTS_RAW)


def events(spark, rows):
    return spark.createDataFrame(rows, SCAN_EVENTS_RAW)


def bills(spark, rows):
    return spark.createDataFrame(rows, BILLING)


def S(sid, booked="2024-01-01 10:00:00", promised="2024-01-03", tier="GROUND", flag="t", kg="1.00", region="GTA", ctype="RESIDENTIAL"):
    return (sid, dt.datetime.fromisoformat(booked), dt.date.fromisoformat(promised), region, ctype, tier, flag, Decimal(kg))


def E(eid, sid, etype="DELIVERY_ATTEMPT", ts="2024-01-02T10:00:00", result="SUCCESS", hub="HUB-1"):
    return (eid, sid, etype, ts, hub, ts[:10] if ts else None, 1 if etype == "DELIVERY_ATTEMPT" else None, result if etype == "DELIVERY_ATTEMPT" else None)


def Bl(sid, total="100.00"):
    return (sid, dt.date(2024, 1, 2), Decimal("80.00"), Decimal("0.1000"), Decimal("8.00"), Decimal("12.00"), Decimal(total) if total else None)


def test_duplicates_return_every_copy(spark):
    df = spark.createDataFrame([(k,) for k in ("p", "q", "p", "r", "p", "r")], "shipment_id string")
    counts = sorted((r.shipment_id, r.key_count) for r in Q.find_duplicates(df, "shipment_id").collect())
    assert counts == [("p", 3), ("p", 3), ("p", 3), ("r", 2), ("r", 2)]


def test_orphans_have_no_row_with_their_key(spark):
    invoices = spark.createDataFrame([("k7",), ("k9",), ("k9",), (None,)], "shipment_id string")
    bookings = spark.createDataFrame([("k7",), ("k8",), (None,)], "shipment_id string")
    assert sorted(str(r.shipment_id) for r in Q.find_orphans(invoices, bookings, "shipment_id").collect()) == ["None", "k9", "k9"]


def test_null_keys_are_orphans_but_not_duplicates(spark):
    df = spark.createDataFrame([(None,), (None,)], "shipment_id string")
    parent = spark.createDataFrame([("SHP-1",)], "shipment_id string")
    assert Q.find_duplicates(df, "shipment_id").count() == 0
    assert Q.find_orphans(df, parent, "shipment_id").count() == 2


def breach_and_credit(spark, guaranteed, actual, promised, billed):
    df = spark.createDataFrame(
        [("S", guaranteed, actual, promised, billed)],
        "shipment_id string, is_guaranteed boolean, actual_delivery_date date, promised_delivery_date date, total_billed decimal(10,2)",
    )
    r = D.calculate_credit_liability(D.calculate_is_breached(df)).collect()[0]
    return r.is_breached, r.credit_liability


def test_credit_is_half_the_invoice_of_a_late_guaranteed_parcel(spark):
    due, billed = dt.date(2023, 2, 28), Decimal("37.30")
    late, early = dt.date(2023, 3, 1), dt.date(2023, 2, 27)
    assert breach_and_credit(spark, True, late, due, billed) == (True, Decimal("18.650"))
    assert breach_and_credit(spark, False, late, due, billed) == (True, Decimal("0.000"))
    assert breach_and_credit(spark, True, early, due, billed) == (False, Decimal("0.000"))
    assert breach_and_credit(spark, True, None, due, billed) == (None, Decimal("0.000"))
    # without an invoice the credit cannot be priced
    assert breach_and_credit(spark, True, late, due, None) == (True, None)


def test_delivery_late_on_the_promised_day_is_not_a_breach(spark):
    fact = D.shipment_fact(
        ships(spark, [S("A", promised="2024-01-02")]),
        bills(spark, [Bl("A")]),
        events(spark, [E("e1", "A", ts="2024-01-02T23:59:59.999999")]),
    ).collect()[0]
    assert fact.is_breached is False and fact.credit_liability == Decimal("0.000")


def test_untrusted_first_result_and_unattempted_shipment(spark):
    fact = D.shipment_fact(
        ships(spark, [S("A"), S("B"), S("C")]),
        bills(spark, [Bl("A"), Bl("B"), Bl("C")]),
        events(
            spark,
            [
                E("a1", "A", ts="2024-01-02T09:00:00", result=None),
                E("a2", "A", ts="2024-01-02T12:00:00"),
                E("b1", "B", ts="2024-01-02T09:00:00", result="success"),
                E("c0", "C", etype="PICKUP"),
            ],
        ),
    )
    rows = {r.shipment_id: r for r in fact.collect()}
    assert rows["A"].fda_data_quality_flag is True and rows["A"].fda is None
    assert rows["B"].fda_data_quality_flag is True and rows["B"].fda is None
    c = rows["C"]
    assert (c.fda, c.fda_data_quality_flag, c.is_breached, c.credit_liability) == (None, None, None, Decimal("0.000"))


def test_same_time_attempts_break_ties_by_event_id(spark):
    ev = events(spark, [E("e2", "A", result="FAILED_NO_ACCESS"), E("e1", "A", result="SUCCESS")])
    first = D.first_attempt_outcomes(ev).collect()[0]
    assert first.event_id == "e1" and first.fda == 1


def test_double_delivery_by_policy(spark):
    s = ships(spark, [S("A", promised="2024-01-01")])
    b = bills(spark, [Bl("A")])
    ev = events(spark, [E("e1", "A", ts="2024-01-02T10:00:00"), E("e2", "A", ts="2024-01-03T10:00:00")])
    job = D.shipment_fact(s, b, ev, "job").collect()
    default = D.shipment_fact(s, b, ev, "default").collect()
    assert len(job) == 2 and sum(r.credit_liability for r in job) == Decimal("100.000")
    assert len(default) == 1 and default[0].fda is None and default[0].is_breached is None


def test_row_failing_two_checks_is_quarantined_once_per_reason(spark):
    b = bills(spark, [Bl("X"), Bl("X")])
    s = ships(spark, [S("A")])
    reasons = sorted(r.quarantine_reason for r in Q.quarantine_billing(b, s).collect())
    assert reasons == ["duplicate", "duplicate", "orphaned", "orphaned"]


def test_copies_a_a_b(spark):
    a = E("e1", "S", etype="PICKUP", ts="2024-01-02T10:00:00")
    b = E("e1", "S", etype="PICKUP", ts="2024-01-02T10:00:00", hub="HUB-X")
    ev = events(spark, [a, a, b])
    s = ships(spark, [S("S")])
    assert Q.find_duplicates(ev, "event_id").count() == 3
    assert [r.carrier_hub for r in Q.conflicting_duplicate_events(ev, s).collect()] == ["HUB-X"]
    assert Q.dedupe_events(ev).count() == 1


def test_dedupe_does_not_depend_on_input_order(spark):
    rows = [E("e1", "S", ts="2024-01-02T10:00:00", hub=h) for h in ("H3", "H1", "H2")] + [E("e1", "S", ts=None, hub="H0")]
    picks = {Q.dedupe_events(events(spark, rows[i:] + rows[:i]).repartition(3)).collect()[0].carrier_hub for i in range(4)}
    assert picks == {"H1"}


def test_events_before_booking_and_after_the_latest_booking(spark):
    s = ships(spark, [S("A", booked="2024-01-01 10:00:00"), S("B", booked="2024-01-05 10:00:00")])
    ev = events(
        spark,
        [
            E("early", "A", etype="PICKUP", ts="2024-01-01T09:00:00"),
            E("late", "A", etype="PICKUP", ts="2024-01-06T09:00:00"),
            E("junk", "A", etype="PICKUP", ts="unknown"),
        ],
    )
    out = {r.event_id: (r.is_future, r.is_pre_booking) for r in Q.timestamp_anomalies(Q.deduplicated_events(ev, s), s).collect()}
    assert out == {"early": (False, True), "late": (True, False)}


def test_numbering_splits_a_hot_key_and_matches_row_number(spark):
    from pyspark.sql import Window

    from parcelflow.operators.ordering import row_number_within

    hot = [("HOT", i, f"e{i:05d}") for i in range(3000)]
    cold = [(f"K{i % 40}", i % 7, f"c{i:05d}") for i in range(400)]
    df = spark.createDataFrame(hot + cold + [(None, 1, "n1"), (None, 0, "n2")], "k string, t int, id string").repartition(6)
    order = [F.col("t").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = {r.id: r.rn for r in row_number_within(df, "k", order, out="rn", partitions=8).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert got == want


def test_same_day_cutoff(spark):
    from parcelflow.operators.pricing import promise_date_audit

    rules = spark.createDataFrame(
        [("SAME_DAY", 0, 15), ("GROUND", 3, None)], "service_tier string, promise_offset_days int, cutoff_hour int"
    )
    s = ships(
        spark,
        [
            S("A", booked="2024-03-01 14:59:59", promised="2024-03-01", tier="SAME_DAY"),
            S("B", booked="2024-03-01 15:00:00", promised="2024-03-01", tier="SAME_DAY"),
            S("C", booked="2024-03-01 18:00:00", promised="2024-03-04", tier="GROUND"),
            S("D", booked="2024-03-01 18:00:00", promised="2024-03-04", tier="NEXT_DAY"),
        ],
    )
    got = {r.shipment_id: (r.expected_promised_date, r.matches) for r in promise_date_audit(s, rules).collect()}
    assert got == {
        "A": (dt.date(2024, 3, 1), True),
        "B": (dt.date(2024, 3, 2), False),
        "C": (dt.date(2024, 3, 4), True),
        "D": (None, None),
    }
