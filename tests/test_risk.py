"""Breach risk: as good as the tiers' rates at least, safe for odd bookings, blind to later outcomes."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from conftest import data_root
from parcelflow.operators.risk import breach_risk
from parcelflow.plans import batch
from parcelflow.sources.tables import checkpointed


def test_risk_is_no_worse_than_the_rate_of_the_tier(spark):
    fact = checkpointed(batch.fact_for(spark, os.path.join(data_root(), "sf0.01")))
    scores = {r.shipment_id: r for r in breach_risk(fact).collect()}
    assert all(0 <= r.breach_probability <= 1 for r in scores.values())
    known = fact.where("is_breached IS NOT NULL").select("shipment_id", "service_tier", F.col("is_breached").cast("int").alias("late"), "booking_timestamp").collect()
    first, opened = min(r.booking_timestamp for r in known if r.shipment_id in scores), max(r.booking_timestamp for r in known)
    train = [r for r in known if r.booking_timestamp < first]
    assert len(train) > 1000 and opened.strftime("%Y-%m") not in {r.booking_timestamp.strftime("%Y-%m") for r in known if r.shipment_id in scores}
    overall = sum(r.late for r in train) / len(train)
    rates = {t: (sum(r.late for r in train if r.service_tier == t), sum(r.service_tier == t for r in train)) for t in {r.service_tier for r in train}}
    test = [r for r in known if r.shipment_id in scores]
    plain = sum(((rates[r.service_tier][0] / rates[r.service_tier][1] if r.service_tier in rates else overall) - r.late) ** 2 for r in test) / len(test)
    assert sum((scores[r.shipment_id].breach_probability - r.late) ** 2 for r in test) / len(test) <= 1.01 * plain

    held = F.col("booking_timestamp") >= F.lit(first)
    turned = breach_risk(fact.withColumn("is_breached", F.when(held, ~F.col("is_breached")).otherwise(F.col("is_breached"))).withColumn("region", F.when(held, F.lit("unheard of")).otherwise(F.col("region"))))
    assert turned.where("breach_probability IS NULL").count() == 0 and turned.count() == len(test)


def test_scores_in_a_session_with_job_tags(spark):
    tagged = spark.newSession()
    tagged.addTag("nightly")
    days = [datetime(2022, 1, 3, 9) + timedelta(days=7 * k) for k in range(150)]
    rows = [(f"S{k}", day, date(day.year, day.month, day.day) + timedelta(days=2), "GROUND" if k % 3 else "EXPRESS", k % 3 == 0 or k % 10 == 0) for k, day in enumerate(days)]
    fact = tagged.createDataFrame(rows, "shipment_id string, booking_timestamp timestamp_ntz, promised_delivery_date date, service_tier string, is_breached boolean")
    fact = fact.select("*", F.lit("WEST").alias("region"), F.lit(None).cast("string").alias("customer_type"), F.lit("true").alias("is_guaranteed"))
    scores = {r.shipment_id: r.breach_probability for r in breach_risk(fact).collect()}
    assert len(scores) > 50
    assert min(p for s, p in scores.items() if int(s[1:]) % 3 == 0) > 0.5 > max(p for s, p in scores.items() if int(s[1:]) % 3)
