"""Approximate queries against brute-force exact answers on the sf0.01 tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from conftest import data_root
from parcelflow.functions import hours_between, parse_event_ts
from parcelflow.operators import quality as Q
from parcelflow.plans import batch
from parcelflow.sources.tables import load_sources, read_table


def test_distinct_shipments_exact_when_small_close_when_large(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {(r.carrier_hub, r.month_start): (r.exact_rows, r.approx_shipments) for r in batch.approx_distinct_shipments_by_hub_month(spark, d).collect()}
    ev = read_table(spark, d, "scan_events").withColumn("_ts", parse_event_ts("event_timestamp"))
    exact = (
        ev.where(F.col("shipment_id").isNotNull() & F.col("_ts").isNotNull())
        .groupBy("carrier_hub", F.trunc(F.to_date("_ts"), "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("shipment_id").alias("ids"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        rows, approx = got[(r.carrier_hub, r.m)]
        assert rows == r.rows
        if r.ids < 100:
            assert approx == r.ids
        else:
            assert abs(approx - r.ids) <= 0.05 * r.ids


def test_lead_time_quantiles_within_rank_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = batch.delivery_lead_time_quantiles(spark, d).collect()
    s = load_sources(spark, d)
    ships = Q.clean_shipments(s.shipments).select("shipment_id", "service_tier", "booking_timestamp")
    ev = Q.clean_events(s.scan_events, s.shipments).withColumn("_ts", parse_event_ts("event_timestamp"))
    ok = ev.where((F.col("event_type") == "DELIVERY_ATTEMPT") & (F.col("attempt_result") == "SUCCESS") & F.col("_ts").isNotNull())
    leads = ships.join(ok.select("shipment_id", "_ts"), "shipment_id").select("service_tier", hours_between("booking_timestamp", "_ts").alias("lead"))
    by_tier: dict = {}
    for r in leads.collect():
        by_tier.setdefault(r.service_tier, []).append(r.lead)
    for r in got:
        values = sorted(by_tier[r.service_tier])
        n = len(values)
        assert r.delivered == n
        target = r.quantile * n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.lead_time_hours]
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n) + 1
