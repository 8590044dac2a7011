"""Stage jobs on the sf0.01 tables: laws of the writers and brute-force checks of the
order-dependent jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from parcelflow.operators import pricing as P
from parcelflow.operators import quality as Q
from parcelflow.plans import batch, stages
from parcelflow.sources import files as IO
from parcelflow.sources.published import published
from parcelflow.sources.tables import fresh_folder, read_table


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_bronze_writes_every_row(spark):
    d = folder()
    got = {r.source: r.rows_written for r in stages.bronze_extract(spark, d).collect()}
    assert got == {n: read_table(spark, d, n).count() for n in ("shipments", "billing", "scan_events")}


def test_silver_counts_match_the_queries(spark):
    d = folder()
    got = {(r.output, r.quarantine_reason): r.row_count for r in stages.silver_transform(spark, d).collect()}
    assert got[("clean_shipments", None)] == batch.clean_shipments(spark, d).count()
    assert got[("clean_events", None)] == batch.clean_events(spark, d).count()
    assert got[("first_attempts", None)] == batch.first_attempt_outcomes(spark, d).count()
    q = batch.quarantine_events(spark, d).groupBy("quarantine_reason").count().collect()
    assert {r.quarantine_reason: r["count"] for r in q} == {k[1]: v for k, v in got.items() if k[0] == "quarantined_events"}


def test_unload_reads_back_the_same_bag(spark):
    d = folder()
    for r in stages.unload_tables_csv(spark, d).collect():
        assert r.rows_written == r.rows_read_back
    fact = batch.shipment_fact(spark, d)
    out = fresh_folder(spark, "unload-law")
    IO.write_csv(fact, out)
    back = IO.read_csv(spark, out, fact.schema)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_sql_text_answer_equals_dataframe_answer(spark):
    d = folder()
    a = {tuple(r) for r in stages.credit_by_tier_sql(spark, d).collect()}
    b = {tuple(r) for r in batch.credit_liability_end_to_end(spark, d).collect()}
    assert a == b


def test_new_ids_follow_the_highest_and_never_collide(spark):
    d = folder()
    out = stages.assign_shipment_ids(spark, d).collect()
    batches = read_table(spark, d, "booking_batches").orderBy("run_ts", "batch_id", "line_no").collect()
    existing = {r.shipment_id for r in read_table(spark, d, "shipments").collect()}
    top = max(int(s[4:]) for s in existing if s and s.startswith("SHP-") and s[4:].isdigit())
    want = {(b.batch_id, b.line_no): f"SHP-{top + i + 1:08d}" for i, b in enumerate(batches)}
    assert {(r.batch_id, r.line_no): r.new_shipment_id for r in out} == want
    assert not ({r.new_shipment_id for r in out} & existing)


def test_row_positions_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    got = [r.k for r in P.row_positions(df, [F.col("k")]).orderBy("position").collect()]
    assert got == list(range(1000))


def test_live_append_matches_sequential_rules(spark):
    d = folder()
    report = {r.batch_id: (r.accepted, r.rows, r.violating_rows) for r in stages.live_booking_append(spark, d).collect()}
    rows = read_table(spark, d, "booking_batches").collect()
    known = {r.shipment_id for r in read_table(spark, d, "shipments").select("shipment_id").collect()}
    runs = {}
    for r in rows:
        runs.setdefault(r.batch_id, []).append(r)
    want = {}
    for bid in sorted(runs, key=lambda b: (min(x.run_ts for x in runs[b]), b)):
        run = runs[bid]
        ids = [x.shipment_id for x in run]
        bad = 0
        for x in run:
            missing = any(getattr(x, c) is None for c in ("shipment_id", "booking_timestamp", "promised_delivery_date", "invoice_date"))
            if missing or ids.count(x.shipment_id) > 1 or x.shipment_id in known:
                bad += 1
        want[bid] = (bad == 0, len(run), bad)
        if bad == 0:
            known |= set(ids)
    assert report == want


def test_audit_exports_have_the_summary_counts(spark):
    d = folder()
    summary = {(r.source, r.check_name): r.row_count for r in stages.notebook_quality_audit(spark, d).collect()}
    s = batch.load_sources(spark, d)
    dedup = Q.deduplicated_events(s.scan_events, s.shipments)
    assert summary[("scan_events", "conflicting_duplicate")] == Q.conflicting_duplicate_events(s.scan_events, s.shipments).count()
    assert summary[("scan_events", "timestamp_anomaly")] == Q.timestamp_anomalies(dedup, s.shipments).count()
    assert summary[("scan_events", "double_delivery_removed")] == Q.split_double_delivered(dedup).where("removed").count()
    assert summary[("shipments", "zero_scan")] == Q.zero_scan_shipments(s.shipments, s.scan_events).count()
    assert summary[("scan_events", "invalid_attempt_result")] == Q.invalid_attempt_results(dedup).count()


def test_every_raw_event_is_kept_or_reported(spark):
    d = folder()
    s = batch.load_sources(spark, d)
    kept = batch.clean_events(spark, d).select("event_id").distinct()
    quarantined = Q.quarantine_events(s.scan_events, s.shipments).select("event_id").distinct()
    removed = batch.split_double_delivered(spark, d).where("removed").select("event_id").distinct()
    lost = s.scan_events.select("event_id").distinct().join(kept.union(quarantined).union(removed), "event_id", "left_anti")
    assert lost.count() == 0


def test_monthly_totals_add_up_to_quarters(spark):
    d = folder()
    m = batch.finance_monthly(spark, d).groupBy(F.trunc("month_start", "quarter").alias("quarter_start"), "service_tier").agg(
        F.sum("total_shipments").alias("n"), F.sum("total_credit_liability").alias("c"), F.sum("total_billed").alias("b")
    )
    q = batch.finance_quarterly(spark, d).select("quarter_start", "service_tier", F.col("total_shipments").alias("n"), F.col("total_credit_liability").alias("c"), F.col("total_billed").alias("b"))
    assert sorted(tuple(r) for r in m.collect()) == sorted(tuple(r) for r in q.select(*m.columns).collect())


def test_load_stage_reads_bucketed_silver_without_shuffle(spark):
    d = folder()
    want = sorted(tuple(r) for r in batch.fact_for(spark, d).collect())
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        got = stages.shipment_fact_from_silver(spark, d)
        rows = sorted(tuple(r) for r in got.collect())
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows == want
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_every_raw_booking_and_invoice_is_kept_or_reported(spark):
    d = folder()
    s = batch.load_sources(spark, d)
    for raw, clean, quarantined in (
        (s.shipments, Q.clean_shipments(s.shipments), Q.quarantine_shipments(s.shipments)),
        (s.billing, Q.clean_billing(s.billing, s.shipments), Q.quarantine_billing(s.billing, s.shipments)),
    ):
        cols = raw.columns
        reported = quarantined.select(*cols)
        lost = raw.subtract(clean.select(*cols)).subtract(reported)
        assert lost.count() == 0
        assert clean.select(*cols).intersect(reported).count() == 0


def test_accepted_bookings_join_the_existing_rows_of_both_tables(spark):
    d = folder()
    accepted = [r.batch_id for r in stages.live_booking_append(spark, d).where("accepted").collect()]
    runs = read_table(spark, d, "booking_batches").where(F.col("batch_id").isin(accepted))
    for table, source in ((stages.BOOKED_SHIPMENTS, "shipments"), (stages.BOOKED_INVOICES, "billing")):
        old = read_table(spark, d, source)
        new = runs.select(*(F.col(c).cast(t) for c, t in old.dtypes))
        now = published(spark, table).select(*old.columns)
        assert now.count() == old.count() + new.count() > old.count()
        assert now.exceptAll(old.unionAll(new)).count() == 0


def test_warehouse_holds_the_operational_tables_after_a_reload(spark):
    d = folder()
    lines = {r.table_name: r for r in stages.warehouse_full_reload(spark, d).collect()}
    for name, (table, schema, amount) in stages.WAREHOUSE.items():
        source = published(spark, table)
        if name == "shipments":
            source = source.withColumn("is_guaranteed", stages.guarantee_flag("is_guaranteed"))
        loaded = published(spark, f"warehouse-{name}", schema)
        assert loaded.exceptAll(source.select(*loaded.columns)).count() == 0
        assert lines[name].row_count == source.count() == loaded.count()
        assert lines[name].amount_total == source.agg(F.sum(amount)).first()[0]
