"""Batch jobs over one data set folder: quality findings, the fact and its reports.

Every public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame with the published columns. Jobs whose result is a stage
output (clean and quarantine tables, first attempts, deliveries, the fact) publish it in place of
the last one and return the rows read back from it; the others stay lazy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import event_date, guarantee_flag, parse_event_ts
from parcelflow.operators import delivery as D
from parcelflow.operators import quality as Q
from parcelflow.operators import reports as R
from parcelflow.operators.risk import breach_risk
from parcelflow.plans.outputs import written, written_csv, written_view
from parcelflow.schemas import VALID_ATTEMPT_RESULTS
from parcelflow.sources.tables import checkpointed, fresh_folder, load_sources, read_table, stored


def _src(spark: SparkSession, data_dir: str):
    return load_sources(spark, data_dir)


def _dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.deduplicated_events(s.scan_events, s.shipments)


def _clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.clean_events(s.scan_events, s.shipments)


def fact_for(spark: SparkSession, data_dir: str, policy: str = "default") -> DataFrame:
    s = _src(spark, data_dir)
    return D.shipment_fact(s.shipments, s.billing, s.scan_events, policy)


# ---------------------------------------------------------------------------------- scalars


def normalize_guarantee_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = read_table(spark, data_dir, "shipments")
    return ships.select("shipment_id", F.col("is_guaranteed").alias("raw_flag"), guarantee_flag("is_guaranteed").alias("is_guaranteed"))


def parse_event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "scan_events")
    ts = parse_event_ts("event_timestamp")
    return ev.select("event_id", "event_timestamp", ts.alias("event_ts"), event_date(ts).alias("event_date"))


# ---------------------------------------------------------------------------------- quality


def duplicate_shipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.find_duplicates(_src(spark, data_dir).shipments, "shipment_id")


def duplicate_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.find_duplicates(_src(spark, data_dir).billing, "shipment_id")


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.find_duplicates(_src(spark, data_dir).scan_events, "event_id")


def orphan_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.find_orphans(s.billing, s.shipments, "shipment_id").select(*s.billing.columns)


def orphan_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.find_orphans(s.scan_events, s.shipments, "shipment_id").select(*s.scan_events.columns)


def bad_date_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bad_date_shipments(_src(spark, data_dir).shipments)


def quarantine_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return written(Q.quarantine_billing(s.billing, s.shipments), "quarantined-billing")


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return written(Q.quarantine_events(s.scan_events, s.shipments), "quarantined-events")


def quarantine_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(Q.quarantine_shipments(_src(spark, data_dir).shipments), "quarantined-shipments")


def billing_quarantine_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.billing_quarantine_distinct(s.billing, s.shipments)


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return written(Q.clean_billing(s.billing, s.shipments), "clean-billing")


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(Q.clean_shipments(_src(spark, data_dir).shipments), "clean-shipments")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(_clean_events(spark, data_dir), "clean-events")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_events(_src(spark, data_dir).scan_events)


def conflicting_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.conflicting_duplicate_events(s.scan_events, s.shipments)


def invalid_attempt_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_attempt_results(_dedup(spark, data_dir))


def zero_scan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.zero_scan_shipments(s.shipments, s.scan_events)


def future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.future_events(Q.deduplicated_events(s.scan_events, s.shipments), s.shipments)


def pre_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.pre_booking_events(Q.deduplicated_events(s.scan_events, s.shipments), s.shipments)


def timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return Q.timestamp_anomalies(Q.deduplicated_events(s.scan_events, s.shipments), s.shipments)


def double_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.double_deliveries(_dedup(spark, data_dir))


def split_double_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated event with ``removed``; the removed rows are exported as CSV."""
    split = checkpointed(Q.split_double_delivered(_dedup(spark, data_dir)))
    written_csv(split.where("removed").drop("removed"), "double-delivered-events")
    return split


def attempt_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attempt_result_counts(_dedup(spark, data_dir))


def shipment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking with all of its scans; bookings never scanned keep one row of NULLs.

    Built as an inner join plus the unscanned bookings instead of one left outer join: the
    event side carries the hot test tag, and adaptive execution can split a skewed side of an
    inner join but not the inner side of an outer join.
    """
    s = _src(spark, data_dir)
    ships = s.shipments.select("shipment_id", "booking_timestamp", "service_tier")
    ev = s.scan_events.select(
        "shipment_id",
        "event_id",
        "event_type",
        parse_event_ts("event_timestamp").alias("event_ts"),
        "carrier_hub",
        "attempt_result",
    )
    scanned = ships.join(ev, "shipment_id", "inner")
    unscanned = ships.join(Q.parent_keys(ev, "shipment_id"), "shipment_id", "left_anti")
    return scanned.unionByName(unscanned, allowMissingColumns=True)


def repeated_events(events: DataFrame) -> DataFrame:
    """``quality.repeated_events``, stored for the checks that read them."""
    hashes = stored(Q.repeated_hashes(events), "repeated-hashes")
    return stored(Q.repeated_events(events, hashes), "repeated-events")


def quality_summary(spark: SparkSession, data_dir: str, repeated: DataFrame | None = None) -> DataFrame:
    """Row counts per source and check, every check present even when zero.

    Counts come from the shared flag tables, so each source is aggregated a few times in total
    instead of once per check: one pass over the flagged shipments, billing and events, one over
    the deduplicated events with their timestamp and double-delivery flags. Events with a repeated id
    are stored first, unless the caller has them as ``repeated``; only they are compared with each other.
    """
    s = _src(spark, data_dir)
    ships, bill, ev = s.shipments, s.billing, s.scan_events
    repeated = repeated_events(ev) if repeated is None else repeated
    ship_counts = Q.flag_shipments(ships).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicate"),
        F.count_if(F.col("is_bad_date")).alias("incorrect_delivery_date"),
    ).crossJoin(Q.zero_scan_shipments(ships, ev).agg(F.count(F.lit(1)).alias("zero_scan")))
    bill_counts = Q.flag_billing(bill, ships).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicate"),
        F.count_if(F.col("is_orphan")).alias("orphaned"),
    )
    dedup = Q.deduplicated_events(ev, ships, repeated)
    dd = Q.double_deliveries(dedup)
    dedup_flags = Q.timestamp_flags(dedup, ships).join(
        dd.select("shipment_id").withColumn("_dd", F.lit(True)).hint("shuffle_hash"), "shipment_id", "left"
    )
    res = F.col("attempt_result")
    invalid = (F.col("event_type") == "DELIVERY_ATTEMPT") & (res.isNull() | ~res.isin(*VALID_ATTEMPT_RESULTS))
    ev_counts = (
        Q.flag_quality(ev, "event_id", ships, "shipment_id", repeated)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_duplicate")).alias("duplicate"),
            F.count_if(F.col("is_orphan")).alias("orphaned"),
        )
        .crossJoin(Q.conflicting_duplicate_events(repeated, ships).agg(F.count(F.lit(1)).alias("conflicting_duplicate")))
        .crossJoin(
            dedup_flags.agg(
                F.count(F.lit(1)).alias("deduplicated"),
                F.count_if(invalid).alias("invalid_attempt_result"),
                F.count_if(F.col("is_future")).alias("future"),
                F.count_if(F.col("is_pre_booking")).alias("pre_booking"),
                F.count_if(F.col("is_future") | F.col("is_pre_booking")).alias("timestamp_anomaly"),
                F.count_if(F.col("_dd").isNotNull()).alias("double_delivery_removed"),
            )
        )
        .crossJoin(dd.agg(F.count(F.lit(1)).alias("double_delivery")))
    )
    order = {
        "shipments": ["rows", "duplicate", "incorrect_delivery_date", "zero_scan"],
        "billing": ["rows", "duplicate", "orphaned"],
        "scan_events": [
            "rows", "duplicate", "orphaned", "conflicting_duplicate", "deduplicated", "invalid_attempt_result",
            "future", "pre_booking", "timestamp_anomaly", "double_delivery", "double_delivery_removed",
        ],
    }
    parts = []
    for source, counts in (("shipments", ship_counts), ("billing", bill_counts), ("scan_events", ev_counts)):
        checks = order[source]
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
        parts.append(
            counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, row_count)").select(
                F.lit(source).alias("source"), "check_name", "row_count"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------------- delivery


def attempt_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.attempt_sequence(_clean_events(spark, data_dir)).drop("carrier_hub")


def first_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(D.first_attempt_outcomes(_clean_events(spark, data_dir)).drop("carrier_hub"), "first-attempts")


def actual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(D.actual_deliveries(_clean_events(spark, data_dir)), "actual-deliveries")


FACT_VIEW = "shipment_fact"


def shipment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default-policy fact, published in place of the last one and readable in SQL by its name."""
    return written_view(fact_for(spark, data_dir, "default"), "shipment-fact", FACT_VIEW)


def shipment_fact_job_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_for(spark, data_dir, "job")


def shipment_fact_notebook_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_for(spark, data_dir, "notebook")


# ---------------------------------------------------------------------------------- reports


def credit_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.credit_by_tier(fact_for(spark, data_dir))


def credit_liability_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to credit liability per service tier under the default policy, in one plan."""
    return R.credit_by_tier(fact_for(spark, data_dir))


def finance_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.finance_report(fact_for(spark, data_dir), "quarter")


def finance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.finance_report(fact_for(spark, data_dir), "month")


def fda_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fda_by_segment(fact_for(spark, data_dir))


def fda_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fda_overall(fact_for(spark, data_dir))


def fda_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fda_by_weekday(fact_for(spark, data_dir))


def weakest_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weakest_weekdays(R.fda_by_weekday(fact_for(spark, data_dir)), "RESIDENTIAL")


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return R.shipment_activity(Q.deduplicated_events(s.scan_events, s.shipments))


def hub_fda_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hub_fda_monthly(_activity(spark, data_dir))


def in_transit_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return R.in_transit_shipments(s.shipments, s.scan_events)


def delivery_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    activity = R.shipment_activity(Q.deduplicated_events(s.scan_events, s.shipments))
    return R.delivery_lead_time_quantiles(Q.clean_shipments(s.shipments), activity)


def approx_distinct_shipments_by_hub_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_shipments_by_hub_month(read_table(spark, data_dir, "scan_events"))


def ops_fda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations report run: the segment table is returned; the overall rate, the weekday
    table and the weakest residential weekdays are written next to it as Parquet."""
    fact = checkpointed(fact_for(spark, data_dir))
    out = fresh_folder(spark, "ops-fda-report")
    weekday = R.fda_by_weekday(fact)
    R.fda_overall(fact).write.parquet(f"{out}/fda_overall")
    weekday.write.parquet(f"{out}/fda_by_weekday")
    R.weakest_weekdays(weekday, "RESIDENTIAL").write.parquet(f"{out}/weakest_residential_weekdays")
    return R.fda_by_segment(fact)


def credit_by_breach_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.credit_by_breach_cause(fact_for(spark, data_dir))


def billing_reconciliation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return R.billing_reconciliation(s.shipments, s.billing)


def daily_breach_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return R.daily_breach_watch(s.shipments, Q.deduplicated_events(s.scan_events, s.shipments))


#: The day for which the finance report is reissued unless another one is asked for.
REPORT_DAY = date(2025, 5, 15)


def finance_report_as_of(spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """The finance reports from what was known when the day ``as_of`` began, without the quarter and the
    month that it lies in."""
    s, day = _src(spark, data_dir), F.lit(as_of)
    fact = D.shipment_fact(
        s.shipments.where(F.col("booking_timestamp") < day), s.billing.where(F.col("invoice_date") < day),
        s.scan_events.where(parse_event_ts("event_timestamp") < day),
    )
    parts = []
    for grain in ("quarter", "month"):
        start = F.col(f"{grain}_start")
        report = R.finance_report(fact, grain).where(start != F.trunc(day, grain))
        parts.append(report.withColumn("grain", F.lit(grain)).withColumn("period_start", start).drop(start, grain))
    both = parts[0].unionByName(parts[1])
    return both.select("grain", "period_start", *[c for c in both.columns if c not in ("grain", "period_start")])


def breach_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each delivered booking of the last closed year was to miss its promise."""
    return breach_risk(checkpointed(fact_for(spark, data_dir)))
