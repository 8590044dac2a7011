"""Controls for finance and data operations over one data set folder.

They show money that was never billed or may still be owed, and scans that one source has and the other
lacks. Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import credit as C
from parcelflow.operators import event_store as E
from parcelflow.operators import pricing as P
from parcelflow.operators import quality as Q
from parcelflow.plans.batch import fact_for
from parcelflow.plans.outputs import written
from parcelflow.schemas import EVENT_COLS
from parcelflow.sources.landed import parse_landed_objects
from parcelflow.sources.published import append, publish, published
from parcelflow.sources.tables import load_sources, read_table


def draft_missing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return P.draft_invoices(Q.clean_shipments(s.shipments), s.billing, read_table(spark, data_dir, "fuel_index"), read_table(spark, data_dir, "tier_rules"))


def guarantee_margin_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.guarantee_margin(fact_for(spark, data_dir))


def unresolved_outcomes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return C.unresolved_outcomes(fact_for(spark, data_dir), s.scan_events, Q.deduplicated_events(s.scan_events, s.shipments))


def policy_credit_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return C.policy_differences(s.shipments, s.billing, s.scan_events)


def credit_accruals_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return C.credit_accruals(s.shipments, s.billing, s.scan_events)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.first_occurrences(parse_landed_objects(read_table(spark, data_dir, "landed_records")))


def stream_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_against_stream(Q.dedupe_events(load_sources(spark, data_dir).scan_events), _landed(spark, data_dir))


EVENT_STORE, HISTORY_LOAD, REJECTED_HISTORY = "event-store", "scan-history-load", "scan-history-rejected"


def backfill_history(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Add the rows of ``history`` that the published event store lacks and return all rows with their status.

    Rejected rows are published as they came. Doing it again loads nothing.
    """
    rows = written(E.history_with_status(history, published(spark, EVENT_STORE)), HISTORY_LOAD)
    publish(rows.where("status = 'rejected'").select(*EVENT_COLS), REJECTED_HISTORY)
    append(rows.where("status = 'loaded'").select(*EVENT_COLS), EVENT_STORE)
    return rows


def scan_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the event store from the landed stream, then load the scan history beside it."""
    publish(_landed(spark, data_dir).select(*EVENT_COLS), EVENT_STORE)
    rows = backfill_history(spark, load_sources(spark, data_dir).scan_events)
    return rows.groupBy(F.trunc("event_ts", "month").alias("event_month"), "status").agg(F.count(F.lit(1)).alias("row_count"))
