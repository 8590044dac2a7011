"""Delivery outcomes and the shipment fact.

First-attempt outcome (FDA), actual delivery, breach and credit liability. The three policies
reproduce the two historical ways of building the fact plus a default that guarantees one row
per shipment:

============  =====================  ========================  ==================
policy        duplicate event ids    double deliveries         bad shipments
============  =====================  ========================  ==================
``default``   keep one per id        drop the shipment's       removed
                                     events
``job``       drop every copy        keep; one fact row per    removed
                                     success
``notebook``  keep one per id        drop the shipment's       kept (raw rows)
                                     events
============  =====================  ========================  ==================
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import event_date, guarantee_flag, parse_event_ts
from parcelflow.operators import quality as Q
from parcelflow.operators.ordering import row_number_within
from parcelflow.schemas import (
    BILLING_VALUE_COLS,
    DELIVERY_ATTEMPT,
    FACT_COLS,
    SHIPMENT_ID,
    SUCCESS,
    VALID_ATTEMPT_RESULTS,
)

# Share of the invoice credited back when a guaranteed shipment is late.
CREDIT_RATE = Decimal("0.5")


@dataclass(frozen=True)
class Policy:
    name: str
    drop_all_duplicate_events: bool
    keep_double_deliveries: bool
    clean_shipments: bool


POLICIES = {
    "default": Policy("default", False, False, True),
    "job": Policy("job", True, True, True),
    "notebook": Policy("notebook", False, False, False),
}


def delivery_attempts(events: DataFrame) -> DataFrame:
    """Attempt rows with their parsed time."""
    return events.where(F.col("event_type") == DELIVERY_ATTEMPT).withColumn(
        "event_ts", parse_event_ts("event_timestamp")
    )


def attempt_window() -> Window:
    """Attempts per shipment by parsed time (NULL last), ties by event id; the scanner's own
    attempt number is not trusted for ordering."""
    return Window.partitionBy(SHIPMENT_ID).orderBy(
        F.col("event_ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()
    )


def attempt_sequence(events: DataFrame) -> DataFrame:
    """Every attempt numbered 1..n within its shipment.

    Numbered with ``row_number_within``, so a shipment with a huge number of attempts is
    numbered by several tasks instead of one.
    """
    attempts = delivery_attempts(events).select(
        SHIPMENT_ID,
        "event_id",
        "event_ts",
        "attempt_result",
        F.col("attempt_number").alias("reported_attempt_number"),
        "carrier_hub",
    )
    order = [F.col("event_ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
    return row_number_within(attempts, SHIPMENT_ID, order, out="attempt_seq")


def fda_columns(result: F.Column, ts: F.Column) -> list:
    """Quality flag, 0/1 outcome and date of a first attempt."""
    flagged = result.isNull() | ~result.isin(*VALID_ATTEMPT_RESULTS)
    return [
        flagged.alias("fda_data_quality_flag"),
        F.when(flagged, F.lit(None)).when(result == SUCCESS, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("fda"),
        event_date(ts).alias("first_attempt_date"),
    ]


def first_attempt_outcomes(events: DataFrame) -> DataFrame:
    """The first attempt of each shipment, planned as a top-1 window (``WindowGroupLimit``)."""
    first = (
        delivery_attempts(events)
        .withColumn("_rn", F.row_number().over(attempt_window()))
        .where(F.col("_rn") == 1)
    )
    return first.select(
        SHIPMENT_ID,
        "event_id",
        "attempt_result",
        *fda_columns(F.col("attempt_result"), F.col("event_ts")),
        "carrier_hub",
    )


def actual_deliveries(events: DataFrame) -> DataFrame:
    """One row per successful attempt with the date it happened."""
    return delivery_attempts(events).where(F.col("attempt_result") == SUCCESS).select(
        SHIPMENT_ID, "event_id", event_date("event_ts").alias("actual_delivery_date")
    )


def normalize_guarantee(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("is_guaranteed", guarantee_flag("is_guaranteed"))


def calculate_is_breached(df: DataFrame) -> DataFrame:
    """NULL while undelivered; otherwise delivered on a later *date* than promised."""
    actual = F.col("actual_delivery_date").cast("date")
    promised = F.col("promised_delivery_date").cast("date")
    return df.withColumn("is_breached", F.when(actual.isNull(), F.lit(None)).otherwise(actual > promised))


def calculate_credit_liability(df: DataFrame, rate: Decimal = CREDIT_RATE) -> DataFrame:
    """Half the invoice for a guaranteed, breached shipment (NULL without an invoice), else 0.

    The rate is a decimal literal, so the product stays exact: decimal(10,2) x decimal(1,1)
    is decimal(12,3).
    """
    owed = F.col("is_guaranteed") & F.coalesce(F.col("is_breached"), F.lit(False))
    credit = F.when(owed, F.col("total_billed") * F.lit(rate)).otherwise(F.lit(0))
    return df.withColumn("credit_liability", credit.cast("decimal(12,3)"))


def shipment_outcomes(dedup: DataFrame) -> DataFrame:
    """First-attempt outcome and delivery date per shipment, in one aggregation.

    Reads deduplicated events once: per shipment it counts exact ``SUCCESS`` attempts, keeps the
    first attempt (time NULL last, then event id) and the success date. A shipment delivered
    more than once gets NULL outcome and delivery, exactly as if its events were dropped, so the
    default and notebook facts need no second pass over the scan log.
    """
    att = delivery_attempts(dedup)
    success = F.col("attempt_result") == SUCCESS
    order = F.struct(F.col("event_ts").isNull().alias("no_ts"), F.col("event_ts").alias("ts"), F.col("event_id").alias("id"))
    per = att.groupBy(SHIPMENT_ID).agg(
        F.count_if(success).alias("_successes"),
        F.min_by(F.struct(F.col("attempt_result").alias("result"), F.col("event_ts").alias("ts")), order).alias("_first"),
        F.max(F.when(success, event_date("event_ts"))).alias("_delivered"),
    )
    single = F.col("_successes") < 2
    return per.select(
        SHIPMENT_ID,
        *[
            F.when(single, col).alias(name)
            for col, name in zip(
                fda_columns(F.col("_first.result"), F.col("_first.ts")),
                ["fda_data_quality_flag", "fda", "first_attempt_date"],
            )
        ],
        F.when(single, F.col("_delivered")).alias("actual_delivery_date"),
    )


def per_success_outcomes(events: DataFrame) -> DataFrame:
    """First-attempt outcome joined to every success: one row per success, or one row with NULL
    delivery for a shipment without one (the batch job's fact grain)."""
    first = first_attempt_outcomes(events).select(SHIPMENT_ID, "fda", "fda_data_quality_flag", "first_attempt_date")
    return first.join(actual_deliveries(events).select(SHIPMENT_ID, "actual_delivery_date"), SHIPMENT_ID, "left")


def assemble_fact(shipments: DataFrame, outcomes: DataFrame, billing: DataFrame) -> DataFrame:
    """Left joins on ``shipment_id``; the inputs are hash-partitioned on the key once and the
    sort-merge joins reuse that partitioning."""
    fact = (
        normalize_guarantee(shipments)
        .join(outcomes.select(SHIPMENT_ID, "fda", "fda_data_quality_flag", "first_attempt_date", "actual_delivery_date"), SHIPMENT_ID, "left")
        .join(billing.select(SHIPMENT_ID, *BILLING_VALUE_COLS), SHIPMENT_ID, "left")
    )
    return calculate_credit_liability(calculate_is_breached(fact)).select(*FACT_COLS)


def shipment_fact(
    shipments: DataFrame,
    billing: DataFrame,
    events: DataFrame,
    policy: Policy | str = "default",
) -> DataFrame:
    """The shipment fact (20 columns) from the three raw sources under a policy."""
    if isinstance(policy, str):
        policy = POLICIES[policy]
    ships = Q.clean_shipments(shipments) if policy.clean_shipments else shipments
    if policy.drop_all_duplicate_events:
        kept = Q.job_policy_events(events, shipments)
        if not policy.keep_double_deliveries:
            kept = Q.drop_double_delivered(kept)
        outcomes = per_success_outcomes(kept)
    elif policy.keep_double_deliveries:
        outcomes = per_success_outcomes(Q.deduplicated_events(events, shipments))
    else:
        outcomes = shipment_outcomes(Q.deduplicated_events(events, shipments))
    return assemble_fact(ships, outcomes, Q.clean_billing(billing, shipments))
