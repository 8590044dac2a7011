"""Where the credit owed to customers comes from, when it became known and how sure it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import parse_event_ts, period_start
from parcelflow.operators import delivery as D
from parcelflow.operators import quality as Q
from parcelflow.operators.reports import total_credit
from parcelflow.schemas import DELIVERY_ATTEMPT, SHIPMENT_ID

_MONEY = "decimal(22,3)"


def _sum(amount: F.Column, dtype: str = _MONEY) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(dtype)


def guarantee_margin(fact: DataFrame) -> DataFrame:
    """Guarantee fees against credit per booking quarter, tier and customer type, and the fee at which both
    would be equal. Only invoiced shipments with the guarantee count."""
    return (
        fact.where(F.col("is_guaranteed") & F.col("invoice_date").isNotNull())
        .groupBy(period_start("booking_timestamp", "quarter").alias("quarter_start"), "service_tier", "customer_type")
        .agg(F.count(F.lit(1)).alias("guaranteed_shipments"), _sum(F.col("guarantee_fee"), "decimal(20,2)").alias("fee_income"), total_credit())
        .withColumn("break_even_fee", F.col("total_credit_liability").cast("double") / F.col("guaranteed_shipments"))
    )


def unresolved_outcomes(fact: DataFrame, events: DataFrame, dedup: DataFrame) -> DataFrame:
    """Shipments without a delivery outcome per booking month and reason, their share of the month and the
    credit that they could still bring.

    ``events`` is the whole scan log and ``dedup`` its deduplicated events. Both are reduced to one row for
    each shipment before they meet the fact.
    """
    scanned = Q.parent_keys(events, SHIPMENT_ID).withColumn("_scanned", F.lit(True))
    attempts = (
        dedup.where(F.col("event_type") == DELIVERY_ATTEMPT)
        .groupBy(SHIPMENT_ID)
        .agg(F.count_if(Q.is_success_attempt()).alias("_successes"))
    )
    successes = F.col("_successes")
    reason = (
        F.when(F.col("_scanned").isNull(), "never_scanned")
        .when(successes > 1, "double_delivered")
        .when(successes == 1, "unreadable_time")
        .when(successes == 0, "not_successful")
        .otherwise("no_attempt")
    )
    at_stake = F.when(F.col("is_guaranteed"), F.col("total_billed") * F.lit(D.CREDIT_RATE))
    per_reason = (
        fact.join(attempts, SHIPMENT_ID, "left").join(scanned, SHIPMENT_ID, "left")
        .groupBy(F.trunc("booking_timestamp", "month").alias("month_start"), F.when(F.col("is_breached").isNull(), reason).alias("reason"))
        .agg(F.count(F.lit(1)).alias("shipments"), _sum(at_stake).alias("credit_at_stake"))
    )
    # A month has at most six rows here, resolved shipments included.
    share = F.col("shipments") / F.sum("shipments").over(Window.partitionBy("month_start"))
    return per_reason.withColumn("share", share).where("reason IS NOT NULL").select("month_start", "reason", "shipments", "share", "credit_at_stake")


def policy_differences(shipments: DataFrame, billing: DataFrame, events: DataFrame) -> DataFrame:
    """Shipments whose credit differs between the three fact policies, with the credit under each and the cause."""
    credit = None
    for policy in D.POLICIES:
        owed = D.shipment_fact(shipments, billing, events, policy).select(SHIPMENT_ID, F.lit(policy).alias("_policy"), "credit_liability")
        credit = owed if credit is None else credit.unionByName(owed)
    columns = [f"{policy}_credit" for policy in D.POLICIES]
    sums = credit.where("credit_liability <> 0").groupBy(SHIPMENT_ID).agg(
        *(_sum(F.when(F.col("_policy") == policy, F.col("credit_liability"))).alias(name) for policy, name in zip(D.POLICIES, columns))
    )
    default, job, notebook = (F.col(name) for name in columns)
    bad = F.col("is_duplicate") | F.col("is_bad_date")
    quarantined = Q.flag_shipments(shipments).where(bad).select(SHIPMENT_ID).distinct().withColumn("_quarantined", F.lit(True))
    doubled = Q.double_deliveries(Q.deduplicated_events(events, shipments)).select(SHIPMENT_ID, F.lit(True).alias("_doubled"))
    cause = F.when(F.col("_quarantined"), "quarantined_shipment").when(F.col("_doubled"), "double_delivery").otherwise("duplicate_event")
    return (
        sums.where((default != job) | (default != notebook))
        .join(quarantined, SHIPMENT_ID, "left").join(doubled, SHIPMENT_ID, "left")
        .select(SHIPMENT_ID, cause.alias("cause"), *columns)
    )


def credit_accruals(shipments: DataFrame, billing: DataFrame, events: DataFrame) -> DataFrame:
    """The change in credit owed that each month's scans brought, by booking month and tier.

    A delivery becomes known in the month of its first successful scan, and in doubt in the month of the
    second one. So each shipment is posted at most twice, and no month's fact is built anew. Scans without
    a readable time belong to no month and are left out; of an event id's copies the earliest counts, which
    later copies can't change.
    """
    ts = parse_event_ts("event_timestamp")
    timed = Q.deduplicated_events(events.where(ts.isNotNull()), shipments)
    monthly = timed.where(Q.is_success_attempt()).groupBy(SHIPMENT_ID, F.trunc(ts, "month").alias("_month")).agg(
        F.min(ts).alias("_ts"), F.count(F.lit(1)).alias("_n")
    )
    # One entry for each month with a success, so the list stays short however many scans there are.
    known = monthly.groupBy(SHIPMENT_ID).agg(F.array_sort(F.collect_list(F.struct("_month", "_n", "_ts"))).alias("_months"))
    first = F.col("_months")[0]
    delivered = known.where(first["_n"] == 1).select(
        SHIPMENT_ID, F.to_date(first["_ts"]).alias("actual_delivery_date"), first["_month"].alias("_found"), F.get("_months", F.lit(1))["_month"].alias("_doubted")
    )
    owed = D.calculate_credit_liability(D.calculate_is_breached(
        D.normalize_guarantee(Q.clean_shipments(shipments)).join(delivered, SHIPMENT_ID)
        .join(Q.clean_billing(billing, shipments).select(SHIPMENT_ID, "total_billed"), SHIPMENT_ID)
    )).where("credit_liability <> 0")
    credit = F.col("credit_liability")
    postings = F.array(F.struct(F.col("_found").alias("posting_month"), credit.alias("change")), F.struct(F.col("_doubted").alias("posting_month"), (-credit).alias("change")))
    return (
        owed.select(F.trunc("booking_timestamp", "month").alias("booking_month"), "service_tier", F.inline(postings))
        .where("posting_month IS NOT NULL")
        .groupBy("posting_month", "booking_month", "service_tier")
        .agg(F.count(F.lit(1)).alias("shipments"), _sum(F.col("change")).alias("credit_change"))
    )
