"""Finance and operations reports over the shipment fact, plus scan-log profiles.

Each report is one aggregation shuffle over the fact (partial aggregation first); anything
ranked afterwards works on the small aggregated table. Rates follow two conventions on purpose:
``breach_rate`` counts undelivered shipments as not breached, ``avg_fda_rate`` skips shipments
without a trusted first attempt, so their denominators differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import (
    event_date,
    guarantee_flag,
    hours_between,
    parse_event_ts,
    period_label,
    period_start,
    weekday_name,
    weekday_order,
)
from parcelflow.operators import quality as Q
from parcelflow.operators.delivery import fda_columns
from parcelflow.schemas import DELIVERY_ATTEMPT, SHIPMENT_ID, SUCCESS


def _sum_or_zero(col: str, dtype: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast(dtype)).cast(dtype)


def total_credit() -> F.Column:
    return _sum_or_zero("credit_liability", "decimal(22,3)").alias("total_credit_liability")


def breach_rate() -> F.Column:
    return F.avg(F.coalesce(F.col("is_breached"), F.lit(False)).cast("double")).alias("breach_rate")


def fda_rate() -> F.Column:
    return F.avg(F.col("fda").cast("double")).alias("avg_fda_rate")


def credit_by_breach_cause(fact: DataFrame) -> DataFrame:
    """Late deliveries and their credit per quarter and tier: the first attempt came too late, or it came in
    time and failed."""
    late = F.coalesce(F.col("first_attempt_date") > F.col("promised_delivery_date"), F.lit(False))
    return (
        fact.where("is_breached")
        .groupBy(
            period_start("booking_timestamp", "quarter").alias("quarter_start"), "service_tier",
            F.when(late, "late_first_attempt").otherwise("failed_first_attempt").alias("cause"),
        )
        .agg(F.count(F.lit(1)).alias("breaches"), total_credit())
    )


def billing_reconciliation(shipments: DataFrame, billing: DataFrame) -> DataFrame:
    """Per month, how many bookings were never invoiced, invoiced once or several times, and how many
    invoices have no booking, with the money billed. Both tables are summed up by id before they meet."""
    booked = shipments.groupBy(SHIPMENT_ID).agg(F.min("booking_timestamp").alias("_booked"))
    billed = billing.groupBy(SHIPMENT_ID).agg(F.count(F.lit(1)).alias("_n"), F.min("invoice_date").alias("_invoiced"), F.sum("total_billed").alias("_billed"))
    status = (
        F.when(F.col("_n").isNull(), "uninvoiced").when(F.col("_booked").isNull(), "orphaned").when(F.col("_n") > 1, "repeated").otherwise("matched")
    )
    return (
        booked.join(billed, SHIPMENT_ID, "full")
        .groupBy(F.trunc(F.coalesce(F.to_date("_booked"), F.col("_invoiced")), "month").alias("month_start"), status.alias("status"))
        .agg(F.count(F.lit(1)).alias("shipments"), F.coalesce(F.sum("_n"), F.lit(0)).alias("invoices"), _sum_or_zero("_billed", "decimal(20,2)").alias("total_billed"))
    )


def overdue_spans(shipments: DataFrame, dedup: DataFrame) -> DataFrame:
    """Days on which clean shipments were past their promise and not delivered, by the hub that had them:
    ``carrier_hub``, first day ``begins``, last day ``ends``, ``is_guaranteed`` and whether the shipment
    became overdue on the first day.

    The hub of a day is that of the latest scan before it. Scans are reduced to one for each shipment and
    day first, so a shipment has at most as many rows as there are days, however often it is scanned.
    """
    ts = parse_event_ts("event_timestamp")
    ships = Q.clean_shipments(shipments)
    last_day = F.broadcast(ships.agg(F.to_date(F.max("booking_timestamp")).alias("_last_day")))
    success = (F.col("event_type") == DELIVERY_ATTEMPT) & (F.col("attempt_result") == SUCCESS)
    delivered = dedup.where(success).groupBy(SHIPMENT_ID).agg(F.to_date(F.min(ts)).alias("_delivered"), F.lit(True).alias("_success"))
    overdue = (
        ships.join(delivered, SHIPMENT_ID, "left")
        .where("_success IS NULL OR _delivered IS NOT NULL")
        .crossJoin(last_day)
        .select(
            SHIPMENT_ID, guarantee_flag("is_guaranteed").alias("is_guaranteed"), F.date_add("promised_delivery_date", 1).alias("_from"),
            F.least("_delivered", "_last_day").alias("_to"),
        )
        .where("_from <= _to")
    )
    days = dedup.withColumn("_ts", ts).where("_ts IS NOT NULL").groupBy(SHIPMENT_ID, F.to_date("_ts").alias("_day")).agg(
        F.max_by("carrier_hub", F.struct("_ts", "event_id")).alias("carrier_hub")
    )
    by_day = Window.partitionBy(SHIPMENT_ID).orderBy("_day")
    held = overdue.join(days, SHIPMENT_ID, "left").withColumn("_next", F.lead("_day").over(by_day)).withColumn("_number", F.row_number().over(by_day))

    def span(hub: F.Column, begins: F.Column, ends: F.Column) -> F.Column:
        return F.struct(hub.alias("carrier_hub"), begins.alias("begins"), ends.alias("ends"))

    known = span(F.col("carrier_hub"), F.greatest("_from", F.date_add("_day", 1)), F.least("_to", "_next"))
    unknown = F.when(F.col("_number") == 1, span(F.lit(None).cast("string"), F.col("_from"), F.least("_to", "_day")))
    spans = F.filter(F.array(F.when(F.col("_day").isNotNull(), known), unknown), lambda s: s["begins"] <= s["ends"])
    return held.select("is_guaranteed", "_from", F.explode(spans).alias("s")).select("s.*", "is_guaranteed", (F.col("s.begins") == F.col("_from")).alias("is_new"))


def daily_breach_watch(shipments: DataFrame, dedup: DataFrame) -> DataFrame:
    """Overdue, newly overdue and guaranteed overdue shipments per day and hub.

    Each span adds to its hub's count on its first day and takes away after its last; sums over the days
    give the counts, so no row is made for each overdue shipment and day.
    """
    sign, one = F.col("_sign"), F.lit(1).cast("long")
    ends = F.array(
        F.struct(F.col("begins").alias("day"), one.alias("_sign")), F.struct(F.date_add("ends", 1).alias("day"), (-one).alias("_sign")),
    )
    changes = (
        overdue_spans(shipments, dedup)
        .select("*", F.explode(ends).alias("_end")).select("*", "_end.*")
        .groupBy("carrier_hub", "day")
        .agg(
            F.sum(sign).alias("_overdue"), F.sum(F.when(F.col("is_guaranteed"), sign).otherwise(0)).alias("_guaranteed"),
            F.count_if(F.col("is_new") & (sign > 0)).alias("_new"),
        )
    )
    hub_days = Window.partitionBy("carrier_hub").orderBy("day")
    level = changes.select(
        "carrier_hub", F.col("day").alias("_day"), "_new", F.sum("_overdue").over(hub_days).alias("overdue"), F.sum("_guaranteed").over(hub_days).alias("guaranteed"),
        F.lead("day").over(hub_days).alias("_until"),
    )
    return (
        level.where("overdue > 0")
        .withColumn("day", F.explode(F.sequence("_day", F.date_sub("_until", 1))))
        .select("day", "carrier_hub", "overdue", F.when(F.col("day") == F.col("_day"), F.col("_new")).otherwise(0).alias("newly_overdue"), "guaranteed")
    )


def credit_by_tier(fact: DataFrame) -> DataFrame:
    """Total credit liability per service tier; a NULL tier is its own group."""
    return fact.groupBy("service_tier").agg(total_credit())


CREDIT_BY_TIER_SQL = """
SELECT service_tier, CAST(COALESCE(SUM(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability
FROM {table}
GROUP BY service_tier
"""


def finance_report(fact: DataFrame, grain: str = "quarter") -> DataFrame:
    """Volume, credit, breach, guarantee-attach and FDA rates and billing per period and tier."""
    start = f"{grain}_start"
    return (
        fact.where(F.col("service_tier").isNotNull())
        .withColumn(start, period_start("booking_timestamp", grain))
        .groupBy(start, "service_tier")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            total_credit(),
            breach_rate(),
            F.avg(F.col("is_guaranteed").cast("double")).alias("guarantee_attach_rate"),
            fda_rate(),
            _sum_or_zero("total_billed", "decimal(20,2)").alias("total_billed"),
        )
        .select(
            start,
            period_label(start, grain).alias(grain),
            "service_tier",
            "total_shipments",
            "total_credit_liability",
            "breach_rate",
            "guarantee_attach_rate",
            "avg_fda_rate",
            "total_billed",
        )
    )


def fda_by_segment(fact: DataFrame) -> DataFrame:
    keys = ["region", "service_tier", "customer_type"]
    return (
        fact.where(F.col("region").isNotNull() & F.col("service_tier").isNotNull() & F.col("customer_type").isNotNull())
        .withColumn("quarter_start", period_start("booking_timestamp", "quarter"))
        .groupBy("quarter_start", *keys)
        .agg(F.count(F.lit(1)).alias("total_shipments"), fda_rate(), breach_rate())
        .select(
            "quarter_start",
            period_label("quarter_start", "quarter").alias("quarter"),
            *keys,
            "total_shipments",
            "avg_fda_rate",
            "breach_rate",
        )
    )


def fda_overall(fact: DataFrame) -> DataFrame:
    return fact.agg(
        (F.avg(F.col("fda").cast("double")) * F.lit(100.0)).alias("fda_rate_pct"),
        F.count("fda").alias("scored"),
    )


def fda_by_weekday(fact: DataFrame) -> DataFrame:
    """FDA rate by weekday of the first attempt (not of booking) and customer type."""
    return (
        fact.where(F.col("first_attempt_date").isNotNull() & F.col("customer_type").isNotNull())
        .groupBy(weekday_name("first_attempt_date").alias("day_of_week"), "customer_type")
        .agg(F.count(F.lit(1)).alias("total_shipments"), fda_rate())
    )


def weakest_weekdays(weekday_report: DataFrame, customer_type: str = "RESIDENTIAL") -> DataFrame:
    """One customer type's weekdays, weakest FDA first; the window sees at most seven rows."""
    w = Window.orderBy(F.col("avg_fda_rate").asc_nulls_last(), weekday_order("day_of_week"))
    return (
        weekday_report.where(F.col("customer_type") == customer_type)
        .withColumn("rank", F.row_number().over(w))
        .select("rank", "day_of_week", "total_shipments", "avg_fda_rate")
    )


def hub_fda_monthly(activity: DataFrame) -> DataFrame:
    """First-attempt success per carrier hub and month of the first attempt, from
    ``shipment_activity`` (which keeps the first attempt's hub), so no join back to events."""
    return (
        activity.where(F.col("first_attempt_date").isNotNull())
        .groupBy(F.col("first_attempt_hub").alias("carrier_hub"), F.trunc("first_attempt_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("first_attempts"),
            F.count_if(F.col("fda_data_quality_flag")).alias("flagged"),
            fda_rate(),
        )
    )


def shipment_activity(dedup: DataFrame) -> DataFrame:
    """Per shipment, in one aggregation over deduplicated events: the attempt outcome columns
    of ``shipment_outcomes``, the first attempt's hub, the delivery time, and the latest scan
    with a parsed time (``last_event_type``, ``last_event_ts``; ties by the larger event id). Double-delivered shipments get NULL in all
    of them, as if their events had been dropped. Partial aggregation collapses a hot shipment
    map-side."""
    ts = parse_event_ts("event_timestamp")
    is_attempt = F.col("event_type") == DELIVERY_ATTEMPT
    success = is_attempt & (F.col("attempt_result") == SUCCESS)
    first_order = F.when(is_attempt, F.struct(ts.isNull().alias("no_ts"), ts.alias("ts"), F.col("event_id").alias("id")))
    per = dedup.groupBy(SHIPMENT_ID).agg(
        F.count_if(success).alias("_successes"),
        F.min_by(
            F.struct(F.col("attempt_result").alias("result"), ts.alias("ts"), F.col("carrier_hub").alias("hub")), first_order
        ).alias("_first"),
        F.max(F.when(success, event_date(ts))).alias("_delivered"),
        F.max(F.when(success, ts)).alias("_delivered_ts"),
        F.max_by(F.struct(F.col("event_type").alias("type"), ts.alias("ts")), F.when(ts.isNotNull(), F.struct(ts, F.col("event_id")))).alias("_last"),
    )
    single = F.col("_successes") < 2
    names = ["fda_data_quality_flag", "fda", "first_attempt_date"]
    return per.select(
        SHIPMENT_ID,
        *[F.when(single & F.col("_first").isNotNull(), c).alias(n) for c, n in zip(fda_columns(F.col("_first.result"), F.col("_first.ts")), names)],
        F.when(single & F.col("_first").isNotNull(), F.col("_first.hub")).alias("first_attempt_hub"),
        F.when(single, F.col("_delivered")).alias("actual_delivery_date"),
        F.when(single, F.col("_delivered_ts")).alias("delivered_ts"),
        F.when(single, F.col("_last.type")).alias("last_event_type"),
        F.when(single, F.col("_last.ts")).alias("last_event_ts"),
    )


def in_transit_shipments(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Clean shipments the fact shows as undelivered, their latest scan and days past the promise.

    Delivery and the latest scan come from one aggregation over the deduplicated scan log, used
    once; ``as_of`` (the latest booking date) is a one-row aggregate over clean shipments.
    """
    ships = Q.clean_shipments(shipments)
    activity = shipment_activity(Q.deduplicated_events(events, shipments))
    as_of = F.broadcast(ships.agg(F.max(F.to_date("booking_timestamp")).alias("_as_of")))
    return (
        ships.select(SHIPMENT_ID, "service_tier", "promised_delivery_date")
        .join(activity.select(SHIPMENT_ID, "actual_delivery_date", "last_event_type", "last_event_ts"), SHIPMENT_ID, "left")
        .where(F.col("actual_delivery_date").isNull())
        .crossJoin(as_of)
        .select(
            SHIPMENT_ID,
            "service_tier",
            "promised_delivery_date",
            "last_event_type",
            "last_event_ts",
            F.greatest(F.datediff("_as_of", "promised_delivery_date"), F.lit(0)).cast("int").alias("days_overdue"),
        )
    )


# Quantiles of booking-to-delivery lead time reported per tier.
LEAD_TIME_QUANTILES = (0.5, 0.9, 0.99)


def delivery_lead_time_quantiles(
    clean_shipments: DataFrame,
    activity: DataFrame,
    quantiles=LEAD_TIME_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate lead-time quantiles per tier with bounded memory per group.

    Delivery times come from ``shipment_activity``; ``percentile_approx`` keeps a mergeable
    sketch per group, so a huge tier is never sorted; its rank error is at most ``1 / accuracy``
    of the group size.
    """
    leads = clean_shipments.select(SHIPMENT_ID, "service_tier", "booking_timestamp").join(
        activity.where(F.col("delivered_ts").isNotNull()).select(SHIPMENT_ID, "delivered_ts"), SHIPMENT_ID, "inner"
    ).select("service_tier", hours_between("booking_timestamp", "delivered_ts").alias("lead"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = leads.groupBy("service_tier").agg(
        F.count("lead").alias("delivered"),
        F.percentile_approx("lead", qs, accuracy).alias("_values"),
    )
    return agg.select(
        "service_tier",
        F.posexplode(qs).alias("_i", "quantile"),
        "delivered",
        "_values",
    ).select("service_tier", "quantile", "delivered", F.col("_values")[F.col("_i")].alias("lead_time_hours"))


def approx_distinct_shipments_by_hub_month(events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct shipments per hub and month by one theta sketch for each group.

    A sketch keeps up to 2^``log_entries`` hashes: it is exact up to about that many shipments and
    within a few percent beyond. Sketches have a fixed size and are combined before the shuffle, so
    a hot group costs no more than any other.
    """
    return (
        events.where(F.col(SHIPMENT_ID).isNotNull())
        .withColumn("_ts", parse_event_ts("event_timestamp"))
        .where(F.col("_ts").isNotNull())
        .groupBy("carrier_hub", F.trunc(event_date("_ts"), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.theta_sketch_estimate(F.theta_sketch_agg(SHIPMENT_ID, log_entries)).cast("long").alias("approx_shipments"),
        )
    )
