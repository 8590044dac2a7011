"""Plain SQL statements of what the jobs in ``controls.py`` compute, written for DuckDB over the raw tables
registered under their own names."""

from __future__ import annotations

from parcelflow.plans import batch_sql as base
from parcelflow.plans import stages_sql
from parcelflow.plans.batch_sql import _with
from parcelflow.plans.stages_sql import LANDED_RECORDS_CTE

DRAFT_MISSING_INVOICES_SQL = _with(
    base.CLEAN_CTE,
    f""", quotes AS (SELECT DISTINCT shipment_id, quoted_base_rate FROM ({stages_sql.BASE_RATE_QUOTES_SQL})),
priced AS (
  SELECT s.shipment_id, CAST(s.booking_timestamp AS DATE) AS invoice_date, q.quoted_base_rate AS base_rate, f.fuel_surcharge_pct,
         CAST(round(q.quoted_base_rate * f.fuel_surcharge_pct, 2) AS DECIMAL(10,2)) AS fuel_surcharge_amount,
         CAST(CASE WHEN r.service_tier IS NULL THEN NULL
                   WHEN COALESCE(lower(trim(s.is_guaranteed)) IN ('t', 'true'), false) THEN r.guarantee_fee
                   ELSE 0 END AS DECIMAL(10,2)) AS guarantee_fee
  FROM cship s JOIN quotes q USING (shipment_id)
  LEFT JOIN tier_rules r ON r.service_tier = s.service_tier
  LEFT JOIN fuel_index f ON f.month = CAST(date_trunc('month', s.booking_timestamp) AS DATE)
  WHERE NOT EXISTS (SELECT 1 FROM billing b WHERE b.shipment_id = s.shipment_id)
)
SELECT *, CAST(base_rate + fuel_surcharge_amount + guarantee_fee AS DECIMAL(10,2)) AS total_billed FROM priced""",
).replace("\n, quotes", ",\nquotes")

GUARANTEE_MARGIN_QUARTERLY_SQL = _with(
    base.FACT_CTE,
    """SELECT *, CAST(total_credit_liability AS DOUBLE) / guaranteed_shipments AS break_even_fee FROM (
  SELECT CAST(date_trunc('quarter', booking_timestamp) AS DATE) AS quarter_start, service_tier, customer_type,
         count(*) AS guaranteed_shipments, CAST(COALESCE(sum(guarantee_fee), 0) AS DECIMAL(20,2)) AS fee_income,
         CAST(COALESCE(sum(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability
  FROM fact WHERE is_guaranteed AND invoice_date IS NOT NULL GROUP BY ALL)""",
)

UNRESOLVED_OUTCOMES_MONTHLY_SQL = _with(
    base.FACT_CTE,
    """, months AS (SELECT date_trunc('month', booking_timestamp) AS m, count(*) AS n FROM fact GROUP BY 1),
attempts AS (SELECT shipment_id, attempt_result FROM cev WHERE event_type = 'DELIVERY_ATTEMPT'),
reasons AS (
  SELECT *, date_trunc('month', booking_timestamp) AS m,
         CASE WHEN shipment_id NOT IN (SELECT shipment_id FROM scan_events WHERE shipment_id IS NOT NULL) THEN 'never_scanned'
              WHEN shipment_id IN (SELECT shipment_id FROM dd) THEN 'double_delivered'
              WHEN shipment_id IN (SELECT shipment_id FROM attempts WHERE attempt_result = 'SUCCESS') THEN 'unreadable_time'
              WHEN shipment_id IN (SELECT shipment_id FROM attempts) THEN 'not_successful'
              ELSE 'no_attempt' END AS reason
  FROM fact WHERE is_breached IS NULL
)
SELECT CAST(m AS DATE) AS month_start, reason, count(*) AS shipments, count(*) / max(n) AS share,
       CAST(COALESCE(sum(total_billed * 0.5) FILTER (WHERE is_guaranteed), 0) AS DECIMAL(22,3)) AS credit_at_stake
FROM reasons JOIN months USING (m) GROUP BY m, reason""",
).replace("\n, months", ",\nmonths")


def _credit(fact: str, policy: str) -> str:
    return f"SELECT shipment_id, '{policy}' AS policy, credit_liability FROM ({fact})"


POLICY_CREDIT_DIFFERENCES_SQL = _with(
    base.DEDUP_CTE,
    f""", credit AS (
  {_credit(base.SHIPMENT_FACT_SQL, 'default')}
  UNION ALL {_credit(base.SHIPMENT_FACT_JOB_POLICY_SQL, 'job')}
  UNION ALL {_credit(base.SHIPMENT_FACT_NOTEBOOK_POLICY_SQL, 'notebook')}
), sums AS (
  SELECT shipment_id,
         CAST(COALESCE(sum(credit_liability) FILTER (WHERE policy = 'default'), 0) AS DECIMAL(22,3)) AS default_credit,
         CAST(COALESCE(sum(credit_liability) FILTER (WHERE policy = 'job'), 0) AS DECIMAL(22,3)) AS job_credit,
         CAST(COALESCE(sum(credit_liability) FILTER (WHERE policy = 'notebook'), 0) AS DECIMAL(22,3)) AS notebook_credit
  FROM credit GROUP BY 1
)
SELECT shipment_id,
       CASE WHEN shipment_id IN (SELECT shipment_id FROM ({base.QUARANTINE_SHIPMENTS_SQL})) THEN 'quarantined_shipment'
            WHEN shipment_id IN (SELECT shipment_id FROM dd) THEN 'double_delivery' ELSE 'duplicate_event' END AS cause,
       default_credit, job_credit, notebook_credit
FROM sums WHERE default_credit <> job_credit OR default_credit <> notebook_credit""",
).replace("\n, credit AS", ",\ncredit AS")

# The credit known at the end of every month, each from all scans before that end, and its changes.
CREDIT_ACCRUALS_MONTHLY_SQL = _with(
    base.CLEAN_CTE,
    """, ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(event_ts)), date_trunc('month', max(event_ts)), INTERVAL 1 MONTH)) AS month FROM ev
), known AS (
  SELECT month, shipment_id, event_type, attempt_result, event_ts FROM (
    SELECT *, row_number() OVER (
      PARTITION BY month, event_id
      ORDER BY event_ts, shipment_id NULLS LAST, event_type NULLS LAST, event_timestamp NULLS LAST, carrier_hub NULLS LAST,
               ingestion_date NULLS LAST, attempt_number NULLS LAST, attempt_result NULLS LAST) AS rn
    FROM ends JOIN ev_known ON event_ts < month + INTERVAL 1 MONTH)
  WHERE rn = 1
), delivered AS (
  SELECT month, shipment_id, CAST(max(event_ts) AS DATE) AS day FROM known
  WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS' GROUP BY ALL HAVING count(*) = 1
), credit AS (
  SELECT e.month, s.shipment_id, s.booking_timestamp, s.service_tier,
         COALESCE(CASE WHEN COALESCE(lower(trim(s.is_guaranteed)) IN ('t', 'true'), false) AND d.day > s.promised_delivery_date
                       THEN b.total_billed * 0.5 END, 0) AS credit
  FROM ends e CROSS JOIN cship s LEFT JOIN delivered d ON d.month = e.month AND d.shipment_id = s.shipment_id
  LEFT JOIN cbill b ON b.shipment_id = s.shipment_id
), changes AS (
  SELECT *, credit - COALESCE(lag(credit) OVER (PARTITION BY shipment_id ORDER BY month), 0) AS change FROM credit
)
SELECT CAST(month AS DATE) AS posting_month, CAST(date_trunc('month', booking_timestamp) AS DATE) AS booking_month, service_tier,
       count(*) AS shipments, CAST(sum(change) AS DECIMAL(22,3)) AS credit_change
FROM changes WHERE change <> 0 GROUP BY ALL""",
).replace("\n, ends", ",\nends")

_FIRST_LANDED_CTE = (
    LANDED_RECORDS_CTE
    + """,
first_landed AS (
  SELECT * FROM landed WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, object_key, position) = 1
)"""
)

STREAM_LOG_RECONCILIATION_SQL = _with(
    base.PARSED_EVENTS_CTE + "," + _FIRST_LANDED_CTE,
    f""", log AS ({base.DEDUPE_EVENTS_SQL}), timed AS (
  SELECT DISTINCT log.*, ev.event_ts FROM log JOIN ev ON ev.event_id = log.event_id AND ev.event_timestamp IS NOT DISTINCT FROM log.event_timestamp
)
SELECT CAST(COALESCE(l.event_ts, s.event_ts) AS DATE) AS event_date,
       CASE WHEN s.event_id IS NULL THEN 'log_only' WHEN l.event_id IS NULL THEN 'stream_only'
            WHEN l.shipment_id IS NOT DISTINCT FROM s.shipment_id AND l.event_type IS NOT DISTINCT FROM s.event_type
             AND l.carrier_hub IS NOT DISTINCT FROM s.carrier_hub AND l.attempt_number IS NOT DISTINCT FROM s.attempt_number
             AND l.attempt_result IS NOT DISTINCT FROM s.attempt_result
             AND date_trunc('second', l.event_ts) IS NOT DISTINCT FROM date_trunc('second', s.event_ts) THEN 'same'
            ELSE 'different' END AS status,
       count(*) AS events
FROM timed l FULL JOIN first_landed s ON l.event_id = s.event_id GROUP BY ALL""",
).replace("\n, log AS", ",\nlog AS")

SCAN_HISTORY_BACKFILL_SQL = _with(
    base.PARSED_EVENTS_CTE + "," + LANDED_RECORDS_CTE,
    """, checked AS (
  SELECT *, CASE WHEN event_timestamp IS NOT NULL AND event_ts IS NULL THEN 'rejected'
                 WHEN event_id IN (SELECT event_id FROM landed WHERE event_id IS NOT NULL) THEN 'already_landed' END AS refused
  FROM ev
)
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS event_month, refused AS status, count(*) AS row_count
FROM checked WHERE refused IS NOT NULL GROUP BY ALL
UNION ALL
SELECT CAST(date_trunc('month', event_ts) AS DATE), CASE WHEN copy = 1 THEN 'loaded' ELSE 'repeated' END, count(*)
FROM (SELECT event_ts, row_number() OVER (PARTITION BY event_id ORDER BY event_ts ASC NULLS LAST) AS copy FROM checked WHERE refused IS NULL)
GROUP BY ALL""",
).replace("\n, checked", ",\nchecked")
