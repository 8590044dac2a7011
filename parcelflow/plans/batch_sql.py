"""Plain SQL statements of what the batch jobs in ``batch.py`` compute.

They restate each result declaratively over the raw tables (registered under their own names)
and are written for DuckDB, so an independent engine can check the Spark jobs. Shared steps are
common table expressions that the statements below combine.
"""

from __future__ import annotations

# Trusted attempt results, as an SQL list.
_VALID = "('SUCCESS', 'FAILED_NO_ONE_HOME', 'FAILED_NO_ACCESS', 'FAILED_REFUSED')"

_EVENT_COLS = "event_id, shipment_id, event_type, event_timestamp, carrier_hub, ingestion_date, attempt_number, attempt_result"

PARSED_EVENTS_CTE = r"""
ev AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(event_timestamp AS TIMESTAMP) END AS event_ts
  FROM scan_events
)"""

DEDUP_CTE = (
    PARSED_EVENTS_CTE
    + """,
ship_ids AS (SELECT DISTINCT shipment_id FROM shipments WHERE shipment_id IS NOT NULL),
ev_known AS (SELECT * FROM ev WHERE shipment_id IN (SELECT shipment_id FROM ship_ids)),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts ASC NULLS LAST, shipment_id ASC NULLS LAST, event_type ASC NULLS LAST,
               event_timestamp ASC NULLS LAST, carrier_hub ASC NULLS LAST, ingestion_date ASC NULLS LAST,
               attempt_number ASC NULLS LAST, attempt_result ASC NULLS LAST) AS rn
    FROM ev_known WHERE event_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL SELECT * FROM ev_known WHERE event_id IS NULL
),
dd AS (
  SELECT shipment_id, count(*) AS successful_scan_count FROM dedup
  WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
  GROUP BY shipment_id HAVING count(*) >= 2
),
cev AS (SELECT * FROM dedup WHERE shipment_id NOT IN (SELECT shipment_id FROM dd))"""
)

CLEAN_CTE = (
    DEDUP_CTE
    + f""",
att AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST) AS attempt_seq
  FROM cev WHERE event_type = 'DELIVERY_ATTEMPT'
),
fa AS (
  SELECT shipment_id, event_id, attempt_result, carrier_hub,
         (attempt_result IS NULL OR attempt_result NOT IN {_VALID}) AS fda_data_quality_flag,
         CASE WHEN attempt_result IS NULL OR attempt_result NOT IN {_VALID} THEN NULL
              WHEN attempt_result = 'SUCCESS' THEN 1 ELSE 0 END AS fda,
         CAST(event_ts AS DATE) AS first_attempt_date
  FROM att WHERE attempt_seq = 1
),
ad AS (
  SELECT shipment_id, event_id, CAST(event_ts AS DATE) AS actual_delivery_date
  FROM cev WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
),
ship_counts AS (SELECT shipment_id, count(*) AS c FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1),
cship AS (
  SELECT s.* FROM shipments s LEFT JOIN ship_counts c USING (shipment_id)
  WHERE COALESCE(c.c, 0) <= 1
    AND NOT COALESCE(s.promised_delivery_date < CAST(s.booking_timestamp AS DATE), false)
),
bill_counts AS (SELECT shipment_id, count(*) AS c FROM billing WHERE shipment_id IS NOT NULL GROUP BY 1),
cbill AS (
  SELECT b.* FROM billing b JOIN bill_counts c USING (shipment_id)
  WHERE c.c = 1 AND b.shipment_id IN (SELECT shipment_id FROM ship_ids)
)"""
)

FACT_CTE = (
    CLEAN_CTE
    + """,
fact0 AS (
  SELECT s.shipment_id, s.booking_timestamp, s.promised_delivery_date, s.region, s.customer_type,
         s.service_tier, COALESCE(lower(trim(s.is_guaranteed)) IN ('t', 'true'), false) AS is_guaranteed,
         s.weight_kg, fa.fda, fa.fda_data_quality_flag, fa.first_attempt_date, ad.actual_delivery_date,
         b.invoice_date, b.base_rate, b.fuel_surcharge_pct, b.fuel_surcharge_amount, b.guarantee_fee,
         b.total_billed,
         CASE WHEN ad.actual_delivery_date IS NULL THEN NULL
              ELSE ad.actual_delivery_date > s.promised_delivery_date END AS is_breached
  FROM cship s
  LEFT JOIN fa USING (shipment_id)
  LEFT JOIN ad USING (shipment_id)
  LEFT JOIN cbill b USING (shipment_id)
),
fact AS (
  SELECT *, CAST(CASE WHEN is_guaranteed AND COALESCE(is_breached, false) THEN total_billed * 0.5 ELSE 0 END
                 AS DECIMAL(12,3)) AS credit_liability
  FROM fact0
)"""
)


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


SHIPMENT_FACT_SQL = _with(FACT_CTE, "SELECT * FROM fact")

CREDIT_BY_TIER_SQL = _with(
    FACT_CTE,
    """SELECT service_tier, CAST(COALESCE(SUM(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability
FROM fact GROUP BY service_tier""",
)

DUPLICATE_SHIPMENT_ROWS_SQL = """
SELECT s.*, c.key_count FROM shipments s
JOIN (SELECT shipment_id, count(*) AS key_count FROM shipments WHERE shipment_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) c USING (shipment_id)
"""

DUPLICATE_BILLING_ROWS_SQL = """
SELECT b.*, c.key_count FROM billing b
JOIN (SELECT shipment_id, count(*) AS key_count FROM billing WHERE shipment_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) c USING (shipment_id)
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT e.*, c.key_count FROM scan_events e
JOIN (SELECT event_id, count(*) AS key_count FROM scan_events WHERE event_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) c USING (event_id)
"""

ORPHAN_BILLING_ROWS_SQL = """
SELECT * FROM billing b
WHERE b.shipment_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = b.shipment_id)
"""

ORPHAN_EVENT_ROWS_SQL = """
SELECT * FROM scan_events e
WHERE e.shipment_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = e.shipment_id)
"""

BAD_DATE_SHIPMENTS_SQL = """
SELECT * FROM shipments WHERE promised_delivery_date < CAST(booking_timestamp AS DATE)
"""

QUARANTINE_SHIPMENTS_SQL = (
    "SELECT * EXCLUDE (key_count), 'duplicate' AS quarantine_reason FROM ("
    + DUPLICATE_SHIPMENT_ROWS_SQL
    + ")\nUNION ALL\nSELECT *, 'incorrect delivery date' AS quarantine_reason FROM ("
    + BAD_DATE_SHIPMENTS_SQL
    + ")\n"
)

QUARANTINE_BILLING_SQL = (
    "SELECT *, 'orphaned' AS quarantine_reason FROM ("
    + ORPHAN_BILLING_ROWS_SQL
    + ")\nUNION ALL\nSELECT * EXCLUDE (key_count), 'duplicate' AS quarantine_reason FROM ("
    + DUPLICATE_BILLING_ROWS_SQL
    + ")\n"
)

QUARANTINE_EVENTS_SQL = (
    "SELECT *, 'orphaned' AS quarantine_reason FROM ("
    + ORPHAN_EVENT_ROWS_SQL
    + ")\nUNION ALL\nSELECT * EXCLUDE (key_count), 'duplicate' AS quarantine_reason FROM ("
    + DUPLICATE_EVENT_ROWS_SQL
    + ")\n"
)

BILLING_QUARANTINE_DISTINCT_SQL = (
    "SELECT DISTINCT * FROM (SELECT * FROM ("
    + ORPHAN_BILLING_ROWS_SQL
    + ") UNION ALL SELECT * EXCLUDE (key_count) FROM ("
    + DUPLICATE_BILLING_ROWS_SQL
    + "))\n"
)

CLEAN_BILLING_SQL = _with(CLEAN_CTE, "SELECT * FROM cbill")
CLEAN_SHIPMENTS_SQL = _with(CLEAN_CTE, "SELECT * FROM cship")
CLEAN_EVENTS_SQL = _with(DEDUP_CTE, f"SELECT {_EVENT_COLS} FROM cev")

DEDUPE_EVENTS_SQL = _with(
    PARSED_EVENTS_CTE,
    f"""SELECT {_EVENT_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts ASC NULLS LAST, shipment_id ASC NULLS LAST, event_type ASC NULLS LAST,
             event_timestamp ASC NULLS LAST, carrier_hub ASC NULLS LAST, ingestion_date ASC NULLS LAST,
             attempt_number ASC NULLS LAST, attempt_result ASC NULLS LAST) AS rn
  FROM ev WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT {_EVENT_COLS} FROM ev WHERE event_id IS NULL""",
)

CONFLICTING_DUPLICATE_EVENTS_SQL = f"""
WITH kept AS (
  SELECT * FROM scan_events WHERE shipment_id IN (SELECT shipment_id FROM shipments)
),
exact AS (
  SELECT {_EVENT_COLS}, count(*) AS copies FROM kept GROUP BY ALL
),
ids AS (SELECT event_id FROM kept WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT {_EVENT_COLS} FROM exact WHERE copies = 1 AND event_id IN (SELECT event_id FROM ids)
"""

INVALID_ATTEMPT_RESULTS_SQL = _with(
    DEDUP_CTE,
    f"""SELECT {_EVENT_COLS} FROM dedup
WHERE event_type = 'DELIVERY_ATTEMPT' AND (attempt_result IS NULL OR attempt_result NOT IN {_VALID})""",
)

ZERO_SCAN_SHIPMENTS_SQL = """
SELECT DISTINCT shipment_id FROM shipments s
WHERE shipment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM scan_events e WHERE e.shipment_id = s.shipment_id)
"""

FUTURE_EVENTS_SQL = _with(
    DEDUP_CTE,
    f"""SELECT {_EVENT_COLS}, event_ts FROM dedup
WHERE event_ts > (SELECT max(booking_timestamp) FROM shipments)""",
)

PRE_BOOKING_EVENTS_SQL = _with(
    DEDUP_CTE,
    f"""SELECT d.{_EVENT_COLS.replace(', ', ', d.')}, d.event_ts, b.booked AS booking_timestamp
FROM dedup d JOIN (SELECT shipment_id, min(booking_timestamp) AS booked FROM shipments GROUP BY 1) b
  USING (shipment_id)
WHERE d.event_ts < b.booked""",
)

TIMESTAMP_ANOMALIES_SQL = _with(
    DEDUP_CTE,
    f""", flagged AS (
  SELECT d.*, COALESCE(d.event_ts > (SELECT max(booking_timestamp) FROM shipments), false) AS is_future,
         COALESCE(d.event_ts < b.booked, false) AS is_pre_booking
  FROM dedup d LEFT JOIN (SELECT shipment_id, min(booking_timestamp) AS booked FROM shipments GROUP BY 1) b
    USING (shipment_id)
)
SELECT {_EVENT_COLS}, is_future, is_pre_booking FROM flagged WHERE is_future OR is_pre_booking""",
).replace("\n, flagged", ",\nflagged")

DOUBLE_DELIVERIES_SQL = _with(DEDUP_CTE, "SELECT * FROM dd")

SPLIT_DOUBLE_DELIVERED_SQL = _with(
    DEDUP_CTE,
    f"""SELECT {_EVENT_COLS}, shipment_id IN (SELECT shipment_id FROM dd) AS removed FROM dedup""",
)

ATTEMPT_RESULT_COUNTS_SQL = _with(
    DEDUP_CTE,
    """SELECT attempt_result, attempt_count,
       CAST(row_number() OVER (ORDER BY attempt_count DESC, attempt_result ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT attempt_result, count(*) AS attempt_count FROM dedup
      WHERE event_type = 'DELIVERY_ATTEMPT' GROUP BY attempt_result)""",
)

ATTEMPT_SEQUENCE_SQL = _with(
    CLEAN_CTE,
    """SELECT shipment_id, event_id, event_ts, attempt_result, attempt_number AS reported_attempt_number,
       CAST(attempt_seq AS INTEGER) AS attempt_seq FROM att""",
)

FIRST_ATTEMPT_OUTCOMES_SQL = _with(
    CLEAN_CTE,
    "SELECT shipment_id, event_id, attempt_result, fda_data_quality_flag, fda, first_attempt_date FROM fa",
)

ACTUAL_DELIVERIES_SQL = _with(CLEAN_CTE, "SELECT * FROM ad")

NORMALIZE_GUARANTEE_FLAG_SQL = """
SELECT shipment_id, is_guaranteed AS raw_flag,
       COALESCE(lower(trim(is_guaranteed)) IN ('t', 'true'), false) AS is_guaranteed
FROM shipments
"""

PARSE_EVENT_TIMESTAMPS_SQL = _with(
    PARSED_EVENTS_CTE,
    "SELECT event_id, event_timestamp, event_ts, CAST(event_ts AS DATE) AS event_date FROM ev",
)

SHIPMENT_TIMELINE_SQL = _with(
    PARSED_EVENTS_CTE,
    """SELECT s.shipment_id, s.booking_timestamp, s.service_tier, e.event_id, e.event_type, e.event_ts,
       e.carrier_hub, e.attempt_result
FROM shipments s LEFT JOIN ev e ON e.shipment_id = s.shipment_id""",
)


def _finance(grain: str) -> str:
    label = "strftime(p, '%Y') || 'Q' || CAST(quarter(p) AS VARCHAR)" if grain == "quarter" else "strftime(p, '%Y-%m')"
    return _with(
        FACT_CTE,
        f"""SELECT p AS {grain}_start, {label} AS {grain}, service_tier, total_shipments, total_credit_liability,
       breach_rate, guarantee_attach_rate, avg_fda_rate, total_billed
FROM (
  SELECT CAST(date_trunc('{grain}', booking_timestamp) AS DATE) AS p, service_tier,
         count(*) AS total_shipments,
         CAST(COALESCE(SUM(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability,
         avg(CASE WHEN COALESCE(is_breached, false) THEN 1.0 ELSE 0.0 END) AS breach_rate,
         avg(CASE WHEN is_guaranteed THEN 1.0 ELSE 0.0 END) AS guarantee_attach_rate,
         avg(CAST(fda AS DOUBLE)) AS avg_fda_rate,
         CAST(COALESCE(SUM(total_billed), 0) AS DECIMAL(20,2)) AS total_billed
  FROM fact WHERE service_tier IS NOT NULL GROUP BY 1, 2)""",
    )


FINANCE_QUARTERLY_SQL = _finance("quarter")
FINANCE_MONTHLY_SQL = _finance("month")

FDA_BY_SEGMENT_SQL = _with(
    FACT_CTE,
    """SELECT p AS quarter_start, strftime(p, '%Y') || 'Q' || CAST(quarter(p) AS VARCHAR) AS quarter,
       region, service_tier, customer_type, total_shipments, avg_fda_rate, breach_rate
FROM (
  SELECT CAST(date_trunc('quarter', booking_timestamp) AS DATE) AS p, region, service_tier, customer_type,
         count(*) AS total_shipments, avg(CAST(fda AS DOUBLE)) AS avg_fda_rate,
         avg(CASE WHEN COALESCE(is_breached, false) THEN 1.0 ELSE 0.0 END) AS breach_rate
  FROM fact
  WHERE region IS NOT NULL AND service_tier IS NOT NULL AND customer_type IS NOT NULL
  GROUP BY ALL)""",
)

FDA_OVERALL_SQL = _with(
    FACT_CTE, "SELECT 100.0 * avg(CAST(fda AS DOUBLE)) AS fda_rate_pct, count(fda) AS scored FROM fact"
)

FDA_BY_WEEKDAY_SQL = _with(
    FACT_CTE,
    """SELECT dayname(first_attempt_date) AS day_of_week, customer_type, count(*) AS total_shipments,
       avg(CAST(fda AS DOUBLE)) AS avg_fda_rate
FROM fact WHERE first_attempt_date IS NOT NULL AND customer_type IS NOT NULL GROUP BY ALL""",
)

WEAKEST_WEEKDAYS_SQL = _with(
    FACT_CTE,
    """, wk AS (
  SELECT dayname(first_attempt_date) AS day_of_week, isodow(first_attempt_date) AS dow, count(*) AS total_shipments,
         avg(CAST(fda AS DOUBLE)) AS avg_fda_rate
  FROM fact WHERE first_attempt_date IS NOT NULL AND customer_type = 'RESIDENTIAL' GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY avg_fda_rate ASC NULLS LAST, dow) AS INTEGER) AS rank,
       day_of_week, total_shipments, avg_fda_rate FROM wk""",
).replace("\n, wk", ",\nwk")

HUB_FDA_MONTHLY_SQL = _with(
    CLEAN_CTE,
    """SELECT carrier_hub, CAST(date_trunc('month', first_attempt_date) AS DATE) AS month_start,
       count(*) AS first_attempts, count(*) FILTER (WHERE fda_data_quality_flag) AS flagged,
       avg(CAST(fda AS DOUBLE)) AS avg_fda_rate
FROM fa WHERE first_attempt_date IS NOT NULL GROUP BY 1, 2""",
)

IN_TRANSIT_SHIPMENTS_SQL = _with(
    FACT_CTE,
    """, last_ev AS (
  SELECT shipment_id, arg_max(event_type, (event_ts, event_id)) AS last_event_type, max(event_ts) AS last_event_ts
  FROM cev WHERE event_ts IS NOT NULL GROUP BY 1
)
SELECT f.shipment_id, f.service_tier, f.promised_delivery_date, l.last_event_type, l.last_event_ts,
       CAST(greatest(date_diff('day', f.promised_delivery_date,
                               (SELECT max(CAST(booking_timestamp AS DATE)) FROM fact)), 0) AS INTEGER) AS days_overdue
FROM fact f LEFT JOIN last_ev l USING (shipment_id)
WHERE f.actual_delivery_date IS NULL""",
).replace("\n, last_ev", ",\nlast_ev")

QUALITY_SUMMARY_SQL = _with(
    DEDUP_CTE,
    f""", flags AS (
  SELECT d.*, COALESCE(d.event_ts > (SELECT max(booking_timestamp) FROM shipments), false) AS is_future,
         COALESCE(d.event_ts < b.booked, false) AS is_pre_booking
  FROM dedup d LEFT JOIN (SELECT shipment_id, min(booking_timestamp) AS booked FROM shipments GROUP BY 1) b
    USING (shipment_id)
)
SELECT 'shipments' AS source, 'rows' AS check_name, (SELECT count(*) FROM shipments) AS row_count
UNION ALL SELECT 'shipments', 'duplicate', (SELECT count(*) FROM ({DUPLICATE_SHIPMENT_ROWS_SQL}))
UNION ALL SELECT 'shipments', 'incorrect_delivery_date', (SELECT count(*) FROM ({BAD_DATE_SHIPMENTS_SQL}))
UNION ALL SELECT 'shipments', 'zero_scan', (SELECT count(*) FROM ({ZERO_SCAN_SHIPMENTS_SQL}))
UNION ALL SELECT 'billing', 'rows', (SELECT count(*) FROM billing)
UNION ALL SELECT 'billing', 'duplicate', (SELECT count(*) FROM ({DUPLICATE_BILLING_ROWS_SQL}))
UNION ALL SELECT 'billing', 'orphaned', (SELECT count(*) FROM ({ORPHAN_BILLING_ROWS_SQL}))
UNION ALL SELECT 'scan_events', 'rows', (SELECT count(*) FROM scan_events)
UNION ALL SELECT 'scan_events', 'duplicate', (SELECT count(*) FROM ({DUPLICATE_EVENT_ROWS_SQL}))
UNION ALL SELECT 'scan_events', 'orphaned', (SELECT count(*) FROM ({ORPHAN_EVENT_ROWS_SQL}))
UNION ALL SELECT 'scan_events', 'conflicting_duplicate', (SELECT count(*) FROM ({CONFLICTING_DUPLICATE_EVENTS_SQL}))
UNION ALL SELECT 'scan_events', 'deduplicated', (SELECT count(*) FROM dedup)
UNION ALL SELECT 'scan_events', 'invalid_attempt_result',
  (SELECT count(*) FROM dedup WHERE event_type = 'DELIVERY_ATTEMPT'
     AND (attempt_result IS NULL OR attempt_result NOT IN {_VALID}))
UNION ALL SELECT 'scan_events', 'future', (SELECT count(*) FROM flags WHERE is_future)
UNION ALL SELECT 'scan_events', 'pre_booking', (SELECT count(*) FROM flags WHERE is_pre_booking)
UNION ALL SELECT 'scan_events', 'timestamp_anomaly', (SELECT count(*) FROM flags WHERE is_future OR is_pre_booking)
UNION ALL SELECT 'scan_events', 'double_delivery', (SELECT count(*) FROM dd)
UNION ALL SELECT 'scan_events', 'double_delivery_removed',
  (SELECT count(*) FROM dedup WHERE shipment_id IN (SELECT shipment_id FROM dd))""",
).replace("\n, flags", ",\nflags")


def _fact_select(ships: str, first: str, delivered: str) -> str:
    return f"""
SELECT *, CAST(CASE WHEN is_guaranteed AND COALESCE(is_breached, false) THEN total_billed * 0.5 ELSE 0 END
               AS DECIMAL(12,3)) AS credit_liability
FROM (
  SELECT s.shipment_id, s.booking_timestamp, s.promised_delivery_date, s.region, s.customer_type,
         s.service_tier, COALESCE(lower(trim(s.is_guaranteed)) IN ('t', 'true'), false) AS is_guaranteed,
         s.weight_kg, f.fda, f.fda_data_quality_flag, f.first_attempt_date, d.actual_delivery_date,
         b.invoice_date, b.base_rate, b.fuel_surcharge_pct, b.fuel_surcharge_amount, b.guarantee_fee,
         b.total_billed,
         CASE WHEN d.actual_delivery_date IS NULL THEN NULL
              ELSE d.actual_delivery_date > s.promised_delivery_date END AS is_breached
  FROM {ships} s
  LEFT JOIN {first} f USING (shipment_id)
  LEFT JOIN {delivered} d USING (shipment_id)
  LEFT JOIN cbill b USING (shipment_id)
)"""


SHIPMENT_FACT_NOTEBOOK_POLICY_SQL = _with(CLEAN_CTE, _fact_select("shipments", "fa", "ad"))

SHIPMENT_FACT_JOB_POLICY_SQL = _with(
    CLEAN_CTE,
    f""", job_ev AS (
  SELECT * FROM ev_known
  WHERE event_id NOT IN (SELECT event_id FROM scan_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
job_att AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST) AS seq
  FROM job_ev WHERE event_type = 'DELIVERY_ATTEMPT'
),
job_fa AS (
  SELECT shipment_id,
         (attempt_result IS NULL OR attempt_result NOT IN {_VALID}) AS fda_data_quality_flag,
         CASE WHEN attempt_result IS NULL OR attempt_result NOT IN {_VALID} THEN NULL
              WHEN attempt_result = 'SUCCESS' THEN 1 ELSE 0 END AS fda,
         CAST(event_ts AS DATE) AS first_attempt_date
  FROM job_att WHERE seq = 1
),
job_ad AS (
  SELECT shipment_id, CAST(event_ts AS DATE) AS actual_delivery_date
  FROM job_ev WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
)
{_fact_select("cship", "job_fa", "job_ad")}""",
).replace("\n, job_ev AS", ",\njob_ev AS")

CREDIT_BY_BREACH_CAUSE_SQL = _with(
    FACT_CTE,
    """SELECT CAST(date_trunc('quarter', booking_timestamp) AS DATE) AS quarter_start, service_tier,
       CASE WHEN first_attempt_date > promised_delivery_date THEN 'late_first_attempt' ELSE 'failed_first_attempt' END AS cause,
       count(*) AS breaches, CAST(COALESCE(sum(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability
FROM fact WHERE is_breached GROUP BY ALL""",
)

BILLING_RECONCILIATION_MONTHLY_SQL = """
WITH ids AS (
  SELECT shipment_id, min(booking_timestamp) AS booked, 0 AS n, NULL AS billed, NULL AS invoiced FROM shipments GROUP BY 1
  UNION ALL SELECT shipment_id, NULL, count(*), sum(total_billed), min(invoice_date) FROM billing GROUP BY 1
), one AS (
  SELECT shipment_id, max(booked) AS booked, sum(n) AS n, sum(billed) AS billed, max(invoiced) AS invoiced FROM ids GROUP BY 1
)
SELECT CAST(date_trunc('month', COALESCE(booked, invoiced)) AS DATE) AS month_start,
       CASE WHEN booked IS NULL THEN 'orphaned' WHEN n = 0 THEN 'uninvoiced' WHEN n = 1 THEN 'matched' ELSE 'repeated' END AS status,
       count(*) AS shipments, sum(n) AS invoices, CAST(COALESCE(sum(billed), 0) AS DECIMAL(20,2)) AS total_billed
FROM one GROUP BY ALL
"""

DAILY_BREACH_WATCH_SQL = _with(
    CLEAN_CTE,
    """, delivery AS (
  SELECT shipment_id, CAST(min(event_ts) AS DATE) AS delivered FROM dedup
  WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS' GROUP BY 1
), overdue AS (
  SELECT s.shipment_id, s.promised_delivery_date AS promised, COALESCE(lower(trim(s.is_guaranteed)) IN ('t', 'true'), false) AS g,
         CAST(unnest(generate_series(s.promised_delivery_date + 1,
           LEAST(d.delivered, (SELECT CAST(max(booking_timestamp) AS DATE) FROM cship)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM cship s LEFT JOIN delivery d USING (shipment_id)
  WHERE d.shipment_id IS NULL OR d.delivered IS NOT NULL
), held AS (
  SELECT o.*, e.carrier_hub FROM overdue o
  ASOF LEFT JOIN (SELECT shipment_id, event_ts, max_by(carrier_hub, event_id) AS carrier_hub FROM dedup
                  WHERE event_ts IS NOT NULL GROUP BY ALL) e
  ON o.shipment_id = e.shipment_id AND CAST(o.day AS TIMESTAMP) > e.event_ts
)
SELECT day, carrier_hub, count(*) AS overdue, count_if(day = promised + 1) AS newly_overdue, count_if(g) AS guaranteed
FROM held GROUP BY ALL""",
)


def _report_as_of(grain: str) -> str:
    return f"""SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', booking_timestamp) AS DATE) AS period_start, service_tier,
       count(*) AS total_shipments, CAST(COALESCE(sum(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability,
       avg(CAST(COALESCE(is_breached, false) AS DOUBLE)) AS breach_rate, avg(CAST(is_guaranteed AS DOUBLE)) AS guarantee_attach_rate,
       avg(CAST(fda AS DOUBLE)) AS avg_fda_rate, CAST(COALESCE(sum(total_billed), 0) AS DECIMAL(20,2)) AS total_billed
FROM fact WHERE service_tier IS NOT NULL AND date_trunc('{grain}', booking_timestamp) <> date_trunc('{grain}', DATE '2025-05-15') GROUP BY ALL"""


FINANCE_REPORT_AS_OF_SQL = _with(
    """shipments AS (SELECT * FROM main.shipments WHERE booking_timestamp < TIMESTAMP '2025-05-15'),
billing AS (SELECT * FROM main.billing WHERE invoice_date < DATE '2025-05-15'),
scan_events AS (SELECT * FROM main.scan_events WHERE event_timestamp SIMILAR TO '[0-9]{4}-.*'
                AND TRY_CAST(event_timestamp AS TIMESTAMP) < TIMESTAMP '2025-05-15'),"""
    + FACT_CTE,
    _report_as_of("quarter") + "\nUNION ALL\n" + _report_as_of("month"),
)
