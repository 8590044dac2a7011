"""Plain SQL statements of what the jobs in ``stages.py`` compute (their returned rows), written
for DuckDB over the raw tables registered under their own names."""

from __future__ import annotations

from parcelflow.plans import batch_sql as base
from parcelflow.plans.batch_sql import _with

PROMISE_DATE_AUDIT_SQL = """
SELECT s.shipment_id, s.service_tier, s.booking_timestamp, s.promised_delivery_date, e.expected_promised_date,
       e.expected_promised_date = s.promised_delivery_date AS matches
FROM shipments s
LEFT JOIN tier_rules r USING (service_tier)
CROSS JOIN LATERAL (
  SELECT CASE WHEN r.service_tier IS NULL THEN NULL
              WHEN r.cutoff_hour IS NOT NULL AND hour(s.booking_timestamp) >= r.cutoff_hour
                THEN CAST(s.booking_timestamp AS DATE) + 1
              ELSE CAST(s.booking_timestamp AS DATE) + r.promise_offset_days END AS expected_promised_date
) e
"""

BASE_RATE_QUOTES_SQL = """
SELECT s.shipment_id, s.service_tier, s.weight_kg,
       CAST(round(CAST(CASE WHEN s.weight_kg IS NOT NULL THEN greatest(r.minimum_rate, s.weight_kg * r.per_kg_rate) END AS DOUBLE)
                  * pow(1 + CAST(r.annual_escalation AS DOUBLE),
                        date_diff('day', r.effective_from, CAST(s.booking_timestamp AS DATE)) / 365.0), 2)
            AS DECIMAL(10,2)) AS quoted_base_rate
FROM shipments s LEFT JOIN tier_rules r USING (service_tier)
"""

FUEL_SURCHARGE_LOOKUP_SQL = """
SELECT b.shipment_id, b.invoice_date, b.fuel_surcharge_pct, f.fuel_surcharge_pct AS index_pct
FROM billing b LEFT JOIN fuel_index f ON f.month = CAST(date_trunc('month', b.invoice_date) AS DATE)
"""

INVOICE_AUDIT_SQL = _with(
    base.CLEAN_CTE,
    """, audit AS (
  SELECT b.shipment_id, f.fuel_surcharge_pct AS index_pct, b.fuel_surcharge_pct, b.total_billed, b.base_rate,
         CAST(round(b.base_rate * b.fuel_surcharge_pct, 2) AS DECIMAL(10,2)) AS expected_fuel_amount,
         CAST(CASE WHEN r.service_tier IS NULL THEN NULL
                   WHEN COALESCE(lower(trim(s.is_guaranteed)) IN ('t', 'true'), false) THEN r.guarantee_fee
                   ELSE 0 END AS DECIMAL(10,2)) AS expected_fee
  FROM cbill b JOIN cship s USING (shipment_id)
  LEFT JOIN tier_rules r ON r.service_tier = s.service_tier
  LEFT JOIN fuel_index f ON f.month = CAST(date_trunc('month', b.invoice_date) AS DATE)
)
SELECT shipment_id, index_pct, expected_fuel_amount, expected_fee,
       CAST(base_rate + expected_fuel_amount + expected_fee AS DECIMAL(12,2)) AS expected_total,
       index_pct = fuel_surcharge_pct AS pct_matches,
       CAST(base_rate + expected_fuel_amount + expected_fee AS DECIMAL(12,2)) = total_billed AS total_matches
FROM audit""",
).replace("\n, audit", ",\naudit")

PREVIEW_SAMPLES_SQL = r"""
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(event_timestamp AS TIMESTAMP) END AS event_ts
  FROM scan_events
)
SELECT CAST(row_number() OVER (ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST, shipment_id ASC NULLS LAST,
                                event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, carrier_hub ASC NULLS LAST,
                                ingestion_date ASC NULLS LAST, attempt_number ASC NULLS LAST,
                                attempt_result ASC NULLS LAST) AS INTEGER) AS position,
       event_id, shipment_id, event_type, event_timestamp, carrier_hub, ingestion_date, attempt_number, attempt_result
FROM ev
ORDER BY position
LIMIT 2000
"""

ASSIGN_SHIPMENT_IDS_SQL = r"""
WITH top AS (
  SELECT COALESCE(max(CAST(substr(shipment_id, 5) AS DECIMAL(38,0))), 0) AS m
  FROM shipments WHERE regexp_full_match(shipment_id, 'SHP-[0-9]+')
)
SELECT batch_id, line_no, shipment_id,
       'SHP-' || lpad(CAST(CAST(m + row_number() OVER (ORDER BY run_ts ASC NULLS LAST, batch_id ASC NULLS LAST,
                                                            line_no ASC NULLS LAST) AS BIGINT) AS VARCHAR), 8, '0')
         AS new_shipment_id
FROM booking_batches, top
"""

# Landed objects split into records: the same quote-aware object pattern as the Spark job.
LANDED_RECORDS_CTE = r"""
landed_objs AS (
  SELECT object_key, arrival_ts, regexp_extract_all(payload, '\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}') AS recs
  FROM landed_records
),
landed_json AS (
  SELECT object_key, arrival_ts, CAST(generate_subscripts(recs, 1) AS INTEGER) AS position, unnest(recs) AS j
  FROM landed_objs
),
landed AS (
  SELECT object_key, arrival_ts, position, j->>'event_id' AS event_id, j->>'shipment_id' AS shipment_id,
         j->>'event_type' AS event_type, j->>'event_timestamp' AS event_timestamp, j->>'carrier_hub' AS carrier_hub,
         j->>'ingestion_date' AS ingestion_date, CAST(j->>'attempt_number' AS INTEGER) AS attempt_number,
         j->>'attempt_result' AS attempt_result,
         CASE WHEN regexp_full_match(j->>'event_timestamp',
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(j->>'event_timestamp' AS TIMESTAMP) END AS event_ts
  FROM landed_json
)"""

PARSE_LANDED_EVENTS_SQL = _with(LANDED_RECORDS_CTE, "SELECT * EXCLUDE (event_ts) FROM landed")

BRONZE_EXTRACT_SQL = _with(
    base.PARSED_EVENTS_CTE,
    """SELECT 'shipments' AS source, count(*) AS rows_written,
       count(*) FILTER (WHERE booking_timestamp IS NULL) AS null_timestamps FROM shipments
UNION ALL SELECT 'billing', count(*), count(*) FILTER (WHERE invoice_date IS NULL) FROM billing
UNION ALL SELECT 'scan_events', count(*), count(*) FILTER (WHERE event_ts IS NULL) FROM ev""",
)

UNLOAD_TABLES_CSV_SQL = _with(
    base.FACT_CTE,
    f"""SELECT 'shipment_fact' AS output, count(*) AS rows_written, count(*) AS rows_read_back FROM fact
UNION ALL SELECT 'quarantined_billing', count(*), count(*) FROM ({base.QUARANTINE_BILLING_SQL})
UNION ALL SELECT 'quarantined_events', count(*), count(*) FROM ({base.QUARANTINE_EVENTS_SQL})
UNION ALL SELECT 'quarantined_shipments', count(*), count(*) FROM ({base.QUARANTINE_SHIPMENTS_SQL})""",
)

SILVER_TRANSFORM_SQL = _with(
    base.CLEAN_CTE,
    f"""SELECT * FROM (
  SELECT 'quarantined_billing' AS output, quarantine_reason, count(*) AS row_count FROM ({base.QUARANTINE_BILLING_SQL}) GROUP BY ALL
  UNION ALL SELECT 'quarantined_events', quarantine_reason, count(*) FROM ({base.QUARANTINE_EVENTS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'quarantined_shipments', quarantine_reason, count(*) FROM ({base.QUARANTINE_SHIPMENTS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'clean_billing', NULL, count(*) FROM cbill
  UNION ALL SELECT 'clean_events', NULL, count(*) FROM cev
  UNION ALL SELECT 'clean_shipments', NULL, count(*) FROM cship
  UNION ALL SELECT 'first_attempts', NULL, count(*) FROM fa
  UNION ALL SELECT 'actual_delivery', NULL, count(*) FROM ad
) WHERE row_count > 0""",
)

NOTEBOOK_QUALITY_AUDIT_SQL = base.QUALITY_SUMMARY_SQL
