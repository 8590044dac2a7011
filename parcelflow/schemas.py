"""Declared schemas and column lists of the raw and derived tables.

Raw readers keep every column nullable so that bad rows reach the quality checks instead of
failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHIPMENT_ID = "shipment_id"
EVENT_ID = "event_id"

# Shipments as exported: the guarantee flag is still text ("t", "f", "True", "False", NULL).
SHIPMENTS_RAW = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("booking_timestamp", T.TimestampNTZType()),
        T.StructField("promised_delivery_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("service_tier", T.StringType()),
        T.StructField("is_guaranteed", T.StringType()),
        T.StructField("weight_kg", T.DecimalType(10, 2)),
    ]
)

# Shipments after typing: the flag is a boolean.
SHIPMENTS_TYPED = T.StructType(
    [f if f.name != "is_guaranteed" else T.StructField("is_guaranteed", T.BooleanType()) for f in SHIPMENTS_RAW]
)

BILLING = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("base_rate", T.DecimalType(10, 2)),
        T.StructField("fuel_surcharge_pct", T.DecimalType(6, 4)),
        T.StructField("fuel_surcharge_amount", T.DecimalType(10, 2)),
        T.StructField("guarantee_fee", T.DecimalType(10, 2)),
        T.StructField("total_billed", T.DecimalType(10, 2)),
    ]
)

# Scan events as logged: timestamps and dates are text until parsed once.
SCAN_EVENTS_RAW = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("carrier_hub", T.StringType()),
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("attempt_result", T.StringType()),
    ]
)

SCAN_EVENTS_TYPED = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("carrier_hub", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("attempt_result", T.StringType()),
    ]
)

LANDED_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

SHIPMENT_COLS = [f.name for f in SHIPMENTS_RAW]
BILLING_COLS = [f.name for f in BILLING]
BILLING_VALUE_COLS = BILLING_COLS[1:]
EVENT_COLS = [f.name for f in SCAN_EVENTS_RAW]

FACT = T.StructType(
    list(SHIPMENTS_TYPED)
    + [
        T.StructField("fda", T.IntegerType()),
        T.StructField("fda_data_quality_flag", T.BooleanType()),
        T.StructField("first_attempt_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
    ]
    + list(BILLING)[1:]
    + [
        T.StructField("is_breached", T.BooleanType()),
        T.StructField("credit_liability", T.DecimalType(12, 3)),
    ]
)
FACT_COLS = [f.name for f in FACT]

# Known event types and the four trusted results of a delivery attempt.
DELIVERY_ATTEMPT = "DELIVERY_ATTEMPT"
SUCCESS = "SUCCESS"
VALID_ATTEMPT_RESULTS = ("SUCCESS", "FAILED_NO_ONE_HOME", "FAILED_NO_ACCESS", "FAILED_REFUSED")

# Quarantine reasons written next to the source columns.
REASON_ORPHANED = "orphaned"
REASON_DUPLICATE = "duplicate"
REASON_BAD_DATE = "incorrect delivery date"
