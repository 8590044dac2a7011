"""Scalar functions: timestamp parsing, flags, periods and weekdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelflow.functions import guarantee_flag, parse_event_ts, period_label, period_start, weekday_name
from parcelflow.functions.scalars import parse_iso_date
from parcelflow.operators.pricing import max_numeric_shipment_id
from parcelflow.sources.landed import split_records


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).collect()[0].x


def test_timestamp_rule(spark):
    ok = {
        "2024-01-05T13:00:00": dt.datetime(2024, 1, 5, 13),
        "2024-01-05 13:00:00.5": dt.datetime(2024, 1, 5, 13, 0, 0, 500000),
        "2024-01-05T13:00:00.123456": dt.datetime(2024, 1, 5, 13, 0, 0, 123456),
    }
    for text, want in ok.items():
        assert one(spark, parse_event_ts, text) == want
    for bad in ["", "unknown", "2024-00-05T13:00:00", "2024-01-05", "2024-01-05T13:00:00Z", "2024-01-05T13:00:00.1234567", None]:
        assert one(spark, parse_event_ts, bad) is None


def test_guarantee_flag_spellings(spark):
    for text in ["t", "T", "true", "True", " TRUE "]:
        assert one(spark, guarantee_flag, text) is True
    for text in ["f", "False", "yes", "1", "", None]:
        assert one(spark, guarantee_flag, text) is False


def test_periods_and_weekdays(spark):
    d = dt.date(2024, 5, 17)
    assert one(spark, lambda c: period_start(c, "quarter"), d, "date") == dt.date(2024, 4, 1)
    assert one(spark, lambda c: period_label(period_start(c, "quarter"), "quarter"), d, "date") == "2024Q2"
    assert one(spark, lambda c: period_label(period_start(c, "month"), "month"), d, "date") == "2024-05"
    assert one(spark, weekday_name, d, "date") == "Friday"


def test_a_line_break_at_the_end_is_no_timestamp_date_or_id(spark):
    df = spark.createDataFrame([("2025-01-02T03:04:05\n", "2025-01-02\n", "SHP-00000009\n"), ("2025-01-02T03:04:05", "2025-01-02", "SHP-" + "0" * 120 + "7")], "ts string, d string, shipment_id string")
    assert [(r[0] is None, r[1] is None) for r in df.select(parse_event_ts("ts"), parse_iso_date("d")).collect()] == [(True, True), (False, False)]
    assert max_numeric_shipment_id(df).first()[0] == 7


def test_nested_objects_stay_in_their_record_and_cut_payloads_fail(spark):
    # made-up payloads
    whole = spark.createDataFrame([('{"event_id":"a","meta":{"event_id":"inner"}}{"event_id":"b"}',)], "payload string")
    assert len(whole.select(split_records(F.col("payload"))).first()[0]) == 2
    cut = spark.createDataFrame([('{"event_id":"a"}{"event_id":',)], "payload string")
    assert cut.select(split_records(F.col("payload"))).first()[0] == ['{"event_id":"a"}']
