"""Readers and writers: CSV round trips, concatenated JSON and catalog registration."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelflow.schemas import SHIPMENTS_RAW, SHIPMENTS_TYPED
from parcelflow.sources import files as IO
from parcelflow.sources.landed import damaged_objects, parse_landed_objects, split_records
from parcelflow.sources.tables import fresh_folder


def test_csv_round_trip_keeps_awkward_text(spark):
    # made-up bookings with text that breaks naive CSV handling
    rows = [
        ("SHP-1", dt.datetime(2024, 1, 1, 8, 0, 0, 123456), dt.date(2024, 1, 2), ' GTA, "north"', "", "EXPRESS", "t", Decimal("1.50")),
        ("SHP-2", dt.datetime(2024, 1, 1, 9), dt.date(2024, 1, 3), "Montréal {x}", None, "GROUND", "False", None),
        ("SHP-3", dt.datetime(2024, 1, 1, 9), dt.date(2024, 1, 3), "line\nbreak", "RESIDENTIAL", None, None, Decimal("2.00")),
    ]
    df = spark.createDataFrame(rows, SHIPMENTS_RAW)
    folder = fresh_folder(spark, "csv-test")
    IO.write_csv(df.repartition(2), folder)
    back = IO.read_shipments_csv(spark, folder)
    want = {(r[0], r[1], r[2], r[3], r[4], r[5], r[6] in ("t", "True"), r[7]) for r in rows}
    got = {tuple(r) for r in back.collect()}
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in SHIPMENTS_TYPED]
    assert got == want


def test_concatenated_json_objects_are_split(spark):
    payload = (
        '{"event_id": "a", "carrier_hub": "H{1}", "attempt_number": 2}'
        '{"event_id": "b", "carrier_hub": "say \\"}{\\" twice"}'
        '{"event_id": "c", "shipment_id": null}'
    )
    objects = spark.createDataFrame([("k", dt.datetime(2024, 1, 1), payload)], "object_key string, arrival_ts timestamp_ntz, payload string")
    rows = parse_landed_objects(objects).orderBy("position").collect()
    assert [(r.position, r.event_id) for r in rows] == [(1, "a"), (2, "b"), (3, "c")]
    assert rows[0].carrier_hub == "H{1}" and rows[0].attempt_number == 2
    assert rows[1].carrier_hub == 'say "}{" twice'
    assert rows[2].shipment_id is None


def test_registered_folder_answers_sql(spark):
    folder = fresh_folder(spark, "catalog-test")
    spark.createDataFrame([("GROUND", Decimal("1.500")), ("GROUND", None), (None, Decimal("2.000"))], "service_tier string, credit_liability decimal(12,3)").write.parquet(folder)
    IO.register_table(spark, "catalog_test_credit", folder)
    got = {r[0]: r[1] for r in spark.sql("SELECT service_tier, SUM(credit_liability) FROM catalog_test_credit GROUP BY 1").collect()}
    assert got == {"GROUND": Decimal("1.500"), None: Decimal("2.000")}


def test_records_of_any_depth_and_objects_that_broke_off(spark):
    # made-up records; the last payloads are cut as a broken transfer would leave them
    deep = '{"a":' * 60 + '{"b": "}{\\" é"}' + "}" * 60
    whole = ['{"x": 1}' + deep + '{"y": "{"}', "", '{"x": 1}\n {"y": 2}\n']
    cut = [deep + '{"y": "}', '{"x": 1}{"y": {"z": 2}', "{", "no record", '{"x": 1} {"y": "\\']
    rows = [(f"k{n}", None, p) for n, p in enumerate([*whole, *cut, None])]
    objects = spark.createDataFrame(rows, "object_key string, arrival_ts timestamp_ntz, payload string")
    found = {r.object_key: r.records for r in objects.select("object_key", split_records(F.col("payload")).alias("records")).collect()}
    assert [len(found[f"k{n}"]) for n in range(8)] == [3, 0, 2, 1, 1, 0, 0, 1] and found["k0"][1] == deep
    rest = {r.object_key: (r.complete_records, r.rest) for r in damaged_objects(objects).collect()}
    assert rest == {"k3": (1, '{"y": "}'), "k4": (1, '{"y": {"z": 2}'), "k5": (0, "{"), "k6": (0, "no record"), "k7": (1, ' {"y": "\\')}
