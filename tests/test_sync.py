"""Warehouse reload: export chosen columns, truncate and reload, twice, same table."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from parcelflow.schemas import BILLING
from parcelflow.sources import files as IO
from parcelflow.sources.sync import export_table, full_refresh
from parcelflow.sources.tables import fresh_folder


def test_full_refresh_replaces_and_is_repeatable(spark):
    # made-up invoices, one duplicated and one orphaned, copied as they are
    rows = [
        ("SHP-1", dt.date(2024, 1, 2), Decimal("10.00"), Decimal("0.1000"), Decimal("1.00"), Decimal("0.00"), Decimal("11.00")),
        ("SHP-1", dt.date(2024, 1, 2), Decimal("10.00"), Decimal("0.1000"), Decimal("1.00"), Decimal("0.00"), Decimal("11.00")),
        ("SHP-ORPHAN-1", dt.date(2024, 1, 3), None, Decimal("0.1200"), None, Decimal("5.00"), None),
    ]
    source = spark.createDataFrame(rows, BILLING)
    staged = fresh_folder(spark, "sync-test")
    assert export_table(source, [f.name for f in BILLING], f"{staged}/billing") == 3
    name = f"warehouse_billing_{uuid.uuid4().hex[:8]}"
    IO.create_table(spark, name, BILLING, fresh_folder(spark, "sync-table"))
    spark.createDataFrame([rows[0]], BILLING).write.insertInto(name)
    first = sorted(tuple(r) for r in full_refresh(spark, f"{staged}/billing", name, BILLING).collect())
    second = sorted(tuple(r) for r in full_refresh(spark, f"{staged}/billing", name, BILLING).collect())
    assert first == second == sorted(tuple(r) for r in rows)
