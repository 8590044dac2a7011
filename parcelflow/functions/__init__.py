"""Column expressions shared by every stage; all are built-in Spark SQL functions."""

from parcelflow.functions.scalars import (
    event_date,
    format_shipment_id,
    guarantee_flag,
    hours_between,
    parse_event_ts,
    parse_iso_date,
    period_label,
    period_start,
    season_count,
    season_of,
    weekday_name,
    weekday_order,
)

__all__ = [
    "event_date",
    "format_shipment_id",
    "guarantee_flag",
    "hours_between",
    "parse_event_ts",
    "parse_iso_date",
    "period_label",
    "period_start",
    "season_count",
    "season_of",
    "weekday_name",
    "weekday_order",
]
