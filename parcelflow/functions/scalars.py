"""Scalar column functions.

Everything here returns a ``Column`` built from Spark SQL functions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local time as the scanners write it: date, "T" or one space, time, and an optional
# fraction of one to six digits. Anything else, also a line break at the end, is not a timestamp.
EVENT_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Spellings of the guarantee flag that mean true, after trimming and lower-casing.
TRUE_FLAG_SPELLINGS = ("t", "true")

# Weekday names in calendar order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

GRAINS = ("quarter", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarantee_flag(c: Column | str) -> Column:
    """True exactly for ``t`` or ``true`` in any case and with surrounding spaces; never NULL."""
    return F.coalesce(F.lower(F.trim(_col(c))).isin(*TRUE_FLAG_SPELLINGS), F.lit(False))


def parse_event_ts(c: Column | str) -> Column:
    """Parse scan-time text once into a zone-less timestamp; NULL for anything unparseable.

    The pattern guard rejects text the SQL cast would otherwise accept (a bare date, trailing
    zones); ``try_cast`` then rejects impossible calendar values such as month 00.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; NULL when malformed or not a calendar date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def event_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; NULL stays NULL."""
    return F.to_date(_col(ts))


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the quarter or month that contains a date or timestamp."""
    _check_grain(grain)
    return F.trunc(F.to_date(_col(c)), grain)


def period_label(start: Column | str, grain: str) -> Column:
    """Human label of a period start: ``2024Q1`` or ``2024-01``."""
    _check_grain(grain)
    return F.date_format(_col(start), "yyyy'Q'Q" if grain == "quarter" else "yyyy-MM")


def season_of(start: Column | str, grain: str) -> Column:
    """Quarter of the year (1-4) or month of the year (1-12)."""
    _check_grain(grain)
    return F.quarter(_col(start)) if grain == "quarter" else F.month(_col(start))


def season_count(grain: str) -> int:
    _check_grain(grain)
    return 4 if grain == "quarter" else 12


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date, e.g. ``Monday``."""
    return F.date_format(_col(d), "EEEE")


def weekday_order(name: Column | str) -> Column:
    """1 for Monday through 7 for Sunday; 0 for anything else."""
    return F.array_position(F.array(*[F.lit(w) for w in WEEKDAYS]), _col(name)).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when ``end`` is earlier."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def format_shipment_id(n: Column | str) -> Column:
    """``SHP-`` and the number zero-padded to eight digits; longer numbers are never cut."""
    return F.format_string("SHP-%08d", _col(n).cast("long"))
