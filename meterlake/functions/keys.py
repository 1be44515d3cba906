"""Deterministic keys and calendar attributes, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_text(ts: str | Column) -> Column:
    """ISO text of a zone-less time: YYYY-MM-DDTHH:MM:SS, plus six fraction
    digits only when the microseconds are not zero."""
    ts = _col(ts)
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
    )


def _part(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def trip_id(
    vendor: str | Column,
    pickup: str | Column,
    dropoff: str | Column,
    pickup_zone: str | Column,
    dropoff_zone: str | Column,
) -> Column:
    """Lower-case hex MD5 of 'vendor-pickup-dropoff-PU-DO'; a NULL part prints
    as 'None'. Amounts are not part of the key, so corrections share it."""
    parts = [
        _part(_col(vendor).cast("string")),
        _part(iso_text(pickup)),
        _part(iso_text(dropoff)),
        _part(_col(pickup_zone).cast("string")),
        _part(_col(dropoff_zone).cast("string")),
    ]
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key(natural: str | Column) -> Column:
    """Decimal text of the unsigned 64-bit number given by the first 16 hex
    digits of the MD5 of the natural key's text. Stateless, so reloads agree."""
    text = _col(natural).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10)


def date_key(d: str | Column) -> Column:
    """yyyyMMdd as a number."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_of_key(key: str | Column) -> Column:
    """Inverse of date_key."""
    k = _col(key)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int")
    )


def sunday_week(d: str | Column) -> Column:
    """Number of the Sunday-started week; days before the year's first Sunday
    are week 0 (2024-01-01 is 0, 2024-01-07 is 1, 2023-12-31 is 53)."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def calendar_columns(d: str | Column) -> list[Column]:
    """The eleven date-dimension columns of a date."""
    d = _col(d)
    dow = F.dayofweek(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        sunday_week(d).alias("week_of_year"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        dow.cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end after dropping both fractions of a second;
    negative when reversed."""
    s = F.floor(F.unix_micros(_col(start).cast("timestamp")) / 1_000_000)
    e = F.floor(F.unix_micros(_col(end).cast("timestamp")) / 1_000_000)
    return (e - s).cast("long")
