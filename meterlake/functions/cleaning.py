"""Cleaning rules for trip and zone values, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake import schemas as S

# Leading or trailing characters with the Unicode White_Space property; the
# (?U) flag makes \s cover no-break, em and ideographic spaces as well.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def whole_passengers(c: str | Column) -> Column:
    """Raw count rounded half away from zero; NULL when NULL, NaN or beyond bigint."""
    return F.round(_col(c)).try_cast("long")


def passenger_count_clean(c: str | Column) -> Column:
    """The whole count when it is positive, else NULL. Counts above six stay."""
    n = whole_passengers(c)
    return F.when(n > 0, n)


def passenger_count_status(c: str | Column) -> Column:
    """missing, invalid, zero_reported, valid (1-6) or out_of_range; first match."""
    raw = _col(c)
    n = whole_passengers(raw)
    return (
        F.when(raw.isNull(), "missing")
        .when(n.isNull(), "invalid")
        .when(n == 0, "zero_reported")
        .when(n.between(1, 6), "valid")
        .otherwise("out_of_range")
    )


def negative_to_null(c: str | Column) -> Column:
    """NULL when negative; zero and positive values are unchanged."""
    c = _col(c)
    return F.when(c < 0, F.lit(None)).otherwise(c)


def paid_total_ok(payment_type: str | Column, total_amount: str | Column) -> Column:
    """The silver keep rule: a non-card, non-cash known payment, or a known
    non-negative total. Never NULL, so a missing value drops the row."""
    pay, total = _col(payment_type), _col(total_amount)
    return (pay.isNotNull() & ~pay.isin(*S.PAID_PAYMENT_CODES)) | (
        total.isNotNull() & (total >= 0)
    )


def valid_interval(start: str | Column, end: str | Column) -> Column:
    """Both times present and the start not after the end; zero length is valid."""
    s, e = _col(start), _col(end)
    return s.isNotNull() & e.isNotNull() & (s <= e)


def lateness_band(arrival: Column, dropoff_utc: Column) -> Column:
    """Band of the delay between a trip's end and the arrival of its file."""
    late = F.unix_micros(arrival) - F.unix_micros(dropoff_utc)
    hour = 3_600_000_000
    return (
        F.when(late < 0, "before_dropoff")
        .when(late <= 2 * hour, "within_2h")
        .when(late <= 24 * hour, "within_1d")
        .when(late <= 7 * 24 * hour, "within_7d")
        .otherwise("later")
    )
