"""Code decoders: numeric or text codes to their labels, as built-in expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake import schemas as S


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, labels: Mapping, default: str = S.UNKNOWN) -> Column:
    """Map code values to labels with a CASE chain; anything else, NULL included,
    becomes ``default``. Numeric codes compare as doubles, so 1.5 never matches 1."""
    c = _col(c)
    expr = None
    for code, label in labels.items():
        test = c == (F.lit(float(code)) if isinstance(code, (int, float)) else F.lit(code))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def fill_blank(c: str | Column, default: str = S.UNKNOWN) -> Column:
    """NULL or the empty string becomes ``default``; every other value is kept
    exactly, spaces and case included."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def store_flag_label(c: str | Column) -> Column:
    """'y'/'Y' -> Yes, 'n'/'N' -> No, anything else (padded values too) Unknown."""
    return decode(F.lower(_col(c)), S.STORE_FLAG_LABELS)


def rate_code_label(c: str | Column) -> Column:
    return decode(c, S.RATE_CODE_LABELS)


def payment_type_label(c: str | Column) -> Column:
    return decode(c, S.PAYMENT_TYPE_LABELS)


def trip_type_label(c: str | Column) -> Column:
    return decode(c, S.TRIP_TYPE_LABELS)
