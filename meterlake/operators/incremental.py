"""Incremental selection and upsert operators on DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, col: str, default) -> DataFrame:
    """One row: the largest ``col`` of ``target``, or ``default`` when empty."""
    return target.agg(F.coalesce(F.max(col), F.lit(default)).alias("high_water_mark"))


def high_water_mark_value(target: DataFrame, col: str, default):
    """The mark as a Python value, so later filters reach the Parquet reader."""
    return high_water_mark(target, col, default).first()[0]


def since_watermark(src: DataFrame, col: str, mark) -> DataFrame:
    """Rows stamped at or after ``mark``; the boundary batch is read again."""
    return src.filter(F.col(col) >= F.lit(mark))


def after_last_day(src: DataFrame, date_col: Column, mark: dt.date) -> DataFrame:
    """Rows whose date is strictly after ``mark``."""
    return src.filter(date_col > F.lit(mark))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_lookback(src: DataFrame, month_of_row: Column, latest_month: dt.date | None,
                   floor: dt.date, months: int = 1) -> DataFrame:
    """Rows whose month is on or after the latest loaded month minus ``months``
    (``floor`` when nothing is loaded yet)."""
    if latest_month is None:
        mark = F.lit(floor)
    else:
        mark = F.add_months(F.lit(latest_month), -months)
    return src.filter(month_of_row >= mark)


def duplicate_keys(src: DataFrame, key: Sequence[str]) -> DataFrame:
    return src.groupBy(*key).count().filter(F.col("count") > 1)


def assert_unique_keys(src: DataFrame, key: Sequence[str]) -> None:
    """Reject a source that holds a key twice; an upsert would be ambiguous."""
    dup = duplicate_keys(src, key).limit(1).collect()
    if dup:
        raise ValueError(f"source holds key {list(key)} more than once: {dup[0].asDict()}")


def upsert_by_key(target: DataFrame, src: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace matched rows whole, insert new ones, delete nothing."""
    key = list(key)
    kept = target.join(src.select(*key), key, "left_anti")
    return kept.unionByName(src.select(*target.columns))


def upsert_measures(
    target: DataFrame,
    src: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Merge on ``keys`` with NULL matching NULL: matched rows take the
    source's measures (a source NULL overwrites), unmatched source rows are
    inserted, unmatched target rows stay. Other columns keep the target's value.
    """
    keys, measures = list(keys), list(measures)
    others = [c for c in target.columns if c not in keys and c not in measures]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns]).withColumn("_t", F.lit(True))
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in target.columns if c in src.columns]).withColumn(
        "_s", F.lit(True)
    )
    cond = [F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}")) for k in keys]
    j = t.join(s, cond, "full")
    matched_src = F.col("_s").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        elif c in measures:
            out.append(F.when(matched_src, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        elif c in others and f"s_{c}" in j.columns:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            out.append(F.col(f"t_{c}").alias(c))
    return j.select(*out)
