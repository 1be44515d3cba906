"""Watermarks, windows and upserts on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.operators import incremental
from meterlake.operators.relational import new_rows_anti_join

D = dt.date


def days(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "d date")


def listed(df):
    return sorted(tuple(r) for r in df.collect())


def test_high_water_mark_and_its_default(spark):
    rows = days(spark, D(2025, 1, 3), None, D(2025, 1, 5))
    assert incremental.high_water_mark_value(rows, "d", D(2020, 1, 1)) == D(2025, 1, 5)
    assert incremental.high_water_mark_value(days(spark), "d", D(2020, 1, 1)) == D(2020, 1, 1)
    assert incremental.high_water_mark_value(days(spark, None), "d", D(2020, 1, 1)) == D(2020, 1, 1)


def test_boundary_stamp_is_read_again_but_a_loaded_day_is_not(spark):
    rows = days(spark, D(2025, 1, 4), D(2025, 1, 5), D(2025, 1, 6), None)
    assert listed(incremental.since_watermark(rows, "d", D(2025, 1, 5))) == [(D(2025, 1, 5),), (D(2025, 1, 6),)]
    assert listed(incremental.after_last_day(rows, F.col("d"), D(2025, 1, 5))) == [(D(2025, 1, 6),)]


def test_month_lookback_crosses_the_year_and_starts_at_the_floor(spark):
    rows = days(spark, D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1))
    window = incremental.month_lookback(rows, F.col("d"), D(2025, 1, 1), D(2024, 1, 1))
    assert listed(window) == [(D(2024, 12, 1),), (D(2025, 1, 1),)]
    first = incremental.month_lookback(rows, F.col("d"), None, D(2025, 1, 1))
    assert listed(first) == [(D(2025, 1, 1),)]


def test_upsert_by_key_replaces_whole_rows(spark):
    schema = "k int, v string, w string"
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], schema)
    source = spark.createDataFrame([(2, None, "y"), (3, "c", "y")], schema)
    assert {tuple(r) for r in incremental.upsert_by_key(target, source, ["k"]).collect()} == {
        (1, "a", "x"), (2, None, "y"), (3, "c", "y")}
    assert listed(incremental.upsert_by_key(target.limit(0), target, ["k"])) == [(1, "a", "x"), (2, "b", "x")]


def test_a_source_with_a_key_twice_is_rejected(spark):
    source = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    with pytest.raises(ValueError, match="more than once"):
        incremental.assert_unique_keys(source, ["k"])
    incremental.assert_unique_keys(source.distinct(), ["k"])


def test_measures_are_merged_with_null_keys_equal(spark):
    schema = "k int, role string, m double"
    target = spark.createDataFrame([(None, "p", 1.0), (1, "p", 2.0), (2, "p", 3.0)], schema)
    source = spark.createDataFrame([(None, "p", 9.0), (1, "p", None), (3, "p", 4.0)], schema)
    merged = incremental.upsert_measures(target, source, ["k", "role"], ["m"])
    assert {tuple(r) for r in merged.collect()} == {
        (None, "p", 9.0), (1, "p", None), (2, "p", 3.0), (3, "p", 4.0)}


def test_only_unseen_keys_are_inserted(spark):
    seen = days(spark, D(2025, 1, 1))
    assert listed(new_rows_anti_join(days(spark, D(2025, 1, 1), D(2025, 1, 2)), seen, ["d"])) == [(D(2025, 1, 2),)]
