"""Edge-case vectors of the column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.functions import cleaning, codes, keys


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_whole_number_ids_truncate(spark):
    df = spark.createDataFrame([(2.5,), (None,), (7.0,)], "v double")
    got = [r[0] for r in df.select(F.col("v").cast("long")).collect()]
    assert got == [2, None, 7]


def test_fill_then_decode_store_flag(spark):
    df = one_col(spark, ["y", "N", "", None, " Y", "YES"], "string")
    got = df.select(codes.fill_blank("v").alias("f"), codes.store_flag_label(codes.fill_blank("v")).alias("d")).collect()
    assert [r.f for r in got] == ["y", "N", "Unknown", "Unknown", " Y", "YES"]
    assert [r.d for r in got] == ["Yes", "No", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_passenger_count_clean_and_status(spark):
    df = one_col(spark, [None, 1e30, 0.4, 2.5, 7.0, -1.0, -2.5], "double")
    got = df.select(
        cleaning.passenger_count_clean("v").alias("n"), cleaning.passenger_count_status("v").alias("s")
    ).collect()
    assert [r.n for r in got] == [None, None, None, 3, 7, None, None]
    assert [r.s for r in got] == [
        "missing", "invalid", "zero_reported", "valid", "out_of_range", "out_of_range", "out_of_range",
    ]


def test_paid_total_rule(spark):
    cases = [(1.0, 5.0, True), (3.0, -5.0, True), (3.0, None, True), (None, 5.0, True),
             (1.0, -5.0, False), (1.0, None, False), (None, -5.0, False), (None, None, False),
             (2.0, 0.0, True)]
    df = spark.createDataFrame([(p, t) for p, t, _ in cases], "p double, t double")
    got = [r[0] for r in df.select(cleaning.paid_total_ok("p", "t")).collect()]
    assert got == [k for _, _, k in cases]


def test_rate_payment_and_trip_type_labels(spark):
    df = one_col(spark, [1.0, 1.5, 2.0, 4.0, 5.0, 6.0, 99.0, 0.0, None], "double")
    got = df.select(codes.rate_code_label("v"), codes.payment_type_label("v"), codes.trip_type_label("v")).collect()
    assert [r[0] for r in got] == ["Standard rate", "Unknown", "JFK", "Nassau or Westchester", "Negotiated fare",
                                   "Group ride", "Unknown", "Unknown", "Unknown"]
    assert [r[1] for r in got] == ["Credit card", "Unknown", "Cash", "Dispute", "Unknown", "Unknown", "Unknown",
                                   "Unknown", "Unknown"]
    assert [r[2] for r in got] == ["Street-hail", "Unknown", "Dispatch", "Unknown", "Unknown", "Unknown", "Unknown",
                                   "Unknown", "Unknown"]


def test_trip_id_examples(spark):
    df = spark.createDataFrame(
        [(2, dt.datetime(2024, 1, 15, 8), dt.datetime(2024, 1, 15, 8, 10), 1, 2),
         (None, dt.datetime(2024, 1, 15, 8, 0, 0, 4000), dt.datetime(2024, 1, 15, 8, 10), 1, 2)],
        "v bigint, p timestamp_ntz, d timestamp_ntz, u bigint, o bigint",
    )
    got = [r[0] for r in df.select(keys.trip_id("v", "p", "d", "u", "o")).collect()]
    assert got == ["b10b60bfe5aa9a1e4fbab34bb9366884", "ffb76d282fa5d1f40b2b27f8884a7f74"]


def test_surrogate_key_examples(spark):
    df = one_col(spark, ["1", "74", "Credit card"], "string")
    got = [r[0] for r in df.select(keys.surrogate_key("v")).collect()]
    assert got == ["14180219187711517570", "12493454944531378108", "16715641643143825552"]


def test_calendar_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),), (dt.date(2023, 12, 31),)], "d date")
    got = df.select(*keys.calendar_columns("d")).collect()
    assert [r.week_of_year for r in got] == [0, 1, 53]
    assert [r.day_of_week for r in got] == [2, 1, 1]
    assert [r.date_key for r in got] == [20240101, 20240107, 20231231]
    assert [r.month_name for r in got] == ["January", "January", "December"]
    assert [r.day_name for r in got] == ["Monday", "Sunday", "Sunday"]
    assert [r.is_weekend for r in got] == [False, True, True]


def test_calendar_week_matches_python_on_every_day(spark):
    days = spark.range(0, 366 * 12).select(F.date_add(F.lit(dt.date(2019, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.full_date: r.week_of_year for r in days.select(*keys.calendar_columns("d")).collect()}
    assert all(int(d.strftime("%U")) == w for d, w in got.items())


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 2, 100000)),
         (dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(keys.duration_seconds("a", "b")).collect()] == [2, -60]


@pytest.mark.parametrize(
    "text, want",
    [
        (" a b ", "a b"),
        ("\ta ", "a"),
        ("\u3000Zone\u00a0", "Zone"),
        ("\u2003in side\u2003", "in side"),
        ("", ""),
        ("x", "x"),
        (None, None),
    ],
)
def test_unicode_trim(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(cleaning.trim_unicode("v")).first()[0] == want
