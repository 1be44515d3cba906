"""Builders of small landed-trip frames for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterlake import schemas as S

UTC = dt.timezone.utc

LANDED_SCHEMA = T.StructType(
    [T.StructField(c, S.UNIFIED_TRIP_TYPES[c], True) for c in S.RAW_TRIP_COLUMNS]
    + [T.StructField(S.SOURCE_FILE, T.StringType(), True), T.StructField(S.ARRIVAL_HOUR, T.TimestampType(), True)]
)

DEFAULTS = dict(
    VendorID=2,
    store_and_fwd_flag="N",
    RatecodeID=1.0,
    PULocationID=1,
    DOLocationID=2,
    passenger_count=1.0,
    trip_distance=1.0,
    fare_amount=5.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=0.0,
    tolls_amount=0.0,
    ehail_fee=None,
    improvement_surcharge=1.0,
    total_amount=6.0,
    payment_type=1.0,
    trip_type=1.0,
    congestion_surcharge=0.0,
    cbd_congestion_fee=0.0,
)


def ts(text: str) -> dt.datetime:
    """A zone-less time from 'YYYY-MM-DD HH:MM[:SS[.ffffff]]'."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(text)


def landed(spark: SparkSession, rows: list[dict], arrival: dt.datetime) -> DataFrame:
    """Landed rows arriving in one hour folder; unspecified columns take defaults."""
    folder = arrival.strftime("raw/%Y/%m/%d/%H/")
    out = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, **r}
        full.setdefault(S.SOURCE_FILE, f"{folder}tripdata-000-{r.get('_file', 0)}.parquet")
        full[S.ARRIVAL_HOUR] = arrival
        out.append(tuple(full.get(c) for c in LANDED_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def zones(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string")
