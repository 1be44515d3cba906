"""Jobs over the landed trip rows and the zone rows, before any table is loaded.

Each job takes a Spark session and the folder holding the input tables, and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions import cleaning, codes, keys
from meterlake.operators import audit, quality
from meterlake.plans import inputs
from meterlake.sources import landing

UTC = dt.timezone.utc


def raw_trip_unified_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 trip columns of both layouts under one set of types, plus the
    arrival hour of each row's file."""
    return inputs.landed(spark, data_dir).select(*S.RAW_TRIP_COLUMNS, S.ARRIVAL_HOUR)


def arrival_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 6, 1, 0, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2025, 6, 7, 23, tzinfo=UTC),
) -> DataFrame:
    """Every landed row whose file arrived in an hour folder from ``start`` to
    ``end`` (inclusive), tagged with that hour. The range is a filter on the
    arrival hour that reaches the Parquet reader, so row groups outside it are
    skipped rather than read."""
    raw = landing.in_arrival_range(inputs.landed(spark, data_dir), start, end)
    return raw.select(
        S.SOURCE_FILE,
        S.ARRIVAL_HOUR,
        "VendorID",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "cbd_congestion_fee",
    )


def hourly_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet trip files landed in each hour folder, from the landing listing."""
    return landing.hourly_file_manifest(inputs.listing(spark, data_dir))


def valid_interval_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with both times and pickup not after dropoff."""
    raw = inputs.landed(spark, data_dir)
    return raw.filter(cleaning.valid_interval("lpep_pickup_datetime", "lpep_dropoff_datetime")).select(
        S.SOURCE_FILE,
        "VendorID",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "total_amount",
    )


def store_flag_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    return raw.select("store_and_fwd_flag", codes.fill_blank("store_and_fwd_flag").alias("flag_filled"))


def store_flag_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    return raw.select("store_and_fwd_flag", codes.store_flag_label("store_and_fwd_flag").alias("flag_label"))


def rate_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    return raw.select("RatecodeID", codes.rate_code_label("RatecodeID").alias("rate_code"))


def payment_type_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    return raw.select("payment_type", codes.payment_type_label("payment_type").alias("payment_label"))


def trip_type_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    return raw.select("trip_type", codes.trip_type_label("trip_type").alias("trip_type_label"))


def passenger_count_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    return raw.select(
        "passenger_count",
        cleaning.passenger_count_clean("passenger_count").alias("passenger_count_clean"),
        cleaning.passenger_count_status("passenger_count").alias("passenger_count_status"),
    )


def zone_text_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    z = inputs.zones(spark, data_dir)
    return z.select(
        F.col("LocationID").cast("long").alias("LocationID"),
        *[cleaning.trim_unicode(c).alias(c) for c in ("Borough", "Zone", "service_zone")],
    )


def trip_id_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    both = F.col("lpep_pickup_datetime").isNotNull() & F.col("lpep_dropoff_datetime").isNotNull()
    return raw.filter(both).select(
        "VendorID",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        keys.trip_id(
            "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"
        ).alias("trip_id"),
    )


def dimension_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys of every zone id in the zone rows and of the payment labels."""
    z = inputs.zones(spark, data_dir)
    ids = (
        z.select(F.col("LocationID").cast("long").cast("string").alias("natural_key"))
        .filter(F.col("natural_key").isNotNull())
        .distinct()
        .withColumn("kind", F.lit("location"))
    )
    labels = spark.createDataFrame([(v,) for v in S.ACCEPTED_PAYMENT_LABELS], "natural_key string").withColumn(
        "kind", F.lit("payment")
    )
    both = ids.unionByName(labels)
    return both.select("kind", "natural_key", keys.surrogate_key("natural_key").alias("surrogate_key"))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar row for every distinct pickup date of the landed rows."""
    raw = inputs.landed(spark, data_dir)
    dates = (
        raw.select(F.to_date("lpep_pickup_datetime").alias("full_date"))
        .filter(F.col("full_date").isNotNull())
        .distinct()
    )
    return dates.select(*keys.calendar_columns("full_date"))


def trip_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    both = F.col("lpep_pickup_datetime").isNotNull() & F.col("lpep_dropoff_datetime").isNotNull()
    return raw.filter(both).select(
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        keys.duration_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime").alias("trip_duration_seconds"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(inputs.landed(spark, data_dir), S.RAW_TRIP_COLUMNS)


def time_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.landed(spark, data_dir)
    issues = quality.time_order_issues(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime")
    return issues.select(S.SOURCE_FILE, "lpep_pickup_datetime", "lpep_dropoff_datetime", "issue")


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrivals(inputs.landed(spark, data_dir))


def raw_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.raw_duplicate_deliveries(inputs.landed(spark, data_dir))


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ingest_file_audit(inputs.landed(spark, data_dir))


def schema_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layout's columns against the bronze types: presence, physical type
    and the number of values that do not convert."""
    parts = [
        quality.schema_conformance(spark, name, df, S.BRONZE_TYPE_NAMES)
        for name, df in inputs.layout_tables(spark, data_dir).items()
    ]
    return quality.stack_counts(parts)


def untrimmed_zone_text(spark: SparkSession, data_dir: str) -> DataFrame:
    z = inputs.zones(spark, data_dir).withColumn("LocationID", F.col("LocationID").cast("long"))
    return quality.untrimmed(z, ["Borough", "Zone", "service_zone"], "LocationID")
