"""Builders of the ten warehouse tables from their inputs.

Each builder is a pure ``DataFrame -> DataFrame`` function giving the rows a
load produces from the given input. The stored, incremental loads in
``meterlake.plans.warehouse`` apply them to one batch and merge the result
into the stored tables; whole-table queries compose them directly so Catalyst
plans the full chain at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions import cleaning, codes, keys
from meterlake.operators import metrics
from meterlake.operators.relational import (
    latest_per_key,
    lookup,
    observed_dates_union,
)


# ---------------------------------------------------------------------------
# Bronze


def bronze_trips(raw: DataFrame, at=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Land raw trip rows in bronze.

    Keeps rows with both times and pickup <= dropoff (zero length included,
    repeats kept), types ids as bigint and codes and money as double, fills a
    NULL or empty flag with 'Unknown', reads the zone-less times as UTC, adds
    the trip key and stamps each row with its batch: ``at`` if given, else the
    arrival hour of its file. ``keep`` passes extra columns through.
    """
    valid = raw.filter(cleaning.valid_interval("lpep_pickup_datetime", "lpep_dropoff_datetime"))
    stamp = F.lit(at).cast("timestamp") if at is not None else F.col(S.ARRIVAL_HOUR)
    cols = [
        keys.trip_id(
            "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"
        ).alias("trip_id")
    ]
    for name in S.RAW_TRIP_COLUMNS:
        dtype = S.BRONZE_TYPE_NAMES[name]
        if name == "store_and_fwd_flag":
            cols.append(codes.fill_blank(name).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    cols.append(stamp.alias("ingestion_ts"))
    return valid.select(*cols, *keep)


def bronze_zones(zones: DataFrame, at) -> DataFrame:
    """Zone rows as read, untouched, each stamped with the load instant."""
    return zones.select(
        F.col("LocationID").cast("long").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
        F.lit(at).cast("timestamp").alias("ingestion_ts"),
    )


# ---------------------------------------------------------------------------
# Silver

SILVER_COLUMNS = S.columns_of(S.SILVER_TRIPS_DDL)


def standardized_trips(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver names and types for bronze rows: snake-case names, zone-less
    times, decoded codes, cleaned counts, negative amounts to NULL and the
    ingestion date. The raw total is kept as ``_raw_total`` for ordering;
    ``keep`` passes extra columns through."""
    return bronze.select(
        F.col("trip_id"),
        F.col("VendorID").cast("long").alias("vendor_id"),
        F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        codes.store_flag_label("store_and_fwd_flag").alias("store_and_fwd_flag"),
        codes.rate_code_label("RatecodeID").alias("rate_code"),
        F.col("PULocationID").cast("long").alias("pickup_location_id"),
        F.col("DOLocationID").cast("long").alias("dropoff_location_id"),
        cleaning.passenger_count_clean("passenger_count").alias("passenger_count"),
        cleaning.passenger_count_status("passenger_count").alias("passenger_count_status"),
        cleaning.negative_to_null("trip_distance").alias("trip_distance"),
        F.col("fare_amount"),
        F.col("extra"),
        F.col("mta_tax"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("improvement_surcharge"),
        cleaning.negative_to_null("congestion_surcharge").alias("congestion_surcharge"),
        cleaning.negative_to_null("cbd_congestion_fee").alias("cbd_congestion_fee"),
        cleaning.negative_to_null("total_amount").alias("total_amount"),
        codes.payment_type_label("payment_type").alias("payment_type"),
        codes.trip_type_label("trip_type").alias("trip_type"),
        F.col("ingestion_ts"),
        F.to_date("ingestion_ts").alias("ingestion_date"),
        F.col("total_amount").alias("_raw_total"),
        *keep,
    )


def silver_version_order() -> list[Column]:
    """Which version of a trip wins: the latest stamp, then the larger raw
    total (NULL last), then the smallest remaining columns in column order."""
    rest = [c for c in SILVER_COLUMNS if c not in ("trip_id", "ingestion_ts", "total_amount")]
    return [
        F.col("ingestion_ts").desc(),
        F.col("_raw_total").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]


def silver_candidates(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows passing the paid-total rule, standardized. The rule runs
    before any deduplication, so an invalid correction never wins."""
    kept = bronze.filter(cleaning.paid_total_ok("payment_type", "total_amount"))
    return standardized_trips(kept, keep)


def outdated_trips(bronze: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """The columns ``place``, which tell rows apart, of the valid ``bronze`` rows that are not
    the latest version of their trip."""
    latest = Window.partitionBy("trip_id").orderBy(*silver_version_order(), *place)
    versions = silver_candidates(bronze, place).withColumn("_version", F.row_number().over(latest))
    return versions.filter(F.col("_version") > 1).select(*place)


def silver_trips(bronze: DataFrame, with_order_column: bool = False) -> DataFrame:
    """The latest valid version of each trip among ``bronze`` rows."""
    latest = latest_per_key(silver_candidates(bronze), ["trip_id"], silver_version_order())
    cols = SILVER_COLUMNS + (["_raw_total"] if with_order_column else [])
    return latest.select(*cols)


def silver_zones(zones: DataFrame) -> DataFrame:
    """Trimmed zones, one row per non-NULL id: among an id's distinct trimmed
    rows, the first by (borough, zone, service_zone), NULLs first."""
    trimmed = zones.select(
        F.col("LocationID").cast("long").alias("location_id"),
        cleaning.trim_unicode("Borough").alias("borough"),
        cleaning.trim_unicode("Zone").alias("zone"),
        cleaning.trim_unicode("service_zone").alias("service_zone"),
    ).filter(F.col("location_id").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ("borough", "zone", "service_zone")]
    return latest_per_key(trimmed.distinct(), ["location_id"], order)


# ---------------------------------------------------------------------------
# Gold dimensions


def dim_dates(silver: DataFrame) -> DataFrame:
    """One calendar row per observed pickup or dropoff date; gaps remain."""
    dates = observed_dates_union(silver, ["pickup_datetime", "dropoff_datetime"])
    return dates.select(*keys.calendar_columns("full_date"))


def dim_locations(zones: DataFrame) -> DataFrame:
    """Silver zones with a stateless 64-bit key derived from the id."""
    return zones.select(
        keys.surrogate_key("location_id").alias("location_key"),
        "location_id",
        "borough",
        "zone",
        "service_zone",
    )


def dim_payments(silver: DataFrame) -> DataFrame:
    """One row per non-NULL payment label, keyed by its text."""
    labels = silver.select("payment_type").filter(F.col("payment_type").isNotNull()).distinct()
    return labels.select(keys.surrogate_key("payment_type").alias("payment_key"), "payment_type")


# ---------------------------------------------------------------------------
# Fact

FACT_COLUMNS = S.columns_of(S.FACT_TRIPS_DDL)


def fact_trips(
    silver: DataFrame,
    locations: DataFrame,
    payments: DataFrame | None = None,
) -> DataFrame:
    """One fact row per silver trip.

    Date keys are the yyyyMMdd of the trip's dates. The date dimension is
    loaded from the same trips before the fact, so it holds every such date
    and the lookup reduces to the key formula; no join is needed. Location and
    payment keys are looked up in their dimensions (left joins: a miss gives
    NULL and keeps the trip). Spark broadcasts a dimension when its measured
    size is under the broadcast threshold (from file statistics when planning,
    and again from the real size under adaptive execution), and joins by
    shuffle otherwise; both lookups share one broadcast.
    """
    f = silver.select(
        F.col("trip_id").alias("trip_key"),
        keys.date_key(F.to_date("pickup_datetime")).alias("pickup_date_key"),
        keys.date_key(F.to_date("dropoff_datetime")).alias("dropoff_date_key"),
        "pickup_location_id",
        "dropoff_location_id",
        F.col("payment_type").alias("_payment_label"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "total_amount",
        keys.duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration_seconds"),
        "ingestion_ts",
        "ingestion_date",
    )
    loc = locations.select("location_id", "location_key")
    f = lookup(f, loc, "pickup_location_id", "location_id", "location_key", "pickup_location_key")
    f = lookup(f, loc, "dropoff_location_id", "location_id", "location_key", "dropoff_location_key")
    if payments is None:
        # The payment dimension is loaded from the same labels first; its key
        # is a function of the label.
        f = f.withColumn(
            "payment_type_key",
            F.when(F.col("_payment_label").isNotNull(), keys.surrogate_key("_payment_label")),
        )
    else:
        pay = payments.select("payment_type", "payment_key")
        f = lookup(f, pay, "_payment_label", "payment_type", "payment_key", "payment_type_key")
    return f.select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Aggregates


def zone_daily_metrics(fact: DataFrame, floor: dt.date | None = S.DAILY_METRICS_FLOOR) -> DataFrame:
    cols = S.columns_of(S.DAILY_METRICS_DDL)
    return metrics.daily_zone_metrics(fact, floor).select(*cols)


def zone_monthly_metrics(daily: DataFrame) -> DataFrame:
    return metrics.monthly_zone_metrics(daily)


# ---------------------------------------------------------------------------
# The whole chain, recomputed from inputs


class Star:
    """All ten tables derived from one set of landed rows and zone rows.

    Frames are lazy; nothing runs until an action on one of them.
    """

    def __init__(self, raw: DataFrame, zones: DataFrame, at=None):
        self.raw = raw
        self.zones_raw = zones
        self.bronze = bronze_trips(raw, at)
        self.silver = silver_trips(self.bronze)
        self.silver_zones = silver_zones(zones)
        self.dim_locations = dim_locations(self.silver_zones)
        self.dim_payments = dim_payments(self.silver)
        self.dim_dates = dim_dates(self.silver)
        self.fact = fact_trips(self.silver, self.dim_locations)
        self.daily = zone_daily_metrics(self.fact)
        self.monthly = zone_monthly_metrics(self.daily)
