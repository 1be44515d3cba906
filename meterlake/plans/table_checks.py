"""Quality checks on the warehouse's tables, one suite per layer.

A suite takes the tables that it checks, stored or computed, and returns one row
per check: ``check_name`` and ``violations``, zero included. ``check_warehouse``
runs all suites on the stored tables of a warehouse, so that a damaged table is
found whatever the landed files say.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions import cleaning
from meterlake.functions.keys import date_of_key
from meterlake.operators import quality
from meterlake.sources.tables import Warehouse

FOREIGN_KEYS = [
    "pickup_date_key", "dropoff_date_key", "pickup_location_key", "dropoff_location_key", "payment_type_key",
]


def _duplicates(df: DataFrame, key: str, name: str) -> DataFrame:
    return quality.count_duplicate_keys(df, [key]).select(
        F.lit(name).alias("check_name"), F.col("n").alias("violations"))


def bronze_checks(trips: DataFrame, zones: DataFrame) -> DataFrame:
    p, d = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")

    def untrimmed(c: str):
        return F.col(c).isNotNull() & (cleaning.trim_unicode(c) != F.col(c))

    of_trips = quality.check_counts(
        trips,
        {
            "vendor_null": F.col("VendorID").isNull(),
            "time_missing_or_reversed": p.isNull() | d.isNull() | (d < p),
            "location_null": F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(),
            "passenger_nonpositive": F.col("passenger_count") <= 0,
        },
    )
    of_zones = quality.check_counts(
        zones,
        {
            "zone_id_null": F.col("LocationID").isNull(),
            "borough_untrimmed": untrimmed("Borough"),
            "zone_untrimmed": untrimmed("Zone"),
            "service_zone_untrimmed": untrimmed("service_zone"),
        },
    )
    return of_trips.unionByName(of_zones)


def silver_checks(trips: DataFrame, zones: DataFrame) -> DataFrame:
    of_trips = quality.check_counts(
        trips,
        {
            "trip_id_null": F.col("trip_id").isNull(),
            "pickup_null": F.col("pickup_datetime").isNull(),
            "dropoff_before_pickup": F.col("dropoff_datetime") < F.col("pickup_datetime"),
            "passenger_negative": F.col("passenger_count") < 0,
            "total_negative": F.col("total_amount") < 0,
        },
    )
    unlisted = quality.unaccepted_values(trips, "payment_type", S.ACCEPTED_PAYMENT_LABELS).agg(
        F.count(F.lit(1)).cast("long").alias("violations")
    ).select(F.lit("payment_label_unlisted").alias("check_name"), "violations")
    return quality.stack_counts([
        of_trips,
        _duplicates(trips, "trip_id", "duplicate_trip_ids"),
        _duplicates(zones, "location_id", "duplicate_zone_ids"),
        unlisted,
        quality.check_counts(zones, {"borough_null": F.col("borough").isNull()}),
    ])


def gold_checks(dates: DataFrame, locations: DataFrame, fact: DataFrame) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FOREIGN_KEYS])
    return quality.stack_counts([
        _duplicates(dates, "date_key", "duplicate_date_keys"),
        _duplicates(locations, "location_key", "duplicate_location_keys"),
        _duplicates(fact, "trip_key", "duplicate_trip_keys"),
        quality.check_counts(
            fact,
            {"fact_missing_foreign_key": any_null, "negative_duration": F.col("trip_duration_seconds") < 0},
        ),
    ])


def orphan_location_keys(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips with a pickup or dropoff location key that ``locations`` lacks; a
    missing key is no orphan, and a trip with two counts once."""
    # Counted per pair of keys first, so the joins see one row per pair.
    pairs = fact.groupBy("pickup_location_key", "dropoff_location_key").agg(F.count(F.lit(1)).alias("trips"))
    held = locations.select("location_key").distinct()
    for role in ("pickup", "dropoff"):
        key = F.col(f"{role}_location_key")
        known = held.select(F.col("location_key").alias(f"_{role}"))
        pairs = pairs.join(known, key == F.col(f"_{role}"), "left").withColumn(
            f"_{role}_orphan", key.isNotNull() & F.col(f"_{role}").isNull())
    orphans = F.when(F.col("_pickup_orphan") | F.col("_dropoff_orphan"), F.col("trips")).otherwise(0)
    return pairs.agg(F.coalesce(F.sum(orphans), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("orphan_location_keys").alias("check_name"), "violations")


def reconcile_monthly(fact: DataFrame, monthly: DataFrame,
                      floor: dt.date = S.DAILY_METRICS_FLOOR) -> DataFrame:
    """Trip counts and total sums per (year, month, location, role) from the
    fact against the monthly table; keys match NULL to NULL, a key on one side
    only is a difference, sums differ when NULL against a value or by more than
    one part in a billion."""
    f = fact.withColumn("_pd", date_of_key("pickup_date_key")).filter(F.col("_pd") > F.lit(floor))
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pickup_date_key").alias("dk"),
                     F.col("pickup_location_key").alias("lk")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_date_key").alias("dk"),
                     F.col("dropoff_location_key").alias("lk")),
        )
    )
    per = (
        f.select("total_amount", roles.alias("r"))
        .filter(F.col("r.dk").isNotNull())
        .groupBy(
            (F.col("r.dk") / 10000).cast("long").alias("year"),
            ((F.col("r.dk") / 100) % 100).cast("long").alias("month"),
            F.col("r.lk").alias("location_key"),
            F.col("r.role").alias("location_role"),
        )
        .agg(F.count(F.lit(1)).cast("long").alias("fact_trips"), F.sum("total_amount").alias("fact_total_amount"))
    )
    m = monthly.select(
        F.col("year").alias("m_year"),
        F.col("month").alias("m_month"),
        F.col("location_key").alias("m_location_key"),
        F.col("location_role").alias("m_location_role"),
        F.col("total_trips").cast("long").alias("table_trips"),
        F.col("total_amount").alias("table_total_amount"),
    )
    keys = ["year", "month", "location_key", "location_role"]
    j = per.join(m, [per[k].eqNullSafe(m[f"m_{k}"]) for k in keys], "full")
    a, b = F.col("fact_total_amount"), F.col("table_total_amount")
    sums_differ = (a.isNull() != b.isNull()) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * F.lit(1e-9))
    )
    trips_differ = ~F.coalesce(F.col("fact_trips"), F.lit(-1)).eqNullSafe(F.coalesce(F.col("table_trips"), F.lit(-1)))
    out = j.filter(trips_differ | sums_differ)
    return out.select(
        *[F.coalesce(F.col(k), F.col(f"m_{k}")).alias(k) for k in keys],
        "fact_trips",
        "table_trips",
        "fact_total_amount",
        "table_total_amount",
    )


def check_warehouse(wh: Warehouse, floor: dt.date = S.DAILY_METRICS_FLOOR) -> DataFrame:
    """(layer, check_name, violations) over the stored tables. Two checks of the
    gold layer compare its tables: ``orphan_location_keys`` counts trips with a
    location key that the dimension lacks, ``monthly_total_mismatch`` monthly
    rows that the fact does not bear out."""
    fact, locations = wh.read("gold", "fact_trips"), wh.read("gold", "dim_locations")
    differing = reconcile_monthly(fact, wh.read("gold", "fact_zone_monthly_metrics"), floor)
    suites = {
        "bronze": bronze_checks(wh.read("bronze", "green_tripdata"), wh.read("bronze", "taxi_zone_lookup")),
        "silver": silver_checks(wh.read("silver", "green_tripdata"), wh.read("silver", "taxi_zone_lookup")),
        "gold": quality.stack_counts([
            gold_checks(wh.read("gold", "dim_dates"), locations, fact),
            orphan_location_keys(fact, locations),
            differing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit("monthly_total_mismatch").alias("check_name"), "violations"),
        ]),
    }
    return quality.stack_counts([
        checks.select(F.lit(layer).alias("layer"), "check_name", "violations") for layer, checks in suites.items()])
