"""Zone metrics per day and per month.

Means are taken exactly on decimal values and rounded half away from zero to
two places, so results do not depend on summation order or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.keys import date_of_key

MEASURES = [
    "total_fare_amount",
    "total_tip_amount",
    "total_amount",
    "total_trips",
    "average_trip_duration",
    "average_trip_distance",
]

_EXACT = "decimal(24,6)"


def rounded_mean(c: str | Column) -> Column:
    """Mean of non-NULL values, exact on decimals, rounded half up to 2 places;
    NULL when there is no value. Values of 10^18 and more, which no trip can
    have, count as missing."""
    c = (F.col(c) if isinstance(c, str) else c).try_cast(_EXACT)
    total = F.sum(c)
    n = F.count(c)
    return F.when(n > 0, F.round(total / n.cast("decimal(20,0)"), 2)).cast("double")


def zone_measures() -> list[Column]:
    return [
        F.sum("fare_amount").alias("total_fare_amount"),
        F.sum("tip_amount").alias("total_tip_amount"),
        F.sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("total_trips"),
        rounded_mean("trip_duration_seconds").alias("average_trip_duration"),
        rounded_mean("trip_distance").alias("average_trip_distance"),
    ]


def _with_pickup_date(fact: DataFrame) -> DataFrame:
    if "pickup_date" in fact.columns:
        return fact
    return fact.withColumn("pickup_date", date_of_key("pickup_date_key"))


def daily_pickup_metrics(fact: DataFrame) -> DataFrame:
    """Per (pickup date_key, pickup date, pickup location key)."""
    f = _with_pickup_date(fact).filter(F.col("pickup_date_key").isNotNull())
    return f.groupBy(
        F.col("pickup_date_key").alias("date_key"),
        F.col("pickup_date").alias("full_date"),
        F.col("pickup_location_key").alias("location_key"),
    ).agg(*zone_measures())


def daily_dropoff_metrics(fact: DataFrame) -> DataFrame:
    """Per (dropoff date_key, *pickup* date, dropoff location key); an overnight
    trip gives a row whose date_key and full_date differ."""
    f = _with_pickup_date(fact).filter(
        F.col("pickup_date_key").isNotNull() & F.col("dropoff_date_key").isNotNull()
    )
    return f.groupBy(
        F.col("dropoff_date_key").alias("date_key"),
        F.col("pickup_date").alias("full_date"),
        F.col("dropoff_location_key").alias("location_key"),
    ).agg(*zone_measures())


def _by_role(fact: DataFrame, floor: dt.date | None, *keep: str) -> DataFrame:
    """One row per fact row and role, so that the fact is scanned and shuffled once.
    Only trips whose pickup date is strictly after ``floor`` count."""
    f = _with_pickup_date(fact)
    if floor is not None:
        f = f.filter(F.col("pickup_date") > F.lit(floor))
    roles = F.explode(
        F.array(
            F.struct(
                F.lit("pickup").alias("location_role"),
                F.col("pickup_date_key").alias("date_key"),
                F.col("pickup_location_key").alias("location_key"),
            ),
            F.struct(
                F.lit("dropoff").alias("location_role"),
                F.col("dropoff_date_key").alias("date_key"),
                F.col("dropoff_location_key").alias("location_key"),
            ),
        )
    )
    return f.select(
        *keep,
        F.col("pickup_date").alias("full_date"),
        "fare_amount",
        "tip_amount",
        "total_amount",
        "trip_duration_seconds",
        "trip_distance",
        roles.alias("r"),
    ).select("*", "r.*").drop("r").filter(F.col("date_key").isNotNull())


DAILY_KEYS = ["date_key", "full_date", "location_key", "location_role"]


def daily_zone_metrics(fact: DataFrame, floor: dt.date | None) -> DataFrame:
    """Pickup and dropoff rows of the daily zone table in one aggregation. A NULL
    location key is its own group."""
    return _by_role(fact, floor).groupBy(*DAILY_KEYS).agg(*zone_measures())


def daily_zone_parts(fact: DataFrame, floor: dt.date | None) -> DataFrame:
    """What each ingestion date adds to the daily zone rows: sums, and for the means
    exact totals with the number of values behind them."""
    exact = lambda c: F.col(c).try_cast(_EXACT)
    return _by_role(fact, floor, "ingestion_date").groupBy("ingestion_date", *DAILY_KEYS).agg(
        F.sum("fare_amount").alias("total_fare_amount"),
        F.sum("tip_amount").alias("total_tip_amount"),
        F.sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(exact("trip_duration_seconds")).alias("duration_total"),
        F.count(exact("trip_duration_seconds")).alias("duration_count"),
        F.sum(exact("trip_distance")).alias("distance_total"),
        F.count(exact("trip_distance")).alias("distance_count"),
    )


def daily_from_parts(parts: DataFrame) -> DataFrame:
    """The daily zone rows that the parts of all ingestion dates add up to."""

    def mean(of: str) -> Column:
        total, n = F.sum(f"{of}_total").cast("decimal(34,6)"), F.sum(f"{of}_count")
        return F.when(n > 0, F.round(total / n.cast("decimal(20,0)"), 2)).cast("double")

    sums = ["total_fare_amount", "total_tip_amount", "total_amount", "total_trips"]
    return parts.groupBy(*DAILY_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums],
        mean("duration").alias("average_trip_duration"),
        mean("distance").alias("average_trip_distance"),
    )


def monthly_zone_metrics(daily: DataFrame) -> DataFrame:
    """Roll the daily table up to (year, month of date_key, location, role).

    Money and trip totals are sums of the daily values; the two means are the
    daily means weighted by daily trips, a NULL mean skipped in the numerator
    only, rounded half up to 2 places, NULL when the trips sum to 0.
    """
    year = (F.col("date_key") / 10000).cast("long")
    month = ((F.col("date_key") / 100) % 100).cast("long")
    d = daily.select(
        year.alias("year"),
        month.alias("month"),
        "location_key",
        "location_role",
        "total_fare_amount",
        "total_tip_amount",
        "total_amount",
        "total_trips",
        "average_trip_duration",
        "average_trip_distance",
    )

    def weighted(c: str) -> Column:
        num = F.sum(F.col(c).cast("decimal(20,2)") * F.col("total_trips").cast("decimal(18,0)"))
        den = F.sum("total_trips")
        return F.when(
            den != 0, F.round(num.cast("decimal(30,2)") / den.cast("decimal(20,0)"), 2)
        ).cast("double")

    return (
        d.groupBy("year", "month", "location_key", "location_role")
        .agg(
            F.sum("total_fare_amount").alias("total_fare_amount"),
            F.sum("total_tip_amount").alias("total_tip_amount"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("total_trips").cast("long").alias("total_trips"),
            weighted("average_trip_duration").alias("average_trip_duration"),
            weighted("average_trip_distance").alias("average_trip_distance"),
        )
        .withColumn("month_start_date", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)))
        .select(
            "year",
            "month",
            "month_start_date",
            "location_key",
            "location_role",
            "total_fare_amount",
            "total_tip_amount",
            "total_amount",
            "total_trips",
            "average_trip_duration",
            "average_trip_distance",
        )
    )
