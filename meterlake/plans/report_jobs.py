"""Reports for analysts and for those who run the loads.

Each job derives what it needs from the landed rows in one lazy plan and
returns a small or per-trip table: histories of corrections, what each hourly
load did, gaps between the landing area and the loaded trips, and revenue,
flows and demand by zone.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions import cleaning
from meterlake.functions.keys import calendar_columns, date_of_key, trip_id
from meterlake.operators.relational import latest_per_key
from meterlake.plans import inputs, layers
from meterlake.plans.star_jobs import bronze, silver, star
from meterlake.sources.landing import HOUR_FOLDER_FILE, arrival_hour_of


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's payment, tip and total over time, one row per period in
    which they did not change. The rows valid at an instant are the trips as
    they were known then."""
    values = ["payment_type", "tip_amount", "total_amount"]
    deliveries = bronze(spark, data_dir).filter(cleaning.paid_total_ok("payment_type", "total_amount"))
    versions = latest_per_key(
        deliveries.select("trip_id", "ingestion_ts", *values),
        ["trip_id", "ingestion_ts"],
        [
            F.col("total_amount").desc_nulls_last(),
            F.col("payment_type").asc_nulls_first(),
            F.col("tip_amount").asc_nulls_first(),
        ],
    )
    in_order = Window.partitionBy("trip_id").orderBy("ingestion_ts")
    # NULL before a trip's first version, which therefore always opens a period.
    previous = F.lag(F.struct(*values)).over(in_order)
    opening = versions.withColumn("_same", previous.eqNullSafe(F.struct(*values))).filter(~F.col("_same"))
    return opening.select(
        "trip_id",
        F.row_number().over(in_order).cast("long").alias("version_no"),
        F.col("ingestion_ts").alias("valid_from"),
        F.lead("ingestion_ts").over(in_order).alias("valid_to"),
        *values,
    )


def hourly_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load of each arrival hour did: rows landed, kept and rejected,
    and trips inserted and updated. The fact holds one row per silver trip, so
    both tables have the same counts."""
    raw = inputs.landed(spark, data_dir)
    kept = cleaning.valid_interval("lpep_pickup_datetime", "lpep_dropoff_datetime") & cleaning.paid_total_ok(
        "payment_type", "total_amount")
    rows = raw.groupBy(S.ARRIVAL_HOUR).agg(
        F.count(F.lit(1)).alias("rows_landed"), F.count_if(kept).alias("rows_kept"))
    id_columns = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    deliveries = raw.filter(kept).select(trip_id(*id_columns).alias("trip_id"), S.ARRIVAL_HOUR).distinct()
    nth = F.row_number().over(Window.partitionBy("trip_id").orderBy(S.ARRIVAL_HOUR))
    trips = (
        deliveries.withColumn("_nth", nth)
        .groupBy(S.ARRIVAL_HOUR)
        .agg(F.count_if(F.col("_nth") == 1).alias("inserted"), F.count_if(F.col("_nth") > 1).alias("updated"))
    )
    inserted, updated = (F.coalesce(c, F.lit(0)).cast("long") for c in ("inserted", "updated"))
    return rows.join(trips, [S.ARRIVAL_HOUR], "left").select(
        S.ARRIVAL_HOUR,
        "rows_landed",
        "rows_kept",
        (F.col("rows_landed") - F.col("rows_kept")).alias("rows_rejected"),
        inserted.alias("silver_inserted"),
        updated.alias("silver_updated"),
        inserted.alias("fact_inserted"),
        updated.alias("fact_updated"),
    )


def landing_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip files in the landing area that no load read, with the likely
    reason, and loaded files that the listing lacks."""
    loaded = inputs.landed(spark, data_dir).select(F.col(S.SOURCE_FILE).alias("object_path")).distinct()
    listed = inputs.listing(spark, data_dir).select("object_path", F.col("size_bytes").cast("long"))
    path = F.col("object_path")
    unlisted = loaded.join(listed, ["object_path"], "left_anti").select(
        path, F.lit("not_listed").alias("problem"), F.lit(None).cast("long").alias("size_bytes"))
    lower = F.lower(path)
    reason = (
        F.when(~path.endswith(".parquet"), "wrong_suffix")
        .when(arrival_hour_of(path, HOUR_FOLDER_FILE).isNull(), "wrong_folder")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("no_rows")
    )
    unread = (
        listed.filter(lower.endswith(".parquet") | lower.endswith(".parquet.tmp"))
        .join(loaded, ["object_path"], "left_anti")
        .select(path, reason.alias("problem"), "size_bytes")
    )
    return unlisted.unionByName(unread)


def zone_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids whose rows in the zone file disagree after trimming: each
    variant, how many rows have it, and whether silver keeps it."""
    names = ["borough", "zone", "service_zone"]
    variants = (
        inputs.zones(spark, data_dir)
        .select(
            F.col("LocationID").cast("long").alias("location_id"),
            *[cleaning.trim_unicode(c).alias(n) for c, n in zip(("Borough", "Zone", "service_zone"), names)],
        )
        .filter(F.col("location_id").isNotNull())
        .groupBy("location_id", *names)
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    of_id = Window.partitionBy("location_id")
    first = F.row_number().over(of_id.orderBy(*[F.col(n).asc_nulls_first() for n in names])) == 1
    return (
        variants.withColumn("kept", first)
        .withColumn("_variants", F.count(F.lit(1)).over(of_id))
        .filter(F.col("_variants") > 1)
        .drop("_variants")
    )


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every pair of known zones, their median duration, and each
    destination's share and rank among the trips from its pickup zone."""
    st = star(spark, data_dir)
    keys = ["pickup_location_key", "dropoff_location_key"]
    # Counted per duration first: a pair with very many trips then reaches its
    # median as one row per distinct number of seconds.
    durations = (
        st.fact.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        .groupBy(*keys, "trip_duration_seconds")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = durations.groupBy(*keys).agg(
        F.sum("n").alias("trips"),
        F.percentile("trip_duration_seconds", F.lit(0.5), F.col("n")).alias("median_duration_seconds"),
    )
    for role in ("pickup", "dropoff"):
        zone = st.dim_locations.select(
            F.col("location_key").alias(f"{role}_location_key"),
            F.col("location_id").alias(f"{role}_location_id"),
            F.col("zone").alias(f"{role}_zone"),
        )
        pairs = pairs.join(zone, [f"{role}_location_key"])
    from_zone = Window.partitionBy("pickup_location_id")
    busiest_first = from_zone.orderBy(F.col("trips").desc(), F.col("dropoff_location_id"))
    return pairs.select(
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "median_duration_seconds",
        (F.col("trips") / F.sum("trips").over(from_zone)).alias("pickup_share"),
        F.row_number().over(busiest_first).cast("long").alias("destination_rank"),
    )


def borough_payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and money by pickup borough, payment method and weekend.
    Trips from unknown zones stand under a NULL borough."""
    st = star(spark, data_dir)
    money = {
        "total_fare_amount": "fare_amount", "total_tip_amount": "tip_amount", "total_amount": "total_amount"}
    # Summed per key before the names are joined, so the joins see few rows.
    by_key = st.fact.groupBy("pickup_date_key", "pickup_location_key", "payment_type_key").agg(
        F.count(F.lit(1)).alias("total_trips"), *[F.sum(c).alias(name) for name, c in money.items()])
    calendar = by_key.select("pickup_date_key").distinct().select(
        "pickup_date_key", date_of_key("pickup_date_key").alias("full_date")).select(
        "pickup_date_key", *calendar_columns("full_date"))
    boroughs = st.dim_locations.select(F.col("location_key").alias("pickup_location_key"), "borough")
    payments = st.dim_payments.select(F.col("payment_key").alias("payment_type_key"), "payment_type")
    group = ["year", "month", "is_weekend", "borough", "payment_type"]
    return (
        by_key.join(calendar, ["pickup_date_key"], "left")
        .join(boroughs, ["pickup_location_key"], "left")
        .join(payments, ["payment_type_key"], "left")
        .groupBy(*group)
        .agg(*[F.sum(c).alias(c) for c in ("total_trips", *money)])
    )


def frozen_daily_rows(
    spark: SparkSession, data_dir: str, floor: dt.date = S.DAILY_METRICS_FLOOR
) -> DataFrame:
    """What the daily zone table would miss if each hourly load only added
    pickup dates later than all that it holds.

    Such a load writes a date in the first hour that brings a trip of it, if no
    earlier hour brought a later date, and never again. So a written date holds
    the trips of that one hour, and any other date none.
    """
    pickup_date = F.to_date("lpep_pickup_datetime")
    rows = bronze(spark, data_dir)
    first_hours = (
        rows.filter(cleaning.paid_total_ok("payment_type", "total_amount") & (pickup_date > F.lit(floor)))
        .groupBy(pickup_date.alias("_date"))
        .agg(F.min("ingestion_ts").alias("_hour"))
    )
    # One row per hour that brings new dates: no more rows than the calendar has dates.
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = first_hours.groupBy("_hour").agg(F.max("_date").alias("_latest")).select(
        "_hour", F.max("_latest").over(earlier).alias("_held"))
    written = first_hours.join(latest_before, ["_hour"]).filter(
        F.col("_held").isNull() | (F.col("_date") > F.col("_held"))).select("_date", "_hour")
    seen = rows.join(
        written, (pickup_date == F.col("_date")) & (F.col("ingestion_ts") == F.col("_hour")), "left_semi")

    st = star(spark, data_dir)
    keys = ["date_key", "full_date", "location_key", "location_role"]
    sums = {"trips": "total_trips", "fare_amount": "total_fare_amount", "tip_amount": "total_tip_amount",
            "total_amount": "total_amount"}
    frozen = layers.zone_daily_metrics(layers.fact_trips(layers.silver_trips(seen), st.dim_locations), floor).select(
        *[F.col(k).alias(f"_{k}") for k in keys], *[F.col(c).alias(f"_{n}") for n, c in sums.items()])
    correct = layers.zone_daily_metrics(st.fact, floor)
    both = correct.join(frozen, [correct[k].eqNullSafe(frozen[f"_{k}"]) for k in keys], "left")

    def missed(name: str):
        return F.coalesce(F.col(sums[name]), F.lit(0)) - F.coalesce(F.col(f"_{name}"), F.lit(0))

    amounts = [F.round(missed(n), 2).alias(f"missed_{n}") for n in ("fare_amount", "tip_amount", "total_amount")]
    report = both.select(
        *keys, F.coalesce("_trips", F.lit(0)).cast("long").alias("frozen_trips"),
        missed("trips").cast("long").alias("missed_trips"), *amounts)
    return report.filter(
        (F.col("missed_trips") != 0) | (F.col("missed_fare_amount") != 0)
        | (F.col("missed_tip_amount") != 0) | (F.col("missed_total_amount") != 0))


def zone_hour_demand(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """How many trips each zone starts in every hour of the week: in all, on
    average, in the median and at most, over all dates of the year. Hours
    without trips count as none, so every zone has all 168 rows."""
    dates = Counter((dt.date(year, 1, 1) + dt.timedelta(d)).isoweekday() % 7 + 1
                    for d in range(dt.date(year, 12, 31).timetuple().tm_yday))
    date, slot = F.to_date("pickup_datetime"), F.col("slot")
    hourly = (
        silver(spark, data_dir)
        .filter((F.year("pickup_datetime") == year) & F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", date.alias("date"), F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A weekday has at most 53 dates, so these lists stay short.
    busy = hourly.groupBy(
        "pickup_location_id", ((F.dayofweek("date") - 1) * 24 + F.col("hour")).alias("slot")
    ).agg(
        F.array_sort(F.collect_list("n")).alias("counts"),
        # The earliest of the busiest dates.
        F.max_by("date", F.struct("n", -F.unix_date("date"))).alias("peak"),
    )
    week = busy.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("counts", "peak")))).alias("busy"))
    hours = week.select(
        "pickup_location_id", "busy", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("slot")
    ).select("pickup_location_id", "slot", F.try_element_at("busy", slot).alias("of"))
    weekday = F.floor(slot / 24) + 1
    n_dates = F.element_at(F.array(*[F.lit(dates[d]) for d in range(1, 8)]), weekday.cast("int"))
    counts = F.coalesce("of.counts", F.array().cast("array<bigint>"))

    def nth(place: Column) -> Column:
        """The count in this place among all dates, those without trips first."""
        return F.coalesce(F.get(counts, (place - n_dates + F.size(counts)).cast("int")), F.lit(0))

    trips = F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)
    return hours.select(
        "pickup_location_id",
        weekday.cast("long").alias("day_of_week"),
        (slot % 24).cast("long").alias("hour_of_day"),
        trips.alias("trips"),
        (trips / n_dates).alias("mean_trips"),
        ((nth(F.floor((n_dates - 1) / 2)) + nth(F.floor(n_dates / 2))) / 2).alias("median_trips"),
        F.coalesce(F.array_max(counts), F.lit(0)).cast("long").alias("peak_trips"),
        F.col("of.peak").alias("peak_date"),
    )


def monthly_figure_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue of each trip month as they were known at the end of
    every month in which rows arrived, and the share of the trips known last."""
    month_of = lambda c: F.trunc(F.to_date(c), "month")
    deliveries = bronze(spark, data_dir).filter(cleaning.paid_total_ok("payment_type", "total_amount")).select(
        "trip_id", "ingestion_ts", "total_amount", month_of("lpep_pickup_datetime").alias("trip_month"),
        month_of("ingestion_ts").alias("since"))
    # What is known of a trip at a month's end is its last version by then. It
    # holds until the next month that brings another one.
    in_order = Window.partitionBy("trip_id").orderBy("ingestion_ts", F.col("total_amount").asc_nulls_first())
    versions = deliveries.withColumn("until", F.lead("since").over(in_order)).filter(
        F.col("until").isNull() | (F.col("until") > F.col("since")))
    # Summed by the months between which versions held: a few rows for each trip month.
    spans = versions.groupBy("trip_month", "since", "until").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(F.col("total_amount") >= 0, F.col("total_amount"))).alias("total_amount"))
    months = inputs.landed(spark, data_dir).select(month_of(S.ARRIVAL_HOUR).alias("known_month")).distinct()
    latest = months.agg(F.max("known_month")).scalar()
    held = F.sequence("since", F.coalesce(F.add_months("until", -1), latest), F.expr("INTERVAL 1 MONTH"))
    figures = (
        spans.withColumn("known_month", F.explode(held))
        .join(months, ["known_month"], "left_semi")
        .groupBy("trip_month", "known_month")
        .agg(F.sum("trips").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )
    # Trips are never withdrawn, so the last month knows the most.
    most = F.max("trips").over(Window.partitionBy("trip_month"))
    return figures.select(
        "trip_month", "known_month", "trips", "total_amount", (F.col("trips") / most).alias("trips_share"))
