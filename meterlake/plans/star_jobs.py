"""Jobs over the bronze, silver and gold tables, derived from the landed rows.

These jobs recompute the tables they read from the landed rows in one lazy
plan (see ``layers.Star``), so Catalyst prunes and pushes filters through the
whole chain. Each batch is stamped with the arrival hour of its files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions import cleaning
from meterlake.functions.keys import date_of_key
from meterlake.operators import audit, incremental, metrics, quality
from meterlake.operators.relational import new_rows_anti_join, observed_dates_union
from meterlake.plans import inputs, layers, table_checks

DAILY_KEYS = ["date_key", "full_date", "location_key", "location_role"]

UTC = dt.timezone.utc
# Split point of the jobs that compare a table loaded before it with a batch after it.
DEFAULT_CUT = dt.datetime(2025, 7, 1, tzinfo=UTC)


def star(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> layers.Star:
    """All tables derived from the landed rows (those arriving before
    ``before`` when given) and the zone rows."""
    raw = inputs.landed(spark, data_dir)
    if before is not None:
        raw = raw.filter(F.col(S.ARRIVAL_HOUR) < F.lit(before))
    return layers.Star(raw, inputs.zones(spark, data_dir))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.bronze_trips(inputs.landed(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_trips(bronze(spark, data_dir))


# ---------------------------------------------------------------------------
# Bronze


def code_value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.code_value_inventory(bronze(spark, data_dir))


def required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    return quality.not_null_violations(b, ["PULocationID", "DOLocationID"]).select(
        "trip_id", "PULocationID", "DOLocationID", "ingestion_ts"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids on more than one bronze row and zone ids on more than one zone row."""
    trips = quality.duplicate_keys(bronze(spark, data_dir), ["trip_id"]).select(
        F.lit("bronze_trips").alias("table_name"), F.col("trip_id").alias("key_value"), "cnt"
    )
    z = inputs.zones(spark, data_dir).select(F.col("LocationID").cast("long").cast("string").alias("key_value"))
    zones = quality.duplicate_keys(z, ["key_value"]).select(
        F.lit("zone_lookup").alias("table_name"), "key_value", "cnt"
    )
    return trips.unionByName(zones).withColumn("cnt", F.col("cnt").cast("long"))


def paid_negative_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    return b.filter(cleaning.paid_total_ok("payment_type", "total_amount")).select(
        "trip_id", "payment_type", "total_amount", "ingestion_ts"
    )


def negative_amounts_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    return b.select(
        "trip_id",
        "ingestion_ts",
        *[cleaning.negative_to_null(c).alias(c) for c in S.NON_NEGATIVE_COLUMNS],
        "fare_amount",
        "tip_amount",
    )


def trip_column_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    s = layers.standardized_trips(bronze(spark, data_dir))
    return s.select(
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "ingestion_ts",
        "ingestion_date",
    )


def latest_trip_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid delivery per trip: latest stamp, then larger total
    (NULL last), then smaller payment code and tip (NULL first)."""
    from meterlake.operators.relational import latest_per_key

    b = bronze(spark, data_dir).filter(cleaning.paid_total_ok("payment_type", "total_amount"))
    order = [
        F.col("ingestion_ts").desc(),
        F.col("total_amount").desc_nulls_last(),
        F.col("payment_type").asc_nulls_first(),
        F.col("tip_amount").asc_nulls_first(),
    ]
    latest = latest_per_key(b.select("trip_id", "ingestion_ts", "payment_type", "tip_amount", "total_amount"),
                            ["trip_id"], order)
    return latest


def trip_correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.trip_correction_changes(bronze(spark, data_dir))


# ---------------------------------------------------------------------------
# Silver and gold


def observed_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_dates_union(silver(spark, data_dir), ["pickup_datetime", "dropoff_datetime"])


def orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids used by silver trips with no silver zone row, trips per role."""
    st = star(spark, data_dir)
    roles = F.explode(
        F.array(
            F.struct(F.col("pickup_location_id").alias("location_id"), F.lit("pickup").alias("location_role")),
            F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit("dropoff").alias("location_role")),
        )
    )
    used = st.silver.select(roles.alias("r")).select("r.location_id", "r.location_role")
    orphans = quality.orphan_keys(used, st.silver_zones, "location_id", "location_id")
    return orphans.groupBy("location_id", "location_role").agg(F.count(F.lit(1)).cast("long").alias("trips"))


def missing_foreign_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_foreign_keys(star(spark, data_dir).fact, table_checks.FOREIGN_KEYS)


def zone_daily_pickup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_pickup_metrics(star(spark, data_dir).fact)


def zone_daily_dropoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_dropoff_metrics(star(spark, data_dir).fact)


def aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals that disagree with the same totals recomputed from the fact."""
    st = star(spark, data_dir)
    return table_checks.reconcile_monthly(st.fact, st.monthly)


def range_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    st = star(spark, data_dir)
    parts = [
        quality.check_counts(st.bronze, {"bronze_passenger_nonpositive": F.col("passenger_count") <= 0},
                             "rule_name", "violations"),
        quality.check_counts(
            st.silver,
            {
                "silver_passenger_negative": F.col("passenger_count") < 0,
                "silver_total_negative": F.col("total_amount") < 0,
                "silver_distance_nonpositive": F.col("trip_distance") <= 0,
                "silver_fare_nonpositive": F.col("fare_amount") <= 0,
            },
            "rule_name",
            "violations",
        ),
        quality.check_counts(st.fact, {"fact_duration_negative": F.col("trip_duration_seconds") < 0},
                             "rule_name", "violations"),
    ]
    return quality.stack_counts(parts)


def bronze_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze checks on bronze trips and bronze zones, one count each."""
    return table_checks.bronze_checks(bronze(spark, data_dir), inputs.zones(spark, data_dir))


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    st = star(spark, data_dir)
    return table_checks.silver_checks(st.silver, st.silver_zones)


def gold_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    st = star(spark, data_dir)
    return table_checks.gold_checks(st.dim_dates, st.dim_locations, st.fact)


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    s = layers.silver_trips(b)
    pay = quality.unaccepted_values(s, "payment_type", S.ACCEPTED_PAYMENT_LABELS).select(
        F.lit("payment_type").alias("column_name"), "value")
    flag = quality.unaccepted_values(b, "store_and_fwd_flag", S.ACCEPTED_STORE_FLAGS).select(
        F.lit("store_and_fwd_flag").alias("column_name"), "value")
    return pay.unionByName(flag)


# ---------------------------------------------------------------------------
# A table loaded before a cut, and the batch after it


def ingestion_high_water_mark(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    st = star(spark, data_dir, before=cut)
    s = incremental.high_water_mark(st.silver, "ingestion_ts", S.EPOCH_STAMP)
    f = incremental.high_water_mark(st.fact, "ingestion_ts", S.EPOCH_STAMP)
    return s.select(F.lit("silver_trips").alias("table_name"), "high_water_mark").unionByName(
        f.select(F.lit("fact_trips").alias("table_name"), "high_water_mark")
    )


def since_watermark_filter(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    before = star(spark, data_dir, before=cut)
    mark = incremental.high_water_mark_value(before.silver, "ingestion_ts", S.EPOCH_STAMP)
    b = bronze(spark, data_dir)
    return incremental.since_watermark(b, "ingestion_ts", mark).select("trip_id", "ingestion_ts", "total_amount")


def daily_strict_watermark(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Fact trips with a pickup date strictly after the latest day of a daily
    table loaded before ``cut`` (2024-01-01 when it is empty)."""
    before = star(spark, data_dir, before=cut)
    mark = incremental.high_water_mark_value(before.daily, "full_date", S.DAILY_METRICS_FLOOR)
    fact = star(spark, data_dir).fact.withColumn("pickup_date", date_of_key("pickup_date_key"))
    return incremental.after_last_day(fact, F.col("pickup_date"), mark).select("trip_key", "pickup_date")


def monthly_lookback_window(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Daily rows from one month before the latest month of a monthly table
    loaded before ``cut`` onward."""
    before = star(spark, data_dir, before=cut)
    latest = before.monthly.agg(F.max("month_start_date")).first()[0]
    daily = star(spark, data_dir).daily
    month_of_row = F.trunc(date_of_key("date_key"), "month")
    sel = incremental.month_lookback(daily, month_of_row, latest, S.DAILY_METRICS_FLOOR)
    return sel.select(*DAILY_KEYS, "total_trips")


def trip_upsert_by_key(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Silver loaded before ``cut``, upserted with the latest version of each
    trip among rows arriving at or after it."""
    raw = inputs.landed(spark, data_dir)
    target = layers.silver_trips(layers.bronze_trips(raw.filter(F.col(S.ARRIVAL_HOUR) < F.lit(cut))))
    src = layers.silver_trips(layers.bronze_trips(raw.filter(F.col(S.ARRIVAL_HOUR) >= F.lit(cut))))
    incremental.assert_unique_keys(src, ["trip_id"])
    merged = incremental.upsert_by_key(target, src, ["trip_id"])
    return merged.select(
        "trip_id", "payment_type", "tip_amount", "total_amount", "cbd_congestion_fee", "ingestion_ts", "ingestion_date"
    )


def metrics_measure_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The daily table loaded before ``cut``, merged with daily rows recomputed
    from the full fact for every pickup date the later rows touch."""
    raw = inputs.landed(spark, data_dir)
    before = layers.Star(raw.filter(F.col(S.ARRIVAL_HOUR) < F.lit(cut)), inputs.zones(spark, data_dir))
    full = layers.Star(raw, inputs.zones(spark, data_dir))
    # A trip's versions share its pickup time, so the latest one need not be found here.
    batch = layers.silver_candidates(layers.bronze_trips(raw.filter(F.col(S.ARRIVAL_HOUR) >= F.lit(cut))))
    touched = batch.select(F.to_date("pickup_datetime").alias("pickup_date")).distinct()
    fact = full.fact.withColumn("pickup_date", date_of_key("pickup_date_key")).join(
        touched, ["pickup_date"], "left_semi")
    src = layers.zone_daily_metrics(fact)
    return incremental.upsert_measures(before.daily, src, DAILY_KEYS, metrics.MEASURES)


def unseen_dimension_rows(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    before = star(spark, data_dir, before=cut)
    dates = observed_dates_union(silver(spark, data_dir), ["pickup_datetime", "dropoff_datetime"])
    return new_rows_anti_join(dates, before.dim_dates.select("full_date"), ["full_date"])
