"""Hours, zones and files that arrive late or look odd still reach every table."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of
from meterlake import schemas as S
from meterlake.plans import inputs, layers, load_jobs
from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import run_dir
from meterlake.sources import landing
from meterlake.sources.tables import Warehouse
from meterlake.sources.zones import read_zone_csv
from rows import UTC, landed, ts, zones

H1 = dt.datetime(2025, 3, 1, 10, tzinfo=UTC)
H2 = dt.datetime(2025, 3, 1, 11, tzinfo=UTC)


def trip(p, d, **kw):
    return {"lpep_pickup_datetime": ts(p), "lpep_dropoff_datetime": ts(d), **kw}


def loader_in(spark, name):
    wh = Warehouse(spark, run_dir(spark, name))
    wh.create_layer_tables()
    return wh, HourlyLoader(wh)


def as_rows(df, columns):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def test_late_hour_reaches_silver_and_fact(spark):
    wh, loader = loader_in(spark, "late-hour")
    later = landed(spark, [trip("2025-03-01 09:00", "2025-03-01 09:10")], H2)
    earlier = landed(spark, [trip("2025-03-01 08:00", "2025-03-01 08:10")], H1)
    loader.refresh(later, zones=zones(spark, [(1, "N", "One", "x"), (2, "S", "Two", "x")]), zones_at=H1)
    loader.refresh(earlier)
    assert wh.read("silver", "green_tripdata").count() == 2
    assert wh.read("gold", "fact_trips").count() == 2


def test_zone_after_its_trip_leaves_no_stale_metrics(spark):
    wh, loader = loader_in(spark, "late-zone")
    first = landed(spark, [trip("2025-03-01 08:00", "2025-03-01 08:10", PULocationID=3)], H1)
    loader.refresh(first, zones=zones(spark, [(2, "S", "Two", "x")]), zones_at=H1)
    second = landed(spark, [
        trip("2025-03-01 08:00", "2025-03-01 08:10", PULocationID=3, total_amount=7.0),
        trip("2025-03-01 09:00", "2025-03-01 09:10", PULocationID=3)], H2)
    loader.refresh(second, zones=zones(spark, [(2, "S", "Two", "x"), (3, "W", "Three", "x")]), zones_at=H2)
    daily = wh.read("gold", "fact_zone_daily_metrics")
    pickups = daily.where("location_role = 'pickup'")
    assert [r["total_trips"] for r in pickups.collect()] == [2]
    again = layers.zone_daily_metrics(wh.read("gold", "fact_trips"), loader.daily_floor)
    assert as_rows(daily, daily.columns) == as_rows(again, daily.columns)
    monthly = wh.read("gold", "fact_zone_monthly_metrics")
    assert as_rows(monthly, monthly.columns) == as_rows(layers.zone_monthly_metrics(daily), monthly.columns)


def test_impossible_values_become_null(spark):
    path = spark.createDataFrame([("raw/2025/13/01/00/a.parquet",)], "p string")
    assert path.select(landing.arrival_hour_of(F.col("p"))).first()[0] is None
    bad = spark.createDataFrame([("many",)], "VendorID string")
    assert landing.unify_trip_layout(bad).first()["VendorID"] is None


def test_one_absurd_distance_does_not_stop_the_daily_load(spark):
    wh, loader = loader_in(spark, "absurd")
    rows = landed(spark, [
        trip("2025-03-01 08:00", "2025-03-01 08:10", trip_distance=1e20),
        trip("2025-03-01 09:00", "2025-03-01 09:10", trip_distance=4.0)], H1)
    loader.refresh(rows, zones=zones(spark, [(1, "N", "One", "x"), (2, "S", "Two", "x")]), zones_at=H1)
    row = wh.read("gold", "fact_zone_daily_metrics").where("location_role = 'pickup'").first()
    assert (row["total_trips"], row["average_trip_distance"]) == (2, 4.0)


def test_zone_csv_keeps_empty_strings(spark, tmp_path):
    (tmp_path / "zones.csv").write_text('LocationID,Borough,Zone,service_zone\n1,"",One,\n2, South,Two,N/A\n')
    rows = {r["LocationID"]: r for r in read_zone_csv(spark, str(tmp_path / "zones.csv")).collect()}
    assert (rows[1]["Borough"], rows[1]["service_zone"], rows[2]["Borough"]) == ("", "", " South")


def test_a_large_date_is_written_by_several_tasks_in_zone_order(spark):
    wh, loader = loader_in(spark, "layout")
    rows = landed(spark, [
        trip(f"2025-03-01 08:{i // 60:02}:{i % 60:02}", "2025-03-01 09:10", PULocationID=1 + i % 9)
        for i in range(900)], H1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        loader.refresh(rows, through="silver_trips")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = wh.read("silver", "green_tripdata").withColumn("file", F.col("_metadata.file_name"))
    spans = stored.groupBy("file").agg(F.min("pickup_location_id").alias("a"), F.max("pickup_location_id").alias("b"))
    found = sorted((r["a"], r["b"]) for r in spans.collect())
    assert len(found) > 1
    assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def test_outage_catch_up_restates_what_loading_in_order_would_give(spark, small_dir):
    start, end = dt.datetime(2025, 3, 10, tzinfo=UTC), dt.datetime(2025, 3, 30, 23, tzinfo=UTC)
    raw, zone_rows = inputs.landed(spark, small_dir), inputs.zones(spark, small_dir)
    without = raw.filter(~F.col(S.ARRIVAL_HOUR).between(F.lit(start), F.lit(end)))
    expected = load_jobs.restated_months(
        layers.Star(without, zone_rows).monthly, layers.Star(raw, zone_rows).monthly)
    found = load_jobs.outage_catch_up(spark, small_dir, start, end)
    assert as_rows(found, found.columns) == as_rows(expected, found.columns)
    assert found.filter("trips_after > trips_before").count() > 0


def test_restated_months_compare_missing_values(spark):
    columns = "year bigint, month bigint, location_key string, location_role string, total_trips bigint, total_amount double"
    before = spark.createDataFrame([
        (2025, 1, None, "pickup", 3, 9.0), (2025, 2, "7", "pickup", 1, None),
        (2025, 3, "7", "pickup", 1, 5.0), (2025, 4, "7", "pickup", 1, None)], columns)
    after = spark.createDataFrame([
        (2025, 1, None, "pickup", 3, 9.001), (2025, 2, "7", "pickup", 1, 4.0),
        (2025, 3, "7", "pickup", 1, 5.01), (2025, 4, "7", "pickup", 1, None), (2025, 5, None, "dropoff", 2, 8.0)], columns)
    found = load_jobs.restated_months(before, after).orderBy("month").select(
        "month", "trips_before", "trips_after", "amount_before", "amount_after")
    assert [tuple(r) for r in found.collect()] == [
        (2, 1, 1, None, 4.0), (3, 1, 1, 5.0, 5.01), (5, 0, 2, None, 8.0)]
