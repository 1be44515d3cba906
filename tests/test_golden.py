"""A hand-worked case carried through the stored hourly loads, batch by batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import run_dir
from meterlake.sources.tables import Warehouse
from rows import UTC, landed, ts, zones

BATCH1_AT = dt.datetime(2024, 5, 1, 23, tzinfo=UTC)
BATCH2_AT = dt.datetime(2024, 5, 2, 0, tzinfo=UTC)


def trip(p, d, **kw):
    return {"lpep_pickup_datetime": ts(p), "lpep_dropoff_datetime": ts(d), **kw}


# Made-up trips: each one exercises one cleaning or loading rule.
BATCH1 = [
    trip("2024-01-15 08:00", "2024-01-15 08:10", passenger_count=1.0, trip_distance=2.0, fare_amount=10.0,
         tip_amount=2.0, total_amount=13.0, payment_type=1.0),
    trip("2024-01-15 08:00:00.004", "2024-01-15 08:10", VendorID=None, passenger_count=2.5, trip_distance=-1.0,
         fare_amount=20.0, tip_amount=0.0, total_amount=21.0, payment_type=2.0),
    trip("2024-01-31 23:50", "2024-02-01 00:10", passenger_count=0.0, trip_distance=5.0, fare_amount=30.0,
         tip_amount=5.0, total_amount=36.0, payment_type=0.0),
    trip("2024-01-15 09:00", "2024-01-15 08:59", fare_amount=5.0, total_amount=6.0),
    trip("2024-01-15 10:00", "2024-01-15 10:05", fare_amount=-4.0, total_amount=-5.0, payment_type=1.0),
    trip("2024-01-15 11:00", "2024-01-15 11:05", fare_amount=5.0, total_amount=None, payment_type=2.0),
    trip("2024-01-15 12:00", "2024-01-15 12:05", passenger_count=7.0, fare_amount=-4.0, total_amount=-5.0,
         payment_type=4.0),
    trip("2024-01-01 07:00", "2024-01-01 07:10", passenger_count=None, PULocationID=999, fare_amount=5.0,
         total_amount=6.0, payment_type=1.0),
]
BATCH2 = [
    trip("2024-01-15 08:00", "2024-01-15 08:10", passenger_count=1.0, trip_distance=2.0, fare_amount=10.0,
         tip_amount=3.0, total_amount=14.0, payment_type=1.0),
    trip("2024-02-01 09:00", "2024-02-01 09:05", fare_amount=8.0, tip_amount=1.0, total_amount=10.0, payment_type=1.0),
]

ZONES = [(1, "North", "One", "Boro Zone"), (2, "South", "Two", "Yellow Zone")]


def measures(row):
    return (row.total_fare_amount, row.total_tip_amount, row.total_amount, row.total_trips,
            row.average_trip_duration, row.average_trip_distance)


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, run_dir(spark, "golden"))
    wh.create_layer_tables()
    loader = HourlyLoader(wh)
    z = zones(spark, ZONES)
    loader.refresh(landed(spark, BATCH1, BATCH1_AT), zones=z, zones_at=BATCH1_AT)
    after1 = {t: wh.read(*t).collect() for t in [
        ("bronze", "green_tripdata"), ("silver", "green_tripdata"), ("gold", "fact_trips"), ("gold", "dim_dates"),
        ("gold", "dim_payments"), ("gold", "fact_zone_daily_metrics"), ("gold", "fact_zone_monthly_metrics")]}
    loader.refresh(landed(spark, BATCH2, BATCH2_AT), zones=z, zones_at=BATCH2_AT)
    return wh, after1


def keyed_daily(rows, dim_locations):
    zone_of = {r.location_key: r.location_id for r in dim_locations}
    return {(r.date_key, str(r.full_date), zone_of.get(r.location_key), r.location_role): measures(r) for r in rows}


def test_counts_after_first_batch(loaded):
    _, after1 = loaded
    assert len(after1[("bronze", "green_tripdata")]) == 7
    assert len(after1[("silver", "green_tripdata")]) == 5
    assert len(after1[("gold", "fact_trips")]) == 5
    assert len(after1[("gold", "dim_dates")]) == 4
    assert len(after1[("gold", "dim_payments")]) == 4


def test_silver_cleaning(loaded):
    _, after1 = loaded
    by_fare = {r.fare_amount: r for r in after1[("silver", "green_tripdata")]}
    assert by_fare[20.0].trip_distance is None and by_fare[20.0].passenger_count == 3
    assert by_fare[20.0].vendor_id is None and by_fare[20.0].payment_type == "Cash"
    assert by_fare[-4.0].total_amount is None and by_fare[-4.0].passenger_count_status == "out_of_range"
    assert by_fare[30.0].passenger_count is None and by_fare[30.0].passenger_count_status == "zero_reported"
    assert by_fare[30.0].payment_type == "Unknown"


def test_daily_and_monthly_after_first_batch(loaded):
    wh, after1 = loaded
    locs = wh.read("gold", "dim_locations").collect()
    daily = keyed_daily(after1[("gold", "fact_zone_daily_metrics")], locs)
    assert daily == {
        (20240115, "2024-01-15", 1, "pickup"): (26.0, 2.0, 34.0, 3, 500.0, 1.5),
        (20240115, "2024-01-15", 2, "dropoff"): (26.0, 2.0, 34.0, 3, 500.0, 1.5),
        (20240131, "2024-01-31", 1, "pickup"): (30.0, 5.0, 36.0, 1, 1200.0, 5.0),
        (20240201, "2024-01-31", 2, "dropoff"): (30.0, 5.0, 36.0, 1, 1200.0, 5.0),
    }
    zone_of = {r.location_key: r.location_id for r in locs}
    monthly = {(r.month, zone_of.get(r.location_key), r.location_role): measures(r)
               for r in after1[("gold", "fact_zone_monthly_metrics")]}
    assert monthly == {
        (1, 1, "pickup"): (56.0, 7.0, 70.0, 4, 675.0, 2.38),
        (1, 2, "dropoff"): (26.0, 2.0, 34.0, 3, 500.0, 1.5),
        (2, 2, "dropoff"): (30.0, 5.0, 36.0, 1, 1200.0, 5.0),
    }


def test_second_batch_corrects_and_recomputes(loaded):
    wh, _ = loaded
    assert wh.read("bronze", "green_tripdata").count() == 9
    silver = wh.read("silver", "green_tripdata").collect()
    assert len(silver) == 6
    corrected = [r for r in silver if r.fare_amount == 10.0][0]
    assert corrected.tip_amount == 3.0 and corrected.ingestion_date == dt.date(2024, 5, 2)
    assert wh.read("gold", "fact_trips").count() == 6
    locs = wh.read("gold", "dim_locations").collect()
    daily = keyed_daily(wh.read("gold", "fact_zone_daily_metrics").collect(), locs)
    assert daily[(20240115, "2024-01-15", 1, "pickup")][1:3] == (3.0, 35.0)
    assert (20240201, "2024-01-31", 2, "dropoff") in daily and (20240201, "2024-02-01", 2, "dropoff") in daily
    zone_of = {r.location_key: r.location_id for r in locs}
    feb = [measures(r) for r in wh.read("gold", "fact_zone_monthly_metrics").collect()
           if r.month == 2 and zone_of.get(r.location_key) == 2 and r.location_role == "dropoff"]
    assert feb == [(38.0, 6.0, 46.0, 2, 750.0, 3.0)]


def test_corrected_trip_leaves_its_old_partition(loaded):
    wh, _ = loaded
    silver = wh.read("silver", "green_tripdata")
    assert silver.groupBy("trip_id").count().filter("count > 1").count() == 0
    # The first batch's only surviving rows on 2024-05-01 are the trips not corrected.
    assert silver.filter(F.col("ingestion_date") == dt.date(2024, 5, 1)).count() == 4
