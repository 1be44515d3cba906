"""Sources: the zone CSV, landed hour folders and the landing listing."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import (
    BYTES_PER_PARTITION, FIRST_PARTITIONS, run_dir, use_partitions_for, use_warehouse_settings)
from meterlake.sources import landing
from meterlake.sources.tables import Warehouse
from meterlake.sources.zones import read_zone_csv
from rows import zones

UTC = dt.timezone.utc


def test_zone_csv_keeps_values_as_read(spark):
    folder = tempfile.mkdtemp(prefix="zones-")
    path = os.path.join(folder, "zones.csv")
    # Made-up zone rows, with deliberately padded and empty values.
    with open(path, "w", encoding="utf-8") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1, Northmoor ,"Old Mill　",Boro Zone\n2,Eastvale,,Airports\n,,,\n')
    rows = read_zone_csv(spark, path).collect()
    assert dict(read_zone_csv(spark, path).dtypes)["LocationID"] == "int"
    assert rows[0].Borough == " Northmoor " and rows[0].Zone == "Old Mill　"
    assert rows[1].Zone in ("", None)
    assert rows[2].LocationID is None


def write_file(root, rel, columns):
    target = os.path.join(root, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    pq.write_table(pa.table(columns), target)


def landing_folder():
    root = tempfile.mkdtemp(prefix="landing-")
    pickup = [dt.datetime(2025, 3, 1, 8, 0)]
    dropoff = [dt.datetime(2025, 3, 1, 8, 20)]
    common = {
        "lpep_pickup_datetime": pa.array(pickup, pa.timestamp("us")),
        "lpep_dropoff_datetime": pa.array(dropoff, pa.timestamp("us")),
        "store_and_fwd_flag": ["N"],
        "trip_distance": [1.0], "fare_amount": [5.0], "extra": [0.0], "mta_tax": [0.5], "tip_amount": [0.0],
        "tolls_amount": [0.0], "ehail_fee": pa.array([None], pa.float64()), "improvement_surcharge": [1.0],
        "total_amount": [6.5], "congestion_surcharge": [0.0],
    }
    current = {**common, "VendorID": pa.array([2], pa.int32()), "RatecodeID": [1.0],
               "PULocationID": pa.array([7], pa.int32()), "DOLocationID": pa.array([8], pa.int32()),
               "passenger_count": [1.0], "payment_type": [1.0], "trip_type": [1.0], "cbd_congestion_fee": [0.75]}
    legacy = {**common, "VendorID": pa.array([1], pa.int64()), "RatecodeID": pa.array([1], pa.int64()),
              "PULocationID": pa.array([5], pa.int64()), "DOLocationID": pa.array([6], pa.int64()),
              "passenger_count": pa.array([2], pa.int64()), "payment_type": pa.array([2], pa.int64()),
              "trip_type": pa.array([1], pa.int64())}
    write_file(root, "raw/2025/03/01/09/tripdata-000-0.parquet", current)
    write_file(root, "raw/2025/03/01/09/tripdata-v1-000-0.parquet", legacy)
    write_file(root, "raw/2025/03/01/11/tripdata-000-0.parquet", current)
    write_file(root, "raw/2025/03/01/11/_SUCCESS-000", {"x": [1]})
    return root


def test_landing_folders_read_both_layouts_and_skip_missing_hours(spark):
    root = landing_folder()
    hours = [dt.datetime(2025, 3, 1, h, tzinfo=UTC) for h in (9, 10)]
    rows = landing.read_landing_folders(spark, root, hours).orderBy("VendorID").collect()
    assert [(r.VendorID, r.PULocationID, r.payment_type, r.cbd_congestion_fee) for r in rows] == [
        (1, 5, 2.0, None), (2, 7, 1.0, 0.75)]
    assert {r.arrival_hour.hour for r in rows} == {9}
    assert rows[0].source_file == "raw/2025/03/01/09/tripdata-v1-000-0.parquet"
    assert landing.read_landing_folders(spark, root, [dt.datetime(2025, 3, 2, 0, tzinfo=UTC)]).count() == 0
    assert landing.read_landing_folders(spark, root).count() == 3


def test_any_layout_is_read_under_any_name_and_year(spark, tmp_path):
    """Each file is read by its own schema: text, other types, other columns, another order."""
    rows = {"VendorID": [2, 1], "lpep_pickup_datetime": ["2025-03-01T08:00:00", "n/a"],
            "PULocationID": [7, None], "trip_distance": [1.5, 0.25], "total_amount": [6.5, -1.0]}
    whole = pa.table({"total_amount": [6.5, -1.0], "trip_distance": [1.5, 0.25],
                      "PULocationID": pa.array([7.0, None], pa.float64()), "VendorID": pa.array([2.0, 1.0]),
                      "lpep_pickup_datetime": pa.array([dt.datetime(2025, 3, 1, 8), None], pa.timestamp("us")),
                      "loyalty_card": ["made up", None]})
    text = pa.table({name: [None if v is None else str(v) for v in values] for name, values in rows.items()})
    narrow = whole.drop_columns(["loyalty_card"]).set_column(3, "VendorID", pa.array([2, 1], pa.int32()))
    layouts = {"2019/02/03/04/a b": whole, "2026/07/08/09/x[1]{2}": text, "2031/01/01/00/tripdata-v1-0": narrow}
    for name, table in layouts.items():
        target = tmp_path / f"raw/{name}.parquet"
        target.parent.mkdir(parents=True)
        pq.write_table(table, target)
    (tmp_path / "raw/2031/01/01/00/upload.parquet").write_bytes(b"")
    read = landing.read_landing_folders(spark, str(tmp_path))
    found = {}
    for r in read.collect():
        found.setdefault(r.arrival_hour.year, set()).add(
            (r.VendorID, r.lpep_pickup_datetime, r.PULocationID, r.trip_distance, r.total_amount, r.tip_amount))
    expected = {(2, dt.datetime(2025, 3, 1, 8), 7, 1.5, 6.5, None), (1, None, None, 0.25, -1.0, None)}
    assert found == {2019: expected, 2026: expected, 2031: expected}


def test_manifest_of_one_hour(spark):
    # Object names are made up for the test.
    listing = spark.createDataFrame(
        [("raw/2025/03/01/09/tripdata-000-0.parquet", 10), ("raw/2025/03/01/09/tripdata-000-1.PARQUET", 10),
         ("raw/2025/03/01/09/tripdata-000-2.parquet.tmp", 0), ("raw/2025/03/01/09/tripdata-000-3.parquet", 0),
         ("raw/2025/03/01/09/_SUCCESS-000", 0), ("raw/2025/03/01/tripdata-000-0.parquet", 5),
         ("notes/raw/2025/03/01/09/x.parquet", 5)],
        "object_path string, size_bytes long",
    )
    hour = dt.datetime(2025, 3, 1, 9, tzinfo=UTC)
    got = sorted(r.object_path for r in landing.hourly_file_manifest(listing, hour).collect())
    assert got == ["raw/2025/03/01/09/tripdata-000-0.parquet", "raw/2025/03/01/09/tripdata-000-3.parquet"]
    assert landing.hourly_file_manifest(listing, dt.datetime(2025, 3, 1, 10, tzinfo=UTC)).count() == 0


def test_bronze_append_requires_the_table(spark):
    wh = Warehouse(spark, run_dir(spark, "absent"))
    raw = landing.read_landing_folders(spark, landing_folder())
    with pytest.raises(FileNotFoundError):
        HourlyLoader(wh).load_bronze_trips(raw)


def test_bronze_zone_load_replaces_earlier_rows(spark):
    wh = Warehouse(spark, run_dir(spark, "zones"))
    wh.create_layer_tables()
    loader = HourlyLoader(wh)
    z = spark.createDataFrame([(1, " A", "B", "C"), (1, " A", "B", "C"), (None, "x", "", None)],
                              "LocationID bigint, Borough string, Zone string, service_zone string")
    loader.load_bronze_zones(z, dt.datetime(2025, 1, 1, tzinfo=UTC))
    loader.load_bronze_zones(z, dt.datetime(2025, 1, 2, tzinfo=UTC))
    rows = wh.read("bronze", "taxi_zone_lookup").collect()
    assert len(rows) == 3 and {r.ingestion_ts.day for r in rows} == {2}
    assert sorted((r.Borough, r.Zone) for r in rows) == [(" A", "B"), (" A", "B"), ("x", "")]


def test_emptied_partition_is_dropped(spark):
    from meterlake.operators.incremental import upsert_by_key

    wh = Warehouse(spark, run_dir(spark, "moves"))
    wh.create_layer_tables()
    silver_cols = wh.read("silver", "green_tripdata").schema
    base = {c: None for c in silver_cols.fieldNames()}

    def row(trip, stamp):
        r = dict(base, trip_id=trip, ingestion_ts=stamp, ingestion_date=stamp.date())
        return tuple(r[c] for c in silver_cols.fieldNames())

    first = spark.createDataFrame([row("a", dt.datetime(2025, 1, 1, 5))], silver_cols)
    second = spark.createDataFrame([row("a", dt.datetime(2025, 1, 2, 5))], silver_cols)
    def merge(scope, s):
        return upsert_by_key(scope, s, ["trip_id"])

    wh.upsert_partitions("silver", "green_tripdata", merge, first, ["trip_id"], [])
    wh.upsert_partitions("silver", "green_tripdata", merge, second, ["trip_id"], [dt.date(2025, 1, 1)])
    got = wh.read("silver", "green_tripdata").select("trip_id", F.col("ingestion_date").cast("string")).collect()
    assert [tuple(r) for r in got] == [("a", "2025-01-02")]
    files = wh.read("silver", "green_tripdata", with_storage_columns=True).inputFiles()
    assert [f.split("/")[-2] for f in files] == ["ingestion_date=2025-01-02"]
    assert wh.high_water_mark("silver", "green_tripdata", "ingestion_date", None) == dt.date(2025, 1, 2)


class FailsOnce(HourlyLoader):
    """Stops its second batch once, after all tables but the monthly one are written."""

    batches = 0

    def load_monthly(self, changed_daily):
        self.batches += 1
        if self.batches == 2:
            raise RuntimeError("stopped for the test")
        super().load_monthly(changed_daily)


def test_trips_of_new_dates_are_not_merged(spark):
    wh = Warehouse(spark, run_dir(spark, "new-dates"))
    wh.create_layer_tables()
    columns = wh.read("silver", "green_tripdata").schema
    values = {"trip_id": "a", "ingestion_date": dt.date(2025, 1, 1)}
    src = spark.createDataFrame([tuple(values.get(c) for c in columns.fieldNames())], columns)

    def merge(scope, src):
        raise AssertionError("nothing is stored under these dates")

    _, dates, inserted = wh.upsert_partitions("silver", "green_tripdata", merge, src, ["trip_id"], [])
    assert dates == [dt.date(2025, 1, 1)] and inserted == 1
    assert wh.read("silver", "green_tripdata").collect() == src.collect()


def test_shuffles_begin_with_more_partitions_for_more_input(spark):
    before = spark.conf.get(FIRST_PARTITIONS, None)
    try:
        spark.conf.set(FIRST_PARTITIONS, "8")
        for size, expected in ((BYTES_PER_PARTITION, "8"), (100 * BYTES_PER_PARTITION, "100"), (0, "100")):
            use_partitions_for(spark, size)
            assert spark.conf.get(FIRST_PARTITIONS) == expected
    finally:
        spark.conf.unset(FIRST_PARTITIONS) if before is None else spark.conf.set(FIRST_PARTITIONS, before)


def test_a_task_reads_many_small_files(spark, tmp_path):
    use_warehouse_settings(spark)
    spark.range(40).repartition(40, "id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/small")
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    try:
        files = spark.read.parquet(f"{tmp_path}/small")
        assert len(files.inputFiles()) >= 40 and files.rdd.getNumPartitions() <= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
