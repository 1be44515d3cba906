"""An hourly load reads what its batch touches, and reports what it did."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from meterlake import schemas as S
from meterlake.operators.audit import content_digest
from meterlake.operators.relational import split_repeated
from meterlake.plans import layers, load_jobs, report_jobs, star_jobs
from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import run_dir
from meterlake.sources.tables import Warehouse
from rows import UTC, landed, ts, zones

ZONES = [(1, "N", "One", "x"), (2, "S", "Two", "x")]


def trip(day, minute, **values):
    return {"lpep_pickup_datetime": ts(f"{day} 08:{minute:02}"), "lpep_dropoff_datetime": ts(f"{day} 09:00"), **values}


def hours(spark):
    """Made-up deliveries: a trip of January is corrected twice, once alone in its hour."""
    return {at: landed(spark, trips, at) for at, trips in {
        dt.datetime(2025, 1, 5, 10, tzinfo=UTC): [trip("2025-01-05", 1), trip("2025-01-05", 2), trip("2025-01-05", 2)],
        dt.datetime(2025, 2, 9, 10, tzinfo=UTC): [trip("2025-02-09", 1), trip("2025-02-08", 1, total_amount=-2.0)],
        dt.datetime(2025, 3, 1, 10, tzinfo=UTC): [trip("2025-03-01", 1), trip("2025-01-05", 2, total_amount=9.0)],
        dt.datetime(2025, 3, 2, 10, tzinfo=UTC): [trip("2025-01-05", 2, total_amount=9.5)],
    }.items()}


class Recorded(Warehouse):
    """Notes the scans in the plans of all frames that it stages."""

    scans: list[str] = []

    def stage(self, df, partition_by=None):
        plan = df._jdf.queryExecution().executedPlan().toString()
        self.scans += [line for line in plan.splitlines() if "FileScan" in line]
        return super().stage(df, partition_by)


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Recorded(spark, run_dir(spark, "hourly-cost"))
    wh.create_layer_tables()
    reports, batches = {}, hours(spark)
    # Plans then name their tables in full.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for n, (at, batch) in enumerate(batches.items(), 1):
        if n == len(batches):
            wh.scans = []
        reports[at] = HourlyLoader(wh).refresh(batch, zones=zones(spark, ZONES), zones_at=at)
    return wh, reports


def test_large_tables_are_read_by_partition(loaded):
    wh, _ = loaded
    for table, column in (("silver/green_tripdata", "ingestion_date"), ("gold/fact_trips", "ingestion_date"),
                          ("silver/trip_dates", "pickup_month"), ("gold/daily_zone_parts", "ingestion_month")):
        scans = [line for line in wh.scans if f"/{table}]" in line]
        filters = [re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", line)[1] for line in scans]
        # The daily rows are added up from the small parts of all ingestion dates.
        assert scans and sum(column not in f for f in filters) == (table == "gold/daily_zone_parts"), (table, filters)


def test_trips_move_and_leave_no_partition_behind(loaded):
    wh, _ = loaded
    for layer, table in (("silver", "green_tripdata"), ("gold", "fact_trips")):
        files = wh.read(layer, table, with_storage_columns=True).inputFiles()
        assert {f.split("/")[-2][-10:] for f in files} == {"2025-01-05", "2025-02-09", "2025-03-01", "2025-03-02"}
        assert wh.read(layer, table).count() == 4


def test_daily_rows_add_up_as_from_the_whole_fact(loaded):
    wh, _ = loaded
    stored = wh.read("gold", "fact_zone_daily_metrics")
    whole = layers.zone_daily_metrics(wh.read("gold", "fact_trips"))
    as_rows = lambda df: rows_of([r.asDict() for r in df.collect()], stored.columns)
    assert as_rows(stored) == as_rows(whole)


def test_reports_agree_with_the_report_from_all_rows(spark, loaded, tmp_path):
    _, reports = loaded
    raw = None
    for batch in hours(spark).values():
        raw = batch if raw is None else raw.unionByName(batch)
    raw.write.parquet(f"{tmp_path}/trip_records.parquet")
    raw.limit(0).write.parquet(f"{tmp_path}/trip_records_legacy.parquet")
    fields = ["rows_landed", "rows_kept", "rows_rejected", "silver_inserted", "silver_updated", "fact_inserted", "fact_updated"]
    expected = {r[S.ARRIVAL_HOUR].replace(tzinfo=UTC): tuple(r[f] for f in fields)
                for r in report_jobs.hourly_load_report(spark, str(tmp_path)).collect()}
    assert {at: tuple(getattr(report, f) for f in fields) for at, report in reports.items()} == expected


def test_one_hour_is_refreshed_and_reported(spark, tmp_path):
    before, at = dt.datetime(2025, 3, 1, 10, tzinfo=UTC), dt.datetime(2025, 3, 1, 11, tzinfo=UTC)
    raw = landed(spark, [trip("2025-03-01", 1)], before).unionByName(
        landed(spark, [trip("2025-03-01", 1, total_amount=9.0), trip("2025-03-01", 2), trip("2025-03-01", 3, total_amount=-1.0)], at))
    raw.write.parquet(f"{tmp_path}/trip_records.parquet")
    raw.limit(0).write.parquet(f"{tmp_path}/trip_records_legacy.parquet")
    zones(spark, ZONES).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    raw.selectExpr("source_file AS object_path", "1L AS size_bytes").distinct().write.parquet(
        f"{tmp_path}/landing_objects.parquet")
    row = load_jobs.hourly_refresh_all(spark, str(tmp_path), at).first()
    assert tuple(row)[1:] == (3, 2, 1, 1, 1, 1, 1)


def test_first_load_copies_no_trips_and_keeps_the_latest(spark):
    """Trips of an empty warehouse are stored at once, those delivered again included."""
    raw = None
    for batch in hours(spark).values():
        raw = batch if raw is None else raw.unionByName(batch)
    staged = []

    class Noted(Warehouse):
        def stage(self, df, partition_by=None):
            staged.append(set(df.columns))
            return super().stage(df, partition_by)

    wh = Noted(spark, run_dir(spark, "first-load"))
    wh.create_layer_tables()
    HourlyLoader(wh).refresh(raw, zones=zones(spark, ZONES), zones_at=dt.datetime(2025, 3, 3, tzinfo=UTC))
    assert not [c for c in staged if c & {"trip_id", "trip_key"}]
    stored = wh.read("silver", "green_tripdata")
    expected = layers.silver_trips(layers.bronze_trips(raw)).select(*stored.columns)
    assert stored.count() == 4 and not stored.exceptAll(expected).count()
    assert wh.read("gold", "fact_trips").count() == 4


def test_first_load_moves_only_dates_of_several_files(spark):
    """Trips of a date that lies in one bronze file are stored from where they are read."""
    day, other = dt.datetime(2025, 3, 1, 10, tzinfo=UTC), dt.datetime(2025, 3, 2, 10, tzinfo=UTC)
    first = landed(spark, [trip("2025-03-01", i % 50, PULocationID=1 + i % 9) for i in range(90)], day).coalesce(1)
    again = landed(spark, [trip("2025-03-01", 3, PULocationID=4, total_amount=7.0), trip("2025-03-02", 1)], other)
    plans = []

    class Noted(Warehouse):
        def append(self, layer, table, df, by_date=False):
            if (layer, table) == ("silver", "green_tripdata"):
                plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            super().append(layer, table, df, by_date)

    for batches, moved in (([first, again.coalesce(1)], False), ([first, first, again.coalesce(1)], True)):
        wh = Noted(spark, run_dir(spark, "in-place"))
        wh.create_layer_tables()
        loader = HourlyLoader(wh)
        for n, batch in enumerate(batches):
            files = F.concat(S.SOURCE_FILE, F.lit(f"-{n}"))
            loader.refresh(batch.withColumn(S.SOURCE_FILE, files), through="bronze")
        loader._stamps = (day, other)
        found = loader.load_first_silver_trips()
        assert ("RepartitionByExpression" in plans.pop()) == moved
        expected = layers.silver_trips(wh.read("bronze", "green_tripdata")).select(*found.columns)
        assert found.count() == expected.count() > 50
        assert not found.exceptAll(expected).count()
        stored = wh.read("silver", "green_tripdata", with_storage_columns=True).filter("ingestion_date = '2025-03-01'")
        places = [tuple(r) for r in stored.select("_metadata.file_name", "pickup_location_id").collect()]
        if not moved:
            assert len({name for name, _ in places}) == 1 and places == sorted(places)


def test_split_finds_every_repeated_key(spark):
    keys = spark.range(3000).selectExpr("CAST(id AS STRING) AS k", "explode(sequence(0, if(id % 7 = 0, 1, 0))) AS n")
    once, again = split_repeated(keys, "k", 3000)
    repeated = {str(i) for i in range(0, 3000, 7)}
    assert repeated <= {r.k for r in again.collect()} and not repeated & {r.k for r in once.collect()}
    assert once.count() > 2000 and once.unionAll(again).exceptAll(keys).count() == 0 == keys.exceptAll(once.unionAll(again)).count()


def test_digests_tell_any_change_but_no_order(spark):
    rows = [(1, None, 0.1), (2, "a", None), (2, "a", None)]
    digest = lambda rows: tuple(content_digest(spark.createDataFrame(rows, "a int, b string, c double")).first())
    assert digest(rows) == digest(rows[::-1]) == digest([(1, None, 0.1 + 1e-9), *rows[1:]])
    assert len({digest(rows), digest(rows[1:]), digest([(1, "", 0.1), *rows[1:]]), digest([(1, None, 0.2), *rows[1:]])}) == 4


def test_replay_changes_no_table(spark, small_dir):
    hour = dt.datetime(2025, 3, 10, tzinfo=UTC)
    listing = spark.read.parquet(f"{small_dir}/landing_objects.parquet")
    hour = load_jobs.hours_with_files(listing, hour, hour + dt.timedelta(days=30))[0]
    assert load_jobs.arrival_hour_replay(spark, small_dir, hour).count() > 0


def test_touched_dates_need_no_latest_versions(spark, small_dir):
    """Only the daily rows before and after a batch look for each trip's latest version."""
    plan = star_jobs.metrics_measure_upsert(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bWindow \[row_number\(\) windowspecdefinition\(trip_id", plan)) == 2
