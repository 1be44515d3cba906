"""Incremental loads of the stored warehouse, one batch at a time.

A batch is the landed rows of one arrival hour (or one streamed micro-batch).
``HourlyLoader.refresh`` carries it through all ten tables in dependency
order: bronze zones and trips, silver zones and trips, the three dimensions,
the fact, then the daily and, after it, the monthly zone metrics. Every step
is idempotent, so replaying a batch with its original stamp changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions import cleaning, keys
from meterlake.operators import audit, incremental, metrics
from meterlake.operators.relational import BITMAP_BITS, latest_per_key, split_repeated, without_rows
from meterlake.plans import layers
from meterlake.sources.tables import Warehouse


# Bytes of a stored file that one task can sort; Spark may deal a larger one to several.
LARGE_FILE = 32 << 20


def latest_wins(scope: DataFrame, src: DataFrame, key: str) -> DataFrame:
    """Merge stored and incoming versions: the later stamp wins; on an equal
    stamp the incoming row wins, as it was chosen among every row of that
    stamp's batch read so far. So a replayed or late batch cannot undo a
    newer version."""
    both = scope.withColumn("_incoming", F.lit(0)).unionByName(
        src.select(*scope.columns).withColumn("_incoming", F.lit(1))
    )
    order = [F.col("ingestion_ts").desc(), F.col("_incoming").desc()]
    return latest_per_key(both, [key], order).drop("_incoming")


def side_by_side(*loads: Callable[[], object]) -> None:
    """Run loads of different tables at the same time; the small jobs of an hourly load
    leave most of a cluster idle."""
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        for done in [pool.submit(load) for load in loads]:
            done.result()


@dataclass
class LoadReport:
    """What one load did, counted while its tables were written. Trips of earlier hours
    that a load reads again do not count."""

    rows_landed: int = 0
    rows_kept: int = 0
    silver_inserted: int = 0
    silver_updated: int = 0
    fact_inserted: int = 0
    fact_updated: int = 0

    @property
    def rows_rejected(self) -> int:
        return self.rows_landed - self.rows_kept


class HourlyLoader:
    """Loads batches into a ``Warehouse``."""

    def __init__(self, warehouse: Warehouse, daily_floor: dt.date = S.DAILY_METRICS_FLOOR):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.daily_floor = daily_floor
        self.report = LoadReport()
        # First and last stamp of the batch that is being loaded.
        self._stamps: tuple = (None, None)

    # -- bronze -------------------------------------------------------------

    def load_bronze_zones(self, zones: DataFrame, at: dt.datetime) -> None:
        """Replace the bronze zone table with the file's rows, stamped ``at``."""
        self.wh.overwrite("bronze", "taxi_zone_lookup", layers.bronze_zones(zones, at))

    def load_bronze_trips(self, raw: DataFrame, at=None, quarantine: bool = True) -> None:
        """Append a batch's valid rows to bronze, each landed file once, and
        its rejected rows to the quarantine beside it."""
        stamp = F.lit(at).cast("timestamp") if at is not None else F.col(S.ARRIVAL_HOUR)
        rows = layers.bronze_trips(raw, at, keep=(S.SOURCE_FILE,))
        loads = [("green_tripdata", rows.withColumn("ingestion_date", F.to_date("ingestion_ts")))]
        if quarantine:
            rejected = audit.rejected_trip_rows(raw).withColumn("ingestion_date", F.to_date(stamp))
            loads.append(("rejected_trips", rejected))
        side_by_side(*[lambda t=table, r=rows: self.wh.append_files("bronze", t, r) for table, rows in loads])

    # -- silver -------------------------------------------------------------

    def load_silver_zones(self) -> DataFrame:
        zones = layers.silver_zones(self.wh.read("bronze", "taxi_zone_lookup"))
        return self.wh.insert_new("silver", "taxi_zone_lookup", zones, ["location_id"])

    def silver_source(self, bronze: DataFrame | None = None, batch: DataFrame | None = None) -> DataFrame:
        """Bronze rows stamped at or after silver's latest stamp, reduced to
        the latest valid version of each trip. ``batch(ingestion_ts)`` adds the
        stamps of a batch, which may be a late or replayed hour."""
        mark = self.wh.high_water_mark("silver", "green_tripdata", "ingestion_ts", S.EPOCH_STAMP)
        if bronze is None:
            stored = self.wh.read("bronze", "green_tripdata", with_storage_columns=True)
            # The date partition column prunes partitions older than the mark.
            bronze = stored.filter(F.col("ingestion_date") >= F.to_date(F.lit(mark)))
            if batch is not None:
                late = batch.filter(F.col("ingestion_ts") < F.lit(mark)).distinct()
                days = [r[0] for r in late.select(F.to_date("ingestion_ts")).distinct().collect()]
                if days:
                    again = stored.filter(F.col("ingestion_date").isin(days)).join(
                        late, ["ingestion_ts"], "left_semi").select(*stored.columns)
                    fresh = incremental.since_watermark(bronze, "ingestion_ts", mark)
                    return layers.silver_trips(fresh.unionByName(again))
        fresh = incremental.since_watermark(bronze, "ingestion_ts", mark)
        return layers.silver_trips(fresh)

    def load_silver_trips(self, src: DataFrame | None = None) -> DataFrame:
        """Upsert the batch's trip versions into silver; returns them."""
        # Staged once: the upsert and the dimension loads read it again.
        src, own = self._stage_trips(self.silver_source() if src is None else src)
        trips = src.select("trip_id", F.to_date("pickup_datetime").alias("pickup_date"), "ingestion_date")
        earlier = self._stored_dates(trips)
        # Noted before the trips move, so that a load which stops here misses none of them.
        self._note_dates(trips)
        _, _, inserted = self.wh.upsert_partitions(
            "silver", "green_tripdata", lambda scope, s: latest_wins(scope, s, "trip_id"), src, ["trip_id"], earlier
        )
        self.report.silver_inserted, self.report.silver_updated = inserted, own - inserted
        return src

    def load_first_silver_trips(self) -> DataFrame:
        """Fill the empty silver table from all of bronze; returns its rows.

        Only trips delivered again are shuffled, to find their outdated versions. A date that
        one bronze file holds is sorted by zone where it is read; the others are dealt out by
        date and zone, so that each file of a large date holds few zones."""
        place = ("_file", "_row")
        stored = self.wh.read("bronze", "green_tripdata", with_storage_columns=True)
        bronze = stored.filter(F.col("ingestion_date").isNotNull()).select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        # Noted before the trips are stored, so that a load which stops here misses none of them.
        self._note_dates(layers.silver_candidates(bronze).select(
            "trip_id", F.to_date("pickup_datetime").alias("pickup_date"), "ingestion_date"))
        files = bronze.groupBy("ingestion_date", "_file", "_metadata.file_size").count()
        dates = files.groupBy("ingestion_date").agg(
            F.sum("count").alias("rows"), F.sum(F.ceil(F.col("count") / BITMAP_BITS)).alias("maps"),
            ((F.count(F.lit(1)) > 1) | (F.max("file_size") > LARGE_FILE)).alias("spread")).collect()
        _, again = split_repeated(bronze, "trip_id", sum(d["rows"] for d in dates))
        latest = without_rows(bronze, layers.outdated_trips(again, place), sum(d["maps"] for d in dates))
        trips = layers.silver_candidates(latest).select(*layers.SILVER_COLUMNS)
        spread = [d["ingestion_date"] for d in dates if d["spread"]]
        if spread:
            dealt = F.col("ingestion_date").isin(spread)
            # An id that follows from the trip's other columns is made again, not shuffled.
            own_id = keys.trip_id(
                "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
            moved = trips.filter(dealt).withColumn("trip_id", F.when(F.col("trip_id") != own_id, F.col("trip_id")))
            moved = moved.repartitionByRange(
                "ingestion_date", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime")
            trips = trips.filter(~dealt).unionByName(moved.withColumn("trip_id", F.coalesce("trip_id", own_id)))
        inserted, own = self._store_first("silver", "green_tripdata", trips)
        self.report.silver_inserted, self.report.silver_updated = inserted, own - inserted
        return self.wh.read("silver", "green_tripdata")

    def _store_first(self, layer: str, table: str, trips: DataFrame) -> tuple[int, int]:
        """Store trips that come by date in an empty table; returns how many, and how many of
        them carry a stamp of the current batch."""
        seen = Observation()
        self.wh.append(layer, table, trips.observe(
            seen, F.count(F.lit(1)).alias("rows"), self._of_batch().alias("own")), by_date=True)
        return seen.get["rows"], seen.get["own"]

    def _of_batch(self) -> Column:
        return F.count_if(F.col("ingestion_ts").between(*map(F.lit, self._stamps)))

    def _stage_trips(self, trips: DataFrame) -> tuple[DataFrame, int]:
        """The staged rows, and how many of them carry a stamp of the current batch."""
        seen = Observation()
        staged = self.wh.stage(trips.observe(seen, self._of_batch().alias("own")))
        return staged, seen.get["own"]

    def _known_dates(self, trips: DataFrame) -> DataFrame | None:
        """Entries of the date index for the pickup dates of ``trips``; only the months of
        those dates are read. None if it has none of them."""
        days = [r[0] for r in trips.select("pickup_date").distinct().collect()]
        months = {day.replace(day=1) for day in days} & set(self.wh.partition_dates("silver", "trip_dates"))
        if not months:
            return None
        index = self.wh.read("silver", "trip_dates", with_storage_columns=True)
        return index.filter(F.col("pickup_month").isin(sorted(months)) & F.col("pickup_date").isin(sorted(days)))

    def _stored_dates(self, trips: DataFrame) -> list[dt.date]:
        """Ingestion dates under which versions of ``trips(trip_id, pickup_date)`` may be
        stored. A trip's id contains its pickup time, so its pickup date never changes."""
        known = self._known_dates(trips)
        if known is None:
            return []
        hashes = trips.select(F.xxhash64("trip_id").alias("trip_hash"))
        dates = known.join(hashes, ["trip_hash"], "left_semi").select("ingestion_date").distinct()
        return [r[0] for r in dates.collect()]

    def _note_dates(self, trips: DataFrame) -> None:
        """Add the trips' ingestion dates to the index, as far as it lacks them."""
        known = self._known_dates(trips)
        trips = trips.select(F.xxhash64("trip_id").alias("trip_hash"), "pickup_date", "ingestion_date")
        if known is not None:
            trips = self.wh.stage(trips.join(
                known.select("trip_hash", "ingestion_date"), ["trip_hash", "ingestion_date"], "left_anti"))
        trips = trips.withColumn("pickup_month", F.trunc("pickup_date", "month"))
        self.wh.append("silver", "trip_dates", self.wh.gathered(trips, "pickup_month"), by_date=True)

    def stored_versions(self, src: DataFrame) -> DataFrame:
        """Silver's rows of the trips of ``src``, as far as they carry one of its
        ingestion dates; only those partitions are read. A trip missing here had
        a later version already, which its own load carries to the fact."""
        days = [r[0] for r in src.select("ingestion_date").distinct().collect()]
        silver = self.wh.read("silver", "green_tripdata").filter(F.col("ingestion_date").isin(days))
        return silver.join(src.select("trip_id"), ["trip_id"], "left_semi").select(*silver.columns)

    # -- gold ---------------------------------------------------------------

    def load_dimensions(self, changed_silver: DataFrame) -> None:
        """Insert unseen dates, payment labels and zones. Feeding only the
        batch's trips gives the same rows as rescanning all of silver."""
        side_by_side(
            lambda: self.wh.insert_new("gold", "dim_dates", layers.dim_dates(changed_silver), ["date_key"]),
            lambda: self.wh.insert_new("gold", "dim_payments", layers.dim_payments(changed_silver), ["payment_type"]),
            self.load_locations,
        )

    def load_locations(self) -> None:
        """Insert silver's zones that the location dimension lacks."""
        zones = self.wh.read("silver", "taxi_zone_lookup")
        self.wh.insert_new("gold", "dim_locations", layers.dim_locations(zones), ["location_id"])

    def load_fact(self, changed_silver: DataFrame | None = None) -> DataFrame:
        """Upsert facts for silver rows stamped at or after the fact's latest
        stamp, and for the trips of ``changed_silver``; returns the changed fact
        rows."""
        locations, payments = self.wh.read("gold", "dim_locations"), self.wh.read("gold", "dim_payments")
        if not self.wh.partition_dates("gold", "fact_trips"):
            # Silver is stored by date as well, so its trips stay where they are.
            trips = layers.fact_trips(self.wh.read("silver", "green_tripdata"), locations, payments)
            inserted, own = self._store_first("gold", "fact_trips", trips)
            self.report.fact_inserted, self.report.fact_updated = inserted, own - inserted
            fact = self.wh.read("gold", "fact_trips")
            self._store_daily_parts(fact, self.wh.partition_dates("gold", "fact_trips"))
            return fact
        mark = self.wh.high_water_mark("gold", "fact_trips", "ingestion_ts", S.EPOCH_STAMP)
        # The date partition column prunes partitions older than the mark.
        recent = self.wh.read("silver", "green_tripdata").filter(F.col("ingestion_date") >= F.to_date(F.lit(mark)))
        silver = incremental.since_watermark(recent, "ingestion_ts", mark)
        if changed_silver is not None:
            before_mark = F.col("ingestion_ts") < F.lit(mark)
            late = self.stored_versions(changed_silver.filter(before_mark)).filter(before_mark)
            silver = silver.unionByName(late)
        rows, own = self._stage_trips(layers.fact_trips(silver, locations, payments))
        trips = rows.select(F.col("trip_key").alias("trip_id"), keys.date_of_key("pickup_date_key").alias("pickup_date"))
        content, dates, inserted = self.wh.upsert_partitions(
            "gold",
            "fact_trips",
            lambda scope, s: incremental.upsert_by_key(scope, s, ["trip_key"]),
            rows,
            ["trip_key"],
            self._stored_dates(trips),
        )
        self.report.fact_inserted, self.report.fact_updated = inserted, own - inserted
        self._store_daily_parts(content, dates)
        return rows

    def _store_daily_parts(self, content: DataFrame, dates: list[dt.date]) -> None:
        """Replace what the ingestion dates ``dates`` add to the daily zone rows, given the
        fact's rows of those dates."""
        parts = metrics.daily_zone_parts(content, self.daily_floor).withColumn(
            "ingestion_month", F.trunc("ingestion_date", "month"))
        if not self.wh.partition_dates("gold", "daily_zone_parts"):
            # Few months, so that the tasks of the aggregation may write them as they are.
            self.wh.append("gold", "daily_zone_parts", parts, by_date=True)
            return
        months = sorted({date.replace(day=1) for date in dates})
        stored = self.wh.read("gold", "daily_zone_parts", with_storage_columns=True).filter(
            F.col("ingestion_month").isin(months) & ~F.col("ingestion_date").isin(dates))
        staged = self.wh.stage(stored.unionByName(parts.select(*stored.columns)))
        self.wh.replace_partitions("gold", "daily_zone_parts", staged, months)

    def load_daily(self, changed_fact: DataFrame) -> DataFrame:
        """Replace the daily rows of every pickup date the changed facts touch.

        ``full_date`` is the pickup date in both roles, and a correction keeps
        its pickup time, so a date's rows depend on that date's trips alone. They
        are added up from what each ingestion date contributes; the fact itself is
        not read. Rows whose key is gone, such as a zone that was unknown, go with
        them. Returns the rows before and after."""
        dates = changed_fact.select(keys.date_of_key("pickup_date_key").alias("full_date")).distinct()
        parts = self.wh.read("gold", "daily_zone_parts").join(dates, ["full_date"], "left_semi")
        src = self.wh.stage(metrics.daily_from_parts(parts))
        current = self.wh.read("gold", "fact_zone_daily_metrics")
        before = self.wh.stage(current.join(dates, ["full_date"], "left_semi").select(*current.columns))
        kept = current.join(dates, ["full_date"], "left_anti").select(*current.columns)
        self.wh.replace_whole("gold", "fact_zone_daily_metrics", kept.unionByName(src.select(*current.columns)))
        return before.unionByName(src.select(*current.columns))

    def load_monthly(self, changed_daily: DataFrame) -> None:
        """Replace every month whose daily rows changed, from the daily table."""
        months = changed_daily.select((F.col("date_key") / 100).cast("long").alias("_ym")).distinct()
        daily = self.wh.read("gold", "fact_zone_daily_metrics")
        daily = daily.withColumn("_ym", (F.col("date_key") / 100).cast("long")).join(months, ["_ym"], "left_semi")
        src = self.wh.stage(layers.zone_monthly_metrics(daily.drop("_ym")))
        current = self.wh.read("gold", "fact_zone_monthly_metrics")
        month = (F.col("year") * 100 + F.col("month")).cast("long")
        kept = current.withColumn("_ym", month).join(months, ["_ym"], "left_anti")
        self.wh.replace_whole("gold", "fact_zone_monthly_metrics", kept.select(*current.columns).unionByName(
            src.select(*current.columns)))

    # -- whole batches --------------------------------------------------------

    STEPS = (
        "bronze",
        "silver_zones",
        "silver_trips",
        "dimensions",
        "fact",
        "daily",
        "monthly",
    )

    def refresh(
        self,
        raw: DataFrame,
        zones: DataFrame | None = None,
        zones_at: dt.datetime | None = None,
        at=None,
        through: str = "monthly",
        quarantine: bool = True,
        copy: bool = True,
    ) -> LoadReport:
        """Carry one batch through all ten tables in dependency order, or up
        to and including the step ``through``; returns what it did.

        The batch is copied first, so that its files are opened once. Without ``copy`` its
        rows are read again instead, which suits a large batch from few files."""
        self.report = LoadReport()
        try:
            self._refresh(raw, zones, zones_at, at, through, quarantine, copy)
        finally:
            self.wh.release_staging()
        return self.report

    def _refresh(self, raw, zones, zones_at, at, through, quarantine, copy) -> None:
        last = self.STEPS.index(through)
        stamp = F.lit(at).cast("timestamp") if at is not None else F.col(S.ARRIVAL_HOUR)
        kept = cleaning.valid_interval("lpep_pickup_datetime", "lpep_dropoff_datetime") & cleaning.paid_total_ok(
            "payment_type", "total_amount")
        figures = [F.count(F.lit(1)).alias("landed"), F.count_if(kept).alias("kept"),
                   F.min(stamp).alias("first"), F.max(stamp).alias("last")]
        if copy:
            observed = Observation()
            raw = self.wh.stage(raw.observe(observed, *figures))
            seen = observed.get
        else:
            seen = raw.agg(*figures).first()
        self.report.rows_landed, self.report.rows_kept = seen["landed"], seen["kept"]
        self._stamps = seen["first"], seen["last"]
        if zones is not None:
            self.load_bronze_zones(zones, zones_at or dt.datetime.now(dt.timezone.utc))
        self.load_bronze_trips(raw, at, quarantine)
        if last >= 1 and zones is not None:
            self.load_silver_zones()
        if last < 2:
            return
        if self.wh.partition_dates("silver", "green_tripdata"):
            changed = self.load_silver_trips(self.silver_source(batch=raw.select(stamp.alias("ingestion_ts"))))
        else:
            changed = self.load_first_silver_trips()
        if last >= 3:
            self.load_dimensions(changed)
        if last < 4:
            return
        changed_fact = self.load_fact(changed)
        if last < 5:
            return
        changed_daily = self.load_daily(changed_fact)
        if last >= 6:
            self.load_monthly(changed_daily)
