"""Stored layer tables: Parquet folders under one warehouse root.

Layout: ``<root>/<layer>/<table>``. Tables are written only through Spark's
writers. Plain Parquet has no MERGE, so an upsert stages the new content of the
affected partitions (a table written under the warehouse, itself inside the
session's checkpoint folder, which cuts the plan from the files it replaces)
and then overwrites exactly those partitions with dynamic partition
overwrite. This is single-writer; it does not give the atomic commits of a
table format.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schemas as S
from meterlake.operators.incremental import high_water_mark_value
from meterlake.sources.landing import hadoop_path, path_exists

# Partition column of each partitioned table, and the columns rows are
# ordered by inside a partition so Parquet row-group statistics prune them.
PARTITIONING: dict[tuple[str, str], tuple[str, tuple[str, ...]]] = {
    ("bronze", "green_tripdata"): ("ingestion_date", ()),
    ("bronze", "rejected_trips"): ("ingestion_date", ()),
    ("silver", "green_tripdata"): ("ingestion_date", ("pickup_location_id", "dropoff_location_id")),
    ("gold", "fact_trips"): ("ingestion_date", ("pickup_location_key", "dropoff_location_key")),
    ("silver", "trip_dates"): ("pickup_month", ("pickup_date",)),
    ("gold", "daily_zone_parts"): ("ingestion_month", ("ingestion_date", "full_date")),
}

# Tables loaded per landed file: a reload of a file replaces its rows.
FILE_KEYED = ("green_tripdata", "rejected_trips")

# Side tables kept beside the declared ones.
EXTRA_TABLES: dict[str, dict[str, str]] = {
    "bronze": {
        "rejected_trips": (
            "source_file STRING, arrival_hour TIMESTAMP, VendorID BIGINT, "
            "lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
            "PULocationID BIGINT, DOLocationID BIGINT, payment_type DOUBLE, "
            "total_amount DOUBLE, reason STRING"
        ),
    },
    # The ingestion dates under which a trip may be stored, found by its pickup date. Two
    # trips of one hash share their dates, which only adds a partition to read.
    "silver": {"trip_dates": "trip_hash BIGINT, pickup_date DATE, ingestion_date DATE"},
    # What each ingestion date adds to the daily zone rows.
    "gold": {
        "daily_zone_parts": (
            "ingestion_date DATE, date_key BIGINT, full_date DATE, location_key STRING, "
            "location_role STRING, total_fare_amount DOUBLE, total_tip_amount DOUBLE, "
            "total_amount DOUBLE, total_trips BIGINT, duration_total DECIMAL(34,6), "
            "duration_count BIGINT, distance_total DECIMAL(34,6), distance_count BIGINT"
        ),
    },
}


def _writer(df: DataFrame):
    """A writer of compact files: trip ids are hexadecimal text, which Zstandard halves."""
    return df.write.option("compression", "zstd")


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic")


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


class Warehouse:
    """The ten layer tables (plus a quarantine) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    # -- layout -------------------------------------------------------------

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ddl(self, layer: str, table: str) -> str:
        if table in S.LAYER_TABLES.get(layer, {}):
            return S.LAYER_TABLES[layer][table]
        return EXTRA_TABLES[layer][table]

    def storage_schema(self, layer: str, table: str) -> T.StructType:
        """Declared columns plus the storage-only ones: the landed file of each
        bronze row (for lineage and idempotent reloads) and partition columns."""
        schema = S.schema_of(self.ddl(layer, table))
        names = schema.fieldNames()
        if layer == "bronze" and table in FILE_KEYED and S.SOURCE_FILE not in names:
            schema = schema.add(S.SOURCE_FILE, T.StringType())
        part = PARTITIONING.get((layer, table))
        if part and part[0] not in schema.fieldNames():
            schema = schema.add(part[0], T.DateType())
        return schema

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def _empty(self, layer: str, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.storage_schema(layer, table))

    def _write_empty(self, layer: str, table: str) -> None:
        w = _writer(self._empty(layer, table)).mode("overwrite")
        part = PARTITIONING.get((layer, table))
        if part:
            w = w.partitionBy(part[0])
        w.parquet(self.path(layer, table))

    def create_layer_tables(self) -> DataFrame:
        """Create every declared table: bronze is replaced by an empty table,
        the others are created only if absent. Returns what was done."""
        tables = [(layer, t) for layer, ts in S.LAYER_TABLES.items() for t in ts]
        tables += [(layer, t) for layer, ts in EXTRA_TABLES.items() for t in ts]

        def create(item: tuple[str, str]) -> str:
            layer, table = item
            existed = self.exists(layer, table)
            if layer == "bronze" or not existed:
                self._write_empty(layer, table)
                return "replaced" if existed else "created"
            return "kept"

        # The writes are independent small jobs; Spark runs them side by side.
        with ThreadPoolExecutor(max_workers=8) as pool:
            actions = list(pool.map(create, tables))
        rows = []
        for (layer, table), action in zip(tables, actions):
            part = PARTITIONING.get((layer, table))
            rows.append(
                (
                    layer,
                    table,
                    self.path(layer, table),
                    action,
                    part[0] if part else None,
                    ",".join(part[1]) if part and part[1] else None,
                    len(S.schema_of(self.ddl(layer, table)).fields),
                )
            )
        schema = (
            "layer STRING, table_name STRING, location STRING, action STRING, "
            "partition_column STRING, cluster_columns STRING, column_count INT"
        )
        return self.spark.createDataFrame(rows, schema)

    # -- reads --------------------------------------------------------------

    def read(self, layer: str, table: str, with_storage_columns: bool = False) -> DataFrame:
        df = self.spark.read.schema(self.storage_schema(layer, table)).parquet(self.path(layer, table))
        if not with_storage_columns:
            df = df.select(*S.schema_of(self.ddl(layer, table)).fieldNames())
        return df

    def partition_dates(self, layer: str, table: str) -> list[dt.date]:
        """Dates of the table's partition folders, newest first, from the folder listing
        alone. A folder may hold no file."""
        fs, root = hadoop_path(self.spark, self.path(layer, table))
        prefix = f"{PARTITIONING[layer, table][0]}="
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        values = [n.removeprefix(prefix) for n in names if n.startswith(prefix)]
        return sorted((dt.date.fromisoformat(v) for v in values if v[0].isdigit()), reverse=True)

    def high_water_mark(self, layer: str, table: str, col: str, default):
        """The largest ``col`` of a table partitioned by its date, or ``default`` if it
        holds no row. Reads the newest partition that has any, no other."""
        part_col = PARTITIONING[layer, table][0]
        for date in self.partition_dates(layer, table):
            newest = self.read(layer, table).filter(F.col(part_col) == F.lit(date))
            mark = high_water_mark_value(newest, col, None)
            if mark is not None:
                return mark
        return default

    # -- writes -------------------------------------------------------------

    def require(self, layer: str, table: str) -> None:
        if not self.exists(layer, table):
            raise FileNotFoundError(f"table {layer}.{table} does not exist under {self.root}")

    def overwrite(self, layer: str, table: str, df: DataFrame) -> None:
        cols = S.schema_of(self.ddl(layer, table)).fieldNames()
        _writer(df.select(*cols)).mode("overwrite").parquet(self.path(layer, table))

    def append(self, layer: str, table: str, df: DataFrame, by_date: bool = False) -> None:
        """Append rows. ``by_date`` says that each task's rows have few dates already, as
        those read from a table partitioned by date do, so they need no shuffle."""
        self.require(layer, table)
        cols = self.storage_schema(layer, table).fieldNames()
        df = df.select(*cols)
        part = PARTITIONING.get((layer, table))
        if part:
            df = df if by_date else df.hint("rebalance", part[0])
            df = df.sortWithinPartitions(part[0], *part[1])
        w = _writer(df).mode("append")
        if part:
            w = w.partitionBy(part[0])
        w.parquet(self.path(layer, table))

    def gathered(self, rows: DataFrame, part_col: str) -> DataFrame:
        """Rows with each date in few tasks, so that a write makes few files. Landed files
        hold an hour each and mostly come so; only scattered rows are shuffled."""
        places = rows.select(F.spark_partition_id().alias("task"), part_col).distinct()
        files, tasks, dates = places.agg(
            F.count(F.lit(1)), F.count_distinct("task"), F.count_distinct(part_col)).first()
        return rows if files <= 2 * (tasks + dates) else rows.hint("rebalance", part_col)

    def append_files(self, layer: str, table: str, rows: DataFrame) -> None:
        """Append a batch of rows from landed files, each file once.

        Rows carry ``source_file`` and ``ingestion_date``. If none of the
        batch's files is stored yet (the usual case) the rows are appended.
        Otherwise (a replay, or a retry after a failure) the date partitions
        the batch touches are rewritten without the earlier rows of those
        files, plus the batch's rows, with dynamic partition overwrite; other
        files' rows in those partitions stay. Either way each landed row is
        stored once."""
        self.require(layer, table)
        cols = self.storage_schema(layer, table).fieldNames()
        part_col = PARTITIONING[(layer, table)][0]
        rows = rows.select(*cols)
        current = self.read(layer, table, with_storage_columns=True)
        files = rows.select(S.SOURCE_FILE).distinct()
        dates = rows.select(part_col).distinct()
        touched = current.join(dates, [part_col], "left_semi")
        seen = touched.join(files, [S.SOURCE_FILE], "left_semi").limit(1).count() > 0
        if not seen:
            _writer(self.gathered(rows, part_col)).mode("append").partitionBy(part_col).parquet(
                self.path(layer, table))
            return
        kept = touched.join(files, [S.SOURCE_FILE], "left_anti")
        out = kept.unionByName(rows).hint("rebalance", part_col)
        _dynamic(_writer(out).mode("overwrite")).partitionBy(part_col).parquet(self.path(layer, table))

    # -- staging ------------------------------------------------------------

    def stage(self, df: DataFrame, partition_by: str | list[str] | None = None) -> DataFrame:
        """Write ``df`` once to a new staging folder of this warehouse and read
        it back: later steps reuse the rows without recomputing them, and a
        plan over the staged rows no longer reads the tables it overwrites."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        w = _writer(df).mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        w.parquet(path)
        self._staged.append(path)
        schema = df.schema
        return self.spark.read.schema(schema).parquet(path)

    def release_staging(self) -> None:
        """Remove the staging folders this object wrote."""
        while self._staged:
            _delete(self.spark, self._staged.pop())

    # -- inserts and rewrites -------------------------------------------------

    def insert_new(self, layer: str, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows whose key the table does not hold yet (insert-only).
        Returns the inserted rows."""
        self.require(layer, table)
        current = self.read(layer, table)
        new = self.stage(rows.join(current.select(*keys), list(keys), "left_anti"))
        self.append(layer, table, new)
        return new

    def replace_whole(self, layer: str, table: str, df: DataFrame) -> None:
        """Overwrite an unpartitioned table with content computed from it."""
        self.overwrite(layer, table, self.stage(df))

    def upsert_partitions(
        self,
        layer: str,
        table: str,
        merged: Callable[[DataFrame, DataFrame], DataFrame],
        src: DataFrame,
        key: Sequence[str],
        earlier: Collection[dt.date],
    ) -> tuple[DataFrame, list[dt.date], int]:
        """Rewrite the partitions a batch touches; returns their new content, their dates
        and how many keys are new.

        The affected partitions are those of the incoming rows plus ``earlier``,
        which must include every one that holds an older version of an incoming
        key (an update can move a row to another partition). As a short list of
        values they prune the target's partitions statically. ``merged(scope,
        src)`` gives their new content. ``src`` is stored already and holds a key
        once, so it is the new content itself where those partitions hold no row.
        """
        part_col, cluster = PARTITIONING[layer, table]
        target = self.read(layer, table)
        dates = sorted({*earlier, *(r[0] for r in src.select(part_col).distinct().collect())})
        scope = target.filter(F.col(part_col).isin(dates)) if dates else target.limit(0)
        before = scope.count()  # from the files' footers alone
        if not before:
            staged = src.select(*target.columns)
            self.replace_partitions(layer, table, staged, dates, key)
            return staged, dates, staged.count()
        after = Observation()
        content = merged(scope, src).select(*target.columns)
        staged = self.stage(content.observe(after, F.count(F.lit(1)).alias("rows")))
        # Ranges over the zones and the key as well: a large date goes to
        # many tasks, and each file holds few zones.
        self.replace_partitions(layer, table, staged, dates, key)
        return staged, dates, after.get["rows"] - before

    def replace_partitions(
        self, layer: str, table: str, staged: DataFrame, dates: Collection[dt.date], key: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions ``dates`` with staged rows; one left without a row is
        emptied, so that no file of it remains."""
        part_col, cluster = PARTITIONING[layer, table]
        kept = {r[0] for r in staged.select(part_col).distinct().collect()}
        if kept:
            order = [part_col, *cluster]
            out = staged.repartitionByRange(*order, *key).sortWithinPartitions(*order)
            _dynamic(_writer(out).mode("overwrite")).partitionBy(part_col).parquet(self.path(layer, table))
        schema = self.storage_schema(layer, table)
        nothing = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part_col]))
        stored = set(self.partition_dates(layer, table)) if len(kept) < len(dates) else set()
        for date in stored & set(dates) - kept:
            # A partitioned write of no row leaves no file behind, an unpartitioned one would.
            writer = nothing.write.mode("overwrite").partitionBy(nothing.columns[0])
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
                f"{self.path(layer, table)}/{part_col}={date}")
