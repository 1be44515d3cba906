"""Scans of the landing area.

Trip files land in ``raw/YYYY/MM/DD/HH/NAME.parquet``, the folder naming the
UTC hour of arrival. Their physical layout differs: columns come and go, and a
count may be an int, a bigint, a double or text. Spark reads files together only
if their types agree, so files are grouped by the schema in their own footers,
each group is read with it, cast to one set of types, and all are combined by name.

Two shapes of landed data are supported:

* *landed tables*: the rows of many landed files with their ``source_file``
  and ``arrival_hour`` columns (one table per layout);
* *landing folders*: the files themselves under a landing root; the arrival hour
  comes from the file's folder.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schemas as S

# raw/YYYY/MM/DD/HH/NAME with NAME holding no '/'.
HOUR_FOLDER_FILE = r"^raw/(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]+$"
# The same, restricted to names ending exactly in '.parquet' (case-sensitive).
HOUR_FOLDER_PARQUET = r"^raw/(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]+\.parquet$"


def arrival_hour_of(path: Column, pattern: str = r"raw/(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]+$") -> Column:
    """UTC hour named by the folder of a landed object's path; NULL if it names
    none, or one that no calendar has."""
    parts = [F.regexp_extract(path, pattern, i) for i in range(1, 5)]
    ok = path.rlike(pattern)
    ts = F.try_make_timestamp(
        parts[0].cast("int"),
        parts[1].cast("int"),
        parts[2].cast("int"),
        parts[3].cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(ok, ts)


def unify_trip_layout(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Cast one layout's 21 trip columns to the unified types, adding absent
    columns as typed NULLs. Whole-number casts keep whole values unchanged; a
    value that its type cannot hold becomes NULL."""
    present = set(df.columns)
    cols = []
    for name in S.RAW_TRIP_COLUMNS:
        dtype = S.UNIFIED_TRIP_TYPES[name]
        if name in present:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *[F.col(c) for c in extra])


def landed_trips(
    layouts: Iterable[DataFrame], extra: Iterable[str] = (S.SOURCE_FILE, S.ARRIVAL_HOUR)
) -> DataFrame:
    """Union of several landed layouts under one schema, combined by name."""
    extra = list(extra)
    frames = [unify_trip_layout(df, extra) for df in layouts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_landed_tables(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read landed-trip tables (one per file layout) into the unified frame."""
    return landed_trips([spark.read.parquet(p) for p in paths])


def in_arrival_range(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows whose arrival hour lies in [start, end]; a pushed-down filter."""
    return df.filter(F.col(S.ARRIVAL_HOUR).between(F.lit(start), F.lit(end)))


def hourly_file_manifest(listing: DataFrame, hour: dt.datetime | None = None) -> DataFrame:
    """Parquet trip files per hour folder from a listing of the landing area.

    Keeps paths ``raw/YYYY/MM/DD/HH/NAME`` whose NAME ends exactly in
    ``.parquet``; zero-byte files stay, markers, checksums, unfinished uploads
    and upper-case extensions do not. With ``hour``, only that folder; an hour
    without files gives an empty frame, not an error.
    """
    path = F.col("object_path")
    out = listing.filter(path.rlike(HOUR_FOLDER_PARQUET)).select(
        arrival_hour_of(path, HOUR_FOLDER_PARQUET).alias(S.ARRIVAL_HOUR),
        path.alias("object_path"),
        F.col("size_bytes").cast("long").alias("size_bytes"),
    )
    if hour is not None:
        prefix = hour.strftime("raw/%Y/%m/%d/%H/")
        out = out.filter(F.col("object_path").startswith(prefix))
    return out


def hour_prefix(hour: dt.datetime) -> str:
    return hour.strftime("raw/%Y/%m/%d/%H/")


# ---------------------------------------------------------------------------
# Landing folders on a file system


# Rows that Spark's source of whole files gives; the content is never asked for.
FILE_LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
TRIP_FILES = "*.parquet"
FOOTER_READERS = 16


def trip_file_paths(files: DataFrame) -> list[str]:
    """Paths of the files of a listing that are not empty."""
    return [r[0] for r in files.filter(F.col("length") > 0).select("path").collect()]


def files_by_schema(spark: SparkSession, paths: Iterable[str]) -> list[tuple[T.StructType, list[str]]]:
    """Parquet files grouped by the schema in their footers."""
    # Looked up once, as a batch may have tens of thousands of small files.
    apache, conf = spark.sparkContext._jvm.org.apache, spark.sparkContext._jsc.hadoopConfiguration()
    read, at = apache.parquet.hadoop.ParquetFileReader.readFooter, apache.hadoop.fs.Path
    schema_only = apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def footer(path: str) -> str:
        return read(conf, at(path), schema_only).getFileMetaData().getSchema().toString()

    groups: dict[str, list[str]] = {}
    paths = list(paths)
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        for path, schema in zip(paths, pool.map(footer, paths)):
            groups.setdefault(schema, []).append(_plain_path(path))
    return [(spark.read.parquet(group[0]).schema, group) for group in groups.values()]


def _plain_path(path: str) -> str:
    """The path with the characters escaped that Spark would take for a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_trip_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read landed trip files, each by its own schema, into the unified frame with
    ``source_file`` and ``arrival_hour``. A missing column or a value that its type
    cannot hold gives NULL; unknown columns are ignored."""
    frames = []
    for schema, group in files_by_schema(spark, paths):
        files = spark.read.schema(schema).parquet(*group)
        rel = F.regexp_extract(F.col("_metadata.file_path"), r"(raw/\d{4}/\d{2}/\d{2}/\d{2}/[^/]+)$", 1)
        known = [c for c in files.columns if c in S.UNIFIED_TRIP_TYPES]
        frames.append(files.select(*known, rel.alias(S.SOURCE_FILE), arrival_hour_of(rel).alias(S.ARRIVAL_HOUR)))
    if not frames:
        frames = [spark.createDataFrame([], f"{S.SOURCE_FILE} STRING, {S.ARRIVAL_HOUR} TIMESTAMP")]
    return landed_trips(frames)


def read_landing_folders(
    spark: SparkSession, root: str, hours: Iterable[dt.datetime] | None = None
) -> DataFrame:
    """Read landed trip files under ``root`` into the unified frame.

    With ``hours``, only those hour folders are listed and read; folders that
    do not exist are skipped.
    """
    root = root.rstrip("/")
    folders = [f"{root}/raw/*/*/*/*"] if hours is None else [f"{root}/{hour_prefix(h)}" for h in hours]
    folders = [p for p in folders if path_exists(spark, p)]
    if not folders:
        return read_trip_files(spark, [])
    listing = spark.read.format("binaryFile").option("pathGlobFilter", TRIP_FILES).load(folders)
    return read_trip_files(spark, trip_file_paths(listing))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """(file system, path) of a location, as the session's Hadoop settings see it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path or glob matches anything, through the session's Hadoop file system."""
    fs, p = hadoop_path(spark, path)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0
