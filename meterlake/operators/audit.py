"""Audits of landed deliveries: per-file counts, rejects, lateness, repeats
and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.functions.cleaning import lateness_band, paid_total_ok


def ingest_file_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: rows read, rows missing a time, reversed rows and the
    rows bronze keeps. One aggregation over the landed rows."""
    p, d = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    missing = p.isNull() | d.isNull()
    reversed_ = p.isNotNull() & d.isNotNull() & (d < p)
    agg = raw.groupBy(S.SOURCE_FILE).agg(
        F.min(S.ARRIVAL_HOUR).alias(S.ARRIVAL_HOUR),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(missing).alias("rows_missing_time"),
        F.count_if(reversed_).alias("rows_reversed"),
    )
    return agg.select(
        S.SOURCE_FILE,
        S.ARRIVAL_HOUR,
        F.col("rows_read").cast("long"),
        F.col("rows_missing_time").cast("long"),
        F.col("rows_reversed").cast("long"),
        (F.col("rows_read") - F.col("rows_missing_time") - F.col("rows_reversed")).cast("long").alias("rows_kept"),
    )


REJECT_COLUMNS = [
    S.SOURCE_FILE,
    S.ARRIVAL_HOUR,
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "total_amount",
]


def rejected_trip_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that never reach silver, with the first rule each breaks:
    missing_time, reversed_time, or paid_negative_or_unknown_total."""
    p, d = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    reason = (
        F.when(p.isNull() | d.isNull(), "missing_time")
        .when(d < p, "reversed_time")
        .when(~paid_total_ok("payment_type", "total_amount"), "paid_negative_or_unknown_total")
    )
    return raw.select(*REJECT_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Row counts per lateness band (arrival hour minus dropoff, read as UTC)."""
    d = F.col("lpep_dropoff_datetime")
    band = lateness_band(F.col(S.ARRIVAL_HOUR), d.cast("timestamp"))
    return (
        raw.filter(d.isNotNull())
        .groupBy(band.alias("lateness_band"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def raw_duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of landed rows identical in all 21 trip columns (NULL equal to
    NULL) holding more than one row, with copies and distinct files."""
    agg = raw.groupBy(*S.RAW_TRIP_COLUMNS).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.countDistinct(S.SOURCE_FILE).cast("long").alias("files"),
    )
    return agg.filter(F.col("copies") > 1).select(
        "VendorID",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "total_amount",
        "copies",
        "files",
    )


def trip_correction_changes(bronze: DataFrame) -> DataFrame:
    """Trips with valid deliveries under at least two stamps.

    One aggregation per trip: the earliest row is chosen by (stamp, total
    present, smallest total), the final one by (stamp, total present, largest
    total), both as struct minima and maxima, which combine map-side.
    """
    valid = bronze.filter(paid_total_ok("payment_type", "total_amount"))
    ts, total = F.col("ingestion_ts"), F.col("total_amount")
    agg = valid.groupBy("trip_id").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min(ts).alias("first_ingestion_ts"),
        F.max(ts).alias("last_ingestion_ts"),
        F.min(F.struct(ts.alias("t"), total.isNull().alias("n"), total.alias("v"))).alias("_first"),
        F.max(F.struct(ts.alias("t"), total.isNotNull().alias("n"), total.alias("v"))).alias("_last"),
    )
    return agg.filter(F.col("first_ingestion_ts") < F.col("last_ingestion_ts")).select(
        "trip_id",
        "deliveries",
        "first_ingestion_ts",
        "last_ingestion_ts",
        F.col("_first.v").alias("first_total_amount"),
        F.col("_last.v").alias("final_total_amount"),
    )


def code_value_inventory(bronze: DataFrame) -> DataFrame:
    """Observed values, NULL included, of the flag, rate code and passenger
    count, with row counts; all three from one scan and one aggregation."""
    entries = F.explode(
        F.array(
            F.struct(
                F.lit("store_and_fwd_flag").alias("column_name"),
                F.col("store_and_fwd_flag").alias("text_value"),
                F.lit(None).cast("double").alias("numeric_value"),
            ),
            F.struct(
                F.lit("RatecodeID").alias("column_name"),
                F.lit(None).cast("string").alias("text_value"),
                F.col("RatecodeID").cast("double").alias("numeric_value"),
            ),
            F.struct(
                F.lit("passenger_count").alias("column_name"),
                F.lit(None).cast("string").alias("text_value"),
                F.col("passenger_count").cast("double").alias("numeric_value"),
            ),
        )
    )
    return (
        bronze.select(entries.alias("e"))
        .groupBy("e.column_name", "e.text_value", "e.numeric_value")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def content_digest(df: DataFrame) -> DataFrame:
    """One row (row_count, digest) that any order and partitioning of the same rows gives.
    Doubles count to four places, as sums may differ beyond them."""
    values = [F.round(f.name, 4) if f.dataType.simpleString() == "double" else F.col(f.name) for f in df.schema]
    # The hash passes over NULLs, so where they are counts as well.
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(row.cast("decimal(38,0)")).alias("digest"))
