"""The zone reference file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the zone CSV with a header and inferred types, values as they
    are: no trimming, and empty strings stay empty."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
        # Spark reads an empty field as NULL; a text file has no other NULL.
        .fillna("")
    )
