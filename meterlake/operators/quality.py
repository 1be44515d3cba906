"""Data-quality checks.

Row-level checks return the offending rows; count checks return one row per
check with its violation count, zero included, computed in one aggregation
per table so each table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.cleaning import trim_unicode


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def check_counts(df: DataFrame, checks: Mapping[str, Column], name_col: str = "check_name",
                 value_col: str = "violations") -> DataFrame:
    """One row per named condition with the number of rows meeting it."""
    agg = df.agg(*[_count_if(cond).cast("long").alias(name) for name, cond in checks.items()])
    return agg.unpivot([], list(checks), name_col, value_col)


def stack_counts(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Total, non-null and null counts per column, from one scan."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = agg.unpivot(["_total"], list(cols), "column_name", "non_null")
    return long.select(
        "column_name",
        F.col("_total").cast("long").alias("total_rows"),
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("_total") - F.col("non_null")).cast("long").alias("nulls"),
    )


def not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with any of ``cols`` NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def time_order_issues(df: DataFrame, start: str, end: str, issue_col: str = "issue") -> DataFrame:
    """Rows with a missing time ('missing') or end before start ('reversed')."""
    s, e = F.col(start), F.col(end)
    issue = F.when(s.isNull() | e.isNull(), "missing").when(e < s, "reversed")
    return df.withColumn(issue_col, issue).filter(F.col(issue_col).isNotNull())


def untrimmed(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """One row per (row, column) whose non-NULL value changes when trimmed."""
    long = df.select(
        F.col(id_col),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("v"),
    ).select(id_col, "v.column_name", "v.value")
    return long.filter(F.col("value").isNotNull() & (trim_unicode("value") != F.col("value")))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen on more than one row, with ``cnt``; NULL keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1)


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values held by more than one row."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("long").alias("n"))


def unaccepted_values(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``allowed``; exact comparison."""
    c = F.col(col)
    return df.select(c.alias("value")).filter(c.isNotNull() & ~c.isin(*allowed)).distinct()


def missing_foreign_keys(fact: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row: facts with any NULL key, then per key column."""
    any_null = F.lit(False)
    for c in key_cols:
        any_null = any_null | F.col(c).isNull()
    return fact.agg(
        F.count_if(any_null).cast("long").alias("missing_any"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"missing_{c}") for c in key_cols],
    )


def orphan_keys(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Non-NULL fact keys with no dimension row."""
    d = dim.select(F.col(dim_key).alias("_dk")).distinct()
    return facts.filter(F.col(fact_key).isNotNull()).join(d, F.col(fact_key) == F.col("_dk"), "left_anti")


def schema_conformance(
    spark: SparkSession,
    table_name: str,
    df: DataFrame,
    expected: Mapping[str, str],
) -> DataFrame:
    """Per expected column: presence, physical type as read, and the number of
    non-NULL values whose conversion to the expected type fails (fractions
    truncate and do not fail). One scan of the table."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [c for c in expected if c in types]
    counts: dict[str, int | None] = {}
    if present:
        aggs = [
            F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(expected[c]).isNull()).alias(c)
            for c in present
        ]
        row = df.agg(*aggs).first()
        counts = {c: int(row[c]) for c in present}
    rows = [
        (table_name, c, expected[c], c in types, types.get(c), counts.get(c))
        for c in expected
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("present", T.BooleanType()),
            T.StructField("physical_type", T.StringType()),
            T.StructField("nonconforming", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
