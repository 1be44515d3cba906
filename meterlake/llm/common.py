"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import run_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it
    back, so that what follows survives lost executors without recomputing."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has, as it is longer than all of them."""
    return "_" * (max(map(len, df.columns), default=0) + 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it inside higher-order functions."""
    return F.element_at(F.transform(F.array(value), body), 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is
    the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest node it knows. Groups turn into
    stars in a number of rounds logarithmic in their diameter. Each round is
    written to the shared folder. Pairs with a null or two equal ends are
    ignored.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") > F.col("b")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(both.groupBy("a").agg(F.min("b").alias("m")), "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(
            large.join(smallest, "a")
            .select(F.explode(F.array(
                F.struct("a", F.col("m").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            )).alias("x"))
            .select("x.a", "x.b").where(F.col("a") > F.col("b")).distinct(), "links")
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
