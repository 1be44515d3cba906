"""Relational operators: anti-join inserts, top-1 per key, unions and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def new_rows_anti_join(src: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``src`` whose key is not yet in ``target`` (insert-only loads)."""
    return src.join(target.select(*keys), list(keys), "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Planned as a window with a row limit of one; Spark applies the limit
    inside each map task before the shuffle, so a key holding a large share of
    the rows costs one row per task on the wire, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


# Bits of one bitmap, as Spark's bitmap functions build them, and of all bitmaps at most (64 MB).
BITMAP_BITS = 1 << 15
MOST_BITS = 1 << 29


def _is_set(bits: str, place: Column) -> Column:
    """Whether the bit at ``place`` is set in a column of bitmaps; without a bitmap it is not."""
    place = place.cast("int")
    byte = F.conv(F.hex(F.substr(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))


def split_repeated(df: DataFrame, key: str, rows: int) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key surely occurs once, and the others.

    Only hashes of the keys are shuffled. Those that occur again set a bit each in bitmaps,
    about eight bits for each of the ``rows``, which every task gets. A key that
    shares its bit with a repeated one counts as repeated, so any number of bits is right."""
    bits = min(MOST_BITS, max(BITMAP_BITS, 1 << (8 * rows).bit_length()))
    slot = lambda h: F.pmod(h, F.lit(bits))
    again = df.groupBy(F.xxhash64(key).alias("_hash")).count().filter("count > 1")
    maps = again.select(slot(F.col("_hash")).alias("_slot")).groupBy(
        F.floor(F.col("_slot") / BITMAP_BITS).alias("_map")
    ).agg(F.bitmap_construct_agg(F.col("_slot") % BITMAP_BITS).alias("_bits"))
    at = slot(F.xxhash64(key))
    repeated = _is_set("_bits", at % BITMAP_BITS)
    marked = df.join(F.broadcast(maps), F.floor(at / BITMAP_BITS) == F.col("_map"), "left")
    return marked.filter(~repeated).select(*df.columns), marked.filter(repeated).select(*df.columns)


def without_rows(df: DataFrame, lost: DataFrame, maps: int) -> DataFrame:
    """``df`` without the rows of ``lost``. Both name a stored row by its file, ``_file``, and its
    place in it, ``_row``.

    The lost rows come as ``maps`` bitmaps at most, which every task gets if they are small
    enough together; so the rows of ``df`` stay where they are."""
    part = F.floor(F.col("_row") / BITMAP_BITS)
    bits = lost.groupBy("_file", part.alias("_map")).agg(
        F.bitmap_construct_agg(F.col("_row") % BITMAP_BITS).alias("_bits"))
    bits = F.broadcast(bits) if maps <= MOST_BITS // BITMAP_BITS else bits
    marked = df.withColumn("_map", part).join(bits, ["_file", "_map"], "left")
    return marked.filter(~_is_set("_bits", F.col("_row") % BITMAP_BITS)).select(*df.columns)


def observed_dates_union(df: DataFrame, time_cols: Sequence[str], name: str = "full_date") -> DataFrame:
    """Distinct calendar dates of any of ``time_cols``; NULL dates excluded.

    One scan: each row yields its dates through an array, then one distinct.
    """
    dates = F.explode(F.array(*[F.to_date(F.col(c)) for c in time_cols]))
    return df.select(dates.alias(name)).filter(F.col(name).isNotNull()).distinct()


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    dim_key: str,
    value: str,
    alias: str,
) -> DataFrame:
    """Left join ``df[on]`` to ``dim[dim_key]`` adding ``dim[value]`` as ``alias``.
    A miss gives NULL and keeps the row. ``dim`` must be unique on ``dim_key``.
    Columns are renamed after the join, so several lookups into the same
    dimension share one broadcast of it."""
    d = dim.select(dim_key, value).alias(alias)
    joined = df.alias("_row").join(d, F.col(f"_row.{on}") == F.col(f"{alias}.{dim_key}"), "left")
    return joined.select("_row.*", F.col(f"{alias}.{value}").alias(alias))
