"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (three rounds of sign flips
and Hadamard transforms) and hashed to the nearest signed axis; two such hashes
make a bucket. Besides its own bucket a vector visits those of its next-best
axes. Pairs that meet are verified by their exact cosine. Hashing finds the
groups; inside a group every pair is then compared, so the links that hashing
missed there count as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import connected_components, stored

MIN_COSINE = 0.93
TABLES = 10
ROTATIONS_PER_TABLE = 2
SEED = 11
# Buckets and groups are compared in pairs of blocks of about this many vectors.
BLOCK = 512


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (length a power of two)."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
        step *= 2
    return x / np.sqrt(n)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets each row visits: in every table its own and one for each
    rotation, where the second-best axis takes the best one's place."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(SEED)
    rows, found = np.arange(len(vectors)), []
    for table in range(TABLES):
        best, second = [], []
        for _ in range(ROTATIONS_PER_TABLE):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], width))
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.abs(turned[rows[:, None], top])
            top = np.where((size[:, :1] >= size[:, 1:]), top, top[:, ::-1])
            axes = 2 * top + (turned[rows[:, None], top] < 0)
            best.append(axes[:, 0])
            second.append(axes[:, 1])
        for probe in range(-1, ROTATIONS_PER_TABLE):
            code = np.full(len(vectors), table, np.int64)
            for i in range(ROTATIONS_PER_TABLE):
                code = code * (2 * width) + (second[i] if i == probe else best[i])
            found.append(code)
    return np.stack(found, axis=1)


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_buckets(classes: DataFrame) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            codes: list = [None] * len(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                found = buckets(np.array([batch["vector"][int(i)].as_py() for i in rows]))
                for i, code in zip(rows, found):
                    codes[i] = code
            yield pa.RecordBatch.from_arrays(
                [batch["rep"], pa.array(codes, pa.list_(pa.int64()))], ["rep", "buckets"])

    return classes.select("rep", "vector").mapInArrow(each, "rep bigint, buckets array<bigint>")


def _block_pairs(members: DataFrame, group: list[str]) -> DataFrame:
    """(members, own) for each pair of blocks of each group of ``members(group, rep, copies,
    vector, size)``: the vectors, and whether the two blocks are one.

    A group larger than a block is spread over many rows, so no task holds it whole.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    return (
        members.withColumn("block", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("rep", "copies", "vector", "block")).alias("members"))
        .select("members", (F.col("low") == F.col("high")).alias("own"))
    )


def _linked(members: pa.Scalar, own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies and the matrix of links between the vectors of a pair of blocks."""
    fields = members.values
    ids = fields.field("rep").to_numpy(zero_copy_only=False)
    copies = fields.field("copies").to_numpy(zero_copy_only=False)
    block = fields.field("block").to_numpy(zero_copy_only=False)
    vectors = fields.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    near = vectors @ vectors.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    if not own:
        near &= block[:, None] != block[None, :]
    return ids, copies, near


def _forest(pairs: DataFrame) -> DataFrame:
    """(a, b) links that connect what is linked within each pair of blocks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members, own in zip(batch["members"], batch["own"]):
                ids, _, near = _linked(members, own.as_py())
                np.fill_diagonal(near, True)
                root = np.arange(len(ids))
                while True:
                    lower = np.where(near, root[None, :], len(ids)).min(axis=1)
                    lower = lower[lower]
                    if (lower == root).all():
                        break
                    root = lower
                moved = root != np.arange(len(ids))
                left.append(ids[moved])
                right.append(ids[root[moved]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return pairs.mapInArrow(each, "a bigint, b bigint")


def _link_counts(pairs: DataFrame) -> DataFrame:
    """(rep, links): how many vectors of other classes each class links with."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reps, links = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members, own in zip(batch["members"], batch["own"]):
                ids, copies, near = _linked(members, own.as_py())
                reps.append(ids)
                links.append(near @ copies)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(reps)), pa.array(np.concatenate(links))], ["rep", "links"])

    return pairs.mapInArrow(each, "rep bigint, links bigint").groupBy("rep").agg(
        F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) of each row of ``vectors``.

    Vectors link if their labels are equal and not null, their lengths are equal
    and their cosine is at least ``MIN_COSINE``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` says whether that is the row's own. A vector that is null, zero, or
    holds null or non-finite components links with nothing, nor does one with a
    null id. Equal vectors of a label form a class and are compared once.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    keys = ["label", "hash1", "hash2"]
    rows = rows.withColumn("usable", usable).withColumn("hash1", F.xxhash64("vector")).withColumn(
        "hash2", F.xxhash64(F.lit(SEED), "vector"))
    good = rows.where("usable")
    classes = stored(
        good.groupBy(*keys).agg(F.min("id").alias("rep"), F.count("*").alias("copies"),
                                F.first("vector").alias("vector")), "vectors")

    visited = stored(
        _with_buckets(classes).join(classes.select("rep", "label", F.size("vector").alias("width")), "rep")
        .select("rep", "label", "width", F.explode("buckets").alias("bucket")), "vector-buckets")
    group = ["label", "width", "bucket"]
    shared = visited.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    met = visited.join(shared, group).join(classes.select("rep", "copies", "vector"), "rep")
    components = stored(connected_components(_forest(_block_pairs(met, group))), "vector-groups")

    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    grouped = components.join(sizes, "component").withColumnRenamed("node", "rep").join(
        classes.select("rep", "copies", "vector"), "rep")
    links = _link_counts(_block_pairs(grouped, ["component"]))
    found = (
        classes.select(*keys, "rep", "copies")
        .join(components.withColumnRenamed("node", "rep"), "rep", "left").join(links, "rep", "left")
        .select(*keys, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    )
    alone = rows.where("not usable").select(
        "id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return (
        good.join(found, keys).select("id", "n_links", "component_id").unionByName(alone)
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
