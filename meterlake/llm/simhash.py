"""SimHash near-duplicates through covering locality-sensitive hashing.

A document's fingerprint has 64 bits; two documents are near-duplicates when
their fingerprints differ in at most ``RADIUS`` bits. Every bit position gets a
non-zero vector of four bits, and table v keeps the positions whose vector has
an odd overlap with v. Three positions span at most three of four dimensions,
so for any two fingerprints within the radius some v is orthogonal to all
positions where they differ: that table keeps none of them and the pair
collides. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import connected_components, stored

RADIUS = 3
DIM = RADIUS + 1
TABLES = range(1, 1 << DIM)
HASH_SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Buckets with more fingerprints are hashed again on the bits their table left free.
BUCKET_LIMIT = 512
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash over all shingles of ``shingle_words`` words, repeats included.

    A-Z are lower-cased. A text of fewer words is one shingle; one without
    words (empty, blank or null) has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    starts = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begin = [0, *starts[: len(words) - width].tolist()]
    end = (starts[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(begin, end)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(
            part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of each row; the fingerprint's 64 bits are a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array(
                [fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"id {id_type}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def covering_masks(kept: int = 0) -> list[int]:
    """The masks that cover the radius on the bits outside ``kept``; each also keeps ``kept``."""
    free = [b for b in range(64) if not kept >> b & 1]
    return [
        kept | sum(1 << b for i, b in enumerate(free)
                   if (i % len(TABLES) + 1 & v).bit_count() & 1)
        for v in TABLES
    ]


def _link_buckets(buckets: DataFrame) -> DataFrame:
    """(a, b) pairs of representatives that join the linked members of each bucket."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch["members"]:
                values = members.values
                prints = values.field("fingerprint").to_numpy(zero_copy_only=False)
                ids = values.field("rep").to_numpy(zero_copy_only=False)
                near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= RADIUS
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
                [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64())
                 for x in (left, right)], ["a", "b"])

    return buckets.mapInArrow(each, "a bigint, b bigint")


def near_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) between the representatives of distinct fingerprints whose
    connected groups are those of all pairs within the radius.

    ``classes`` has one row (fingerprint, rep) per distinct fingerprint. A
    bucket over the limit is split by covering masks on its free bits, which
    lose no pair either; after three levels about seven bits are free, so that
    no bucket can hold more than a few hundred fingerprints.
    """
    masks = {0: covering_masks()}
    keyed = classes.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks[0]])))
    links = None
    for level in range(3):
        keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(keyed.join(sizes, ["mask", "key"]), "buckets")
        last = level == 2
        small = shared if last else shared.where(F.col("size") <= BUCKET_LIMIT)
        found = _link_buckets(
            small.groupBy("mask", "key")
            .agg(F.sort_array(F.collect_list(F.struct("rep", "fingerprint"))).alias("members"))
            .select("members").distinct())
        links = found if links is None else links.unionByName(found)
        large = shared.where(F.col("size") > BUCKET_LIMIT)
        if last or large.isEmpty():
            return links
        masks = {m: covering_masks(m) for parent in masks.values() for m in parent}
        children = classes.sparkSession.createDataFrame(
            [(_signed(m), [_signed(c) for c in cs]) for m, cs in masks.items()],
            "mask bigint, finer array<bigint>")
        keyed = (
            large.join(F.broadcast(children), "mask")
            .select("fingerprint", "rep", F.explode("finer").alias("mask"))
        )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of each row of ``docs``.

    The component is the smallest id reachable over links of at most
    ``RADIUS`` differing bits, the row's own included. Ids are whole numbers.
    Rows with equal fingerprints, repeated rows among them, share a component.
    Null, empty and blank texts have fingerprint zero and link like any other.
    A null id gets its group's component, or null if no row there has an id.
    Other columns are ignored.
    """
    prints = stored(fingerprints(
        docs.withColumn(id_col, F.col(id_col).cast("bigint")), id_col, text_col, shingle_words),
        "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("rep")), "classes")
    components = connected_components(near_links(classes.where("rep is not null")))
    grouped = classes.join(components, classes.rep == components.node, "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(grouped, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group.

    All columns are kept. Of rows that repeat a doc_id and its text one stays.
    Rows without a doc_id stay.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words)
    heads = groups.where("id = component_id").select(F.col("id").alias("doc_id")).distinct()
    named = docs.where("doc_id is not null").join(heads, "doc_id", "left_semi")
    return (
        named.dropDuplicates(["doc_id", "text"])
        .unionByName(docs.where("doc_id is null"))
    )
