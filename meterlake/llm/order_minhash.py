"""Document fingerprints by Order MinHash, in DataFrame functions only.

A text's k-mers are runs of ``K`` words. Repeats are told apart by an
occurrence number, so frequencies count. For each of ``SKETCHES`` orders the
``TUPLE`` smallest k-mers are taken, put back in text order and hashed
together. Two fingerprints agree in a place only if both texts hold the same
k-mers in the same order there: the share of agreeing places falls with the
edit distance, not just with the words in common.

The orders are rotations of one: k-mers lie on a circle by their hash, and each
order starts at its own point. One sort serves all sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlake.llm.common import free_name, let, stored

K = 3
TUPLE = 2
SKETCHES = 64
# A k-mer is a long: its hash in the upper 40 bits, its place in the text below.
PLACE_BITS = 24
PLACE_MASK = (1 << PLACE_BITS) - 1
STARTS = [-(1 << 63) + (j << 58) | PLACE_MASK for j in range(SKETCHES)]


def _packed(hashed: Column, place: Column) -> Column:
    upper = F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS)
    return upper.bitwiseOR(F.least(place.cast("bigint"), F.lit(PLACE_MASK - 1)))


def _numbered(kmers: Column) -> Column:
    """Sorted k-mers with each repeat hashed anew under its occurrence number."""
    def hash_at(i: Column) -> Column:
        return F.shiftright(F.get(kmers, i), PLACE_BITS)

    runs = F.filter(
        F.sequence(F.lit(0), F.size(kmers) - 1),
        lambda i: (i == 0) | (hash_at(i) != F.coalesce(hash_at(i - 1), F.lit(0))))
    return let(runs, lambda first: F.flatten(F.transform(first, lambda a, j: F.transform(
        F.sequence(a, F.coalesce(F.get(first, j + 1), F.size(kmers)) - 1),
        lambda i: F.when(i == a, F.get(kmers, i)).otherwise(_packed(
            F.xxhash64(hash_at(i), i - a), F.get(kmers, i).bitwiseAND(F.lit(PLACE_MASK))))))))


def _tuples(circle: Column) -> Column:
    """The hash of each sketch's tuple, from the sorted k-mers and starting points."""
    def is_start(x: Column) -> Column:
        return x.bitwiseAND(F.lit(PLACE_MASK)) == PLACE_MASK

    starts = F.filter(F.sequence(F.lit(0), F.size(circle) - 1), lambda i: is_start(F.get(circle, i)))
    kmers = F.filter(circle, lambda x: ~is_start(x))

    def sketch(ring: Column, first: Column) -> Column:
        chosen = F.array(*[F.get(ring, (first + n) % F.size(ring)) for n in range(TUPLE)])
        in_text_order = F.array_sort(F.transform(chosen, lambda x: F.struct(
            x.bitwiseAND(F.lit(PLACE_MASK)).alias("place"),
            F.shiftright(x, PLACE_BITS).alias("kmer"))))
        return let(in_text_order, lambda t: F.hash(
            *[F.get(t, F.lit(n)).getField("kmer") for n in range(TUPLE)]))

    return let(kmers, lambda ring: F.transform(starts, lambda at, j: sketch(ring, at - j)))


def with_fingerprint(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """``df`` with the fingerprint of ``text_col``, an array of ``SKETCHES`` ints.

    Equal texts have equal fingerprints. Null counts as empty; a text of fewer
    than ``K`` words is one k-mer. Columns named ``out_col`` are replaced.
    """
    words = F.transform(
        F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    kmers = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - K, F.lit(0))),
        lambda i: _packed(F.xxhash64(*[F.get(w, i + n) for n in range(K)]), i)))
    keep, step = [c for c in df.columns if c != out_col], free_name(df)
    # Each step is a column of its own, used more than once by the next, so
    # Spark computes it once per row.
    return (
        df.withColumn(step, F.sort_array(kmers))
        .select(*keep, F.sort_array(F.concat(
            _numbered(F.col(step)), F.array(*[F.lit(s) for s in STARTS]))).alias(step))
        .select(*keep, _tuples(F.col(step)).alias(out_col))
    )


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two fingerprints agree, 0 to 1."""
    same = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.filter(same, lambda s: s)) / F.lit(float(SKETCHES))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex digits, eight for each sketch."""
    return F.array_join(F.transform(
        fingerprint, lambda x: F.lower(F.lpad(F.hex(x.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def previous_document(docs: DataFrame) -> DataFrame:
    """(doc_id, previous_id, previous_chars) in the order of doc_id, in a ring.

    Ids are sorted in ranges; only the last id of each range is looked at
    across ranges. The ranges are stored, as sorting anew could cut them elsewhere.
    """
    chars = F.coalesce(F.char_length("text"), F.lit(0)).alias("chars")
    ranges = stored(
        docs.select("doc_id", chars).repartitionByRange("doc_id")
        .withColumn("range", F.spark_partition_id()), "id-ranges")
    tails = ranges.groupBy("range").agg(F.max(F.struct("doc_id", "chars")).alias("tail"))
    order = W.orderBy("range")
    last = F.last("tail").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    tails = tails.select("range", F.coalesce(F.lag("tail").over(order), last).alias("tail"))
    before = F.lag(F.struct("doc_id", "chars")).over(W.partitionBy("range").orderBy("doc_id"))
    return (
        ranges.withColumn("before", before).join(tails, "range")
        .withColumn("before", F.coalesce("before", "tail"))
        .select("doc_id", F.col("before.doc_id").alias("previous_id"),
                F.col("before.chars").alias("previous_chars"))
    )
