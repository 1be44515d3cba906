"""Mixing sources to target weights with weighted sampling without replacement.

Each source gets a budget of words. Its documents are put in a random order
that favours quality (Efraimidis and Spirakis: exponential keys divided by the
document's weight), complete epochs are taken first, and the rest of the budget
is filled from the front of that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlake.llm.common import WORD, free_name

# The mix holds this share of all words, and no source more than so many epochs.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# A source's order is cut into this many stretches, each summed by itself.
STRETCHES = 1024
SEED = 20


def source_targets(sources: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Targets follow the weights up to ``max_epochs`` times the source's size,
    the excess going to the others by weight. That is ``min(cap, level *
    weight)`` for one level. With sources ordered by cap per weight, the level
    is the largest of the shares left when the sources before are capped.
    """
    names = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(names) - 1) % len(weights)
    whole = W.partitionBy(F.lit(1))
    by_ratio = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, W.unboundedFollowing)
    left = F.lit(total_share) * F.sum("source_size").over(whole) - F.coalesce(
        F.sum("cap").over(before), F.lit(0.0))
    return (
        sources
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
        .drop("weight", "cap", "level")
    )


def mix_sources(docs: DataFrame, quality: DataFrame | None = None,
                weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of each row of ``docs``.

    ``size`` counts words (null text: none) and ``copies`` says how often the mix
    takes the document. ``quality(doc_id, weight)`` has one positive weight for
    each id; null, missing and other weights count as 1. The boundary document is taken if that brings the source closer to
    its target, so a source misses it by half a document at most. The order
    depends on ids and the seed alone: reruns agree, and rows with equal ids
    stand together. Rows with a null source form a source.
    """
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    # Joined after counting, so that no text is shuffled.
    sized = sized.withColumn("weight", F.lit(1.0)) if quality is None else sized.join(
        quality.select("doc_id", "weight"), "doc_id", "left")
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    sized = sized.withColumn("rank_key", F.pow(chance, 1 / weight)).drop("weight").withColumn(
        "stretch", F.floor((1 - F.col("rank_key")) * STRETCHES))

    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    targets = source_targets(
        stretches.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights, total_share, max_epochs)
    earlier = W.partitionBy("source").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    placed = (
        stretches.withColumn("words_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "s.stretch", "words_before", "source_size", "target")
    )
    within = (
        W.partitionBy("d.source", "d.stretch").orderBy(F.desc("rank_key"), "doc_id", "size")
        .rowsBetween(W.unboundedPreceding, -1)
    )
    before = F.col("words_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    epochs = F.coalesce(epochs, F.lit(1))
    rest = F.col("target") - epochs * F.col("source_size")
    return (
        sized.alias("d").join(placed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                              & (F.col("d.stretch") == F.col("p.stretch")))
        .withColumn("copies", (epochs + (before + F.col("size") / 2 < rest).cast("int")).cast("int"))
        .select("doc_id", "d.source", "size", "source_size", "target", "copies")
    )


def take_mix(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it.

    All columns are kept. Rows that share a doc_id are repeated alike.
    """
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    copies = mix_sources(docs, quality).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (
        docs.alias("d")
        .join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
        .where("c.copies > 0")
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("c.copies"))).alias(free_name(docs)))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
