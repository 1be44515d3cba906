"""From raw documents to token ids: the stages of the corpus pipeline.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables. ``run`` writes every stage's result to the shared
checkpoint folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import line_dedup, simhash, source_mixing, toxicity
from meterlake.llm.bpe import Tokenizer
from meterlake.llm.common import free_name, stored
from meterlake.llm.jobs import (
    LABEL_CATEGORIES, SIMHASH_WORDS, TOKENIZER_FILE, quality_weights)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    chain = toxicity.train_on(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), labels, LABEL_CATEGORIES)
    chances = free_name(docs)
    return (
        toxicity.score(docs, chain, out_col=chances)
        .where(F.col(f"{chances}.toxic") < toxicity.THRESHOLD).drop(chances)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that a source repeats across its documents."""
    cleaned = line_dedup.drop_boilerplate_lines(docs, F.col("source"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, SIMHASH_WORDS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's word budget allows."""
    return source_mixing.take_mix(docs, quality_weights(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    trip = free_name(docs)
    encoded = docs.select("*", tokenizer.round_trip(F.col("text")).alias(trip))
    return encoded.select(
        *docs.columns, F.col(f"{trip}.ids").alias("token_ids"),
        (F.col(f"{trip}.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_to_targets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
