"""The text and vector operators applied to the tables of a data folder.

Each function takes a session and the folder and returns one row per document,
page or vector.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    context_mixing, embedding_dedup, line_dedup, order_minhash, phrases, repeats, secret_scan,
    simhash, source_mixing, toxicity, vector_codes)
from meterlake.llm.bpe import Tokenizer
from meterlake.llm.common import documents, stored
from meterlake.llm.pieces import PieceTokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SIMHASH_WORDS = 3
# Label columns in the order in which the chain predicts them.
LABEL_CATEGORIES = ("quality", "toxic")


def page_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web pages as text without the lines that their site repeats."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"),
        line_dedup.html_text(F.col("html")).alias("text"))
    lines = F.size(F.split("text", "\n"))
    # Stored, as the operator reads the text several times and parsing costs most.
    before = stored(pages.withColumn("n_lines", lines), "page-text")
    return line_dedup.drop_boilerplate_lines(before, F.col("host")).withColumn(
        "n_dropped", F.col("n_lines") - F.when(F.col("text") == "", 0).otherwise(lines))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return (
        documents(spark, sf_dir)
        .select("doc_id", tokenizer.round_trip(F.col("text")).alias("t"))
        .select(
            "doc_id", F.size("t.ids").cast("bigint").alias("n_tokens"),
            F.sha2(F.array_join("t.ids", ","), 256).alias("ids_sha256"),
            F.sha2("t.decoded", 256).alias("decoded_sha256"))
    )


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far fingerprints follow an edit: each document against itself with its
    last quarter replaced by the start of the next document, and against the next."""
    docs = documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = order_minhash.with_fingerprint(docs, "text", "fingerprint")
    grafts = printed.join(order_minhash.previous_document(docs), "doc_id").select(
        F.col("previous_id").alias("doc_id"),
        F.left("text", F.floor(F.col("previous_chars") / 4).cast("int")).alias("graft"),
        F.col("fingerprint").alias("next_fingerprint"))
    chars = F.char_length("text")
    edited = printed.join(grafts, "doc_id").select(
        "doc_id", chars.cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.left("text", chars - F.floor(chars / 4).cast("int")), "graft").alias("edited"))
    return order_minhash.with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("fingerprint")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their near-duplicate groups."""
    groups = simhash.near_duplicates(documents(spark, sf_dir), shingle_words=SIMHASH_WORDS)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return context_mixing.score_texts(
        documents(spark, sf_dir), held_out, F.col("lang")).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in all documents, and how many of each base kind."""
    found = secret_scan.find_secrets(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within their labels."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return embedding_dedup.near_duplicates(vectors).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents without the passages that occur more than once."""
    kept = repeats.remove_repeats(documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, weight): labelled good documents count double, labelled bad ones half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
        .otherwise(1.0).alias("weight"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix to the sources' target weights takes."""
    return source_mixing.mix_sources(documents(spark, sf_dir), quality_weights(spark, sf_dir)).select(
        "doc_id", F.col("size"), "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chain's probabilities for every document, and those it calls toxic."""
    docs = documents(spark, sf_dir)
    chain = toxicity.train_on(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), LABEL_CATEGORIES)
    return toxicity.score(docs.select("doc_id", "text"), chain).select(
        "doc_id", *[F.col(f"toxicity.{c}").alias(f"p_{c}") for c in LABEL_CATEGORIES],
        (F.col("toxicity.toxic") >= toxicity.THRESHOLD).alias("toxic"))


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compressed codes of all embeddings, with their errors alone and summed over each label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    coded, codebooks = vector_codes.product_codes(vectors)
    # Stored, as it is read for the labels' sums as well.
    coded = stored(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece token counts of all documents, with digests of the ids and of the
    text they decode to."""
    tokenizer = PieceTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    return documents(spark, sf_dir).select("doc_id", tokenizer.round_trip(F.col("text")).alias("t")).select(
        "doc_id", (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def phrase_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return phrases.collocations(documents(spark, sf_dir))
