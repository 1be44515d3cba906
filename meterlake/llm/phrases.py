"""Phrases of words that occur together, mined after Toivonen.

A sample of the documents proposes frequent phrases. One pass over all
documents then counts exactly the proposed phrases and their border: phrases
that were not proposed although the two shorter phrases inside them were. If a
border phrase turns out frequent, longer ones could have been missed, and a
further pass counts those that it opens up, until no pass finds a new one.

The proposed phrases go to the tasks as a bit map of bounded size. Two phrases may
share a bit; then a few more are counted, never fewer.

Most phrases of the first pass are rare. As in the algorithm of Park, Chen and Yu,
that pass first counts buckets of phrases by a short number, and then by their text
only the phrases of full buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from meterlake.llm.common import stored

MIN_COUNT = 30
MAX_WORDS = 4
# A longer phrase displaces one inside it that it accounts for to this percentage.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
# One document in so many is sampled, and a phrase proposed if the sample holds it so often.
SAMPLE_EVERY = 8
SAMPLE_COUNT = 4
# The bit map of proposed phrases has so many places for each, within these powers of two;
# it never takes more than 32 MB.
PLACES = 16
LEAST_BITS, MOST_BITS = 16, 28
# Bytes of the map that are put together by one task.
SEGMENT = 1 << 16

# Phrases are counted in runs of texts of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20

# What each byte is: part of a word, a blank, or the end of a piece.
_IN_WORD, _BLANK, _STOP = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Proposed:
    """The phrases that may be parts of longer ones, as a bit map of their hashes.

    A phrase's place is given by the first bits of its hash, so a map can grow by
    turning each bit into several and still holds all that it held.
    """

    def __init__(self, bits: np.ndarray | None = None, phrases: int = 0):
        self.bits = np.zeros(1 << (LEAST_BITS - 3), np.uint8) if bits is None else bits
        self.phrases = phrases
        self.shift = np.uint64(62 - len(self.bits).bit_length())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return self.bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128 != 0

    def with_phrases(self, phrases: DataFrame) -> tuple[Proposed, bool]:
        """This map with the phrases of ``phrases(lang, size, phrase)`` added, grown as
        needed, and whether it lacked any of them."""

        def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for (lang, _), group in frame.groupby(["lang", "size"]):
                    words = zip(*(phrase.split(" ") for phrase in group["phrase"]))
                    hashes = reduce(_longer, [_hash_words(lang, w) for w in words])
                    yield pd.DataFrame({"bucket": _bucket(hashes)})

        return self.with_buckets(phrases.select("lang", "size", "phrase").mapInPandas(buckets, "bucket int"),
                                 phrases.count())

    def with_buckets(self, buckets: DataFrame, count: int) -> tuple[Proposed, bool]:
        """This map with ``count`` phrases added, given by their ``buckets(bucket)``, and
        whether it lacked any of them."""
        total = self.phrases + count
        wanted = min(max(PLACES * total - 1, 1).bit_length(), MOST_BITS)
        bits = _grown(self.bits, max(1, (1 << wanted) // (8 * len(self.bits))))
        size = min(SEGMENT, len(bits))

        def segment(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            part = np.zeros(size, np.uint8)
            part[frame["at"].to_numpy() % size] = frame["bits"]
            return pd.DataFrame({"segment": [key[0]], "bits": [part.tobytes()]})

        place = F.shiftrightunsigned("bucket", 30 - len(bits).bit_length()).cast("bigint")
        found = (
            buckets.select(F.shiftright(place, 3).alias("at"), place.alias("place"))
            .groupBy("at").agg(F.expr("bit_or(shiftright(128, cast(place & 7 as int)))").alias("bits"))
            # The driver gets the map itself, in pieces, not a row for each of its bytes.
            .groupBy(F.floor(F.col("at") / size).alias("segment"))
            .applyInPandas(segment, "segment bigint, bits binary"))
        lacking = False
        for batch in found.toArrow().to_batches():
            for at, part in zip(batch["segment"].to_pylist(), batch["bits"]):
                new, old = np.frombuffer(part.as_buffer(), np.uint8), bits[at * size:(at + 1) * size]
                lacking |= bool((new & ~old).any())
                old |= new
        return Proposed(bits, total), lacking


def _grown(bits: np.ndarray, times: int) -> np.ndarray:
    """A copy of the map with each bit turned into ``times`` bits."""
    if times == 1:
        return bits.copy()
    grown = np.empty(len(bits) * times, np.uint8)
    step = max(1, SEGMENT // times)
    for at in range(0, len(bits), step):
        grown[at * times:(at + step) * times] = np.packbits(np.repeat(np.unpackbits(bits[at:at + step]), times))
    return grown


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """The first half of each hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _hash_words(lang: str, words: list[str]) -> np.ndarray:
    seed = xxh64_intdigest(lang)
    return np.array([xxh64_intdigest(w, seed) for w in words], np.uint64)


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase with one more word."""
    mixed = (phrase ^ phrase >> np.uint64(29)) * _MIX + word
    return mixed ^ mixed >> np.uint64(32)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, with A-Z in lower case, and a number for the piece
    of text that each stands in."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == _IN_WORD, [False]])
    first = np.zeros(len(data) + 1, bool)  # a text's first byte begins a word or piece of its own
    first[offsets - offsets[0]] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    stops = np.cumsum(first[:-1] | (kind == _STOP))
    lengths = np.concatenate([[0], np.cumsum(ends - begins)])
    values = data[kind == _IN_WORD]
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(lengths), pa.py_buffer(values))
    return words.dictionary_encode(), stops[begins]


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Counts by one short key, as most of what is shuffled are keys: the language, a
    line end, which no phrase holds, and the phrase."""
    text = pa.large_string()
    keys = pc.binary_join_element_wise(pa.scalar(lang, text), phrases.cast(text), pa.scalar("\n", text))
    return pa.RecordBatch.from_arrays([keys.cast(pa.string()), pa.array(counts, pa.int64())], ["key", "count"])


def count_phrases(lang: str, texts: pa.Array, now: Proposed, before: Proposed | None,
                  often: Proposed | None = None, named: bool = True) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that ``now`` allows and ``before`` did not, as far as ``often``
    holds them, by their text or, if not ``named``, by their bucket.

    A phrase is allowed if all shorter ones inside it are proposed. Without
    ``before``, single words are counted too, and, by text, all words as a phrase of none.
    """
    coded, piece = split_words(texts)
    words, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    if not len(code):
        return

    def rows(parts: list[np.ndarray], hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        if not named:
            return pa.RecordBatch.from_arrays([pa.array(_bucket(hashes)), pa.array(counts, pa.int64())], ["key", "count"])
        kept = np.flatnonzero(often.holds(hashes)) if often else np.arange(len(hashes))
        texts = [words.take(pa.array(part[kept])) for part in parts]
        return _rows(lang, pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string())), counts[kept])

    word_hashes = _hash_words(lang, words.to_pylist())
    if before is None:
        if named:
            yield _rows(lang, pa.array([""]), np.array([len(code)]))
        yield rows([np.arange(len(words))], word_hashes, np.bincount(code, minlength=len(words)))
    # The phrases of the current size: their words and hashes; then for each of their
    # places: the word it begins with, which phrase it is, whether longer ones may hold it
    # now, and whether they might before.
    parts, hashes = [np.arange(len(words))], word_hashes
    at, phrase = np.arange(len(code)), code
    open_now = now.holds(hashes)[phrase]
    open_before = before.holds(hashes)[phrase] if before else np.zeros(len(code), bool)
    for size in range(2, MAX_WORDS + 1):
        i = np.flatnonzero((at[1:] == at[:-1] + 1) & open_now[1:] & open_now[:-1])
        i = i[piece[at[i]] == piece[at[i] + size - 1]]
        counted_before = open_before[i] & open_before[i + 1]
        at = at[i]
        pairs, phrase, counts = np.unique(
            phrase[i] * len(words) + code[at + size - 1], return_inverse=True, return_counts=True)
        shorter, last = pairs // len(words), pairs % len(words)
        parts = [*(part[shorter] for part in parts), last]
        hashes = _longer(hashes[shorter], word_hashes[last])
        new = np.zeros(len(pairs), bool)
        new[phrase[~counted_before]] = True
        yield rows([part[new] for part in parts], hashes[new], counts[new])
        open_now = now.holds(hashes)[phrase]
        open_before = counted_before & before.holds(hashes)[phrase] if before else counted_before


def _runs(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``RUN_BYTES``; a longer text is a slice of its own."""
    run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // RUN_BYTES
    starts = [*np.flatnonzero(np.diff(run, prepend=-1)), len(texts)]
    for a, b in zip(starts, starts[1:]):
        yield texts.slice(a, b - a)


def _frequent(docs: DataFrame, min_count: int, now: Proposed, before: Proposed | None) -> DataFrame:
    """(lang, size, phrase, count) of what ``count_phrases`` finds often enough in all
    documents, written to the shared folder."""

    def counted(key_type: str, *how) -> tuple[DataFrame, Broadcast]:
        maps = docs.sparkSession.sparkContext.broadcast((now, before, *how))

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique().to_pylist():
                    texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    for run in _runs(texts):
                        yield from count_phrases(lang, run, *maps.value)

        rows = docs.mapInArrow(each, f"key {key_type}, count bigint")
        return rows.groupBy("key").agg(F.sum("count").alias("count")), maps

    often = None
    if before is None:
        total, maps = counted("int", None, False)
        full = stored(total.where(F.col("count") >= min_count).select(F.col("key").alias("bucket")), "buckets")
        maps.destroy()
        often, _ = Proposed().with_buckets(full, full.count())
    total, maps = counted("string", often)
    often_enough = total.where((F.col("count") >= min_count) | F.endswith("key", F.lit("\n")))
    phrase = F.substring_index("key", "\n", -1)
    found = stored(often_enough.select(
        F.left("key", F.char_length("key") - F.char_length(phrase) - 1).alias("lang"),
        F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("size"),
        phrase.alias("phrase"), "count"), "phrases")
    maps.destroy()
    return found


def frequent_phrases(docs: DataFrame, min_count: int, proposed: Proposed) -> tuple[DataFrame, Proposed]:
    """(lang, size, phrase, count) of every phrase in ``docs(lang, text)`` that occurs
    ``min_count`` times, starting from the proposed ones, and the final map.

    The last pass is the one whose frequent phrases had all been proposed. The
    phrase of size 0 counts all words.
    """
    found, before, lacking = None, None, True
    while lacking:
        new = _frequent(docs, min_count, proposed, before)
        found = new if found is None else found.unionByName(new)
        before = proposed
        proposed, lacking = proposed.with_phrases(new.where(F.col("size").between(1, MAX_WORDS - 1)))
    return found, proposed


def collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language whose
    words belong together most.

    Words are split at blanks and tabs and phrases end at punctuation and line
    ends; A-Z count as lower case. A phrase of 2 to 4 words that occurs ``a`` >=
    30 times is cut where its parts, occurring ``l`` and ``r`` times, explain it
    best; the score is 2,000,000 a / (l + r). One that stands in a longer phrase
    in 80 of 100 cases gives way to it. ``n`` counts the language's words. A null
    language counts as ``und``, a null text as empty; repeated rows all count.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    sample = stored(rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_EVERY)) == 0), "phrase-sample")
    _, proposed = frequent_phrases(sample.select("lang", "text"), SAMPLE_COUNT, Proposed())
    found, _ = frequent_phrases(rows.select("lang", "text"), MIN_COUNT, proposed)
    return ranked(found)


def ranked(found: DataFrame) -> DataFrame:
    """Score, thin out and rank the phrases of ``found(lang, size, phrase, count)``."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    candidates = found.where("size >= 2").select("lang", "size", "phrase", F.col("count").alias("a"))

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("cut"))).withColumn(
        "rest", part(F.col("cut") + 1, F.col("size")))
    times = lambda side, name: found.where("size >= 1").select(
        "lang", F.col("phrase").alias(side), F.col("count").alias(name))
    scored = (
        cuts.join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"])
        # Decimal, as the product may pass 64 bits.
        .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )

    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    longer = candidates.where("size >= 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * ABSORBED_PERCENT
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    total = found.where("size = 0").select("lang", F.col("count").alias("n"))
    return (
        kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).join(total, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a",
                F.col("best.l").alias("l"), F.col("best.r").alias("r"), "n",
                F.col("best.score").cast("bigint").alias("score"))
    )
