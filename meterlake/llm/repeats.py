"""Repeated passages by common-prefix intervals of an enhanced suffix array.

Any two equal stretches of ``min_bytes`` hold the same smallest hash of a short
gram. The stretches that start around one such anchor form a neighbourhood, and
equal stretches can only meet in neighbourhoods with equal anchors. So the
corpus falls into independent parts:

* neighbourhoods with the same text are repeats as a whole;
* the others with a common anchor get a suffix array in one task, whose
  common-prefix intervals give the maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import stored

MIN_BYTES = 400
GRAM = 64
# Very long texts are anchored piece by piece; a place in a piece takes 21 bits.
PIECE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
# Neighbourhoods are sorted in batches of about this many bytes.
BATCH_BYTES = 2 << 20
# Anchors with more different neighbourhoods are split into single stretches.
MOST_NEIGHBOURHOODS = 3_000

_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE + 2048)
_DOWN = _powers(_INVERSE, PIECE + 2048)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])
    found = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[: len(data) - GRAM + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of ``width`` values."""
    n = len(values)
    rows = -(-n // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1: n])


def neighbourhoods(text: bytes, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, begin, end): the stretches of ``min_bytes`` that start in one
    place after another and share their anchor lie in text[begin:end]."""
    anchors, begins, ends = [], [], []
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - min_bytes + 1), PIECE):
        piece = data[at: at + PIECE + min_bytes - 1]
        hashes = _gram_hashes(piece)
        # The first of equal grams is the anchor, so the place breaks ties.
        ranked = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        least = _window_least(ranked, min_bytes - GRAM + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors.append(hashes[(least[first] & PLACE).astype(np.int64)])
        begins.append(first + at)
        ends.append(np.concatenate([first[1:], [len(least)]]) + (at + min_bytes - 1))
    if not anchors:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(anchors), np.concatenate(begins), np.concatenate(ends)


def _repeat_classes(symbols: np.ndarray, width: int, min_bytes: int) -> list[np.ndarray]:
    """The suffixes that share ``min_bytes`` symbols with another, by what they share.

    Prefix doubling: a suffix's rank is the place of its class in suffix order,
    and a suffix that differs from all others needs no further sorting.
    """
    n = len(symbols)
    key, depth = symbols.copy(), 1
    while depth < min(4, min_bytes):
        key = key * width + np.concatenate([symbols, np.full(depth, width - 1)])[depth:]
        depth += 1

    def tied(change: np.ndarray) -> np.ndarray:
        return ~(change & np.concatenate([change[1:], [True]]))

    order = np.argsort(key, kind="stable")
    change = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(change, np.arange(n), 0))
    active = order[tied(change)]
    while depth < min_bytes and len(active):
        # The last step overlaps, to compare exactly min_bytes symbols.
        step = min(depth, min_bytes - depth)
        mine, ahead = rank[active], rank[np.minimum(active + step, n - 1)]
        by = np.lexsort((ahead, mine))
        active, mine, ahead = active[by], mine[by], ahead[by]
        index = np.arange(len(active))
        old = np.concatenate([[True], mine[1:] != mine[:-1]])
        change = old | np.concatenate([[True], ahead[1:] != ahead[:-1]])
        place = mine + index - np.maximum.accumulate(np.where(old, index, 0))
        rank[active] = np.maximum.accumulate(np.where(change, place, 0))
        active = active[tied(change)]
        depth += step
    if not len(active):
        return []
    active = active[np.lexsort((active, rank[active]))]
    cuts = np.flatnonzero(np.diff(rank[active])) + 1
    # A class whose members all follow the same symbol continues one place before.
    before = symbols[active - 1]
    first = np.concatenate([[0], cuts])
    diverse = np.minimum.reduceat(before, first) != np.maximum.reduceat(before, first)
    return [c for c, d in zip(np.split(active, cuts), diverse) if d]


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def maximal_repeats(texts: list[bytes], min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """(length, occurrences) of every maximal repeat of at least ``min_bytes`` in ``texts``.

    Occurrences are places in the texts joined with one byte after each. A
    repeat is maximal if its occurrences neither all continue alike nor all
    follow the same byte. Repeats do not cross texts.
    """
    if not texts:
        return
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    joined = b"\0".join(texts) + b"\0"
    # After each text, and at last before the first, stands a symbol that equals nothing.
    symbols = np.concatenate([np.frombuffer(joined, np.uint8).astype(np.int64), [0]])
    symbols[ends] = 256 + np.arange(len(texts))
    symbols[-1] = 256 + len(texts)
    for members in _repeat_classes(symbols, 257 + len(texts), min_bytes):
        stop = ends[np.searchsorted(ends, members)]
        tails = [joined[a:b] for a, b in zip(members, stop)]
        order = sorted(range(len(members)), key=tails.__getitem__)
        members, tails = members[order], [tails[i] for i in order]
        before = symbols[members - 1].tolist()
        shared = [_common(a, b) for a, b in zip(tails, tails[1:])] + [0]
        # Open intervals: shared length, first member, and the one symbol before
        # all members so far, or None once they differ.
        stack: list[list] = []
        for i, length in enumerate(shared):
            first, left = i, before[i]
            while stack and stack[-1][0] > length:
                depth, first, known = stack.pop()
                left = known if known == left else None
                if left is None:
                    yield depth, members[first: i + 1]
            if length and stack and stack[-1][0] == length:
                stack[-1][2] = left if stack[-1][2] == left else None
            elif length:
                stack.append([length, first, left])


def _runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    """(key, anchor, hash, length, begins) of each distinct neighbourhood of a text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for key, text in zip(part["key"], part["text"]):
                    raw, own = text.as_py(), {}
                    for anchor, a, b in zip(*(x.tolist() for x in neighbourhoods(raw, min_bytes))):
                        own.setdefault((anchor, xxhash.xxh3_64_intdigest(raw[a:b]), b - a), []).append(a)
                    rows += [(key.as_py(), *names, begins) for names, begins in own.items()]
                key, anchor, digest, length, begins = zip(*rows) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    pa.array(key, pa.int64()),
                    pa.array(np.array(anchor, np.uint64).view(np.int64)),
                    pa.array(np.array(digest, np.uint64).view(np.int64)),
                    pa.array(length, pa.int32()), pa.array(begins, pa.list_(pa.int32())),
                ], ["key", "anchor", "hash", "length", "begins"])

    return docs.mapInArrow(each, "key bigint, anchor bigint, hash bigint, length int, begins array<int>")


SPAN = "key bigint, begin int, end int"


def _spans_of(texts: list[bytes], keys: list[int], begins: list[int], min_bytes: int) -> pa.RecordBatch:
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    spans = {}
    for length, places in maximal_repeats(texts, min_bytes):
        for text, place in zip(np.searchsorted(starts, places, "right") - 1, places):
            at = (int(text), int(place - starts[text]))
            spans[at] = max(length, spans.get(at, 0))
    rows = [(keys[t], begins[t] + a, begins[t] + a + n) for (t, a), n in spans.items()]
    key, begin, end = zip(*rows) if rows else ((),) * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
        ["key", "begin", "end"])


def _sorted_repeats(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Spans of the maximal repeats among the neighbourhoods of each anchor."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, keys, begins, size, last = [], [], [], 0, None
        for batch in batches:
            for anchor, key, begin, piece in zip(*(batch[c].to_pylist() for c in (
                    "anchor", "key", "begin", "piece"))):
                if anchor != last and size > BATCH_BYTES:
                    yield _spans_of(texts, keys, begins, min_bytes)
                    texts, keys, begins, size = [], [], [], 0
                texts.append(piece)
                keys.append(key)
                begins.append(begin)
                size, last = size + len(piece), anchor
        yield _spans_of(texts, keys, begins, min_bytes)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(each, SPAN)


def _single_stretches(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Spans of the single stretches that occur twice, for anchors with too many
    neighbourhoods to sort together: equal stretches meet by their hash."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                piece, begin = batch["piece"][i].as_py(), batch["begin"][i].as_py()
                n = len(piece) - min_bytes + 1
                digests = b"".join(xxhash.xxh3_128_digest(piece[a: a + min_bytes]) for a in range(n))
                halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, batch["key"][i].as_py())),
                    pa.array(np.arange(begin, begin + n, dtype=np.int32)),
                    pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                ], ["key", "begin", "h1", "h2"])

    single = pieces.mapInArrow(each, "key bigint, begin int, h1 bigint, h2 bigint")
    twice = single.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1")
    return single.join(twice, ["h1", "h2"]).select(
        "key", "begin", (F.col("begin") + min_bytes).cast("int").alias("end"))


def repeated_spans(texts: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(key, begin, end) in bytes: spans whose union is all that lies in some
    stretch of ``min_bytes`` bytes that starts anywhere else too.

    ``texts`` has the columns key and text (binary, not null). Spans may overlap.
    """
    runs = stored(_runs(texts, min_bytes), "runs")
    common = runs.groupBy("anchor").agg(F.sum(F.size("begins")).alias("n")).where("n > 1")
    runs = stored(runs.join(common, "anchor", "left_semi"), "shared-runs")
    classes = stored(
        runs.groupBy("anchor", "hash", "length").agg(
            F.sum(F.size("begins")).alias("n"),
            F.min(F.struct("key", F.col("begins")[0].alias("begin"))).alias("at")), "run-classes")
    whole = (
        runs.join(classes.where("n > 1").select("anchor", "hash", "length"), ["anchor", "hash", "length"])
        .select("key", F.explode("begins").alias("begin"), "length")
        .select("key", "begin", (F.col("begin") + F.col("length")).alias("end"))
    )

    # A neighbourhood that occurs once may still share a part with others.
    mixed = classes.groupBy("anchor").agg(
        F.count("*").alias("different"), F.min("n").alias("least")).where("different > 1 and least = 1")
    wanted = classes.join(mixed, "anchor").groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct("anchor", "different", "at.begin", "length")).alias("runs"))
    pieces = stored(
        texts.join(wanted, "key").select("key", "text", F.explode("runs").alias("run"))
        .select("key", "run.anchor", "run.different", "run.begin",
                F.substring("text", F.col("run.begin") + 1, F.col("run.length")).alias("piece")), "pieces")
    few = F.col("different") <= MOST_NEIGHBOURHOODS
    return (
        whole.unionByName(_sorted_repeats(pieces.where(few), min_bytes))
        .unionByName(_single_stretches(pieces.where(~few), min_bytes))
    )


def remove_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte of ``text_col`` in UTF-8 that some stretch of ``min_bytes`` bytes
    covers is removed if that stretch also starts elsewhere, in the same text or
    another; all are judged on the input. ``n_spans`` counts the removed runs.
    Null counts as empty; texts shorter than ``min_bytes`` stay whole; repeated
    rows repeat each other. Existing columns of these names are replaced.
    """
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    columns = [c for c in docs.columns if c not in new]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    ).withColumn("key", F.xxhash64("row"))
    spans = repeated_spans(rows.select("key", "text"), min_bytes).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, found in zip(texts, spans):
            raw, parts, at, n = text.as_py(), [], 0, 0
            last = -1
            for begin, end in zip(*(found.values.field(f).to_pylist() for f in ("begin", "end"))):
                if begin > last:
                    parts.append(raw[at:begin])
                    n += 1
                at = last = max(last, end)
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(n)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["kept", "n_removed", "n_spans"])

    touched = rows.join(spans, "key", "left").withColumn("cut", F.when(
        F.col("spans").isNotNull(), cut("text", F.coalesce(
            "spans", F.array().cast("array<struct<begin:int,end:int>>")))))
    return touched.select(
        *[F.col(f"row.`{c}`").alias(c) for c in columns],
        F.coalesce("cut.kept", "text").alias("kept"), F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"))
