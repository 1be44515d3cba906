"""Language-model scores by logistic context mixing.

A text is a sequence of words and one end. Every word is predicted bit after
bit. Several hashed contexts (the last one to six bytes, and the place in the
word) each give a prediction, and so do the counts of all training words that
begin with the same bits. A gate chosen by how many words those are and by how
many contexts were seen before picks the weights that combine them; a last table
corrects the result by what followed such predictions.

Each group of training texts (say, each language) has word counts and so a
prediction of its own. For each word of a text they are weighted by how well
they predicted the words just before; the text's own words so far add a share.

Counts, weights and corrections come from every word of every training text,
through Spark. Weights are learned in each stretch of the alphabet by itself,
each word with its own counts taken out, and then combined by how sure each
stretch is of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import stored
from meterlake.llm.simhash import LOWER

CONTEXTS = 6
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
# Counts travel in short runs of slots, so that no batch of rows grows large.
RUN = 1024
# How many bits speak for a weight or a correction as it stands before learning.
PRIOR_BITS = 100
NEWTON_STEPS = 4
# The predictions of at most so many of the most frequent words go to every task; all others are joined.
FREQUENT_WORDS = 150_000
SYMBOLS_AT_ONCE = 1 << 15
# So many words, next to each other in the alphabet, are predicted together.
CHUNK_WORDS = 50_000
# Gates tell sizes of word counts apart up to this power of two.
_SIZES = 13
# The largest groups of training texts have counts of their own, the last stands for the rest.
GROUPS = 8
# So many words back tell which group a text resembles.
MEMORY = 24
# The share of the text's own words in a prediction.
OWN_SHARE = 0.04
END = b""
WORD_END = 32

_PRIMES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1, 0xD3A2646D, 0xFD7046C5],
                   np.uint32)
_LEVELS = 33


def _spelled(words: list[bytes], skip: np.ndarray | None = None
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(word, slots, nodes, bits, depths) of all bits of the words, some thousand symbols at a time.

    ``slots`` has one row per bit and one column per context; ``nodes`` is the
    part of the byte before the bit, with a one in front; ``depths`` counts the
    word's bits before. Bytes that lie wholly in a word's first ``skip`` bits are
    left out.
    """
    if not words:
        return
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sizes = np.array([len(w) + 1 for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wanted = np.arange(len(data)) if skip is None else np.flatnonzero(place * 8 + 8 > skip[owner])
    for at in range(0, len(wanted), SYMBOLS_AT_ONCE):
        here = wanted[at: at + SYMBOLS_AT_ONCE]
        hashes, sofar = [], np.zeros(len(here), np.uint32)
        for back in range(1, 7):
            symbol = np.where(place[here] >= back, data[np.maximum(here - back, 0)], WORD_END).astype(np.uint32)
            sofar = (sofar + symbol + np.uint32(1)) * _PRIMES[back - 1]
            if back != 5:
                hashes.append(sofar ^ (sofar >> np.uint32(15)))
        hashes.append((np.minimum(place[here], 20).astype(np.uint32) + np.uint32(77)) * _PRIMES[6])
        contexts = np.stack(hashes, axis=1)
        symbols, nodes = data[here].astype(np.uint32), np.ones(len(here), np.uint32)
        slots, bits, before = [], [], []
        for shift in range(7, -1, -1):
            mixed = (contexts + nodes[:, None] * np.uint32(0x2C1B3C6D)) * np.uint32(0x297A2D39)
            slots.append(mixed >> np.uint32(32 - SLOT_BITS))
            bit = symbols >> np.uint32(shift) & np.uint32(1)
            bits.append(bit)
            before.append(nodes)
            nodes = nodes * np.uint32(2) + bit
        yield (np.tile(owner[here], 8), np.concatenate(slots).astype(np.int64),
               np.concatenate(before).astype(np.int64), np.concatenate(bits).astype(np.int64),
               np.concatenate([place[here] * 8 + i for i in range(8)]))


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log odds that counts speak for; exactly 0 only where nothing was counted."""
    odds = np.log((ones + 0.4) / (zeros + 0.4))
    return np.where((zeros + ones > 0) & (odds == 0), 1e-6, odds).astype(np.float32)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _shared_bits(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """How many first bits each word has in common with the one before; -1 for the first word."""
    shared = np.full(len(begin), -1)
    alike, at = np.arange(1, len(begin)), 0
    while len(alike):
        apart = data[begin[alike] + at] ^ data[begin[alike - 1] + at]
        end = apart > 0
        shared[alike[end]] = at * 8 + 8 - np.frexp(apart[end].astype(float))[1]
        alike, at = alike[~end], at + 1
    return shared


class WordTree:
    """How many training words of each group begin with the same bits as a word.

    ``words`` are in the order of their bytes with a blank behind. They may be a
    stretch of a longer list: ``left`` and ``right`` then hold, by number of
    bits, the counts of the words outside that begin like the first and the
    last word. ``shared`` tells how many first bits each word has in common with
    the one before.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray,
                 left: np.ndarray | None = None, right: np.ndarray | None = None):
        none = np.zeros((0, counts.shape[1]))
        self._left, self._right = none if left is None else left, none if right is None else right
        self._sums = np.concatenate([np.zeros((1, counts.shape[1])), np.cumsum(counts, axis=0, dtype=float)])
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        sizes = np.array([len(w) + 1 for w in words])
        begin = np.cumsum(sizes) - sizes
        shared = _shared_bits(data, begin)
        self.shared = np.maximum(shared, 0)
        self._at = begin * 8 + np.arange(len(words))
        self._from = np.repeat(np.arange(len(words), dtype=np.int32), sizes * 8 + 1)
        self._to = self._from + 1
        reach = np.maximum(shared, np.append(shared[1:], -1))
        some, depth = np.arange(len(words)), 0
        while len(some):
            first = shared[some] < depth
            group, starts = np.cumsum(first) - 1, np.flatnonzero(first)
            at = self._at[some] + depth
            self._from[at] = some[starts][group]
            self._to[at] = (some[np.append(starts[1:], len(some)) - 1] + 1)[group]
            depth += 1
            some = some[reach[some] >= depth]

    def counts(self, word: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """By group, the training words that share so many first bits with the word."""
        at = self._at[word] + depth
        begin, end = self._from[at], self._to[at]
        found = self._sums[end] - self._sums[begin]
        for outside, edge in ((self._left, begin == 0), (self._right, end == len(self._sums) - 1)):
            more = np.flatnonzero(edge & (depth < len(outside)))
            found[more] += outside[depth[more]]
        return found

    def alike(self, word: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word here that shares so many first bits with the word, and the one after the last."""
        at = self._at[word] + depth
        return self._from[at], self._to[at]

    def path(self, word: int, n_bytes: int) -> np.ndarray:
        """``counts`` of one word for no bit up to all of its bits, the blank's included."""
        depth = np.arange(n_bytes * 8 + 9)
        return self.counts(np.full(len(depth), word), depth)

    def steps(self, word: int, n_bytes: int) -> np.ndarray:
        """The word's path in short: a row (depth, counts) wherever it changes."""
        here = slice(self._at[word], self._at[word] + n_bytes * 8 + 9)
        depth = np.flatnonzero(np.diff(self._from[here], prepend=-1) | np.diff(self._to[here], prepend=-1))
        return np.column_stack([depth, self.counts(np.full(len(depth), word), depth)])


def _branches(words: list[bytes], tree: WordTree) -> Iterator[tuple[np.ndarray, ...]]:
    """``_spelled`` without the bits that a word shares with the one before, and by group how
    many training words begin alike up to and with the bit, and up to the bit."""
    for owner, slots, nodes, bits, depths in _spelled(words, tree.shared):
        n = len(bits) // 8
        # The bits of a byte stand one after another: where one ends, the next begins.
        before = tree.counts(np.append(owner, owner[-n:]), np.append(depths, depths[-n:] + 1))
        new = np.flatnonzero(depths >= tree.shared[owner])
        yield owner[new], slots[new], nodes[new], bits[new], depths[new], before[n:][new], before[:-n][new]


@dataclass
class Lessons:
    """What words teach, in sums: by gate, how sure the weights are and their change times
    that; by node and level, how many bits there were and how many ones."""

    certainty: np.ndarray
    change: np.ndarray
    bits: np.ndarray

    @classmethod
    def none(cls) -> Lessons:
        gates, inputs = _SIZES * 2 * (CONTEXTS + 1), CONTEXTS + 1
        return cls(np.zeros((gates, inputs, inputs)), np.zeros((gates, inputs)), np.zeros((2, 256, _LEVELS)))

    def add(self, other: Lessons) -> None:
        self.certainty += other.certainty
        self.change += other.change
        self.bits += other.bits

    def to_bytes(self) -> bytes:
        return b"".join(x.tobytes() for x in (self.certainty, self.change, self.bits))

    @classmethod
    def from_bytes(cls, data: bytes) -> Lessons:
        shapes = [x.shape for x in vars(cls.none()).values()]
        parts = np.split(np.frombuffer(data), np.cumsum([np.prod(s) for s in shapes])[:-1])
        return cls(*[part.reshape(shape) for part, shape in zip(parts, shapes)])


@dataclass
class Speller:
    """Bit predictors, their weights by gate, and the last corrections."""

    odds: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Speller:
        weights = np.full((_SIZES * 2 * (CONTEXTS + 1), CONTEXTS + 1), 0.05)
        weights[:, CONTEXTS] = 0.9
        weights[:2 * (CONTEXTS + 1)] = 0.3
        return cls(np.zeros((CONTEXTS, SLOTS), np.float32), weights.astype(np.float32),
                   np.tile(_squash(np.linspace(-8, 8, _LEVELS)), (256, 1)).astype(np.float32))

    def _combined(self, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(mixed probability, correction level)"""
        dot = np.clip(np.einsum("ij,ij->i", inputs, self.weights[gate]), -8, 8)
        return _squash(dot), np.rint((dot + 8) * ((_LEVELS - 1) / 16)).astype(np.int64)

    def mix(self, inputs: np.ndarray, nodes: np.ndarray, zeros: np.ndarray,
            ones: np.ndarray) -> tuple[np.ndarray, ...]:
        """(probability of a one, gate, all inputs)

        ``zeros`` and ``ones`` count the words that go on with either bit.
        """
        size = np.minimum(np.frexp(zeros + ones)[1], _SIZES - 1)
        gate = (size * 2 + ((zeros > 0) & (ones > 0))) * (CONTEXTS + 1) + np.count_nonzero(inputs, axis=1)
        inputs = np.concatenate([inputs, _stretch(zeros, ones)[:, None]], axis=1)
        mixed, level = self._combined(inputs, gate)
        return (mixed + self.corrections[nodes, level]) / 2, gate, inputs

    def learn(self, words: list[bytes], seen: np.ndarray, tree: WordTree, counts: np.ndarray) -> Lessons:
        """Adjust the weights to all training words of the tree, each as often as texts hold it.

        Words that begin with the same bits are one case with their number as its
        weight. After every some thousand symbols the weights take a few Newton steps.
        Bits that may go on differently in other stretches say nothing about weights
        by themselves; they are only summed up.
        """
        start, columns, got, outer = self.weights.astype(float), np.arange(CONTEXTS), Lessons.none(), Lessons.none()
        weights, prior = start.copy(), PRIOR_BITS / 4 * np.eye(CONTEXTS + 1)
        # Without a word that texts hold only once, its spelling is not counted either.
        once = seen * (seen.sum(axis=1) == 1)[:, None]
        sums = np.pad(np.cumsum(np.hstack([seen - once, once]), axis=0), ((1, 0), (0, 0)))
        for owner, slots, nodes, bits, depths, same, before in _branches(words, tree):
            first, end = tree.alike(owner, depths + 1)
            times = sums[end] - sums[first]
            first, end = tree.alike(owner, depths)
            at_edge = (first == 0) | (end == len(words))
            at, group = np.nonzero(times)
            times, own = times[at, group].astype(float), (group >= GROUPS)[:, None]
            group, bit = group % GROUPS, bits[at]
            found, one = counts[columns, slots[at]].astype(np.float32), bit[:, None]
            inputs = _stretch(np.maximum(found[..., 0] - (1 - one) * own, 0),
                              np.maximum(found[..., 1] - one * own, 0))
            # A word must be predicted from the others.
            other = (before[at, group] - same[at, group]).astype(np.float32)
            same = same[at, group].astype(np.float32) - 1
            gate, inputs = self.mix(
                inputs, nodes[at], np.where(bit, other, same), np.where(bit, same, other))[1:]
            kind = gate * 2 + at_edge[at]
            order = np.argsort(kind, kind="stable")
            cuts = np.flatnonzero(np.diff(kind[order], prepend=-1))
            for some in np.split(order, cuts[1:]) if len(order) else []:
                g, x = gate[some[0]], inputs[some].astype(float)
                if at_edge[at[some[0]]]:
                    p = _squash(x @ start[g])
                    outer.certainty[g] += (x * (times[some] * p * (1 - p))[:, None]).T @ x
                    outer.change[g] += x.T @ (times[some] * (bit[some] - p))
                    continue
                known, before_now = got.certainty[g] + prior, weights[g].copy()
                for _ in range(NEWTON_STEPS):
                    p = _squash(x @ weights[g])
                    more = (x * (times[some] * p * (1 - p))[:, None]).T @ x
                    pull = x.T @ (times[some] * (bit[some] - p)) - known @ (weights[g] - before_now)
                    weights[g] += np.clip(np.linalg.solve(known + more, pull), -0.5, 0.5)
                got.certainty[g] += more
            self.weights = weights.astype(np.float32)
            cell = nodes[at] * _LEVELS + self._combined(inputs, gate)[1]
            for k, x in enumerate((times, times * bit)):
                got.bits[k] += np.bincount(cell, x, 256 * _LEVELS).reshape(256, _LEVELS)
        got.change += np.einsum("gij,gj->gi", got.certainty + prior, weights - start)
        got.add(outer)
        return got

    def apply(self, lessons: Lessons) -> None:
        """Take over what all stretches have learned from the present weights."""
        certainty = lessons.certainty + PRIOR_BITS / 4 * np.eye(CONTEXTS + 1)
        self.weights = (self.weights + np.linalg.solve(certainty, lessons.change[..., None])[..., 0]).astype(np.float32)
        seen, ones = lessons.bits
        corrections = (ones + PRIOR_BITS * self.corrections) / (seen + PRIOR_BITS)
        self.corrections = np.clip(corrections, 1e-4, 1 - 1e-4).astype(np.float32)

    def log10(self, words: list[bytes], tree: WordTree) -> np.ndarray:
        """The log10 probability of each word of the tree, its end included, by group.

        A bit's prediction depends on the bits before it alone. So the bits that a
        word shares with the one before are not predicted again.
        """
        skip, columns = tree.shared, np.arange(CONTEXTS)
        total = np.zeros(len(words) * GROUPS)
        # Bits that later words share are also kept one by one: the stems.
        until = np.append(skip[1:], 0)
        start = np.append(0, np.cumsum(np.maximum(until - skip, 0)))
        stems = np.zeros((start[-1] + 1, GROUPS))
        for owner, slots, nodes, bits, depths, same, before in _branches(words, tree):
            inputs = self.odds[columns, slots]
            none = np.zeros(len(bits), np.float32)
            one = self.mix(inputs, nodes, none, none)[0]
            plain = np.log10(np.where(bits == 1, one, 1 - one))
            total += np.repeat(np.bincount(owner, plain, len(words)), GROUPS)
            # Groups without such words share the prediction above.
            at, group = np.nonzero(before)
            same = same[at, group].astype(np.float32)
            other = before[at, group].astype(np.float32) - same
            bit = bits[at] == 1
            one = self.mix(inputs[at], nodes[at], np.where(bit, other, same), np.where(bit, same, other))[0]
            log = np.log10(np.where(bit, one, 1 - one))
            total += np.bincount(owner[at] * GROUPS + group, log - plain[at], len(total))
            stem = depths < until[owner]
            place = start[owner] + depths - skip[owner] + 1
            stems[place[stem]] = plain[stem, None]
            stem = stem[at]
            stems[place[at[stem]], group[stem]] = log[stem]
        # What a word skipped is a stem of an earlier word, and what that one skipped.
        sums = np.cumsum(stems, axis=0)
        earlier = tree.alike(np.arange(len(words)), skip)[0]
        skipped = sums[start[earlier] + skip - skip[earlier]] - sums[start[earlier]]
        while earlier.any():
            skipped += skipped[earlier]
            earlier = earlier[earlier]
        return total.reshape(-1, GROUPS) + skipped


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().translate(LOWER).split()


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, counts): how often the training texts of each group hold each token.

    ``docs`` has the columns text, group (a number below ``GROUPS``) and
    held_out, whose tokens are listed but not counted. The end of a text is the
    empty token.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[Counter[bytes]] = [Counter() for _ in range(GROUPS)]

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([
                pa.array([t for s in seen for t in s], pa.binary()),
                pa.array(np.repeat(np.arange(GROUPS, dtype=np.int32), [len(s) for s in seen])),
                pa.array([n for s in seen for n in s.values()], pa.int64())], ["token", "group", "count"])
            for s in seen:
                s.clear()
            return batch

        for batch in batches:
            for text, group, held_out in zip(batch["text"], batch["group"].to_pylist(), batch["held_out"]):
                words = _words(text)
                if held_out.as_py():
                    seen[group].update(dict.fromkeys(words, 0))
                else:
                    seen[group].update(words)
                    seen[group][END] += 1
                if sum(map(len, seen)) > 500_000:
                    yield rows()
            yield rows()

    counted = docs.select("text", "group", "held_out").mapInArrow(
        each, "token binary, group int, count bigint")
    return counted.groupBy("token").agg(F.array(*[
        F.sum(F.when(F.col("group") == g, F.col("count")).otherwise(0)) for g in range(GROUPS)
    ]).alias("counts")).withColumn(
        "count", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x))


def _spelling_counts(stretches: DataFrame) -> np.ndarray:
    """How often each slot saw a zero and a one over all training words, summed on the cluster.

    Bits that neighbours in the alphabet share are spelled once and count for all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CONTEXTS, SLOTS * 2), np.int32)
        waiting: list[np.ndarray] = []
        times: list[np.ndarray] = []

        def add_up() -> None:
            if waiting:
                weights = np.concatenate(times)
                for c, events in enumerate(np.concatenate(waiting).T):
                    counts[c] += np.bincount(events, weights, SLOTS * 2).astype(np.int32)
                waiting.clear()
                times.clear()

        for batch in batches:
            for words, seen, tree in _trees(batch):
                known = np.append(0, np.cumsum(seen.any(axis=1)))
                for owner, slots, _, bits, depths in _spelled(words, tree.shared):
                    new = np.flatnonzero(depths >= tree.shared[owner])
                    first, end = tree.alike(owner[new], depths[new] + 1)
                    times.append(known[end] - known[first])
                    waiting.append((slots[new] * 2 + bits[new, None]).astype(np.int32))
                    if sum(map(len, waiting)) > 1_000_000:
                        add_up()
        add_up()
        runs = counts.reshape(-1, 2 * RUN)
        used = np.flatnonzero(runs.any(axis=1))
        for at in range(0, len(used), 500):
            some = used[at: at + 500]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), pa.array([runs[i].tobytes() for i in some], pa.binary())],
                ["run", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for run, counts in zip(batch["run"].to_pylist(), batch["counts"]):
                part = np.frombuffer(counts.as_buffer(), np.int32)
                sums[run] = sums[run] + part if run in sums else part.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            ["run", "counts"])

    shape = "run int, counts binary"
    total = np.zeros((CONTEXTS * SLOTS // RUN, 2 * RUN), np.int32)
    summed = stretches.mapInArrow(count, shape).repartition("run").mapInArrow(add, shape)
    for row in summed.toLocalIterator():
        total[row["run"]] = np.frombuffer(row["counts"], np.int32)
    return total.reshape(CONTEXTS, SLOTS, 2)


def _alphabetic(vocabulary: DataFrame, parts: int) -> DataFrame:
    """The words in alphabetic stretches, one or more for each of the parts, one a row: (first, last, words, counts, head, tail).

    ``head`` and ``tail`` are the steps in the paths of the first and the last
    word within the stretch.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def row() -> pa.RecordBatch:
            words = [w for b in waiting for w in b["token"].to_pylist()]
            counts = np.concatenate([b["counts"].flatten().to_numpy() for b in waiting]).reshape(-1, GROUPS)
            waiting.clear()
            tree = WordTree(words, counts)
            ends = [tree.steps(0, len(words[0])), tree.steps(len(words) - 1, len(words[-1]))]
            return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                words[0], words[-1], b" ".join(words), counts.astype(np.int64).tobytes(),
                *[e.tobytes() for e in ends])], ["first", "last", "words", "counts", "head", "tail"])

        for batch in batches:
            if len(batch):
                waiting.append(batch)
            if sum(map(len, waiting)) >= CHUNK_WORDS:
                yield row()
        if waiting:
            yield row()

    spelling = F.concat("token", F.lit(b" "))
    return stored(
        vocabulary.select("token", "counts").repartitionByRange(parts, spelling).sortWithinPartitions(spelling)
        .mapInArrow(pack, "first binary, last binary, words binary, counts binary, head binary, tail binary"),
        "alphabet")


def _with_outside(stretches: DataFrame) -> DataFrame:
    """``stretches`` with the counts of words outside that begin like their ends: left, right."""
    ends = sorted(stretches.select("first", "last", "head", "tail").collect(), key=lambda r: bytes(r[0]) + b" ")
    steps = [[np.frombuffer(r[k]).reshape(-1, GROUPS + 1) for k in ("head", "tail")] for r in ends]

    def path(steps: np.ndarray, bits: int) -> np.ndarray:
        return steps[np.searchsorted(steps[:, 0], np.arange(bits), "right") - 1, 1:]

    common = lambda a, b: int(_shared_bits(
        np.frombuffer(bytes(a) + b" " + bytes(b) + b" ", np.uint8), np.array([0, len(a) + 1]))[1])
    across = [len(r["first"]) * 8 + 8 if r["first"] == r["last"] else common(r["first"], r["last"]) for r in ends]
    outside = {}
    for side, order in ((0, range(len(ends))), (1, range(len(ends) - 1, -1, -1))):
        known, before = np.zeros((0, GROUPS)), None
        for i in order:
            if before is not None:
                # The neighbour's words, and those beyond that begin like all of the neighbour's.
                low, high = sorted((i, before))
                bits = common(ends[low]["last"], ends[high]["first"]) + 1
                beyond = known[:min(bits, across[before] + 1)]
                known = path(steps[before][1 - side], bits)
                known[:len(beyond)] += beyond
            outside[i, side] = known
            before = i
    spark = stretches.sparkSession
    return stretches.drop("last", "head", "tail").join(spark.createDataFrame(
        [(bytearray(r["first"]), bytearray(outside[i, 0].tobytes()), bytearray(outside[i, 1].tobytes()))
         for i, r in enumerate(ends)], "first binary, left binary, right binary"), "first")


def _trees(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], np.ndarray, WordTree]]:
    for row in batch.select(["words", "counts", "left", "right"]).to_pylist():
        words = row["words"].split(b" ")
        counts, left, right = (
            np.frombuffer(row[k], kind).reshape(-1, GROUPS)
            for k, kind in (("counts", np.int64), ("left", float), ("right", float)))
        yield words, counts, WordTree(words, counts, left, right)


def train_speller(stretches: DataFrame) -> Speller:
    """A model of the training words: for spelling each different word counts once,
    weights are learned on all words as often as texts hold them."""
    context = stretches.sparkSession.sparkContext
    counts = _spelling_counts(stretches)
    shared = context.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(Speller.untrained().learn(words, seen, tree, shared.value)
                      for batch in batches for words, seen, tree in _trees(batch))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(Lessons.from_bytes(x.as_py()) for batch in batches for x in batch["lessons"])

    def summed(lessons: Iterator[Lessons]) -> Iterator[pa.RecordBatch]:
        total = Lessons.none()
        for some in lessons:
            total.add(some)
        yield pa.RecordBatch.from_arrays([pa.array([total.to_bytes()], pa.binary())], ["lessons"])

    parts = stretches.mapInArrow(learn, "lessons binary").repartition(context.defaultParallelism)
    total = Lessons.none()
    for row in parts.mapInArrow(add, "lessons binary").toLocalIterator():
        total.add(Lessons.from_bytes(row["lessons"]))
    shared.destroy()
    speller = Speller.untrained()
    speller.apply(total)
    for context in range(CONTEXTS):
        speller.odds[context] = _stretch(
            counts[context, :, 0].astype(np.float32), counts[context, :, 1].astype(np.float32))
    return speller


@dataclass
class FrequentWords:
    """Log probabilities of the frequent words, and at last of all others together, by group."""

    index: dict[bytes, int]
    logs: np.ndarray
    prior: np.ndarray
    base: np.ndarray

    def predict(self, texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """For all words of the texts: number, ln probability, the groups' shares in it (a byte
        each), and what the text's own words add, relative to the groups.

        Words outside the list get numbers of their own beyond it; for them the
        probability is still to be multiplied by what the groups predict.
        """
        other = len(self.index)
        others: dict[bytes, int] = {}
        flat = [w for words in texts for w in words]
        numbers = np.fromiter(map(self.index.get, flat, repeat(-1)), np.int64, len(flat))
        for i in np.flatnonzero(numbers < 0):
            numbers[i] = others.setdefault(flat[i], other + len(others))
        sizes = np.array([len(words) for words in texts])
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(len(numbers))
        own = self.logs.take(np.minimum(numbers, other), axis=0)
        sums = np.zeros((len(own) + 1, GROUPS))
        np.cumsum(own, axis=0, dtype=float, out=sums[1:])
        trust = sums[:-1] - sums.take(np.maximum(at - MEMORY, begin), axis=0) + self.prior
        trust = np.exp((trust - trust.max(axis=1, keepdims=True)).astype(np.float32))
        trust /= np.einsum("ij->i", trust)[:, None]
        shares = np.rint(trust * 254).astype(np.uint8) + np.uint8(1)
        shares = np.pad(shares, ((0, 0), (0, 8 - GROUPS)))
        # How often the word stands in the text before.
        key = np.repeat(np.arange(len(texts)), sizes) * (other + len(others) + 1) + numbers
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        before = np.empty(len(at), np.int64)
        before[order] = at - np.maximum.accumulate(np.where(new, at, 0)) if len(at) else 0
        general = np.where(at > begin, 1 - OWN_SHARE, 1)
        mine = OWN_SHARE * before / np.maximum(at - begin, 1) / general
        parts = shares[:, :GROUPS].astype(np.float32)
        chance = np.einsum("ij,ij->i", parts, np.exp(own)) / np.einsum("ij->i", parts) + mine
        log = np.log(np.where(numbers < other, general * chance, general))
        return numbers, log, shares.view("<i8").ravel(), mine


def score_texts(docs: DataFrame, held_out: Column, group: Column | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, held_out, n_tokens, n_known, train_tokens,
    base_score, score, bits_per_byte).

    The model learns from rows where ``held_out`` is not true and scores all.
    ``group`` names the kind of a training text, such as its language; scoring
    does not look at it. A-Z are lower-cased; null and empty texts have one
    token, their end. ``score`` is the log10 probability of the text's words and
    end, ``base_score`` that of single words with add-one smoothing, ``n_known``
    counts tokens that training texts hold. Bits per byte are over the words
    with one byte after each.
    """
    spark = docs.sparkSession
    names = F.lit("") if group is None else F.coalesce(group.cast("string"), F.lit(""))
    largest = [r[0] for r in docs.groupBy(names.alias("g")).count()
               .orderBy(F.desc("count"), "g").limit(GROUPS - 1).collect()]
    place = F.array_position(F.array(*[F.lit(g) for g in largest]).cast("array<string>"), names)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"),
        F.when(place > 0, place - 1).otherwise(GROUPS - 1).cast("int").alias("group"))
    vocabulary = stored(count_tokens(rows), "tokens")
    is_word = F.col("token") != F.lit(END)
    known = vocabulary.where("count > 0")
    total, kinds, ends = known.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"),
        F.coalesce(F.sum(F.when(~is_word, F.col("count"))), F.lit(0))).first()
    log_end, log_word = np.log10((ends + 1) / (total + 2)), np.log10(1 - (ends + 1) / (total + 2))
    base_of = F.log10((F.col("count") + 1) / F.lit(float(total + kinds + 1)))

    # Words are frequent from that count on which keeps their number within the bound.
    size_class = F.floor(F.log2("count") * 8)
    least, room = 0, FREQUENT_WORDS
    for row in known.where(is_word).groupBy(size_class.alias("c")).agg(
            F.count("*").alias("n")).orderBy(F.desc("c")).toLocalIterator():
        room -= row["n"]
        if room < 0:
            least = row["c"] + 1
            break
    # Dealt evenly, as a stored table's short rows are read by few tasks.
    parts = max(spark.sparkContext.defaultParallelism, kinds // CHUNK_WORDS + 1)
    stretches = _with_outside(_alphabetic(vocabulary.where(is_word), parts)).repartition(parts)
    speller = spark.sparkContext.broadcast(train_speller(stretches))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, seen, tree in _trees(batch):
                scores = speller.value.log10(tokens, tree).astype(np.float32)
                for at in range(0, len(tokens), 10_000):
                    some = scores[at: at + 10_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(tokens[at: at + 10_000], pa.binary()), pa.array(seen[at: at + 10_000].sum(axis=1)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(some) + 1, dtype=np.int32) * GROUPS), pa.array(some.ravel()))],
                        ["token", "count", "scores"])

    predicted = stored(
        stretches.mapInArrow(predict, "token binary, count bigint, scores array<float>"), "predictions")
    is_frequent = (F.col("count") > 0) & (size_class >= least)
    top = predicted.where(is_frequent).toArrow()
    index = {t: i for i, t in enumerate(top["token"].to_pylist())}
    logs = top["scores"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS) * np.log(10)
    # The last row stands for all words outside the list, unseen ones included.
    outside = np.maximum(1 - np.exp(logs, dtype=float).sum(axis=0), 1e-6)
    sums = np.array(known.where(is_word).agg(*[
        F.coalesce(F.sum(F.col("counts")[g]), F.lit(0)) for g in range(GROUPS)]).first(), float)
    frequent = spark.sparkContext.broadcast(FrequentWords(
        index, np.vstack([logs, np.log(outside)]).astype(np.float32), np.log((sums + 1) / (sums + 1).sum()),
        np.log10((top["count"].to_numpy() + 1) / (total + kinds + 1))))
    words = predicted.where(~F.coalesce(is_frequent, F.lit(False))).select(
        "token", "scores", F.array_max("scores").cast("double").alias("best"),
        base_of.alias("w_base"), (F.col("count") > 0).cast("bigint").alias("w_known"))
    end_base = float(np.log10((ends + 1) / (total + kinds + 1)))
    end_known = int(ends > 0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, and one for each place of a word outside the list."""
        model, in_list = frequent.value, len(frequent.value.index)
        names = ["row", "id", "held_out", "token", "shares", "mine", "n_tokens", "n_known", "n_bytes",
                 "base", "score"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [_words(t) for t in part["text"]]
                numbers, log, shares, mine = model.predict(texts)
                sizes = np.array([len(t) for t in texts])
                owner = np.repeat(np.arange(len(texts)), sizes)
                listed = numbers < in_list
                add = lambda x: np.bincount(owner, x, len(texts))
                base = np.zeros(len(numbers))
                base[listed] = model.base[numbers[listed]]
                row = part["row"].to_numpy()
                sums = [
                    sizes + 1, add(listed).astype(np.int64) + end_known,
                    np.array([sum(map(len, t)) for t in texts], np.int64) + sizes + 1,
                    add(base) + end_base, add(log) / np.log(10) + sizes * log_word + log_end]
                # No word holds a blank: the row's own sums meet no token.
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["id"], part["held_out"],
                     pa.array([b" %d" % r for r in row], pa.binary()),
                     pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.float64()),
                     *[pa.array(x) for x in sums]], names)
                other = np.flatnonzero(~listed)
                if len(other):
                    flat = [w for t in texts for w in t]
                    n = len(other)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[owner[other]]), pa.nulls(n, part["id"].type), pa.nulls(n, pa.bool_()),
                         pa.array([flat[i] for i in other], pa.binary()), pa.array(shares[other]),
                         pa.array(mine[other]),
                         *[pa.nulls(n, pa.int64())] * 3, *[pa.nulls(n, pa.float64())] * 2], names)

    id_type = rows.schema["id"].dataType.simpleString()
    parts = rows.select("row", "id", "held_out", "text").mapInArrow(
        look_up, f"row bigint, id {id_type}, held_out boolean, token binary, shares bigint, mine double, "
        "n_tokens bigint, n_known bigint, n_bytes bigint, base double, score double")

    share = [F.shiftright("shares", 8 * g).bitwiseAND(F.lit(255)) for g in range(GROUPS)]
    # Relative to the best group, as a long word's probability can be below what a double holds.
    groups = sum(s * F.pow(F.lit(10.0), F.col("scores")[g] - F.col("best")) for g, s in enumerate(share)) / sum(share)
    word_score = F.when(F.col("mine") > 0, F.log10(groups * F.pow(F.lit(10.0), "best") + F.col("mine"))).otherwise(
        F.log10(groups) + F.col("best"))

    def summed(own: str, word: Column) -> Column:
        return F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(word, F.lit(0)))

    return (
        parts.join(words, "token", "left").groupBy("row").agg(
            F.max("id").alias("id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
            summed("n_known", F.col("w_known")).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            summed("base", F.col("w_base")).alias("base_score"),
            summed("score", word_score).alias("score"), F.max("n_bytes").alias("n_bytes"))
        .withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("n_bytes"))
        .drop("row", "n_bytes")
    )
