"""Byte-pair encoding that reuses what documents share, and decoding.

A text is cut where a rolling hash of its last bytes says so, which puts the
cuts at the same places in every copy of a passage. A worker keeps the tokens of
a chunk that it meets again and looks them up after that. Where two chunks meet, the
words around the cut are encoded again, over a widening stretch, until the
result agrees with both chunks; the outcome is exactly the encoding of the
whole text. No text is shuffled for it.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Chunks are about this long on average (a power of two).
CHUNK_BYTES = 4096
# A worker forgets its oldest shared chunks beyond this many bytes of text, and which
# chunks it has met at all beyond this many.
REMEMBERED_BYTES = 16 << 20
MET_CHUNKS = 1 << 18
# The split rule of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkEncoder:
    """Encodes texts with the byte-level BPE vocabulary of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or before.get("type") != "ByteLevel"
                or before.get("add_prefix_space") or spec.get("normalizer")):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {
            bytes(letters[c] for c in word): i
            for word, i in model["vocab"].items() if word not in special
        }
        self._bpe = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        pieces = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self._pieces = pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.binary())
        self._lengths = np.array([len(pieces.get(i, b"")) for i in range(len(self._pieces))])
        self._met: set[int] = set()
        self._known: dict[bytes, np.ndarray] = {}
        self._known_bytes = 0

    def _plain(self, text: bytes) -> np.ndarray:
        return self._bpe.encode_to_numpy(text.decode(), allowed_special="all").astype(np.int32)

    def _chunk(self, text: bytes) -> np.ndarray:
        ids = self._known.get(text)
        if ids is None:
            ids = self._plain(text)
            digest = hash(text)
            if digest not in self._met:  # most chunks never come again
                if len(self._met) >= MET_CHUNKS:
                    self._met.clear()
                self._met.add(digest)
                return ids
            self._known[text] = ids
            self._known_bytes += len(text)
            while self._known_bytes > REMEMBERED_BYTES:
                oldest = next(iter(self._known))
                del self._known[oldest]
                self._known_bytes -= len(oldest)
        return ids

    @staticmethod
    def cuts(data: np.ndarray) -> np.ndarray:
        """Where chunks begin, by a hash of the 16 bytes before; never inside a character."""
        hashes = _GEAR[data]
        for step in (1, 2, 4, 8):
            shifted = hashes.copy()
            shifted[step:] += hashes[:-step] << np.uint32(step)
            hashes = shifted
        at = np.flatnonzero(hashes[:-1] >> np.uint32(8) & np.uint32(CHUNK_BYTES - 1) == 0) + 1
        return at[(data[at] & 0xC0 != 0x80) & (at >= 16)]

    def encode(self, text: str) -> np.ndarray:
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        if len(data) < 32:
            return self._plain(raw)
        cuts = self.cuts(data)
        if not len(cuts):
            return self._chunk(raw)
        # A word ends before a blank that follows a visible ASCII character,
        # whatever stands around: the stretches encoded again begin and end there.
        after = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32) & (data[:-1] < 127)
        stops = np.concatenate([[0], np.flatnonzero(after) + 1, [len(data)]])
        bounds = [0, *cuts.tolist(), len(data)]
        chunks = [self._chunk(raw[a:b]) for a, b in zip(bounds, bounds[1:])]
        ends = [np.cumsum(self._lengths[ids]) + a for ids, a in zip(chunks, bounds)]
        parts, done = [], 0  # done: so many tokens of the current chunk are used up
        for i, cut in enumerate(cuts.tolist()):
            joint = self._repair(raw, stops, cut, bounds[i], bounds[i + 2], chunks[i:i + 2], ends[i:i + 2])
            if joint is None or joint[0] < done:
                return self._plain(raw)
            left, middle, right = joint
            parts += [chunks[i][done:left], middle]
            done = right
        return np.concatenate([*parts, chunks[-1][done:]])

    def _repair(self, raw, stops, cut, begin, end, chunks, ends):
        """(tokens of the left chunk kept, tokens across the cut, tokens of the right one dropped)

        None if the two chunks hold no stretch on whose ends they agree.
        """
        here = int(np.searchsorted(stops, cut))
        next_ = here + int(stops[here] == cut)
        for reach in (2, 4, 8, 16):
            lo, hi = here - reach, next_ + reach - 1
            if lo < 0 or hi >= len(stops) or stops[lo] < begin or stops[hi] > end:
                # The text's own ends are as good as a stop.
                lo, hi = max(lo, 0), min(hi, len(stops) - 1)
                if stops[lo] < begin or stops[hi] > end:
                    return None
            a, b = int(stops[lo]), int(stops[hi])
            left = 0 if a == begin else int(np.searchsorted(ends[0], a)) + 1
            right = int(np.searchsorted(ends[1], b)) + 1
            middle = self._plain(raw[a:b])
            # The outer words must come out as they did in their chunks.
            first = int(np.searchsorted(ends[0], stops[lo + 1])) + 1 - left
            last = right - (int(np.searchsorted(ends[1], stops[hi - 1])) + 1)
            if (
                (left == 0 or ends[0][left - 1] == a) and ends[1][right - 1] == b
                and (stops[lo + 1] > cut or (middle[:first] == chunks[0][left:left + first]).all())
                and (stops[hi - 1] < cut or last <= 0
                     or (middle[len(middle) - last:] == chunks[1][right - last:right]).all())
            ):
                return left, middle, right
        return None

    def decode(self, ids: pa.Array) -> str:
        """The text of token ids; a null or an id without a token adds nothing."""
        pieces = self._pieces.take(ids).drop_null()
        whole = pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)
        return pc.binary_join(whole, b"")[0].as_py().decode(errors="replace")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows).astype(np.int32) if rows else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


@lru_cache(maxsize=2)
def _encoder(name: str) -> ChunkEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return ChunkEncoder(f.read())


class Tokenizer:
    """Column functions for one tokenizer file, which Spark sends to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        spark.sparkContext.addFile(path)
        self._name = path.rstrip("/").rsplit("/", 1)[-1]

    def encode(self, text: Column) -> Column:
        """Token ids as an array of int; none for a null or empty text."""
        name = self._name

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            return _lists([encoder.encode(t.as_py() or "") for t in texts])

        return ids(text.cast("string"))

    def round_trip(self, text: Column) -> Column:
        """struct<ids, decoded>: the text's token ids and the text that they decode to,
        in one pass over the text; none and empty for a null or empty text."""
        name = self._name

        @F.arrow_udf("ids array<int>, decoded string")
        def ids_and_text(texts: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            rows = [encoder.encode(t.as_py() or "") for t in texts]
            return pa.StructArray.from_arrays(
                [_lists(rows), pa.array([encoder.decode(pa.array(r)) for r in rows], pa.string())],
                ["ids", "decoded"])

        return ids_and_text(text.cast("string"))

    def decode(self, token_ids: Column) -> Column:
        """The text of token ids, special tokens written out; empty for null."""
        name = self._name

        @F.arrow_udf("string")
        def text(rows: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            return pa.array([encoder.decode(r.values) if r.is_valid else ""
                             for r in rows], pa.string())

        return text(token_ids)
