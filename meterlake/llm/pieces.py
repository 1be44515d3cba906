"""SentencePiece tokens for vocabularies made of merges.

Two neighbouring symbols may join if the vocabulary holds the result. All such
pairs of a word stand on an agenda; the best-scored one is joined first, the
leftmost among equals, until none is left. No piece goes beyond a word, so words
are encoded alone, and a worker encodes a word once. The agendas of all short
words that an Arrow batch brings are worked off side by side, and each of these
words is checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# How the vocabulary writes a blank.
BLANK = "▁"
# A worker forgets its words beyond this many; longer ones than LONG are not kept.
REMEMBERED_WORDS = 400_000
LONG = 64
# Texts are split into words in runs of about this many characters.
RUN = 2_000_000
# Short words are merged in groups of this many, of similar length.
GROUP = 8192
# Symbols from here on are characters that are no pieces; GONE is one that has joined its neighbour.
CHARACTER, GONE = 1 << 24, (1 << 31) - 1


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model file."""

    def __init__(self, path: str):
        self._library = library = SentencePieceProcessor(model_file=path)
        every = range(library.vocab_size())
        pieces = [library.id_to_piece(i) for i in every]
        self._bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        merged = [i for i in every if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        # A word is a run of letters or of other signs, with the blanks before it.
        letters = "".join(sorted({c for i in merged for c in pieces[i] if c.isalpha()}))
        self._words = re.compile(f"{BLANK}*(?:[{letters}]+|[^{letters}{BLANK}]+)|{BLANK}+")
        if any(not self._words.fullmatch(pieces[i]) for i in merged):
            raise ValueError("pieces that span words are not supported")
        self._number_symbols(pieces, merged)

        self._blank_first = {i for i in merged if pieces[i].startswith(BLANK)}
        texts = [p.replace(BLANK, " ").encode() for p in pieces]
        for i in every:
            if library.is_control(i):
                texts[i] = b""
            elif library.is_unknown(i):
                texts[i] = library.decode([i]).encode()
        for value, i in self._bytes.items():
            texts[i] = bytes([value])
        self._texts = pa.array(texts, pa.binary())
        self._begin, self._end = (np.uint32(i).tobytes() for i in (library.bos_id(), library.eos_id()))
        self._known: dict[str, bytes] = {}

    def _number_symbols(self, pieces: list[str], merged: list[int]) -> None:
        """Number the pieces from the best score down, so that a pair's turn is the number
        of what it makes."""
        merged.sort(key=lambda i: (-self._library.get_score(i), i))
        number = {pieces[i]: n for n, i in enumerate(merged)}
        for char in {c for i in merged for c in pieces[i]} - number.keys():
            number[char] = CHARACTER + ord(char)
        self._piece_ids = merged
        self._symbol = np.arange(CHARACTER, CHARACTER + 0x110000)
        for char, n in number.items():
            if len(char) == 1:
                self._symbol[ord(char)] = n
        self._joined = {
            number[p[:k]] << 32 | number[p[k:]]: number[p]
            for p in map(pieces.__getitem__, merged) for k in range(1, len(p))
            if p[:k] in number and p[k:] in number}
        self._pairs = np.array(sorted(self._joined), np.int64)
        self._results = np.array([self._joined[p] for p in self._pairs.tolist()], np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of symbols makes; GONE if they do not join."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._results[at], GONE)

    def _merge_words(self, words: list[str]) -> list[bytes]:
        """Token ids of words of similar length, one row of symbols each; in every
        step each word joins the best pair on its agenda."""
        width = max(map(len, words)) + 1
        symbols = np.full((len(words), width), GONE, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = self._symbol[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        symbols[np.arange(width) < sizes[:, None]] = chars
        agenda = self._join(symbols[:, :-1], symbols[:, 1:])
        rows, places = np.arange(len(words)), np.arange(width)
        while len(rows):
            best = agenda[rows].argmin(axis=1)
            made = agenda[rows, best]
            rows, best, made = (x[made != GONE] for x in (rows, best, made))
            # What stands right of the pair moves one place to the left.
            moved = places + (places > best[:, None])
            moved[:, -1] = width - 1
            line = np.take_along_axis(symbols[rows], moved, axis=1)
            line[np.arange(len(rows)), best] = made
            symbols[rows] = line
            pairs = np.take_along_axis(agenda[rows], moved[:, :-1].clip(max=width - 2), axis=1)
            every, left = np.arange(len(rows)), np.maximum(best - 1, 0)
            for at in (best, left):
                pairs[every, at] = self._join(line[every, at], line[every, at + 1])
            agenda[rows] = pairs
        return [self._packed(line) for line in symbols.tolist()]

    def _merge_long(self, word: str) -> bytes:
        """Token ids of a word of any length, by one agenda kept as a heap."""
        joined, end = self._joined, len(word)
        symbols = self._symbol[np.frombuffer(word.encode("utf-32-le"), "<u4")].tolist()
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # A pair on the agenda is the number of what it makes, then its place.
        agenda = [joined[pair] << 32 | i for i in range(end - 1)
                  if (pair := symbols[i] << 32 | symbols[i + 1]) in joined]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            made, i = best >> 32, best & 0xFFFFFFFF
            j = after[i]
            # Outdated if either symbol has joined another one since.
            if j == end or joined.get(symbols[i] << 32 | symbols[j]) != made:
                continue
            symbols[i], symbols[j] = made, GONE
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (pair := made << 32 | symbols[k]) in joined:
                    heappush(agenda, joined[pair] << 32 | i)
            if (h := before[i]) >= 0 and (pair := symbols[h] << 32 | made) in joined:
                heappush(agenda, joined[pair] << 32 | h)
        return self._packed(symbols)

    def _packed(self, symbols: list[int]) -> bytes:
        """Token ids of symbols; a character without a piece becomes its bytes."""
        ids = array("I")
        for symbol in symbols:
            if symbol < CHARACTER:
                ids.append(self._piece_ids[symbol])
            elif symbol != GONE:
                ids.extend(self._bytes.get(b, self._library.unk_id()) for b in chr(symbol - CHARACTER).encode())
        return ids.tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words, as the library has them too."""
        words.sort(key=len)
        long = bisect_right(words, LONG, key=len)
        packed = [ids for i in range(0, long, GROUP) for ids in self._merge_words(words[i:min(i + GROUP, long)])]
        packed += map(self._merge_long, words[long:])
        # The library puts a blank before a text. A word without one is checked behind
        # a sign that it cannot join.
        leads = ["" if word[0] == BLANK else "1" if word[0].isalpha() else "a" for word in words]
        texts = [lead + word.removeprefix(BLANK).replace(BLANK, " ") for lead, word in zip(leads, words)]
        skip = {lead: len(self._library.encode(lead)) for lead in set(leads)}
        for word, ids, lead, theirs in zip(words, packed, leads, self._library.encode(texts, num_threads=1)):
            if word != BLANK and ids != array("I", theirs[skip[lead]:]).tobytes():
                raise ValueError(f"the sentencepiece library encodes {word!r} in another way")
        return dict(zip(words, packed))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, four little-endian bytes each."""
        packed, first, size = [], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= RUN or i == len(texts):
                packed += self._encode_run(texts[first:i])
                first, size = i, 0
        return packed

    def _encode_run(self, texts: list[str]) -> list[bytes]:
        split = [self._words.findall(self._library.normalize(text)) for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        new = self._learn([word for word in set(chain.from_iterable(split)) if word not in known])
        known |= new
        packed = [b"".join([self._begin, *map(known.__getitem__, words), self._end]) for words in split]
        for word in new:
            if len(word) > LONG:
                del known[word]
        return packed

    def decode(self, packed: bytes) -> str:
        """The text of ids packed as ``encode`` does."""
        ids = np.frombuffer(packed, "<u4")
        pieces = self._texts.take(pa.array(ids))
        whole = pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)
        try:
            text = pc.binary_join(whole, b"")[0].as_py().decode()
        except UnicodeDecodeError:  # the library knows what stands for stray bytes
            return self._library.decode(ids.tolist())
        # The blank that the library put before the text goes again.
        first = next((i for i in ids.tolist() if not self._library.is_control(i)), None)
        return text[1:] if first in self._blank_first else text


@lru_cache(maxsize=2)
def _encoder(name: str) -> PieceEncoder:
    return PieceEncoder(SparkFiles.get(name))


class PieceTokenizer:
    """Column functions for one model file, which Spark sends to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        spark.sparkContext.addFile(path)
        self._name = path.rstrip("/").rsplit("/", 1)[-1]

    def round_trip(self, text: Column) -> Column:
        """struct<ids, decoded>: the text's token ids with begin and end, packed as
        little-endian unsigned 32-bit integers, and the text that they decode to.

        A null text counts as an empty one, which has the begin and end ids alone.
        """
        name = self._name

        @F.arrow_udf("ids binary, decoded string")
        def ids_and_text(texts: pa.Array) -> pa.Array:
            encoder = _encoder(name)
            ids = encoder.encode([t or "" for t in texts.to_pylist()])
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([encoder.decode(i) for i in ids], pa.string())],
                ["ids", "decoded"])

        return ids_and_text(text.cast("string"))
