"""Token digests against the tokenizer libraries, on texts made up here."""

import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterlake.llm import bpe, jobs, pieces

PARTS = ["a", "the", "ing", " ", "   ", "\n", "\t", "é", "好", "梦中", "▁", "<s>", "<0x41>", "<|endoftext|>", "'s",
         "12", "!", "==", "²", ".", "🙂", "\0", "́", "ไทย", "한국"]


def texts():
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(PARTS, n)) for n in [*rng.integers(0, 60, 400), 20_000]]
    return made + [None, "", " ", "x" * 9000, "ab " * 9000, "好梦" * 5000, "▁" * 300] + made[:20]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts())], "doc_id bigint, text string, t string").write.parquet(
        f"{path}/documents.parquet")
    return path


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_piece_digests_equal_the_library(spark, folder):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE))
    expected = []
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((i, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode())))
    assert sorted(map(tuple, jobs.piece_digests(spark, folder).collect())) == expected


def test_any_ids_decode_as_in_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE)
    library, encoder = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(path)
    rng = np.random.default_rng(6)
    for top in (300, 32_000):
        for ids in rng.integers(3, top, (500, 6)):
            assert encoder.decode(ids.astype("<u4").tobytes()) == library.decode(ids.tolist())


def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    encoder = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE))
    first = encoder.encode(["one two three four", "x" * 500])
    assert "x" * 500 not in encoder._known
    assert encoder.encode(["one two three four", "x" * 500]) == first


def test_byte_token_digests_equal_the_library(spark, folder, monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    expected = []
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), digest(",".join(map(str, ids)).encode()), digest(back.encode())))
    assert sorted(map(tuple, jobs.token_digests(spark, folder).collect())) == expected


def test_a_chunk_is_kept_from_its_second_sighting_on():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = bpe.ChunkEncoder(f.read())
    sizes = []
    for _ in range(3):
        encoder.encode("some words " * 3000)
        sizes.append(len(encoder._known))
    assert sizes[0] <= sizes[1] == sizes[2] > 0
