"""Collocations against a plain count of all phrases, on small rows made up here."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from meterlake.llm import jobs, phrases


def plain_collocations(docs, least, top):
    """The same figures from counting every phrase of one to four words in memory."""
    found, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in often.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in often.items()):
                score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                 for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(rows, key=str)


def made_up(seed=1, n=400):
    rng = np.random.default_rng(seed)
    words = ["New", "york", "city", "état", "a", "a", "b", "c\x00", "новый", "x.y", "\t", ",", "\n", "é!"]
    docs = [(" ".join(rng.choice(words, rng.integers(0, 60))), ["en", "fr", None, "und"][i % 4]) for i in range(n)]
    return docs + [(None, "en"), ("", None), (" . , ", "de"), ("a " * 3000, "en")] + docs[:50]


def test_collocations_equal_a_plain_count(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "TOP", 20)
    docs = made_up()
    table = spark.createDataFrame([(i, *d, "own") for i, d in enumerate(docs)],
                                  "doc_id bigint, text string, lang string, phrase string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, jobs.phrase_table(spark, str(tmp_path)).collect()), key=str)
    assert found == plain_collocations(docs, phrases.MIN_COUNT, 20)
    assert jobs.phrases.collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("missed", ["everything", "some"])
def test_phrases_that_the_sample_missed_are_found(spark, monkeypatch, missed):
    """Longer phrases turn up although nothing, or only single words, had been proposed."""
    docs = made_up(2, 200)
    rows = spark.createDataFrame([(d[1] or "und", d[0] or "") for d in docs], "lang string, text string")
    proposed = phrases.Proposed()
    if missed == "some":
        known, _ = phrases.frequent_phrases(rows, 300, proposed)
        proposed, lacking = proposed.with_phrases(known.where("size = 1"))
        assert lacking
    found, _ = phrases.frequent_phrases(rows, 30, proposed)
    counted = found.where("size > 1").select("lang", "phrase", "count").collect()
    everything = Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            everything.update((lang or "und", " ".join(words[i:i + n])) for n in (2, 3, 4) for i in range(len(words) - n + 1))
    assert sorted(map(tuple, counted)) == sorted((*p, a) for p, a in everything.items() if a >= 30)


def test_a_full_map_counts_more_but_never_less(spark):
    docs = made_up(3, 100)
    rows = spark.createDataFrame([(d[1] or "und", d[0] or "") for d in docs], "lang string, text string")
    full = phrases.Proposed(np.full_like(phrases.Proposed().bits, 255))
    lines = lambda df: sorted(map(tuple, df.collect()))
    assert lines(phrases.frequent_phrases(rows, 30, full)[0]) == lines(
        phrases.frequent_phrases(rows, 30, phrases.Proposed())[0])


def test_a_map_grows_and_holds_what_it_held(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_BITS", 4)
    rows = lambda a, b: spark.createDataFrame([("en", 2, f"w{i} x") for i in range(a, b)], "lang string, size int, phrase string")
    small, _ = phrases.Proposed().with_phrases(rows(0, 5))
    large, lacking = small.with_phrases(rows(5, 400))
    assert lacking and len(large.bits) > len(small.bits)
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2)
    assert large.holds(hashes)[small.holds(hashes)].all()
    assert not large.with_phrases(rows(0, 400))[1]


def test_the_driver_gets_the_map_in_few_pieces(spark, monkeypatch):
    """Not a row for each byte of the map that has a phrase."""
    rows = []
    to_arrow, to_pandas = DataFrame.toArrow, DataFrame.toPandas
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: rows.append(len(t := to_arrow(df))) or t)
    monkeypatch.setattr(DataFrame, "toPandas", lambda df: rows.append(len(t := to_pandas(df))) or t)
    many = spark.range(50_000).selectExpr("'en' AS lang", "1 AS size", "concat('w', id) AS phrase")
    full, lacking = phrases.Proposed().with_phrases(many)
    assert lacking and rows == [len(full.bits) // phrases.SEGMENT]
    assert full.holds(phrases._hash_words("en", [f"w{i}" for i in range(50_000)])).all()


def test_rare_phrases_are_not_counted_by_text():
    texts = pa.array(["a b a b c d"])
    often = phrases.Proposed(np.zeros(1 << 13, np.uint8))
    everything = phrases.Proposed(np.full(1 << 13, 255, np.uint8))
    keys = lambda often: [k for b in phrases.count_phrases("en", texts, everything, None, often) for k in b["key"].to_pylist()]
    assert keys(often) == ["en\n"]
    assert len(keys(everything)) == 1 + 4 + 4 + 4 + 3


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9 * 10 ** 17
    found = spark.createDataFrame(
        [("en", 0, "", 3 * big), ("en", 1, "a", big), ("en", 1, "b", big), ("en", 2, "a b", big - 1)],
        "lang string, size int, phrase string, count bigint")
    row = phrases.ranked(found).first()
    assert row["score"] == 2_000_000 * (big - 1) // (2 * big) == 999_999


def test_words_keep_to_their_text_and_piece():
    texts = pa.array(["skip", "Ab c", "d", "", "e,f\tÉ"]).slice(1)
    words, piece = phrases.split_words(texts)
    assert words.to_pylist() == ["ab", "c", "d", "e", "f", "É"]
    assert [a == b for a, b in zip(piece, piece[1:])] == [True, False, False, False, True]
