"""Text operators against brute force, on small rows made up here."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

import corpus_pipeline
from meterlake.llm import (
    bpe, context_mixing, line_dedup, order_minhash, repeats, secret_scan, simhash, source_mixing, toxicity)
from meterlake.llm.common import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def table(spark, texts, sources=None):
    """Documents with an extra column named like one that operators use inside."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "own") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_follow_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (200, None)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_boilerplate_goes_from_its_host_only(spark):
    pages = [f"menu\npage {i}\n\nfooter {i % 2}" for i in range(40)] + ["menu\nother"] * 2 + [None, ""]
    docs = table(spark, pages, ["a"] * 40 + ["b"] * 2 + [None, "a"])
    out = line_dedup.drop_boilerplate_lines(docs, F.col("source"), max_share=0.6, min_pages=3)
    assert out.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert texts == {**{i: f"page {i}\n\nfooter {i % 2}" for i in range(40)},
                     40: "menu\nother", 41: "menu\nother", 42: None, 43: ""}


def test_small_hosts_lose_lines_of_half_their_pages(spark):
    texts = ["menu\none\n(c) shop", "menu\ntwo\n(c) shop", "three\n(c) shop", "four", "only\npage"]
    out = line_dedup.drop_boilerplate_lines(table(spark, texts, ["a"] * 4 + ["b"]), F.col("source"))
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["one", "two", "three", "four", "only\npage"]


def test_copies_do_not_make_a_page_boilerplate(spark):
    docs = table(spark, ["one long text"] * 50 + [f"page {i}" for i in range(30)])
    out = line_dedup.drop_boilerplate_lines(docs, F.col("source"), max_share=0.2, min_pages=2)
    assert out.where("text = 'one long text'").count() == 50


def test_tokens_equal_the_reference_and_decode(spark, tokenizer_file):
    rng = np.random.default_rng(4)
    parts = ["a", "the", " ", "  ", "\n", "é", "好", "<|endoftext|>", "text|>", "'s", "12", "!", " ", "🙂", "\0"]
    texts = ["".join(rng.choice(parts, n)) for n in (0, 1, 5, 50, 500, 20_000, 60_000)] + [None, "x" * 9000, "ab " * 9000]
    reference = Reference.from_file(tokenizer_file)
    tokenizer = bpe.Tokenizer(spark, tokenizer_file)
    out = table(spark, texts).withColumn("ids", tokenizer.encode(F.col("text"))).withColumn(
        "back", tokenizer.decode(F.col("ids")))
    for row in out.collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text, add_special_tokens=False).ids
        assert row["back"] == text


def test_fingerprints_see_order_and_edits(spark):
    words = [f"w{i}" for i in range(400)]
    moved = words[200:] + words[:200]
    texts = [" ".join(words), " ".join(words), " ".join(words[:360] + words[:40]), " ".join(moved),
             " ".join(reversed(words)), None, "", "one", "a a a a a a a"]
    out = order_minhash.with_fingerprint(table(spark, texts), "text", "fingerprint")
    prints = {r["doc_id"]: np.array(r["fingerprint"]) for r in out.collect()}
    assert all(len(p) == order_minhash.SKETCHES for p in prints.values())
    like = lambda a, b: float((prints[a] == prints[b]).mean())
    assert like(0, 1) == 1 and like(5, 6) == 1
    assert like(0, 2) > 0.5 > like(0, 4)
    # The same k-mers but in another order: about half of the pairs change places.
    assert 0.25 < like(0, 3) < 0.75


def test_previous_document_is_a_ring(spark):
    docs = spark.createDataFrame([(i, "x" * i) for i in (3, 9, 4, 70, 5)], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["previous_id"], r["previous_chars"])
             for r in order_minhash.previous_document(docs).collect()}
    assert found == {3: (70, 70), 4: (3, 3), 5: (4, 4), 9: (5, 5), 70: (9, 9)}


def test_covering_masks_miss_no_pair():
    rng = np.random.default_rng(2)
    for kept in (0, simhash.covering_masks()[3]):
        masks = simhash.covering_masks(kept)
        free = [b for b in range(64) if not kept >> b & 1]
        for _ in range(2000):
            differ = sum(1 << int(b) for b in rng.choice(free, 3, replace=False))
            assert any(not m & differ for m in masks)


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 4)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "one two"]
    for _ in range(60):
        words = list(base)
        for at in rng.integers(0, 300, 2):
            words[at] = f"x{rng.integers(9)}"
        texts.append(" ".join(words))
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                for i in range(len(texts))]
    docs = table(spark, texts)
    found = {r["id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(root))
    kept = simhash.keep_one_of_each_group(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))


def test_language_model_beats_single_words(spark):
    rng = np.random.default_rng(1)
    kinds = {"x": ["tha", "the", "ing", "ou"], "y": ["sch", "ung", "ei", "ver"]}
    rows = []
    for i in range(400):
        kind = "xy"[i % 2]
        words = ["".join(rng.choice(kinds[kind], rng.integers(1, 4))) for _ in range(60)]
        rows.append((i, " ".join(words), kind))
    rows += [(400, None, None), (401, "", "x"), (402, "Q" * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    out = {r["id"]: r for r in context_mixing.score_texts(docs, F.col("doc_id") % 5 == 0, F.col("lang")).collect()}
    assert len(out) == len(rows)
    train = Counter(w for i, t, _ in rows if i % 5 for w in [*(t or "").lower().split(), ""])
    total, kinds_seen = sum(train.values()), len(train)
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), ""]
        base = sum(np.log10((train[w] + 1) / (total + kinds_seen + 1)) for w in tokens)
        assert out[i]["base_score"] == pytest.approx(base)
        assert (out[i]["n_tokens"], out[i]["n_known"]) == (len(tokens), sum(train[w] > 0 for w in tokens))
        assert out[i]["score"] < 0
    held = [r for i, r in out.items() if i % 5 == 0 and i < 400]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_spelling_counts_for_frequent_words_too(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(rng.choice(["th", "ing", "er", "an"], 3)) for _ in range(40)) for _ in range(200)]
    texts = [t + " thinganing xqzkvjwpyb" for t in texts] + ["thinganing", "xqzkvjwpyb"]
    texts = [t.replace("thinganing ", "", t.count("thinganing ") - 1) for t in texts]
    train = Counter(w for t in texts[:200] for w in t.split())
    assert train["thinganing"] == train["xqzkvjwpyb"] == 200
    out = {r["id"]: r["score"] for r in context_mixing.score_texts(
        table(spark, texts), F.col("doc_id") >= 200).collect()}
    # Their counts are the same; only the bits of their spelling tell them apart.
    assert out[200] != pytest.approx(out[201], abs=1e-4)


def test_every_training_word_teaches_the_weights(spark, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(["th", "ing", "er", "a"], 3)) for _ in range(1000)) for _ in range(60)]
    lessons, apply = [], context_mixing.Speller.apply
    monkeypatch.setattr(context_mixing.Speller, "apply", lambda self, x: (lessons.append(x), apply(self, x)))
    context_mixing.score_texts(table(spark, texts), F.col("doc_id") >= 50)
    seen, ones = lessons[0].bits
    # Each word's bits, those of the blank behind it included.
    assert seen.sum() == sum(8 * len(w) + 8 for t in texts[:50] for w in t.split())
    assert ones.sum() == sum(int.from_bytes((w + " ").encode()).bit_count() for t in texts[:50] for w in t.split())


def test_listed_and_joined_words_score_alike(spark, monkeypatch):
    rows = [(i, "the cat and the dog " * 3, "en") for i in range(30)]
    rows += [(i, "der hund und die katze " * 2, "de") for i in range(30, 40)]
    rows += [(i, w, None) for i, w in enumerate(["the", "hund", "katze", "dog"], 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    score = lambda: {r["id"]: r["score"] for r in context_mixing.score_texts(
        docs, F.col("doc_id") >= 40, F.col("lang")).where("held_out").collect()}
    listed = score()
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", 0)
    assert score() == pytest.approx(listed, abs=1e-4)


def test_words_with_shared_beginnings_score_as_if_alone():
    rng = np.random.default_rng(7)
    words = sorted({bytes(rng.choice([97, 98, 200], rng.integers(1, 9)).astype(np.uint8)) for _ in range(400)}
                   | {b"a" * 3000, b"a" * 3000 + b"b"}, key=lambda w: w + b" ")
    counts = rng.integers(0, 4, (len(words), context_mixing.GROUPS))
    speller = context_mixing.Speller.untrained()
    speller.odds[:] = rng.normal(size=speller.odds.shape)
    tree = context_mixing.WordTree(words, counts)
    together = speller.log10(words, tree)
    for i, word in enumerate(words):
        others = tree.path(i, len(word)) - counts[i]
        alone = speller.log10([word], context_mixing.WordTree([word], counts[i:i + 1], others))
        assert together[i] == pytest.approx(alone[0], rel=1e-5)


def test_word_trees_count_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "CHUNK_WORDS", 5)
    rng = np.random.default_rng(5)
    words = sorted({bytes(rng.choice([1, 97, 98, 200], rng.integers(1, 7)).astype(np.uint8)) for _ in range(300)})
    counts = rng.integers(0, 4, (len(words), context_mixing.GROUPS))
    vocabulary = spark.createDataFrame(
        [(bytearray(w), c.tolist()) for w, c in zip(words, counts)], "token binary, counts array<bigint>")
    bits = lambda w: "".join(f"{b:08b}" for b in w + b" ")
    # Small batches, so that there are many stretches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = context_mixing._with_outside(context_mixing._alphabetic(vocabulary, len(words))).toArrow()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) > 20
    seen = []
    for batch in rows.to_batches():
        for tokens, _, tree in context_mixing._trees(batch):
            seen += tokens
            for i, word in enumerate(tokens):
                expected = [counts[[bits(w).startswith(bits(word)[:d]) for w in words]].sum(axis=0)
                            for d in range(0, len(bits(word)) + 1, 3)]
                assert (tree.path(i, len(word))[::3] == expected).all()
    assert sorted(seen) == words


def test_secret_spans_equal_plain_search(spark):
    # Made-up credentials for the test.
    texts = [
        "PASSWORD = 'abc123def' token:ab secret=\"x.y/z+1=\" é api_key: 0123456789abcdef0123456789",
        "AKIA" + "A1" * 10 + " AKIAX deadbeef" + "0" * 24 + "AKIAAKIA" + "B" * 12,
        "token=token:abcdef passwd=" + "f" * 30, "nothing here", "", None, "key " * 5000 + "apikey=abcdef1",
        "xoxb-1234567890-abc ghp_" + "a" * 36]
    patterns = {
        "assign": (r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for row in secret_scan.find_secrets(table(spark, texts)).collect():
        expected = sorted(
            (m.start(), order, m.end(), kind)
            for order, (kind, (p, group, least)) in enumerate(patterns.items())
            for m in re.finditer(p, texts[row["doc_id"]] or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row["secrets"] if s["kind"] in patterns] == expected
        if row["doc_id"] == 7:
            assert {"slack", "github"} <= {s["kind"] for s in row["secrets"]}


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert secret_scan.trigram_query("(abc|abd)x?[0-9]+") == [[frozenset({"abc"}), frozenset({"abd"})]]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(6)
    texts = ["w " * int(n) for n in rng.integers(0, 40, 900)] + [None]
    docs = table(spark, texts, [[None, "b", "a", "é"][i % 4] for i in range(900)] + ["empty"])
    rows = source_mixing.mix_sources(docs).collect()
    assert rows and sorted(rows) == sorted(source_mixing.mix_sources(docs.repartition(7)).collect())
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 2
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        taken[r["source"]] += r["size"] * r["copies"]
    weights = dict(zip(["a", "b", "empty", "é", None], (5, 2, 1, 5, 2)))
    left, capped = 1.5 * sum(size.values()), set()
    while True:
        share = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and share * w > 2 * size[s]}
        if not over:
            break
        capped |= over
        left -= sum(2 * size[s] for s in over)
    for s, w in weights.items():
        assert target[s] == pytest.approx(2 * size[s] if s in capped else share * w)
        assert abs(taken[s] - target[s]) <= 20
    assert source_mixing.take_mix(docs).count() == sum(r["copies"] for r in rows)


def test_columns_named_like_inner_steps_stay(spark):
    docs = table(spark, ["one two three four five six seven", None])
    for name in ("_copy", "_circle", "_kmers"):
        docs = docs.withColumn(name, F.lit("own"))
    taken = source_mixing.take_mix(docs)
    marked = order_minhash.with_fingerprint(docs, "text", "print")
    plain = order_minhash.with_fingerprint(docs.select("doc_id", "text"), "text", "print")
    assert taken.columns == docs.columns and marked.columns == [*docs.columns, "print"]
    for out in (taken, marked):
        rows = out.collect()
        assert rows and {(r["_copy"], r["_circle"], r["_kmers"]) for r in rows} == {("own",) * 3}
    assert {(r["doc_id"], *r["print"]) for r in rows} == {(r["doc_id"], *r["print"]) for r in plain.collect()}


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared, own = text(700), [text(900) for _ in range(6)]
    texts = [own[0] + shared, shared + own[1], own[2] + shared[100:560] + own[3], own[4], own[4], own[5] + own[5],
             "a" * 3000, "", None, "short"]
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 400] for r in raws for i in range(len(r) - 399))
    for row in repeats.remove_repeats(table(spark, texts)).collect():
        raw = raws[row["doc_id"]]
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 399):
            gone[i + 1:i + 401] |= seen[raw[i:i + 400]] > 1
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone[1:]])
        assert (row["n_bytes"], row["n_removed"]) == (len(raw), int(gone.sum()))
        assert row["n_spans"] == int((gone[1:] & ~gone[:-1]).sum())
        assert hashlib.sha256(row["kept"]).digest() == hashlib.sha256(kept).digest()


def test_crowded_anchors_give_the_same_repeats(spark, monkeypatch):
    rng = np.random.default_rng(9)
    text = lambda n: "".join(rng.choice(list("abcd "), n))
    shared = text(500)
    docs = table(spark, [text(600) + shared + text(600) for _ in range(8)])
    columns = ["doc_id", "n_removed", "n_spans"]
    before = sorted(repeats.remove_repeats(docs).select(*columns).collect())
    monkeypatch.setattr(repeats, "MOST_NEIGHBOURHOODS", 2)
    assert sorted(repeats.remove_repeats(docs).select(*columns).collect()) == before
    assert all(r["n_removed"] >= 500 for r in before)


def test_chain_learns_held_out_categories():
    # Made-up insults; the second category follows from the first and a word.
    rng = np.random.default_rng(10)
    texts, rude, threat = [], [], []
    for _ in range(900):
        words = list(rng.choice([f"w{i}" for i in range(200)], 40))
        a, b = rng.random() < 0.3, rng.random() < 0.4
        words += ["grobian" + str(rng.choice(["", "en", "s"]))] * a + ["beware"] * b
        texts.append(" ".join(rng.permutation(words)))
        rude.append(int(a))
        threat.append(int(a and b))
    labels = pd.DataFrame({"rude": rude, "threat": threat})
    chain = toxicity.fit_chain(texts[:600], labels[:600])
    found = np.array([chain.probabilities(t) for t in texts[600:]]) > 0.5
    assert (found == labels[600:].to_numpy(bool)).mean() > 0.98
    assert len(chain.models[1].earlier) == 1
    assert len(toxicity.fit_chain([], labels[:0]).probabilities(None)) == 2


def test_pipeline_keeps_columns_between_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns, name
    assert corpus_pipeline.run(spark, small_dir).where("not exact").count() == 0
