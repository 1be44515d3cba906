"""Codes of vectors against plain Lloyd's rounds, on small rows made up here."""

import hashlib
import math

import numpy as np
import pytest

from meterlake.llm import jobs, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, entries string"


def plain_codes(rows):
    rows = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    parts = np.split(np.array([v for _, v, _ in rows]), 4, axis=1)
    books = [part[:256].copy() for part in parts]
    nearest = lambda: [((p[:, None] - b[None]) ** 2).sum(axis=2).argmin(axis=1) for p, b in zip(parts, books)]
    for _ in range(4):
        for part, book, at in zip(parts, books, nearest()):
            for entry in set(at.tolist()):
                mine = part[at == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
    codes = nearest()
    errors = sum(((p - b[at]) ** 2).sum(axis=1) for p, b, at in zip(parts, books, codes)).tolist()
    sums = {}
    for (_, _, label), error in zip(rows, errors):
        sums[label] = sums.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return sorted((i, "".join(f"{at[n]:02x}" for at in codes), errors[n], sums[label], digest)
                  for n, (i, _, label) in enumerate(rows))


@pytest.mark.parametrize("groups", [40, 3000])
def test_codes_equal_plain_rounds(spark, monkeypatch, tmp_path, groups):
    """Near copies in a few groups, or hardly any two vectors alike; with trees of several sizes."""
    monkeypatch.setattr(vector_codes, "TREE", 300)
    rng = np.random.default_rng(groups)
    centers = rng.normal(0, 0.3, (groups, 16))
    rows = [(i, (centers[rng.integers(groups)] + rng.normal(0, 0.002, 16)).tolist(), [1, 2, None][i % 3], "own")
            for i in range(1500)]
    rows += [(2000 + i, rows[7][1], 5, "own") for i in range(400)]  # equal vectors
    rows += [(3000, None, 1, "own"), (3001, [float("nan")] * 16, 1, "own"), (3002, [None] + [0.1] * 15, 1, "own"),
             (3003, [float("-inf")] + [0.1] * 15, None, "own"), (3004, [], 1, "own"), (3005, [0.0] * 16, 9, "own")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, jobs.vector_code_table(spark, str(tmp_path)).collect())) == plain_codes(rows)


def test_few_or_no_vectors(spark, tmp_path):
    for name, rows in (("none", [(1, None, 1, "own")]), ("two", [(1, [0.5] * 8, 1, ""), (2, [0.25] * 8, None, "")])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = sorted(map(tuple, jobs.vector_code_table(spark, f"{tmp_path}/{name}").collect()))
        assert found == (plain_codes(rows) if name == "two" else [])


def test_most_subtrees_of_near_copies_are_assigned_whole():
    rng = np.random.default_rng(5)
    centers = rng.integers(-900, 900, (30, 16))
    points = centers[rng.integers(30, size=1000)] + rng.integers(-2, 3, (1000, 16))
    tree = vector_codes.CoverTree.build(points)
    nodes, entries = tree.nearest(points, centers)
    assert len(nodes) < 100
    assert (tree.entries(points, centers) == ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_large_components_are_compared_exactly():
    points = np.array([[(1 << 24) - 1] * 16, [-(1 << 24)] * 16])
    assert vector_codes.squared_distances(points, points).tolist() == [[0, 16 * (2 ** 25 - 1) ** 2], [16 * (2 ** 25 - 1) ** 2, 0]]
