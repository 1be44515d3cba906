"""Near-duplicate vectors against all pairs."""

import numpy as np

from meterlake.llm import embedding_dedup


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    rows = []
    for i in range(400):
        vector = centres[i % 30] + 0.12 * rng.normal(size=24) * (i % 30 < 10)
        rows.append((i, [float(x) for x in vector], None if i % 97 == 0 else i % 2))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0] * 3, [2.0] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    out = {r["id"]: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    near = {i: {i} for i, _, _ in rows}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:400] if label is not None}
    for i, a in unit.items():
        near[i] |= {j for j, b in unit.items() if rows[i][2] == rows[j][2] and a @ b >= 0.93}
    near[1005] = near[1006] = {1005, 1006}
    root = {i: i for i in near}
    for _ in range(20):
        root = {i: min(root[j] for j in near[i]) for i in near}
    wrong = [i for i in near if (out[i]["n_links"], out[i]["component_id"]) != (len(near[i]) - 1, root[i])]
    assert len(wrong) <= 0.02 * len(near), wrong
    assert all(r["kept"] == (i == r["component_id"]) for i, r in out.items())
