"""Product codes of vectors, by Lloyd's rounds over cover trees.

Vectors become whole numbers and are cut into parts; each part position has a
codebook. Every task arranges its vectors' parts in cover trees: a node stands for
all points within its radius and holds their number and sum. In each round a node
whose nearest codebook entry is nearer than any other by more than twice the radius
hands over its whole subtree at once. Only the other nodes are opened, down to
single points, which are compared exactly. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# A tree holds this many vectors at most.
TREE = 1024
# Larger components could give squared distances beyond 64 bits.
TOO_LARGE = 1 << 14


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points, as 64-bit integers."""
    reach = max(np.abs(points).max(initial=0), np.abs(centers).max(initial=0))
    if 4 * points.shape[1] * int(reach) ** 2 < 1 << 53:  # doubles hold every sum exactly
        points, centers = points.astype(np.float64), centers.astype(np.float64)
    products = points @ centers.T
    norms = (points * points).sum(axis=1)[:, None] + (centers * centers).sum(axis=1)
    return (norms - 2 * products).astype(np.int64)


class CoverTree:
    """Nodes of a cover tree over whole-number points, level by level.

    Node ``i`` has its own point ``points[center[i]]`` and covers the points
    ``order[start[i]:end[i]]``, all within ``radius[i]``; its children are the nodes
    ``child[i]`` to ``child[i] + children[i]``. A node that covers equal points only
    has radius 0 and no children.
    """

    FIELDS = ("center", "start", "end", "radius", "child", "children")

    def __init__(self, order: np.ndarray, **nodes: np.ndarray):
        self.order = order
        self.nodes = nodes

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Children are at least half as far from each other as their parent reaches:
        the parent's own point comes first, then any point that no child covers yet."""
        apart = np.sqrt(squared_distances(points, points))
        order, nodes = np.arange(len(points)), []
        queue = [(0, 0, len(points))]
        for center, start, end in queue:  # grows while it is read
            covered = order[start:end]
            away = apart[center, covered]
            radius, first = away.max(), len(queue)
            if radius > 0:
                at, groups = start, []
                own = center
                while True:
                    near = apart[own, covered] <= radius / 2
                    groups.append(covered[near])
                    queue.append((own, at, at + len(groups[-1])))
                    at += len(groups[-1])
                    covered = covered[~near]
                    if not len(covered):
                        break
                    own = covered[0]
                order[start:end] = np.concatenate(groups)
            nodes.append((center, start, end, radius, first, len(queue) - first))
        columns = np.array(nodes).T
        return cls(order, **{
            name: column if name == "radius" else column.astype(np.int64)
            for name, column in zip(cls.FIELDS, columns)})

    def nearest(self, points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, entries): nodes that together cover every point once, and the entry
        of ``centers`` nearest to all that each covers; the first among equals."""
        nodes, found = np.zeros(1, np.int64), []
        while len(nodes):
            squares = squared_distances(points[self.nodes["center"][nodes]], centers)
            best = squares.argmin(axis=1)
            away = np.sqrt(squares)
            lead = -away[np.arange(len(nodes)), best]
            away[np.arange(len(nodes)), best] = np.inf
            lead += away.min(axis=1)
            radius = self.nodes["radius"][nodes]
            # A little more than needed, as roots are rounded.
            sure = (radius == 0) | (lead > 2 * radius + 1e-6 * (1 + radius))
            found.append((nodes[sure], best[sure]))
            child, children = (self.nodes[name][nodes[~sure]] for name in ("child", "children"))
            skipped = np.repeat(np.cumsum(children) - children, children)
            nodes = np.repeat(child, children) + np.arange(len(skipped)) - skipped
        nodes, entries = (np.concatenate(x) for x in zip(*found))
        return nodes, entries

    def totals(self, points: np.ndarray, centers: np.ndarray) -> np.ndarray:
        """For each entry, how many points are nearest to it, and their sum."""
        nodes, entries = self.nearest(points, centers)
        counted = np.column_stack([np.ones(len(points), np.int64), points])
        running = np.concatenate([np.zeros_like(counted[:1]), np.cumsum(counted[self.order], axis=0)])
        found = np.zeros((len(centers), counted.shape[1]), np.int64)
        np.add.at(found, entries, running[self.nodes["end"][nodes]] - running[self.nodes["start"][nodes]])
        return found

    def entries(self, points: np.ndarray, centers: np.ndarray) -> np.ndarray:
        """The entry nearest to each point."""
        nodes, entries = self.nearest(points, centers)
        by_place = np.argsort(self.nodes["start"][nodes])
        sizes = (self.nodes["end"] - self.nodes["start"])[nodes]
        found = np.empty(len(points), np.int64)
        found[self.order] = np.repeat(entries[by_place], sizes[by_place])
        return found


def cut(vectors: np.ndarray) -> list[np.ndarray]:
    """The parts of each row: consecutive and equal, or the first ones longer by one."""
    return np.array_split(vectors, PARTS, axis=1)


def _plant(vectors: DataFrame) -> DataFrame:
    """Cover trees over up to ``TREE`` rows each of ``vectors(id, label, vector)``, in the
    partitions in which the rows are."""

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), TREE):
                rows = frame.iloc[first:first + TREE]
                points = np.stack(rows["vector"])
                trees = [CoverTree.build(part) for part in cut(points)]
                yield pd.DataFrame({
                    "ids": [rows["id"].to_numpy()], "labels": [rows["label"].to_numpy()],
                    "values": [points.ravel()], "trees": [[{"order": t.order, **t.nodes} for t in trees]]})

    whole = ", ".join(f"{name}: array<bigint>" for name in ("order", *CoverTree.FIELDS) if name != "radius")
    return vectors.mapInPandas(
        each, "ids array<bigint>, labels array<string>, values array<bigint>, "
              f"trees array<struct<{whole}, radius: array<double>>>")


def _planted(frame: pd.DataFrame) -> Iterator[tuple]:
    """(ids, labels, [(points, tree) of each part]) of each row that ``_plant`` made."""
    for ids, labels, values, trees in frame[["ids", "labels", "values", "trees"]].itertuples(index=False):
        yield ids, labels, [
            (points, CoverTree(**{name: np.asarray(tree[name]) for name in ("order", *CoverTree.FIELDS)}))
            for points, tree in zip(cut(values.reshape(len(ids), -1)), trees)]


def _next_codebooks(planted: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the rounded-down mean of the points nearest to it, if there are any."""

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in codebooks]
        for frame in frames:
            for _, _, parts in _planted(frame):
                for total, book, (points, tree) in zip(found, codebooks, parts):
                    total += tree.totals(points, book)
        for part, total in enumerate(found):
            yield pd.DataFrame({"part": part, "entry": np.arange(len(total)), "total": list(total)})

    width = 1 + max(book.shape[1] for book in codebooks)
    totals = planted.mapInPandas(each, "part int, entry int, total array<bigint>").groupBy("part", "entry").agg(
        F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
    moved = [book.copy() for book in codebooks]
    for part, entry, (count, *sums) in totals.collect():  # one row for each entry
        if count:
            moved[part][entry] = [x // count for x in sums[:moved[part].shape[1]]]
    return moved


def product_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """(id, label, entries, error) of each vector, and the codebook of each part.

    A component x counts as floor(1024 x). The codebooks start from the vectors with
    the smallest ids and take ``ROUNDS`` of Lloyd's rounds. ``entries`` are the
    nearest codebook entries in part order, ``error`` is the squared distance to
    them, ``label`` the label as text. Left out are vectors that are null or empty,
    hold null or non-finite components or such of 16,384 and more, or have another
    length than the first one. Repeated rows all count.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE)) & (F.size("vector") > 0)
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(usable).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        empty = rows.select("id", "label", F.lit(None).cast("array<int>").alias("entries"), F.lit(0).cast("bigint").alias("error"))
        return empty, []
    width = len(first[0][0])
    codebooks = cut(np.array([row[0] for row in first if len(row[0]) == width], np.int64))
    planted = stored(_plant(rows.where(F.size("vector") == width)), "cover-trees")
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(planted, codebooks)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, labels, parts in _planted(frame):
                entries = [tree.entries(points, book) for book, (points, tree) in zip(codebooks, parts)]
                errors = [((points - book[at]) ** 2).sum(axis=1) for at, book, (points, _) in zip(entries, codebooks, parts)]
                yield pd.DataFrame({"id": ids, "label": labels, "entries": list(np.stack(entries, axis=1)), "error": sum(errors)})

    return planted.mapInPandas(encode, "id bigint, label string, entries array<int>, error bigint"), codebooks
