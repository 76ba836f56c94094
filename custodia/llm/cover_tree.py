"""Near-duplicate vectors: exact threshold pairs by dual traversal of cover trees.

Unit vectors are compared by their straight-line distance, for which a cosine of 0.9 is 0.447.
A cover tree has nested levels of nodes with halving radii; every vector lies within the
covering radius of its node on each level. Two trees are walked together: a pair of nodes too
far apart for any link is pruned, one so close that all members link is counted at once, and
any other is replaced by pairs of their children.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.components import components
from custodia.llm.storage import stored
from custodia.llm.vectors import PIVOTS, block_count, build_blocks, matrix, meet, usable

COSINE = 0.9
#: Radii of the tree's levels: 1/2, 1/4, 1/8, ... A wider top level could prune nothing, as two
#: vectors are at most 2 apart and most are about 1.4 apart.
LEVELS = 7
#: Distances are pruned in single precision with this slack, then decided in double precision.
SLACK = 1e-3
#: Most pairs of nodes whose centres are held side by side.
CHUNK_PAIRS = 1 << 16


def _farthest(points: np.ndarray) -> float:
    """Distance of the farthest point from the first, with room for rounding near zero."""
    return math.sqrt(max(0.0, 2 - 2 * float((points @ points[0]).min()))) + 1e-7


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaled first, so that neither tiny nor huge components lose their squares.
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


class CoverTree:
    """A cover tree over unit vectors, with every node's members lying next to each other.

    Node k covers members start[k] to end[k] within radius[k] of member start[k]; its children
    are nodes first[k] to last[k]. Nodes of one member have none.
    """

    def __init__(self, points: np.ndarray):
        nodes = self._net(points, np.arange(len(points)), 0.5)
        self.top = len(nodes)
        first, last = [], []
        # Breadth-first: a node's children get consecutive numbers.
        at = 0
        depth = [1] * len(nodes)
        while at < len(nodes):
            group = nodes[at]
            first.append(len(nodes))
            if len(group) > 1 and depth[at] < LEVELS:
                children = self._net(points, group, 0.5 ** (depth[at] + 1))
            elif len(group) > 1:
                children = [np.array([m]) for m in group]
            else:
                children = []
            nodes += children
            depth += [depth[at] + 1] * len(children)
            last.append(len(nodes))
            at += 1
        self.first, self.last = np.array(first), np.array(last)
        # Depth-first positions: children share out their parent's range in order.
        sizes = np.array([len(g) for g in nodes])
        start = np.zeros(len(nodes), np.int64)
        start[: self.top] = np.cumsum(sizes[: self.top]) - sizes[: self.top]
        self.order = np.empty(len(points), np.int64)
        for k in range(len(nodes)):
            a, z = self.first[k], self.last[k]
            if z > a:
                start[a:z] = start[k] + np.cumsum(sizes[a:z]) - sizes[a:z]
            else:
                self.order[start[k]] = nodes[k][0]
        self.start, self.end = start, start + sizes
        self.radius = np.array([
            _farthest(points[g]) if len(g) > 1 else 0.0 for g in nodes])

    @staticmethod
    def _net(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Split members into groups within ``radius`` of their first; firsts lie farther apart."""
        near = 1 - radius * radius / 2
        groups: list[list[np.ndarray]] = []
        while len(members):
            batch = members[:256]
            among = points[batch] @ points[batch].T >= near
            taken, centres = np.zeros(len(batch), bool), []
            for i in range(len(batch)):
                if not taken[i]:
                    centres.append(i)
                    taken |= among[i]
            centres = batch[centres]
            owner = np.full(len(members), -1)
            for at in range(0, len(members), 8192):
                hit = points[members[at : at + 8192]] @ points[centres].T >= near
                owner[at : at + 8192] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
            position = {int(c): i for i, c in enumerate(centres)}
            owner[: len(batch)] = [position.get(int(m), o) for m, o in zip(batch, owner)]
            by_owner = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
            for i, centre in enumerate(centres):
                own = members[by_owner[bounds[i] : bounds[i + 1]]]
                groups.append(np.concatenate([[centre], own[own != centre]]))
            members = members[owner < 0]
        return groups


def _build(rows: pa.Table, width: int) -> dict:
    vectors = matrix(rows.column("vector").combine_chunks(), width)
    points = _unit(vectors)
    tree = CoverTree(points)
    single = vectors.astype(np.float32)
    kept = single if (single == vectors).all() else vectors
    return {"summary": [_farthest(points[tree.order]), *points[tree.order[0]]], "tree": tree,
            "ids": rows.column("vec_id").to_numpy()[tree.order], "vectors": kept[tree.order]}


def _least_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest item reachable from each of ``count`` items over the links a-b."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_vectors(left: dict, right: dict, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dual traversal of two blocks: (vector id, links found, some vector id of its component)."""
    limit = math.sqrt(2 - 2 * cosine)
    trees, points = (left["tree"], right["tree"]), (_unit(left["vectors"]), _unit(right["vectors"]))
    size = len(points[0]), len(points[1])
    offset = 0 if same else size[0]
    change = np.zeros(size[0] + 1, np.int64), np.zeros(size[1] + 1, np.int64)
    joined: list[np.ndarray] = []  # links between positions
    whole: list[np.ndarray] = []  # ranges whose members are all connected

    def settle(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prune or count pairs of nodes; returns those to be opened further."""
        s, e, r = (trees[0].start[a], trees[1].start[b]), (trees[0].end[a], trees[1].end[b]), (
            trees[0].radius[a], trees[1].radius[b])
        cos = np.einsum("ij,ij->i", points[0][s[0]], points[1][s[1]])
        distance = np.sqrt(np.maximum(0, 2 - 2 * cos))
        single = (e[0] - s[0] == 1) & (e[1] - s[1] == 1)
        all_near = np.where(single, cos >= cosine, distance + r[0] + r[1] < limit - 1e-9)
        far = ~all_near & (single | (distance - r[0] - r[1] > limit + 1e-9))
        hit = np.flatnonzero(all_near)
        for side, other in ((0, 1), (1, 0)):
            if same and side == 1:  # pairs within one tree are met once; count them for both ends
                other_hit = hit[a[hit] != b[hit]]
            else:
                other_hit = hit
            gained = e[other][other_hit] - s[other][other_hit]
            np.add.at(change[0 if same else side], s[side][other_hit], gained)
            np.add.at(change[0 if same else side], e[side][other_hit], -gained)
        several = hit[~(same & (a[hit] == b[hit])) | (e[0][hit] - s[0][hit] > 1)]
        joined.append(np.stack([s[0][several], s[1][several] + offset]))
        whole.append(np.stack([s[0][several], e[0][several]]))
        whole.append(np.stack([s[1][several] + offset, e[1][several] + offset]))
        rest = ~all_near & ~far
        return a[rest], b[rest]

    # The top levels meet by matrix products; later pairs are few.
    tops = trees[0].top, trees[1].top
    single = [points[k][trees[k].start[: tops[k]]].astype(np.float32) for k in (0, 1)]
    radius = [trees[k].radius[: tops[k]].astype(np.float32) for k in (0, 1)]
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, tops[0], 512):
        to = at if same else 0
        reach = np.float32(limit + SLACK) + radius[0][at : at + 512, None] + radius[1][to:]
        near = single[0][at : at + 512] @ single[1][to:].T >= 1 - reach * reach / 2
        a, b = np.nonzero(near)
        a, b = a + at, b + to
        if same:
            a, b = a[a <= b], b[a <= b]
        waiting.append((a, b))
        while waiting:
            a, b = waiting.pop()
            if len(a) > CHUNK_PAIRS:
                half = len(a) // 2
                waiting += [(a[:half], b[:half]), (a[half:], b[half:])]
                continue
            a, b = settle(a, b)
            if len(a):
                waiting.append(_children(trees, a, b, same))
    counts = np.cumsum(change[0])[:-1] if same else np.concatenate([np.cumsum(c)[:-1] for c in change])
    if same:
        counts = counts - 1  # every vector lies within reach of itself
    ids = left["ids"] if same else np.concatenate([left["ids"], right["ids"]])
    ranges = np.concatenate(whole, axis=1) if whole else np.empty((2, 0), np.int64)
    ranges = np.unique(ranges, axis=1)
    lengths = ranges[1] - ranges[0]
    members = np.repeat(ranges[0] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    pairs = np.concatenate(joined, axis=1) if joined else np.empty((2, 0), np.int64)
    label = _least_labels(len(ids), np.concatenate([pairs[0], np.repeat(ranges[0], lengths)]),
                          np.concatenate([pairs[1], members]))
    some = counts > 0
    return ids[some], counts[some], ids[label[some]]


def _children(trees: tuple, a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Replace the wider node of each pair by its children; a node met with itself, on both sides."""
    def opened(tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = tree.last[nodes] - tree.first[nodes]
        return np.repeat(np.arange(len(nodes)), n), np.repeat(
            tree.first[nodes] - np.cumsum(n) + n, n) + np.arange(n.sum())

    itself = (a == b) if same else np.zeros(len(a), bool)
    left = ~itself & (trees[0].radius[a] >= trees[1].radius[b])
    right = ~itself & ~left
    i, kids = opened(trees[0], a[left])
    j, other = opened(trees[1], b[right])
    parts = [(kids, b[left][i]), (a[right][j], other)]
    if itself.any():
        i, kids = opened(trees[0], a[itself])
        k, again = opened(trees[0], a[itself][i])
        parts.append((kids[k][kids[k] <= again], again[kids[k] <= again]))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link all vectors of ``embeddings`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns one row per vec_id: n_links (other vectors linked directly), component_id (smallest
    vec_id reachable) and kept (vec_id = component_id). Null, empty and zero vectors and those
    with a null or non-finite component link with nothing. Rows repeated whole count once;
    different vectors under one id share its row and add up their links; shorter vectors are
    filled up with zeros; further columns are ignored.

    Vectors are sorted by their nearest pivot into blocks, each with a tree of its own. Pairs of
    blocks whose covering balls lie too far apart are never read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    valid = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).distinct()
    valid = stored(valid.withColumn("key", F.xxhash64("vector", "vec_id")), "cover-tree")
    count, width = valid.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count:
        links = _block_links(valid, count, width, cosine)
    else:
        links = valid.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("near"))
    totals = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    groups = groups.select(F.col("node").alias("vec_id"), "component")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").distinct().join(totals, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def _block_links(valid: DataFrame, count: int, width: int, cosine: float) -> DataFrame:
    pivots = matrix(valid.select("vector").orderBy("key", "vec_id").limit(PIVOTS).toArrow()
                    .column("vector").combine_chunks(), width)
    pivots = _unit(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (_unit(matrix(batch.column("vector"), width)) @ pivots.T).argmax(axis=1)
            yield batch.append_column("cell", pa.array(cell.astype(np.int32)))

    placed = stored(valid.mapInArrow(place, "vec_id long, vector array<double>, key long, cell int"), "cover-tree")
    blocks = stored(build_blocks(placed, block_count(valid, count), ["cell", "key", "vec_id"],
                                 lambda t: _build(t, width)), "cover-tree")
    # One centre and radius per block: a few thousand numbers per million vectors.
    plan = blocks.select("block", "summary").toArrow().to_pydict()
    balls, names = np.array(plan["summary"]), plan["block"]
    limit = math.sqrt(2 - 2 * cosine) + 1e-9
    pairs = []
    for i, name in enumerate(names):
        apart = np.linalg.norm(balls[i:, 1:] - balls[i, 1:], axis=1) - balls[i:, 0] - balls[i, 0]
        pairs += [(name, names[i + int(j)]) for j in np.flatnonzero(apart <= limit)]

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same = batch.column("a")[i] == batch.column("b")[i]
                left = pickle.loads(batch.column("left")[i].as_buffer())
                right = left if same else pickle.loads(batch.column("right")[i].as_buffer())
                ids, counts, near = linked_vectors(left, right, same, cosine)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(near)],
                                                 ["vec_id", "links", "near"])

    return stored(meet(pairs, blocks, blocks).mapInArrow(traverse, "vec_id long, links long, near long"), "cover-tree")
