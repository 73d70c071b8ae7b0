"""All pairs of embeddings over a cosine similarity, by dual traversal of cover trees.

On unit vectors a cosine is a distance, so covering radii bound it.  The top of
the tree is fitted to a bounded sample: nested levels of centers, each level
with half the radius of the one above.  Every vector joins its nearest center,
and the cells are packed into a few tiles, or more where those would outgrow a
task's memory.  Pairs of tiles whose cells all lie too far apart are dropped; each
other pair is a task.  The task builds the trees of its two tiles and walks them
together: a pair of nodes is dropped if no members can be near enough, taken whole
if all must be, and else opened.

A task returns counts and a label per vector, not its pairs, so a large group of
near copies gives no more rows than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.components import components
from payforge.llm.corpus import read_table
from payforge.operators.joins import materialize

COSINE = 0.9
#: Vectors that the top of the tree is fitted to, at most.
SAMPLE = 1024
#: The vectors are cut into about this many tiles, so that their pairs keep many tasks busy ...
TILES = 4
#: ... but a tile holds at least so many vectors if there are enough, and at most so many bytes of them.
LEAST_TILE, TILE_BYTES = 2048, 1 << 24
#: Similarities that are held at once when nodes are compared member by member.
BLOCK = 1 << 21
#: Nodes with fewer members are not split further.
LEAF = 32
#: Distances this near to a bound count as undecided.
_SLACK = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float, most: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Centers further than `radius` apart that cover all points, and the nearest center of each point.

    None if that takes more than `most` centers.
    """
    open_, centers = np.arange(len(points)), []
    best, nearest = np.full(len(points), np.inf), np.zeros(len(points), dtype=np.int64)
    while len(open_):
        tried = open_[:128]
        between, chosen = distances(points[tried], points[tried]), []
        for i in range(len(tried)):
            if not chosen or between[i, chosen].min() > radius:
                chosen.append(i)
        far = distances(points, points[tried[chosen]])
        closest = far.argmin(axis=1)
        closer = far[np.arange(len(points)), closest] < best
        nearest[closer] = len(centers) + closest[closer]
        best = np.where(closer, far[np.arange(len(points)), closest], best)
        centers.extend(tried[chosen])
        if len(centers) > most:
            return None
        open_ = open_[best[open_] > radius]
    return np.array(centers), nearest


def sample_centers(points: np.ndarray) -> np.ndarray:
    """The finest level of centers of a sample, near ones next to each other.

    Centers of a level come first in the next one and so stay centers.  Levels
    end when they no longer group the points.
    """
    order, radius, top = np.arange(len(points)), 1.0, None
    while True:
        centers, nearest = cover(points[order], radius, len(points))
        if top is None:
            top = np.empty(len(points), dtype=np.int64)
            top[order] = nearest
        found = order[centers]
        if len(centers) > len(points) / 2 or radius < 0.1:
            return points[found[np.argsort(top[found], kind="stable")]]
        order, radius = np.concatenate((found, np.delete(order, centers))), radius / 2


class Node:
    """Part of a tile: the members' rows, a center and how far the members are from it at most."""

    __slots__ = ("children", "rows", "center", "radius")

    def __init__(self, points: np.ndarray, rows: np.ndarray, level: float):
        self.rows, self.children = rows, []
        mean = points[rows].sum(axis=0)
        self.center = mean / max(np.linalg.norm(mean), 1e-300)
        self.radius = float(distances(points[rows], self.center[None]).max()) if len(rows) > 1 else 0.0
        if len(rows) == 1:
            self.center = points[rows[0]]
        elif len(rows) > LEAF and self.radius > 0.05:
            # A level that hardly groups the members is left out: they are then compared one by one.
            level = min(level, self.radius) / 2
            parts = cover(points[rows], level, len(rows) // 8)
            if parts:
                order = np.argsort(parts[1], kind="stable")
                split = np.split(rows[order], np.flatnonzero(np.diff(parts[1][order])) + 1)
                self.children = [Node(points, part, level) for part in split] if len(split) > 1 else []


class Links:
    """Number of links and component label of each vector of a task."""

    def __init__(self, n: int):
        self.count, self.label = np.zeros(n, dtype=np.int64), np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give both ends of each pair the least label of their components."""
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label != self.label[self.label]).any():
                self.label = self.label[self.label]


def link_nodes(points: np.ndarray, a: Node, b: Node, most: float, cosine: float, links: Links) -> None:
    """Add all links between the members of two nodes, or within one if they are the same."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        apart = float(distances(a.center[None], b.center[None])[0, 0]) if a is not b else 0.0
        if apart - a.radius - b.radius > most + _SLACK:
            continue
        if apart + a.radius + b.radius < most - _SLACK:
            links.count[a.rows] += len(b.rows) - (a is b)
            if a is not b:
                links.count[b.rows] += len(a.rows)
            rows = np.concatenate((a.rows, b.rows))
            links.join(rows, np.full(len(rows), rows[0]))
        elif a is b and a.children:
            kids = a.children
            waiting.extend((kids[i], kids[j]) for i in range(len(kids)) for j in range(i, len(kids)))
        elif a is not b and (a.children or b.children):
            if a.children and (a.radius >= b.radius or not b.children):
                waiting.extend((kid, b) for kid in a.children)
            else:
                waiting.extend((a, kid) for kid in b.children)
        else:
            step = max(1, min(512, BLOCK // len(b.rows)))
            for k in range(0, len(a.rows), step):
                rows = a.rows[k : k + step]
                near = points[rows] @ points[b.rows].T >= cosine
                if a is b:
                    near[np.arange(len(rows)), np.arange(k, k + len(rows))] = False
                links.count[rows] += near.sum(axis=1)
                if a is not b:
                    links.count[b.rows] += near.sum(axis=0)
                i, j = np.nonzero(near)
                links.join(rows[i], b.rows[j])


def _units(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), size)


def _link_tiles(size: int, cosine: float, rows: pa.Table) -> pa.Table:
    ids, tiles = rows["id"].to_numpy(), rows["tile"].to_numpy()
    order = np.argsort(ids, kind="stable")  # so that labels are the least ids
    ids, tiles = ids[order], tiles[order]
    points = _units(rows["unit"].combine_chunks().take(pa.array(order)), size)
    links = Links(len(ids))
    trees = [Node(points, np.flatnonzero(tiles == t), 2.0) for t in np.unique(tiles)]
    if len(trees) == 2 or rows["own"][0].as_py():
        link_nodes(points, trees[0], trees[-1], np.sqrt(2 - 2 * cosine), cosine, links)
    some = links.count > 0
    return pa.table({"id": ids[some], "n_links": links.count[some], "label": ids[links.label[some]]})


def _links_of_size(units: DataFrame, size: int, cosine: float) -> DataFrame:
    """(id, n_links, label) from every task, for unit vectors of one length."""
    sample = units.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    centers = sample_centers(np.stack([np.frombuffer(u, dtype=np.float64) for u in sample["unit"]]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            far = distances(_units(b["unit"], size), centers)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_pydict(
                {"id": b["id"], "unit": b["unit"], "cell": pa.array(cell), "far": pa.array(far[np.arange(len(cell)), cell])}
            )

    cells = materialize(units.select("id", "unit").mapInArrow(assign, "id long, unit binary, cell long, far double"))
    totals = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).orderBy("cell").collect()

    # Every vector is sent to each tile within reach: the fewer tiles, the fewer copies.
    full = min(TILE_BYTES // (8 * size) or 1, max(LEAST_TILE, -(-sum(c["n"] for c in totals) // TILES)))
    # Cells side by side fill a tile; a cell larger than a tile is dealt over several.
    first, parts, tile, held = {}, {}, 0, 0
    members: dict[int, list] = {}
    for c in totals:
        if held and held + c["n"] > full:
            tile, held = tile + 1, 0
        first[c["cell"]], parts[c["cell"]] = tile, -(-c["n"] // full)
        for k in range(parts[c["cell"]]):
            members.setdefault(tile + k, []).append(c)
        tile, held = (tile, held + c["n"]) if parts[c["cell"]] == 1 else (tile + parts[c["cell"]], 0)
    between, most = distances(centers, centers), np.sqrt(2 - 2 * cosine)

    def within_reach(a: int, b: int) -> bool:
        x, y = ([c["cell"] for c in members[t]] for t in (a, b))
        radii = np.add.outer([c["radius"] for c in members[a]], [c["radius"] for c in members[b]])
        return bool((between[np.ix_(x, y)] - radii <= most + _SLACK).any())

    tasks: dict[int, list[int]] = {t: [] for t in members}
    n_tasks = 0
    for a in sorted(members):
        for b in sorted(t for t in members if t >= a):
            if a == b or within_reach(a, b):
                for t in {a, b}:
                    tasks[t].append(2 * n_tasks + (a == b))
                n_tasks += 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b["id"].to_numpy(zero_copy_only=False)
            tiles = [first[c] + int(i) % parts[c] for c, i in zip(b["cell"].to_pylist(), ids)]
            row = np.repeat(np.arange(len(tiles)), [len(tasks[t]) for t in tiles])
            task = np.array([k for t in tiles for k in tasks[t]], dtype=np.int64)
            for k in range(0, len(row), 20_000):
                r = row[k : k + 20_000]
                yield pa.RecordBatch.from_pydict({
                    "task": task[k : k + 20_000] // 2, "own": (task[k : k + 20_000] % 2).astype(bool),
                    "tile": np.array(tiles, dtype=np.int64)[r], "id": ids[r], "unit": b["unit"].take(pa.array(r)),
                })

    dealt = cells.mapInArrow(deal, "task long, own boolean, tile long, id long, unit binary")
    return dealt.groupBy("task").applyInArrow(lambda rows: _link_tiles(size, cosine, rows), "id long, n_links long, label long")


def unit_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, size, unit): vectors of length one as 8-byte numbers, without those that have no direction."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: dict[str, list] = {"id": [], "size": [], "unit": []}
            for i, v in zip(b.column(0).to_pylist(), b.column(1)):
                x = np.array(v.as_py() or [], dtype=np.float64) if v.is_valid and not v.values.null_count else np.zeros(0)
                most = np.abs(x).max(initial=0.0)
                if i is not None and 0 < most < np.inf:
                    x = x / most  # so that squares neither vanish nor overflow
                    for name, value in zip(out, (i, len(x), (x / np.linalg.norm(x)).tobytes())):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema({"id": pa.int64(), "size": pa.int64(), "unit": pa.binary()}))

    return vectors.select(F.col(key).cast("long"), vector).mapInArrow(scaled, "id long, size long, unit binary")


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(`key`, n_links, component_id, kept) for every row of `vectors`.

    Vectors link if their cosine is at least `cosine`; a component is named by
    its least key, whose vector is kept.  Vectors that are null or zero or hold
    nulls or non-finite numbers link with nothing, nor do those of different
    length.  Rows that repeat a key count as one vector.
    """
    units = materialize(unit_vectors(vectors, key, vector).dropDuplicates(["id"]))
    sizes = [r["size"] for r in units.select("size").distinct().collect()]
    found = [_links_of_size(units.filter(F.col("size") == n), n, cosine) for n in sizes]
    if not found:
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    links = materialize(reduce(DataFrame.union, found))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    named = counts.join(components(links.select("id", "label")).withColumnRenamed("node", "id"), "id").withColumnRenamed("id", "_id")
    out = vectors.select(key).join(named, F.col(key) == F.col("_id"), "left")
    return out.select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", key).alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
