"""Near-duplicate vectors: exact pairs above a cosine threshold by dual traversal of cover trees.

Vectors of one label are dealt to cells around pivots. Two cells are compared only if their covering
radii let them hold a pair within the threshold, and large cells are compared part by part. Within a pair of cells each side gets a cover tree,
nested levels of centres whose radii halve, and both trees are descended together: a pair of nodes
is dropped as soon as the distance of its centres exceeds both covering radii plus the threshold.
Where vectors of a label have no structure at all, nothing can be dropped early and the work grows
with the square of the label's distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.tables import batch_of

_RADII = (1.0, 0.5, 0.25)
_SLACK = 1e-6  # rounding of distances, far below any radius
_BLOCK = 1024
_GATHERED = 1_000_000
_LINKS = pa.schema([("vec_id", pa.int64()), ("linked", pa.int64()), ("lowest", pa.int64())])


def _unit(vectors: list[list[float]]) -> np.ndarray:
    x = np.array(vectors, float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class CoverTree:
    """Levels of centres over unit vectors. The last level is the points themselves.

    A level holds its centres, their covering radii over all points below, and where the children of
    each node of the level above begin.
    """

    def __init__(self, points: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, list[int]]] = []
        self.rows: np.ndarray = np.arange(0)
        groups = [np.arange(len(points))]
        for radius in (*_RADII, 0.0):
            centres, reach, starts, below = [], [], [0], []
            for left in groups:
                while len(left) > 1 and radius:
                    away = _distance(points[left] @ points[left[0]])
                    near = away <= radius
                    near[0] = True
                    centres.append(left[0])
                    reach.append(away[near].max())
                    below.append(left[near])
                    left = left[~near]
                centres += left.tolist()
                reach += [0.0] * len(left)
                below += np.split(left, len(left)) if len(left) else []
                starts.append(len(centres))
            self.rows = np.array(centres, int)
            self.levels.append((points[self.rows], np.array(reach), starts))
            groups = below


def close_pairs(a: CoverTree, b: CoverTree, least_cosine: float, level: int = 0, i: int = 0, j: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points of both trees whose cosine is at least the threshold, in batches, below nodes i and j of the level above."""
    (xa, ra, sa), (xb, rb, sb) = a.levels[level], b.levels[level]
    right = slice(sb[j], sb[j + 1])
    for at in range(sa[i], sa[i + 1], _BLOCK):
        left = slice(at, min(at + _BLOCK, sa[i + 1]))
        cosine = xa[left] @ xb[right].T
        if level == len(_RADII):
            p, q = np.nonzero(cosine >= least_cosine)
            yield a.rows[p + left.start], b.rows[q + right.start]
            continue
        reach = math.sqrt(2 - 2 * least_cosine) + _SLACK
        for p, q in zip(*np.nonzero(_distance(cosine) <= ra[left, None] + rb[right] + reach)):
            yield from close_pairs(a, b, least_cosine, level + 1, p + left.start, q + right.start)


def _gathered(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer batches, none larger than one of the given batches and _GATHERED pairs together."""
    held, size = [], 0
    for batch in batches:
        if len(batch[0]):
            held.append(batch)
            size += len(batch[0])
        if size >= _GATHERED:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``size`` rows reaches through the links a-b."""
    low = np.arange(size)
    while True:
        before, least = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low == before).all():
            return low


def _place(distinct: DataFrame, pivots: dict[str, np.ndarray]) -> DataFrame:
    """Each vector's nearest pivot of its space and the distance to it; cell -1 where the space has none."""
    schema = pa.schema([("space", pa.string()), ("vec_id", pa.int64()), ("copies", pa.int64()), ("cell", pa.int32()), ("distance", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces, ids, copies, vectors = (c.to_pylist() for c in batch.columns)
            rows = []
            for space, vec_id, n, vector in zip(spaces, ids, copies, vectors):
                away = _distance(pivots[space] @ _unit([vector])[0]) if space in pivots else np.zeros(1)
                cell = int(away.argmin())
                rows.append((space, vec_id, n, cell if space in pivots else -1, float(away[cell])))
            yield batch_of(rows, schema).append_column("embedding", batch.column(3))

    return distinct.select("space", "vec_id", "copies", "embedding").mapInArrow(run, "space string, vec_id long, copies long, cell int, distance double, embedding array<double>")


def _cell_pairs(placed: DataFrame, pivots: dict[str, np.ndarray], reach: float, part_rows: int) -> DataFrame:
    """space, cell, i, j: for each cell, the pairs of cells it is part of whose covering radii leave room for a link.

    ``own`` and ``others`` are the numbers of parts of the cell and of the other one. Vectors without
    pivots are listed only if they need more than one part.
    """
    cells = placed.groupBy("space", "cell").agg(F.max("distance").alias("radius"), F.ceil(F.count("*") / part_rows).cast("int").alias("parts")).checkpoint()
    radii: dict[str, np.ndarray] = {space: np.full(len(x), -math.inf) for space, x in pivots.items()}
    parts = {}
    for row in cells.where("cell >= 0").collect():
        radii[row.space][row.cell] = row.radius
        parts[row.space, row.cell] = row.parts
    pairs = []
    for space, x in pivots.items():
        near = _distance(x @ x.T) <= radii[space][:, None] + radii[space] + reach
        np.fill_diagonal(near, True)
        for i, j in zip(*(axis.tolist() for axis in np.nonzero(np.triu(near)))):
            pairs += [(space, cell, i, j, parts.get((space, cell), 1), parts.get((space, i + j - cell), 1)) for cell in {i, j}]
    unplaced = cells.where("cell < 0 AND parts > 1").select("space", "cell", F.col("cell").alias("i"), F.col("cell").alias("j"), F.col("parts").alias("own"), F.col("parts").alias("others"))
    return placed.sparkSession.createDataFrame(pairs, "space string, cell int, i int, j int, own int, others int").union(unplaced)


def _tiles(placed: DataFrame, pairs: DataFrame) -> GroupedData:
    """Bring each part of cell i together with each part of cell j, as one group (space, i, j, p, q)."""
    part, other = F.col("part"), F.col("other")
    swap = F.when(F.col("i") == F.col("j"), part > other).otherwise(F.col("cell") == F.col("j"))
    return (
        placed.join(F.broadcast(pairs), ["space", "cell"], "left")
        .select(
            "space", F.coalesce("i", F.lit(-1)).alias("i"), F.coalesce("j", F.lit(-1)).alias("j"), "vec_id", "copies", "cell", "embedding",
            F.pmod(F.xxhash64("vec_id"), F.coalesce("own", F.lit(1))).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.coalesce("others", F.lit(1)) - 1)).alias("other"),
        )
        .select("space", "i", "j", F.when(swap, other).otherwise(part).alias("p"), F.when(swap, part).otherwise(other).alias("q"), "vec_id", "copies", "cell", "part", "embedding")
        .groupBy("space", "i", "j", "p", "q")
    )


def _compare_cells(least_cosine: float):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, copies, cell, part = (rows[c].to_numpy() for c in ("vec_id", "copies", "cell", "part"))
        points = _unit(rows["embedding"].to_pylist())
        i, j, p, q = (k.as_py() for k in key[1:])
        left, right = np.flatnonzero((cell == i) & (part == p)), np.flatnonzero((cell == j) & (part == q))
        if not len(left) or not len(right):
            return _LINKS.empty_table()
        alone = (i, p) == (j, q)
        tree = CoverTree(points[left])
        linked, lowest = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in _gathered(close_pairs(tree, tree if alone else CoverTree(points[right]), least_cosine)):
            a, b = left[a], right[b]
            if alone:  # every pair is found from both sides
                a, b = a[a < b], b[a < b]
            linked += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            lowest = local_components(len(ids), lowest[a], lowest[b])[lowest]
        hit = np.flatnonzero(linked)
        return pa.Table.from_arrays([pa.array(ids[hit]), pa.array(linked[hit].astype(np.int64)), pa.array(ids[lowest[hit]])], schema=_LINKS)

    return compare


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, cell_rows: int = 1000, max_pivots: int = 512, part_rows: int = 4000) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) with equal labels and a cosine of ``least_cosine`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable) and kept (true for that vector). Vectors that are null, empty, zero or hold null or
    non-finite components, and vectors without a label, link with nothing; so do vectors of different
    lengths. Rows that are equal in all three columns count once, and other columns are ignored.

    There is one cell for each ``cell_rows`` distinct vectors, but ``max_pivots`` at most, which
    bounds what is broadcast. Cells of more than ``part_rows`` vectors are split into parts, which
    bounds what one comparison holds in memory.
    """
    values = F.col("embedding")
    sound = F.col("label").isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(values, lambda x: x != 0)
    rows = (
        vectors.select(F.col("vec_id").cast("long"), values.cast("array<double>").alias("embedding"), "label")
        .distinct()
        .select("vec_id", "embedding", F.when(sound, F.concat_ws(":", F.col("label").cast("string"), F.size(values).cast("string"))).alias("space"))
        .checkpoint()
    )
    distinct = rows.where("space IS NOT NULL").groupBy("space", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()

    chosen = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(max_pivots, distinct.count() // cell_rows)).select("space", "embedding").collect()
    pivots = {space: _unit([r.embedding for r in chosen if r.space == space]) for space in {r.space for r in chosen}}
    placed = _place(distinct, pivots).checkpoint()
    pairs = _cell_pairs(placed, pivots, math.sqrt(2 - 2 * least_cosine) + _SLACK, part_rows)
    links = (
        _tiles(placed, pairs)
        .applyInArrow(_compare_cells(least_cosine), "vec_id long, linked long, lowest long")
        .checkpoint()
    )
    groups = connected_components(links.select("vec_id", "lowest")).withColumnRenamed("node", "vec_id")
    named = (
        distinct.join(links.groupBy("vec_id").agg(F.sum("linked").alias("linked")), "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("space", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .checkpoint()
    )
    return rows.join(named, ["space", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
