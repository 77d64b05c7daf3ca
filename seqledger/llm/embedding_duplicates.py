"""Near-duplicate embeddings: all pairs of equal label with a cosine above a threshold.

Vectors are scaled to length one and turned onto the principal axes of the data, so their
leading coordinates carry most of the length. Equal vectors are one point with a weight.
Points are sorted along the first axes into tiles of bounded size. Two tiles are compared only
if the boxes around their leading coordinates come near enough; then the product over leading
coordinates is added up block by block, and a pair is dropped as soon as that sum plus the
product of the remaining lengths cannot reach the threshold. What is left is decided on the
original vectors in double precision.

A tile pair returns the number of links of each point and a forest that joins its linked
points, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.components import components
from seqledger.session import materialise

TILE = 1024
AXES = 2
_BLOCK = 8
_SLACK = 1e-9


def _usable(vector: str) -> str:
    """SQL: the vector has a length and all its components are finite numbers."""
    return (f"{vector} is not null and size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
            f" and exists({vector}, x -> x != 0)")


def _moments(points: DataFrame) -> np.ndarray | None:
    """Sum of outer products of all vectors, from one small matrix per task."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _unit(_matrix(batch.column(0)))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "value"])

    rows = points.select("vector").mapInArrow(of_batches, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    size = int(len(rows) ** 0.5)
    return np.array([row.value for row in rows]).reshape(size, size) if rows else None


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _turned(points: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add each vector's coordinates on the principal axes."""
    shared = points.sparkSession.sparkContext.broadcast(axes)
    schema = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    place = points.columns.index("vector")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _unit(_matrix(batch.column(place))) @ shared.value
            splits = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * turned.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(splits, pa.array(turned.ravel()))],
                                             names=[*batch.schema.names, "turned"])

    return points.mapInArrow(of_batches, f"{schema}, turned array<double>")


def _tiles(points: DataFrame, threshold: float) -> DataFrame:
    """Cut the points of each label into tiles along the leading axes.

    The first axes are cut into slabs as wide as linked points can lie apart; a slab cell is
    split further by a hash into tiles of about TILE points."""
    reach = (2 * (1 - threshold)) ** 0.5
    cells = [F.floor(F.col("turned")[i] / reach).cast("int").alias(f"cell{i}") for i in range(AXES)]
    placed = points.select("*", *cells)
    names = ["label", *(f"cell{i}" for i in range(AXES))]
    sizes = placed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).withColumn("parts", F.ceil(F.col("_n") / TILE).cast("int"))
    return placed.join(sizes.drop("_n"), names).withColumn("part", F.pmod(F.xxhash64("point"), F.col("parts")).cast("int"))


def _linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two sets of turned unit vectors that may reach the threshold."""
    rest = lambda x: np.sqrt(np.maximum(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1], 0))
    left, right = rest(a), rest(b)
    head = min(_BLOCK, a.shape[1])
    sums = a[:, :head] @ b[:, :head].T
    bound = np.outer(left[:, head], right[:, head]) if head < a.shape[1] else 0.0
    i, j = np.nonzero(sums + bound >= threshold - _SLACK)
    sums = sums[i, j]
    while head < a.shape[1] and len(i):
        to = min(head + _BLOCK, a.shape[1])
        sums = sums + np.einsum("ij,ij->i", a[i, head:to], b[j, head:to])
        bound = left[i, to] * right[j, to] if to < a.shape[1] else 0.0
        near = sums + bound >= threshold - _SLACK
        i, j, sums, head = i[near], j[near], sums[near], to
    return i, j


def _forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indices of pairs that join the same points as all pairs, without cycles."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    kept = []
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(k)
    return np.array(kept, dtype=np.int64)


def _compare(threshold: float):
    """Links between two tiles: rows (point, links) and, with links 0, (point, other)."""

    def compare(rows: pa.Table) -> pa.Table:
        second = rows["second"].combine_chunks()
        same = not second.true_count
        x = _table(rows.filter(pc.invert(second)))
        y = x if same else _table(rows.filter(second))
        i, j = _linked(x["turned"], y["turned"], threshold)
        if same:
            i, j = i[i < j], j[i < j]
        exact = np.einsum("ij,ij->i", _unit(x["vector"][i]), _unit(y["vector"][j])) >= threshold if len(i) else np.zeros(0, bool)
        i, j = i[exact], j[exact]
        a, b = x["point"][i], y["point"][j]
        points, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        links = np.bincount(at, np.concatenate([y["weight"][j], x["weight"][i]]), len(points)).astype(np.int64)
        tree = _forest(a, b)
        return pa.table({
            "point": np.concatenate([points, a[tree]]).astype(np.int64), "links": np.concatenate([links, np.zeros(len(tree), np.int64)]),
            "other": pa.array(np.concatenate([points, b[tree]]).astype(np.int64))})

    return compare


def _table(rows: pa.Table) -> dict[str, np.ndarray]:
    rows = rows.combine_chunks()
    width = len(rows["turned"][0]) if len(rows) else 1
    columns = {name: rows[name].to_numpy() for name in ("point", "weight")}
    return columns | {name: rows[name].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, width) for name in ("turned", "vector")}


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per row with a
    vec_id: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable, itself included) and ``kept`` (vec_id = component_id). Rows with a null
    label, and vectors that are null, empty, all zero or hold nulls or non-finite numbers,
    link with nothing; so do vectors of different dimensions."""
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where("label is not null").where(_usable("vector")).withColumn("label", F.struct("label", F.size("vector").alias("size")))
    points = materialise(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("weight")), "points")
    links, joins = [], []
    for (size,) in points.select("label.size").distinct().collect():
        of_size = points.where(F.col("label.size") == size)
        axes = np.linalg.eigh(_moments(of_size))[1][:, ::-1]
        wide = of_size if size >= AXES else of_size.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), AXES - size)))
        axes = axes if size >= AXES else np.eye(AXES)
        tiles = materialise(_tiles(_turned(wide.withColumn("label", F.col("label.label")), axes), threshold), "tiles")
        found = materialise(_tile_links(tiles, threshold), "tile-links")
        links.append(found.where("links > 0").select("point", "links"))
        joins.append(found.where("links = 0").select(F.col("point").alias("a"), F.col("other").alias("b")))
    member = usable.join(points, ["label", "vector"]).select("vec_id", "point", "weight")
    if links:
        for more_links, more_joins in zip(links[1:], joins[1:], strict=True):
            links[0], joins[0] = links[0].unionByName(more_links), joins[0].unionByName(more_joins)
        member = member.join(links[0].groupBy("point").agg(F.sum("links").alias("links")), "point", "left").join(
            components(joins[0]).withColumnRenamed("node", "point"), "point", "left")
    else:
        member = member.withColumns({"links": F.lit(0), "component": F.lit(None).cast("long")})
    member = member.select(F.col("vec_id").alias("_vec"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "point").alias("component_id"))
    return rows.select("vec_id").join(member, F.col("vec_id") == F.col("_vec"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _tile_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare every tile with itself and with the tiles of the same label in its own and the
    neighbouring cells."""
    names = ["label", *(f"cell{i}" for i in range(AXES)), "part"]
    which = tiles.select(*names).distinct()
    other = which.select(*[F.col(name).alias(f"_{name}") for name in names])
    near = F.col("label") == F.col("_label")
    for i in range(AXES):
        near &= F.abs(F.col(f"_cell{i}") - F.col(f"cell{i}")) <= 1
    first, second = F.struct(*names[1:]), F.struct(*[F.col(f"_{name}") for name in names[1:]])
    pairs = which.join(other, near).where(first <= second).select(
        F.xxhash64(*names, *[f"_{name}" for name in names]).alias("pair"), "*", (first == second).alias("_same"))
    sides = pairs.select("pair", *names, F.lit(False).alias("second")).unionByName(
        pairs.where("not _same").select("pair", *[F.col(f"_{name}").alias(name) for name in names], F.lit(True).alias("second")))
    return tiles.join(sides, names).select("pair", "second", "point", "weight", "turned", "vector").groupBy("pair").applyInArrow(
        _compare(threshold), "point long, links long, other long")
