"""Near-duplicate vectors by cosine, compared tile by tile in principal-component order.

Vectors are scaled to length one and turned to the principal axes of all of them, which changes
no product. Tiles are cut along the first axis; two tiles meet only if points in them can be near
enough. Within a pair of tiles the leading components are multiplied first. What the others could
still add is at most the product of their norms, so most pairs stop there, and only the rest are
multiplied out. Equal vectors are merged beforehand and count by their number.

Each vector travels once to every tile that it must meet. Tiles therefore grow with the square root of
the table, up to a size that fits a task, so that vectors travel less often than tiles of one size need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table
from shelfcast.llm.components import connected_components
from shelfcast.session import staged

#: Tiles hold at least so many vectors, unless these take more than the bytes below.
LEAST_TILE = 2048
TILE_BYTES = 16 << 20
#: Bins along the first axis from which tiles are made, and components multiplied first.
BINS = 2048
LEADING = 16
#: Pairs of vectors that are looked at together, and links that wait before they are merged to components.
PAIRS_AT_ONCE = 1 << 22


def tile_size(vectors: int, length: int) -> int:
    """Vectors in a tile for a table of so many vectors of this length."""
    return max(1, min(TILE_BYTES // (8 * length), max(LEAST_TILE, int(32 * vectors ** 0.5))))


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Columns: axes by falling share of the squared lengths, from sums over all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            if batch.num_rows:
                rows = _unit(batch["vector"])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimension ** 2)), pa.array(total.ravel())], ["cell", "x"])

    cells = vectors.select("vector").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    moments = np.zeros(dimension ** 2)
    moments[cells.cell.to_numpy()] = cells.x.to_numpy()
    return np.linalg.eigh(moments.reshape(dimension, dimension))[1][:, ::-1].copy()


def tile_plan(counts: np.ndarray, reach: float, tile: int) -> np.ndarray:
    """For each bin along the first axis: its first tile, number of tiles, and the first and last
    tile that its vectors must meet. Small neighbouring bins share a tile, large ones have many."""
    width, plan, runs, at = 2.0 / len(counts), np.zeros((len(counts), 4), np.int64), [], 0
    start, held = 0, 0
    for k, n in enumerate(counts.tolist()):
        held += n
        if held >= tile or k == len(counts) - 1:
            runs.append((start, k, at, max(1, -(-held // tile))))
            at += runs[-1][3]
            start, held = k + 1, 0
    for a, b, first, n in runs:
        near = [r for r in runs if (max(a, r[0]) - min(b, r[1]) - 1) * width <= reach]
        plan[a:b + 1] = first, n, near[0][2], near[-1][2] + near[-1][3] - 1
    return plan


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs with a product of at least ``least``, in runs; each pair once if ``same``.

    The norm of the components left out is one more leading component, so that a single product
    gives the bound of a pair. It is taken in single precision, with a margin for its rounding.
    """
    short = [np.column_stack([x[:, :LEADING], np.sqrt((x[:, LEADING:] ** 2).sum(axis=1))]).astype(np.float32) for x in (a, b)]
    at = 0
    while at < len(a):
        first = at if same else 0
        stop = at + max(1, PAIRS_AT_ONCE // max(1, len(b) - first))
        x, y = np.nonzero(short[0][at:stop] @ short[1][first:].T >= least - 1e-5)
        x, y = x + at, y + first
        if same:
            x, y = x[x < y], y[x < y]
        for k in range(0, len(x), 1 << 16):
            i, j = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
            near = np.einsum("ij,ij->i", a[i], b[j]) >= least
            yield i[near], j[near]
        at = stop


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that links reach from each position."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def merged_links(n: int, links: Iterable[tuple[np.ndarray, np.ndarray]], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` positions, the weight that it links to and the smallest position that it
    reaches. Links are merged as they come, so a large group of near copies takes no more memory."""
    total, waiting, size = np.zeros(n, np.int64), [], 0
    for x, y in links:
        np.add.at(total, x, weight[y])
        np.add.at(total, y, weight[x])
        waiting.append((x, y))
        size += len(x)
        if size > PAIRS_AT_ONCE:
            waiting, size = [(np.arange(n), _roots(n, *map(np.concatenate, zip(*waiting))))], 0
    return total, _roots(n, *map(np.concatenate, zip(*waiting))) if waiting else np.arange(n)


def similar_vectors(rows: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                    tile: int | None = None) -> DataFrame:
    """Link all vectors with a cosine of at least ``least``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links reach, itself included) and ``kept`` (it is its own
    id). Vectors link with those of their own length. Null and zero vectors and those with null or
    non-finite components link with nothing, nor do rows without an id. Repeated rows link with
    each other; different vectors under one id are compared like any others. An empty table gives an
    empty result; further columns are ignored. ``tile`` sets the number of vectors compared together.
    """
    source = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    alone = source.where(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = sorted(r.n for r in source.where(valid).select(F.size("vector").alias("n")).distinct().collect())
    return reduce(DataFrame.unionByName, [links_of_length(source.where(valid & (F.size("vector") == n)), n, least, tile) for n in lengths] + [alone])


def links_of_length(source: DataFrame, length: int, least: float, tile: int | None) -> DataFrame:
    """Link valid vectors ``(vec_id, vector)`` of one length."""
    distinct = source.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    distinct = staged(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    axes, reach = principal_axes(distinct, length), np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def bins(first: np.ndarray) -> np.ndarray:
        return np.clip((first + 1) / 2 * BINS, 0, BINS - 1).astype(np.int64)

    def first_axis(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(bins(_unit(batch["vector"]) @ axes[:, 0]))], ["bin"])

    counts = np.zeros(BINS, np.int64)
    for bin_, n in distinct.select("vector").mapInArrow(first_axis, "bin long").groupBy("bin").count().collect():
        counts[bin_] = n
    plan = tile_plan(counts, reach, tile or tile_size(int(counts.sum()), length))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned, node = _unit(batch["vector"]) @ axes, batch["node"].to_numpy()
                first, n, low, high = plan[bins(turned[:, 0])].T
                own = first + (node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % n
                yield pa.RecordBatch.from_arrays([batch["node"], batch["weight"], pa.array([r.tobytes() for r in turned], pa.binary()),
                                                  pa.array(own), pa.array(low), pa.array(high)], ["node", "weight", "vector", "tile", "low", "high"])

    def compare(table: pa.Table) -> pa.Table:
        side, node, weight = (table[c].to_numpy() for c in ("tile", "node", "weight"))
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(side), -1)
        a, b = np.flatnonzero(side == side.min()), np.flatnonzero(side == table["j"][0].as_py())
        same = table["i"][0].as_py() == table["j"][0].as_py()
        if not same and side.min() == side.max():  # the other tile is empty
            return table.slice(0, 0).select(["node", "node", "weight"]).rename_columns(["a", "b", "n"])
        links, root = merged_links(len(side), ((a[x], b[y]) for x, y in linked_pairs(vectors[a], vectors[b], least, same)), weight)
        has = np.flatnonzero(links)
        return pa.table({"a": node[has], "b": node[root[has]], "n": links[has]})

    placed = distinct.mapInArrow(place, "node long, weight long, vector binary, tile long, low long, high long")
    pairs = (placed.withColumn("other", F.explode(F.sequence("low", "high")))
             .select("node", "weight", "vector", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))
    links = staged(pairs.groupBy("i", "j").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    roots = connected_components(links)
    smallest = roots.join(distinct, "node").groupBy("root").agg(F.min("id").alias("component_id"))
    found = (distinct.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
             .join(roots.join(smallest, "root"), "node", "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    joined = source.join(found, "vector").select("vec_id", "n_links", "component_id")
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links at a cosine of 0.95 among all rows of ``embeddings``, whatever their labels."""
    return similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
