"""Approximate nearest neighbours by counting collisions on query-centred projections.

Vectors are dealt into blocks. A block keeps one sorted array per random projection. A query opens a
window around its own projection in each of them and widens all windows together, step by step, which
has the effect of hashing anew with wider buckets. A vector that lies in enough windows at once is a
candidate, and candidates are verified on the original vectors. Every block is searched and no
candidate is dropped, so the result only misses neighbours that stay outside most windows.

Defined results: vectors that are NULL, zero or hold NULL, NaN or infinite components take no part, as
queries or candidates. Vectors of other lengths than the query's aren't compared with it. Rows with the
query's own id are no candidates. Ties go to the smaller id. An empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
BLOCK_ROWS = 4096
PROJECTIONS = 128
# A candidate lies in this share of the windows; a query stops widening with this many candidates
# per wanted neighbour in a block.
COLLISIONS = 0.5
CANDIDATES_PER_NEIGHBOUR = 32
_WIDEN = 1.25


def _takes_part(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, neighbour and distance of the ``k`` nearest candidates of every query in one block."""
    n, width = vectors.shape
    directions = np.random.default_rng(width).standard_normal((width, PROJECTIONS))
    projected, centres = vectors @ directions, queries @ directions
    order = np.argsort(projected, axis=0).T.copy()
    ranked = np.take_along_axis(projected.T, order, axis=1)
    enough = min(n, CANDIDATES_PER_NEIGHBOUR * k)
    # The first windows hold about a quarter of the block where it is densest.
    half = max(float(np.median(ranked[:, (5 * n) // 8] - ranked[:, (3 * n) // 8])) / 2, 1e-12)
    counts = np.zeros((len(queries), n), dtype=np.uint8)
    low = high = np.array([np.searchsorted(row, centre) for row, centre in zip(ranked, centres.T, strict=True)])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    waiting = np.arange(len(queries))
    while len(waiting):
        # Each window grows from ``low:high`` to ``lower:higher``; only what is new is counted.
        lower, higher = (
            np.array([np.searchsorted(row, centre, side) for row, centre in zip(ranked, edge.T, strict=True)])
            for edge, side in ((centres[waiting] - half, "left"), (centres[waiting] + half, "right"))
        )
        open_rows = np.ones(len(waiting), dtype=bool)
        for at, i in enumerate(waiting):
            new = [row[a:b] for row, a, b in zip(order, lower[:, at], low[:, at], strict=True)]
            new += [row[a:b] for row, a, b in zip(order, high[:, at], higher[:, at], strict=True)]
            counts[i] += np.bincount(np.concatenate(new), minlength=n).astype(np.uint8)
            near = np.flatnonzero(counts[i] >= COLLISIONS * PROJECTIONS)
            if len(near) < enough:
                continue
            open_rows[at] = False
            near = near[ids[near] != query_ids[i]]
            distance = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:k]
            found.append((np.full(len(best), query_ids[i]), ids[near][best], distance[best]))
        waiting, low, high = waiting[open_rows], lower[:, open_rows], higher[:, open_rows]
        half *= _WIDEN
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = rows["vector"].combine_chunks()
    return rows["vec_id"].to_numpy(), flat.flatten().to_numpy().reshape(len(rows), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, column: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance) of the nearest found.

    Both tables are dealt into blocks of a few thousand rows by a hash of the id, and each pair of
    blocks is one group, so no group grows with the data.
    """
    fields = [F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector")]
    rows, asked = (
        table.select(*fields).where(F.col("vec_id").isNotNull() & _takes_part(F.col("vector")))
        .withColumn("width", F.size("vector"))
        for table in (vectors, queries)
    )
    blocks, query_blocks = (max(1, -(-table.count() // BLOCK_ROWS)) for table in (rows, asked))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(block) and len(questions):
            found = search_block(*_matrix(block), *_matrix(questions), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ["width", "block", "query_block"]
    found = (
        dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys)
        .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
