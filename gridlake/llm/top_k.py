"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every task keeps its vectors in blocks.  Within a block each dimension has a
list of the rows in order of their component.  A query goes down the lists of
all dimensions at once, each from the end that adds most to its score, and
scores every row it meets in full.  The components at the depth reached bound
the score of all rows not met yet; the search of a block ends when that bound
is below the k-th best score so far, which is carried from block to block.

Queries come to the tasks in groups of fixed size, so memory stays bounded
however many there are, and vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import read_table, stored

SCALE = 256
K = 5
QUERY_EVERY = 50
BLOCK = 8_192
FIRST_DEPTH = 8
QUERY_GROUP = 4_096  # queries that are sent to the executors at once


class Block:
    """Vectors (one per row, whole numbers) with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.lists, axis=0)

    def search(self, query_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best`` (pairs of negated score and id, ascending) with this block's rows taken in."""
        dims = np.flatnonzero(query)
        rising = query[dims] < 0  # the smallest components add most
        size = len(self.ids)
        met = np.zeros(size, bool)
        depth, step = 0, FIRST_DEPTH
        while depth < size:
            if len(best) == k:
                at = np.where(rising, depth, size - 1 - depth)
                if int(self.sorted[at, dims] @ query[dims]) < -best[-1][0]:
                    break
            upto = min(size, depth + step)
            if not len(dims) or upto * len(dims) >= 4 * size:  # the lists have met nearly all rows by now
                upto, new = size, np.flatnonzero(~met)
            else:
                depths = np.arange(depth, upto)[:, None]
                rows = self.lists[np.where(rising, depths, size - 1 - depths), dims].ravel()
                new = np.unique(rows[~met[rows]])
            met[new] = True
            new = new[self.ids[new] != query_id]
            scores = self.vectors[new] @ query
            if len(best) == k:
                keep = scores >= -best[-1][0]
                new, scores = new[keep], scores[keep]
            elif len(new) > k:
                keep = scores >= np.partition(scores, -k)[-k]
                new, scores = new[keep], scores[keep]
            best = sorted([*best, *zip((-scores).tolist(), self.ids[new].tolist())])[:k]
            depth, step = upto, step * 2
        return best


def whole_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component times 256 and rounded down.

    Vectors that are null, or hold a null or non-finite component, take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of vectors of one length each."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    counts: dict[int, int] = {}

    def block(length: int) -> Block:
        ids, vectors = zip(*waiting.pop(length))
        counts.pop(length)
        return Block(np.concatenate(ids), np.concatenate(vectors))

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        column = batch.column(1)
        lengths = np.asarray(column.value_lengths())
        flat = column.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            vectors = flat[starts[rows][:, None] + np.arange(length)]
            waiting.setdefault(length, []).append((ids[rows], vectors))
            counts[length] = counts.get(length, 0) + len(rows)
            if counts[length] >= BLOCK:
                yield block(length)
    for length in list(waiting):
        yield block(length)


def search(vectors: DataFrame, queries: list[tuple[int, int, list[int]]], k: int) -> DataFrame:
    """The best ``k`` rows of each task for each query (number, id, vector) of its own length."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        [(number, vec_id, np.array(vector, np.int64)) for number, vec_id, vector in queries]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {}
        for block in _blocks(batches):
            for number, vec_id, vector in shared.value:
                if len(vector) == block.vectors.shape[1]:
                    best[number] = block.search(vec_id, vector, k, best.get(number, []))
        ids = {number: vec_id for number, vec_id, _ in shared.value}
        found = [(n, ids[n], vec_id, -score) for n, rows in best.items() for score, vec_id in rows]
        if found:
            names = ["number", "query_id", "vec_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    return vectors.mapInArrow(find, "number long, query_id long, vec_id long, score long")


def top_k(table: DataFrame, every: int = QUERY_EVERY, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Queries are the rows whose id is divisible by ``every``; rows with the
    query's own id are left out.  Equal scores rank by id.  Repeated rows are
    queries and candidates of their own.  Other columns are not read.
    """
    vectors = stored(whole_vectors(table), "vectors")
    queries = vectors.where(F.col("vec_id") % every == 0)
    groups = max(1, -(-queries.count() // (QUERY_GROUP // 2)))
    found = None
    for group in range(groups):  # each about half of QUERY_GROUP
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
        numbered = [(group + groups * i, row.vec_id, row.vector) for i, row in enumerate(sorted(rows))]
        part = search(vectors, numbered, k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches for every fiftieth vector of ``embeddings`` among all vectors."""
    return top_k(read_table(spark, folder, "embeddings"))
