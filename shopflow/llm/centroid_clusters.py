"""Exact k-means over integer vectors, with a vantage-point tree over the centroids.

In each round the tree is rebuilt on the driver, which holds nothing but the
centroids, and broadcast.  Every vector searches it best first: of the branches
not yet entered it takes the one with the smallest possible distance, and stops
when that exceeds its best distance so far.  Distances are whole numbers, and a
branch that could hold an equal distance is entered, so ties are decided exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import stored
from shopflow.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
#: Integer components are held within this bound, so that a squared distance of 64 components fits 64 bits.
LIMIT = 1 << 27
#: Centroids in a leaf of the tree, at most.
LEAF = 4
#: Vectors that search the tree together.
STEP_ROWS = 4096
#: Allowance for rounding in the square roots that bound a branch.
SLACK = 1e-5


@dataclass
class Node:
    """A leaf with its centroids' numbers, or one vantage centroid and two branches.

    ``branches`` holds for each branch its node's number and the least and
    greatest distance of its centroids from the vantage centroid.
    """

    members: list[int]
    branches: list[tuple[int, float, float]]


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = vectors - centre
    return np.einsum("ij,ij->i", gap, gap)


class VantageTree:
    """Nearest centroid of integer vectors; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.nodes: list[Node] = []
        self._build(list(range(len(centroids))))

    def _build(self, members: list[int]) -> int:
        number = len(self.nodes)
        node = Node(members, [])
        self.nodes.append(node)
        if len(members) > LEAF:
            vantage, rest = members[0], np.array(members[1:])
            far = np.sqrt(squared_distances(self.centroids[rest], self.centroids[vantage]).astype(float))
            order = np.argsort(far, kind="stable")
            node.members = [vantage]
            for half in np.array_split(order, 2):
                node.branches.append((self._build(rest[half].tolist()), float(far[half].min()), float(far[half].max())))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the squared distance to it, for each row."""
        rows = len(vectors)
        best = np.full(rows, np.iinfo(np.int64).max)
        owner = np.full(rows, len(self.centroids))
        bound = np.full((rows, len(self.nodes)), np.inf)
        bound[:, 0] = 0
        open_rows = np.arange(rows)
        while len(open_rows):
            choice = bound[open_rows].argmin(axis=1)
            low = bound[open_rows, choice]
            within = low <= np.sqrt(best[open_rows].astype(float)) + SLACK
            open_rows, choice = open_rows[within & np.isfinite(low)], choice[within & np.isfinite(low)]
            for number in np.unique(choice):
                here = open_rows[choice == number]
                node, part = self.nodes[number], vectors[here]
                for centroid in node.members:
                    distance = squared_distances(part, self.centroids[centroid])
                    closer = (distance < best[here]) | ((distance == best[here]) & (centroid < owner[here]))
                    best[here[closer]], owner[here[closer]] = distance[closer], centroid
                for branch, least, greatest in node.branches:
                    away = np.sqrt(distance.astype(float))
                    bound[here, branch] = np.maximum(bound[here, number], np.maximum(least - away, away - greatest))
                bound[here, number] = np.inf
        return owner, best


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, floor(``scale`` x component), of vectors with ``size`` finite components."""
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    whole = F.transform(values, lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x * scale))))
    return vectors.where((F.size(vector_col) == size) & finite).select(F.col(id_col).alias("id"), whole.alias("vector"))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP_ROWS):
            part = batch.slice(start, STEP_ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def _moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the mean vector of each centroid's vectors; a centroid without any stays."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    k, width = centroids.shape

    def sums(batches):
        total = np.zeros((k, width + 1), np.int64)
        for _, matrix in _steps(batches):
            owner, _ = tree.value.nearest(matrix)
            np.add.at(total, owner, np.column_stack([np.ones(len(matrix), np.int64), matrix]))
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                         ["cluster", "place", "total"])

    partial = vectors.select("vector").mapInArrow(sums, "cluster bigint, place bigint, total bigint")
    found = np.zeros((k, width + 1), object)
    for cluster, place, total in partial.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        found[cluster, place] = int(total)
    moved = centroids.copy()
    for cluster in np.flatnonzero(found[:, 0]):
        moved[cluster] = [total // found[cluster, 0] for total in found[cluster, 1:]]
    return moved


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of each integer vector, and the final centroids.

    ``vectors`` has the columns of :func:`integer_vectors`; ``start`` holds the
    first centroids as rows.  Each round assigns all vectors and moves the
    centroids; a last assignment follows.  Repeated rows count as often as they occur.
    """
    centroids = start
    for _ in range(rounds):
        centroids = _moved_centroids(vectors, centroids)
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches):
        for part, matrix in _steps(batches):
            owner, distance = tree.value.nearest(matrix)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(owner.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return stored(vectors.mapInArrow(assign, f"id {kind}, cluster int, distance bigint")), centroids


def first_centroids(vectors: DataFrame, order: Column, k: int = CLUSTERS) -> np.ndarray:
    """The ``k`` vectors that come first by ``order``, ties by id and vector; fewer if there are fewer."""
    rows = vectors.orderBy(order, "id", "vector").limit(k).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64)


def clusters_with_inertia(vectors: DataFrame, id_col: str, vector_col: str, order: Column, k: int = CLUSTERS,
                          rounds: int = ROUNDS) -> DataFrame:
    """Cluster of every usable vector, with the summed distances of its cluster and of all.

    Returns ``id``, ``cluster``, squared ``distance``, ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``, the digest of the cluster's centroid as
    comma-joined integers.  The first ``k`` vectors by ``order``, an expression of
    ``id``, start as centroids.  Vectors that are null, of another length or not
    finite are left out; if none is left the result is empty.
    """
    whole = stored(integer_vectors(vectors, id_col, vector_col))
    start = first_centroids(whole, order, k)
    if not len(start):
        return whole.selectExpr("id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                "'' as centroid_sha256")
    placed, centroids = cluster_vectors(whole, start, rounds)
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    table = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    known = vectors.sparkSession.createDataFrame(
        table, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every usable embedding; the first centroids are chosen by a hash of the id."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    found = clusters_with_inertia(read_table(spark, base, "embeddings"), "vec_id", "embedding", order)
    return found.withColumnRenamed("id", "vec_id")
