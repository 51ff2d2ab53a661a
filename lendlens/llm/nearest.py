"""Approximate nearest neighbours with a navigable small-world graph per shard.

Each shard of vectors gets a hierarchical graph, kept as flat arrays of
neighbour positions. Queries walk every shard's graph, and the shards' results
are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm.storage import saved

VECTORS_PER_SHARD = 4_000
QUERIES_PER_BLOCK = 1_000
#: Nodes whose links each walk follows at once.
NODES_PER_STEP = 8
#: Vectors compared at once with those before them while a graph is built.
NODES_PER_BLOCK = 500


class SmallWorldGraph:
    """Layers of neighbour lists over vectors; the lowest holds all, each higher one a fraction."""

    def __init__(self, vectors: np.ndarray, layers: np.ndarray | None = None, entry: int = 0, degree: int = 12) -> None:
        self.vectors, self.degree, self.entry = vectors, degree, entry
        self.layers = np.full((1, len(vectors), 2 * degree), -1, np.int32) if layers is None else layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 12, breadth: int = 64, seed: int = 5) -> SmallWorldGraph:
        """Links each vector to spread-out near ones among those before it, and back, in every layer it belongs to."""
        graph = cls(vectors, degree=degree)
        tops = (-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / math.log(degree)).astype(int)
        graph.layers = np.full((tops.max() + 1, len(vectors), 2 * degree), -1, np.int32)
        graph.entry = int(tops.argmax())
        for layer, links in enumerate(graph.layers):
            members = np.flatnonzero(tops >= layer)
            linked: list[list[int]] = [[] for _ in vectors]
            for start in range(0, len(members), NODES_PER_BLOCK):
                block, before = members[start : start + NODES_PER_BLOCK], members[: start + NODES_PER_BLOCK]
                far = _squared_distances(vectors[block], vectors[before])
                far[before >= block[:, None]] = np.inf
                near = np.argpartition(far, min(breadth, len(before)) - 1, axis=1)[:, :breadth]
                for node, found in zip(block.tolist(), before[near]):
                    for other in graph._spread(node, found[found < node], degree):
                        linked[node].append(other)
                        linked[other].append(node)
            for node in members.tolist():
                chosen = linked[node] if len(linked[node]) <= 2 * degree else graph._spread(node, np.array(linked[node]), 2 * degree)
                links[node, : len(chosen)] = chosen
        return graph

    def _spread(self, node: int, near: np.ndarray, most: int) -> list[int]:
        """Near ones, nearest first, leaving out those closer to one already chosen than to the node itself."""
        steps = self.vectors[near] - self.vectors[node]
        far = np.einsum("ij,ij->i", steps, steps)
        order = np.argsort(far, kind="stable")
        near, far, steps = near[order], far[order], steps[order]
        closer = _squared_distances(steps, steps) < far
        chosen: list[int] = []
        hidden = np.zeros(len(near), bool)
        for i in range(len(near)):
            if not hidden[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                hidden |= closer[i]
        return near[chosen].tolist()

    def _walk(self, queries: np.ndarray, entries: np.ndarray, breadth: int, layer: int) -> np.ndarray:
        """For each query, the nearest vectors met on a best-first walk that keeps `breadth` of them, nearest first; -1 fills up."""
        links, vectors = self.layers[layer], self.vectors
        rows = np.arange(len(queries))[:, None]
        # The last column stands for missing links.
        met = np.zeros((len(queries), len(vectors) + 1), bool)
        met[rows, entries] = met[:, -1] = True
        steps = vectors[entries] - queries[:, None]
        kept, far = entries, np.where(entries < 0, np.inf, np.einsum("ijk,ijk->ij", steps, steps))
        ahead = entries >= 0
        while (walking := np.flatnonzero(ahead.any(axis=1))).size:
            nodes, reach, left, place = kept[walking], far[walking], ahead[walking], np.arange(len(walking))[:, None]
            at = np.where(left, reach, np.inf)
            at = np.argpartition(at, NODES_PER_STEP - 1, axis=1)[:, :NODES_PER_STEP] if at.shape[1] > NODES_PER_STEP else np.arange(at.shape[1])[None]
            near = np.where(left[place, at][:, :, None], links[nodes[place, at]], -1).reshape(len(walking), -1)
            left[place, at] = False
            row, column = np.nonzero(~met[walking[:, None], near])
            # Two of the nodes may lead to the same one.
            first = np.unique(row * len(vectors) + near[row, column], return_index=True)[1]
            row, column = row[first], column[first]
            found = near[row, column]
            met[walking[row], found] = True
            steps = vectors.take(found, axis=0)
            steps -= queries.take(walking[row], axis=0)
            further = np.full(near.shape, np.inf)
            further[row, column] = np.einsum("ij,ij->i", steps, steps)
            reach = np.concatenate([reach, further], axis=1)
            nodes = np.concatenate([nodes, np.where(further < np.inf, near, -1)], axis=1)
            left = np.concatenate([left, further < np.inf], axis=1)
            if nodes.shape[1] > breadth:
                best = np.argpartition(reach, breadth - 1, axis=1)[:, :breadth]
                nodes, reach, left = (np.take_along_axis(x, best, axis=1) for x in (nodes, reach, left))
            if nodes.shape[1] > kept.shape[1]:
                more = ((0, 0), (0, nodes.shape[1] - kept.shape[1]))
                kept, far, ahead = np.pad(kept, more, constant_values=-1), np.pad(far, more, constant_values=np.inf), np.pad(ahead, more)
            kept[walking], far[walking], ahead[walking] = nodes, reach, left
        return np.take_along_axis(kept, np.argsort(far, axis=1, kind="stable"), axis=1)

    def nearest(self, queries: np.ndarray, count: int, breadth: int) -> np.ndarray:
        """Positions of the nearest vectors found for each query, nearest first; -1 fills up short rows."""
        near = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.layers) - 1, -1, -1):
            near = self._walk(queries, near, 1 if layer else max(breadth, count), layer)
        return near[:, :count]


def _squared_distances(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return (ours**2).sum(1)[:, None] + (theirs**2).sum(1) - 2 * ours @ theirs.T


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def build_graphs(table: pa.Table) -> pa.Table:
    """One row for a shard: its vectors, their ids, and the graph's neighbour array."""
    table = table.combine_chunks()
    graph = SmallWorldGraph.build(matrix(table["vector"].chunk(0)))
    return pa.table(
        {
            "size": table["size"][:1], "shard": table["shard"][:1], "entry": pa.array([graph.entry], pa.int32()),
            "layers": pa.array([len(graph.layers)], pa.int32()), "links": pa.array([graph.layers.ravel()], pa.list_(pa.int32())),
            "vectors": pa.array([graph.vectors.ravel()], pa.list_(pa.float64())), "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        }
    )


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, count: int = 10, key: str = "vec_id", vector: str = "embedding", breadth: int = 96
) -> DataFrame:
    """The `count` nearest rows of `table` for each query: query_id, rank (from 1), the key, and the Euclidean distance as score.

    A row is never its own neighbour. Ties go to the smaller key. Vectors that are
    null, all zero, or hold a null or non-finite component take no part, and
    vectors of different lengths are never compared. Equal vectors are one node of
    the graph, with as many of their smallest keys as a result can show.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)

    def prepared(rows: DataFrame) -> DataFrame:
        return rows.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("size"))

    same = Window.partitionBy("vector").orderBy("id")
    vectors = (
        prepared(table).withColumn("place", F.row_number().over(same)).where(F.col("place") <= count + 1)
        .groupBy("vector", "size").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    shards = 1 + table.count() // VECTORS_PER_SHARD
    graphs = saved(
        vectors.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .groupBy("size", "shard")
        .applyInArrow(
            build_graphs,
            "size int, shard int, entry int, layers int, links array<int>, vectors array<double>, ids array<array<bigint>>",
        )
    )
    blocks = 1 + queries.count() // QUERIES_PER_BLOCK
    asked = (
        prepared(queries).groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, layers = batch["size"][row].as_py(), batch["layers"][row].as_py()
                vectors = batch["vectors"][row].values.to_numpy().reshape(-1, size)
                links = batch["links"][row].values.to_numpy().reshape(layers, len(vectors), -1)
                graph = SmallWorldGraph(vectors, links, batch["entry"][row].as_py(), links.shape[2] // 2)
                ids, asked = batch["ids"][row].values, batch["asked"][row].values
                places = matrix(asked.field("vector"))
                found = zip(asked.field("id").to_pylist(), graph.nearest(places, count + 1, breadth), places)
                hits = [
                    (q, i, float(np.sqrt(((vectors[n] - v) ** 2).sum()))) for q, near, v in found for n in near[near >= 0].tolist() for i in ids[n].as_py() if i != q
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "id", "score"), h)) for h in hits], pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    best = Window.partitionBy("query_id").orderBy("score", "id")
    # Spark takes the queries for as small as they were before each went to every shard, and would send them all to all tasks.
    return (
        asked.hint("merge").join(graphs, ["size", "shard"]).mapInArrow(search, "query_id bigint, id bigint, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
