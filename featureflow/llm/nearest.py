"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Each shard's graph (HNSW) is a few flat arrays: vectors, ids, and one neighbour table per
layer.  Nodes are numbered from the highest layer down, so layer l holds the first n_l nodes
and needs no index.  Queries go to every shard in blocks; the shards' best are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.common import read_table, stored

NEIGHBOURS = 16
BUILD_BREADTH = 64
SEARCH_BREADTH = 96
SHARD_ROWS = 100_000
LEAST_SHARD_ROWS = 2_000
QUERY_BLOCK = 5_000


class Graph:
    """A layered neighbour graph over the rows of ``vectors``, all of equal length after padding."""

    def __init__(self, vectors: np.ndarray, tables: list[np.ndarray]):
        self.vectors, self.tables = vectors, tables
        self.seen, self.turn = np.zeros(len(vectors), np.int64), 0

    def layer(self, query: np.ndarray, entry: list[int], breadth: int, table: np.ndarray) -> list[tuple[float, int]]:
        """The best ``breadth`` (similarity, node) found from ``entry`` on, best first."""
        self.turn += 1
        self.seen[entry] = self.turn
        best = [(float(s), i) for s, i in zip(self.vectors[entry] @ query, entry)]
        heapq.heapify(best)
        open_nodes = [(-s, i) for s, i in best]
        heapq.heapify(open_nodes)
        while open_nodes:
            s, node = heapq.heappop(open_nodes)
            if len(best) >= breadth and -s < best[0][0]:
                break
            near = table[node]
            near = near[near >= 0]
            near = near[self.seen[near] != self.turn]
            self.seen[near] = self.turn
            for s, i in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (s, i))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, i))
                else:
                    continue
                heapq.heappush(open_nodes, (-s, i))
        return sorted(best, reverse=True)

    def spread(self, nodes: np.ndarray, similarity: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of ``nodes`` (best first) that are closer to the query than to one another, then the rest."""
        if len(nodes) <= most:
            return nodes
        between = self.vectors[nodes] @ self.vectors[nodes].T
        closest, kept = np.full(len(nodes), -np.inf, between.dtype), []
        for i in range(len(nodes)):
            if similarity[i] > closest[i]:
                kept.append(i)
                if len(kept) == most:
                    break
                np.maximum(closest, between[i], out=closest)
        rest = [i for i in range(len(nodes)) if i not in set(kept)]
        return nodes[kept + rest[: most - len(kept)]]

    def link(self, node: int, found: list[tuple[float, int]], table: np.ndarray, most: int) -> None:
        chosen = self.spread(np.array([i for _, i in found]), np.array([s for s, _ in found]), most)
        table[node, : len(chosen)] = chosen
        for other in chosen.tolist():
            row = table[other]
            used = int((row >= 0).sum())
            if used < len(row):
                row[used] = node
                continue
            near = np.append(row, node)
            similarity = self.vectors[near] @ self.vectors[other]
            order = np.argsort(-similarity, kind="stable")
            row[:] = self.spread(near[order], similarity[order], len(row))

    def nearest(self, query: np.ndarray, k: int, breadth: int) -> list[int]:
        entry = [0]
        for table in reversed(self.tables[1:]):
            entry = [self.layer(query, entry, 1, table)[0][1]]
        return [i for _, i in self.layer(query, entry, max(k, breadth), self.tables[0])[:k]]


def padded(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the largest inner product is the nearest."""
    square = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(square.max() - square, 0))[:, None]]).astype(np.float32)


def build_graph(vectors: np.ndarray, neighbours: int = NEIGHBOURS, breadth: int = BUILD_BREADTH, seed: int = 0) -> Graph:
    """The graph over ``vectors``, which are taken to be in random order."""
    n = len(vectors)
    levels = -np.log(1 - np.random.default_rng(seed).random(n)) / math.log(neighbours)
    levels = np.sort(levels.astype(int))[::-1]
    sizes = [int((levels >= level).sum()) for level in range(int(levels[0]) + 1)]
    tables = [np.full((size, neighbours * (1 if level else 2)), -1, np.int32) for level, size in enumerate(sizes)]
    graph = Graph(padded(vectors), tables)
    for node in range(1, n):
        query, entry = graph.vectors[node], [0]
        for level in range(len(tables) - 1, -1, -1):
            if node >= sizes[level]:
                entry = [graph.layer(query, entry, 1, tables[level])[0][1]]
            else:
                found = graph.layer(query, entry, breadth, tables[level])
                graph.link(node, found, tables[level], neighbours)
                entry = [i for _, i in found]
    return graph


def _usable(vector) -> F.Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    breadth: int = SEARCH_BREADTH,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    A query's own id is no candidate; ties go to the smaller id.  Vectors that are NULL, zero
    or hold NULL or non-finite components take no part, and only vectors of a query's length
    are compared with it.  Equal vectors are one node of a graph.  It carries the k + 1
    smallest ids, and no result can hold more of them, as ties go to the smaller id.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(_usable(F.col("vector")))

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = clean(rows).withColumn("n", first).where(F.col("n") <= k + 1)
    distinct = stored(distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    count = distinct.count()
    busy = min(rows.sparkSession.sparkContext.defaultParallelism, count // LEAST_SHARD_ROWS)
    shards = max(1, busy, -(-count // shard_rows))

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("draw", kind="stable")
        vectors = np.stack(pdf["vector"].to_numpy())
        graph = build_graph(vectors)
        return pd.DataFrame({
            "width": [vectors.shape[1]], "shard": pdf["shard"].iloc[:1].to_numpy(), "vectors": [vectors.tobytes()],
            "ids": [[list(x) for x in pdf["ids"]]], "tables": [[t.tobytes() for t in graph.tables]],
            "sizes": [[len(t) for t in graph.tables]],
        })

    placed = distinct.select(
        "vector", "ids", F.size("vector").alias("width"), F.xxhash64("vector").alias("draw"),
        F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(shards)).cast("int").alias("shard"),
    )
    schema = "width int, shard int, vectors binary, ids array<array<bigint>>, tables array<binary>, sizes array<int>"
    graphs = stored(placed.groupBy("width", "shard").applyInPandas(index, schema), "graphs")

    asked = clean(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.select(
        "id", "vector", F.size("vector").alias("width"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    held = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(block) and len(shard):
            row = shard.iloc[0]
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["width"])
            tables = [np.frombuffer(t, np.int32).reshape(n, -1) for t, n in zip(row["tables"], row["sizes"])]
            graph = Graph(padded(vectors), tables)
            for query_id, query in zip(block["id"], block["vector"]):
                nodes = graph.nearest(np.append(query, 0).astype(np.float32), k + 1, breadth)
                for node, score in zip(nodes, vectors[nodes] @ query):
                    found += [(query_id, i, score) for i in row["ids"][node] if i != query_id]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        )

    keys = ["width", "shard", "block"]
    found = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
