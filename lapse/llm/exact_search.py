"""Exact nearest vectors by integer inner product, with a KD-tree for each shard.

A shard's tree halves its vectors at the median of their widest component until
leaves are small, and knows the tight bounding box of every node.  No vector in
a box can score higher against a query than the box's best corner.  A query
opens the boxes of highest bound first and stops at the first one whose bound
lies below its k-th best score so far.  Each query first searches one shard; the
k-th score found there goes along to all others, which may then be skipped in
large parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.tables import read_table
from lapse.llm.vector_blocks import in_blocks, integer_vectors, matrix, number_type, pair_up, size_and_bound

SHARD = 8192
QUERY_BLOCK = 1024
LEAF = 128
LOWEST = np.iinfo(np.int64).min


@dataclass
class Tree:
    """A KD-tree in arrays; node ``i`` has the children ``2i + 1`` and ``2i + 2``, the last level holds the leaves.

    Node ``i`` covers the vectors from ``starts[i]`` to before ``ends[i]``, all
    within the box from ``low[i]`` to ``high[i]``.
    """

    vectors: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, ids: np.ndarray, leaf: int = LEAF) -> Tree:
        """Split at medians until no leaf has more than ``leaf`` vectors."""
        depth = max(0, int(np.ceil(np.log2(len(vectors) / leaf))))
        nodes = 2 ** (depth + 1) - 1
        starts, ends = np.zeros(nodes, np.int64), np.full(nodes, len(vectors))
        low, high = np.zeros((nodes, vectors.shape[1]), np.int64), np.zeros((nodes, vectors.shape[1]), np.int64)
        order = np.arange(len(vectors))
        for node in range(nodes):
            a, b = starts[node], ends[node]
            mine = vectors[order[a:b]]
            low[node], high[node] = mine.min(axis=0), mine.max(axis=0)
            if node < nodes // 2:
                middle = (b - a) // 2
                widest = (high[node] - low[node]).argmax()
                order[a:b] = order[a:b][np.argpartition(mine[:, widest], middle)]
                starts[2 * node + 1], ends[2 * node + 1] = a, a + middle
                starts[2 * node + 2], ends[2 * node + 2] = a + middle, b
        return cls(vectors[order], ids[order], starts, ends, low, high)

    @classmethod
    def read(cls, row: dict, length: int, kind: type) -> Tree:
        """A tree from its stored arrays, with vectors in the given number type."""
        arrays = {name: np.frombuffer(row[name], np.int64) for name in cls.__dataclass_fields__}
        for name in ("vectors", "low", "high"):
            arrays[name] = arrays[name].reshape(-1, length).astype(kind)
        return cls(**arrays)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest inner product that its box allows."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.high.T + down @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: list, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors that score ``least`` or more, best first, ties to smaller ids.

        The vector with the id ``own`` is skipped.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        leaves = len(self.starts) // 2
        open_ = [(-bounds[0], 0)]
        while open_:
            bound, node = heapq.heappop(open_)
            if -bound < least:
                break
            if node < leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= least:
                        heapq.heappush(open_, (-bounds[child], child))
                continue
            a, b = self.starts[node], self.ends[node]
            found = self.vectors[a:b] @ query
            near = np.flatnonzero((found >= least) & (self.ids[a:b] != own))
            if len(near):
                ids = np.concatenate([ids, self.ids[a:b][near]])
                scores = np.concatenate([scores, found[near].astype(np.int64)])
                best = np.lexsort([ids, -scores])[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = int(scores[-1])
        return ids, scores


FOUND = "found array<struct<query_id: bigint, vec_id: bigint, score: bigint>>"


def nearest_exactly(
    vectors: DataFrame, queries: DataFrame, neighbours: int, scale: int, shard: int = SHARD, leaf: int = LEAF
) -> DataFrame:
    """Each query's ``neighbours`` best vectors but itself: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and embedding.  Components become floor(scale * x);
    the score is the inner product of these integers, ties go to the smaller
    vec_id, and with fewer candidates all are returned.  Rows with a null id, or
    whose vector is null, empty or not finite, take no part; a repeated row
    counts once, and other columns are not read.  Scores that could exceed 62
    bits are refused.
    """
    rows, asked = integer_vectors(vectors, scale), integer_vectors(queries, scale)
    count, length, bound = size_and_bound(rows)
    many, _, widest = size_and_bound(asked)
    kind = number_type((length * max(bound, widest) ** 2).bit_length() + 1)
    shards, blocks = -(-count // shard) or 1, -(-many // QUERY_BLOCK) or 1

    def grow(table: pa.Table) -> dict:
        tree = Tree.build(matrix(table), table["vec_id"].to_numpy(), leaf)
        return {name: getattr(tree, name).astype(np.int64).tobytes() for name in Tree.__dataclass_fields__}

    def gather(table: pa.Table) -> dict:
        ids = table["vec_id"].to_numpy()
        return {
            "query_ids": ids.tobytes(),
            "components": matrix(table).tobytes(),
            "least": np.full(len(ids), LOWEST).tobytes(),
        }

    trees = in_blocks(rows, "shard", shards, grow, ", ".join(f"{name} binary" for name in Tree.__dataclass_fields__))
    trees = trees.checkpoint()
    asked = in_blocks(asked, "block", blocks, gather, "query_ids binary, components binary, least binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["components"], np.int64).reshape(-1, length).astype(kind)
                ids, least = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["least"], np.int64).copy()
                found = [(np.zeros(0), np.zeros(0), np.zeros(0))]
                tree = Tree.read(row, length, kind) if row["vectors"] else None
                for i, bounds in enumerate(tree.bounds(own).astype(np.int64) if tree else []):
                    near, scores = tree.search(own[i], ids[i], bounds.tolist(), neighbours, int(least[i]))
                    if len(near) == neighbours:
                        least[i] = scores[-1]
                    found.append((np.full(len(near), ids[i]), near, scores))
                columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found)]
                results = pa.StructArray.from_arrays(columns, ["query_id", "vec_id", "score"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]], pa.int32()),
                        "searched": pa.array([row["shard"]], pa.int32()),
                        "query_ids": pa.array([row["query_ids"]], pa.binary()),
                        "components": pa.array([row["components"]], pa.binary()),
                        "least": pa.array([least.tobytes()], pa.binary()),
                        "found": pa.ListArray.from_arrays(pa.array([0, len(results)], pa.int32()), results),
                    }
                )

    schema = f"block int, searched int, query_ids binary, components binary, least binary, {FOUND}"
    home = asked.withColumn("shard", F.col("block") % F.lit(shards))
    first = pair_up(home, trees, blocks).mapInArrow(search, schema).checkpoint()
    # Each query's k-th score so far goes along to the shards not searched yet.
    ahead = first.drop("found").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    ahead = ahead.where("shard != searched").drop("searched")
    rest = pair_up(ahead, trees, blocks * shards).mapInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.select(F.inline("found"))
        .union(rest.select(F.inline("found")))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def exact_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings by integer score, for every one whose id is divisible by 100."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_exactly(embeddings, embeddings.where("vec_id % 100 = 0"), 10, scale=1024)
