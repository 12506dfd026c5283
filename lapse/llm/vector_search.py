"""Nearest vectors by inner product, over a navigable small-world graph for each shard.

All vectors are dealt over shards of bounded size.  A shard's graph has layers:
the lowest holds every vector, each higher one about a sixteenth of the layer
below.  It is stored as flat arrays of neighbours.  A query walks greedily down
the layers, searches the lowest with a beam, and the best finds of all shards
are merged.  Equal vectors stand in the graph once, with their smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.tables import read_table

SHARD = 8192
LAYER_SHARE = 16
NEIGHBOURS = 24
CANDIDATES = 64
BEAM = 96
QUERY_BLOCK = 512


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector is neither null nor zero and has only finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("embedding", number), F.lit(False))
        & F.exists("embedding", lambda x: x != 0)
    )


def _level(vectors: np.ndarray) -> np.ndarray:
    """For each vector, up to ``NEIGHBOURS`` others that are near it and far from each other; -1 fills up.

    A near vector is left out if it is nearer to a chosen neighbour than to the
    vector itself, so that the links lead in all directions.
    """
    n = len(vectors)
    many = min(CANDIDATES, n - 1)
    links = np.full((n, 2 * NEIGHBOURS), -1, np.int32)
    if many < 1:
        return links
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, many - 1, axis=1)[:, :many]
        score = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        found, score = np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = vectors[found] @ vectors[found].transpose(0, 2, 1)
        taken = np.zeros(found.shape, bool)
        for j in range(many):
            hidden = (taken[:, :j] & (between[:, j, :j] > score[:, j, None])).any(axis=1)
            taken[:, j] = ~hidden & (taken.sum(axis=1) < NEIGHBOURS)
        # Places left over go to the nearest of the others.
        order = np.argsort(~taken, axis=1, kind="stable")[:, :NEIGHBOURS]
        links[rows, : order.shape[1]] = np.take_along_axis(found, order, axis=1)
    # Links back, as far as there is room, keep every vector within reach.
    to = links[:, :NEIGHBOURS].ravel()
    source = np.repeat(np.arange(n), NEIGHBOURS)[to >= 0]
    to = to[to >= 0]
    order = np.random.default_rng(0).permutation(len(to))
    order = order[np.argsort(to[order], kind="stable")]
    place = np.arange(len(to)) - np.searchsorted(to[order], to[order])
    room = place < NEIGHBOURS
    links[to[order][room], NEIGHBOURS + place[room]] = source[order][room]
    return links


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the lowest up: the vectors in each, and their neighbours by place in the layer."""
    layers, members = [], np.arange(len(vectors))
    order = np.random.default_rng(1).permutation(len(vectors))
    while True:
        layers.append((members, _level(vectors[members])))
        if len(members) <= LAYER_SHARE:
            return layers
        members = np.sort(order[: len(members) // LAYER_SHARE])


def _beam(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entry: np.ndarray, width: int) -> np.ndarray:
    """The best ``width`` places that each query reaches from its entry, best first; -1 fills up."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # place -1
    seen[rows, entry] = True
    beam = np.full((len(queries), width), -1)
    score = np.full((len(queries), width), -np.inf)
    open_ = np.zeros((len(queries), width), bool)
    beam[:, 0], open_[:, 0] = entry, True
    score[:, 0] = np.einsum("qd,qd->q", queries, vectors[entry])
    while len(active := np.flatnonzero(open_.any(axis=1))):
        best = open_[active].argmax(axis=1)
        open_[active, best] = False
        near = links[beam[active, best]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.einsum("qmd,qd->qm", vectors[near], queries[active])
        # A vector may be both a link and a link back: keep the first.
        order = np.argsort(near, axis=1, kind="stable")
        again = np.zeros(near.shape, bool)
        ordered = np.take_along_axis(near, order, axis=1)
        np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
        fresh &= ~again
        found[~fresh] = -np.inf
        all_places = np.concatenate([beam[active], np.where(fresh, near, -1)], axis=1)
        all_scores = np.concatenate([score[active], found], axis=1)
        all_open = np.concatenate([open_[active], fresh], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
        beam[active] = np.take_along_axis(all_places, order, axis=1)
        score[active] = np.take_along_axis(all_scores, order, axis=1)
        open_[active] = np.take_along_axis(all_open, order, axis=1)
    return beam


def search_graph(queries: np.ndarray, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], width: int = BEAM) -> np.ndarray:
    """For each query, the indexes of the nearest vectors found, nearest first; -1 fills up."""
    entry = np.zeros(len(queries), int)
    for depth in range(len(layers) - 1, 0, -1):
        members, links = layers[depth]
        best = members[_beam(queries, vectors[members], links, entry, 4)[:, 0]]
        entry = np.searchsorted(layers[depth - 1][0], best)
    return _beam(queries, vectors, layers[0][1], entry, width)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def index_vectors(vectors: DataFrame, neighbours: int, shard: int = SHARD) -> DataFrame:
    """The graph index: one row for each shard, its arrays in binary.

    ``vectors`` has vec_id and embedding; ``neighbours`` is how many results
    searches will ask for.  For every distinct vector the smallest ids are kept,
    one more than that, so that a search that skips its own id still finds all
    it asks for.
    """
    ranked = vectors.withColumn("_rank", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    distinct = (
        ranked.where(F.col("_rank") <= neighbours + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, -(-count // shard))

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        matrix = _matrix(table["embedding"].chunk(0))
        # One more component makes all vectors equally long; the nearest by angle is then the one
        # with the largest inner product.
        rest = np.sqrt(np.maximum(longest - np.einsum("nd,nd->n", matrix, matrix), 0))
        layers = build_graph(np.concatenate([matrix, rest[:, None]], axis=1).astype(np.float32))
        ids = table["ids"].chunk(0)
        return pa.table(
            {
                "shard": table["shard"][:1],
                "vectors": pa.array([matrix.tobytes()], pa.binary()),
                "ids": pa.array([ids.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "id_counts": pa.array([ids.value_lengths().to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "members": pa.array([[m.astype(np.int64).tobytes() for m, _ in layers]], pa.list_(pa.binary())),
                "links": pa.array([[links.tobytes() for _, links in layers]], pa.list_(pa.binary())),
            }
        )

    return (
        distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(
            build, "shard int, vectors binary, ids binary, id_counts binary, members array<binary>, links array<binary>"
        )
        .checkpoint()
    )


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int, shard: int = SHARD) -> DataFrame:
    """Each query's nearest vectors but itself: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and embedding; a query is a vector's own id and is
    skipped in its result.  score is the inner product in double precision;
    nearest first, ties to the smaller vec_id.  With fewer candidates all are
    returned.  Rows with a null id, or whose vector is null, zero or not finite,
    take no part; a repeated row counts once.
    """
    vectors, queries = usable(vectors).distinct(), usable(queries).distinct().checkpoint()
    index = index_vectors(vectors, neighbours, shard)
    keyed = queries.groupBy("embedding").agg(F.min("vec_id").alias("key"))
    blocks = -(-keyed.count() // QUERY_BLOCK) or 1
    last_shard = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    # The stated set of queries is sent to every shard, in blocks.
    blocks = (
        keyed.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list("key").alias("keys"), F.flatten(F.collect_list("embedding")).alias("components"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.array(row["keys"])
                own = np.array(row["components"], float).reshape(len(keys), -1)
                matrix = np.frombuffer(row["vectors"]).reshape(-1, own.shape[1])
                layers = [
                    (np.frombuffer(m, np.int64), np.frombuffer(links, np.int32).reshape(-1, 2 * NEIGHBOURS))
                    for m, links in zip(row["members"], row["links"])
                ]
                ids, many = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["id_counts"], np.int64)
                first = np.cumsum(many) - many
                places = search_graph(own.astype(np.float32), matrix.astype(np.float32), layers, max(BEAM, 2 * neighbours))
                query, rank = np.nonzero(places >= 0)
                place = places[query, rank]
                score = np.einsum("nd,nd->n", own[query], matrix[place])
                order = np.lexsort([ids[first[place]], -score, query])
                query, place, score = query[order], place[order], score[order]
                begin = np.searchsorted(query, query)
                keep = np.arange(len(query)) - begin <= neighbours
                query, place, score = query[keep], place[keep], score[keep]
                size = many[place]
                member = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[place], size)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array(np.repeat(keys[query], size)),
                        "vec_id": pa.array(ids[member]),
                        "score": pa.array(np.repeat(score, size)),
                    }
                )

    found = blocks.join(index, "shard").mapInArrow(search, "key bigint, vec_id bigint, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    merged = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours + 1)
    ids = queries.join(keyed, "embedding").select(F.col("vec_id").alias("query_id"), "key")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.drop("rank")
        .join(ids, "key")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings, for every one whose id is divisible by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"), 20)
