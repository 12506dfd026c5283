"""Exact vector searches against plain loops over all rows.  All vectors are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.llm.exact_search import Tree, nearest_exactly
from lapse.llm.hard_negatives import Fields, mine_hard_negatives
from lapse.llm.tables import prepare


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Vectors with many ties and one that occurs very often."""
    made = np.random.default_rng(2).normal(size=(700, 6)).round(1)
    made[200:400] = made[200]
    return made


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    prepare(spark)
    rows = [(k, k * 7 % 3, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [
        (None, 1, [1.0] * 6, "x"),
        (701, 1, None, "x"),
        (702, 1, [math.nan] + [1.0] * 5, "x"),
        (703, 1, [None] + [1.0] * 5, "x"),
        (704, 1, [math.inf] * 6, "x"),
        (705, 1, [], "x"),
        rows[50],
        rows[50],
    ]
    return spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, rank string").repartition(5)


def test_exact_search_equals_a_scan(embeddings, vectors):
    whole = np.floor(vectors * 1024).astype(np.int64)
    found = nearest_exactly(embeddings, embeddings.where("vec_id % 10 = 0"), 8, 1024, shard=150, leaf=16)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    want = set()
    for q in range(0, 700, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort([np.arange(700), -scores]) if i != q][:8]
        want |= {(q, r, int(i), int(scores[i])) for r, i in enumerate(order, 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_exact_search_returns_all_of_few_and_takes_empty_tables(embeddings):
    few = embeddings.where("vec_id < 3")
    assert {r.vec_id for r in nearest_exactly(few, few.where("vec_id = 0"), 8, 1024).collect()} == {1, 2}
    assert nearest_exactly(few.where("false"), few.where("false"), 8, 1024).count() == 0


def test_boxes_bound_their_vectors_and_spare_leaves():
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (40, 4))
    points = np.repeat(centres, 50, axis=0) + rng.integers(-5, 6, (2000, 4))
    tree = Tree.build(points, np.arange(2000), 32)
    queries = rng.integers(-900, 900, (20, 4))
    bounds = tree.bounds(queries)
    for node, (a, b) in enumerate(zip(tree.starts, tree.ends)):
        assert (bounds[:, node] >= (queries @ tree.vectors[a:b].T).max(axis=1)).all()
    assert np.diff([tree.starts[63:], tree.ends[63:]], axis=0).max() <= 32
    scores = queries @ tree.vectors.T
    needed = bounds[:, 63:] >= np.sort(scores, axis=1)[:, -10, None]
    assert needed.mean() < 0.3


def test_very_large_components_are_refused(embeddings):
    huge = embeddings.withColumn("embedding", F.transform("embedding", lambda x: x * 1e9))
    with pytest.raises(ValueError, match="bits"):
        nearest_exactly(huge, huge, 3, 1024)


@pytest.mark.parametrize("size", [1, 40, 10_000, 30_000_000])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-size, size + 1, (7, 64)), rng.integers(-size, size + 1, (33, 64))
    anchors[0], rows[0], rows[1] = size, size, -size
    fields = Fields(64, size)
    assert fields.many == {1: 5, 40: 2}.get(size, 1)
    assert (fields.scores(anchors, fields.pack(rows), rows.sum(axis=1)) == anchors @ rows.T).all()


def test_hard_negatives_equal_a_scan(embeddings, vectors):
    whole = np.floor(vectors * 256).astype(np.int64)
    labels = np.arange(700) * 7 % 3
    found = mine_hard_negatives(embeddings, embeddings.where("vec_id % 25 = 0"), 256, shard=150)
    want = set()
    for a in range(0, 700, 25):
        scores = whole @ whole[a]
        order = np.lexsort([np.arange(700), -scores])
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {(a, int(p), r, int(i), int(scores[p]), int(scores[i])) for r, i in enumerate(fit[:3], 1)}
    rows = [tuple(r) for r in found.collect()]
    assert want and len(rows) == len(want) and set(rows) == want


def test_hard_negatives_of_odd_tables(embeddings):
    assert mine_hard_negatives(embeddings.where("false"), embeddings.where("false"), 256).count() == 0
    one_label = embeddings.withColumn("label", F.lit(1))
    assert mine_hard_negatives(one_label, one_label.where("vec_id = 0"), 256).count() == 0
    no_label = embeddings.withColumn("label", F.lit(None).cast("int"))
    assert mine_hard_negatives(no_label, no_label, 256).count() == 0
