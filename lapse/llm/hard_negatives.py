"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are exact integer inner products, computed for several candidates at
once.  The candidates' components are biased to be non-negative and laid into
separate fields of one wide integer; its product with an anchor's biased
component, summed over all components, holds each candidate's sum in its own
field.  Taking the biases out again leaves the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.vector_blocks import EXACT_BITS, in_blocks, integer_vectors, matrix, number_type, pair_up, size_and_bound

SHARD = 8192
ANCHOR_BLOCK = 2048
# Anchors of a block that are scored at a time.
ROWS = 128
NONE = np.iinfo(np.int64).min


@dataclass
class Fields:
    """How candidates share a wide integer: ``many`` fields of ``width`` bits, for components within ``bias`` of 0."""

    length: int
    bias: int

    def __post_init__(self):
        self.width = max(1, (self.length * (2 * self.bias) ** 2).bit_length())
        self.many = max(1, EXACT_BITS // self.width)
        self.kind = number_type(self.width)

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Lay each ``many`` candidates into one row of wide integers; the last row is filled up with zeros."""
        biased = np.zeros((-(-len(vectors) // self.many) * self.many, self.length), np.int64)
        biased[: len(vectors)] = vectors + self.bias
        shifts = (np.arange(self.many) * self.width)[None, :, None]
        return (biased.reshape(-1, self.many, self.length) << shifts).sum(axis=1).astype(self.kind)

    def scores(self, anchors: np.ndarray, packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Each anchor's inner product with every packed candidate; ``sums`` has the candidates' component sums."""
        products = ((anchors + self.bias).astype(self.kind) @ packed.T).astype(np.int64)
        fields = products[:, :, None] >> (np.arange(self.many) * self.width)
        if self.many > 1:
            fields &= (1 << self.width) - 1
        biased = fields.reshape(len(anchors), -1)[:, : len(sums)]
        own = self.bias * anchors.sum(axis=1) + self.length * self.bias**2
        return biased - self.bias * sums - own[:, None]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest allowed scores of each row, the first of equal ones first: row, column and score."""
    left, rows = np.where(allowed, scores, NONE), np.arange(len(scores))
    found = []
    for _ in range(min(k, scores.shape[1])):
        column = left.argmax(axis=1)
        score = left[rows, column]
        there = score > NONE
        found.append((rows[there], column[there], score[there]))
        left[rows, column] = NONE
    return tuple(np.concatenate(part) for part in zip(*found))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    scale: int,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    shard: int = SHARD,
) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a range of scores.

    Both tables have vec_id, label and embedding, and anchors are rows of
    ``vectors``.  Components become floor(scale * x) and scores are inner
    products with the anchor; higher ones come first, ties by smaller vec_id.
    An anchor's positives are its first ``positives`` other rows of the same
    label.  The negatives of each are the first ``negatives`` rows of another
    label that score from ``least`` to ``most`` percent of what it scores.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  A positive without a negative in range has no row.
    Rows with a null id or label, or whose vector is null, empty or not finite,
    take no part; a repeated row counts once, and other columns are not read.
    Scores that could exceed 62 bits are refused.
    """
    vectors, anchors = vectors.where("label IS NOT NULL"), anchors.where("label IS NOT NULL")
    rows, asked = integer_vectors(vectors, scale, "label"), integer_vectors(anchors, scale, "label").checkpoint()
    count, length, bound = size_and_bound(rows)
    many = asked.count()
    fields = Fields(length, bound)
    shards, blocks = -(-count // shard) or 1, -(-many // ANCHOR_BLOCK) or 1

    def pack(table: pa.Table) -> dict:
        table = table.sort_by("vec_id")  # the first of equal scores then has the smallest id
        own = matrix(table)
        return {
            "ids": table["vec_id"].to_numpy().tobytes(),
            "labels": table["label"].to_numpy().astype(np.int64).tobytes(),
            "sums": own.sum(axis=1).tobytes(),
            "packed": fields.pack(own).tobytes(),
        }

    packed = in_blocks(rows, "shard", shards, pack, "ids binary, labels binary, sums binary, packed binary").checkpoint()

    def score_pairs(asked: DataFrame, pick, schema: str) -> DataFrame:
        """What ``pick`` finds for the anchors in each shard, given (anchor table, scores, ids, whether labels agree)."""

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in ("anchors", "ids", "labels", "sums", "packed")}
                    if not row["ids"].is_valid:
                        continue
                    ids, labels, sums = (np.frombuffer(row[name].as_buffer(), np.int64) for name in ("ids", "labels", "sums"))
                    wide = np.frombuffer(row["packed"].as_buffer(), fields.kind).reshape(-1, length)
                    table = pa.Table.from_struct_array(row["anchors"].values)
                    for start in range(0, table.num_rows, ROWS):
                        part = table.slice(start, ROWS)
                        scores = fields.scores(matrix(part), wide, sums)
                        same = part["label"].to_numpy()[:, None] == labels
                        yield pick(part, scores, ids, same)

        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
        grouped = asked.groupBy(block).agg(F.collect_list(F.struct(*asked.columns)).alias("anchors"))
        every = grouped.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        return pair_up(every, packed, blocks * shards).mapInArrow(scored, schema)

    def positive(part: pa.Table, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> pa.RecordBatch:
        own = part["vec_id"].to_numpy()
        row, column, score = _best(scores, same & (own[:, None] != ids), positives)
        return pa.RecordBatch.from_arrays(
            [pa.array(own[row]), pa.array(ids[column]), pa.array(score)], ["vec_id", "positive_id", "positive_score"]
        )

    def negative(part: pa.Table, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> pa.RecordBatch:
        own, hundredfold = part["vec_id"].to_numpy(), 100 * scores
        lists = part["positives"].combine_chunks()
        first, size = lists.offsets.to_numpy()[:-1], lists.value_lengths().to_numpy()
        positive_ids, reached = (lists.values.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        found = []
        for k in range(int(size.max(initial=0))):
            rows = np.flatnonzero(size > k)
            place = first[rows] + k
            goal = reached[place][:, None]
            allowed = ~same[rows] & (hundredfold[rows] >= least * goal) & (hundredfold[rows] <= most * goal)
            row, column, score = _best(scores[rows], allowed, negatives)
            found.append((own[rows][row], positive_ids[place][row], ids[column], reached[place][row], score))
        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
        return pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        score_pairs(asked, positive, "vec_id long, positive_id long, positive_score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= positives)
        .groupBy("vec_id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    hard = score_pairs(
        asked.join(chosen, "vec_id").checkpoint(),
        negative,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
