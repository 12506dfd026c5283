"""Integer vectors in blocks of bounded size, and pairs of blocks for exact comparisons.

A stated set of queries is compared with all rows pair by pair of blocks, so a
task holds two blocks at a time, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores up to this size are exact in floating point, whose matrix products are fast.
EXACT_BITS = 53
MOST_BITS = 62


def integer_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """The distinct rows (vec_id, ``columns``, components), each component being floor(scale * x).

    Rows with a null id, an empty or null vector, or a component that is null or
    not finite are left out.  All vectors are expected to have the same length.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", number)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return vectors.where(usable).select("vec_id", *columns, whole.alias("components")).distinct()


def size_and_bound(rows: DataFrame) -> tuple[int, int, int]:
    """How many vectors there are, their length, and the largest size of a component."""
    largest = F.aggregate("components", F.lit(0).cast("long"), lambda a, x: F.greatest(a, F.abs(x)))
    found = rows.agg(F.count("*"), F.max(F.size("components")), F.max(largest)).first()
    return found[0], found[1] or 1, found[2] or 0


def number_type(bits: int) -> type:
    """The type in which sums of so many bits are exact; sums beyond ``MOST_BITS`` are refused."""
    if bits > MOST_BITS:
        raise ValueError(f"scores may need {bits} bits, more than the {MOST_BITS} that fit a 64-bit integer")
    return np.float64 if bits <= EXACT_BITS else np.int64


def matrix(table: pa.Table) -> np.ndarray:
    """The table's components, one row for each vector."""
    flat = table["components"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def in_blocks(rows: DataFrame, name: str, blocks: int, build: Callable[[pa.Table], dict], schema: str) -> DataFrame:
    """One row for each of ``blocks`` blocks of rows: its number ``name`` and what ``build`` makes of its table."""

    def make(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        made = {key: pa.array([value]) for key, value in build(table).items()}
        return pa.table({name: table[name][:1]} | made)

    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return rows.withColumn(name, number).groupBy(name).applyInArrow(make, f"{name} int, {schema}")


def pair_up(queries: DataFrame, shards: DataFrame, pairs: int) -> DataFrame:
    """Join blocks of queries (block, shard, ...) to their shards and deal the pairs over tasks.

    A shard to which no row was dealt has null columns.
    """
    return queries.join(shards, "shard", "left").repartition(min(2 * pairs, 20_000), "block", "shard")
