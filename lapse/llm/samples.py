"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows ranked for each one taken.
SPARE = 4


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` texts of each value of ``label``, as (doc_id, text, label).

    ``texts`` has doc_id and text, ``labels`` has doc_id and the label column.
    Rows with a null id, text or label are left out.  The rows taken are
    those whose ids hash lowest, so the choice repeats and is unrelated to
    order or content.  Of a common class only ids below a threshold that leaves
    several times ``per_class`` rows are ranked, so no task reads all of them.
    """
    rows = labels.select("doc_id", F.col(label).alias("label")).dropna()
    rows = rows.join(rows.groupBy("label").agg(F.count("*").alias("_size")), "label")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0**53)
    chosen = (
        rows.withColumn("_place", place)
        .where(F.col("_place") * F.col("_size") < SPARE * per_class)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("label").orderBy("_place", "doc_id")))
        .where(F.col("_rank") <= per_class)
        .select("doc_id", "label")
        .dropDuplicates(["doc_id"])
    )
    # At most per_class ids for each of a few classes: small enough to send to every task.
    return texts.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")


def remainder(key: str, divisor: int):
    """CRC-32 of a key written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
