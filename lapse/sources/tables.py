"""Named access to stored tables: scans, views and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.sources.store import TableStore


def read_table(store: TableStore, layer: str, name: str) -> DataFrame:
    """A stored table of a layer, as stored: every row, column and type.

    An unknown layer or table fails.
    """
    return store.read(layer, name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name``, replacing an earlier definition."""
    df.createOrReplaceTempView(name)
    return df


def query(spark: SparkSession, sql: str) -> DataFrame:
    """Answer SQL text against published views and catalog tables."""
    return spark.sql(sql)


def preview(df: DataFrame, n: int, order_by: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in the stated order (ascending, nulls first).

    Planned as a top-k: each task keeps its best ``n`` rows and only those
    are merged, so the whole table is never sorted or gathered.
    """
    order = [F.asc_nulls_first(c) if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*order).limit(n)
