"""Reading corpus tables, and the settings their jobs rely on."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lapse.session import shared_dir


# The folder that holds this package.
PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


# Rows and bytes that Spark hands to a Python worker at a time.  Both sides keep their buffers for
# later tasks, so large batches of long texts would add up in an executor's memory.
BATCH_ROWS = 500
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Let checkpoints go to the cluster's shared folder, and Python workers find this package.

    Texts reach Python workers in small batches.

    Workers look for it where this process found it; on machines that don't
    have it there, install it or send it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, PACKAGE_ROOT]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
