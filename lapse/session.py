"""Session settings and the shared work area."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on and return the session.

    Results do not depend on the session time zone (all time arithmetic is
    done on UTC microseconds), but UTC makes shown timestamps read as stored.
    Adaptive execution re-plans joins from runtime sizes and splits skewed
    join partitions, which the hot lesson and student of the bookings need.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A task takes up many times the shuffled bytes it reads, so a hot lesson's
    # partition is split as soon as it outgrows the size of an ordinary one.
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64MB")
    conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Count a file's open cost as 1 MB rather than 4 MB when packing scan
    # splits, so a small stored intermediate is read by more than a few
    # tasks; large files split by size and are unaffected.
    conf.set("spark.sql.files.openCostInBytes", str(1 << 20))
    return spark


# Target bytes of input per shuffle partition, and the most partitions set.
SHUFFLE_BYTES_PER_PARTITION = 128 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def input_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``, from file-system metadata (no data read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def size_shuffles(spark: SparkSession, total_input_bytes: int) -> int:
    """Raise ``spark.sql.shuffle.partitions`` to fit the input, never lower it.

    One shuffle partition per ~128 MB of input keeps each reduce task within
    executor memory at any scale; adaptive execution merges the partitions
    back together when the data turns out small, so small runs stay cheap.
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(MAX_SHUFFLE_PARTITIONS, -(-total_input_bytes // SHUFFLE_BYTES_PER_PARTITION))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        return wanted
    return current


# Target bytes of bookings for each bucket of students in a stored table.
BYTES_PER_BUCKET = 1 << 30


def student_buckets(total_input_bytes: int) -> int:
    """How many buckets of students tables made from so many bytes of bookings are stored in."""
    return max(16, -(-total_input_bytes // BYTES_PER_BUCKET))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    Written tables and stream progress live here, never on a machine-local
    path, so any executor can read them and a lost executor loses nothing.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach"
        )
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and continue from there.

    Used before a plan reads the same input several times (sampling, then
    partitioning, then counting): the input is computed once, and a lost
    executor recomputes from the checkpoint rather than from the sources.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/lapse/{label}-{uuid.uuid4().hex[:12]}"
