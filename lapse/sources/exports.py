"""Readers for the raw platform exports: Parquet tables and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lapse.functions.timeutil import NULL_TEXT
from lapse.schemas import RAW_COLUMNS

EXPORT_TABLES = ("bookings", "booking_updates", "lessons", "relationship", "subjects")


def _columns_for(name: str) -> list[str]:
    return RAW_COLUMNS["bookings" if name == "booking_updates" else name]


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core of the cluster.

    A file that Parquet cannot split (one row group) is otherwise read,
    parsed and joined by a single task.  Large inputs already arrive in many
    splits, so for them this changes nothing and adds no shuffle.  Rows are
    hashed on their scan position, which is unique (repeated rows spread
    too) and the same when a task is retried, so no sort is needed to make
    the repartition deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # The position column also keeps later filters (and the parsing they
    # need) above the shuffle, so they run in parallel rather than in the
    # single scan task; Spark does not push filters below it.
    cols = df.columns
    return (
        df.select(*cols, F.monotonically_increasing_id().alias("_position"))
        .repartition(cores, "_position")
        .select(*cols)
    )


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export stored as ``<folder>/<name>.parquet``, expected columns only.

    Selecting the expected columns lets Spark prune the scan to them.  The
    tables that grow with the data are spread over the cores.
    """
    if name not in EXPORT_TABLES:
        raise ValueError(f"unknown export {name!r}; expected one of {EXPORT_TABLES}")
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*_columns_for(name))
    return spread(df) if name in ("bookings", "booking_updates", "lessons", "relationship") else df


def text_schema(name: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in _columns_for(name)])


def _needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether splitting the CSV text at its line ends could change what is read.

    If a quoted cell goes over several lines, the one it starts on has an odd
    number of quotes.  Lone carriage returns and lines of white space are read
    differently in splits, too.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = (quotes % 2 == 1) | F.col("value").rlike(r"\r[^\n]|^[\x00-\x20]+$")
    return not spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load one CSV export as a raw table, every column kept as text.

    The header must name the expected columns in the expected order and letter
    case; a line with the wrong number of fields fails the job.  An empty cell or
    the exact text NULL becomes null; every other value is kept as written, outer
    white space and quoted line breaks included.  Nothing is typed, filtered or
    deduplicated.  Files are read in parallel splits, unless a quoted cell goes
    over several lines: then each file is read by one task, so such exports
    should come as several files.
    """
    header = spark.read.option("header", True).csv(path).columns
    if header != _columns_for(name):
        raise ValueError(f"{path} has the columns {header}, expected {_columns_for(name)}")
    df = (
        spark.read.schema(text_schema(name))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", _needs_whole_files(spark, path))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(c) == F.lit(NULL_TEXT), F.lit(None).cast("string"))
            .otherwise(F.col(c))
            .alias(c)
            for c in df.columns
        ]
    )


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, null as an empty cell."""
    (
        df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
