"""Versioned Parquet tables in three layers: raw, staging and curated.

Every write goes to a new folder ``v<NNNNNNNN>-<attempt>``, and a version
counts only once Spark's job commit has left its ``_SUCCESS`` marker.
Readers take the newest committed version, so they never see a half-written
table, a failed write leaves the previous version whole, and a job may read
a table while writing its next version (plain Parquet cannot be overwritten
in place while it is being read).  A write may name its version number: if
that version is already committed the write is skipped, which makes a
retried step (for example a replayed stream batch) idempotent without ever
deleting anything.

Append-only tables are kept as batch folders ``b<NNNNNNNN>-<attempt>``; a
reader takes one committed attempt per batch number, so a replayed batch is
counted once.

A table whose rows fall into groups (say buckets of students) can be changed
group by group: each change is a batch that holds the new rows of the groups
it replaces, and a reader takes each group from the newest batch that has it.
The files of all other groups stay as they are.

One writer per table is assumed; transactions across writers belong to a
catalog such as Delta or Iceberg.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("raw", "staging", "curated")
SUCCESS = "_SUCCESS"
# Tells the rows of a replaced group from its mark.
IS_ROW = "_is_row"


class TableStore:
    """Tables under ``root/<layer>/<name>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.root}/{layer}/{name}"

    def _list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def _committed(self, base: str, prefix: str) -> dict[int, str]:
        """Committed attempt folder per number, first attempt by name."""
        out: dict[int, str] = {}
        for d in sorted(self._list_dirs(base)):
            if not d.startswith(prefix):
                continue
            num = d[len(prefix) :].split("-", 1)[0]
            if not num.isdigit() or int(num) in out:
                continue
            if self._fs.exists(self._Path(f"{base}/{d}/{SUCCESS}")):
                out[int(num)] = d
        return out

    def _numbers(self, base: str, prefix: str) -> list[int]:
        nums = []
        for d in self._list_dirs(base):
            num = d[len(prefix) :].split("-", 1)[0] if d.startswith(prefix) else ""
            if num.isdigit():
                nums.append(int(num))
        return nums

    # -- reads -------------------------------------------------------------
    def versions(self, layer: str, name: str) -> list[int]:
        return sorted(self._committed(self.table_dir(layer, name), "v"))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def location(self, layer: str, name: str, version: int | None = None) -> str:
        base = self.table_dir(layer, name)
        committed = self._committed(base, "v")
        if not committed:
            raise LookupError(f"no stored table {layer}.{name} under {self.root}")
        if version is None:
            version = max(committed)
        if version not in committed:
            raise LookupError(f"no committed version {version} of {layer}.{name}")
        return f"{base}/{committed[version]}"

    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        """The newest committed version of a table (or a named one), as stored."""
        return self.spark.read.parquet(self.location(layer, name, version))

    def tables(self, layer: str) -> list[str]:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return sorted(n for n in self._list_dirs(f"{self.root}/{layer}") if self.exists(layer, n))

    # -- writes ------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Store ``df`` as a version of a table and return that version read back.

        Without ``version`` the next number is used.  With one, an already
        committed version is kept as is and the write is skipped.  A table
        stored in ``partition_by`` folders is rebalanced on those columns
        before the write.
        """
        base = self.table_dir(layer, name)
        if version is None:
            version = 1 + max(self._numbers(base, "v"), default=0)
        elif version in self._committed(base, "v"):
            return self.read(layer, name, version)
        if partition_by:
            # Rebalance on the folder columns: each task writes one folder, and
            # adaptive execution splits an oversized folder across tasks and
            # merges small ones, so files stay near the advisory size instead
            # of one per task and folder.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{base}/v{version:08d}-{uuid.uuid4().hex[:8]}")
        return self.read(layer, name, version)

    def append(
        self, df: DataFrame, layer: str, name: str, batch: int, partition_by: str | None = None
    ) -> None:
        """Add one batch of rows; a batch number already committed is skipped.

        With ``partition_by`` the batch is stored in one folder per value of
        that column, so readers can take only the values they need.
        """
        base = self.table_dir(layer, name)
        if batch in self._committed(base, "b"):
            return
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{base}/b{batch:08d}-{uuid.uuid4().hex[:8]}")

    def read_batches(
        self,
        layer: str,
        name: str,
        schema: StructType,
        upto: int | None = None,
        partition_by: str | None = None,
        values: list | None = None,
        since: int = 0,
    ) -> DataFrame:
        """All committed batches (from ``since`` up to ``upto``) of an append-only table.

        For a table appended with ``partition_by``, name it here; ``values``
        then limits the read to those partition folders.  The partition column
        itself is not returned.
        """
        base = self.table_dir(layer, name)
        committed = self._committed(base, "b")
        dirs = [f"{base}/{d}" for b, d in sorted(committed.items()) if b >= since and (upto is None or b <= upto)]
        if partition_by:
            # Read the partition folders as leaves: several batch folders are
            # several roots, which partition discovery would refuse.
            wanted = None if values is None else {f"{partition_by}={v}" for v in values}
            dirs = [
                f"{d}/{sub}"
                for d in dirs
                for sub in sorted(self._list_dirs(d))
                if sub.startswith(f"{partition_by}=") and (wanted is None or sub in wanted)
            ]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*dirs)

    def replace_groups(
        self, df: DataFrame, layer: str, name: str, by: str, groups: list[int], batch: int | None = None
    ) -> None:
        """Replace the rows of ``groups`` (values of the bigint column ``by``) by those of ``df``.

        Without ``batch`` the next number is used; a batch number already
        committed is skipped.
        """
        base = self.table_dir(layer, name)
        if batch is None:
            batch = 1 + max(self._numbers(base, "b"), default=-1)
        # One mark for each group: a group left without rows is replaced, too.
        marks = self.spark.createDataFrame([(g, False) for g in groups], f"{by} long, {IS_ROW} boolean")
        rows = df.withColumn(IS_ROW, F.lit(True)).unionByName(marks, allowMissingColumns=True)
        self.append(rows.hint("rebalance", by), layer, name, batch, partition_by=by)

    def read_groups(
        self,
        layer: str,
        name: str,
        by: str,
        schema: str,
        groups: list[int] | None = None,
        upto: int | None = None,
    ) -> DataFrame:
        """The current rows of all groups, or of some; ``upto`` a batch number.

        ``schema`` lists the columns without ``by``, which is not returned.
        """
        base = self.table_dir(layer, name)
        wanted = None if groups is None else {f"{by}={g}" for g in groups}
        newest: dict[str, str] = {}
        for batch, folder in sorted(self._committed(base, "b").items()):
            if upto is None or batch <= upto:
                newest |= {sub: f"{base}/{folder}/{sub}" for sub in self._list_dirs(f"{base}/{folder}")}
        dirs = [d for sub, d in sorted(newest.items()) if wanted is None or sub in wanted]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, {IS_ROW} boolean").parquet(*dirs).where(IS_ROW).drop(IS_ROW)

    # -- progress markers ----------------------------------------------------
    def mark(self, *parts: str) -> None:
        """Record a completed step as an empty marker file."""
        p = self._Path("/".join([self.root, "_progress", *parts]))
        self._fs.create(p, True).close()

    def is_marked(self, *parts: str) -> bool:
        return bool(self._fs.exists(self._Path("/".join([self.root, "_progress", *parts]))))
