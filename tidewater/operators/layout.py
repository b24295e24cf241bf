"""Writing tables: versioned locations, partitioned overwrites and file-layout rewrites.

Parquet files cannot be updated in place and Spark refuses to overwrite a
table it is reading, so every write of a table goes to a new version folder
``<table>/v<n>``; readers take the newest folder holding ``_SUCCESS``.  The
previous version stays readable until the new one is committed, and a retried
write simply produces another version.  File-system calls go through Hadoop's
``FileSystem`` so the same code runs on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written folder with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite", max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a reader of what was written.

    Rows of a partition value are brought together first, or every task would
    write a small file for each value; Spark splits the large ones again.
    """
    w = (df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df).write.mode(mode)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return read_back(df.sparkSession, path, df)


class TableStore:
    """Versioned tables of one data set below the shared working folder.

    ``source`` (e.g. the folder of the input tables) names the data set, so
    tables derived from different inputs never mix.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        digest = hashlib.sha1(source.encode()).hexdigest()[:12]
        self.root = work_path(spark, "warehouse", digest)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str) -> str | None:
        versions = [d for d in list_dirs(self.spark, self.path(name)) if d.startswith("v")]
        for v in reversed(versions):
            full = f"{self.path(name)}/{v}"
            if path_exists(self.spark, f"{full}/_SUCCESS"):
                return full
        return None

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        """The newest committed version, or None when the table does not exist yet."""
        loc = self.latest(name)
        if loc is None:
            return None
        if like is not None:
            return read_back(self.spark, loc, like)
        return self.spark.read.parquet(loc)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        found = self.read(name, like)
        return found if found is not None else self.spark.createDataFrame([], like.schema)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              max_records_per_file: int | None = None) -> DataFrame:
        """Write a new version of ``name`` and return a reader of it."""
        loc = f"{self.path(name)}/v{time.time_ns():020d}"
        return write_parquet(df, loc, partition_by, "overwrite", max_records_per_file)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), run: str | None = None) -> None:
        """Add a run's rows to an append-only table (new columns are merged on read).

        Rows written earlier under the same ``run`` are replaced, so a job that
        loads its whole input can run again; without a name each call adds rows.
        """
        write_parquet(df, f"{self.path(name)}/log/run={run or time.time_ns()}", partition_by)

    def read_log(self, name: str) -> DataFrame | None:
        loc = f"{self.path(name)}/log"
        if not path_exists(self.spark, loc):
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(loc).drop("run")


def compact_partitions(df: DataFrame, partition_col: str, start, end,
                       max_records_per_file: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Split a partitioned table into partitions to rewrite and partitions to keep.

    Partitions with ``start <= partition_col < end`` are returned with each
    value's rows gathered in as many tasks as files of ``max_records_per_file``
    need, so a large partition is not one task; the rest is returned unchanged.
    """
    pc = F.col(partition_col)
    recent = df.where((pc >= F.lit(start)) & (pc < F.lit(end)))
    files = recent.groupBy(partition_col).agg(F.ceil(F.count("*") / max_records_per_file).alias("_files"))
    values = [c for c in df.columns if c != partition_col]
    spread = (recent.join(F.broadcast(files), partition_col)     # one row for each rewritten partition
              .withColumn("_part", F.pmod(F.xxhash64(*values), F.col("_files"))))
    return spread.repartition(partition_col, "_part").select(*df.columns), df.where((pc < F.lit(start)) | (pc >= F.lit(end)) | pc.isNull())


def cluster_by_range(df: DataFrame, keys: Sequence[str], num_files: int | None = None) -> DataFrame:
    """Range-partition on the clustering keys and sort each partition (NULLs first).

    Files then cover key ranges that meet only at their bounds, and Parquet
    min/max statistics let scans skip files for a key or a time range.  A hot
    key is split over several ranges because the sample includes the second key.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    n = num_files or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)
