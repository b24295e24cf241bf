"""Tables that streams write: append logs, and tables merged batch by batch.

A stream may run the same micro-batch again after a failure.  Both kinds of
tables therefore know which batches they hold, and a batch counts once:

* An *append log* gets one folder for each batch.  The folder is written under a
  hidden name and renamed when it is complete, so another stream can read the
  log as its source and never sees half a batch.
* *Merged tables* are split by one partition column.  A batch writes new copies
  of the partitions that it changes, in all its tables, and then one small list
  of the folders that are valid from now on.  Until that list is there, readers
  see the state before the batch.

The batch numbers are those of the stream's checkpoint, so its tables and its
checkpoint belong together: delete both or none.  Renaming is atomic on local
disks and HDFS; on an object store use a committer that makes it so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.layout import _fs, list_dirs, path_exists, write_parquet

#: Lets what a batch caches have as few partitions as it needs; otherwise each step on a small batch takes hundreds of tasks.
FEW_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def names(schema: str) -> list[str]:
    """The column names of a schema that is written as ``name type, ...``."""
    return StructType.fromDDL(schema).names


def append_once(df: DataFrame, log: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Add a batch to an append log, unless it is there already."""
    spark, target = df.sparkSession, f"{log}/batch={batch_id}"
    if path_exists(spark, target):
        return
    hidden = f"{log}/_writing-{batch_id}"
    write_parquet(df, hidden, partition_by)
    fs, source = _fs(spark, hidden)
    if not fs.rename(source, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {hidden}")


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All batches of an append log, or of several below one folder; empty before the first one."""
    if not any("=" in d for d in list_dirs(spark, log)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log).select(*names(schema))


def stream_log(spark: SparkSession, log: str, schema: str, max_files: int = 1000) -> DataFrame:
    """An append log as the source of another stream, which reads each batch once and no old rows again."""
    fs, path = _fs(spark, log)
    fs.mkdirs(path)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("maxFileAge", "36500d")
            .parquet(log).select(*names(schema)))


class LogPartitions:
    """Which folders of an append log hold a value of its last partition column.

    A batch that looks up a few values then opens their folders only, however many batches there are.
    """

    def __init__(self, spark: SparkSession, log: str, column: str):
        self.spark, self.log, self.column, self.folders = spark, log, column, {}
        for name in list_dirs(spark, log):
            if name.startswith("batch="):
                self._add(f"{log}/{name}")

    def _add(self, folder: str) -> None:
        for name in list_dirs(self.spark, folder):
            if name.startswith(f"{self.column}="):
                self.folders.setdefault(name.split("=", 1)[1], set()).add(f"{folder}/{name}")
            elif "=" in name:
                self._add(f"{folder}/{name}")

    def add(self, batch_id: int) -> None:
        """Take in a batch that was appended."""
        self._add(f"{self.log}/batch={batch_id}")

    def read(self, schema: str, values: Iterable) -> DataFrame | None:
        """The rows with one of the values, or None where no folder has them."""
        found = sorted(f for v in values for f in self.folders.get("__HIVE_DEFAULT_PARTITION__" if v is None else str(v), ()))
        return self.spark.read.schema(schema).option("basePath", self.log).parquet(*found).select(*names(schema)) if found else None


class Change(NamedTuple):
    """New content of some partitions of a merged table."""

    rows: DataFrame             # all rows of these partitions
    column: str                 # the partition column
    values: Iterable            # the partitions that are replaced; one without rows disappears


class MergedTables:
    """Partitioned tables that are changed together, one batch at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def last_batch(self) -> int:
        """The newest batch that is complete, or -1."""
        for name in reversed(list_dirs(self.spark, f"{self.path}/_batches")):
            if path_exists(self.spark, f"{self.path}/_batches/{name}/_SUCCESS"):
                return int(name)
        return -1

    def _folders(self) -> dict[str, dict[str, str]]:
        """For each table, the valid folder of each partition."""
        last, out = self.last_batch(), {}
        if last >= 0:
            for table, partition, folder in self.spark.read.parquet(f"{self.path}/_batches/{last:012d}").collect():
                out.setdefault(table, {})[partition] = folder
        return out

    def read(self, table: str, schema: str, values: Iterable | None = None) -> DataFrame:
        """The table as of the last complete batch, or only the partitions with the given values."""
        folders = self._folders().get(table, {})
        if values is not None:
            wanted = {str(v) for v in values}
            folders = {p: f for p, f in folders.items() if p.split("=", 1)[1] in wanted}
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}")
                .parquet(*(f"{self.path}/{table}/{f}" for f in folders.values())).select(*names(schema)))

    def commit(self, batch_id: int, changes: dict[str, Change]) -> None:
        """Replace partitions of several tables at once; a batch that is complete already changes nothing."""
        if batch_id <= self.last_batch():
            return
        folders = self._folders()
        for table, change in changes.items():
            version = f"version={batch_id}"
            write_parquet(change.rows, f"{self.path}/{table}/{version}", [change.column])
            valid = folders.setdefault(table, {})
            for value in change.values:
                valid.pop(f"{change.column}={value}", None)
            valid.update({p: f"{version}/{p}" for p in list_dirs(self.spark, f"{self.path}/{table}/{version}") if "=" in p})
        rows = [(table, partition, folder) for table, valid in folders.items() for partition, folder in valid.items()]
        self.spark.createDataFrame(rows, "table string, partition string, folder string").coalesce(1).write.mode(
            "overwrite").parquet(f"{self.path}/_batches/{batch_id:012d}")


def values_of(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column; there are as many as partitions."""
    return [r[0] for r in df.select(F.col(column)).distinct().collect()]


def start_stream(stream: DataFrame, batch: Callable[[DataFrame, int], None], name: str, base: str, mode: str, interval: str):
    """Start a checkpointed stream; mode 'batch' takes what is there and ends, any other goes on at the interval."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.sparkSession.conf.set(FEW_CACHED_PARTITIONS, "true")
        batch(df, batch_id)

    writer = stream.writeStream.queryName(name).foreachBatch(run).option("checkpointLocation", f"{base}/checkpoints/{name}")
    return (writer.trigger(availableNow=True) if mode == "batch" else writer.trigger(processingTime=interval)).start()


def run_stream(stream: DataFrame, batch: Callable[[DataFrame, int], None], name: str, base: str, mode: str, interval: str):
    """As :func:`start_stream`, and in mode 'batch' wait for the end."""
    query = start_stream(stream, batch, name, base, mode, interval)
    if mode == "batch":
        query.awaitTermination()
    return query


def failures(queries: dict[str, StreamingQuery]) -> dict[str, str]:
    """Wait for all streams to end; the error of each one that failed."""
    failed = {}
    for name, query in queries.items():
        try:
            query.awaitTermination()
        except PySparkException as error:
            failed[name] = str(error)
    return failed
