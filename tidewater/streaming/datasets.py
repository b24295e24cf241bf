"""Landed dataset files as streams: one for each dataset, with a ledger of files, and one for each target table.

``ingest_files`` parses the files of a dataset into the change hub.  The ledger
gets its entry after the data is there, and files that it knows as DONE are not
read again, also when they are listed anew or the checkpoint was lost.
``apply_dataset`` keeps a dataset's target table from the hub.  It stores the last
change of each key and file time, so a late file replays the keys that it holds
and no others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedup import dedup_latest
from ..plans import datasets, files
from .tables import Change, MergedTables, append_once, failures, names, read_log, start_stream, stream_log, values_of

LISTING = "path string, modification_time timestamp, length bigint, content binary"
RECORDS = "target_table string, operation string, source_file string, line_no int, record map<string,string>, file_modified timestamp"
HUB = f"dataset_id string, {RECORDS}"
QUARANTINE = "dataset_id string, source_file string, line_no int, raw_line string, reason string"
COLUMNS = "dataset_id string, source_file string, file_modified timestamp, cols array<string>, types array<string>"
LEDGER = "dataset_id string, file_path string, status string, file_size bigint, error string, updated_at timestamp"
CHANGES = ("record map<string,string>, operation string, key array<string>, source_file string, line_no int, "
           "file_modified timestamp, bucket int")
TARGET = f"{datasets.RESULT}, key array<string>, bucket int"
#: Keys are dealt into so many partitions; a batch rewrites those that hold its keys.
KEY_BUCKETS = 8


def binary_files(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """The files that land in ``folder``, as a stream of (path, modification_time, length, content)."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    found = (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files)
             .option("maxFileAge", "36500d").load(folder))
    return found.withColumnRenamed("modificationTime", "modification_time").select(*names(LISTING))


def file_ledger(spark: SparkSession, base: str) -> DataFrame:
    """One row for each file: its last status, and how often it failed before or since."""
    entries = read_log(spark, f"{base}/ledger", LEDGER)
    failed = entries.groupBy("file_path").agg(F.count_if(F.col("status") == "FAILED").cast("int").alias("failures"))
    last = dedup_latest(entries.withColumn("_done", F.col("status") == "DONE"), ["file_path"], ["updated_at", "_done"])
    return last.drop("_done").join(failed, "file_path")


def ingest_files(spark: SparkSession, listing: DataFrame, dataset_id: str, folder: str, kind: str, operation: Column,
                 base: str, mode: str = "batch") -> StreamingQuery:
    """Start the stream that parses the ``kind`` (json or csv) files of ``folder`` into the hub, as ``dataset_id``.

    ``operation`` is computed from ``record``; a NULL is an unknown operation.
    Malformed lines and those with an unknown operation are quarantined.  If a
    write fails, its files are FAILED in the ledger until a retry brings them in.
    """
    log = lambda table: f"{base}/{table}/dataset_id={dataset_id}"

    def note(found: DataFrame, status: Column, error: Column) -> None:
        found.select(F.col("path").alias("file_path"), status.alias("status"), F.col("length").alias("file_size"),
                     error.alias("error"), F.current_timestamp().alias("updated_at")).coalesce(1).write.mode(
            "append").parquet(log("ledger"))

    def batch(df: DataFrame, batch_id: int) -> None:
        done = file_ledger(spark, base).where("status = 'DONE'").select(F.col("file_path").alias("path"))
        own = df.where(F.col("path").startswith(folder) & F.col("path").endswith(f".{kind}")).join(done, "path", "left_anti")
        own = own.withColumn("dataset_id", F.lit(dataset_id)).persist()
        if own.isEmpty():
            return
        empty = F.col("length") == 0
        try:
            parsed = files.parse_records(files.split_lines(own), F.lit(kind == "json"))
            parsed = parsed.withColumn("operation", operation).withColumn("target_table", F.lit(dataset_id)).persist()
            good = ~F.col("is_malformed") & F.col("operation").isNotNull()
            reason = F.when(F.col("is_malformed"), "malformed").otherwise("unknown_operation")
            append_once(parsed.where(~good).select("source_file", "line_no", F.col("line").alias("raw_line"), reason.alias("reason")),
                        log("quarantine"), batch_id)
            append_once(files.columns_of_files(own, F.lit(kind == "json")).drop("dataset_id"), log("columns"), batch_id)
            append_once(parsed.where(good).withColumn("ingest_date", F.current_date()).select(*names(RECORDS), "ingest_date"),
                        log("hub"), batch_id, ["ingest_date"])
            parsed.unpersist()
        except Exception as error:
            note(own, F.lit("FAILED"), F.lit(str(error)))
            raise
        note(own, F.when(empty, "FAILED").otherwise("DONE"), F.when(empty, "empty file").otherwise(""))
        own.unpersist()

    return start_stream(listing, batch, f"ingest_{dataset_id}", base, mode, "30 seconds")


def hub_table(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, f"{base}/hub", HUB)


def drift_log(spark: SparkSession, base: str) -> DataFrame:
    """Columns that each ingested file added, dropped or retyped against earlier files of its dataset."""
    return files.drift_of_columns(read_log(spark, f"{base}/columns", COLUMNS))


def ingest_known_datasets(spark: SparkSession, listing: Callable[[], DataFrame], base: str, mode: str = "batch") -> list[StreamingQuery]:
    """Run the streams of all known datasets side by side."""
    queries = [ingest_files(spark, listing(), d.dataset_id, d.folder, d.file_format,
                            files.operation_of(F.col("record"), F.lit(d.dataset_id)), base, mode) for d in files.DATASETS]
    if mode == "batch":
        for query in queries:
            query.awaitTermination()
    return queries


def apply_dataset(spark: SparkSession, config: Row, source: str, base: str, mode: str = "batch") -> StreamingQuery:
    """Start the stream that keeps the target table of one configured dataset from the hub rows of ``source``."""
    datasets.change_type(config)
    tables = MergedTables(spark, f"{base}/targets/{config.dataset_id}")

    def batch(df: DataFrame, batch_id: int) -> None:
        changes = datasets.changes_of(df, config).persist()
        append_once(changes.where(F.exists("key", lambda k: k.isNull())), f"{base}/without_key/dataset_id={config.dataset_id}", batch_id)
        bucket = F.pmod(F.xxhash64("key"), F.lit(KEY_BUCKETS)).cast("int")
        new = datasets.last_changes(changes).withColumn("bucket", bucket).select(*names(CHANGES)).persist()
        buckets, keys = values_of(new, "bucket"), new.select("key").distinct()
        if buckets:
            held, target = tables.read("changes", CHANGES, buckets), tables.read("target", TARGET, buckets)
            replayed = datasets.last_changes(held.join(keys, "key", "left_semi").unionByName(new)).persist()
            versions = datasets.keyed_versions(replayed, config).withColumn("bucket", bucket)
            others = lambda table: table.join(keys, "key", "left_anti")
            tables.commit(batch_id, {"changes": Change(others(held).unionByName(replayed), "bucket", buckets),
                                     "target": Change(others(target).unionByName(versions), "bucket", buckets)})
            replayed.unpersist()
        new.unpersist()
        changes.unpersist()

    log = f"{base}/hub/dataset_id={source}"
    return start_stream(stream_log(spark, log, RECORDS), batch, f"apply_{config.dataset_id}", base, mode, "60 seconds")


def source_of(config: Row) -> str:
    """A name for the folder and format that a dataset reads; datasets that share them share the parsed records."""
    return re.sub(r"\W+", "_", f"{config.source_path}{datasets.file_format(config)}").strip("_")


def apply_configured_datasets(spark: SparkSession, listing: Callable[[], DataFrame], configs: Iterable[Row],
                              base: str) -> tuple[DataFrame, DataFrame]:
    """Take what has landed into the target tables of all configured datasets.

    Returns the rows of all targets, and for each dataset whether it was written
    or why not: a dataset that fails doesn't stop the others.
    """
    runs, sources, started = {}, {}, {}
    for config in configs:
        try:
            datasets.change_type(config)
            sources.setdefault(source_of(config), config)
            started[config.dataset_id] = config
        except ValueError as error:
            runs[config.dataset_id] = str(error)

    broken = failures({name: ingest_files(spark, listing(), name, c.source_path, datasets.file_format(c), F.lit("INSERT"), base)
                       for name, c in sources.items()})
    failed = failures({i: apply_dataset(spark, c, source_of(c), base) for i, c in started.items()})
    runs |= {i: failed.get(i) or broken.get(source_of(c)) for i, c in started.items()}
    report = spark.createDataFrame([(i, "FAILED" if error else "DONE", error) for i, error in sorted(runs.items())],
                                   "dataset_id string, status string, error string")
    rows = spark.createDataFrame([], datasets.RESULT)
    for dataset_id in started:
        rows = rows.unionByName(target_table(spark, base, dataset_id))
    return rows, report


def target_table(spark: SparkSession, base: str, dataset_id: str) -> DataFrame:
    return MergedTables(spark, f"{base}/targets/{dataset_id}").read("target", TARGET).select(*names(datasets.RESULT))
