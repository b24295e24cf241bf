"""Checkpointed streams around the batch plans.

* ``ingest_event_files`` -- landed event JSON files -> raw events table with
  audit columns; a Parquet file sink with a checkpoint, so a restart resumes
  after the last committed file and never writes a file twice.
* ``dedup_event_stream`` -- the first delivered copy of each event id across
  all batches.  Each batch keeps its earliest copy per id, written per batch id
  so that a retried batch replaces its own output; readers of the table merge
  the few ids that several batches hold.

``mode='batch'`` drains what is available and stops (``availableNow``);
``mode='realtime'`` runs on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from ..functions.text import md5_join, ts_text
from ..operators.dedup import dedup_first
from ..operators.layout import list_dirs, path_exists

EVENT_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("device_id", StringType()),
    StructField("cell_site_id", StringType()), StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()), StructField("event_type", StringType()),
    StructField("signal_strength", DoubleType()), StructField("event_ts", TimestampType()),
    StructField("technology", StringType()), StructField("data_usage_mb", DoubleType()),
])
LANDED_SCHEMA = StructType([*EVENT_SCHEMA, StructField("source_file", StringType()),
                            StructField("file_modified", TimestampType())])
RAW_COLUMNS = ["event_id", "device_id", "cell_site_id", "latitude", "longitude", "event_type", "signal_strength",
               "event_ts", "technology", "data_usage_mb", "row_hash", "source_file", "source_modified", "ingest_ts",
               "ingest_date"]


#: Files are read however late they arrive.  The price is that the stream's driver remembers every path it has seen.
ANY_AGE = "36500d"
#: Ids and hashes are hexadecimal text, of which this codec needs half as much room as Spark's default.
CODEC = "zstd"


def _trigger(writer, mode: str, interval: str):
    return writer.trigger(availableNow=True) if mode == "batch" else writer.trigger(processingTime=interval)


def _relative(path_col, landing_root: str):
    root = landing_root.rstrip("/")
    p = F.regexp_replace(path_col, "^file:", "")
    return F.regexp_replace(p, "^" + root.replace(".", r"\.").removeprefix("file:"), "")


def event_file_stream(spark: SparkSession, landing_root: str, max_files: int = 500) -> DataFrame:
    """Landed event JSON files as a stream, with the landed file's path and time.

    Where files were merged on their way, each record names its first file in
    ``source_file`` and ``file_modified``; otherwise they are those of the file
    itself, its path relative to the root.
    """
    raw = (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE)
           .option("recursiveFileLookup", "true").json(landing_root))
    path, time = _relative(F.col("_metadata.file_path"), landing_root), F.col("_metadata.file_modification_time")
    return raw.select(*EVENT_SCHEMA.names, F.coalesce("source_file", path).alias("source_file"),
                      F.coalesce("file_modified", time).alias("file_modified"))


def with_audit(df: DataFrame) -> DataFrame:
    """Row hash of the identifying values and ingest audit columns."""
    hashed = md5_join([F.col("event_id"), F.col("device_id"), F.col("cell_site_id"), ts_text("event_ts")])
    return (df.withColumn("row_hash", hashed)
            .withColumn("source_modified", F.col("file_modified"))
            .withColumn("ingest_ts", F.current_timestamp())
            .withColumn("ingest_date", F.to_date("ingest_ts")))


def ingest_event_files(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                       mode: str = "batch", max_files: int = 500) -> DataFrame:
    """Stream landed files into the raw events table (partitioned by ingest date) and return it."""
    stream = with_audit(event_file_stream(spark, landing_root, max_files)).select(*RAW_COLUMNS)
    q = _trigger(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                 .option("path", table_path).option("compression", CODEC).partitionBy("ingest_date").outputMode("append"), mode, "30 seconds")
    query = q.start()
    if mode == "batch":
        query.awaitTermination()
    return spark.read.parquet(table_path).select(*RAW_COLUMNS)


def dedup_event_stream(spark: SparkSession, landing_root: str, out_path: str, checkpoint: str,
                       mode: str = "batch", max_files: int = 500) -> DataFrame:
    """First delivered copy per event id over the whole stream; NULL ids dropped."""
    stream = event_file_stream(spark, landing_root, max_files)
    cols = [f.name for f in EVENT_SCHEMA.fields] + ["source_file", "file_modified"]

    def batch(df: DataFrame, batch_id: int) -> None:
        first = dedup_first(df.where(F.col("event_id").isNotNull()).select(*cols), ["event_id"],
                            ["file_modified", "source_file"])
        first.write.mode("overwrite").option("compression", CODEC).parquet(f"{out_path}/batch_id={batch_id}")

    q = _trigger(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), mode, "30 seconds")
    query = q.start()
    if mode == "batch":
        query.awaitTermination()
    return dedup_first(spark.read.parquet(out_path).select(*cols), ["event_id"], ["file_modified", "source_file"])


def topic_stream(spark: SparkSession, table_path: str, schema, max_files: int = 1) -> DataFrame:
    """A message topic delivered as Parquet files with the envelope schema.

    A single-file table is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE)
    if table_path.endswith(".parquet") and not list_dirs(spark, table_path) and path_exists(spark, table_path):
        folder, name = table_path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)
