"""Encrypted file transfer: decrypt files, land them under date folders, load the order extracts among them.

A file on the transfer server is a 12-byte nonce, the AES-GCM ciphertext and a
16-byte tag, which is what Spark's ``try_aes_decrypt`` reads.  An unreadable
file yields NULL and is marked FAILED while the rest continue.  The key comes
from the session setting ``spark.tidewater.transfer.key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import md5_join, strip_ws
from ..operators.layout import TableStore
from ..sources.tables import read_table
from .files import csv_fields

KEY_SETTING = "spark.tidewater.transfer.key"
TRIAL_KEY = "test-key-for-invented-transfers!"  # made up, opens only invented files
ENCRYPTED = r"\.(enc|pgp|gpg)$"
#: The stages of a transfer in the order in which a file passes them.
STAGES = ["DOWNLOADED", "DECRYPTED", "UPLOADED", "FAILED"]
ORDER_TEXT = ["order_id", "customer_id", "product_id", "amount", "status", "order_date_str", "channel", "region",
              "fulfilled_date"]
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def decrypt_files(encrypted: DataFrame, key: str, mode: str = "GCM") -> DataFrame:
    """Per finished file: decrypted bytes (NULL when unreadable), target path and status.

    Files without an encryption suffix at the end, such as ``.enc.part``, are
    still being sent and left for a later run.
    """
    plain = F.try_aes_decrypt(F.col("content"), F.lit(key), F.lit(mode))
    folder = F.date_format("modification_time", "yyyy/MM/dd")
    name = F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), ENCRYPTED, "")
    out = encrypted.where(F.col("path").rlike(ENCRYPTED)).select(
        "path", "modification_time", F.col("length").alias("encrypted_length"), plain.alias("content"),
        F.concat_ws("/", folder, name).alias("landed_path"))
    readable = F.col("content").isNotNull()
    return out.withColumn("status", F.when(readable, "UPLOADED").otherwise("FAILED")).withColumn(
        "error", F.when(~readable, F.lit("decryption failed")))


def stages_reached(result: DataFrame) -> DataFrame:
    """Log entries (file_name, status, error, updated_at) for the stages that each file of a run reached."""
    ok = F.col("status") == "UPLOADED"
    stages = F.when(ok, F.array(*map(F.lit, STAGES[:3]))).otherwise(F.array(F.lit(STAGES[0]), F.lit(STAGES[3])))
    entries = result.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "error",
                            F.explode(stages).alias("stage"))
    error = F.when(F.col("stage") == "FAILED", F.col("error")).otherwise("")
    return entries.select("file_name", F.col("stage").alias("status"), error.alias("error"),
                          F.current_timestamp().alias("updated_at"))


def status_trail(log: DataFrame) -> DataFrame:
    """Every distinct log entry with the state that its file is in now.

    The last entry decides.  Stages of one run may share their time; then the
    later stage counts.
    """
    step = F.array_position(F.array(*map(F.lit, STAGES)), F.col("status"))
    log = log.select("file_name", "status", "error", "updated_at").distinct()
    current = log.groupBy("file_name").agg(F.max_by("status", F.struct("updated_at", step)).alias("current_status"))
    return log.join(current, "file_name")


def parse_orders(files: DataFrame, run_date: Column) -> DataFrame:
    """Order rows of decrypted CSV files (landed_path, content), matched to the header by name.

    What a file or line lacks is NULL, as are amounts and dates that can't be
    read; text stays as sent.  Repeated lines are kept.
    """
    lines = F.split(F.col("content").cast("string"), "\r?\n")
    rows = files.select("landed_path", csv_fields(F.get(lines, F.lit(0))).alias("header"),
                        F.explode(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).alias("line"))
    rows = rows.where(strip_ws("line") != "").withColumn("values", csv_fields(F.col("line")))

    def field(name: str) -> Column:
        return F.get("values", F.array_position("header", F.lit(name)).cast("int") - 1)

    texts = rows.select("landed_path", *[field(c).alias(c) for c in ORDER_TEXT])
    day = F.col("fulfilled_date")
    orders = (texts.withColumn("amount", F.when(F.col("amount").rlike(DECIMAL), F.col("amount").try_cast("double")))
              .withColumn("fulfilled_date", F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(day, "yyyy-MM-dd"))))
    row_hash = md5_join(["order_id", "customer_id", "status", "amount"], schema=orders.schema)
    return orders.select(*ORDER_TEXT, F.col("landed_path").alias("source_file"), row_hash.alias("row_hash"),
                         run_date.alias("ingest_date"))


# --- jobs over a folder of tables -------------------------------------------------------------

def _decrypted(spark: SparkSession, root: str) -> DataFrame:
    return decrypt_files(read_table(spark, root, "encrypted_files"), spark.conf.get(KEY_SETTING, TRIAL_KEY))


def encrypted_file_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land readable files by year, month and day, log the stages of the run; returns one row per file."""
    store = TableStore(spark, root)
    result = _decrypted(spark, root)
    date = [F.date_format("modification_time", p).alias(n) for n, p in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))]
    store.write("transfer_landed", result.where("status = 'UPLOADED'").select("landed_path", "content", *date),
                ["year", "month", "day"])
    outcome = store.write("transfer_results", result.drop("content"))
    store.append("transfer_stages", stages_reached(outcome), run="landing")
    return outcome


def file_status_trail(spark: SparkSession, root: str) -> DataFrame:
    """The transfer log with each file's current state."""
    return status_trail(read_table(spark, root, "transfer_log"))


def transferred_orders_load(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Load the order extracts among the decrypted files into the raw orders of ``run_date`` (today if not given)."""
    day = F.lit(run_date) if run_date else F.current_date()
    files = _decrypted(spark, root).where(F.col("content").isNotNull() & F.col("landed_path").endswith(".csv"))
    store = TableStore(spark, root)
    orders = store.write("transferred_orders", parse_orders(files, day))
    store.append("orders_transferred_raw", orders, ["ingest_date"], run="orders")
    return orders
