"""Topic messages as a chain of streams: landing -> change hub, and landing -> transactions -> daily fact.

Each stream has its own checkpoint below ``base`` and reads the append log of
the one before it, so it sees new rows only.  Every table equals what the batch
functions in ``plans.topics`` would compute from all messages so far, in whatever
batches they came.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import dq_metrics
from ..plans import topics
from .jobs import topic_stream
from .tables import Change, LogPartitions, MergedTables, append_once, names, read_log, run_stream, stream_log, values_of

LANDING = (
    "msg_id string, kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_ts timestamp, kafka_key string, payload string, kafka_date date")
HUB = (
    "msg_id string, kafka_topic string, target_table string, scd_type string, business_key_cols string, "
    "operation string, payload string, row_hash string, kafka_partition int, kafka_offset bigint, "
    "kafka_event_ts timestamp, processed_flag boolean, kafka_date date")
DEAD_LETTERS = (
    "msg_id string, kafka_topic string, raw_payload string, quarantine_reason string, "
    "quarantine_ts timestamp, kafka_ts timestamp, kafka_date date, value_is_null boolean")
CLEANSED = (
    "transaction_id string, account_id string, customer_id string, amount double, currency string, transaction_type string, "
    "merchant_id string, status string, channel string, event_ts timestamp, event_date date, region string, row_hash string, "
    "kafka_ts timestamp, kafka_partition int, kafka_offset bigint")
#: Accounts and days whose transactions changed: those of the old version of a row and those of the new one.
TOUCHED = "account_id string, event_date date"
FACT = (
    "account_id string, event_date date, transaction_type string, currency string, status string, transaction_count bigint, "
    "total_amount double, avg_amount double, max_amount double, min_amount double, unique_merchants bigint, "
    "latest_event_ts timestamp, load_ts timestamp")
ACCOUNT_DAYS = (
    "account_id string, event_date date, customer_id string, region string, channel string, "
    "event_ts timestamp, row_hash string, bucket int")
DIMENSION = (
    "account_id string, customer_id string, region string, channel string, row_hash string, "
    "eff_from timestamp, eff_to timestamp, crnt_flag boolean, bucket int")
#: Accounts are dealt into so many partitions; a batch rewrites those that hold its accounts.
ACCOUNT_BUCKETS = 16


def land_messages(spark: SparkSession, messages: str, base: str, mode: str = "batch"):
    """Land the messages that arrive as files in the folder ``messages``, one file for each batch.

    The files are cut to 50,000 offsets by what delivers them.  A message that
    comes again in a later batch is looked up among those of its day, and only
    batches with messages of that day are opened.
    """
    held = LogPartitions(spark, f"{base}/landing", "kafka_date")

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = topics.envelope(df).persist()
        landed, dead = topics.split_landed(checked)
        earlier = held.read(LANDING, values_of(landed, "kafka_date"))
        new = landed.join(earlier.select("msg_id"), "msg_id", "left_anti") if earlier is not None else landed
        append_once(dead.select(*names(DEAD_LETTERS)), f"{base}/dead_letters/landing", batch_id, ["kafka_date"])
        append_once(new.select(*names(LANDING)), f"{base}/landing", batch_id, ["kafka_topic", "kafka_date"])
        held.add(batch_id)
        checked.unpersist()

    schema = spark.read.parquet(messages).schema
    return run_stream(topic_stream(spark, messages, schema), batch, "topic_landing", base, mode, "30 seconds")


def multiplex_messages(spark: SparkSession, routes: Callable[[], DataFrame], base: str, mode: str = "batch"):
    """Append landed change messages to the hub; ``routes`` is asked anew for each batch, so changes apply at once."""

    def batch(df: DataFrame, batch_id: int) -> None:
        hub, dead = topics.multiplex(df, routes())
        append_once(dead.select(*names(DEAD_LETTERS)), f"{base}/dead_letters/hub", batch_id, ["kafka_date"])
        append_once(hub.select(*names(HUB)), f"{base}/hub", batch_id, ["kafka_date"])

    return run_stream(stream_log(spark, f"{base}/landing", LANDING), batch, "topic_hub", base, mode, "30 seconds")


def merge_transactions(tables: MergedTables, batch_id: int, valid: DataFrame) -> None:
    """Merge valid transactions into the cleansed table, and note which accounts and days that changes.

    A version replaces the held one only if it is newer, so order and repeats
    don't matter.  Of the held table, ids and times are read to find the old
    versions, and whole rows only for the days that change.
    """
    new = topics.latest_transactions(valid).select(*names(CLEANSED)).persist()
    held = tables.read("transactions", CLEANSED).select("transaction_id", "account_id", "event_date", *topics.VERSION_ORDER)
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in topics.VERSION_ORDER])
    place = lambda side: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in names(TOUCHED)])
    newer = new.alias("new").join(held.alias("held"), "transaction_id", "left").where(
        F.col("held.event_date").isNull() | (order("new") > order("held")))
    images = newer.select("transaction_id", F.explode(F.array(place("held"), place("new"))).alias("image")).select(
        "transaction_id", "image.*").where("event_date is not null").persist()
    days, replaced = values_of(images, "event_date"), images.select("transaction_id").distinct()
    rows = tables.read("transactions", CLEANSED, days).join(replaced, "transaction_id", "left_anti").unionByName(
        new.join(replaced, "transaction_id", "left_semi"))
    touched = images.select(*names(TOUCHED)).distinct().withColumn("batch", F.lit(batch_id))
    tables.commit(batch_id, {"transactions": Change(rows.select(*names(CLEANSED)), "event_date", days),
                             "touched": Change(touched, "batch", [tables.last_batch()])})
    new.unpersist()
    images.unpersist()


def cleanse_transactions(spark: SparkSession, base: str, as_of: dt.datetime = topics.DEFAULT_AS_OF, mode: str = "batch"):
    """Validate landed transactions, quarantine failures, note the batch's quality, and merge the rest."""
    tables = MergedTables(spark, f"{base}/cleansed")

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = topics.validated_transactions(df, as_of).persist()
        if not checked.isEmpty():
            bad = checked.where("not is_valid").select("msg_id", "transaction_id", "account_id", "currency", "failure_reason")
            append_once(bad, f"{base}/quarantine", batch_id)
            append_once(dq_metrics(checked, []), f"{base}/quality", batch_id)
            if batch_id > tables.last_batch():
                merge_transactions(tables, batch_id, checked.where("is_valid"))
            # what changed is passed on once the change is there; a retry finds it in the committed table
            append_once(tables.read("touched", TOUCHED, [batch_id]), f"{base}/touched", batch_id)
        checked.unpersist()

    return run_stream(stream_log(spark, f"{base}/landing", LANDING), batch, "transactions", base, mode, "60 seconds")


def with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_BUCKETS)).cast("int"))


def summarise_transactions(spark: SparkSession, base: str, mode: str = "batch"):
    """Keep the daily fact and the account dimension up to date, both in one commit.

    Only the accounts and days that changed are summarised anew; days that
    none of them lies on are not read.  An account's history follows from one row for
    each of its days, so a late transaction repairs it without old transactions.
    """
    source, tables = MergedTables(spark, f"{base}/cleansed"), MergedTables(spark, f"{base}/gold")

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = with_bucket(df.distinct()).persist()
        days, buckets, key = values_of(touched, "event_date"), values_of(touched, "bucket"), names(TOUCHED)
        if days:
            now = source.read("transactions", CLEANSED, days).join(touched, key, "left_semi").persist()
            others = lambda table: table.join(touched, key, "left_anti")
            fact = others(tables.read("daily_fact", FACT, days)).unionByName(topics.daily_fact(now))
            account_days = others(tables.read("account_days", ACCOUNT_DAYS, buckets)).unionByName(
                with_bucket(topics.account_days(now))).persist()
            tables.commit(batch_id, {
                "daily_fact": Change(fact.select(*names(FACT)), "event_date", days),
                "account_days": Change(account_days.select(*names(ACCOUNT_DAYS)), "bucket", buckets),
                "accounts": Change(with_bucket(topics.history_of_days(account_days)), "bucket", buckets)})
            now.unpersist()
            account_days.unpersist()
        touched.unpersist()

    return run_stream(stream_log(spark, f"{base}/touched", TOUCHED), batch, "daily_fact", base, mode, "5 minutes")


def landing_table(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, f"{base}/landing", LANDING)


def hub_table(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, f"{base}/hub", HUB).select(*topics.HUB_COLUMNS)


def cleansed_table(spark: SparkSession, base: str) -> DataFrame:
    return MergedTables(spark, f"{base}/cleansed").read("transactions", CLEANSED).select(*topics.CLEANSED_TXN_COLUMNS)


def fact_table(spark: SparkSession, base: str) -> DataFrame:
    return MergedTables(spark, f"{base}/gold").read("daily_fact", FACT)


def account_table(spark: SparkSession, base: str) -> DataFrame:
    return MergedTables(spark, f"{base}/gold").read("accounts", DIMENSION).drop("bucket")
