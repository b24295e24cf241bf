"""The topic streams, batch by batch, against the same tables computed at once.  All messages are made up."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.plans import topics
from tidewater.streaming import tables as stream_tables
from tidewater.streaming import topics as streams
from tidewater.streaming.tables import Change, MergedTables, append_once, read_log

MESSAGES = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int")
ROUTES = "kafka_topic string, target_table string, scd_type string, business_key_cols string, is_active boolean"
DAYS = "day int, n int"
START = dt.datetime(2024, 1, 1)


def message(offset, value, topic="txn.events", hours=0):
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    return (None, value, topic, 0, offset, START + dt.timedelta(hours=hours, seconds=offset), 0)


def txn(offset, number, day, **other):
    """Transaction ``number`` on a day of January; its message comes at ``offset``."""
    fields = {"transaction_id": f"T{number}", "account_id": f"A{number % 3}", "customer_id": "C", "amount": 10.5 + number,
              "currency": "USD", "transaction_type": "card", "merchant_id": f"M{number % 2}", "status": "PENDING",
              "channel": "web", "event_ts": f"2024-01-{day:02d}T0{number % 9}:00:00Z", "region": "NORTH"}
    return message(offset, fields | other)


BATCHES = [
    [txn(i, i, 1 + i % 4) for i in range(8)] + [txn(8, 20, 3, amount=-1), message(9, b"{broken"), message(10, None)],
    # T1 moves from the 2nd to the 9th, the only transaction of its account and day; T2 changes status, T3 its account
    [txn(11, 1, 9), txn(12, 2, 3, status="COMPLETED", event_ts="2024-01-03T08:00:00Z"),
     txn(13, 3, 4, account_id="A9", event_ts="2024-01-04T09:00:00Z"), txn(2, 2, 3)],
    # an older version of T1 comes late, and an account's region turns out to have changed on an early day
    [txn(14, 1, 1), txn(15, 30, 2, region="SOUTH"), message(16, {"order_id": "O1", "op_type": "I"}, "shop.orders")],
    [message(17, {"order_id": "O2"}, "shop.orders"), message(17, {"order_id": "O2"}, "shop.orders")],
]


def deliver(spark, folder, rows, number):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{folder}/{number}")


def rows(df, *without):
    return Counter(tuple(str(x) for x in r) for r in df.drop("load_ts", *without).collect())


def run_all(spark, folder, base, routes):
    streams.land_messages(spark, f"{folder}/*", base)
    streams.multiplex_messages(spark, routes, base)
    streams.cleanse_transactions(spark, base)
    streams.summarise_transactions(spark, base)


def test_batches_equal_a_full_recompute(spark, tmp_path):
    folder, base, so_far = f"{tmp_path}/in", f"{tmp_path}/out", []
    active = {"on": False}
    routes = lambda: spark.createDataFrame([("shop.orders", "orders_current", "SCD1", "order_id", active["on"])], ROUTES)
    for number, batch in enumerate(BATCHES):
        active["on"] = number == 3                # switched on between two batches, without a restart of the job's code
        deliver(spark, folder, batch, number)
        so_far += batch
        run_all(spark, folder, base, routes)
        landed, _ = topics.land(spark.createDataFrame(so_far, MESSAGES))
        checked = topics.validated_transactions(landed)
        cleansed = topics.standardize_transactions(checked.where("is_valid"))
        assert rows(streams.landing_table(spark, base)) == rows(landed)
        assert rows(streams.cleansed_table(spark, base)) == rows(cleansed)
        assert rows(streams.fact_table(spark, base)) == rows(topics.daily_fact(cleansed))
        assert rows(streams.account_table(spark, base)) == rows(topics.account_dimension(cleansed))
    days = {(r["account_id"], str(r["event_date"])) for r in streams.fact_table(spark, base).collect()}
    assert ("A1", "2024-01-09") in days and ("A1", "2024-01-02") not in days
    assert [r["msg_id"] for r in streams.hub_table(spark, base).collect()] == ["shop.orders:0:17"]
    reasons = read_log(spark, f"{base}/dead_letters/hub", streams.DEAD_LETTERS).groupBy("quarantine_reason").count().collect()
    assert dict(reasons) == {"no_active_route": 14 + 1}
    before = rows(streams.fact_table(spark, base))
    run_all(spark, folder, base, routes)          # a restart finds nothing new
    assert rows(streams.fact_table(spark, base)) == before


def test_a_failure_between_two_tables_is_repaired_by_the_retry(spark, tmp_path, monkeypatch):
    folder, base = f"{tmp_path}/in", f"{tmp_path}/out"
    for number in (0, 1):
        deliver(spark, folder, BATCHES[number], number)
        streams.land_messages(spark, f"{folder}/*", base)
        streams.cleanse_transactions(spark, base)
        if number == 0:
            streams.summarise_transactions(spark, base)
    write, before = stream_tables.write_parquet, rows(streams.fact_table(spark, base))

    def failing(df, path, *more, **other):
        if "/accounts/" in path:
            raise OSError("no space, says the test")
        return write(df, path, *more, **other)

    monkeypatch.setattr(stream_tables, "write_parquet", failing)
    with pytest.raises(Exception, match="no space"):
        streams.summarise_transactions(spark, base)
    assert rows(streams.fact_table(spark, base)) == before        # the fact was written, but is not valid yet
    monkeypatch.setattr(stream_tables, "write_parquet", write)
    streams.summarise_transactions(spark, base)
    cleansed = streams.cleansed_table(spark, base)
    assert rows(streams.fact_table(spark, base)) == rows(topics.daily_fact(cleansed)) != before
    assert rows(streams.account_table(spark, base)) == rows(topics.account_dimension(cleansed))


def test_a_batch_counts_once(spark, tmp_path):
    one, two = (spark.createDataFrame([(day, n)], "day int, n int") for day, n in ((1, 10), (2, 20)))
    append_once(one, f"{tmp_path}/log", 0)
    append_once(two, f"{tmp_path}/log", 0)
    assert [tuple(r) for r in read_log(spark, f"{tmp_path}/log", DAYS).collect()] == [(1, 10)]
    tables = MergedTables(spark, f"{tmp_path}/merged")
    assert tables.read("t", DAYS).count() == 0
    tables.commit(0, {"t": Change(one.union(two), "day", [1, 2])})
    tables.commit(0, {"t": Change(one, "day", [1, 2])})
    assert tables.read("t", DAYS).count() == 2
    tables.commit(4, {"t": Change(two.withColumn("n", F.lit(21)), "day", [1, 2])})      # day 1 has no rows any more
    assert [tuple(r) for r in tables.read("t", DAYS).collect()] == [(2, 21)]
    assert tables.read("t", DAYS, [1]).count() == 0


def test_untouched_days_are_not_read(spark, tmp_path):
    tables = MergedTables(spark, str(tmp_path))
    days = spark.range(5).select(F.col("id").cast("int").alias("day"), F.lit(1).alias("n"))
    tables.commit(0, {"t": Change(days, "day", range(5))})
    assert {f.split("day=")[1][0] for f in tables.read("t", DAYS, [1, 3]).inputFiles()} == {"1", "3"}


def test_a_lookup_opens_the_folders_of_its_days_only(spark, tmp_path):
    log = f"{tmp_path}/log"
    batch = lambda *days: spark.createDataFrame([("t", day, day * 10) for day in days], "topic string, day int, n int")
    append_once(batch(1, 2), log, 0, ["topic", "day"])
    held = stream_tables.LogPartitions(spark, log, "day")          # as after a restart
    append_once(batch(2, 3), log, 1, ["topic", "day"])
    held.add(1)
    found = held.read("topic string, day int, n int", [2, 9])
    assert [tuple(r) for r in found.collect()] == [("t", 2, 20)] * 2
    assert {f.split("day=")[1].split("/")[0] for f in found.inputFiles()} == {"2"}
    assert held.read("n int", [9]) is None


def test_a_small_batch_is_cached_in_few_partitions(spark, tmp_path):
    deliver(spark, f"{tmp_path}/in", BATCHES[0], 0)
    sizes, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        def batch(df, batch_id):
            cached = df.dropDuplicates(["offset"]).persist()
            sizes.append((cached.count(), cached.rdd.getNumPartitions()))
            cached.unpersist()

        stream = spark.readStream.schema(MESSAGES).parquet(f"{tmp_path}/in/*")
        stream_tables.run_stream(stream, batch, "small", str(tmp_path), "batch", "1 second")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes == [(11, 1)]
