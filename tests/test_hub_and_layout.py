"""Routing with acknowledgements, and compaction; messages and events are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.operators.layout import TableStore, compact_partitions
from tidewater.plans import topics

START = dt.datetime(2024, 1, 1)
MESSAGE = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
           "timestamp_type int")


def messages(spark, rows, first=0):
    return spark.createDataFrame(
        [(None, bytearray(json.dumps(payload).encode()), topic, 0, first + n, START + dt.timedelta(minutes=first + n), 0)
         for n, (topic, payload) in enumerate(rows)], MESSAGE)


def test_routing_applies_new_rows_once(spark, tmp_path):
    root, store = str(tmp_path), TableStore(spark, str(tmp_path))
    spark.createDataFrame([("shop.products", "products_current", "SCD1", " product_id ", True),
                           ("shop.boxes", "boxes", "SCD2", "box_id", True), ("shop.old", "old", "SCD1", "id", False)],
                          "kafka_topic string, target_table string, scd_type string, business_key_cols string, is_active boolean"
                          ).write.parquet(f"{root}/topic_routes.parquet")
    messages(spark, [("shop.products", {"product_id": "p", "name": "a", "price": 1.5}), ("shop.products", {"name": "no key"}),
                     ("shop.boxes", {"box_id": "b", "op_type": "I", "size": {"cm": 3}}), ("shop.old", {"id": "x"}),
                     ("shop.boxes", {"box_id": "b", "op_type": "U", "size": {"cm": 3}})]).write.parquet(f"{root}/topic_messages.parquet")

    first = {r["msg_id"]: (r["processed_flag"], r["processed_ts"]) for r in topics.hub_routing(spark, root).collect()}
    assert {m: done for m, (done, _) in first.items()} == {
        "shop.products:0:0": True, "shop.products:0:1": False, "shop.boxes:0:2": True, "shop.boxes:0:4": True}
    boxes = store.read("boxes").collect()      # a target without declared columns keeps whole records
    assert [json.loads(r["record"])["size"] for r in boxes] == ['{"cm":3}'] and boxes[0]["crnt_flag"]
    assert store.read("hub_dead_letters").count() == 1

    versions = store.latest("products_current"), store.latest("boxes")
    messages(spark, [("shop.boxes", {"box_id": "b", "op_type": "D"})], first=9).write.mode("append").parquet(
        f"{root}/topic_messages.parquet")
    again = {r["msg_id"]: (r["processed_flag"], r["processed_ts"]) for r in topics.hub_routing(spark, root).collect()}
    assert {m: again[m] for m in first} == first and again["shop.boxes:0:9"][0]
    assert store.latest("products_current") == versions[0] and store.latest("boxes") != versions[1]
    assert not store.read("boxes").first()["crnt_flag"]


def test_compaction_keeps_every_row_and_splits_large_days(spark):
    days = spark.range(100).select((F.col("id") % 40).alias("v"), F.when(F.col("id") < 90, F.date_add(
        F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int"))).alias("day"))
    rewrite, keep = compact_partitions(days, "day", dt.date(2024, 1, 2), dt.date(2024, 1, 3), 10)
    assert rewrite.select("day").distinct().count() == 1 and rewrite.count() == 30
    assert rewrite.unionByName(keep).exceptAll(days).count() == 0 and rewrite.count() + keep.count() == 100
    merging = "spark.sql.adaptive.coalescePartitions.enabled"       # would join these few rows again
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert rewrite.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(merging, before)
