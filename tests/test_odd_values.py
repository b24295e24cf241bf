"""Single odd values neither stop a job nor slip through it; all inputs are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidewater.functions.text import is_json_object, round_half_up
from tidewater.operators.scd import current_from_changes, history_from_changes, open_end, utc
from tidewater.plans import invoices, network
from tidewater.streaming import jobs


def test_one_json_object_and_nothing_else(spark):
    texts = {'{"a":1}': True, ' {"a":{"b":[]}} ': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"b":2}': False,
             '[1]': False, '"x"': False, "": False, '{"a":': False, "1": False}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string").select("t", is_json_object("t").alias("ok"))
    assert {r["t"]: r["ok"] for r in rows.collect()} == {**texts, None: False}


def test_null_and_empty_text_are_different_states(spark):
    changes = spark.createDataFrame([("k", 1, None), ("k", 2, ""), ("k", 3, "")], "id string, seq int, name string")
    changes = changes.withColumn("h", F.lit("same")).withColumn("ts", F.timestamp_seconds("seq"))
    assert current_from_changes(changes, ["id"], ["seq"], "h", values=["name"]).first()["seq"] == 2
    assert history_from_changes(changes, ["id"], ["seq"], "ts", "h", values=["name"]).count() == 2


def test_literals_are_utc(spark):
    row = spark.range(1).select(F.unix_timestamp(open_end()).alias("a"), F.unix_timestamp(utc(dt.date(1970, 1, 2))).alias("b"))
    assert tuple(row.first()) == (253402300799, 86400)


def test_rounding_reads_the_whole_value(spark):
    values = spark.createDataFrame([(5.00499999999999,), (1.005,)], "v double").select(round_half_up("v").alias("r"))
    assert [r["r"] for r in values.collect()] == [5.0, 1.01]


def test_month_thirteen_is_no_month(spark):
    pages = spark.createDataFrame([("a.pdf", "Invoice Number: 12345678\nBilling Period: 13/2024\nTotal Due: $5.00", 1, False)],
                                  "source_file string, text string, page_count int, needs_ocr boolean")
    assert invoices.extract_invoice_fields(pages).first()["billing_period"] is None


def _landed(spark, contents):
    rows = [(path, dt.datetime(2024, 1, 1 + i), len(text), bytearray(text.encode())) for i, (path, text) in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_late_files_are_read_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name, day):
        (landing / name).write_text(f'{{"event_id":"{name}"}}\n')
        stamp = dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc).timestamp()
        os.utime(landing / name, (stamp, stamp))
        return jobs.ingest_event_files(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "state")).count()

    assert land("new.json", 30) == 1
    assert land("late.json", 2) == 2
