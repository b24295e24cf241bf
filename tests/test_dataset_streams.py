"""Dataset files as streams: the ledger, late files and configured targets.  All file contents are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidewater.plans import datasets
from tidewater.streaming import datasets as streams

DAYS = [dt.datetime(2024, 1, d) for d in range(1, 9)]


def config(**changes):
    base = {"dataset_id": "d", "source_path": "/in/", "target_table": "t", "file_format": None, "scd_type": "SCD2",
            "business_key_cols": "id", "hash_cols": "name", "operation_col": "op"}
    return Row(**{**base, **changes})


def land(spark, folder, *rows):
    """One arrival of files (path, day of January, text)."""
    listed = [(p, DAYS[day - 1], len(text), bytearray(text.encode())) for p, day, text in rows]
    spark.createDataFrame(listed, streams.LISTING).coalesce(1).write.mode("append").parquet(str(folder))
    return lambda: spark.readStream.schema(streams.LISTING).option("maxFilesPerTrigger", 1).parquet(str(folder))


def rows(df):
    return Counter(tuple(str(x) for x in r) for r in df.collect())


def ledger(spark, base):
    return {r["file_path"].rsplit("/", 1)[1]: (r["status"], r["failures"]) for r in streams.file_ledger(spark, base).collect()}


def test_files_are_ingested_once(spark, tmp_path, monkeypatch):
    base = f"{tmp_path}/out"
    order = '{"order_id":"O%s","op_type":"%s"}\n'
    first = ("/landing/orders_json/1.json", 1, order % (1, "I") + "{broken\n" + order % (2, "MERGE"))
    listing = land(spark, tmp_path / "in", first, ("/landing/orders_json/empty.json", 1, ""), ("/landing/other/1.json", 1, "{}"))
    write, failures = streams.append_once, []

    def failing(df, log, *more):
        if "/hub/" in log and not failures:
            failures.append(log)
            raise OSError("disk full, says the test")
        write(df, log, *more)

    monkeypatch.setattr(streams, "append_once", failing)
    with pytest.raises(Exception, match="disk full"):
        streams.ingest_known_datasets(spark, listing, base)
    assert ledger(spark, base) == {"1.json": ("FAILED", 1), "empty.json": ("FAILED", 1)}
    assert streams.hub_table(spark, base).count() == 0
    streams.ingest_known_datasets(spark, listing, base)
    assert ledger(spark, base) == {"1.json": ("DONE", 1), "empty.json": ("FAILED", 2)}
    # the same file is listed once more, together with new ones
    customers = ("/landing/customers_csv/2.csv", 2, "customer_id,city\r\nC1,\"a,b\"\r\nC2\r\n")
    listing = land(spark, tmp_path / "in", first, customers, ("/landing/orders_json/3.json", 3, '{"order_id":"O1","op_type":"D","note":1}'))
    for _ in range(2):          # the second run is a restart
        streams.ingest_known_datasets(spark, listing, base)
        hub = streams.hub_table(spark, base)
        assert [(r["source_file"][-6:], r["line_no"], r["operation"]) for r in hub.orderBy("source_file", "line_no").collect()] == [
            ("/2.csv", 2, "INSERT"), ("1.json", 1, "INSERT"), ("3.json", 1, "DELETE")]
    quarantined = streams.read_log(spark, f"{base}/quarantine", streams.QUARANTINE)
    assert rows(quarantined.select("line_no", "reason")) == Counter(
        {("2", "malformed"): 1, ("3", "unknown_operation"): 1, ("3", "malformed"): 1})
    drift = {r["source_file"][-6:]: r["new_columns"] for r in streams.drift_log(spark, base).where("has_drift").collect()}
    assert drift == {"3.json": ["note"]}


def test_late_files_give_the_same_table_as_one_batch(spark, tmp_path):
    line = '{"id":%d,"name":"%s","op":"%s"}\n'
    arrivals = [[("/in/5.json", 5, line % (1, "e", "u") + line % (2, "x", "u"))],
                [("/in/1.json", 1, line % (1, "a", "i") + line % (3, "q", "i")), ("/in/3.json", 3, line % (1, "", "d"))],
                [("/in/4.json", 5, line % (1, "same day, earlier path", "u")), ("/in/2.json", 2, '{"name":"no key"}\n' + line % (1, "a", "u"))]]
    configs = [config(), config(dataset_id="current", scd_type=None), config(dataset_id="bad", scd_type="SCD3")]
    for arrival in arrivals:
        listing = land(spark, tmp_path / "in", *arrival)
        found, report = streams.apply_configured_datasets(spark, listing, configs, f"{tmp_path}/out")
    landed = spark.read.parquet(str(tmp_path / "in"))
    at_once = [datasets.apply_changes(datasets.read_changes(landed, c), c) for c in configs[:2]]
    assert rows(found) == rows(at_once[0].unionByName(at_once[1]))
    assert found.where("dataset_id = 'd' and business_key = '1'").count() == 2
    assert {r["dataset_id"]: r["status"] for r in report.collect()} == {"bad": "FAILED", "current": "DONE", "d": "DONE"}
    unkeyed = streams.read_log(spark, f"{tmp_path}/out/without_key", "dataset_id string, record map<string,string>")
    assert unkeyed.count() == 2


def test_files_from_a_folder(spark, tmp_path):
    (tmp_path / "land").mkdir()
    (tmp_path / "land" / "a.json").write_text('{"id":7}\n')
    query = streams.ingest_files(spark, streams.binary_files(spark, str(tmp_path / "land")), "real", f"file:{tmp_path}/land/",
                                 "json", F.lit("INSERT"), f"{tmp_path}/out")
    query.awaitTermination()
    assert [r["record"] for r in streams.hub_table(spark, f"{tmp_path}/out").collect()] == [{"id": "7"}]
