"""Jobs that follow config tables, and encrypted transfers; all rows, keys and file contents are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tidewater.plans import datasets, invoices, transfer

KEY = "0123456789abcdef0123456789abcdef"  # made up for the test
T = [dt.datetime(2024, 1, d, 12) for d in range(1, 5)]
LISTING = "path string, modification_time timestamp, length bigint, content binary"


def listing(spark, rows):
    return spark.createDataFrame([(p, t, len(c), bytearray(c.encode())) for p, t, c in rows], LISTING)


def config(**changes):
    base = {"dataset_id": "d", "source_path": "/in/", "target_table": "t", "file_format": None, "scd_type": "scd2",
            "business_key_cols": "id, part", "hash_cols": "name", "operation_col": "op"}
    return Row(**{**base, **changes})


def test_configured_history(spark):
    first = '{"id":1,"part":"a","name":null}\n{"id":1,"part":"a","name":"","op":"u"}\n{"id":2,"part":null,"name":"x"}\n'
    second = '{"id":1,"part":"a","name":null}\n{"id":3,"part":"b","name":"y","op":"MERGE"}\nnot json\n'
    landed = listing(spark, [("/in/1.json", T[0], first), ("/in/2.json", T[1], second), ("/in/3.json", T[2], ""),
                             ("/in/4.json", T[3], '{"id":1,"part":"a","op":"D"}'), ("/out/5.json", T[3], first)])
    changes = datasets.read_changes(landed, config())
    rows = datasets.apply_changes(changes, config()).orderBy("eff_from").collect()
    assert [(r["business_key"], r["record"]["name"], r["eff_from"].day, r["eff_to"].day, r["crnt_flag"]) for r in rows] == [
        ("1||a", "", 1, 2, False), ("1||a", None, 2, 4, False)]
    assert datasets.apply_changes(changes, config(scd_type=None)).count() == 0
    assert datasets.apply_changes(changes, config(hash_cols=None)).count() == 1     # nothing to compare, never reopened
    for wrong in ({"scd_type": "SCD3"}, {"file_format": "xml"}):
        with pytest.raises(ValueError):
            datasets.apply_changes(datasets.read_changes(landed, config(**wrong)), config(**wrong))


def test_invoices_follow_the_first_matching_config(spark):
    patterns = {"invoice_number": r"no:\s*(\w+)", "invoice_date": r"date: (\S+)", "billing_period": r"period: (\S+)",
                "total_amount": r"total: (\S+)", "broken": "(", "groupless": "no"}
    configs = [Row(dataset_id="C2", supplier_id="S2", invoice_type=None, filename_pattern="^sup", patterns=None),
               Row(dataset_id="C1", supplier_id="S1", invoice_type="UTILITY", filename_pattern="^SUP1_", patterns=patterns),
               Row(dataset_id="C0", supplier_id="S0", invoice_type="X", filename_pattern="", patterns=None),
               Row(dataset_id="B9", supplier_id="S0", invoice_type="X", filename_pattern="[", patterns=None)]
    docs = spark.createDataFrame(
        [("/x/sup1_a.pdf", "No:  A7 \nDate: 02/30/2024\nPeriod: 13/2024\nTotal: $1,234.50"), ("/x/sup2_a.pdf", ""),
         ("/sup1_/other.pdf", "No: 1")], "source_file string, text string")
    routed = invoices.route_documents(docs, configs)
    assert {r["source_file"]: r["config_id"] for r in routed.collect()} == {
        "/x/sup1_a.pdf": "C1", "/x/sup2_a.pdf": "C2", "/sup1_/other.pdf": None}
    one, two = invoices.extract_by_config(routed, configs).orderBy("config_id").collect()
    assert (one["invoice_number"], one["invoice_date"], one["billing_period"], one["total_amount"]) == ("A7", None, None, 1234.5)
    assert one["fields"] == {"invoice_number": "A7", "invoice_date": "02/30/2024", "billing_period": "13/2024",
                             "total_amount": "$1,234.50", "broken": None, "groupless": None}
    assert (two["invoice_type"], two["fields"], two["total_amount"]) == ("UNKNOWN", {}, None)


def test_encrypted_orders(spark):
    text = ('amount,order_id,"status",fulfilled_date\r\n12.5,A1,"a ""b"", c",2024-01-05,extra\r\nn/a,A2\r\n\r\n'
            '12.5,A1,"a ""b"", c",2024-1-5')
    plain = listing(spark, [("/s/a.csv.enc", T[0], text), ("/s/b.csv.enc", T[0], ""), ("/s/c.csv.enc.part", T[0], text)])
    sealed = plain.withColumn("content", F.aes_encrypt("content", F.lit(KEY), F.lit("GCM")))
    broken = listing(spark, [("/s/d.csv.enc", T[1], "short")])
    result = transfer.decrypt_files(sealed.unionByName(broken), KEY)
    assert {r["landed_path"]: r["status"] for r in result.collect()} == {
        "2024/01/01/a.csv": "UPLOADED", "2024/01/01/b.csv": "UPLOADED", "2024/01/02/d.csv": "FAILED"}
    assert transfer.stages_reached(result).count() == 3 + 3 + 2
    orders = transfer.parse_orders(result.where("content is not null"), F.lit(dt.date(2024, 2, 1)))
    rows = {(r["order_id"], r["amount"], r["status"], r["region"], r["fulfilled_date"]) for r in orders.collect()}
    assert orders.count() == 3 and rows == {("A1", 12.5, 'a "b", c', None, dt.date(2024, 1, 5)), ("A2", None, None, None, None),
                                            ("A1", 12.5, 'a "b", c', None, None)}


def test_status_trail_breaks_ties_by_stage(spark):
    log = [("a", "UPLOADED", "", T[1]), ("a", "DECRYPTED", "", T[1]), ("a", "FAILED", "x", T[0]), ("a", "FAILED", "x", T[0]),
           ("b", "DOWNLOADED", "", T[0])]
    trail = transfer.status_trail(spark.createDataFrame(log, "file_name string, status string, error string, updated_at timestamp"))
    assert trail.count() == 4
    assert {(r["file_name"], r["current_status"]) for r in trail.collect()} == {("a", "UPLOADED"), ("b", "DOWNLOADED")}
