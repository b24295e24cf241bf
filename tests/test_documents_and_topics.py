import datetime as dt

from tidewater.plans.invoices import assemble_documents, extract_invoice_fields
from tidewater.plans.topics import land, multiplex

# invoice text below is made up for the test
PAGE1 = "ACME POWER\nFrom: Acme Power Co.\nInvoice No: INV-000123\nInvoice Date: 03/05/2024\n"
PAGE2 = "Account Number: ACCT-1\nBilling Period: 02/2024\nSub Total: $1,000.00\nTotal Due: $1,234.50\n" \
        "Payment Due Date: 04/04/2024\n"


def test_invoice_fields_and_ocr_flag(spark):
    pages = spark.createDataFrame([("f1", 2, PAGE2), ("f1", 1, PAGE1), ("f1", 1, PAGE1), ("f2", 1, "x" * 99)],
                                  "source_file string, page_num int, text string")
    got = {r.source_file: r for r in extract_invoice_fields(assemble_documents(pages)).collect()}
    f1 = got["f1"]
    assert (f1.invoice_number, f1.supplier_name, f1.account_number) == ("INV-000123", "Acme Power Co.", "ACCT-1")
    assert (f1.subtotal, f1.gst_amount, f1.total_amount, f1.page_count) == (1000.0, None, 1234.5, 2)
    assert (f1.invoice_date, f1.due_date) == (dt.date(2024, 3, 5), dt.date(2024, 4, 4))
    assert (got["f2"].status, got["f2"].error, got["f2"].total_amount) == ("FAILED", "needs_ocr", None)


def test_landing_splits_every_message(spark):
    rows = [(b"k", b'{"transaction_id":"T1"}', "txn.events", 0, 1),
            (b"k", b'{"transaction_id":null}', "txn.events", 0, 2),
            (None, b"heartbeat", "shop.orders", 0, 1),
            (None, None, "shop.orders", 0, 2),
            (None, b'{"order_id":"o","op_type":"MERGE"}', "shop.orders", 0, 3),
            (None, b'{"order_id":"o","op_type":"u"}', "shop.orders", 0, 4),
            (None, b'{"order_id":"o","op_type":"u"}', "shop.orders", 0, 4),
            (None, b'{"x":1}', "ops.telemetry", 0, 1)]
    msgs = spark.createDataFrame([(k, v, t, p, o, dt.datetime(2024, 1, 1), 0) for k, v, t, p, o in rows],
                                 "key binary, value binary, topic string, partition int, offset bigint, "
                                 "timestamp timestamp, timestamp_type int")
    landed, dead = land(msgs)
    assert landed.count() + dead.count() == 7
    routes = spark.createDataFrame([("shop.orders", "orders_current", "SCD1", "order_id", True)],
                                   "kafka_topic string, target_table string, scd_type string, "
                                   "business_key_cols string, is_active boolean")
    hub, dead_hub = multiplex(landed, routes)
    assert [r.operation for r in hub.collect()] == ["UPDATE"]
    assert sorted(r.quarantine_reason for r in dead_hub.collect()) == ["no_active_route", "no_active_route",
                                                                     "unknown_operation"]
