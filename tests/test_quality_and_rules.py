import datetime as dt

from tidewater.operators.quality import dq_metrics, validate_rules
from tidewater.plans.topics import transaction_rules


def test_validate_rules_null_fails_and_order(spark):
    df = spark.createDataFrame([("t1", "a", 0.0, "JPY", "PENDING", dt.datetime(2024, 1, 1)),
                                ("t2", "a", None, "USD", "COMPLETED", dt.datetime(2024, 1, 1)),
                                ("t3", "a", 5.0, "usd", "SETTLED", dt.datetime(2030, 1, 1)),
                                ("t4", "a", 5.0, "USD", "PENDING", dt.datetime(2024, 1, 1))],
                               "transaction_id string, account_id string, amount double, currency string, "
                               "status string, event_ts timestamp")
    out = validate_rules(df, transaction_rules(dt.datetime(2024, 4, 1)))
    got = {r.transaction_id: r.failure_reason for r in out.collect()}
    assert got == {"t1": "amount_positive|valid_currency", "t2": "amount_positive",
                   "t3": "valid_currency|valid_status|event_ts_not_future", "t4": None}
    m = dq_metrics(out).first()
    assert (m.total, m.valid, m.invalid, m.dq_score, m.below_threshold) == (4, 1, 3, 25.0, True)
