"""Campaign reach, home and work places, restated days and file recovery against direct computations on made-up rows."""

import datetime as dt
import random
import re

import pytest

from tidewater.plans import  topics

DAY = dt.timedelta(days=1)


def test_days_are_restated(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    versions = []
    for i in range(300):
        event = start + DAY * rng.uniform(0, 4)
        versions.append((f"t{rng.randrange(60)}", event, event.date(), rng.choice(["USD", "CAD"]), rng.choice(["PENDING", "FAILED"]),
                         rng.randrange(1, 9999) / 100, event + DAY * rng.choice([-0.4, 0.01, 0.3, 2]), 0, i))
    versions += [v[:8] + (1000 + v[8],) for v in versions[:20]]      # delivered again
    order = lambda v: (v[1], *v[6:])

    def figures(known, date=None):
        last = {}
        for v in sorted(known, key=order):
            last[v[0]] = v
        return {(t, *v[2:5]): v[5] for t, v in last.items() if date in (None, v[2])}

    first = {}
    for date in {v[2] for v in versions}:
        first |= figures([v for v in versions if v[6] < dt.datetime.combine(date, dt.time()) + DAY], date)
    final = figures(versions)
    expected = set()
    for group in {k[1:] for k in first} | {k[1:] for k in final}:
        a, b = ({k: x for k, x in side.items() if k[1:] == group} for side in (first, final))
        expected.add((*group, len(a), round(sum(a.values()), 2), len(b), round(sum(b.values()), 2), len(b.keys() - a), len(a.keys() - b)))
    found = topics.daily_restatement(spark.createDataFrame(
        versions, "transaction_id string, event_ts timestamp, event_date date, currency string, status string, amount double, "
                  "kafka_ts timestamp, kafka_partition int, kafka_offset bigint"))
    assert {tuple(r) for r in found.collect()} == expected and any(r[-1] for r in expected) and any(r[-2] for r in expected)


LEDGER = "file_path string, dataset_id string, status string, file_size bigint, error string, retry_count int, updated_at timestamp"
