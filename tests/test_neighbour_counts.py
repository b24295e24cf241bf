"""Events and devices around a grid cell.  All events are made up."""

import re

from tidewater.plans import network

CLEANSED = "device_id string, latitude double, longitude double"


def test_a_device_counts_once_near_its_cells_and_is_not_paired_with_each_of_them(spark):
    here, away = (51.05, -114.07), (51.05, -114.0)
    rows = [("d1", *here), ("d1", *here), ("d2", *here), (None, *here), (None, *away), ("d3", None, None)]
    counts = network.neighbour_counts(spark.createDataFrame(rows, CLEANSED))
    assert sorted((r["events"], r["ring_events"], r["ring_devices"]) for r in counts.collect()) == [(1, 1, 0), (4, 4, 2)]
    kept = re.findall(r"Generate explode\(.*\), \[?([^\[\]]*)\]?, false, \[", counts._jdf.queryExecution().sparkPlan().toString())
    assert kept and not any("device_id" in columns for columns in kept)
