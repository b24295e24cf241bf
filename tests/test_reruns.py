"""Loading the same input twice leaves the tables as they were."""

import os

import pytest

from tidewater.operators.layout import TableStore
from tidewater.plans import  transfer


@pytest.mark.parametrize("job, tables", [
    
    (transfer.encrypted_file_landing, ["transfer_stages"]), (transfer.transferred_orders_load, ["orders_transferred_raw"])])
def test_a_second_run_adds_nothing(spark, data_dir, job, tables):
    root = os.path.join(data_dir, "sf0.001")
    counts = []
    for _ in range(2):
        job(spark, root)
        counts.append([TableStore(spark, root).read_log(t).count() for t in tables])
    assert counts[0] == counts[1] and all(counts[0])


def test_runs_add_up_and_new_columns_are_merged(spark):
    store = TableStore(spark, "runs of a test")
    store.append("t", spark.createDataFrame([(1,)], "a int"), run="x")
    store.append("t", spark.createDataFrame([(2, "new")], "a int, b string"), run="y")
    store.append("t", spark.createDataFrame([(3,)], "a int"), run="x")
    assert {tuple(r) for r in store.read_log("t").select("a", "b").collect()} == {(3, None), (2, "new")}
