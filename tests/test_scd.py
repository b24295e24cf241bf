import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.quality import scd2_integrity
from tidewater.operators.scd import OPEN_END, current_from_changes, history_from_changes, scd1_merge, scd2_merge

T = [dt.datetime(2024, 1, d) for d in range(1, 8)]


def _changes(spark, rows):
    return spark.createDataFrame(rows, "k string, seq int, ts timestamp, v string, is_del boolean").withColumn(
        "h", F.md5(F.coalesce("v", F.lit(""))))


def test_scd2_insert_repeat_change_delete_insert(spark):
    rows = [("a", 1, T[0], "x", False), ("a", 2, T[1], "x", False), ("a", 3, T[2], "y", False),
            ("a", 4, T[3], None, True), ("a", 5, T[4], "y", False)]
    hist = history_from_changes(_changes(spark, rows), ["k"], ["seq"], "ts", "h", "is_del")
    got = sorted((r.v, r.eff_from, r.eff_to, r.crnt_flag) for r in hist.collect())
    assert got == [("x", T[0], T[2], False), ("y", T[2], T[3], False), ("y", T[4], OPEN_END, True)]
    checks = {r.check_name: r.value for r in scd2_integrity(hist, ["k"]).collect()}
    assert checks["multiple_current"] == 0 and checks["overlapping"] == 0 and checks["current_versions"] == 1


def test_scd2_zero_length_version_dropped(spark):
    rows = [("b", 1, T[0], "x", False), ("b", 2, T[0], "y", False)]
    hist = history_from_changes(_changes(spark, rows), ["k"], ["seq"], "ts", "h", "is_del")
    assert [(r.v, r.crnt_flag) for r in hist.collect()] == [("y", True)]


def test_scd1_delete_then_insert_keeps_key(spark):
    rows = [("a", 1, T[0], "x", False), ("a", 2, T[1], None, True), ("a", 3, T[2], "x", False),
            ("b", 1, T[0], "z", False), ("b", 2, T[1], None, True), ("c", 1, T[0], None, True)]
    cur = current_from_changes(_changes(spark, rows), ["k"], ["seq"], "h", "is_del")
    assert sorted((r.k, r.v, r.ts) for r in cur.collect()) == [("a", "x", T[2])]


def test_scd1_equal_values_keep_first_writer(spark):
    rows = [("a", 1, T[0], "x", False), ("a", 2, T[1], "x", False), ("a", 3, T[2], "x", False)]
    cur = current_from_changes(_changes(spark, rows), ["k"], ["seq"], "h", "is_del")
    assert [r.ts for r in cur.collect()] == [T[0]]


def test_scd1_merge_equal_hash_keeps_old_row(spark):
    target = spark.createDataFrame([("a", "x", "old"), ("b", "y", "old")], "k string, row_hash string, extra string")
    batch = spark.createDataFrame([("a", "x", "new"), ("b", "z", "new"), ("c", "w", "new")],
                                  "k string, row_hash string, extra string")
    got = sorted(tuple(r) for r in scd1_merge(target, batch, ["k"]).collect())
    assert got == [("a", "x", "old"), ("b", "z", "new"), ("c", "w", "new")]


def test_scd2_merge_closes_and_opens(spark):
    target = spark.createDataFrame([("a", "h1", T[0], OPEN_END, True)],
                                   "k string, row_hash string, eff_from timestamp, eff_to timestamp, crnt_flag boolean")
    batch = spark.createDataFrame([("a", "h2"), ("b", "h3")], "k string, row_hash string")
    out = scd2_merge(target, batch, ["k"], T[1])
    got = sorted((r.k, r.row_hash, r.eff_from, r.eff_to, r.crnt_flag) for r in out.collect())
    assert got == [("a", "h1", T[0], T[1], False), ("a", "h2", T[1], OPEN_END, True), ("b", "h3", T[1], OPEN_END, True)]
    again = scd2_merge(out, batch, ["k"], T[2])
    assert again.count() == 3
