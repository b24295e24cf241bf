import datetime as dt

from tidewater.functions.dates import parse_billing_period
from tidewater.functions.text import double_text, md5_join, round_half_up, strip_ws, ts_text


def test_double_text_is_plain_shortest(spark):
    df = spark.createDataFrame([(1e7,), (0.0002,), (51.123456,), (100.0,), (123456789.125,), (-2.5e7,)], "d double")
    got = [r[0] for r in df.select(double_text("d")).collect()]
    assert got == ["10000000.0", "0.0002", "51.123456", "100.0", "123456789.125", "-25000000.0"]


def test_ts_text_drops_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 120000),)],
                               "t timestamp")
    assert [r[0] for r in df.select(ts_text("t")).collect()] == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.12"]


def test_md5_join_null_modes(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    skip, empty = df.select(md5_join(["x", "y", "z"]), md5_join(["x", "y", "z"], nulls="empty")).first()
    import hashlib
    assert skip == hashlib.md5(b"a||b").hexdigest()
    assert empty == hashlib.md5(b"a||||b").hexdigest()


def test_round_half_up_and_strip(spark):
    df = spark.createDataFrame([(1.005, " \tEAST\t ")], "a double, s string")
    r = df.select(round_half_up("a", 2), strip_ws("s")).first()
    assert r[0] == 1.01 and r[1] == "EAST"


def test_billing_period_formats(spark):
    vals = ["2024-03", "03/2024", "202403", "Mar-2024", "mar-2024", "3/2024", "2024-13", None, "junk"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(parse_billing_period("p")).collect()]
    assert got == [dt.date(2024, 3, 1)] * 5 + [None, None, None, None]
