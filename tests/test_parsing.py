"""Column expressions on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.dates import date_from_parts, iso_weekday, valid_clock, clock_minutes
from contrail.functions.parsing import parse_double, parse_int
from contrail.functions.text import null_if_marker, trim_spaces, hash_key, key_text


def _col(spark, values, f):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(f(F.col("v"))).collect()]


def test_parse_int(spark):
    values = [" 42 ", "+7", "-3", "0042", "5.0", "1e3", "abc", "3000000000", "\t9", None, "", "NA"]
    assert _col(spark, values, parse_int) == [42, 7, -3, 42, None, None, None, None, None, None, None, None]


def test_parse_double(spark):
    values = ["5.0", "-3.5", "1e3", ".5", "NAN", " NaN ", "inf", "-Infinity", "1d", "0x1p3", "abc", "#REF!", None]
    out = _col(spark, values, parse_double)
    assert out[:4] == [5.0, -3.5, 1000.0, 0.5]
    assert all(x != x for x in out[4:6])
    assert out[6] == float("inf") and out[7] == float("-inf")
    assert out[8:] == [None, None, None, None, None]


def test_markers_are_whole_value_and_case_sensitive(spark):
    values = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", " NA ", "na", "NAN", "\\N", "x"]
    assert _col(spark, values, null_if_marker) == [None] * 7 + [" NA ", "na", "NAN", "\\N", "x"]


def test_trim_removes_spaces_only(spark):
    assert _col(spark, ["  a  ", "\tb\t", "c "], trim_spaces) == ["a", "\tb\t", "c "]


def test_dates(spark):
    df = spark.createDataFrame([(2024, 2, 29), (2023, 2, 29), (2021, 2, 30), (2024, 4, 31), (2024, 1, 7), (None, 1, 1)], "y int, m int, d int")
    dates = [r[0] for r in df.select(date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert dates == [dt.date(2024, 2, 29), None, None, None, dt.date(2024, 1, 7), None]
    wd = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date").select(iso_weekday(F.col("d"))).collect()
    assert [r[0] for r in wd] == [1, 7]


def test_clock_fields(spark):
    df = spark.createDataFrame([(0,), (517,), (2359,), (2400,), (2401,), (1260,), (-5,)], "t int")
    rows = df.select(valid_clock(F.col("t")), clock_minutes(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False]
    assert [r[1] for r in rows[:4]] == [0, 317, 1439, 1440]


def test_hash_key_skips_null_parts(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    r = df.select(key_text([F.col("x"), F.col("y"), F.col("z")]), hash_key([F.col("x"), F.col("y"), F.col("z")])).first()
    assert r[0] == "a||c"
    import hashlib

    assert r[1] == hashlib.sha256(b"a||c").hexdigest()


def test_numbers_do_not_end_in_a_line_break(spark):
    from pyspark.sql import functions as F

    from contrail.functions.parsing import parse_double, parse_int

    rows = spark.createDataFrame([("5\n",), ("5\r",), ("5 ",)], "v string")
    got = rows.select(parse_int(F.col("v")).alias("i"), parse_double(F.col("v")).alias("d")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (5, 5.0)]
