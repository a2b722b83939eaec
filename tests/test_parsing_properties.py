"""Strict number parsing against a plain-Python definition, on random text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.parsing import parse_double, parse_int

ALPHABET = "0123456789+-. eEaInfNity\t_x"
INT_RE = re.compile(r" *[+-]?[0-9]+ *")
DOUBLE_RE = re.compile(r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(inf|infinity)|nan) *", re.I)


def expected_int(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s.strip(" "))
    return v if -(2**31) <= v < 2**31 else None


def expected_double(s):
    if s is None or not DOUBLE_RE.fullmatch(s):
        return None
    return float(s.strip(" "))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12), st.integers().map(str)), min_size=80, max_size=80))
def test_parsers_match_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_int(F.col("v")).alias("i"), parse_double(F.col("v")).alias("d")).collect()
    for v, r in zip(values, rows):
        assert r["i"] == expected_int(v), v
        e = expected_double(v)
        if e is None or r["d"] is None:
            assert e is None and r["d"] is None, v
        elif math.isnan(e):
            assert math.isnan(r["d"]), v
        else:
            assert r["d"] == e, v
