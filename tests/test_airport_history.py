"""Airport versions against a replay in Python, and flights against a search through all versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.functions.text import NULL_MARKERS
from contrail.plans import airport_history as H
from contrail.plans.silver import silver_flights_frame


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def replay(rows):
    """Versions by walking through the deliveries one by one."""
    clean = lambda v: None if v is None or v in NULL_MARKERS else v.strip(" ")
    last = lambda v: (v is None, v)
    times, open_, out = sorted({r.file_time for r in rows}), {}, []
    for t in times:
        now = {}
        for r in rows:
            code = clean(r.faa)
            if r.file_time == t and code is not None:
                zone = clean(r.tz)
                values = (clean(r.name), clean(r.tzone), int(zone) if zone and zone.lstrip("+-").isdigit() else None)
                now[code] = min(now.get(code, values), values, key=lambda v: tuple(map(last, v)))
        for code in list(open_):
            if now.get(code) != open_[code][0]:
                values, since = open_.pop(code)
                out.append((code, *values, since, t))
        for code, values in now.items():
            open_.setdefault(code, (values, t))
    return {*out, *((code, *values, since, None) for code, (values, since) in open_.items())}


def test_history_does_not_depend_on_runs_and_keeps_closed_versions(spark, source, tmp_path):
    deliveries = spark.read.parquet(f"{source}/airport_deliveries.parquet")
    rows = deliveries.collect()
    times = sorted({r.file_time for r in rows})
    path = str(tmp_path / "stepwise")
    for upto in (times[0], times[3], times[3], times[-1], times[2]):
        part = H.load_airport_deliveries(spark, deliveries.filter(F.col("file_time") <= F.lit(upto)), path)
        if upto == times[3]:
            closed = {os.path.join(d, f) for d, _, files in os.walk(path) for f in files}
    assert closed <= {os.path.join(d, f) for d, _, files in os.walk(path) for f in files}
    got = [tuple(r) for r in part.collect()]
    assert len(got) == len(set(got)) and set(got) == replay(rows)
    once = H.load_airport_deliveries(spark, deliveries, str(tmp_path / "once"))
    assert set(map(tuple, once.collect())) == set(got)


def test_a_load_that_stopped_does_not_count(spark, source, tmp_path):
    deliveries = spark.read.parquet(f"{source}/airport_deliveries.parquet")
    path = str(tmp_path / "history")
    whole = set(map(tuple, H.load_airport_deliveries(spark, deliveries, path).collect()))
    # Versions without a log entry, as a run leaves them that is killed before it ends.
    spark.read.parquet(f"{path}/versions").drop("load").withColumn("load", F.lit("unfinished")).write.mode("append").partitionBy("load").parquet(f"{path}/versions")
    assert set(map(tuple, H.read_airport_history(spark, path).collect())) == whole


def test_flights_get_the_version_in_force_on_their_date(spark, source, warehouse):
    versions = {}
    for v in H.airport_dimension_history(spark, source, warehouse).collect():
        versions.setdefault(v.airport_code, []).append(v)

    def in_force(code, r):
        try:
            day = dt.datetime(r.year, r.month, r.day)
        except ValueError:
            return None, None
        hits = [v for v in versions.get(code, []) if v.valid_from <= day and (v.valid_to is None or v.valid_to > day)]
        assert len(hits) <= 1
        return (hits[0].airport_name, hits[0].timezone_name) if hits else (None, None)

    got = H.flight_airports_as_flown(spark, source, warehouse).collect()
    assert len(got) == silver_flights_frame(spark, source).count()
    for r in got:
        assert (r.origin_name, r.origin_timezone, r.dest_name, r.dest_timezone) == (*in_force(r.origin, r), *in_force(r.dest, r))
    assert any(r.origin_name for r in got)
