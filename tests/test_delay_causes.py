"""Inbound aircraft against a search through all legs; legs are made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from contrail.plans import delay_causes as D
from contrail.plans import times as T


def test_the_inbound_leg_is_the_latest_other_one(spark):
    r = random.Random(4)
    legs = []
    for k in range(900):
        start = r.randint(0, 6 * 86400) // 1800 * 1800
        end = start + r.choice([0, 0, 3600, 7200, 30000])
        legs.append((r.choice("TU"), r.choice("AB"), r.choice("AB"), start, end, None if r.random() < 0.1 else end + r.randint(-5, 90) * 60.0, k))
    arrivals = [(t, d, end, k, real) for t, _, d, _, end, real, k in legs if real is not None]
    departures = [(t, o, start, k) for t, o, _, start, _, _, k in legs]
    got = {x.leg: x.inbound for x in D.inbound_arrivals(
        spark.createDataFrame(departures, "tail string, airport string, at bigint, leg bigint"),
        spark.createDataFrame(arrivals, "tail string, airport string, at bigint, leg bigint, arrived double"),
    ).collect()}
    for tail, airport, at, k in departures:
        before = [(end, real) for t, d, end, j, real in arrivals if (t, d) == (tail, airport) and end <= at and j != k]
        assert got[k] == (max(before)[1] if before else None)
    assert len(got) == len(legs)


def test_causes_add_up_and_waiting_is_part_of_the_delay(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    for r in D.carrier_delay_causes(spark, source).collect():
        assert r.arr_delay_minutes == pytest.approx(r.dep_delay_minutes + r.air_delay_minutes)
    rows = D.late_aircraft_delay(spark, source).collect()
    assert all(0 <= r.late_aircraft_minutes <= r.dep_delay_minutes and r.waiting_flights <= r.delayed_flights for r in rows)
    assert sum(r.waiting_flights for r in rows) > 0
    flights = D.current_flights(D.date_rule_filter(D.typed_raw_flights(spark, source)))
    assert sum(r.delayed_flights for r in rows) == flights.filter("dep_delay > 0").count()


def test_chains_are_traced_to_the_leg_that_did_not_wait(spark):
    r = random.Random(5)
    inbound = {k: r.randint(k // 2, k - 1) for k in range(1, 40)}
    # One long chain, a circle of three and a flight behind it; 0 and 100 did not wait.
    inbound |= {k: k - 1 for k in range(101, 140)} | {200: 201, 201: 202, 202: 200, 203: 200}
    leg = "struct<origin: string, flight: int, dest: string>"
    name = lambda k: (f"A{k % 3}", k, None)
    rows = [(name(k), name(j), float(k)) for k, j in inbound.items()]
    roots = D.delay_roots(spark.createDataFrame(rows, f"leg {leg}, inbound {leg}, wait double"))
    got = {x.leg.flight: x.root and x.root.flight for x in roots.collect()}
    assert got == {k: 0 if k < 100 else 100 if k < 200 else None for k in inbound}
    table = {x.root_airport: tuple(x)[1:] for x in D.delay_by_root_airport(roots).collect()}
    total = lambda lo, hi: float(sum(range(lo, hi)))
    assert table == {"A0": (1, 39, total(1, 40)), "A1": (1, 39, total(101, 140)), None: (0, 4, total(200, 204))}


def test_root_airports_account_for_every_waiting_flight(spark, data_root):
    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_root, folder)
        roots, months = D.delay_root_airports(spark, source).collect(), D.late_aircraft_delay(spark, source).collect()
        assert sum(x.knock_on_flights for x in roots) == sum(x.waiting_flights for x in months)
        assert sum(x.knock_on_minutes for x in roots) == pytest.approx(sum(x.late_aircraft_minutes for x in months))
        assert all(x.root_flights <= x.knock_on_flights for x in roots)


def test_only_flights_with_an_inbound_leg_wait(spark):
    t = lambda hour: dt.datetime(2024, 1, 5, hour, tzinfo=dt.timezone.utc)
    rows = [
        (2024, 1, 5, "AA", 1, "X", "Y", t(1), t(3), t(5), "T", 20.0),
        (2024, 1, 5, "AA", 2, "Y", "Z", t(4), t(6), t(7), "T", 90.0),
    ]
    key = "year int, month int, day int, carrier string, flight int, origin string, dest string"
    times = spark.createDataFrame(rows, f"{key}, sched_dep_utc timestamp, sched_arr_utc timestamp, arr_utc timestamp, tailnum string, dep_delay double")
    assert [(r.leg.flight, r.inbound.flight, r.wait) for r in D.aircraft_waits(times).collect()] == [(2, 1, 60.0)]


def test_flights_are_read_and_deduplicated_once(spark, data_root):
    monthly = D.late_aircraft_delay(spark, os.path.join(data_root, "sf0.001"))
    assert monthly.inputFiles() and not any("flight_rows" in f for f in monthly.inputFiles())


@pytest.mark.parametrize("zone, day, hhmm, once", [
    ("America/New_York", "2024-03-10", 230, False),
    ("America/New_York", "2024-03-10", 330, True),
    ("America/New_York", "2024-11-03", 130, False),
    ("America/New_York", "2024-11-03", 230, True),
    ("Australia/Lord_Howe", "2024-04-07", 145, False),
    ("Australia/Lord_Howe", "2024-04-07", 215, True),
    ("Asia/Tokyo", "2024-03-10", 2400, True),
])
def test_times_that_a_change_of_clocks_skips_or_repeats(spark, zone, day, hhmm, once):
    clock, zone_id = F.lit(hhmm), F.lit(zone)
    utc = F.to_utc_timestamp(T.wall_clock(F.to_date(F.lit(day)), clock), zone_id)
    assert spark.range(1).select(T.reads_once(utc, clock, zone_id)).first()[0] is once
