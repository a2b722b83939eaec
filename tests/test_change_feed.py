"""The change feed and the restated figures against plain Python over the same rows."""

import datetime as dt
import math
import os

import pytest

from contrail.plans import change_feed as C
from contrail.plans import restated as R
from contrail.plans.delay_causes import current_flights
from contrail.plans.silver import FLIGHT_KEY, date_rule_filter, typed_raw_flights


def typed(spark, data_root, folder):
    return date_rule_filter(typed_raw_flights(spark, os.path.join(data_root, folder))).checkpoint()


def order(value):
    """NaN after all numbers, missing values last."""
    return (value is None, value is not None and math.isnan(value), 0 if value is None or math.isnan(value) else value)


def text(values):
    return [None if v is None else repr(float(v)) for v in values]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_has_each_change_once_however_loads_are_grouped(spark, data_root, tmp_path, folder):
    rows = typed(spark, data_root, folder)
    loads = {}
    for r in rows.collect():
        loads.setdefault(r.file_time, {}).setdefault(tuple(r[c] for c in FLIGHT_KEY), []).append([r[c] for c in C.MEASURES])
    held, expected = {}, []
    for at in sorted(loads):
        for key, versions in loads[at].items():
            new = text(min(versions, key=lambda v: [order(x) for x in v]))
            if held.get(key) != new:
                expected.append((at, "update" if key in held else "insert", key, new))
                held[key] = new
    times = sorted(loads)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    C.update_feed(spark, rows, whole)
    middle = times[len(times) // 2]
    C.update_feed(spark, rows.filter(rows.file_time <= middle), parts)
    C.update_feed(spark, rows, parts)
    C.update_feed(spark, rows, parts)
    for path in (whole, parts):
        got = [(r.load_time, r.change, tuple(r[c] for c in FLIGHT_KEY), text(r[c] for c in C.MEASURES)) for r in C.read_changes(spark, path).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, expected))
    later = C.read_changes(spark, parts, f"{middle.astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S.%f}+00:00")
    assert later.count() == sum(at > middle for at, *_ in expected)


def test_a_load_older_than_the_feed_is_refused(spark, data_root, tmp_path):
    rows = typed(spark, data_root, "sf0.001")
    newest = rows.agg({"file_time": "max"}).first()[0]
    C.update_feed(spark, rows.filter(rows.file_time == newest), str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="older"):
        C.update_feed(spark, rows, str(tmp_path / "feed"))


def test_restated_figures_compare_two_states_of_the_flights(spark, data_root):
    rows = typed(spark, data_root, "sf0.01")
    got = {(r.carrier, r.year, r.month): r for r in R.restated_months(rows).collect()}
    month = (2023, 12)
    own = rows.filter(f"year = {month[0]} and month = {month[1]}")
    now = {tuple(r[c] for c in FLIGHT_KEY): r for r in current_flights(own).collect()}
    then = {tuple(r[c] for c in FLIGHT_KEY): r for r in current_flights(own.filter("file_time < timestamp '2024-01-05 00:00:00+00:00'")).collect()}
    mean = lambda values: sum(values) / len(values) if values else None
    carriers = {k[3] for k in now}
    assert carriers == {c for c, *m in got if tuple(m) == month}
    for carrier in carriers:
        keys = [k for k in now if k[3] == carrier]
        r = got[(carrier, *month)]
        assert r.reported_flights == sum(k in then for k in keys)
        assert r.added_flights == sum(k not in then for k in keys)
        assert r.corrected_flights == sum(k in then and then[k].arr_delay != now[k].arr_delay for k in keys)
        assert r.current_arr_delay == pytest.approx(mean([now[k].arr_delay for k in keys if now[k].arr_delay is not None]))
        assert r.reported_arr_delay == pytest.approx(mean([then[k].arr_delay for k in keys if k in then and then[k].arr_delay is not None]))
    assert sum(r.added_flights + r.corrected_flights for r in got.values()) > 0
