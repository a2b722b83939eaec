"""Jobs without reference SQL, against plain-Python versions of their definitions.

Runs on the smallest tables: silver flights come from Spark (they are checked
against SQL elsewhere), everything after that is recomputed here row by row.
"""

import datetime as dt
import math
import os
import zoneinfo
from collections import defaultdict

import pytest

from contrail.plans import analytics, network, quality, times
from contrail.plans.bronze import bronze_frames
from contrail.plans.silver import clean_airports, silver_flights_frame

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def silver_rows(spark, small):
    return [r.asDict() for r in silver_flights_frame(spark, small).collect()]


@pytest.fixture(scope="module")
def airport_rows(spark, small):
    return [r.asDict() for r in clean_airports(bronze_frames(spark, small)["airports"]).collect()]


def _real_date(r):
    try:
        return dt.date(r["year"], r["month"], r["day"])
    except (TypeError, ValueError):
        return None


def _zone(a, zones):
    if a is None:
        return None
    name = a["timezone_name"]
    if name in zones:
        return zoneinfo.ZoneInfo(name)
    if a["timezone_num"] is not None:
        return dt.timezone(dt.timedelta(hours=a["timezone_num"])) if abs(a["timezone_num"]) < 24 else ("fixed", a["timezone_num"])
    return None


def _to_utc(local, zone):
    if isinstance(zone, tuple):
        return local - dt.timedelta(hours=zone[1])
    if isinstance(zone, zoneinfo.ZoneInfo):
        aware = local.replace(tzinfo=zone)
        back = aware.astimezone(UTC).astimezone(zone).replace(tzinfo=None)
        if back != local or aware.utcoffset() != local.replace(tzinfo=zone, fold=1).utcoffset():
            return "open"
        return aware.astimezone(UTC).replace(tzinfo=None)
    return (local.replace(tzinfo=zone)).astimezone(UTC).replace(tzinfo=None)


def _to_local(instant, zone):
    if isinstance(zone, tuple):
        return instant + dt.timedelta(hours=zone[1])
    return instant.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None)


def _wall(day, hhmm):
    if day is None or hhmm is None:
        return None
    h, m = divmod(hhmm, 100)
    if hhmm == 2400:
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
    if hhmm < 0 or h > 23 or m > 59:
        return None
    return dt.datetime.combine(day, dt.time(h, m))


def _expected_times(r, airports, zones):
    oz, dz = _zone(airports.get(r["origin"]), zones), _zone(airports.get(r["dest"]), zones)
    day = _real_date(r)
    wall = _wall(day, r["sched_dep_time"])
    if wall is None or oz is None:
        return None
    sd = _to_utc(wall, oz)
    if sd == "open":
        return "open"

    def plus(t, m):
        return None if t is None or m is None or not math.isfinite(m) else t + dt.timedelta(minutes=m)

    sa = None
    if dz is not None and _wall(day, r["sched_arr_time"]) is not None:
        dday = _to_local(sd, dz).date()
        cand = _to_utc(_wall(dday, r["sched_arr_time"]), dz)
        if cand == "open":
            return "open"
        if cand < sd:
            cand = _to_utc(_wall(dday + dt.timedelta(days=1), r["sched_arr_time"]), dz)
            if cand == "open":
                return "open"
        sa = cand
    return (sd, plus(sd, r["dep_delay"]), sa, plus(sa, r["arr_delay"]))


KEY = ("year", "month", "day", "carrier", "flight", "origin", "dest")


def test_utc_flight_times(spark, small, silver_rows, airport_rows):
    zones = zoneinfo.available_timezones()
    airports = {a["faa"]: a for a in airport_rows}
    got = {tuple(r[k] for k in KEY): r for r in (x.asDict() for x in times.utc_flight_times(spark, small).collect())}
    checked = 0
    for r in silver_rows:
        exp = _expected_times(r, airports, zones)
        if exp == "open":
            continue
        g = got[tuple(r[k] for k in KEY)]
        vals = (g["sched_dep_utc"], g["dep_utc"], g["sched_arr_utc"], g["arr_utc"])
        if exp is None:
            assert vals[0] is None
            continue
        for e, v in zip(exp, vals):
            assert (e is None and v is None) or abs((e - v).total_seconds()) < 1e-3, (r, exp, vals)
        checked += 1
    assert checked > len(silver_rows) // 2


def test_aircraft_rotation_breaks(spark, small):
    t = times.flight_times_utc(silver_flights_frame(spark, small), times._zones_for(spark, small))
    legs = [r.asDict() for r in t.filter("tailnum IS NOT NULL AND dep_time IS NOT NULL AND sched_dep_utc IS NOT NULL").collect()]
    by_tail = defaultdict(list)
    for r in legs:
        by_tail[r["tailnum"]].append(r)

    def order(r):
        return (r["sched_dep_utc"],) + tuple((r[c] is not None, r[c] if r[c] is not None else "") for c in ("origin", "dest", "carrier", "flight"))

    expected = {}
    for tail, rs in by_tail.items():
        rs.sort(key=order)
        breaks = sum(1 for a, b in zip(rs, rs[1:]) if a["dest"] is None or b["origin"] is None or a["dest"] != b["origin"])
        expected[tail] = (len(rs), breaks, rs[0]["sched_dep_utc"], rs[-1]["sched_dep_utc"])
    got = {r[0]: tuple(r[1:]) for r in times.rotation_breaks(t).collect()}
    assert got == expected


def test_timezone_consistency(spark, small, airport_rows):
    zones = zoneinfo.available_timezones()
    at = dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    expected = {}
    for a in airport_rows:
        name, num = a["timezone_name"], a["timezone_num"]
        off = at.astimezone(zoneinfo.ZoneInfo(name)).utcoffset().total_seconds() / 3600 if name in zones else None
        if name is None and num is None:
            issue = "missing"
        elif name not in zones:
            issue = "invalid_name"
        elif num is None or num != off:
            issue = "offset_mismatch"
        else:
            continue
        expected[a["faa"]] = (name, num, off, issue)
    got = {r[0]: tuple(r[1:]) for r in quality.timezone_consistency_check(spark, small).collect()}
    assert got == expected


def _graph(silver_rows):
    edges = defaultdict(int)
    verts = set()
    for r in silver_rows:
        for c in (r["origin"], r["dest"]):
            if c is not None:
                verts.add(c)
        if r["origin"] is not None and r["dest"] is not None:
            edges[(r["origin"], r["dest"])] += 1
    return verts, edges


def test_route_components(spark, small, silver_rows):
    verts, edges = _graph(silver_rows)
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        stack, seen = [v], {v}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = (min(seen), len(seen))
    got = {r[0]: (r[1], r[2]) for r in network.route_graph_components(spark, small).collect()}
    assert got == comp


def test_hub_hops_and_pagerank(spark, small, silver_rows):
    verts, edges = _graph(silver_rows)
    counts = defaultdict(int)
    for r in silver_rows:
        if r["origin"] is not None:
            counts[r["origin"]] += 1
    hub = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    hops, frontier, k = {hub: 0}, [hub], 0
    while frontier:
        k += 1
        nxt = sorted({y for x in frontier for y in adj[x] if y not in hops})
        for y in nxt:
            hops[y] = k
        frontier = nxt
    assert {r[0]: r[1] for r in network.hub_hop_distance(spark, small).collect()} == hops

    order = sorted(verts)
    n = len(order)
    out = defaultdict(int)
    for (a, _), w in edges.items():
        out[a] += w
    pr = {v: 1 / n for v in order}
    for _ in range(300):
        dangling = sum(pr[v] for v in order if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in order}
        for (a, b), w in edges.items():
            new[b] += 0.85 * pr[a] * w / out[a]
        pr = new
    got = {r[0]: (r[1], r[2]) for r in network.airport_pagerank(spark, small).collect()}
    assert set(got) == set(order)
    for v in order:
        assert abs(got[v][0] - pr[v]) < 1e-9
    best = max(pr, key=pr.get)
    assert got[best][1] == 1


def test_redelivered_changes(spark, small):
    from contrail.plans.silver import date_rule_filter, typed_raw_flights

    rows = [r.asDict() for r in date_rule_filter(typed_raw_flights(spark, small)).collect()]
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in KEY)].append(r)
    got = {tuple(r[k] for k in KEY): r.asDict() for r in quality.redelivered_flight_changes(spark, small).collect()}
    expected_keys = {k for k, rs in groups.items() if len({r["file_time"] for r in rs}) >= 2}
    assert set(got) == expected_keys
    for k in expected_keys:
        rs, g = groups[k], got[k]
        first, last = min(r["file_time"] for r in rs), max(r["file_time"] for r in rs)
        assert (g["first_file_time"], g["last_file_time"]) == (first, last)
        firsts = {r["arr_delay"] for r in rs if r["file_time"] == first}
        lasts = {r["arr_delay"] for r in rs if r["file_time"] == last}
        assert g["first_arr_delay"] in firsts and g["last_arr_delay"] in lasts


def _fields(line):
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n and not (line[j] == '"' and (j + 1 == n or line[j + 1] == ",")):
                j += 1
            out.append(line[i:j + 1])
            i = j + 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            out.append(line[i:j])
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


def test_flight_surrogate_keys(spark, small):
    got = {r[0]: r[1] for r in analytics.flight_surrogate_keys(spark, small).collect()}
    assert [got[k] for k in sorted(got)] == list(range(1, len(got) + 1))
