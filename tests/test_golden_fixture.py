"""The warehouse over a tiny hand-made set of CSV files, one row per edge case.

All rows are made up for the test.
"""

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.plans.gold import GOLD_TABLES
from contrail.plans.warehouse import (
    build_flight_report,
    date_part_null_audit,
    layer_counts,
    refresh_warehouse,
    table_row_counts,
)

AIRLINES = """carrier,name
AX,Apex Air
AX,Apex Air
" BQ "," Borealis "
NA,Nameless Air
"""

AIRPORTS = """faa,name,lat,lon,alt,tz,tzone
AAA,Alpha Field,40.5,-74.0,18,-5,America/New_York
" BBB ",Bravo Intl,41.0,-73.5,22," -5 ",America/New_York
CCC,Charlie Muni,34.0,-118.5,126,-8,America/Los_Angeles
CCC,Charlie Muni,34.0,-118.5,126,-8,America/Los_Angeles
DDD,Dune Strip,NA,NA,NA,NA,NA
EEE,Echo Bay,59.5,-139.5,33,-9,NULL
N/A,No Code,0,0,0,0,UTC
"""

FLIGHTS = """case_id,year,month,day,dep_time,sched_dep_time,dep_delay,arr_time,sched_arr_time,arr_delay,carrier,flight,origin,dest,air_time,distance,hour,minute
clean,2024,1,1,605,600,5,910,900,10,AX,10,AAA,CCC,330,2450,6,0
duplicate,2024,01,01,609,600,9,914,900,14,AX,010,AAA,CCC,330,2450,6,0
markers,2024,1,7,NA,700,N/A,NULL,830,null,BQ,20,BBB,AAA,NaN,nan,7,
orphan_dest,2024,2,29,758,800,-2,1055,1100,-5,AX,30,AAA,ZZZ,160,1100,8,0
orphan_carrier,2024,2,29,900,900,0,1001,1000,1,ZZ,40,BBB,DDD,45,200,9,0
padded_carrier,2024,2,29,1003,1000,3,1104,1100,4," AX",50,AAA,BBB,40,90,10,0
null_flight,2024,12,31,1107,1100,7,1508,1500,8,BQ,NA,CCC,EEE,220,1900,11,0
null_year,NA,1,1,600,600,0,900,900,0,AX,60,AAA,CCC,330,2450,6,0
bad_month,2024,13,1,600,600,0,900,900,0,AX,70,AAA,CCC,330,2450,6,0
bad_day,2024,1,32,600,600,0,900,900,0,AX,80,AAA,CCC,330,2450,6,0
"""


@pytest.fixture()
def built(spark, tmp_path, warehouse):
    paths = {}
    for name, text in {"flights": FLIGHTS, "airlines": AIRLINES, "airports": AIRPORTS}.items():
        p = tmp_path / f"{name}.csv"
        p.write_text(text)
        paths[name] = str(p)
    refresh_warehouse(spark, paths, warehouse)
    return warehouse, {t: warehouse.read("gold", t) for t in GOLD_TABLES}


def test_refresh_from_csv_files_writes_every_table(built):
    wh, _ = built
    counts = dict(table_row_counts(wh).collect())
    assert len(counts) == 13
    assert (counts["dim_month"], counts["dim_day_of_week"], counts["dim_carrier"]) == (12, 7, 3)


def test_layer_counts_and_null_audit(built):
    wh, gold = built
    counts = dict(layer_counts(wh.read("bronze", "flights_bronze"), wh.read("silver", "flights_silver"), gold["fact_flights"]).collect())
    assert counts == {"bronze_flights": 10, "silver_flights": 6, "gold_fact_flights": 6}
    assert wh.read("bronze", "airlines_bronze").count() == 4
    assert wh.read("bronze", "airports_bronze").count() == 7
    audit = date_part_null_audit(wh.read("silver", "flights_silver")).first()
    assert tuple(audit) == (0, 0, 0)


def test_duplicate_loses_to_the_row_with_larger_values(built):
    wh, _ = built
    rows = wh.read("silver", "flights_silver").filter("flight = 10").collect()
    assert len(rows) == 1
    assert rows[0]["case_id"] == "duplicate"


def test_silver_lookups(built):
    wh, gold = built
    key = lambda t: (t[0] is None, t[0] or "", t[1])
    airlines = sorted((tuple(r) for r in wh.read("silver", "airlines_silver").collect()), key=key)
    assert airlines == [("AX", "Apex Air"), ("BQ", "Borealis"), (None, "Nameless Air")]
    codes = sorted(r[0] for r in wh.read("silver", "airports_silver").select("faa").collect())
    assert codes == ["AAA", "BBB", "CCC", "DDD", "EEE"]
    assert sorted((tuple(r) for r in gold["dim_carrier"].collect()), key=key) == airlines


def test_dimensions(built):
    _, gold = built
    tz = sorted(tuple(r) for r in gold["dim_timezone"].collect())
    assert tz == [(1, "America/Los_Angeles", -8), (2, "America/New_York", -5), (3, "UNKNOWN", -999), (4, "UNKNOWN", -9)]
    airports = sorted(tuple(r) for r in gold["dim_airport"].select("airport_sk", "airport_code", "timezone_sk").collect())
    assert airports == [(1, "AAA", 2), (2, "BBB", 2), (3, "CCC", 1), (4, "DDD", 3), (5, "EEE", 4)]
    dates = sorted((r[0], r[1].isoformat(), r[2]) for r in gold["dim_date"].select("date_sk", "flight_date", "day_of_week_num").collect())
    assert dates == [(1, "2024-01-01", 1), (2, "2024-01-07", 7), (3, "2024-02-29", 4), (4, "2024-12-31", 2)]
    assert gold["dim_month"].count() == 12
    assert gold["dim_day_of_week"].count() == 7


def test_fact_keys(built):
    _, gold = built
    expected = {
        "2024||1||1||AX||10||AAA||CCC": (1, "AX", 1, 3),
        "2024||1||7||BQ||20||BBB||AAA": (2, "BQ", 2, 1),
        "2024||2||29||AX||30||AAA||ZZZ": (3, "AX", 1, None),
        "2024||2||29||ZZ||40||BBB||DDD": (3, None, 2, 4),
        "2024||2||29|| AX||50||AAA||BBB": (3, None, 1, 2),
        "2024||12||31||BQ||CCC||EEE": (4, "BQ", 3, 5),
    }
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in expected.items()}
    rows = gold["fact_flights"].select("flight_key", "date_sk", "carrier_code", "origin_airport_sk", "dest_airport_sk").collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    assert got == by_hash


def test_report_keeps_every_row_and_has_no_cities(built):
    _, gold = built
    report = build_flight_report(gold, 100).collect()
    assert len(report) == 6
    assert all(r["origin_city"] is None and r["dest_city"] is None for r in report)
    assert sum(r["carrier_name"] is None for r in report) == 2


def test_refresh_twice_gives_identical_tables(spark, tmp_path, warehouse):
    src = tmp_path / "src"
    src.mkdir()
    spark.createDataFrame(
        [("2024", "1", "1", None, None, None, None, None, None, "AX", "1", "N1", "AAA", "BBB", None, None, None, None, None, "f1")],
        ", ".join(f"{c} string" for c in [
            "year", "month", "day", "dep_time", "sched_dep_time", "dep_delay", "arr_time", "sched_arr_time",
            "arr_delay", "carrier", "flight", "tailnum", "origin", "dest", "air_time", "distance", "hour",
            "minute", "time_hour", "src_file"]),
    ).withColumn("file_time", F.current_timestamp()).write.parquet(str(src / "flight_rows.parquet"))
    spark.createDataFrame([("AX", "Apex Air")], "carrier string, name string").write.parquet(str(src / "airline_rows.parquet"))
    spark.createDataFrame([("AAA", "Alpha", "1", "2", "3", "-5", "A", "America/New_York")],
                          "faa string, name string, lat string, lon string, alt string, tz string, dst string, tzone string"
                          ).write.parquet(str(src / "airport_rows.parquet"))
    from contrail.plans.warehouse import warehouse_refresh

    first = sorted(tuple(r) for r in warehouse_refresh(spark, str(src), warehouse).collect())
    fact1 = sorted(tuple(r) for r in warehouse.read("gold", "fact_flights").collect())
    second = sorted(tuple(r) for r in warehouse_refresh(spark, str(src), warehouse).collect())
    fact2 = sorted(tuple(r) for r in warehouse.read("gold", "fact_flights").collect())
    assert first == second and fact1 == fact2
    assert dict(first)["flights_bronze"] == 1 and len(first) == 13
