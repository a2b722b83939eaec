"""The refresh journal, tables defined in SQL, repaired links, stored dimensions and numbered CSV lines."""

import os

import pytest

from contrail.plans import link_repair, run_log, user_tables
from contrail.plans import warehouse as W


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_the_journal_shows_failed_killed_and_finished_runs(spark, source, warehouse, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(W, "publish_gold", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_log.logged_refresh(spark, source, warehouse)
    killed = run_log.JournaledWarehouse(warehouse)
    outcomes = lambda df: {(r.run_number, r.outcome) for r in df.collect()}
    assert outcomes(run_log.run_log(killed.entries())) == {(1, "stopped"), (2, "running")}
    log = run_log.refresh_run_log(spark, source, warehouse).collect()
    assert {(r.run_number, r.outcome) for r in log} == {(1, "stopped"), (2, "stopped"), (3, "succeeded")} and len(log) == 39
    assert sum(r.rows_written is not None for r in log if r.run_number == 1) == 6
    written = {r.table_name: r.rows_written for r in log if r.run_number == 3}
    assert written == dict(W.table_row_counts(warehouse).collect())
    assert all(r.duration_seconds >= 0 for r in log if r.run_number == 3)


def test_user_tables_build_on_each_other(spark, source, warehouse):
    balance = user_tables.sql_defined_tables(spark, source, warehouse).collect()
    flights = warehouse.read("gold", "fact_flights").count()
    assert sum(r.departures for r in balance) == sum(r.arrivals for r in balance) == flights
    assert len({r.airport_code for r in balance}) == len(balance)
    assert warehouse.exists("gold", "route_traffic")
    with pytest.raises(ValueError):
        user_tables.define_tables(warehouse, [("dim_date", "SELECT 1 AS x")])


def test_only_unambiguous_codes_are_relinked(spark):
    carriers = spark.createDataFrame([("AA", "a"), ("bb", "b"), ("BB ", "c"), (None, "d")], "carrier_code string, carrier_name string")
    airports = spark.createDataFrame([(1, "ABC"), (2, "\tXYZ"), (3, "é ")], "airport_sk int, airport_code string")
    rows = [
        ("1", "AA", 1, None, "AA", "ABC", "xyz "), ("2", None, None, None, " aa", "abc", None),
        ("3", None, None, None, "Bb", "  ", "É"), ("4", None, None, None, None, "nope", "é"),
    ]
    fact = spark.createDataFrame(rows, "flight_key string, carrier_code string, origin_airport_sk int, dest_airport_sk int, carrier string, origin string, dest string")
    once = link_repair.repair_links(fact, carriers, airports)
    got = sorted((r.flight_key, r.carrier_code, r.origin_airport_sk, r.dest_airport_sk, r.repaired_links) for r in once.collect())
    assert got == [("1", "AA", 1, 2, 1), ("2", "AA", 1, None, 2), ("3", None, None, None, 0), ("4", None, None, 3, 1)]
    twice = link_repair.repair_links(once.drop("repaired_links"), carriers, airports)
    assert sorted(tuple(r)[:4] for r in twice.collect()) == [g[:4] for g in got] and twice.filter("repaired_links > 0").isEmpty()


def test_dimension_jobs_store_their_table(spark, source, warehouse):
    for job in (W.dim_timezone, W.dim_airport, W.dim_carrier, W.dim_date):
        rows = job(spark, source, warehouse)
        assert rows.count() == warehouse.read("gold", job.__name__).count() > 0
    counts = dict(W.layer_row_counts(spark, source, warehouse).collect())
    assert counts["bronze_flights"] >= counts["silver_flights"] == counts["gold_fact_flights"]
