"""Physical-plan shapes that keep the jobs scalable."""

import contextlib
import io

from contrail.plans import analytics, gold, warehouse
from contrail.plans.silver import silver_flights_frame


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_dimension_lookups_are_broadcast(spark, sf_dir):
    plan = _plan(gold.gold_frames(spark, sf_dir)["fact_flights"])
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf_dir):
    plan = _plan(analytics.worst_delays_per_airport_day(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_date_dimension_reads_only_date_parts(spark, sf_dir):
    plan = _plan(gold.build_dim_date(silver_flights_frame(spark, sf_dir)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("year" in s and "month" in s and "day" in s and "tailnum" not in s for s in scan)


def test_hub_connections_form_no_pairs(spark, sf_dir):
    plan = _plan(analytics.hub_connections(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" not in plan


def test_deduplication_combines_before_the_shuffle(spark, sf_dir):
    plan = _plan(silver_flights_frame(spark, sf_dir))
    assert "partial_max" in plan


def test_time_zones_are_built_without_flights(spark, sf_dir):
    assert not any("flight_rows" in f for f in warehouse.dim_timezone(spark, sf_dir).inputFiles())
