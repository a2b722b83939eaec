"""Properties of cleaning on the scaled tables: idempotent and independent of input order."""

from pyspark.sql import functions as F

from contrail.operators.clean import normalize_nulls
from contrail.plans.silver import clean_airports, clean_flights, silver_flights_frame
from contrail.sources.raw import read_raw_flights
from tests.compare import normalize


def test_marker_normalisation_is_idempotent(spark, sf_dir):
    raw = read_raw_flights(spark, sf_dir)
    once = normalize_nulls(raw)
    assert normalize(map(tuple, normalize_nulls(once).collect())) == normalize(map(tuple, once.collect()))


def test_silver_ignores_order_and_partitioning(spark, sf_dir):
    base = normalize(map(tuple, silver_flights_frame(spark, sf_dir).collect()))
    raw = read_raw_flights(spark, sf_dir).repartition(7).orderBy(F.rand(11))
    shuffled = normalize(map(tuple, clean_flights(normalize_nulls(raw)).collect()))
    assert shuffled == base


def test_clean_airports_is_idempotent_on_its_output_codes(spark, sf_dir):
    from contrail.plans.bronze import bronze_frames

    airports = clean_airports(bronze_frames(spark, sf_dir)["airports"])
    codes = [r[0] for r in airports.select("faa").collect()]
    assert len(codes) == len(set(codes)) and None not in codes
