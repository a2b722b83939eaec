"""SQL over frames, tables replaced by a query, and constant columns."""

from contrail.operators.clean import add_constants
from contrail.sources.tables import replace_table_as, sql_over


def test_sql_over_named_frames(spark):
    flights = spark.createDataFrame([("AX", 1), ("AX", 2), ("BQ", 3)], "carrier string, n int")
    names = spark.createDataFrame([("AX", "Apex")], "carrier string, name string")
    got = sql_over(spark, "SELECT name, sum(n) AS n FROM {f} JOIN {c} USING (carrier) GROUP BY name", f=flights, c=names)
    assert [tuple(r) for r in got.collect()] == [("Apex", 3)]


def test_replace_table_as_replaces_rows_and_schema(spark, warehouse):
    warehouse.ensure("gold")
    name = warehouse.name("gold", "answers")
    replace_table_as(spark, name, "SELECT 1 AS a, 2 AS b")
    replace_table_as(spark, name, "SELECT 'x' AS c")
    assert [r.asDict() for r in spark.table(name).collect()] == [{"c": "x"}]


def test_constants_are_typed(spark):
    got = add_constants(spark.range(1), {"city": (None, "string"), "n": ("7", "int")})
    assert [tuple(r) for r in got.collect()] == [(0, None, 7)]
    assert got.dtypes[1:] == [("city", "string"), ("n", "int")]
