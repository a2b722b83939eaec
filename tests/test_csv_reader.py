"""Spark's CSV reader as bronze uses it, on made-up files with one edge case per line."""

from contrail.plans.bronze import ingest_raw


def test_ingest_normalises_markers_and_keeps_all_rows(spark, tmp_path):
    p = tmp_path / "f.csv"
    p.write_text("k,v\nNA,1\n NA ,2\nna,3\nNaN,4\nNAN,5\n,6\n")
    out = [tuple(r) for r in ingest_raw(spark, {"t": str(p)})["t"].collect()]
    assert out == [(None, "1"), (" NA ", "2"), ("na", "3"), (None, "4"), ("NAN", "5"), (None, "6")]
