"""The standard time-zone database as a small reference table.

The zone list comes from the runtime's IANA database (Python ``zoneinfo``),
so it is reference data of a few hundred rows, not input data; joins to it
are broadcast.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame, SparkSession

# The instant at which a zone's standard offset is read.
OFFSET_INSTANT = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)


def zone_offsets(spark: SparkSession, at: dt.datetime = OFFSET_INSTANT) -> DataFrame:
    """``(zone_name, zone_offset_hours)`` for every zone of the database at instant ``at``."""
    rows = []
    for name in sorted(zoneinfo.available_timezones()):
        try:
            offset = at.astimezone(zoneinfo.ZoneInfo(name)).utcoffset()
        except (zoneinfo.ZoneInfoNotFoundError, ValueError):
            continue
        rows.append((name, offset.total_seconds() / 3600.0))
    return spark.createDataFrame(rows, "zone_name string, zone_offset_hours double")
