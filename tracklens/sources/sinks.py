"""Writers: event text reports and partitioned report tables.

Writers run on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.functions.geo import METRES_PER_NM
from tracklens.functions.timeutil import utc_text

# Heading written above each event record.
DEFAULT_TITLE = "Closest encounters of vessels"
RULE = "=" * 50


def _name_or_unknown(c: str):
    return F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit("Unknown"))


def event_reports(events: DataFrame) -> DataFrame:
    """One plain-text record per event: ids, names, UTC time, vessel A's position and distance.

    Positions use 6 decimals and the distance 4; metres are rounded half to even.
    """
    metres = F.bround(F.col("distance_nm") * METRES_PER_NM, 0).cast("bigint").cast("string")
    lines = [
        F.concat(F.lit("Vessel A MMSI : "), F.col("mmsi_a").cast("string")),
        F.concat(F.lit("Vessel A Name : "), _name_or_unknown("name_a")),
        F.lit(""),
        F.concat(F.lit("Vessel B MMSI : "), F.col("mmsi_b").cast("string")),
        F.concat(F.lit("Vessel B Name : "), _name_or_unknown("name_b")),
        F.lit(""),
        F.concat(F.lit("Timestamp     : "), utc_text("event_ts")),
        F.concat(F.lit("Latitude      : "), F.format_string("%.6f", F.col("lat_a"))),
        F.concat(F.lit("Longitude     : "), F.format_string("%.6f", F.col("lon_a"))),
        F.concat(F.lit("Distance      : "), F.format_string("%.4f", F.col("distance_nm")), F.lit(" nm ("),
                 metres, F.lit(" m)")),
    ]
    return events.select("mmsi_a", "mmsi_b", "event_ts", F.concat_ws("\n", *lines).alias("report"))


def write_event_reports(events: DataFrame, path: str, title: str = DEFAULT_TITLE) -> None:
    """Write each event's record to text under ``path``, after a title line, a rule and a blank line.

    Records are formatted and written by the executors; reruns replace the folder.
    """
    header = f"{title}\n{RULE}\n\n"
    (event_reports(events)
     .select(F.concat(F.lit(header), F.col("report")).alias("value"))
     .write.mode("overwrite").text(path))
