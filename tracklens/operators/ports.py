"""Port calls, voyages between ports and waits at anchor, from positions and port polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.geo import haversine_nm
from tracklens.functions.timeutil import utc_date
from tracklens.operators.polygons import in_polygons
from tracklens.operators.quality import MAX_SPEED_KN
from tracklens.operators.runs import gap_runs

# A stay ends when the vessel is not heard in the area for longer than this, in seconds.
MAX_SILENCE_S = 3600
# Below this speed a vessel lies still, knots.
STILL_KN = 0.5
# Seconds of lying still that make a stay a call.
MIN_BERTH_S = 600


def area_stays(positions: DataFrame, areas: DataFrame, max_silence_s: int = MAX_SILENCE_S, still_kn: float = STILL_KN,
               min_berth_s: int = MIN_BERTH_S) -> DataFrame:
    """When each vessel stayed in each area and lay still there for ``min_berth_s`` or more.

    ``positions``: ``mmsi, ts, lat, lon, sog``, unique on vessel and second, speeds not NULL.
    Reports from elsewhere do not end a stay; silence in the area for over ``max_silence_s`` does.
    Output: ``area_id, port_name, mmsi, entry_ts, berth_ts, departure_ts, berth_s``, where
    ``berth_ts`` is the first report lying still and ``berth_s`` counts the seconds between
    consecutive reports that both lie still.
    """
    still = F.col("sog") < still_kn
    found = in_polygons(positions.select("mmsi", "ts", "lat", "lon", "sog"), areas.select("area_id", "port_name", "ring"))
    stays = gap_runs(found, ("area_id", "port_name", "mmsi"), max_silence_s,
                     values={"berth_ts": ("min", F.when(still, F.col("ts")))},
                     steps={"berth_s": ("sum", F.when(still & (F.col("prev_sog") < still_kn), F.col("gap_s")))}, carry=("sog",))
    return stays.where(F.col("berth_s") >= min_berth_s).select(
        "area_id", "port_name", "mmsi", F.col("start_ts").alias("entry_ts"), "berth_ts",
        F.col("end_ts").alias("departure_ts"), "berth_s")


def with_departed(stays: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``departed``: whether the vessel was heard again, anywhere, after the stay."""
    last = positions.groupBy("mmsi").agg(F.max("ts").alias("_last_ts"))
    return stays.join(last, on="mmsi").withColumn("departed", F.col("_last_ts") > F.col("departure_ts")).select(
        *stays.columns, "departed")


def call_legs(calls: DataFrame) -> DataFrame:
    """Two consecutive calls of a vessel as one leg, from the first's departure to the second's entry.

    Calls follow each other by ``entry_ts``, then ``area_id``. A leg whose second call begins before
    the first ends is left out.
    """
    order = Window.partitionBy("mmsi").orderBy("entry_ts", "area_id")
    legs = calls.select(
        "mmsi", F.lag("port_name").over(order).alias("from_port"), F.col("port_name").alias("to_port"),
        F.lag("departure_ts").over(order).alias("departure_ts"), F.col("entry_ts").alias("arrival_ts"))
    return legs.where(F.col("arrival_ts") > F.col("departure_ts"))


def leg_positions(legs: DataFrame, positions: DataFrame) -> DataFrame:
    """The vessel's positions from departure to arrival, both included, with the leg's columns.

    Legs and positions meet on vessel and day, so a busy vessel is spread over its days.
    """
    days = legs.withColumn("_day", F.explode(F.sequence(utc_date("departure_ts"), utc_date("arrival_ts"))))
    return (positions.withColumn("_day", utc_date("ts")).join(days, on=["mmsi", "_day"])
            .where(F.col("ts").between(F.col("departure_ts"), F.col("arrival_ts"))).drop("_day"))


def voyages(calls: DataFrame, positions: DataFrame, max_kn: float = MAX_SPEED_KN) -> DataFrame:
    """Every leg between two calls with its duration, the distance sailed and the longest silence.

    Steps between consecutive positions that imply more than ``max_kn`` add no distance.
    """
    leg = ("mmsi", "from_port", "to_port", "departure_ts", "arrival_ts")
    step = haversine_nm("prev_lat", "prev_lon", "lat", "lon")
    track = gap_runs(leg_positions(call_legs(calls), positions.select("mmsi", "ts", "lat", "lon")), leg, None,
                     steps={"distance_nm": ("sum", F.when(step / (F.col("gap_s") / 3600.0) <= max_kn, step)),
                            "longest_gap_s": ("max", F.col("gap_s"))}, carry=("lat", "lon"))
    return track.select(*leg, (F.unix_seconds("arrival_ts") - F.unix_seconds("departure_ts")).alias("duration_s"),
                        "distance_nm", "longest_gap_s")


def waits_before_calls(calls: DataFrame, anchorages: DataFrame) -> DataFrame:
    """For each call, the vessel's stays in that port's anchorage since its call before.

    A stay at anchor belongs to the first call, at whatever port, that begins after it ends; it
    counts if that call is at the anchorage's own port and the stay began after the departure from
    the call before. So no stay counts twice. Output: ``area_id, port_name, mmsi, entry_ts``, the
    number of ``waits``, ``wait_s`` lying still and ``anchored_ts``, when the earliest began.
    """
    before = F.lag("departure_ts").over(Window.partitionBy("mmsi").orderBy("entry_ts", "area_id"))
    call = F.struct("area_id", "port_name", "entry_ts", before.alias("left_ts"))
    events = calls.select("mmsi", F.col("entry_ts").alias("at"), F.lit(0).alias("kind"), call.alias("call"),
                          F.lit(None).cast("struct<port_name:string,entry_ts:timestamp,berth_s:bigint>").alias("stay"))
    events = events.unionByName(anchorages.select(
        "mmsi", F.col("departure_ts").alias("at"), F.lit(1).alias("kind"), F.struct("port_name", "entry_ts", "berth_s").alias("stay")),
        allowMissingColumns=True)
    # Read backwards, the next call is the last one seen; of calls in one second it is the one with the smallest area_id.
    back = Window.partitionBy("mmsi").orderBy(F.desc("at"), F.desc("kind"), F.desc("call.area_id"))
    nearest = F.last("call", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = (F.col("stay.port_name") == F.col("next.port_name")) & (
        F.col("next.left_ts").isNull() | (F.col("stay.entry_ts") > F.col("next.left_ts")))
    waits = events.withColumn("next", F.when(F.col("kind") == 1, nearest).otherwise(F.col("call")))
    counted = F.when((F.col("kind") == 1) & counts, F.col("stay"))
    return waits.where(F.col("next").isNotNull()).withColumn("_wait", counted).groupBy(
        F.col("next.area_id").alias("area_id"), F.col("next.port_name").alias("port_name"), "mmsi",
        F.col("next.entry_ts").alias("entry_ts")).agg(
        F.count("_wait").alias("waits"), F.coalesce(F.sum("_wait.berth_s"), F.lit(0)).alias("wait_s"),
        F.min("_wait.entry_ts").alias("anchored_ts"))
