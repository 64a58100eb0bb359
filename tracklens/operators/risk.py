"""Judge encounters: was an approach a collision, and which vessels are about to meet?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.geo import haversine_nm
from tracklens.functions.timeutil import time_bucket
from tracklens.operators.pair_analytics import cpa_tcpa
from tracklens.operators.quality import MAX_SPEED_KN
from tracklens.operators.runs import gap_runs

# Vessels at most this far apart nearly touch, and two courses this close are a danger, nm.
CONTACT_NM = 0.1
# Approaches and alerts of one pair end after a pause longer than this, in seconds.
MAX_PAUSE_S = 600
# Minutes that a warning looks ahead.
WARN_MIN = 10.0


def approaches(pairs: DataFrame, max_distance_nm: float = CONTACT_NM, max_pause_s: int = MAX_PAUSE_S) -> DataFrame:
    """The closest moment of every approach of two vessels to within ``max_distance_nm``: ``event_ts, distance_nm``."""
    close = pairs.where(F.col("distance_nm") <= max_distance_nm).select("mmsi_a", "mmsi_b", "event_ts", "distance_nm")
    runs = gap_runs(close, ("mmsi_a", "mmsi_b"), max_pause_s, ts_col="event_ts",
                    values={"closest": ("min", F.struct("distance_nm", "event_ts"))})
    return runs.select("mmsi_a", "mmsi_b", "closest.event_ts", "closest.distance_nm")


def speeds_around(events: DataFrame, reports: DataFrame, half_window_s: int = MAX_PAUSE_S) -> DataFrame:
    """For each ``(mmsi, event_ts)``: mean speed ``before`` and ``after``, and whether the vessel was ``silent`` after.

    Each mean covers ``half_window_s`` next to the event, without the event's own second; unknown
    speeds are ignored, and a mean of none is NULL. Events and reports meet on vessel and time
    bucket, so a vessel that reports all month does not meet each of its events with all its reports.
    """
    near = F.explode(F.sequence(time_bucket("event_ts", half_window_s) - 1, time_bucket("event_ts", half_window_s) + 1))
    keyed = events.select("mmsi", "event_ts").distinct().withColumn("_bucket", near)
    offset = F.unix_seconds("ts") - F.unix_seconds("event_ts")
    found = reports.select("mmsi", "ts", "sog", time_bucket("ts", half_window_s).alias("_bucket")).join(keyed, on=["mmsi", "_bucket"])
    before, after = offset.between(-half_window_s, -1), offset.between(1, half_window_s)
    spans = found.groupBy("mmsi", "event_ts").agg(
        F.avg(F.when(before, F.col("sog"))).alias("before"), F.avg(F.when(after, F.col("sog"))).alias("after"),
        F.count(F.when(after, 1)).alias("_heard"))
    return events.select("mmsi", "event_ts").distinct().join(spans, on=["mmsi", "event_ts"], how="left").select(
        "mmsi", "event_ts", "before", "after", (F.coalesce("_heard", F.lit(0)) == 0).alias("silent"))


def verify_collisions(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Tell likely collisions from near misses by what each vessel did in the ten minutes after.

    ``suspected`` is true if either vessel fell silent, or went on at less than half its speed before.
    ``reports`` must hold slow reports as well.
    """
    both = events.select(F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi"), "event_ts")
    speeds = speeds_around(both, reports)
    out = events
    for side in ("a", "b"):
        named = speeds.select(F.col("mmsi").alias(f"mmsi_{side}"), "event_ts",
                              *[F.col(c).alias(f"{c}_{side}") for c in ("before", "after", "silent")])
        out = out.join(named, on=[f"mmsi_{side}", "event_ts"])

    def stopped(side: str) -> Column:
        return F.col(f"silent_{side}") | F.coalesce(F.col(f"after_{side}") < F.col(f"before_{side}") / 2, F.lit(False))

    return out.select("mmsi_a", "mmsi_b", "event_ts", "distance_nm", "before_a", "after_a", "before_b", "after_b",
                      "silent_a", "silent_b", (stopped("a") | stopped("b")).alias("suspected"))


def pairs_in_reach(pings: DataFrame, reach_nm: float) -> DataFrame:
    """Every same-second pair whose positions differ by at most ``reach_nm`` north and ``reach_nm`` east, and some more.

    Latitude is cut into rows as high as the reach, and each row into columns at least as wide. Vessel
    A goes to its own column and both beside it, vessel B to its own row and both beside it, so each
    pair meets exactly once. Nothing wraps at ±180°.
    """
    height = reach_nm / 60.0

    def column(row: Column, lon: Column) -> Column:
        farthest = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * height, F.lit(89.9))
        return F.floor(lon * F.cos(F.radians(farthest)) / height)

    beside = F.array(F.lit(-1), F.lit(0), F.lit(1))
    base = pings.select("mmsi", F.col("ts").alias("event_ts"), "lat", "lon", "sog", "cog", F.floor(F.col("lat") / height).alias("_own"))
    names = ("mmsi", "lat", "lon", "sog", "cog")
    a = base.withColumn("_d", F.explode(beside)).select(
        "event_ts", F.col("_own").alias("_row"), (column(F.col("_own"), F.col("lon")) + F.col("_d")).alias("_column"),
        *[F.col(c).alias(f"{c}_a") for c in names])
    b = base.withColumn("_row", F.explode(F.transform(beside, lambda d: F.col("_own") + d))).select(
        "event_ts", "_row", column(F.col("_row"), F.col("lon")).alias("_column"), *[F.col(c).alias(f"{c}_b") for c in names])
    return a.join(b, on=["event_ts", "_row", "_column"]).where(F.col("mmsi_a") < F.col("mmsi_b")).drop("_row", "_column")


def approach_alerts(pings: DataFrame, max_cpa_nm: float = CONTACT_NM, warn_min: float = WARN_MIN,
                    max_pause_s: int = MAX_PAUSE_S, max_kn: float = MAX_SPEED_KN) -> DataFrame:
    """Pairs whose speed and course will bring them within ``max_cpa_nm`` in at most ``warn_min`` minutes.

    ``pings`` has one report per vessel and second, none faster than ``max_kn``. Two vessels that meet
    in time are therefore no farther apart than both can sail until then, which bounds the search.
    Seconds at risk form one alert until a pause of more than ``max_pause_s``. The distance, the time
    to the closest point and the distance there are those of the first second.
    """
    reach = 2 * max_kn * warn_min / 60.0 + max_cpa_nm
    pairs = pairs_in_reach(pings, reach).withColumn("distance_nm", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b"))
    risky = cpa_tcpa(pairs, keep=("distance_nm",)).where(F.col("tcpa_min").between(0.0, warn_min) & (F.col("cpa_nm") <= max_cpa_nm))
    alerts = gap_runs(risky, ("mmsi_a", "mmsi_b"), max_pause_s, ts_col="event_ts",
                      values={"first": ("min", F.struct("event_ts", "distance_nm", "tcpa_min", "cpa_nm"))})
    return alerts.select("mmsi_a", "mmsi_b", F.col("start_ts").alias("alert_ts"), F.col("end_ts").alias("last_ts"),
                         "first.distance_nm", "first.tcpa_min", "first.cpa_nm")
