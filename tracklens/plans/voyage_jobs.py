"""Per-vessel voyage jobs: distances, trips, gaps, stops, loitering, resampling and
track simplification.

Sequential steps use :func:`tracklens.operators.motion.with_previous`, which splits each
vessel's sequence into time buckets, so a busy vessel never sits whole in one task.
Constants ending in ``_SQL`` state the same results in DuckDB SQL.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.geo import haversine_nm
from tracklens.functions.timeutil import utc_date
from tracklens.operators import motion
from tracklens.operators.encounters import pairs_within
from tracklens.plans.encounter_jobs import prepared
from tracklens.plans.pipeline import checkpointed
from tracklens.plans.sqlparts import DEDUP_SQL, PREPARED_SQL, haversine_sql
from tracklens.plans.traffic_jobs import deduped




def _reports(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Id, time and place of every deduplicated report, written once for the several passes over it."""
    return checkpointed(deduped(spark, data_dir).select("mmsi", "ts", "lat", "lon", *more))


def _steps(df: DataFrame, keys=("mmsi",)) -> DataFrame:
    x = motion.with_previous(df, list(keys), motion.report_order(), ["ts", "lat", "lon"])
    step = F.when(F.col("has_prev"), haversine_nm("prev_lat", "prev_lon", "lat", "lon"))
    gap = F.when(F.col("has_prev"), F.unix_seconds("ts") - F.unix_seconds("prev_ts"))
    return x.withColumns({"step_nm": step, "gap_s": gap})


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance sailed per vessel and UTC day from its prepared track; midnight steps count nowhere."""
    p = prepared(spark, data_dir).select("mmsi", "ts", "lat", "lon").withColumn("day", utc_date("ts"))
    s = _steps(p, ("mmsi", "day"))
    return s.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.coalesce(F.sum("step_nm"), F.lit(0.0)).alias("distance_nm"))


VESSEL_DAILY_DISTANCE_SQL = "WITH " + PREPARED_SQL + f""",
s AS (SELECT mmsi, CAST(ts AS DATE) AS day, ts, lat, lon,
             lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM prepared WINDOW w AS (PARTITION BY mmsi, CAST(ts AS DATE) ORDER BY ts))
SELECT mmsi, day, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
       COALESCE(sum({haversine_sql('pl', 'po', 'lat', 'lon')}), 0.0) AS distance_nm
FROM s GROUP BY mmsi, day"""


def vessel_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: span, extent, mean speed and total distance of its prepared track."""
    p = prepared(spark, data_dir).select("mmsi", "ts", "lat", "lon", "sog")
    s = _steps(p)
    return s.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"), F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"), F.avg("sog").alias("mean_sog"),
        F.coalesce(F.sum("step_nm"), F.lit(0.0)).alias("total_nm"))


VESSEL_TRACK_SUMMARY_SQL = "WITH " + PREPARED_SQL + f""",
s AS (SELECT *, lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM prepared WINDOW w AS (PARTITION BY mmsi ORDER BY ts))
SELECT mmsi, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon, avg(sog) AS mean_sog,
       COALESCE(sum({haversine_sql('pl', 'po', 'lat', 'lon')}), 0.0) AS total_nm
FROM s GROUP BY mmsi"""


def trip_segments(spark: SparkSession, data_dir: str, max_gap_s: int = 1800) -> DataFrame:
    """Trips cut wherever a vessel's reporting pauses longer than ``max_gap_s``."""
    s = _steps(_reports(spark, data_dir))
    s = s.withColumn("_start", F.when(~F.col("has_prev") | (F.col("gap_s") > max_gap_s), 1).otherwise(0))
    numbered = motion.with_previous(s.drop("has_prev", "prev_ts", "prev_lat", "prev_lon"), ["mmsi"], motion.report_order(), [],
                                    cumsum=["_start"])
    inner = F.when(F.col("_start") == 0, F.col("step_nm"))
    return numbered.groupBy("mmsi", F.col("cum__start").cast("int").alias("trip_no")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pings"),
        F.min_by("lat", "ts").alias("start_lat"), F.min_by("lon", "ts").alias("start_lon"),
        F.max_by("lat", "ts").alias("end_lat"), F.max_by("lon", "ts").alias("end_lon"),
        F.coalesce(F.sum(inner), F.lit(0.0)).alias("distance_nm"))


TRIP_SEGMENTS_SQL = "WITH " + DEDUP_SQL + f""",
s AS (SELECT mmsi, ts, lat, lon, lag(ts) OVER w AS pt, lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM dedup WINDOW w AS (PARTITION BY mmsi ORDER BY ts)),
m AS (SELECT *, CASE WHEN pt IS NULL OR epoch(ts) - epoch(pt) > 1800 THEN 1 ELSE 0 END AS st FROM s),
n AS (SELECT *, sum(st) OVER (PARTITION BY mmsi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS trip_no FROM m)
SELECT mmsi, CAST(trip_no AS INTEGER) AS trip_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon, arg_max(lat, ts) AS end_lat,
       arg_max(lon, ts) AS end_lon,
       COALESCE(sum(CASE WHEN st = 0 THEN {haversine_sql('pl', 'po', 'lat', 'lon')} END), 0.0) AS distance_nm
FROM n GROUP BY mmsi, trip_no"""


def reporting_gaps(spark: SparkSession, data_dir: str, min_gap_s: int = 600) -> DataFrame:
    """Silences longer than ``min_gap_s`` per vessel, with the distance moved meanwhile."""
    s = _steps(_reports(spark, data_dir))
    return s.where(F.col("gap_s") > min_gap_s).select(
        "mmsi", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
        F.col("gap_s").cast("bigint").alias("gap_s"), F.col("step_nm").alias("gap_nm"))


REPORTING_GAPS_SQL = "WITH " + DEDUP_SQL + f""",
s AS (SELECT mmsi, ts, lat, lon, lag(ts) OVER w AS pt, lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM dedup WINDOW w AS (PARTITION BY mmsi ORDER BY ts))
SELECT mmsi, pt AS gap_start, ts AS gap_end, CAST(epoch(ts) - epoch(pt) AS BIGINT) AS gap_s,
       {haversine_sql('pl', 'po', 'lat', 'lon')} AS gap_nm
FROM s WHERE epoch(ts) - epoch(pt) > 600"""


def implied_speed_outliers(spark: SparkSession, data_dir: str, max_kn: float = 50.0) -> DataFrame:
    """Reports whose distance from the previous report implies more than ``max_kn`` knots."""
    s = _steps(_reports(spark, data_dir))
    implied = F.col("step_nm") / (F.col("gap_s") / 3600.0)
    return s.where(F.col("has_prev")).withColumn("implied_kn", implied).where(F.col("implied_kn") > max_kn).select(
        "mmsi", "ts", "prev_ts", "step_nm", "implied_kn")


IMPLIED_SPEED_OUTLIERS_SQL = "WITH " + DEDUP_SQL + f""",
s AS (SELECT mmsi, ts, lat, lon, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM dedup WINDOW w AS (PARTITION BY mmsi ORDER BY ts)),
k AS (SELECT mmsi, ts, prev_ts, {haversine_sql('pl', 'po', 'lat', 'lon')} AS step_nm,
             (epoch(ts) - epoch(prev_ts)) / 3600.0 AS h FROM s WHERE prev_ts IS NOT NULL)
SELECT mmsi, ts, prev_ts, step_nm, step_nm / h AS implied_kn FROM k WHERE step_nm / h > 50"""


def sog_vs_implied_speed(spark: SparkSession, data_dir: str, max_gap_s: int = 120) -> DataFrame:
    """Per vessel: reported speed against the speed implied by consecutive positions."""
    s = _steps(_reports(spark, data_dir, "sog")).where(F.col("has_prev") & (F.col("gap_s") <= max_gap_s) & F.col("sog").isNotNull())
    s = s.withColumn("_imp", F.col("step_nm") / (F.col("gap_s") / 3600.0))
    return s.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("sog").alias("mean_sog"), F.avg("_imp").alias("mean_implied_kn"),
        F.avg(F.abs(F.col("sog") - F.col("_imp"))).alias("mean_abs_diff_kn"))


SOG_VS_IMPLIED_SPEED_SQL = "WITH " + DEDUP_SQL + f""",
s AS (SELECT mmsi, ts, lat, lon, sog, lag(ts) OVER w AS pt, lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM dedup WINDOW w AS (PARTITION BY mmsi ORDER BY ts)),
k AS (SELECT mmsi, sog, {haversine_sql('pl', 'po', 'lat', 'lon')} / ((epoch(ts) - epoch(pt)) / 3600.0) AS imp
      FROM s WHERE pt IS NOT NULL AND epoch(ts) - epoch(pt) <= 120 AND sog IS NOT NULL)
SELECT mmsi, count(*) AS samples, avg(sog) AS mean_sog, avg(imp) AS mean_implied_kn,
       avg(abs(sog - imp)) AS mean_abs_diff_kn
FROM k GROUP BY mmsi"""


def stop_episodes(spark: SparkSession, data_dir: str, max_sog: float = 0.5, min_duration_s: int = 600) -> DataFrame:
    """Runs of near-zero speed lasting at least ``min_duration_s``, with their centre."""
    d = deduped(spark, data_dir).where(F.col("sog").isNotNull()).select("mmsi", "ts", "lat", "lon", "sog")
    d = d.withColumn("_moving", F.when(F.col("sog") >= max_sog, 1).otherwise(0))
    runs = motion.with_previous(d, ["mmsi"], motion.report_order(), [], cumsum=["_moving"]).where(F.col("_moving") == 0)
    agg = runs.groupBy("mmsi", "cum__moving").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pings"),
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"))
    return agg.where(F.unix_seconds("end_ts") - F.unix_seconds("start_ts") >= min_duration_s).drop("cum__moving")


STOP_EPISODES_SQL = "WITH " + DEDUP_SQL + """,
s AS (SELECT mmsi, ts, lat, lon, sog,
             sum(CASE WHEN sog >= 0.5 THEN 1 ELSE 0 END) OVER (PARTITION BY mmsi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS g
      FROM dedup WHERE sog IS NOT NULL)
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings, avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM s WHERE sog < 0.5 GROUP BY mmsi, g HAVING epoch(max(ts)) - epoch(min(ts)) >= 600"""


def loitering_vessels(spark: SparkSession, data_dir: str, max_radius_nm: float = 1.0,
                      min_hours: float = 6.0) -> DataFrame:
    """Vessel-days spent within ``max_radius_nm`` of their mean position for ``min_hours`` or more."""
    d = deduped(spark, data_dir).select("mmsi", "ts", "lat", "lon").withColumn("day", utc_date("ts"))
    c = d.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("pings"), F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
        F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    c = c.where(F.unix_seconds("_t1") - F.unix_seconds("_t0") >= min_hours * 3600)
    r = d.join(c.select("mmsi", "day", "centre_lat", "centre_lon"), ["mmsi", "day"]).groupBy("mmsi", "day").agg(
        F.max(haversine_nm("centre_lat", "centre_lon", "lat", "lon")).alias("max_radius_nm"))
    return c.join(r, ["mmsi", "day"]).where(F.col("max_radius_nm") <= max_radius_nm).select(
        "mmsi", "day", "pings", "centre_lat", "centre_lon", "max_radius_nm")


LOITERING_VESSELS_SQL = "WITH " + DEDUP_SQL + f""",
c AS (SELECT mmsi, CAST(ts AS DATE) AS day, count(*) AS pings, avg(lat) AS centre_lat, avg(lon) AS centre_lon,
             min(ts) AS t0, max(ts) AS t1 FROM dedup GROUP BY ALL),
r AS (SELECT c.mmsi, c.day, max({haversine_sql('c.centre_lat', 'c.centre_lon', 'd.lat', 'd.lon')}) AS max_radius_nm
      FROM c JOIN dedup d ON d.mmsi = c.mmsi AND CAST(d.ts AS DATE) = c.day GROUP BY ALL)
SELECT c.mmsi, c.day, c.pings, c.centre_lat, c.centre_lon, r.max_radius_nm FROM c JOIN r USING (mmsi, day)
WHERE r.max_radius_nm <= 1 AND epoch(t1) - epoch(t0) >= 6 * 3600"""


def resample(pings: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Positions at whole minutes by linear interpolation between consecutive reports.

    A report on a whole minute gives that minute directly; each pair of consecutive
    reports gives the minutes strictly between them that lie within ``max_gap_s`` of both.
    Each pair emits at most ``2·max_gap_s/60`` minutes, so the output is bounded per input.
    """
    s = motion.with_previous(pings.select("mmsi", "ts", "lat", "lon"), ["mmsi"], motion.report_order(), ["ts", "lat", "lon"])
    t = F.unix_seconds("ts")
    on_minute = s.where(t % 60 == 0).select("mmsi", F.col("ts").alias("minute_ts"), "lat", "lon")
    p = F.unix_seconds("prev_ts")
    lo = F.greatest(F.floor(p / 60) + 1, F.ceil((t - max_gap_s) / 60))
    hi = F.least(F.ceil(t / 60) - 1, F.floor((p + max_gap_s) / 60))
    bounded = s.where(F.col("has_prev")).withColumns({"_lo": lo, "_hi": hi}).where(F.col("_lo") <= F.col("_hi"))
    between = bounded.withColumn("_m", F.explode(F.sequence("_lo", "_hi")))
    frac = (F.col("_m") * 60 - p) / (t - p)
    interp = between.select(
        "mmsi", F.timestamp_seconds(F.col("_m") * 60).alias("minute_ts"),
        (F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * frac).alias("lat"),
        (F.col("prev_lon") + (F.col("lon") - F.col("prev_lon")) * frac).alias("lon"))
    return on_minute.unionByName(interp)


def resample_tracks(spark: SparkSession, data_dir: str, max_gap_s: int = 600) -> DataFrame:
    """Every prepared track resampled to whole minutes by linear interpolation."""
    return resample(prepared(spark, data_dir), max_gap_s)


RESAMPLE_SQL = PREPARED_SQL + """,
s AS (SELECT mmsi, ts, lat, lon, lag(ts) OVER w AS pt, lag(lat) OVER w AS pl, lag(lon) OVER w AS po
      FROM prepared WINDOW w AS (PARTITION BY mmsi ORDER BY ts)),
gen AS (SELECT s.*, unnest(range(CAST(floor(epoch(pt) / 60) AS BIGINT) + 1,
                                 CAST(ceil(epoch(ts) / 60) AS BIGINT))) AS m
        FROM s WHERE pt IS NOT NULL),
res AS (
  SELECT mmsi, ts AS minute_ts, lat, lon FROM prepared WHERE CAST(epoch(ts) AS BIGINT) % 60 = 0
  UNION ALL
  SELECT mmsi, make_timestamp(CAST(m * 60 AS BIGINT) * 1000000) AS minute_ts,
         pl + (lat - pl) * (m * 60 - epoch(pt)) / (epoch(ts) - epoch(pt)),
         po + (lon - po) * (m * 60 - epoch(pt)) / (epoch(ts) - epoch(pt))
  FROM gen WHERE m * 60 - epoch(pt) <= 600 AND epoch(ts) - m * 60 <= 600
)"""
RESAMPLE_TRACKS_SQL = "WITH " + RESAMPLE_SQL + "\nSELECT * FROM res"


def interpolated_pairs(spark: SparkSession, data_dir: str, threshold_nm: float = 1.0) -> DataFrame:
    """Vessel pairs within ``threshold_nm`` at the same whole minute, on resampled tracks."""
    return pairs_within(resample(prepared(spark, data_dir)), "minute_ts", threshold_nm)


INTERPOLATED_SQL = RESAMPLE_SQL + f""",
ipairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute_ts, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b,
         b.lon AS lon_b, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm
  FROM res a JOIN res b ON a.minute_ts = b.minute_ts AND a.mmsi < b.mmsi
  WHERE {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1
)"""
INTERPOLATED_PAIRS_SQL = "WITH " + INTERPOLATED_SQL + "\nSELECT * FROM ipairs"


def convoy_pairs(spark: SparkSession, data_dir: str, threshold_nm: float = 1.0, min_minutes: int = 30) -> DataFrame:
    """Pairs within ``threshold_nm`` at every minute of a run lasting ``min_minutes`` or more.

    Consecutive minutes share ``minute − rank``, so runs are found with one window per
    pair; a pair has at most one row per minute, which bounds each window.
    """
    p = interpolated_pairs(spark, data_dir, threshold_nm)
    w = Window.partitionBy("mmsi_a", "mmsi_b").orderBy("minute_ts")
    g = p.withColumn("_g", F.unix_seconds("minute_ts") / 60 - F.row_number().over(w))
    runs = g.groupBy("mmsi_a", "mmsi_b", "_g").agg(
        F.min("minute_ts").alias("start_ts"), F.max("minute_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("minutes"), F.avg("distance_nm").alias("mean_distance_nm"))
    return runs.where(F.unix_seconds("end_ts") - F.unix_seconds("start_ts") >= min_minutes * 60).drop("_g")


CONVOY_PAIRS_SQL = "WITH " + INTERPOLATED_SQL + """,
g AS (SELECT *, epoch(minute_ts) / 60 - row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute_ts) AS grp
      FROM ipairs)
SELECT mmsi_a, mmsi_b, min(minute_ts) AS start_ts, max(minute_ts) AS end_ts, count(*) AS minutes,
       avg(distance_nm) AS mean_distance_nm
FROM g GROUP BY mmsi_a, mmsi_b, grp HAVING epoch(max(minute_ts)) - epoch(min(minute_ts)) >= 1800"""


def _douglas_peucker(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    keep = np.zeros(len(x), dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, len(x) - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        dx, dy = x[j] - x[i], y[j] - y[i]
        px, py = x[i + 1:j] - x[i], y[i + 1:j] - y[i]
        seg = dx * dx + dy * dy
        if seg == 0.0:
            dist = np.hypot(px, py)
        else:
            t = np.clip((px * dx + py * dy) / seg, 0.0, 1.0)
            dist = np.hypot(px - t * dx, py - t * dy)
        k = int(np.argmax(dist))
        if dist[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return keep


def simplify_day(pdf: pd.DataFrame, tol_nm: float) -> pd.DataFrame:
    """Douglas–Peucker on one vessel-day, in a local plane in nm."""
    pdf = pdf.sort_values("ts")
    lat = pdf["lat"].to_numpy(dtype=float)
    lon = pdf["lon"].to_numpy(dtype=float)
    x = lon * 60.0 * math.cos(math.radians(lat[0]))
    y = lat * 60.0
    keep = _douglas_peucker(x, y, tol_nm)
    out = pdf.loc[keep, ["mmsi", "day", "ts", "lat", "lon"]].copy()
    out["seq"] = np.arange(1, len(out) + 1, dtype=np.int32)
    return out


def track_simplification(spark: SparkSession, data_dir: str, tol_nm: float = 0.05) -> DataFrame:
    """Each vessel's daily prepared track reduced to the points needed within ``tol_nm``.

    One group is one vessel-day of prepared reports (at most one per second), so each
    pandas call is bounded by a day's reporting, whatever the size of the data.
    """
    p = prepared(spark, data_dir).select("mmsi", "ts", "lat", "lon").withColumn("day", utc_date("ts"))
    schema = "mmsi bigint, day date, ts timestamp, lat double, lon double, seq int"
    return p.groupBy("mmsi", "day").applyInPandas(lambda pdf: simplify_day(pdf, tol_nm), schema)
