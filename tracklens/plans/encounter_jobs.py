"""Closest-approach jobs over a folder of tables.

Prepared reports (clean, named, in the area and period, under way, without jumps, one per
vessel and second) feed a grid proximity join; the jobs here rank, summarise and map the
resulting pairs and extract tracks around the closest events. Constants ending in
``_SQL`` state the same results in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.geo import METRES_PER_NM, haversine_nm
from tracklens.functions.text import DEFAULT_BLOCKLIST
from tracklens.functions.timeutil import utc_literal
from tracklens.operators import encounters as enc
from tracklens.operators import pair_analytics as pa
from tracklens.operators import tracks as trk
from tracklens.operators.area import during_areas, radius_filter, time_range
from tracklens.operators.graph import component_sizes, connected_components
from tracklens.operators.quality import exclude_names, underway_filter
from tracklens.plans import pipeline
from tracklens.plans.ingest_jobs import feeds, work_dir
from tracklens.plans.sqlparts import BLOCKLIST_SQL, CLEAN_SQL, PAIRS_SQL, PREPARE_ORDER, PREPARED_SQL, parse_decimal_sql, \
    haversine_sql, pairs_sql
from tracklens.sources.feeds import stack_feeds
from tracklens.sources.sinks import event_reports, write_event_reports
from tracklens.sources.tables import AREAS, read_table

PREPARED_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "ship_type", "ship_name", "nav_status", "source_file",
                    "dist_to_centre")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared reports, checkpointed for jobs that read them more than once, as every search for pairs does."""
    return pipeline.checkpointed(pipeline.prepare_pings(pipeline.clean_pings(feeds(spark, data_dir))))


def prepare_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports of both feeds prepared with the default area, period and noise rules."""
    return pipeline.prepare_pings(pipeline.clean_pings(feeds(spark, data_dir))).select(*PREPARED_COLUMNS)


PREPARE_PINGS_SQL = "WITH " + PREPARED_SQL + f"\nSELECT {', '.join(PREPARED_COLUMNS)} FROM prepared"


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every same-second pair of prepared reports from neighbouring grid cells, with distance."""
    return enc.proximity_pairs(prepared(spark, data_dir))


PROXIMITY_PAIRS_SQL = "WITH " + PAIRS_SQL + "\nSELECT * FROM pairs"


def closest_approach(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` closest same-second pairs (default 1), ranked, with no distance threshold."""
    return enc.closest_approach(enc.proximity_pairs(prepared(spark, data_dir)), k)


CLOSEST_SQL = PAIRS_SQL + """,
events AS (
  SELECT *, CAST(row_number() OVER (ORDER BY distance_nm, event_ts, mmsi_a, mmsi_b) AS INTEGER) AS rank
  FROM pairs QUALIFY rank <= 1
)"""
CLOSEST_APPROACH_SQL = "WITH " + CLOSEST_SQL + "\nSELECT * FROM events"


def close_pairs_within(spark: SparkSession, data_dir: str, threshold_nm: float = 0.1) -> DataFrame:
    """Every same-second pair no farther apart than ``threshold_nm``."""
    return enc.close_pairs_within(enc.proximity_pairs(prepared(spark, data_dir)), threshold_nm)


CLOSE_PAIRS_WITHIN_SQL = "WITH " + PAIRS_SQL + "\nSELECT * FROM pairs WHERE distance_nm <= 0.1"


def _events_and_prepared(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    prep = prepared(spark, data_dir)
    return enc.closest_approach(enc.proximity_pairs(prep), k), prep


def event_tracks(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Both vessels' prepared reports within ten minutes of each of the ``k`` closest events."""
    events, prep = _events_and_prepared(spark, data_dir, k)
    return trk.event_tracks(events, prep)


TRACKS_SQL = CLOSEST_SQL + """,
roles AS (
  SELECT mmsi_a, mmsi_b, event_ts, 'a' AS role, mmsi_a AS mmsi, name_a AS name FROM events
  UNION ALL
  SELECT mmsi_a, mmsi_b, event_ts, 'b', mmsi_b, name_b FROM events
),
tracks AS (
  SELECT r.mmsi_a, r.mmsi_b, r.event_ts, r.role, r.mmsi, p.ts, p.lat, p.lon,
         CAST(row_number() OVER (PARTITION BY r.mmsi_a, r.mmsi_b, r.event_ts, r.role ORDER BY p.ts) AS INTEGER)
           AS seq
  FROM roles r JOIN prepared p
    ON p.mmsi = r.mmsi AND p.ts BETWEEN r.event_ts - INTERVAL 600 SECOND AND r.event_ts + INTERVAL 600 SECOND
)"""
EVENT_TRACKS_SQL = "WITH " + TRACKS_SQL + "\nSELECT * FROM tracks"


def ordered_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared track as time-ordered points with a 1-based sequence number."""
    return trk.ordered_tracks(prepared(spark, data_dir))


ORDERED_TRACKS_SQL = "WITH " + PREPARED_SQL + """
SELECT mmsi, ts, lat, lon, CAST(row_number() OVER (PARTITION BY mmsi ORDER BY ts) AS INTEGER) AS seq
FROM prepared"""


def track_polylines(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """One labelled, time-ordered position list per event and vessel."""
    events, prep = _events_and_prepared(spark, data_dir, k)
    return trk.track_polylines(trk.event_tracks(events, prep), events)


TRACK_POLYLINES_SQL = "WITH " + TRACKS_SQL + """
SELECT t.mmsi_a, t.mmsi_b, t.event_ts, t.role, t.mmsi,
       COALESCE(NULLIF(any_value(r.name), ''), CASE WHEN t.role = 'a' THEN 'Vessel A' ELSE 'Vessel B' END)
         || ' (MMSI ' || CAST(t.mmsi AS VARCHAR) || ')' AS label,
       list({'lat': t.lat, 'lon': t.lon} ORDER BY t.ts) AS points,
       CAST(count(*) AS INTEGER) AS n_points
FROM tracks t JOIN roles r USING (mmsi_a, mmsi_b, event_ts, role)
GROUP BY t.mmsi_a, t.mmsi_b, t.event_ts, t.role, t.mmsi"""


def track_endpoints(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """First and last position of each event track."""
    events, prep = _events_and_prepared(spark, data_dir, k)
    return trk.track_endpoints(trk.event_tracks(events, prep))


TRACK_ENDPOINTS_SQL = "WITH " + TRACKS_SQL + """
SELECT mmsi_a, mmsi_b, event_ts, role, mmsi,
       min(ts) AS start_ts, arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon,
       max(ts) AS end_ts, arg_max(lat, ts) AS end_lat, arg_max(lon, ts) AS end_lon
FROM tracks GROUP BY mmsi_a, mmsi_b, event_ts, role, mmsi"""


def event_summary(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Display summary of each closest event: names, A's position, midpoint, nm and metres."""
    events, _ = _events_and_prepared(spark, data_dir, k)
    return enc.event_summary(events)


EVENT_SUMMARY_SQL = "WITH " + CLOSEST_SQL + """
SELECT mmsi_a, mmsi_b, event_ts, COALESCE(NULLIF(name_a, ''), 'Unknown') AS name_a,
       COALESCE(NULLIF(name_b, ''), 'Unknown') AS name_b, lat_a, lon_a,
       (lat_a + lat_b) / 2 AS mid_lat, (lon_a + lon_b) / 2 AS mid_lon, distance_nm, distance_nm * 1852 AS distance_m
FROM events"""


def report_sink(spark: SparkSession, data_dir: str, k: int = 1, out_dir: str | None = None) -> DataFrame:
    """Write each closest event's text record and return the records.

    The events are checkpointed first, so writing and returning them runs the search once.
    """
    events, _ = _events_and_prepared(spark, data_dir, k)
    events = pipeline.checkpointed(events)
    write_event_reports(events, out_dir or work_dir(spark, "report"))
    return event_reports(events)


REPORT_SINK_SQL = "WITH " + CLOSEST_SQL + """
SELECT mmsi_a, mmsi_b, event_ts,
  'Vessel A MMSI : ' || CAST(mmsi_a AS VARCHAR) || chr(10) ||
  'Vessel A Name : ' || COALESCE(NULLIF(name_a, ''), 'Unknown') || chr(10) || chr(10) ||
  'Vessel B MMSI : ' || CAST(mmsi_b AS VARCHAR) || chr(10) ||
  'Vessel B Name : ' || COALESCE(NULLIF(name_b, ''), 'Unknown') || chr(10) || chr(10) ||
  'Timestamp     : ' || strftime(event_ts, '%Y-%m-%d %H:%M:%S') || chr(10) ||
  'Latitude      : ' || printf('%.6f', lat_a) || chr(10) ||
  'Longitude     : ' || printf('%.6f', lon_a) || chr(10) ||
  'Distance      : ' || printf('%.4f', distance_nm) || ' nm (' ||
  CAST(CAST(round_even(distance_nm * 1852, 0) AS BIGINT) AS VARCHAR) || ' m)' AS report
FROM events"""


def closest_encounter_from_feeds(feed_map: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """End to end from raw feeds: the closest same-second pair, with report and tracks written."""
    return pipeline.closest_encounter(pipeline.prepare_pings(pipeline.clean_pings(feed_map)), out_dir=out_dir)


def closest_encounter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end from the feed tables; side outputs go to ``out_dir``."""
    return closest_encounter_from_feeds(feeds(spark, data_dir), out_dir or work_dir(spark, "encounter"))


CLOSEST_ENCOUNTER_SQL = "WITH " + CLOSEST_SQL + """
SELECT mmsi_a, mmsi_b, event_ts, lat_a, lon_a, lat_b, lon_b, name_a, name_b, distance_nm,
       distance_nm * 1852 AS distance_m
FROM events"""


def pair_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel pair ever near at the same second: closest distance, when, and span."""
    return pa.pair_closest_approach(enc.proximity_pairs(prepared(spark, data_dir)))


PAIR_CLOSEST_APPROACH_SQL = "WITH " + PAIRS_SQL + """,
m AS (
  SELECT mmsi_a, mmsi_b, min(distance_nm) AS min_distance_nm, count(*) AS pair_rows,
         min(event_ts) AS first_ts, max(event_ts) AS last_ts
  FROM pairs GROUP BY mmsi_a, mmsi_b
)
SELECT m.mmsi_a, m.mmsi_b, m.min_distance_nm,
       (SELECT min(p.event_ts) FROM pairs p WHERE p.mmsi_a = m.mmsi_a AND p.mmsi_b = m.mmsi_b
          AND p.distance_nm = m.min_distance_nm) AS at_ts,
       m.pair_rows, m.first_ts, m.last_ts
FROM m"""


def daily_closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest same-second pair of each UTC day with pairs."""
    return pa.daily_closest_encounter(enc.proximity_pairs(prepared(spark, data_dir)))


DAILY_CLOSEST_ENCOUNTER_SQL = "WITH " + PAIRS_SQL + """
SELECT CAST(event_ts AS DATE) AS day, mmsi_a, mmsi_b, event_ts, lat_a, lon_a, lat_b, lon_b, name_a, name_b,
       distance_nm
FROM pairs
QUALIFY row_number() OVER (PARTITION BY CAST(event_ts AS DATE) ORDER BY distance_nm, event_ts, mmsi_a, mmsi_b) = 1"""


def area_prepared(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Prepared reports per watch area, each with its own centre, radius and time range.

    Reports meet the areas of their day; jumps and repeats are judged per area and vessel.
    The reports under way are checkpointed, so the steps after them read the feeds once.
    """
    named = exclude_names(clean, DEFAULT_BLOCKLIST)
    circles = areas.select("area_id", "centre_lat", "centre_lon", "radius_nm", "start_ts", "end_ts")
    in_area = (during_areas(named, circles)
               .withColumn("dist_to_centre", haversine_nm("centre_lat", "centre_lon", "lat", "lon"))
               .where(F.col("dist_to_centre") <= F.col("radius_nm"))
               .drop("centre_lat", "centre_lon", "radius_nm", "start_ts", "end_ts"))
    underway = pipeline.checkpointed(underway_filter(in_area))
    return pipeline.drop_jumps_and_repeats(underway, keys=("area_id", "mmsi"))[1]


def area_closest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest same-second pair inside each watch area and its time range."""
    clean = pipeline.clean_pings(feeds(spark, data_dir))
    areas = read_table(spark, data_dir, AREAS)
    prep = area_prepared(clean, areas)
    pairs = enc.proximity_pairs(prep, group_cols=("area_id",))
    return pa.closest_per_group(pairs, ["area_id"])


AREA_CLOSEST_ENCOUNTERS_SQL = "WITH " + CLEAN_SQL + f""",
named AS (SELECT * FROM clean WHERE ship_name IS NOT NULL AND NOT ({BLOCKLIST_SQL})),
in_area AS (
  SELECT * FROM (
    SELECT n.*, w.area_id, w.radius_nm,
           {haversine_sql('w.centre_lat', 'w.centre_lon', 'n.lat', 'n.lon')} AS dist_to_centre
    FROM named n JOIN watch_areas w ON n.ts BETWEEN w.start_ts::TIMESTAMP AND w.end_ts::TIMESTAMP)
  WHERE dist_to_centre <= radius_nm
),
underway AS (SELECT * FROM in_area WHERE sog BETWEEN 5 AND 50),
stepped AS (
  SELECT *, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon, row_number() OVER w AS p_rn
  FROM underway WINDOW w AS (PARTITION BY area_id, mmsi ORDER BY {PREPARE_ORDER})
),
no_jumps AS (
  SELECT * FROM stepped
  WHERE CASE WHEN p_rn = 1 THEN 0.0 ELSE {haversine_sql('p_lat', 'p_lon', 'lat', 'lon')} END <= 5
),
prepared AS (
  SELECT * FROM no_jumps
  QUALIFY row_number() OVER (PARTITION BY area_id, mmsi, ts ORDER BY {PREPARE_ORDER}) = 1
),
pairs AS (
  SELECT a.area_id, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS event_ts, a.lat AS lat_a, a.lon AS lon_a,
         b.lat AS lat_b, b.lon AS lon_b, a.ship_name AS name_a, b.ship_name AS name_b,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm
  FROM prepared a JOIN prepared b
    ON a.area_id = b.area_id AND a.ts = b.ts AND a.mmsi < b.mmsi
   AND abs(floor(a.lat / 0.15) - floor(b.lat / 0.15)) <= 1
   AND abs(floor(a.lon / 0.15) - floor(b.lon / 0.15)) <= 1
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY distance_nm, event_ts, mmsi_a, mmsi_b) = 1"""


def encounter_episodes(spark: SparkSession, data_dir: str, max_distance_nm: float = 0.5,
                       max_gap_s: int = 600) -> DataFrame:
    """Each pair's close approaches grouped into episodes separated by quiet gaps."""
    return pa.encounter_episodes(enc.proximity_pairs(prepared(spark, data_dir)), max_distance_nm, max_gap_s)


ENCOUNTER_EPISODES_SQL = "WITH " + PAIRS_SQL + """,
close AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR epoch(event_ts) - epoch(lag(event_ts) OVER w) > 600 THEN 1 ELSE 0 END AS new_ep
  FROM pairs WHERE distance_nm <= 0.5 WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts)
),
numbered AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS ep
  FROM close
)
SELECT mmsi_a, mmsi_b, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS rows,
       min(distance_nm) AS min_distance_nm, arg_min(event_ts, (distance_nm, event_ts)) AS min_at
FROM numbered GROUP BY mmsi_a, mmsi_b, ep"""


def encounter_rate_by_cell(spark: SparkSession, data_dir: str, max_distance_nm: float = 0.5) -> DataFrame:
    """Close same-second pairs per grid cell and day, for maps of where encounters happen."""
    return pa.encounter_rate_by_cell(enc.proximity_pairs(prepared(spark, data_dir)), max_distance_nm)


ENCOUNTER_RATE_BY_CELL_SQL = "WITH " + PAIRS_SQL + """
SELECT CAST(floor(lat_a / 0.15) AS INTEGER) AS cell_lat, CAST(floor(lon_a / 0.15) AS INTEGER) AS cell_lon,
       CAST(event_ts AS DATE) AS day, count(*) AS pair_rows, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs
FROM pairs WHERE distance_nm <= 0.5 GROUP BY ALL"""


def nearest_vessel_per_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every prepared report, the nearest other vessel at the same second among grid neighbours."""
    prep = prepared(spark, data_dir)
    return pa.nearest_vessel(prep, enc.proximity_pairs(prep))


NEAREST_VESSEL_PER_PING_SQL = "WITH " + PAIRS_SQL + """,
both_sides AS (
  SELECT mmsi_a AS mmsi, event_ts AS ts, mmsi_b AS other, distance_nm FROM pairs
  UNION ALL
  SELECT mmsi_b, event_ts, mmsi_a, distance_nm FROM pairs
),
best AS (
  SELECT * FROM both_sides QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY distance_nm, other) = 1
)
SELECT p.mmsi, p.ts, b.other AS nearest_mmsi, b.distance_nm AS nearest_nm
FROM prepared p LEFT JOIN best b ON p.mmsi = b.mmsi AND p.ts = b.ts"""


def cpa_tcpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted closest point of approach and time to it for each same-second pair."""
    return pa.cpa_tcpa(enc.proximity_pairs(prepared(spark, data_dir), carry=("sog", "cog")))


def encounter_graph_components(spark: SparkSession, data_dir: str, max_distance_nm: float = 1.0) -> DataFrame:
    """Vessels linked by chains of close approaches, grouped into connected components."""
    pairs = enc.proximity_pairs(prepared(spark, data_dir)).where(F.col("distance_nm") <= max_distance_nm)
    comps = connected_components(pairs.select(F.col("mmsi_a").alias("src"), F.col("mmsi_b").alias("dst")))
    return component_sizes(comps).select(F.col("vertex").alias("mmsi"), "component", "component_size")


ENCOUNTER_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + PAIRS_SQL + """,
edges AS (
  SELECT DISTINCT mmsi_a AS v, mmsi_b AS u FROM pairs WHERE distance_nm <= 1
  UNION
  SELECT DISTINCT mmsi_b, mmsi_a FROM pairs WHERE distance_nm <= 1
),
reach(v, u) AS (
  SELECT v, v FROM edges
  UNION
  SELECT r.v, e.u FROM reach r JOIN edges e ON r.u = e.v
),
comp AS (SELECT v AS mmsi, min(u) AS component FROM reach GROUP BY v)
SELECT mmsi, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of the closest-encounter job, to audit where data is lost.

    The first stages are counted while the reports under way are checkpointed, in the one pass that
    converts the feeds' text; the later stages read that checkpoint.
    """
    f = feeds(spark, data_dir)
    seen = {stage: Observation() for stage in ("cleaned", "named", "in_area")}

    def watched(df: DataFrame, stage: str) -> DataFrame:
        return df.observe(seen[stage], F.count(F.lit(1)).alias("rows"))

    named = watched(exclude_names(watched(pipeline.clean_pings(f), "cleaned")), "named")
    underway = pipeline.checkpointed(underway_filter(watched(radius_filter(time_range(named)), "in_area")))
    no_jumps, dedup = pipeline.drop_jumps_and_repeats(underway)
    pairs = enc.proximity_pairs(dedup)
    later = {"raw": stack_feeds(f), "underway": underway, "no_jumps": no_jumps, "deduplicated": dedup, "pairs": pairs,
             "event": enc.closest_approach(pairs, 1)}
    stages = ("raw", "cleaned", "named", "in_area", "underway", "no_jumps", "deduplicated", "pairs", "event")
    counts = spark.createDataFrame([(stage, stages.index(stage) + 1, watch.get["rows"]) for stage, watch in seen.items()],
                                   "stage string, stage_no int, rows bigint")
    for stage, df in later.items():
        counts = counts.unionByName(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(stages.index(stage) + 1).alias("stage_no"), "rows"))
    return counts


STAGE_COUNTS_SQL = "WITH " + PAIRS_SQL + """
SELECT 'raw' AS stage, 1 AS stage_no, (SELECT count(*) FROM typed) AS rows
UNION ALL SELECT 'cleaned', 2, (SELECT count(*) FROM clean)
UNION ALL SELECT 'named', 3, (SELECT count(*) FROM named)
UNION ALL SELECT 'in_area', 4, (SELECT count(*) FROM in_area)
UNION ALL SELECT 'underway', 5, (SELECT count(*) FROM underway)
UNION ALL SELECT 'no_jumps', 6, (SELECT count(*) FROM no_jumps)
UNION ALL SELECT 'deduplicated', 7, (SELECT count(*) FROM prepared)
UNION ALL SELECT 'pairs', 8, (SELECT count(*) FROM pairs)
UNION ALL SELECT 'event', 9, (SELECT least(count(*), 1) FROM pairs)"""


CPA_TCPA_SQL = "WITH " + PAIRS_SQL + f""",
m AS (
  SELECT p.mmsi_a, p.mmsi_b, p.event_ts,
         (p.lon_b - p.lon_a) * 60 * cos(radians(p.lat_a)) AS x, (p.lat_b - p.lat_a) * 60 AS y,
         b.sog * sin(radians(cb)) - a.sog * sin(radians(ca)) AS wx,
         b.sog * cos(radians(cb)) - a.sog * cos(radians(ca)) AS wy
  FROM pairs p
  JOIN (SELECT mmsi, ts, sog, {parse_decimal_sql('cog')} AS ca FROM prepared) a
    ON a.mmsi = p.mmsi_a AND a.ts = p.event_ts
  JOIN (SELECT mmsi, ts, sog, {parse_decimal_sql('cog')} AS cb FROM prepared) b
    ON b.mmsi = p.mmsi_b AND b.ts = p.event_ts
  WHERE ca >= 0 AND ca < 360 AND cb >= 0 AND cb < 360
),
t AS (SELECT *, CASE WHEN wx * wx + wy * wy = 0 THEN 0.0 ELSE -(x * wx + y * wy) / (wx * wx + wy * wy) END AS tt
      FROM m)
SELECT mmsi_a, mmsi_b, event_ts, tt * 60 AS tcpa_min,
       sqrt(pow(x + wx * greatest(tt, 0), 2) + pow(y + wy * greatest(tt, 0), 2)) AS cpa_nm
FROM t"""
