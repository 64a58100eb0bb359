"""Reference SQL fragments (DuckDB dialect) stating what the jobs compute.

Views are named after the tables. Each job module combines these fragments into one
complete statement per job, which the tests run in DuckDB and compare with the Spark
result.
"""

from __future__ import annotations


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in nm, clamped like the Spark expression (NULL stays NULL)."""
    root = (f"sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 3440.065 * asin(CASE WHEN {root} > 1 THEN 1.0 ELSE {root} END))"


RESOLVED_SQL = """
resolved AS (
  SELECT mmsi, report_time AS "timestamp", latitude AS lat, longitude AS lon, sog, cog, ship_type, ship_name,
         nav_status, source_file, 'a' AS layout
  FROM ais_positions
  UNION ALL
  SELECT MMSI, BaseDateTime, LAT, LON, SOG, COG, CAST(NULL AS VARCHAR), VesselName, Status, source_file, 'b'
  FROM ais_positions_alt
)"""

_TS_DMY = r"'^\s*\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\s*$'"
_TS_YMD = r"'^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$'"
_WS = "' \t\n\r\f'"


def parse_ts_sql(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (f"COALESCE("
            f"CASE WHEN regexp_matches({c}, {_TS_DMY}) AND substr({t}, 18, 2) < '60' "
            f"THEN try_strptime({t}, '%d/%m/%Y %H:%M:%S') END, "
            f"CASE WHEN regexp_matches({c}, {_TS_YMD}) AND substr({t}, 18, 2) < '60' "
            f"THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")


def parse_id_sql(c: str) -> str:
    return (rf"CASE WHEN regexp_matches({c}, '^\s*\d+(\.\d+)?\s*$') "
            rf"THEN TRY_CAST(regexp_extract({c}, '\d+') AS BIGINT) END")


def parse_decimal_sql(c: str) -> str:
    return (rf"CASE WHEN regexp_matches({c}, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') "
            f"THEN TRY_CAST(trim({c}, {_WS}) AS DOUBLE) END")


TYPED_SQL = RESOLVED_SQL + f""",
typed AS (
  SELECT {parse_id_sql('mmsi')} AS mmsi, {parse_ts_sql('"timestamp"')} AS ts,
         {parse_decimal_sql('lat')} AS lat, {parse_decimal_sql('lon')} AS lon, {parse_decimal_sql('sog')} AS sog,
         cog, ship_type, ship_name, nav_status, source_file, layout
  FROM resolved
)"""

CLEAN_CONDITION = """mmsi IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon)
    AND mmsi BETWEEN 100000000 AND 999999999
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND (sog IS NULL OR sog BETWEEN 0 AND 50)"""

CLEAN_SQL = TYPED_SQL + f""",
clean AS (
  SELECT * FROM typed WHERE {CLEAN_CONDITION}
)"""

BLOCKLIST_SQL = ("contains(upper(ship_name), 'KBV') OR contains(upper(ship_name), 'RESCUE') "
                 "OR contains(upper(ship_name), 'SAR') OR contains(upper(ship_name), 'PILOT') "
                 "OR contains(upper(ship_name), 'TUG') OR contains(upper(ship_name), 'SPARBANKEN') "
                 "OR contains(upper(ship_name), 'SJÖMANSHUSET') OR contains(upper(ship_name), 'KUSTBEVAKNING')")

PREPARE_ORDER = ("ts, lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, ship_name NULLS LAST, cog NULLS LAST, "
                 "ship_type NULLS LAST, nav_status NULLS LAST, source_file NULLS LAST")


def prepared_sql(centre_lat: str = "55.225", centre_lon: str = "14.245", radius: str = "50",
                 start: str = "TIMESTAMP '2021-12-01 00:00:00'", end: str = "TIMESTAMP '2021-12-31 23:59:59'",
                 source: str = "clean", suffix: str = "") -> str:
    """Stages of preparation as CTEs ``named{suffix}`` … ``prepared{suffix}`` over ``source``."""
    s = suffix
    return f"""
named{s} AS (
  SELECT * FROM {source} WHERE ship_name IS NOT NULL AND NOT ({BLOCKLIST_SQL})
),
in_area{s} AS (
  SELECT * FROM (
    SELECT *, {haversine_sql(centre_lat, centre_lon, 'lat', 'lon')} AS dist_to_centre FROM named{s}
    WHERE ts BETWEEN {start} AND {end})
  WHERE dist_to_centre <= {radius}
),
underway{s} AS (
  SELECT * FROM in_area{s} WHERE sog BETWEEN 5 AND 50
),
stepped{s} AS (
  SELECT *, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon, row_number() OVER w AS p_rn
  FROM underway{s}
  WINDOW w AS (PARTITION BY mmsi ORDER BY {PREPARE_ORDER})
),
no_jumps{s} AS (
  SELECT * EXCLUDE (p_lat, p_lon, p_rn) FROM stepped{s}
  WHERE CASE WHEN p_rn = 1 THEN 0.0 ELSE {haversine_sql('p_lat', 'p_lon', 'lat', 'lon')} END <= 5
),
prepared{s} AS (
  SELECT * EXCLUDE (d_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY {PREPARE_ORDER}) AS d_rn FROM no_jumps{s})
  WHERE d_rn = 1
)"""


PREPARED_SQL = CLEAN_SQL + "," + prepared_sql()


def pairs_sql(source: str = "prepared", name: str = "pairs") -> str:
    return f"""
{name} AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS event_ts, a.lat AS lat_a, a.lon AS lon_a,
         b.lat AS lat_b, b.lon AS lon_b, a.ship_name AS name_a, b.ship_name AS name_b,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm
  FROM {source} a JOIN {source} b
    ON a.ts = b.ts AND a.mmsi < b.mmsi
   AND abs(floor(a.lat / 0.15) - floor(b.lat / 0.15)) <= 1
   AND abs(floor(a.lon / 0.15) - floor(b.lon / 0.15)) <= 1
)"""


PAIRS_SQL = PREPARED_SQL + "," + pairs_sql()

DEDUP_ORDER = ("lat NULLS LAST, lon NULLS LAST, sog NULLS LAST, ship_name NULLS LAST, source_file NULLS LAST, "
               "cog NULLS LAST, ship_type NULLS LAST, nav_status NULLS LAST")

DEDUP_SQL = CLEAN_SQL + f""",
dedup AS (
  SELECT * EXCLUDE (d_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY {DEDUP_ORDER}, layout NULLS LAST) AS d_rn
    FROM clean)
  WHERE d_rn = 1
)"""
