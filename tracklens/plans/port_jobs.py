"""Port jobs over a folder of tables: calls, voyages between ports and waits at anchor.

The positions of all sources are brought together once per job and checkpointed, since stays,
voyages and later positions all read them. Constants ending in ``_SQL`` state the same results in
DuckDB SQL, where every position is tested against every edge of every polygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators import arrivals, ports
from tracklens.plans.pipeline import checkpointed
from tracklens.plans.sqlparts import DEDUP_SQL, haversine_sql
from tracklens.plans.traffic_jobs import deduped
from tracklens.sources.tables import COASTAL, PORTS, read_table


def all_positions(feed: DataFrame, coastal: DataFrame) -> DataFrame:
    """``mmsi, ts, lat, lon, sog``: one position with a speed per vessel and second.

    ``feed`` is unique on both and wins; else the coastal report with the smallest ``report_id`` counts.
    """
    place = F.struct("lat", "lon", "sog")
    both = feed.where(F.col("sog").isNotNull()).select("mmsi", "ts", place.alias("_p"), F.lit(None).cast("bigint").alias("_id"))
    both = both.unionByName(coastal.where(F.col("sog").isNotNull()).select("mmsi", "ts", place.alias("_p"), F.col("report_id").alias("_id")))
    # A NULL id sorts first, so the feed's report is the smallest.
    return both.groupBy("mmsi", "ts").agg(F.min_by("_p", F.struct("_id")).alias("_p")).select("mmsi", "ts", "_p.*")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(all_positions(deduped(spark, data_dir), read_table(spark, data_dir, COASTAL)))


def areas(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, PORTS).where(F.col("kind") == kind)


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay of a vessel in a port in which it lay still for ten minutes or more."""
    track = positions(spark, data_dir)
    return ports.with_departed(ports.area_stays(track, areas(spark, data_dir, "port")), track)


def port_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages between consecutive port calls: duration, distance sailed and longest silence."""
    track = positions(spark, data_dir)
    found = ports.voyages(ports.area_stays(track, areas(spark, data_dir, "port")), track)
    return found.select("mmsi", "from_port", "to_port", "departure_ts", "arrival_ts", "duration_s", "distance_nm", "longest_gap_s")


def port_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each vessel waited in a port's anchorage before each of its calls there."""
    track = positions(spark, data_dir)
    return ports.waits_before_calls(ports.area_stays(track, areas(spark, data_dir, "port")),
                                    ports.area_stays(track, areas(spark, data_dir, "anchorage")))


def arrival_time_forecast(spark: SparkSession, data_dir: str, max_gap_s: int = 3600) -> DataFrame:
    """Seconds until arrival, forecast at every position of each voyage without a long silence.

    Vessels whose id ends in 0 or 1 are held out of learning.
    """
    track, harbours = positions(spark, data_dir), areas(spark, data_dir, "port")
    found = ports.voyages(ports.area_stays(track, harbours), track).where(F.col("longest_gap_s") <= max_gap_s)
    states = arrivals.voyage_states(found, track, harbours).withColumn("held_out", F.col("mmsi") % 10 <= 1)
    return arrivals.forecast_arrivals(checkpointed(states)).select("mmsi", "ts", "to_port", "actual_s", "predicted_s", "held_out")


POSITIONS_SQL = DEDUP_SQL + """,
positions AS (
  SELECT mmsi, ts, lat, lon, sog FROM (
    SELECT mmsi, ts, lat, lon, sog, 0 AS rank, 0 AS report_id FROM dedup WHERE sog IS NOT NULL
    UNION ALL
    SELECT mmsi, ts::TIMESTAMP, lat, lon, sog, 1, report_id FROM coastal_positions WHERE sog IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY rank, report_id) = 1
)"""

STAYS_SQL = POSITIONS_SQL + """,
edges AS (
  SELECT area_id, ring[i].lat AS y1, ring[i].lon AS x1, ring[i % len(ring) + 1].lat AS y2, ring[i % len(ring) + 1].lon AS x2
  FROM (SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM port_areas)
),
tested AS (
  SELECT p.mmsi, p.ts, p.sog, e.area_id,
         (x2 - x1) * (p.lat - y1) - (p.lon - x1) * (y2 - y1) AS side,
         p.lat BETWEEN least(y1, y2) AND greatest(y1, y2) AND p.lon BETWEEN least(x1, x2) AND greatest(x1, x2) AS in_box,
         y1 <= p.lat AND y2 > p.lat AS up, y2 <= p.lat AND y1 > p.lat AS down
  FROM positions p CROSS JOIN edges e
),
inside AS (
  SELECT mmsi, ts, any_value(sog) AS sog, area_id FROM tested GROUP BY mmsi, ts, area_id
  HAVING bool_or(side = 0 AND in_box) OR count(*) FILTER (WHERE (up AND side > 0) OR (down AND side < 0)) % 2 = 1
),
stepped AS (
  SELECT *, epoch(ts) - epoch(lag(ts) OVER w) AS gap, lag(sog) OVER w AS last_sog
  FROM inside WINDOW w AS (PARTITION BY area_id, mmsi ORDER BY ts)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 3600) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS stay FROM stepped
),
stays AS (
  SELECT area_id, mmsi, min(ts) AS entry_ts, min(ts) FILTER (WHERE sog < 0.5) AS berth_ts, max(ts) AS departure_ts,
         CAST(sum(CASE WHEN gap <= 3600 AND sog < 0.5 AND last_sog < 0.5 THEN gap ELSE 0 END) AS BIGINT) AS berth_s
  FROM numbered GROUP BY area_id, mmsi, stay
),
calls AS (
  SELECT s.*, a.port_name, a.kind FROM stays s JOIN port_areas a USING (area_id) WHERE berth_s >= 600
)"""

PORT_CALLS_SQL = "WITH " + STAYS_SQL + """
SELECT area_id, port_name, mmsi, entry_ts, berth_ts, departure_ts, berth_s,
       departure_ts < (SELECT max(ts) FROM positions p WHERE p.mmsi = calls.mmsi) AS departed
FROM calls WHERE kind = 'port'"""

VOYAGES_SQL = STAYS_SQL + f""",
legs AS (
  SELECT * FROM (
    SELECT mmsi, lag(port_name) OVER w AS from_port, port_name AS to_port, lag(departure_ts) OVER w AS departure_ts,
           entry_ts AS arrival_ts
    FROM calls WHERE kind = 'port' WINDOW w AS (PARTITION BY mmsi ORDER BY entry_ts, area_id))
  WHERE arrival_ts > departure_ts
),
track AS (
  SELECT l.*, p.ts, epoch(ts) - epoch(lag(ts) OVER w) AS gap,
         {haversine_sql('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} AS step
  FROM legs l JOIN positions p ON p.mmsi = l.mmsi AND p.ts BETWEEN l.departure_ts AND l.arrival_ts
  WINDOW w AS (PARTITION BY l.mmsi, l.departure_ts ORDER BY p.ts)
),
voyages AS (
  SELECT mmsi, from_port, to_port, departure_ts, arrival_ts,
         CAST(epoch(arrival_ts) - epoch(departure_ts) AS BIGINT) AS duration_s,
         coalesce(sum(step) FILTER (WHERE step / (gap / 3600) <= 50), 0.0) AS distance_nm,
         CAST(max(gap) AS BIGINT) AS longest_gap_s
  FROM track GROUP BY ALL
)"""

PORT_VOYAGES_SQL = "WITH " + VOYAGES_SQL + "\nSELECT * FROM voyages"

PORT_WAITING_TIMES_SQL = "WITH " + STAYS_SQL + """,
ordered AS (
  SELECT *, lag(departure_ts) OVER (PARTITION BY mmsi ORDER BY entry_ts, area_id) AS left_ts FROM calls WHERE kind = 'port'
)
SELECT c.area_id, c.port_name, c.mmsi, c.entry_ts, count(s.entry_ts) AS waits,
       CAST(coalesce(sum(s.berth_s), 0) AS BIGINT) AS wait_s, min(s.entry_ts) AS anchored_ts
FROM ordered c LEFT JOIN calls s
  ON s.kind = 'anchorage' AND s.mmsi = c.mmsi AND s.port_name = c.port_name AND s.departure_ts < c.entry_ts
 AND (c.left_ts IS NULL OR s.entry_ts > c.left_ts)
GROUP BY ALL"""
