"""Collision and early-warning jobs over a folder of tables, with the same results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklens.operators import encounters, motion, risk
from tracklens.plans import pipeline
from tracklens.plans.encounter_jobs import prepared
from tracklens.plans.ingest_jobs import feeds
from tracklens.plans.sqlparts import DEDUP_SQL, PREPARED_SQL, haversine_sql, pairs_sql, parse_decimal_sql, prepared_sql


def collision_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approaches of moving vessels to within 0.1 nm, with what both did afterwards.

    The clean reports are checkpointed: the search for pairs and the speeds around them both read them.
    """
    clean = pipeline.checkpointed(pipeline.clean_pings(feeds(spark, data_dir)))
    pairs = encounters.proximity_pairs(pipeline.checkpointed(pipeline.prepare_pings(clean)))
    events = pipeline.checkpointed(risk.approaches(pairs))
    return risk.verify_collisions(events, motion.dedup_pings(clean))


def cpa_tcpa_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings of vessel pairs that will come within 0.1 nm of each other in the next ten minutes."""
    return risk.approach_alerts(prepared(spark, data_dir))


COLLISION_VERIFICATION_SQL = "WITH " + DEDUP_SQL + "," + prepared_sql() + "," + pairs_sql() + """,
close AS (
  SELECT mmsi_a, mmsi_b, event_ts, distance_nm, epoch(event_ts) - epoch(lag(event_ts) OVER w) AS gap
  FROM pairs WHERE distance_nm <= 0.1 WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 600) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts) AS approach FROM close
),
events AS (
  SELECT mmsi_a, mmsi_b, event_ts, distance_nm FROM numbered
  QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, approach ORDER BY distance_nm, event_ts) = 1
),
spans AS (
  SELECT e.mmsi_a, e.mmsi_b, e.event_ts, d.mmsi,
         avg(sog) FILTER (WHERE d.ts < e.event_ts) AS before, avg(sog) FILTER (WHERE d.ts > e.event_ts) AS after,
         count(*) FILTER (WHERE d.ts > e.event_ts) AS heard
  FROM events e JOIN dedup d ON d.mmsi IN (e.mmsi_a, e.mmsi_b)
   AND d.ts BETWEEN e.event_ts - INTERVAL 10 MINUTES AND e.event_ts + INTERVAL 10 MINUTES
  GROUP BY ALL
)
SELECT e.*, a.before AS before_a, a.after AS after_a, b.before AS before_b, b.after AS after_b,
       a.heard = 0 AS silent_a, b.heard = 0 AS silent_b,
       a.heard = 0 OR b.heard = 0 OR coalesce(a.after < a.before / 2, FALSE) OR coalesce(b.after < b.before / 2, FALSE) AS suspected
FROM events e JOIN spans a ON (a.mmsi_a, a.mmsi_b, a.event_ts, a.mmsi) = (e.mmsi_a, e.mmsi_b, e.event_ts, e.mmsi_a)
JOIN spans b ON (b.mmsi_a, b.mmsi_b, b.event_ts, b.mmsi) = (e.mmsi_a, e.mmsi_b, e.event_ts, e.mmsi_b)"""

CPA_TCPA_ALERTS_SQL = "WITH " + PREPARED_SQL + f""",
sailing AS (
  SELECT mmsi, ts, lat, lon, sog, {parse_decimal_sql('cog')} AS course FROM prepared
),
moves AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS event_ts, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm,
         (b.lon - a.lon) * 60 * cos(radians(a.lat)) AS x, (b.lat - a.lat) * 60 AS y,
         b.sog * sin(radians(b.course)) - a.sog * sin(radians(a.course)) AS wx,
         b.sog * cos(radians(b.course)) - a.sog * cos(radians(a.course)) AS wy
  FROM sailing a JOIN sailing b ON a.ts = b.ts AND a.mmsi < b.mmsi
  WHERE a.course >= 0 AND a.course < 360 AND b.course >= 0 AND b.course < 360
),
timed AS (SELECT *, CASE WHEN wx * wx + wy * wy = 0 THEN 0.0 ELSE -(x * wx + y * wy) / (wx * wx + wy * wy) END AS t FROM moves),
risky AS (
  SELECT mmsi_a, mmsi_b, event_ts, distance_nm, t * 60 AS tcpa_min, sqrt(pow(x + wx * t, 2) + pow(y + wy * t, 2)) AS cpa_nm
  FROM timed WHERE t * 60 BETWEEN 0 AND 10 AND sqrt(pow(x + wx * t, 2) + pow(y + wy * t, 2)) <= 0.1
),
paused AS (
  SELECT *, epoch(event_ts) - epoch(lag(event_ts) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts)) AS gap FROM risky
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 600) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts) AS alert FROM paused
)
SELECT mmsi_a, mmsi_b, min(event_ts) AS alert_ts, max(event_ts) AS last_ts, arg_min(distance_nm, event_ts) AS distance_nm,
       arg_min(tcpa_min, event_ts) AS tcpa_min, arg_min(cpa_nm, event_ts) AS cpa_nm
FROM numbered GROUP BY mmsi_a, mmsi_b, alert"""
