"""Ingestion jobs over a folder of tables: typing, validity rules, quarantine and loads.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write tables take
an output folder, defaulting to a fresh folder under the session's checkpoint folder.
Constants ending in ``_SQL`` state the same results in DuckDB SQL over views named after
the tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.timeutil import utc_date
from tracklens.operators import quality
from tracklens.plans.pipeline import clean_pings as clean_feeds
from tracklens.plans.pipeline import typed_feeds
from tracklens.plans.sqlparts import CLEAN_CONDITION, CLEAN_SQL, RESOLVED_SQL, TYPED_SQL, parse_decimal_sql, \
    parse_id_sql, parse_ts_sql
from tracklens.sources.feeds import csv_scan, stack_feeds
from tracklens.sources.tables import read_feeds

LAYOUTS = ("a", "b")


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    a, b = read_feeds(spark, data_dir)
    return {"a": a, "b": b}


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the session's checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set a checkpoint folder (spark.checkpoint.dir) or pass an output folder")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds stacked onto the nine canonical text columns, plus ``source_file`` and ``layout``."""
    return stack_feeds(feeds(spark, data_dir))


RESOLVE_COLUMNS_SQL = "WITH " + RESOLVED_SQL + "\nSELECT * FROM resolved"


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved rows with id, position and speed converted; bad text is NULL."""
    return quality.cast_columns(resolve_columns(spark, data_dir))


CAST_COLUMNS_SQL = "WITH " + RESOLVED_SQL + f"""
SELECT {parse_id_sql('mmsi')} AS mmsi, "timestamp", {parse_decimal_sql('lat')} AS lat,
       {parse_decimal_sql('lon')} AS lon, {parse_decimal_sql('sog')} AS sog, cog, ship_type, ship_name, nav_status,
       source_file, layout
FROM resolved"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-time text and its parsed UTC instant for every row of both feeds."""
    return quality.parse_timestamps(resolve_columns(spark, data_dir)).select(
        "source_file", "layout", "timestamp", "ts")


PARSE_TIMESTAMPS_SQL = "WITH " + RESOLVED_SQL + f"""
SELECT source_file, layout, "timestamp", {parse_ts_sql('"timestamp"')} AS ts FROM resolved"""


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_feeds(feeds(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that have an id, a time and a position."""
    return quality.drop_incomplete(typed_rows(spark, data_dir))


DROP_INCOMPLETE_SQL = "WITH " + TYPED_SQL + """
SELECT * FROM typed
WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT isnan(lat) AND NOT isnan(lon)"""


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with a nine-digit vessel id."""
    return quality.valid_ids(typed_rows(spark, data_dir))


VALID_IDS_SQL = "WITH " + TYPED_SQL + "\nSELECT * FROM typed WHERE mmsi BETWEEN 100000000 AND 999999999"


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose position lies on the globe."""
    return quality.valid_coordinates(typed_rows(spark, data_dir))


VALID_COORDINATES_SQL = "WITH " + TYPED_SQL + \
    "\nSELECT * FROM typed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"


def plausible_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose speed is missing or at most 50 knots."""
    return quality.plausible_speed(typed_rows(spark, data_dir))


PLAUSIBLE_SPEED_SQL = "WITH " + TYPED_SQL + "\nSELECT * FROM typed WHERE sog IS NULL OR sog BETWEEN 0 AND 50"


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, valid reports of both feeds (repeats kept), read from the feed tables."""
    return clean_feeds(feeds(spark, data_dir))


def clean_pings_from_text(spark: SparkSession, folder_a: str, folder_b: str) -> DataFrame:
    """Typed, valid reports of both feeds read from folders of header text files.

    Each layout is scanned and resolved on its own before the feeds are stacked.
    """
    return clean_feeds({"a": csv_scan(spark, folder_a), "b": csv_scan(spark, folder_b)})


CLEAN_PINGS_SQL = "WITH " + CLEAN_SQL + """
SELECT mmsi, ts, lat, lon, sog, cog, ship_type, ship_name, nav_status, source_file FROM clean"""


def rejects(feed_map: dict[str, DataFrame]) -> DataFrame:
    """Every raw row that cleaning drops, with its raw text and the first rule it fails."""
    resolved = stack_feeds(feed_map)
    parsed = quality.parse_timestamps(quality.cast_columns(resolved.select(
        "*", F.col("mmsi").alias("raw_mmsi"), F.col("timestamp").alias("raw_time"), F.col("lat").alias("raw_lat"),
        F.col("lon").alias("raw_lon"), F.col("sog").alias("raw_sog"))))
    return parsed.select("layout", "source_file", "raw_mmsi", "raw_time", "raw_lat", "raw_lon", "raw_sog",
                         quality.reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both feeds that cleaning rejects, each with the first failing rule."""
    return rejects(feeds(spark, data_dir))


QUARANTINE_REJECTS_SQL = "WITH " + RESOLVED_SQL + f""",
t AS (
  SELECT layout, source_file, mmsi AS raw_mmsi, "timestamp" AS raw_time, lat AS raw_lat, lon AS raw_lon,
         sog AS raw_sog, {parse_id_sql('mmsi')} AS mmsi, {parse_ts_sql('"timestamp"')} AS ts,
         {parse_decimal_sql('lat')} AS lat, {parse_decimal_sql('lon')} AS lon, {parse_decimal_sql('sog')} AS sog
  FROM resolved
)
SELECT layout, source_file, raw_mmsi, raw_time, raw_lat, raw_lon, raw_sog,
  CASE WHEN mmsi IS NULL OR ts IS NULL OR lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'incomplete'
       WHEN NOT mmsi BETWEEN 100000000 AND 999999999 THEN 'invalid_id'
       WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'invalid_position'
       ELSE 'implausible_speed' END AS reason
FROM t
WHERE NOT COALESCE(({CLEAN_CONDITION}), FALSE)"""


def ingest(feed_map: dict[str, DataFrame], out_dir: str) -> tuple[str, str]:
    """Load feeds into a typed table partitioned by ``report_date`` plus a quarantine table.

    Every input row lands in exactly one of the two. The raw text is parsed once: the
    typed rows with their verdict are persisted and written twice. Reruns replace both
    outputs. Returns the two table paths.
    """
    resolved = stack_feeds(feed_map)
    raw = ("raw_mmsi", "raw_time", "raw_lat", "raw_lon", "raw_sog")
    parsed = quality.parse_timestamps(quality.cast_columns(resolved.select(
        "*", *[F.col(src).alias(dst) for src, dst in zip(("mmsi", "timestamp", "lat", "lon", "sog"), raw)])))
    verdict = parsed.withColumn("reason", quality.reject_reason()).persist(StorageLevel.MEMORY_AND_DISK)
    typed_path = os.path.join(out_dir, "reports")
    quarantine_path = os.path.join(out_dir, "quarantine")
    try:
        kept = verdict.where(F.col("reason").isNull()).select(
            *quality.TYPED_COLUMNS, "layout", utc_date("ts").alias("report_date"))
        (kept.hint("rebalance", "report_date").write.mode("overwrite").partitionBy("report_date")
         .parquet(typed_path))
        (verdict.where(F.col("reason").isNotNull())
         .select("layout", "source_file", *raw, "reason").write.mode("overwrite").parquet(quarantine_path))
    finally:
        verdict.unpersist()
    return typed_path, quarantine_path


def ingest_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the load and return the typed table as written."""
    out_dir = out_dir or work_dir(spark, "ingest")
    typed_path, _ = ingest(feeds(spark, data_dir), out_dir)
    return spark.read.parquet(typed_path).select(*quality.TYPED_COLUMNS, "layout", "report_date")


INGEST_FEEDS_SQL = "WITH " + CLEAN_SQL + """
SELECT mmsi, ts, lat, lon, sog, cog, ship_type, ship_name, nav_status, source_file, layout,
       CAST(ts AS DATE) AS report_date
FROM clean"""
