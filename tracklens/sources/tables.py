"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw feed of layout A, raw feed of layout B, curated history and areas of interest; typed reports of coast
# receivers; polygons of ports and their anchorages.
FEED_A = "ais_positions"
FEED_B = "ais_positions_alt"
HISTORY = "ping_history"
AREAS = "watch_areas"
COASTAL = "coastal_positions"
PORTS = "port_areas"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet keeps column pruning and pushdown."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both raw feeds, every column text, as delivered."""
    return read_table(spark, data_dir, FEED_A), read_table(spark, data_dir, FEED_B)
