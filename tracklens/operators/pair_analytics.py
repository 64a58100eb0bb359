"""Analytics over same-second vessel pairs: per-pair minima, daily winners, episodes,
encounter maps, nearest neighbours, predicted closest approach and encounter graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.geo import DEFAULT_CELL_DEG, grid_cell
from tracklens.functions.text import parse_decimal
from tracklens.functions.timeutil import utc_date
from tracklens.operators.encounters import PAIR_COLUMNS, PAIR_ORDER


def _order_key():
    return F.struct(*[F.col(c) for c in PAIR_ORDER])


def pair_closest_approach(pairs: DataFrame) -> DataFrame:
    """Per vessel pair: smallest distance, its earliest time, row count and time span.

    A partial aggregation per task shrinks the pairs before the shuffle.
    """
    return pairs.groupBy("mmsi_a", "mmsi_b").agg(
        F.min("distance_nm").alias("min_distance_nm"),
        F.min_by("event_ts", F.struct("distance_nm", "event_ts")).alias("at_ts"),
        F.count(F.lit(1)).alias("pair_rows"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def daily_closest_encounter(pairs: DataFrame) -> DataFrame:
    """The closest pair of each UTC day, ties by ``event_ts``, ``mmsi_a``, ``mmsi_b``.

    ``min_by`` over a struct key is an aggregate with a map-side partial step, so each
    day's winner is found without ever holding a day's pairs in one task.
    """
    best = pairs.groupBy(utc_date("event_ts").alias("day")).agg(
        F.min_by(F.struct(*PAIR_COLUMNS), _order_key()).alias("_best"))
    return best.select("day", *[F.col(f"_best.{c}").alias(c) for c in PAIR_COLUMNS])


def closest_per_group(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    """The closest pair per group, ties by ``event_ts``, ``mmsi_a``, ``mmsi_b``."""
    best = pairs.groupBy(*group_cols).agg(F.min_by(F.struct(*PAIR_COLUMNS), _order_key()).alias("_best"))
    return best.select(*group_cols, *[F.col(f"_best.{c}").alias(c) for c in PAIR_COLUMNS])


def encounter_episodes(pairs: DataFrame, max_distance_nm: float = 0.5, max_gap_s: int = 600) -> DataFrame:
    """Group each pair's close approaches into episodes split by gaps longer than ``max_gap_s``.

    A pair contributes at most one row per second, so one pair's window is bounded by the
    length of the period, not by the size of the data.
    """
    close = pairs.where(F.col("distance_nm") <= max_distance_nm)
    w = Window.partitionBy("mmsi_a", "mmsi_b").orderBy("event_ts")
    gap = F.unix_seconds("event_ts") - F.unix_seconds(F.lag("event_ts").over(w))
    marked = close.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_s), 1).otherwise(0))
    numbered = marked.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("mmsi_a", "mmsi_b", "_ep").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.min("distance_nm").alias("min_distance_nm"),
        F.min_by("event_ts", F.struct("distance_nm", "event_ts")).alias("min_at"),
    ).drop("_ep")


def encounter_rate_by_cell(pairs: DataFrame, max_distance_nm: float = 0.5,
                           cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Close pairs per grid cell of vessel A and UTC day: pair rows and distinct vessel pairs."""
    close = pairs.where(F.col("distance_nm") <= max_distance_nm)
    return close.groupBy(
        grid_cell("lat_a", cell_deg).alias("cell_lat"), grid_cell("lon_a", cell_deg).alias("cell_lon"),
        utc_date("event_ts").alias("day"),
    ).agg(F.count(F.lit(1)).alias("pair_rows"),
          F.count_distinct("mmsi_a", "mmsi_b").alias("vessel_pairs"))


def nearest_vessel(pings: DataFrame, pairs: DataFrame) -> DataFrame:
    """For every report, the nearest other vessel among its same-second grid candidates.

    Each pair is seen from both sides, the nearest is picked per ``(mmsi, ts)`` by an
    aggregate (ties to the smaller id), and reports without candidates get NULLs.
    """
    both = pairs.select(F.col("mmsi_a").alias("mmsi"), F.col("event_ts").alias("ts"),
                        F.col("mmsi_b").alias("other"), "distance_nm").unionByName(
        pairs.select(F.col("mmsi_b").alias("mmsi"), F.col("event_ts").alias("ts"),
                     F.col("mmsi_a").alias("other"), "distance_nm"))
    best = both.groupBy("mmsi", "ts").agg(
        F.min_by(F.struct("distance_nm", "other"), F.struct("distance_nm", "other")).alias("_b"))
    return pings.select("mmsi", "ts").join(best, on=["mmsi", "ts"], how="left").select(
        "mmsi", "ts", F.col("_b.other").alias("nearest_mmsi"), F.col("_b.distance_nm").alias("nearest_nm"))


def cpa_tcpa(pairs_with_motion: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Closest point of approach and time to it, from both vessels' speed and course.

    Expects ``sog_a``, ``sog_b`` (knots) and ``cog_a``, ``cog_b`` (course text). Pairs
    whose course is not a number in [0, 360) are omitted. Works on a local plane in nm.
    ``keep`` names further columns to pass through.
    """
    ca = parse_decimal("cog_a")
    cb = parse_decimal("cog_b")
    p = pairs_with_motion.withColumns({"_ca": ca, "_cb": cb}).where(
        F.col("_ca").between(0.0, 360.0) & (F.col("_ca") < 360.0)
        & F.col("_cb").between(0.0, 360.0) & (F.col("_cb") < 360.0))
    x = (F.col("lon_b") - F.col("lon_a")) * 60.0 * F.cos(F.radians("lat_a"))
    y = (F.col("lat_b") - F.col("lat_a")) * 60.0
    wx = F.col("sog_b") * F.sin(F.radians("_cb")) - F.col("sog_a") * F.sin(F.radians("_ca"))
    wy = F.col("sog_b") * F.cos(F.radians("_cb")) - F.col("sog_a") * F.cos(F.radians("_ca"))
    q = p.select("mmsi_a", "mmsi_b", "event_ts", *keep, x.alias("_x"), y.alias("_y"), wx.alias("_wx"), wy.alias("_wy"))
    w2 = F.col("_wx") * F.col("_wx") + F.col("_wy") * F.col("_wy")
    t = F.when(w2 == 0.0, F.lit(0.0)).otherwise(-(F.col("_x") * F.col("_wx") + F.col("_y") * F.col("_wy")) / w2)
    q = q.withColumn("_t", t)
    tp = F.greatest(F.col("_t"), F.lit(0.0))
    cpa = F.sqrt(F.pow(F.col("_x") + F.col("_wx") * tp, 2) + F.pow(F.col("_y") + F.col("_wy") * tp, 2))
    return q.select("mmsi_a", "mmsi_b", "event_ts", *keep, (F.col("_t") * 60.0).alias("tcpa_min"), cpa.alias("cpa_nm"))
