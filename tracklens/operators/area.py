"""Restrictions by time and by great-circle area of interest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.geo import flat_box_predicate, haversine_nm, safe_box_predicate
from tracklens.functions.timeutil import utc_date, utc_literal

# Default area of interest: centre (degrees), radius (nm) and closed UTC time range.
DEFAULT_CENTRE = (55.225, 14.245)
DEFAULT_RADIUS_NM = 50.0
DEFAULT_START = "2021-12-01 00:00:00"
DEFAULT_END = "2021-12-31 23:59:59"


def _bound(value: str | Column) -> Column:
    return utc_literal(value) if isinstance(value, str) else value


def time_range(df: DataFrame, start: str | Column = DEFAULT_START, end: str | Column = DEFAULT_END,
               ts_col: str = "ts") -> DataFrame:
    """Keep ``start ≤ ts ≤ end``; text bounds are UTC ``yyyy-MM-dd HH:mm:ss``."""
    return df.where(F.col(ts_col).between(_bound(start), _bound(end)))


def bounding_box_filter(df: DataFrame, centre: tuple[float, float] = DEFAULT_CENTRE,
                        radius_nm: float = DEFAULT_RADIUS_NM) -> DataFrame:
    """Keep reports in the flat box ``lat ± r/60``, ``lon ± r/(60·cos lat)``; no wrap at ±180°."""
    return df.where(flat_box_predicate("lat", "lon", centre[0], centre[1], radius_nm))


def radius_filter(df: DataFrame, centre: tuple[float, float] = DEFAULT_CENTRE,
                  radius_nm: float = DEFAULT_RADIUS_NM, out_col: str = "dist_to_centre") -> DataFrame:
    """Keep reports within ``radius_nm`` of ``centre`` and add their great-circle distance.

    A literal box that always contains the disc is tested first, so most rows are dropped
    by two range comparisons before any trigonometry; it never changes the result.
    """
    prefilter = safe_box_predicate("lat", "lon", centre[0], centre[1], radius_nm)
    dist = haversine_nm(F.lit(float(centre[0])), F.lit(float(centre[1])), F.col("lat"), F.col("lon"))
    return df.where(prefilter).withColumn(out_col, dist).where(F.col(out_col) <= radius_nm)


def during_areas(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Reports with each area whose closed range ``start_ts`` to ``end_ts`` holds their time.

    Reports and areas meet on the UTC day, so the join has a key however many areas there are.
    """
    days = areas.withColumn("_day", F.explode(F.sequence(utc_date("start_ts"), utc_date("end_ts"))))
    return (reports.withColumn("_day", utc_date("ts")).join(days, on="_day")
            .where(F.col("ts").between(F.col("start_ts"), F.col("end_ts"))).drop("_day"))
