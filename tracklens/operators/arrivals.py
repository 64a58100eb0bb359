"""Forecast how long a vessel under way to a port still needs, from where it is and how it sailed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.geo import haversine_nm
from tracklens.operators.ports import leg_positions

# A vessel at this speed or above is sailing, knots; its pace is the mean of such speeds in the last hour.
SAILING_KN = 2.0
PACE_SPAN_S = 3600
# Voyages that a learnt delay must rest on.
MIN_VOYAGES = 3


def port_centres(ports: DataFrame) -> DataFrame:
    """``to_port, port_lat, port_lon``: the mean of the corners of each port's areas."""
    return ports.select("port_name", F.explode("ring").alias("p")).groupBy(F.col("port_name").alias("to_port")).agg(
        F.avg("p.lat").alias("port_lat"), F.avg("p.lon").alias("port_lon"))


def voyage_states(voyages: DataFrame, positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Each position of a voyage with what is known at its time, and ``actual_s`` until arrival.

    ``left_nm`` is the distance to the port's centre and ``pace`` the vessel's sailing speed within the
    last hour, NULL if it has not sailed. Both depend on nothing after ``ts``.
    """
    rows = leg_positions(voyages.select("mmsi", "to_port", "departure_ts", "arrival_ts"), positions)
    rows = rows.where(F.col("ts") < F.col("arrival_ts")).join(port_centres(ports), on="to_port")
    so_far = Window.partitionBy("mmsi", "departure_ts").orderBy(F.unix_seconds("ts")).rangeBetween(-PACE_SPAN_S, 0)
    return rows.select(
        "mmsi", "ts", "to_port", "departure_ts", (F.unix_seconds("arrival_ts") - F.unix_seconds("ts")).alias("actual_s"),
        haversine_nm("lat", "lon", "port_lat", "port_lon").alias("left_nm"), (F.col("sog") >= SAILING_KN).alias("sailing"),
        F.avg(F.when(F.col("sog") >= SAILING_KN, F.col("sog"))).over(so_far).alias("pace"))


def forecast_arrivals(states: DataFrame) -> DataFrame:
    """Add ``predicted_s``, learnt from the rows whose ``held_out`` is false.

    The forecast is the sailing time at the vessel's own pace, or at the usual pace before it has one,
    plus the usual delay. Both are medians over the training rows, the delay for vessels that sail and
    that lie still, at similar distances. Where fewer than ``MIN_VOYAGES`` voyages tell, no delay is
    added. Without any training row the usual pace is ten knots.
    """
    learn = states.where(~F.col("held_out"))
    usual = learn.agg(F.percentile_approx("pace", 0.5)).first()[0] or 10.0
    direct = F.col("left_nm") / F.coalesce("pace", F.lit(usual)) * 3600.0
    # Distances double from band to band, so there are some ten bands however many rows.
    timed = states.withColumns({"_direct": direct, "_band": F.floor(F.log2(F.col("left_nm") + 1.0))})
    delays = timed.where(~F.col("held_out")).groupBy("sailing", "_band").agg(
        F.percentile_approx(F.col("actual_s") - F.col("_direct"), 0.5).alias("_delay"),
        F.count_distinct("mmsi", "departure_ts").alias("_voyages")).where(F.col("_voyages") >= MIN_VOYAGES)
    expected = F.greatest(F.col("_direct") + F.coalesce("_delay", F.lit(0.0)), F.lit(0.0))
    return timed.join(delays, on=["sailing", "_band"], how="left").withColumn("predicted_s", expected).select(
        *states.columns, "predicted_s")
