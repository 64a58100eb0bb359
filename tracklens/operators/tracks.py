"""Tracks around events and per-vessel ordered tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.operators.motion import DEFAULT_BUCKET_SECONDS, report_order, with_previous

# Half-width of the track window around an event, seconds.
DEFAULT_HALF_WINDOW_S = 600

EVENT_KEY = ("mmsi_a", "mmsi_b", "event_ts")


def event_roles(events: DataFrame) -> DataFrame:
    """One row per event and role: ``'a'`` for ``mmsi_a`` and ``'b'`` for ``mmsi_b``."""
    roles = F.array(
        F.struct(F.lit("a").alias("role"), F.col("mmsi_a").alias("mmsi"), F.col("name_a").alias("name")),
        F.struct(F.lit("b").alias("role"), F.col("mmsi_b").alias("mmsi"), F.col("name_b").alias("name")),
    )
    return events.select(*EVENT_KEY, F.inline(roles))


def event_tracks(events: DataFrame, pings: DataFrame, half_window_s: int = DEFAULT_HALF_WINDOW_S,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each event vessel's reports with ``event_ts − w ≤ ts ≤ event_ts + w``, bounds in whole seconds.

    The interval join matches on vessel id and time bucket, so even the busiest vessel's
    reports spread over many tasks; each event role is repeated for the few buckets its
    window touches. ``seq`` is the 1-based position by ``ts`` within event and role.
    """
    roles = event_roles(events).select(
        *EVENT_KEY, "role", "mmsi",
        F.timestamp_seconds(F.unix_seconds("event_ts") - half_window_s).alias("_lo"),
        F.timestamp_seconds(F.unix_seconds("event_ts") + half_window_s).alias("_hi"),
    )
    roles = roles.withColumn("_b", F.explode(F.sequence(
        F.floor(F.unix_seconds("_lo") / bucket_seconds), F.floor(F.unix_seconds("_hi") / bucket_seconds))))
    p = pings.select(F.col("mmsi").alias("_m"), "ts", "lat", "lon",
                     F.floor(F.unix_seconds("ts") / bucket_seconds).alias("_pb"))
    cond = (roles.mmsi == p._m) & (roles._b == p._pb) & p.ts.between(roles._lo, roles._hi)
    joined = roles.join(p, cond, "inner")
    w = Window.partitionBy(*EVENT_KEY, "role").orderBy("ts")
    return joined.select(*EVENT_KEY, "role", "mmsi", "ts", "lat", "lon",
                         F.row_number().over(w).alias("seq"))


def track_polylines(tracks: DataFrame, events: DataFrame) -> DataFrame:
    """One ordered ``(lat, lon)`` list per event and role, with a display label.

    The label is ``'<name> (MMSI <id>)'`` with ``'Vessel A'`` / ``'Vessel B'`` standing in
    for a NULL or empty name. Each group is one vessel's reports in one event window,
    so its size is bounded by the window, not by the data.
    """
    names = event_roles(events).select(*EVENT_KEY, "role", F.col("name").alias("_name"))
    grouped = tracks.groupBy(*EVENT_KEY, "role", "mmsi").agg(
        F.array_sort(F.collect_list(F.struct("ts", "lat", "lon"))).alias("_pts"))
    default = F.when(F.col("role") == "a", F.lit("Vessel A")).otherwise(F.lit("Vessel B"))
    label_name = F.coalesce(F.when(F.col("_name") != "", F.col("_name")), default)
    return grouped.join(names, on=[*EVENT_KEY, "role"], how="left").select(
        *EVENT_KEY, "role", "mmsi",
        F.concat(label_name, F.lit(" (MMSI "), F.col("mmsi").cast("string"), F.lit(")")).alias("label"),
        F.transform("_pts", lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).alias("points"),
        F.size("_pts").alias("n_points"),
    )


def track_endpoints(tracks: DataFrame) -> DataFrame:
    """First and last position of each event track."""
    return tracks.groupBy(*EVENT_KEY, "role", "mmsi").agg(
        F.min("ts").alias("start_ts"),
        F.min_by("lat", "ts").alias("start_lat"),
        F.min_by("lon", "ts").alias("start_lon"),
        F.max("ts").alias("end_ts"),
        F.max_by("lat", "ts").alias("end_lat"),
        F.max_by("lon", "ts").alias("end_lon"),
    )


def ordered_tracks(pings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every vessel's reports projected to ``mmsi, ts, lat, lon`` with ``seq``, the 1-based rank of ``ts``.

    The rank is computed per (vessel, time bucket) and offset by the counts of the
    vessel's earlier buckets, so a busy vessel is spread over many tasks.
    """
    p = pings.select("mmsi", "ts", "lat", "lon")
    return with_previous(p, ["mmsi"], report_order(("ts",), ("lat", "lon")), [], with_seq=True,
                         bucket_seconds=bucket_seconds).select("mmsi", "ts", "lat", "lon", "seq")
