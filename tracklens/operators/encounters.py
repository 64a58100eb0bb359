"""Same-second proximity search between vessels, ranking and event summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.geo import DEFAULT_CELL_DEG, EARTH_RADIUS_NM, METRES_PER_NM, grid_cell, haversine_nm

PAIR_COLUMNS = ("mmsi_a", "mmsi_b", "event_ts", "lat_a", "lon_a", "lat_b", "lon_b", "name_a", "name_b",
                "distance_nm")
PAIR_ORDER = ("distance_nm", "event_ts", "mmsi_a", "mmsi_b")


def _offsets():
    return F.array(F.lit(-1), F.lit(0), F.lit(1))


def grid_cells(df: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Add ``cell_lat`` and ``cell_lon``: the report's cell on a regular degree grid."""
    return df.withColumns({"cell_lat": grid_cell("lat", cell_deg), "cell_lon": grid_cell("lon", cell_deg)})


def proximity_pairs(pings: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, name_col: str = "ship_name",
                    carry: tuple[str, ...] = (), group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every pair of vessels reporting at the same second from neighbouring grid cells.

    Two reports pair up when their ``ts`` are equal, ``mmsi_a < mmsi_b`` and both cell
    indices differ by at most one. The 3×3 neighbourhood is turned into an exact
    equi-join: side A emits its row once per longitude offset and side B once per
    latitude offset, so a neighbouring pair meets on exactly one key
    ``(ts, cell_lat_b + di, cell_lon_a + dj)`` and no pair outside the neighbourhood is
    ever compared. Each side is shuffled three times its size, and the work per key is
    bounded by how many vessels share one second and one cell. ``carry`` columns are
    passed through as ``<c>_a`` and ``<c>_b``. ``group_cols`` (such as an area id) must
    also match and lead the output.
    """
    name = F.col(name_col) if name_col in pings.columns else F.lit(None).cast("string")
    base = pings.select(*group_cols, "mmsi", "ts", "lat", "lon", name.alias("_name"), *carry,
                        grid_cell("lat", cell_deg).alias("_cl"), grid_cell("lon", cell_deg).alias("_co"))
    a = base.withColumn("_d", F.explode(_offsets())).select(
        *group_cols, F.col("mmsi").alias("mmsi_a"), F.col("ts").alias("event_ts"), F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"), F.col("_name").alias("name_a"), F.col("_cl").alias("_ka"),
        (F.col("_co") + F.col("_d")).alias("_ko"), *[F.col(c).alias(f"{c}_a") for c in carry],
    )
    b = base.withColumn("_d", F.explode(_offsets())).select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols], F.col("mmsi").alias("mmsi_b"), F.col("ts").alias("_ts_b"), F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"), F.col("_name").alias("name_b"),
        (F.col("_cl") + F.col("_d")).alias("_kb"), F.col("_co").alias("_kob"),
        *[F.col(c).alias(f"{c}_b") for c in carry],
    )
    cond = ((a.event_ts == b._ts_b) & (a._ka == b._kb) & (a._ko == b._kob) & (a.mmsi_a < b.mmsi_b))
    for g in group_cols:
        cond = cond & (a[g] == b[f"_g_{g}"])
    return (a.join(b, cond, "inner")
            .select(*group_cols, "mmsi_a", "mmsi_b", "event_ts", "lat_a", "lon_a", "lat_b", "lon_b", "name_a", "name_b",
                    haversine_nm("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_nm"),
                    *[f"{c}_{side}" for c in carry for side in ("a", "b")]))


def unit_vector_cells(df: DataFrame, cell: float) -> DataFrame:
    """Add Earth-centred unit-vector coordinates and their cell on a cubic grid of side ``cell``.

    Points within angular distance ``cell`` radians lie within chord ``cell`` of each other,
    so they sit in the same or neighbouring cubes, with no trouble at poles or ±180°.
    """
    la = F.radians("lat")
    lo = F.radians("lon")
    return df.withColumns({"_x": F.cos(la) * F.cos(lo), "_y": F.cos(la) * F.sin(lo), "_z": F.sin(la)}).withColumns({
        "_cx": F.floor(F.col("_x") / cell), "_cy": F.floor(F.col("_y") / cell), "_cz": F.floor(F.col("_z") / cell)})


def pairs_within(points: DataFrame, time_col: str, threshold_nm: float, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every pair of different vessels at the same ``time_col`` within ``threshold_nm``.

    An exact equi-join on a cubic unit-vector grid: side A is repeated over the x
    neighbours and side B over the y and z neighbours, so each candidate pair meets on
    exactly one key and only nearby points are ever compared. ``carry`` columns are passed
    through as ``<c>_a`` and ``<c>_b``.
    """
    cell = threshold_nm / EARTH_RADIUS_NM * 1.000001
    g = unit_vector_cells(points, cell)
    off = F.array(F.lit(-1), F.lit(0), F.lit(1))
    a = g.withColumn("_d", F.explode(off)).select(
        F.col("mmsi").alias("mmsi_a"), F.col(time_col).alias(time_col), F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"), (F.col("_cx") + F.col("_d")).alias("_kx"), F.col("_cy").alias("_ky"),
        F.col("_cz").alias("_kz"), *[F.col(c).alias(f"{c}_a") for c in carry])
    b = g.withColumn("_dy", F.explode(off)).withColumn("_dz", F.explode(off)).select(
        F.col("mmsi").alias("mmsi_b"), F.col(time_col).alias("_tb"), F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"), F.col("_cx").alias("_bx"), (F.col("_cy") + F.col("_dy")).alias("_by"),
        (F.col("_cz") + F.col("_dz")).alias("_bz"), *[F.col(c).alias(f"{c}_b") for c in carry])
    cond = ((a[time_col] == b._tb) & (a._kx == b._bx) & (a._ky == b._by) & (a._kz == b._bz)
            & (a.mmsi_a < b.mmsi_b))
    j = a.join(b, cond).select("mmsi_a", "mmsi_b", time_col, "lat_a", "lon_a", "lat_b", "lon_b",
                               haversine_nm("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_nm"),
                               *[f"{c}_{side}" for c in carry for side in ("a", "b")])
    return j.where(F.col("distance_nm") <= threshold_nm)


def _order_cols():
    return [F.col(c).asc() for c in PAIR_ORDER]


def closest_approach(pairs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` closest pairs (default 1) with a 1-based ``rank``; no distance threshold.

    Ties are broken by ``event_ts``, ``mmsi_a``, ``mmsi_b``. Sort plus limit plans as a
    per-partition top-k, so only ``k`` rows per task travel to the final merge, and the
    rank window runs over those ``k`` rows only.
    """
    top = pairs.orderBy(*_order_cols()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_order_cols())))


def close_pairs_within(pairs: DataFrame, threshold_nm: float = 0.1) -> DataFrame:
    """Pairs no farther apart than ``threshold_nm``, bound inclusive."""
    return pairs.where(F.col("distance_nm") <= threshold_nm)


def display_name(name_col: str, default: str):
    return F.coalesce(F.when(F.col(name_col) != "", F.col(name_col)), F.lit(default))


def event_summary(events: DataFrame) -> DataFrame:
    """Display fields per event: default names, vessel A's position, midpoint, nm and metres."""
    return events.select(
        "mmsi_a", "mmsi_b", "event_ts",
        display_name("name_a", "Unknown").alias("name_a"),
        display_name("name_b", "Unknown").alias("name_b"),
        "lat_a", "lon_a",
        ((F.col("lat_a") + F.col("lat_b")) / 2.0).alias("mid_lat"),
        ((F.col("lon_a") + F.col("lon_b")) / 2.0).alias("mid_lon"),
        "distance_nm",
        (F.col("distance_nm") * METRES_PER_NM).alias("distance_m"),
    )
