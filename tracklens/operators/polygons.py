"""Which reports lie in which polygon, as an equi-join on grid cells.

Every polygon is covered with cells of a regular degree grid. A cell that no edge touches lies
wholly inside or outside, so its reports need no geometry at all. A border cell carries the
edges that decide for points in it: those of its latitude band, from its western side on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.geo import grid_cell

# Side of the covering cells in degrees, about half a nautical mile. Smaller cells need fewer edge tests.
COVER_CELL_DEG = 0.01
# Degrees by which cells are widened when edges are assigned to them, against rounding.
PAD = 1e-9


def ring_edges(ring: Column) -> Column:
    """The edges of a closed polygon from its corners in order, the first not repeated at the end."""
    def edge(start: Column, i: Column) -> Column:
        end = F.element_at(ring, ((i + 1) % F.size(ring) + 1).cast("int"))
        return F.struct(start["lat"].alias("lat1"), start["lon"].alias("lon1"), end["lat"].alias("lat2"), end["lon"].alias("lon2"))

    return F.transform(ring, edge)


def _side(e: Column, lat: Column, lon: Column) -> Column:
    """Zero on the edge's line, and positive on the left of its direction with longitude to the right."""
    return (e["lon2"] - e["lon1"]) * (lat - e["lat1"]) - (lon - e["lon1"]) * (e["lat2"] - e["lat1"])


def inside(edges: Column, lat: Column, lon: Column) -> Column:
    """Whether a point lies inside the polygon or on one of its edges, which are straight in degrees.

    Edges that pass east of the point are counted; an odd number means inside.
    """
    def touches(e: Column) -> Column:
        return ((_side(e, lat, lon) == 0.0) & lat.between(F.least(e["lat1"], e["lat2"]), F.greatest(e["lat1"], e["lat2"]))
                & lon.between(F.least(e["lon1"], e["lon2"]), F.greatest(e["lon1"], e["lon2"])))

    def passes_east(e: Column) -> Column:
        up, down = (e["lat1"] <= lat) & (e["lat2"] > lat), (e["lat2"] <= lat) & (e["lat1"] > lat)
        return (up & (_side(e, lat, lon) > 0.0)) | (down & (_side(e, lat, lon) < 0.0))

    return F.exists(edges, touches) | (F.size(F.filter(edges, passes_east)) % 2 == 1)


def polygon_cells(areas: DataFrame, cell_deg: float = COVER_CELL_DEG) -> DataFrame:
    """The cells that cover each area's ``ring``, with the other columns of the area.

    ``_edges`` is NULL in cells that lie wholly inside, and holds the deciding edges in border cells.
    """
    lats, lons = F.transform("ring", lambda p: p["lat"]), F.transform("ring", lambda p: p["lon"])

    def span(values: Column) -> Column:
        return F.explode(F.sequence(grid_cell(F.array_min(values) - PAD, cell_deg), grid_cell(F.array_max(values) + PAD, cell_deg)))

    cells = (areas.where(F.size("ring") >= 3).withColumn("_all", ring_edges(F.col("ring")))
             .withColumn("_cell_lat", span(lats)).withColumn("_cell_lon", span(lons)))
    south, west = F.col("_cell_lat") * cell_deg - PAD, F.col("_cell_lon") * cell_deg - PAD
    north, east = south + cell_deg + 2 * PAD, west + cell_deg + 2 * PAD

    def in_band(e: Column) -> Column:
        return ((F.greatest(e["lat1"], e["lat2"]) >= south) & (F.least(e["lat1"], e["lat2"]) <= north)
                & (F.greatest(e["lon1"], e["lon2"]) >= west))

    def crosses(e: Column) -> Column:
        corners = [_side(e, lat, lon) for lat in (south, north) for lon in (west, east)]
        return (in_band(e) & (F.least(e["lon1"], e["lon2"]) <= east)
                & (F.least(*corners) <= 0.0) & (F.greatest(*corners) >= 0.0))

    border = F.exists("_all", crosses)
    centre = inside(F.col("_all"), (south + north) / 2, (west + east) / 2)
    return (cells.withColumn("_edges", F.when(border, F.filter("_all", in_band)))
            .where(F.col("_edges").isNotNull() | centre).drop("ring", "_all"))


def in_polygons(points: DataFrame, areas: DataFrame, cell_deg: float = COVER_CELL_DEG) -> DataFrame:
    """Each of ``points`` with the columns of every area whose ``ring`` holds it, edges and corners included.

    ``ring`` lists ``(lat, lon)`` corners in order. Polygons do not wrap at ±180°. The number of
    cells follows the areas' size, so choose larger cells for areas larger than a few degrees.
    """
    cells = polygon_cells(areas, cell_deg)
    keyed = points.withColumns({"_cell_lat": grid_cell("lat", cell_deg), "_cell_lon": grid_cell("lon", cell_deg)})
    return (keyed.join(cells, on=["_cell_lat", "_cell_lon"])
            .where(F.col("_edges").isNull() | inside(F.col("_edges"), F.col("lat"), F.col("lon")))
            .drop("_cell_lat", "_cell_lon", "_edges"))
