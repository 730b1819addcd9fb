"""Fishing-zone polygons: edges, ring checks, areas, and the exact cell/zone overlay.

Zones arrive as ordered vertices (zone, part_id, ring_id, seq, lon, lat). In
the cylindrical equal-area projection a 1-degree cell is an axis-aligned
rectangle, so the overlap area of a cell and a polygon is a sum over polygon
edges of the signed integral of the edge's height clipped to the cell:

    area(cell n P) = sum over edges e of  dir(e) * integral over the cell's
                     x-span of (clamp(y_e(x), ya, yb) - ya) dx

with each ring's sign normalised so shells count positive and holes negative.
Each edge is cut into the 1-degree columns it crosses (an ``explode`` of a
``sequence``). A piece meets the rows its edge spans with a clipped term;
the rows below it take its full height, which is added for all pieces at once
by a running sum down each column (lower cells of a closed ring cancel). One
``groupBy`` adds the terms per (zone, cell). The work grows with the number of
edges plus the number of cells, never edges x rows, and everything is
built-in column arithmetic on a table whose size depends on the zone polygons
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.functions.projection import cell_area_m2, x_of_lon, y_of_lat
from marinecarbon.schema import FISHING_ZONES

RING_KEYS = ["zone", "part_id", "ring_id"]
VERTEX_KEYS = [*RING_KEYS, "seq"]
# An edge enters a cell when it lies inside it by more than this many metres, the rounding of projected coordinates.
ROUNDING_M = 1e-6
# A ring whose absolute area (m2) is at most this is treated as having no area.
ZERO_AREA_M2 = 1e-6
# Upper bound on 1-degree cells of the globe: coverage rows <= this x zones.
GLOBE_CELLS = 360 * 180


def _ring_windows():
    ring = Window.partitionBy(*RING_KEYS).orderBy("seq")
    return ring, ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def ring_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices with the edge to the next vertex and the checks of their ring.

    One shuffle by part and one sort by seq serve every window below. Repeated
    vertex rows (same zone, part, ring, seq) are copies and are kept once.
    Columns added: x, y (projected), lon2, lat2, x2, y2 (next vertex, NULL on
    the last), n_vertices, closed, area_m2 (absolute shoelace area about the
    first vertex), ring_int (signed integral of y dx), min_lat, valid, reason,
    pos (1 on the ring's first vertex), counted (valid, and so is the outer
    ring of its part: a hole without one is cut out of nothing).
    """
    ring, whole_ring = _ring_windows()
    v = vertices.repartition("zone", "part_id").dropDuplicates(VERTEX_KEYS)
    v = v.select(*VERTEX_KEYS, "lon", "lat", x_of_lon("lon").alias("x"), y_of_lat("lat").alias("y"))
    v = v.select(
        "*",
        *[F.lead(c).over(ring).alias(f"{c}2") for c in ("lon", "lat", "x", "y")],
        F.first("x").over(whole_ring).alias("_x0"), F.first("y").over(whole_ring).alias("_y0"),
        F.first("lon").over(whole_ring).alias("_lon0"), F.first("lat").over(whole_ring).alias("_lat0"),
        F.last("lon").over(whole_ring).alias("_lonn"), F.last("lat").over(whole_ring).alias("_latn"),
        F.count(F.lit(1)).over(whole_ring).alias("n_vertices"),
        F.min("lat").over(whole_ring).alias("min_lat"),
        F.row_number().over(ring).alias("pos"),
    )
    # Shoelace term about the first vertex; the wrap-around term closes an open ring.
    xn, yn = F.coalesce(F.col("x2"), F.col("_x0")), F.coalesce(F.col("y2"), F.col("_y0"))
    cross = (F.col("x") - F.col("_x0")) * (yn - F.col("_y0")) - (xn - F.col("_x0")) * (F.col("y") - F.col("_y0"))
    trapezoid = (F.col("x2") - F.col("x")) * (F.col("y") + F.col("y2")) / 2.0
    v = v.select(
        "*",
        (F.abs(F.sum(cross).over(whole_ring)) / 2.0).alias("area_m2"),
        F.coalesce(F.sum(trapezoid).over(whole_ring), F.lit(0.0)).alias("ring_int"),
        F.coalesce(F.max(F.abs(F.col("lon2") - F.col("lon"))).over(whole_ring), F.lit(0.0)).alias("_max_dlon"),
    )
    closed = (F.col("_lon0") == F.col("_lonn")) & (F.col("_lat0") == F.col("_latn"))
    reason = (F.when(F.col("n_vertices") < 4, "too_few_vertices")
              .when(~closed, "open_ring")
              .when(F.col("area_m2") <= ZERO_AREA_M2, "zero_area")
              .when(F.col("_max_dlon") > 180.0, "antimeridian"))
    v = v.select(*VERTEX_KEYS, "lon", "lat", "x", "y", "lon2", "lat2", "x2", "y2",
                 F.col("n_vertices").cast("bigint").alias("n_vertices"), closed.alias("closed"), "area_m2",
                 "ring_int", "min_lat", reason.isNull().alias("valid"), reason.alias("reason"), "pos")
    shell = F.max((F.col("ring_id") == 0) & F.col("valid")).over(Window.partitionBy("zone", "part_id"))
    return v.withColumn("counted", F.col("valid") & shell)


def zone_edges(vertices: DataFrame) -> DataFrame:
    """One row per directed edge seq -> next seq of each ring, in degrees and projected metres.

    No closing edge is added, so an open ring stays open.
    """
    e = ring_vertices(vertices).filter(F.col("lon2").isNotNull())
    return e.select(*VERTEX_KEYS, F.col("lon").alias("lon1"), F.col("lat").alias("lat1"), "lon2", "lat2",
                    F.col("x").alias("x1"), F.col("y").alias("y1"), "x2", "y2")


def ring_audit(vertices: DataFrame) -> DataFrame:
    """Validity of every ring, with the first failing test as the reason.

    A ring is valid with at least 4 vertices, last vertex equal to the first,
    a non-zero area and no edge spanning more than 180 degrees of longitude.
    """
    r = ring_vertices(vertices).filter(F.col("pos") == 1)
    return r.select(*RING_KEYS, "n_vertices", "closed", "area_m2", "valid", "reason")


def zone_areas(vertices: DataFrame) -> DataFrame:
    """Equal-area size of each zone: shells minus holes, summed over parts with a valid shell."""
    a = ring_vertices(vertices).filter("counted and pos = 1")
    signed = F.when(F.col("ring_id") == 0, F.col("area_m2")).otherwise(-F.col("area_m2"))
    return a.groupBy("zone").agg(F.sum(signed).alias("area_m2"))


def coverage_row_bound(zones: Sequence[int] | None) -> int | None:
    """Proven upper bound on coverage rows: one per (cell of the globe, zone)."""
    return None if zones is None else GLOBE_CELLS * len(zones)


def coverage_pieces(vertices: DataFrame, zones: Sequence[int] | None = FISHING_ZONES) -> DataFrame:
    """Summed edge terms per (lon_bin, lat_bin, zone), before pieces that are not areas are removed.

    ``entered`` tells whether an edge of the zone runs inside the cell. Only valid rings take part, holes only
    where their shell does. See :func:`cell_zone_coverage`.
    """
    v = vertices if zones is None else vertices.filter(F.col("zone").isin(*zones))
    edges = ring_vertices(v).filter(F.col("counted") & F.col("lon2").isNotNull())
    e = edges.filter(F.col("lon") != F.col("lon2"))
    # Shells count positive and holes negative whatever their winding.
    factor = F.signum("ring_int") * F.when(F.col("ring_id") == 0, 1.0).otherwise(-1.0)
    first_col = F.floor(F.least("lon", "lon2")).cast("int")
    last_col = (F.ceil(F.greatest("lon", "lon2")) - 1).cast("int")
    e = e.select("zone", "lon", "lat", "lon2", "lat2", "x", "y", "x2", "y2", factor.alias("_factor"),
                 F.floor("min_lat").cast("int").alias("_row0"),
                 F.explode(F.sequence(first_col, last_col)).alias("lon_bin"))
    lon0 = F.col("lon_bin").cast("double")
    lo = F.greatest(F.least("x", "x2"), x_of_lon(lon0))
    hi = F.least(F.greatest("x", "x2"), x_of_lon(lon0 + 1.0))
    slope = (F.col("y2") - F.col("y")) / (F.col("x2") - F.col("x"))
    pieces = e.select(
        "zone", "lon_bin", "_factor", F.signum(F.col("x2") - F.col("x")).alias("_dir"),
        lo.alias("_lo"), hi.alias("_hi"),
        (F.col("y") + slope * (lo - F.col("x"))).alias("_ylo"),
        (F.col("y") + slope * (hi - F.col("x"))).alias("_yhi"),
        "_row0", F.floor(F.least("lat", "lat2")).cast("int").alias("_bottom"),
        (F.ceil(F.greatest("lat", "lat2")) - 1).cast("int").alias("_top"),
    ).filter(F.col("_hi") > F.col("_lo"))
    width = F.col("_dir") * (F.col("_hi") - F.col("_lo")) * F.col("_factor")
    terms = _crossed_rows(pieces, width).unionByName(_rows_below(pieces, width)).unionByName(_upright_edges(edges))
    return terms.groupBy("lon_bin", "lat_bin", "zone") \
        .agg(F.sum("_term").alias("area_m2"), F.max("_entered").alias("entered")) \
        .select(F.col("lon_bin").cast("int"), F.col("lat_bin").cast("int"), F.col("zone").cast("int"), "area_m2", "entered")


def _upright_edges(edges: DataFrame) -> DataFrame:
    """Cells that an edge along a meridian enters; such an edge has no term of its own."""
    rows = F.sequence(F.floor(F.least("lat", "lat2")), F.ceil(F.greatest("lat", "lat2")) - 1)
    inside = (F.col("lon") == F.col("lon2")) & (F.col("lon") != F.floor("lon")) & (F.col("lat") != F.col("lat2"))
    return edges.filter(inside).select(
        "zone", F.floor("lon").alias("lon_bin"), F.explode(rows).alias("lat_bin"),
        F.lit(0.0).alias("_term"), F.lit(True).alias("_entered"))


def _row_edges(lat_bin: str = "lat_bin"):
    lat0 = F.col(lat_bin).cast("double")
    return y_of_lat(lat0), y_of_lat(lat0 + 1.0)


def _crossed_rows(pieces: DataFrame, width) -> DataFrame:
    """Terms of each piece in the rows its edge spans: width x mean of (clamp(y) - ya) along the piece."""
    rows = F.when(F.col("_top") >= F.col("_bottom"), F.sequence("_bottom", "_top"))
    e = pieces.select("zone", "lon_bin", "_ylo", "_yhi", width.alias("_width"), F.explode(rows).alias("lat_bin"))
    ya, yb = _row_edges()
    u, w = F.least("_ylo", "_yhi"), F.greatest("_ylo", "_yhi")
    a1, b1 = F.least(F.greatest(u, ya), yb), F.least(F.greatest(w, ya), yb)
    above = F.greatest(w, yb) - F.greatest(u, yb)
    span = w - u
    # Mean of clamp(y) - ya along the piece: the part inside the row contributes
    # its mid-height, the part above the row the full row height.
    mean_h = F.when(span > F.lit(1e-9) * (yb - ya),
                    ((b1 - a1) * ((a1 + b1) / 2.0 - ya) + above * (yb - ya)) / span
                    ).otherwise(F.least(F.greatest((u + w) / 2.0, ya), yb) - ya)
    entered = (w > ya + F.lit(ROUNDING_M)) & (u < yb - F.lit(ROUNDING_M))
    return e.select("zone", "lon_bin", "lat_bin", (F.col("_width") * mean_h).alias("_term"), entered.alias("_entered"))


def _rows_below(pieces: DataFrame, width) -> DataFrame:
    """Full-height terms of the rows below each piece, as a running sum per zone and column.

    A row lying wholly below a piece gets width x row height from it. Rather
    than repeating every piece in every lower row, the widths are added per
    (zone, column, lowest row of the edge): a step. Row r then takes the sum of
    the widths of the steps starting above r, which is constant between two
    steps, so each step covers the rows from the next lower step up to its own
    lowest row with the running sum of the widths from the top down (one
    window over at most 180 steps per zone and column). Rows below a ring's
    lowest row are not generated: a closed ring's widths cancel there.
    """
    steps = pieces.groupBy("zone", "lon_bin", "_bottom").agg(F.sum(width).alias("_w"), F.min("_row0").alias("_r0"))
    column = Window.partitionBy("zone", "lon_bin")
    down = column.orderBy(F.desc("_bottom"))
    s = steps.select(
        "zone", "lon_bin", "_bottom",
        F.sum("_w").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sum"),
        F.coalesce(F.lead("_bottom").over(down), F.min("_r0").over(column)).alias("_from"))
    rows = F.when(F.col("_bottom") - 1 >= F.col("_from"), F.sequence("_from", F.col("_bottom") - 1))
    e = s.select("zone", "lon_bin", "_sum", F.explode(rows).alias("lat_bin"))
    ya, yb = _row_edges()
    return e.select("zone", "lon_bin", "lat_bin", (F.col("_sum") * (yb - ya)).alias("_term"), F.lit(False).alias("_entered"))


def is_area():
    """Whether a piece's area_m2 is a real area, however small.

    A cell that no edge enters lies wholly inside or outside the zone, so what is left there is all or rounding.
    """
    return F.col("area_m2") > F.when(F.col("entered"), F.lit(0.0)).otherwise(cell_area_m2("lat_bin") / 2)


def areas(pieces: DataFrame) -> DataFrame:
    """The overlay pieces that are areas: (lon_bin, lat_bin, zone, area_m2)."""
    return pieces.filter(is_area()).drop("entered")


def cell_zone_coverage(vertices: DataFrame, zones: Sequence[int] | None = FISHING_ZONES) -> DataFrame:
    """Equal-area overlap (m2) of every 1-degree cell with every zone it touches.

    Covers all cells of the globe, emitting or not; join it to the cells
    needed. Output (lon_bin, lat_bin, zone, area_m2) with area_m2 > 0; at most
    :func:`coverage_row_bound` rows. Only valid rings take part.
    """
    return areas(coverage_pieces(vertices, zones))


def non_areas(pieces: DataFrame) -> DataFrame:
    """Overlay pieces that are not areas: zero, negative, or rounding in a cell that no edge enters.

    A closed ring's edge terms cancel below and beside it, so such pieces are
    expected in small numbers; a negative piece of real size points at a ring
    the audit let through. The table is bounded like the coverage itself.
    """
    return pieces.filter(~is_area()).select(
        "lon_bin", "lat_bin", "zone", "area_m2", (F.col("area_m2") / cell_area_m2("lat_bin")).alias("cell_fraction"))


def non_area_pieces(vertices: DataFrame, zones: Sequence[int] | None = FISHING_ZONES) -> DataFrame:
    """:func:`non_areas` of the overlay of ``vertices``."""
    return non_areas(coverage_pieces(vertices, zones))


def ring_cells_inside(vertices: DataFrame) -> DataFrame:
    """(zone, part_id, ring_id, lon_bin, lat_bin) of every pixel centre inside each valid ring.

    Centres are (lon_bin + 0.5, lat_bin + 0.5); edges are straight in lon/lat.
    An edge is listed under the pixel rows whose centre latitude it spans
    (half-open in latitude) with the longitude where it crosses that latitude.
    A centre is inside a ring when a ray to the east crosses the ring an odd
    number of times. Instead of testing every centre against every crossing,
    crossings are counted per (ring, row, last column whose centre lies west
    of them): a step. A running count from the east down each (ring, row)
    gives, for the columns between a step and the next step to the west, the
    number of crossings east of their centres; the runs with an odd count are
    expanded into their columns. West of the last step the count is the ring's
    total, which is even for a closed ring, so nothing lies inside there.
    The work grows with the crossings plus the cells inside, never with
    centres x edges.
    """
    e = ring_vertices(vertices).filter(F.col("valid") & F.col("lon2").isNotNull() & (F.col("lat") != F.col("lat2")))
    first = F.ceil(F.least("lat", "lat2") - 0.5).cast("int")
    last = (F.ceil(F.greatest("lat", "lat2") - 0.5) - 1).cast("int")
    rows = e.filter(last >= first).select(*RING_KEYS, "lon", "lat", "lon2", "lat2",
                                          F.explode(F.sequence(first, last)).alias("lat_bin"))
    py = F.col("lat_bin") + 0.5
    xcross = F.col("lon") + (py - F.col("lat")) * (F.col("lon2") - F.col("lon")) / (F.col("lat2") - F.col("lat"))
    # Centre c + 0.5 lies strictly west of the crossing when c <= ceil(xcross - 0.5) - 1.
    steps = rows.groupBy(*RING_KEYS, "lat_bin", (F.ceil(xcross - 0.5) - 1).cast("int").alias("_k")).agg(
        F.count(F.lit(1)).alias("_cnt"))
    west = Window.partitionBy(*RING_KEYS, "lat_bin").orderBy(F.desc("_k"))
    runs = steps.select(*RING_KEYS, "lat_bin", "_k",
                        F.sum("_cnt").over(west.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                        .alias("_east"),
                        F.lead("_k").over(west).alias("_next"))
    odd = runs.filter((F.col("_east") % 2 == 1) & F.col("_next").isNotNull())
    return odd.select(*RING_KEYS, F.explode(F.sequence(F.col("_next") + 1, F.col("_k"))).alias("lon_bin"),
                      "lat_bin")


def point_zones(points: DataFrame, vertices: DataFrame) -> DataFrame:
    """Zone containing each pixel centre (lon_bin + 0.5, lat_bin + 0.5), by edge-crossing parity.

    A centre inside a shell and outside every hole of the same part is in the
    part's zone (see :func:`ring_cells_inside`). Output: lon_bin, lat_bin,
    zone (smallest containing zone, NULL if none), n_zones.
    """
    pts = points.select("lon_bin", "lat_bin").distinct()
    inside = ring_cells_inside(vertices).join(pts, ["lon_bin", "lat_bin"], "left_semi")
    part = inside.groupBy("lon_bin", "lat_bin", "zone", "part_id").agg(
        F.max(F.col("ring_id") == 0).alias("_in_shell"), F.max(F.col("ring_id") > 0).alias("_in_hole"))
    zones = (part.filter(F.col("_in_shell") & ~F.col("_in_hole"))
             .groupBy("lon_bin", "lat_bin").agg(F.min("zone").alias("zone"),
                                                F.countDistinct("zone").cast("int").alias("n_zones")))
    return pts.join(zones, ["lon_bin", "lat_bin"], "left").select(
        "lon_bin", "lat_bin", F.col("zone").cast("int"),
        F.coalesce(F.col("n_zones"), F.lit(0)).cast("int").alias("n_zones"))
