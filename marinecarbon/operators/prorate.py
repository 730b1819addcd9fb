"""Splitting pixel emissions over fishing zones by equal-area share.

The coverage table (cell x zone areas) depends on the zone polygons and the
set of emitting cells only, so its size is bounded by the zones' footprint in
1-degree cells, whatever the emission volume. It is broadcast behind a size
check; the pixel rollup is never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import per_pollutant
from marinecarbon.functions.joins import bounded_broadcast
from marinecarbon.functions.projection import cell_area_m2
from marinecarbon.operators.grid import emitting_cells, grid_assign_closed
from marinecarbon.schema import EMISSION_COLS

CELL = ["lon_bin", "lat_bin"]


def emitting_coverage(coverage: DataFrame, pixels: DataFrame) -> DataFrame:
    """Coverage rows of the cells that carry emissions."""
    return coverage.join(emitting_cells(pixels), CELL, "left_semi")


def area_shares(coverage: DataFrame) -> DataFrame:
    """share = piece area / sum of piece areas of its cell (land and unzoned water excluded).

    A cell's share does not depend on its emissions, so shares are computed
    once over the whole coverage table and joined to any pixel table.
    """
    w = Window.partitionBy(*CELL)
    return coverage.select(*CELL, "zone", "area_m2", (F.col("area_m2") / F.sum("area_m2").over(w)).alias("share"))


def fixed_area_shares(coverage: DataFrame) -> DataFrame:
    """share = piece area / full cell area, so partly zoned cells sum below 1."""
    return coverage.select(*CELL, "zone", (F.col("area_m2") / cell_area_m2("lat_bin")).alias("share"))


def prorate_by_area(pixels: DataFrame, shares: DataFrame, keys: tuple[str, ...] = ("flag", "year"),
                    share_rows_bound: int | None = None) -> DataFrame:
    """Pollutant totals per (zone, *keys): sum over pixels of share x pixel emissions.

    The share table is broadcast (its size is bounded by zones x cells of the
    globe, never by the emissions); emissions of cells touching no zone are
    left out by the inner join. Partial aggregation runs before the shuffle.
    """
    s = bounded_broadcast(shares.select(*CELL, "zone", "share"), known_bound=share_rows_bound)
    j = pixels.join(s, CELL)
    return j.groupBy("zone", *keys).agg(*per_pollutant("sum(emissions_{p}_mt * share) AS emissions_{p}_mt"))


def zone_flag_year(pixels: DataFrame, shares: DataFrame, share_rows_bound: int | None = None) -> DataFrame:
    """Zone-flag-year pollutant totals from the pixel rollup and the cell/zone shares."""
    z = prorate_by_area(pixels, shares, share_rows_bound=share_rows_bound)
    return z.select(F.col("zone").cast("int"), "flag", F.col("year").cast("int"), *EMISSION_COLS)


def zone_flag_year_closed(pixels: DataFrame, shares: DataFrame, share_rows_bound: int | None = None) -> DataFrame:
    """As :func:`zone_flag_year`, but each pixel first fans out to every closed cell touching its point."""
    fan = grid_assign_closed(pixels).select(
        F.col("cell_lon").alias("lon_bin"), F.col("cell_lat").alias("lat_bin"), "year", "flag", *EMISSION_COLS)
    z = prorate_by_area(fan, shares, share_rows_bound=share_rows_bound)
    return z.select(F.col("zone").cast("int"), "flag", F.col("year").cast("int"), *EMISSION_COLS)


def dashboard_cells(pixels: DataFrame, coverage: DataFrame, coverage_rows_bound: int | None = None) -> DataFrame:
    """Whole-cell CO2 per (cell, flag, year, zone) for every zone the cell overlaps (not split)."""
    cz = bounded_broadcast(coverage.select(*CELL, "zone"), known_bound=coverage_rows_bound)
    return pixels.join(cz, CELL).select(*CELL, "flag", "year", "zone", "emissions_co2_mt")


def cell_area_summary(coverage: DataFrame) -> DataFrame:
    """Per cell: number of zone pieces, distinct piece areas as text, and their sum."""
    g = coverage.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("number_areas"),
        F.array_sort(F.collect_set("area_m2")).alias("_areas"))
    return g.select(
        *CELL, "number_areas",
        F.array_join(F.transform("_areas", lambda a: F.format_string("%.6f", a)), ", ").alias("unique_areas"),
        F.aggregate("_areas", F.lit(0.0), lambda acc, a: acc + a).alias("total_unique_area"))


def multi_zone_cells(coverage: DataFrame, zone: int | None = None) -> DataFrame:
    """Cells overlapping two or more zones with the zones listed ascending; optionally only those with ``zone``."""
    g = coverage.groupBy(*CELL).agg(F.array_sort(F.collect_set("zone")).alias("_z"))
    g = g.filter(F.size("_z") >= 2)
    if zone is not None:
        g = g.filter(F.array_contains("_z", F.lit(zone)))
    return g.select(*CELL, F.size("_z").cast("int").alias("n_zones"),
                    F.array_join(F.transform("_z", lambda z: z.cast("string")), ", ").alias("zones"))


def zone_cell_co2(pixels: DataFrame, shares: DataFrame, zone: int) -> DataFrame:
    """Per cell of one zone: its share and share x CO2 summed over flags and years."""
    s = shares.filter(F.col("zone") == zone).select(*CELL, "share")
    per_cell = pixels.groupBy(*CELL).agg(F.sum("emissions_co2_mt").alias("_co2"))
    return s.join(per_cell, CELL, "left").select(
        *CELL, "share", (F.col("share") * F.coalesce(F.col("_co2"), F.lit(0.0))).alias("co2"))
