"""The 1-degree grid over the emission extent, and assignment of pixels to cells.

Pixel bins are the lower-left corners of 1-degree cells, so a pixel maps to a
cell by integer arithmetic against the extent; no spatial join is needed. The
extent is a one-row global aggregate, joined back as a broadcast (its size is
one row by construction).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import sum0
from marinecarbon.functions.projection import cell_area_m2
from marinecarbon.schema import DARK_FLAG, EMISSION_COLS


def grid_extent(pixels: DataFrame) -> DataFrame:
    """One row: min/max of lon_bin and lat_bin and the column/row counts of the grid over them."""
    e = pixels.agg(F.min("lon_bin").alias("min_lon"), F.max("lon_bin").alias("max_lon"),
                   F.min("lat_bin").alias("min_lat"), F.max("lat_bin").alias("max_lat"))
    return e.select("min_lon", "max_lon", "min_lat", "max_lat",
                    (F.col("max_lon") - F.col("min_lon") + 1).cast("int").alias("ncol"),
                    (F.col("max_lat") - F.col("min_lat") + 1).cast("int").alias("nrow"))


def _grid_id(cell_x, cell_y, ncol):
    return (cell_y.cast("bigint") * ncol.cast("bigint") + cell_x.cast("bigint") + F.lit(1)).alias("grid_id")


def grid_assign(pixels: DataFrame) -> DataFrame:
    """Each pixel row in exactly one half-open cell, with grid_id = cell_y * ncol + cell_x + 1."""
    ext = F.broadcast(grid_extent(pixels).select("min_lon", "min_lat", "ncol"))
    j = pixels.crossJoin(ext)
    cx = F.col("lon_bin") - F.col("min_lon")
    cy = F.col("lat_bin") - F.col("min_lat")
    rest = [c for c in pixels.columns]
    return j.select(_grid_id(cx, cy, F.col("ncol")), *rest)


def grid_assign_closed(pixels: DataFrame) -> DataFrame:
    """Each pixel row repeated for every grid cell whose closed square contains its point.

    A point (lon_bin, lat_bin) lies on the corners of up to four cells: those
    with lower-left corner (lon_bin - dx, lat_bin - dy), dx, dy in {0, 1}, kept
    when inside the grid. Emissions are copied, not split.
    """
    ext = F.broadcast(grid_extent(pixels).select("min_lon", "min_lat", "ncol", "nrow"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (0, 1) for dy in (0, 1)])
    j = pixels.crossJoin(ext).withColumn("_o", F.explode(offsets))
    cx = F.col("lon_bin") - F.col("min_lon") - F.col("_o.dx")
    cy = F.col("lat_bin") - F.col("min_lat") - F.col("_o.dy")
    inside = (cx >= 0) & (cx < F.col("ncol")) & (cy >= 0) & (cy < F.col("nrow"))
    return j.filter(inside).select(
        _grid_id(cx, cy, F.col("ncol")), *pixels.columns,
        (F.col("lon_bin") - F.col("_o.dx")).alias("cell_lon"), (F.col("lat_bin") - F.col("_o.dy")).alias("cell_lat"))


def grid_cells(pixels: DataFrame) -> DataFrame:
    """Every cell of the grid over the extent (empty ones too) and whether it has emissions.

    The grid is generated from the one-row extent (at most 360 x 180 cells for
    1-degree bins on the globe); occupied cells come from a distinct of the
    pixel keys, combined map-side before its shuffle.
    """
    ext = grid_extent(pixels)
    g = (ext.withColumn("cell_x", F.explode(F.sequence(F.lit(0), F.col("ncol") - 1)))
         .withColumn("cell_y", F.explode(F.sequence(F.lit(0), F.col("nrow") - 1))))
    g = g.select(_grid_id(F.col("cell_x"), F.col("cell_y"), F.col("ncol")), "cell_x", "cell_y",
                 (F.col("min_lon") + F.col("cell_x")).alias("lon0"), (F.col("min_lat") + F.col("cell_y")).alias("lat0"))
    occupied = pixels.select(F.col("lon_bin").alias("lon0"), F.col("lat_bin").alias("lat0")).distinct() \
        .withColumn("has_emissions", F.lit(True))
    return g.join(occupied, ["lon0", "lat0"], "left").select(
        "grid_id", F.col("cell_x").cast("int"), F.col("cell_y").cast("int"), "lon0", "lat0",
        F.coalesce(F.col("has_emissions"), F.lit(False)).alias("has_emissions"))


def emitting_cells(pixels: DataFrame) -> DataFrame:
    """Distinct (lon_bin, lat_bin) of the pixel rollup."""
    return pixels.select("lon_bin", "lat_bin").distinct()


def cell_areas(pixels: DataFrame) -> DataFrame:
    """Equal-area size in square metres of each emitting 1-degree cell."""
    return emitting_cells(pixels).select("lon_bin", "lat_bin", cell_area_m2("lat_bin").alias("area_m2"))


def cells_in_box(pixels: DataFrame, lat_min: int, lat_max: int, lon_min: int, lon_max: int) -> DataFrame:
    """Pixel rows whose bins lie in the inclusive latitude/longitude box (pushed to the scan)."""
    return pixels.filter(F.col("lat_bin").between(lat_min, lat_max) & F.col("lon_bin").between(lon_min, lon_max))


def _grounds(year: pd.DataFrame) -> pd.DataFrame:
    """One row per group of touching cells of a year's ``year`` (lon_bin, lat_bin, amounts)."""
    amounts = year.columns[3:]
    cells = year.sort_values(["lat_bin", "lon_bin"], ignore_index=True)
    at = {cell: i for i, cell in enumerate(zip(cells["lon_bin"], cells["lat_bin"]))}
    first = np.full(len(cells), -1)
    for i in range(len(cells)):  # in order, so a ground is named after its first cell
        if first[i] >= 0:
            continue
        first[i], open_ = i, [i]
        while open_:
            lon, lat = cells.at[open_[-1], "lon_bin"], cells.at[open_.pop(), "lat_bin"]
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    near = at.get(((lon + dx + 180) % 360 - 180, lat + dy))
                    if near is not None and first[near] < 0:
                        first[near] = i
                        open_.append(near)
    g = cells.groupby(first)
    return g[["year", "lon_bin", "lat_bin"]].first().assign(n_cells=g.size(), **{c: g[c].sum() for c in amounts})


def dark_grounds(pixels: DataFrame) -> DataFrame:
    """Connected sea areas where satellite-only vessels emit more CO2 than broadcasting ones, per year.

    Cells that share an edge or a corner belong together, across the antimeridian too. A year's cells are at most
    those of the globe (64,800), so a task joins the cells of a year.
    """
    dark = F.col("flag") == DARK_FLAG
    cells = pixels.groupBy("year", "lon_bin", "lat_bin").agg(
        sum0(F.when(dark, F.col("emissions_co2_mt"))).alias("dark_co2"),
        sum0(F.when(~dark, F.col("emissions_co2_mt"))).alias("broadcast_co2"))
    return cells.filter("dark_co2 > broadcast_co2").groupBy("year").applyInPandas(
        _grounds, "year int, lon_bin int, lat_bin int, n_cells bigint, dark_co2 double, broadcast_co2 double")


__all__ = ["EMISSION_COLS", "cell_areas", "cells_in_box", "dark_grounds", "emitting_cells", "grid_assign",
           "grid_assign_closed", "grid_cells", "grid_extent"]
