"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds one Parquet table per raw source (``<name>.parquet``).
Every job reads the raw tables it needs and composes the operators into one
logical plan, so Catalyst prunes columns and pushes filters down to each scan.

The ``*_frame`` functions are the lazy plans that other jobs build on. The
jobs that publish a table (the emission union, cleaned catch tables, the
zone-flag-year and dashboard tables, both attributions) also run their guards
and conservation checks, write the table and return it as written; they take
an optional ``out_dir`` and otherwise write under the session's shared
checkpoint folder. The staged, restartable run of the whole attribution lives
in :mod:`marinecarbon.plans.attribution`.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marinecarbon.operators import allocate as A
from marinecarbon.operators import audit as AU
from marinecarbon.operators import catch as C
from marinecarbon.operators import emissions as E
from marinecarbon.operators import explore as X
from marinecarbon.operators import grid as G
from marinecarbon.operators import prorate as P
from marinecarbon.operators import reports as R
from marinecarbon.operators import vessels as V
from marinecarbon.operators import zones as Z
from marinecarbon.plans.attribution import RowGuard, check_rollup_rows, check_union_rows, guarded_union, shared_folder
from marinecarbon.schema import DARK_FLAG, DARK_SOURCE_COLS, EMISSION_COLS, FISHING_ZONES, MIN_YEAR_EXCLUSIVE
from marinecarbon.sources.sinks import write_table
from marinecarbon.sources.tables import emission_paths, read_emission_sources, read_table, table_path

log = logging.getLogger(__name__)

# 20-year global warming potentials (IPCC AR6, WG1 ch. 7): fossil methane and nitrous oxide.
GWP20_CH4 = 82.5
GWP20_N2O = 273.0


# ---------------------------------------------------------------- inputs and shared stages

def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def emissions_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    src = read_emission_sources(spark, emission_paths(data_dir))
    return src["ais"], src["dark"]


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used for intermediate results that are read more than once (a check and
    the next step): they are computed once, and a lost executor recomputes
    from the stored copy, not from the raw scans.
    """
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, out_dir: str | None) -> str:
    """``out_dir``, or a fresh folder under the session's shared checkpoint folder."""
    return out_dir if out_dir is not None else os.path.join(shared_folder(spark), "tables", uuid.uuid4().hex)


def publish(spark: SparkSession, df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
             ) -> DataFrame:
    """Write ``df`` as table ``folder/name`` (replacing it whole) and return the table as written."""
    path = os.path.join(folder, name)
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def emissions_union_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcast and satellite-only monthly pixel rows in one table, with flag sentinels."""
    ais, dark = emissions_sources(spark, data_dir)
    return E.union_emissions(ais, dark).select(*E.UNION_COLS)


def pixel_year_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine pollutant sums per 1-degree pixel, year and flag."""
    return E.pixel_year_flag(E.union_emissions(*map(E.attributed_months, emissions_sources(spark, data_dir))))


def stored_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`pixel_year_flag`, stored, for plans that need the pixels twice (their extent, then every row)."""
    return staged(pixel_year_flag(spark, data_dir))


_overlay_cache: dict[tuple[str, str, str, str], DataFrame] = {}


def modified(spark: SparkSession, path: str) -> str:
    """Latest modification time of a table's files, on any file system that Spark reads."""
    if os.path.isfile(path):
        return str(os.stat(path).st_mtime_ns)
    return str(spark.read.parquet(path).agg(F.max("_metadata.file_modification_time")).first()[0])


def _per_session(spark: SparkSession, data_dir: str, kind: str, build) -> DataFrame:
    """``build()`` persisted once per session and zone file (a new modification time rebuilds it)."""
    path = table_path(data_dir, "zone_vertices")
    key = (spark.sparkContext.applicationId, kind, path, modified(spark, path))
    cached = _overlay_cache.get(key)
    if cached is None:
        cached = build().persist(StorageLevel.MEMORY_AND_DISK)
        _overlay_cache[key] = cached
    return cached


def overlay_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed edge terms per cell and fishing zone, before pieces that are not areas are removed.

    Depends on the fixed-size zone polygons only, so it is computed once per session.
    """
    return _per_session(spark, data_dir, "pieces",
                        lambda: Z.coverage_pieces(raw(spark, data_dir, "zone_vertices")))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-area overlap and share of every 1-degree cell in every fishing zone (emitting or not).

    The table depends on the fixed-size zone polygons only (at most one row per
    cell of the globe and zone), so it is computed once per session and kept
    persisted; a changed zone file (new modification time) is recomputed.
    """
    return _per_session(spark, data_dir, "coverage",
                        lambda: P.area_shares(Z.areas(overlay_pieces(spark, data_dir))))


COVERAGE_BOUND = Z.coverage_row_bound(FISHING_ZONES)


def cell_zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-area overlap of each emitting cell with each fishing zone."""
    cov = coverage(spark, data_dir).select("lon_bin", "lat_bin", "zone", "area_m2")
    return P.emitting_coverage(cov, pixel_year_flag(spark, data_dir))


def area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each emitting cell falling in each zone."""
    return P.emitting_coverage(coverage(spark, data_dir), pixel_year_flag(spark, data_dir))


def zone_flag_year_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel emissions split over zones by area share, totalled per zone, flag and year."""
    return P.zone_flag_year(pixel_year_flag(spark, data_dir), coverage(spark, data_dir), COVERAGE_BOUND)


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`zone_flag_year_frame`, stored, so that everything built on it scans each emission source once."""
    return staged(zone_flag_year_frame(spark, data_dir))


def catch_clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported catch as tonnes per zone, year, flag and species id."""
    return C.prepare_catch(raw(spark, data_dir, "capture_quantity"), raw(spark, data_dir, "country_groups"),
                           raw(spark, data_dir, "species_groups"))


def alt_catch_clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second catch source as tonnes per zone, year, flag and species name."""
    return C.prepare_alt_catch(raw(spark, data_dir, "region_catch"), raw(spark, data_dir, "flag_key"))


# ---------------------------------------------------------------- allocation

def alloc_pool(spark: SparkSession, data_dir: str, n2o_parity: bool = False) -> DataFrame:
    """Each zone-year's satellite-only emissions shared among its catch by zone-year catch share.

    The allocation is checkpointed, then checked per zone and pollutant: the
    allocated amounts must add up to the zone's satellite-only totals within
    0.001 %, or the job stops.
    """
    zfy = staged(zone_flag_year_frame(spark, data_dir))
    pool = staged(A.allocate_pool(catch_clean_frame(spark, data_dir), zfy, n2o_parity=n2o_parity))
    AU.enforce(AU.stage_audit("pool", zfy.filter(F.col("flag") == DARK_FLAG), "emissions_{p}_mt",
                              pool, "dist_non_broad_{p}_mt"), "raise", "pool allocation")
    return pool


def alloc_pool_drop(spark: SparkSession, data_dir: str, last_year: int = 2022) -> DataFrame:
    """Older pool rule: only catch rows to ``last_year``; pools without catch are dropped."""
    catch = catch_clean_frame(spark, data_dir).filter(F.col("year") <= last_year)
    return A.allocate_pool(catch, zone_totals(spark, data_dir), keep_unmatched_pools=False)


def alloc_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flag's own zone-year emissions shared among its species by catch share."""
    return A.allocate_own(catch_clean_frame(spark, data_dir), zone_flag_year_frame(spark, data_dir))


def _primary_parts(spark: SparkSession, data_dir: str, n2o_parity: bool = False, zfy: DataFrame | None = None):
    zfy = zone_totals(spark, data_dir) if zfy is None else zfy
    pool, own, combined = A.attribute(catch_clean_frame(spark, data_dir), zfy, n2o_parity=n2o_parity)
    return zfy, pool, own, combined


def combined_allocation_frame(spark: SparkSession, data_dir: str, n2o_parity: bool = False) -> DataFrame:
    """Own-flag and pool allocations joined into total emissions per zone, year, flag and species."""
    return _primary_parts(spark, data_dir, n2o_parity)[3]


def combined_allocation(spark: SparkSession, data_dir: str, n2o_parity: bool = False) -> DataFrame:
    """Own-flag and pool allocations joined into total emissions per zone, year, flag and species.

    The result is checkpointed, then checked per zone and pollutant against
    the zone's emissions of all flags (satellite-only included); a difference
    over 0.001 % stops the job.
    """
    zfy = staged(zone_flag_year_frame(spark, data_dir))
    _, _, combined = A.attribute(catch_clean_frame(spark, data_dir), zfy, n2o_parity=n2o_parity)
    combined = staged(combined)
    AU.enforce(AU.stage_audit("combined", zfy, "emissions_{p}_mt", combined, "total_{p}_mt"),
               "raise", "combined allocation")
    return combined


def attribution_primary_frame(spark: SparkSession, data_dir: str, n2o_parity: bool = False,
                              published: str | None = None, zfy: DataFrame | None = None) -> DataFrame:
    """Emissions per zone, year, flag and species with species names, from reported catch.

    ``published`` names a folder that :func:`attribution_primary` wrote; the
    table there is then read and no raw source is. ``zfy`` gives zone totals
    that are already at hand.
    """
    if published is not None:
        return spark.read.parquet(os.path.join(published, "attribution_primary"))
    combined = _primary_parts(spark, data_dir, n2o_parity, zfy)[3]
    return A.enrich_species(combined, raw(spark, data_dir, "species_key"))


def attribution_alt_frame(spark: SparkSession, data_dir: str, zfy: DataFrame | None = None) -> DataFrame:
    """Emissions per zone, year, flag and species name, from the second catch source."""
    catch = A.alt_catch_for_allocation(alt_catch_clean_frame(spark, data_dir))
    zfy = zone_totals(spark, data_dir) if zfy is None else zfy
    return A.attribute(catch, zfy, A.ALT, no_catch_sentinel=None)[2]


def conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals before and after each allocation stage per zone and pollutant, with status."""
    zfy, pool, _, combined = _primary_parts(spark, data_dir)
    return AU.conservation_audit(zfy, pool, combined)


def alt_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conservation audit of the second-source attribution: totals before and after each stage per zone."""
    zfy = zone_totals(spark, data_dir)
    catch = A.alt_catch_for_allocation(alt_catch_clean_frame(spark, data_dir))
    pool, _, combined = A.attribute(catch, zfy, A.ALT, no_catch_sentinel=None)
    return AU.conservation_audit(zfy, pool, combined)


def dark_pool_by_zone_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satellite-only CO2 pool per zone and year, and the share of it that finds reported catch."""
    zfy = zone_totals(spark, data_dir)
    return R.dark_pool_by_zone_year(zfy, A.allocate_pool(catch_clean_frame(spark, data_dir), zfy))


def flag_share_gap(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Per zone, year and flag: share of attributed CO2 against share of reported catch."""
    return R.flag_share_gap(attribution_primary_frame(spark, data_dir, published=published))


# ---------------------------------------------------------------- jobs that publish tables

def emissions_union(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broadcast and satellite-only monthly pixel rows in one table, with flag sentinels.

    Each source is read by its role against its declared schema (an unknown
    or missing role fails, as do pollutant columns that differ between the
    sources); the written union must hold exactly the kept input rows.
    """
    ais, dark = emissions_sources(spark, data_dir)
    guard = RowGuard()
    union = publish(spark, guarded_union(ais, dark, guard), run_folder(spark, out_dir), "emissions_union")
    guard.enforce(lambda: check_union_rows(ais, dark, union))
    return union


def catch_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reported catch as tonnes per zone, year, flag and species id, written as a table.

    The three sources are read against their declared schemas; a missing
    required column fails before any data is read.
    """
    return publish(spark, catch_clean_frame(spark, data_dir), run_folder(spark, out_dir), "catch_clean")


def alt_catch_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Second catch source (all per-zone files read as one source) cleaned and written as a table."""
    return publish(spark, alt_catch_clean_frame(spark, data_dir), run_folder(spark, out_dir), "alt_catch_clean")


def warn_non_area_pieces(spark: SparkSession, data_dir: str) -> int:
    """Log how many overlay pieces are not areas (zero, negative or rounding noise); returns the count."""
    pieces = Z.non_areas(overlay_pieces(spark, data_dir))
    row = pieces.agg(F.count(F.lit(1)).alias("n"), F.min("area_m2").alias("lowest")).first()
    if row["n"]:
        log.warning("overlay: %d cell/zone pieces are not areas and were left out (lowest %.3g m2)",
                    row["n"], row["lowest"])
    return row["n"]


def zone_flag_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pixel emissions split over zones by area share, totalled per zone, flag and year.

    Writes the zone-flag-year table and the per-cell dashboard table (both by
    year) from one stored pixel rollup, warns about overlay pieces that are
    not areas, and returns the zone-flag-year table as written.
    """
    warn_non_area_pieces(spark, data_dir)
    folder = run_folder(spark, out_dir)
    pixels = staged(pixel_year_flag(spark, data_dir))
    shares = coverage(spark, data_dir)
    publish(spark, P.dashboard_cells(pixels, shares, COVERAGE_BOUND), folder, "dashboard_cells", ["year"])
    return publish(spark, P.zone_flag_year(pixels, shares, COVERAGE_BOUND), folder, "zone_flag_year", ["year"])


def dashboard_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-cell CO2 per cell, flag, year and overlapping zone, written as the dashboard table."""
    return publish(spark, dashboard_cells_frame(spark, data_dir), run_folder(spark, out_dir), "dashboard_cells",
                    ["year"])


def attribution_primary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        n2o_parity: bool = False) -> DataFrame:
    """Whole job: raw emissions, zones and reported catch to emissions per zone, year, flag and species.

    Steps: read every source against its declared schema; stack the emission
    sources with their guards (roles, pollutant names, kept row count); roll
    pixels up and split them over zones by equal-area overlap; write the
    per-cell dashboard table; allocate pools and own emissions to catch,
    checking after each allocation that every zone keeps its totals (within
    0.001 %) and stopping on a loss or gain; attach species names and write
    the result by year. Intermediate aggregates are checkpointed, so each is
    computed once. Returns the result table as written.
    """
    folder = run_folder(spark, out_dir)
    ais, dark = emissions_sources(spark, data_dir)
    guard = RowGuard()
    kept = [guard.entering(E.kept_rows(source, MIN_YEAR_EXCLUSIVE)) for source in (ais, dark)]
    counted = staged(guard.result(E.pixel_year_flag(E.union_emissions(*kept), with_rows=True), F.sum("rows")))
    guard.enforce(lambda: check_rollup_rows(ais, dark, counted))
    pixels = counted.drop("rows")
    shares = coverage(spark, data_dir)
    publish(spark, P.dashboard_cells(pixels, shares, COVERAGE_BOUND), folder, "dashboard_cells", ["year"])
    zfy = staged(P.zone_flag_year(pixels, shares, COVERAGE_BOUND))
    catch = staged(catch_clean_frame(spark, data_dir))
    # Allocations work on the staged zone totals and catch (small aggregates), so
    # computing them again for the checks never goes back to the raw scans.
    pool = A.allocate_pool(catch, zfy, n2o_parity=n2o_parity)
    own = A.allocate_own(catch, zfy)
    combined = staged(A.combine_allocations(own, pool))
    checks = (AU.stage_audit("pool", zfy.filter(F.col("flag") == DARK_FLAG), "emissions_{p}_mt",
                             pool, "dist_non_broad_{p}_mt")
              .unionByName(AU.stage_audit("own", zfy.filter(F.col("flag") != DARK_FLAG), "emissions_{p}_mt",
                                          own, "dist_broad_{p}_mt"))
              .unionByName(AU.stage_audit("combined", zfy, "emissions_{p}_mt", combined, "total_{p}_mt")))
    AU.enforce(checks, "raise", "primary attribution")
    result = A.enrich_species(combined, raw(spark, data_dir, "species_key"))
    return publish(spark, result, folder, "attribution_primary", ["year"])


def attribution_alt(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job with the second catch source: emissions per zone, year, flag and species name.

    All per-zone catch files are read as one source. Zone totals are audited
    after the allocation; a difference is logged as a warning and the job
    goes on. The result is written by year and returned as written.
    """
    folder = run_folder(spark, out_dir)
    zfy = staged(zone_flag_year_frame(spark, data_dir))
    catch = staged(A.alt_catch_for_allocation(alt_catch_clean_frame(spark, data_dir)))
    pool = A.allocate_pool(catch, zfy, A.ALT)
    own = A.allocate_own(catch, zfy, A.ALT)
    combined = staged(A.combine_allocations(own, pool, A.ALT, no_catch_sentinel=None))
    AU.enforce(AU.conservation_audit(zfy, pool, combined), "warn", "second-source attribution")
    return publish(spark, combined, folder, "attribution_alt", ["year"])


# ---------------------------------------------------------------- catch sources

def catch_species_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species kept for attribution."""
    return C.target_species(raw(spark, data_dir, "species_groups"))


def catch_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catch rows with country and species attributes, unfiltered."""
    return C.join_catch_attributes(raw(spark, data_dir, "capture_quantity"), raw(spark, data_dir, "country_groups"),
                                   raw(spark, data_dir, "species_groups"))


def catch_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch rows with the name and water kind of their fishing area."""
    return C.attach_area_names(raw(spark, data_dir, "capture_quantity"), C.fishing_area_table(spark))


def alt_catch_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-source entities resolved to flags, with match status, rows and tonnes."""
    return C.entity_flags(raw(spark, data_dir, "region_catch"), raw(spark, data_dir, "flag_key"))


def path_zone_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone of each second-source file from its path, with its row count."""
    return C.files_by_zone(raw(spark, data_dir, "region_catch"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch rows per flag and species code, most frequent first."""
    return C.catch_value_counts(raw(spark, data_dir, "capture_quantity"), raw(spark, data_dir, "country_groups"))


def species_per_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species and total catch per flag."""
    return C.species_per_flag(catch_clean_frame(spark, data_dir))


# ---------------------------------------------------------------- emissions, grid, zones

def monthly_to_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month text of both emission sources as date, year-month label and year."""
    ais, dark = emissions_sources(spark, data_dir)
    return E.monthly_dates(ais, dark)


def emissions_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and pollutant totals per source before and after the union."""
    ais, dark = emissions_sources(spark, data_dir)
    return E.union_totals_audit(ais, dark)


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel classes of the broadcast source, row counts, and whether each is fishing."""
    return E.class_summary(raw(spark, data_dir, "ais_emissions"))


def prorate_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older method: satellite-only emissions shared among broadcast groups of the same pixel-month."""
    ais, dark = emissions_sources(spark, data_dir)
    return E.prorate_by_ratio(ais, dark)


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of the emitting pixels and the grid size over it."""
    return G.grid_extent(pixel_year_flag(spark, data_dir))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the 1-degree grid over the emission extent."""
    return G.grid_cells(stored_pixels(spark, data_dir))


def grid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel-year-flag rows with the id of their (half-open) grid cell."""
    return G.grid_assign(stored_pixels(spark, data_dir))


def grid_assign_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel-year-flag rows repeated for every closed grid cell containing their point."""
    g = G.grid_assign_closed(stored_pixels(spark, data_dir))
    return g.select("grid_id", "lon_bin", "lat_bin", "year", "flag", *EMISSION_COLS)


def zone_flag_year_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-flag-year totals with the closed-cell fan-out of pixels on cell corners."""
    return P.zone_flag_year_closed(stored_pixels(spark, data_dir), coverage(spark, data_dir), COVERAGE_BOUND)


def dark_fishing_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected sea areas where satellite-only vessels emit more CO2 than broadcasting ones, per year."""
    return G.dark_grounds(pixel_year_flag(spark, data_dir))


def cell_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-area size of each emitting cell."""
    return G.cell_areas(pixel_year_flag(spark, data_dir))


def cell_bbox(spark: SparkSession, data_dir: str, lat_min: int = 36, lat_max: int = 40,
              lon_min: int = -180, lon_max: int = 180) -> DataFrame:
    """Pixel-year-flag rows inside an inclusive latitude/longitude box."""
    return G.cells_in_box(pixel_year_flag(spark, data_dir), lat_min, lat_max, lon_min, lon_max)


def zone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed zone edges in degrees and equal-area metres."""
    return Z.zone_edges(raw(spark, data_dir, "zone_vertices"))


def zone_ring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every zone ring, with reasons for rejection."""
    return Z.ring_audit(raw(spark, data_dir, "zone_vertices"))


def zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-area size of each zone (valid rings)."""
    return Z.zone_areas(raw(spark, data_dir, "zone_vertices"))


def point_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone containing each emitting pixel's centre point."""
    return Z.point_zones(G.emitting_cells(stored_pixels(spark, data_dir)), raw(spark, data_dir, "zone_vertices"))


def dashboard_cells_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-cell CO2 per cell, flag, year and overlapping zone."""
    return P.dashboard_cells(pixel_year_flag(spark, data_dir), coverage(spark, data_dir), COVERAGE_BOUND)


def cell_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emitting cell: zone pieces, their areas and total covered area."""
    return P.cell_area_summary(cell_zone_area(spark, data_dir))


def multi_zone_cells(spark: SparkSession, data_dir: str, zone: int | None = None) -> DataFrame:
    """Emitting cells overlapping two or more zones."""
    return P.multi_zone_cells(cell_zone_area(spark, data_dir), zone)


def area_share_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cell in each zone against the full cell area."""
    return P.fixed_area_shares(cell_zone_area(spark, data_dir))


def zone_cell_co2(spark: SparkSession, data_dir: str, zone: int = 41) -> DataFrame:
    """Per-cell CO2 of one zone, split by area share."""
    return P.zone_cell_co2(pixel_year_flag(spark, data_dir), area_share(spark, data_dir), zone)


def broadcast_map(pixels: DataFrame) -> DataFrame:
    """Annual CO2 per cell and flag of broadcasting vessels, from the pixel rollup."""
    return pixels.filter(F.col("flag") != DARK_FLAG).select(
        "lon_bin", "lat_bin", "year", "flag", F.col("emissions_co2_mt").alias("co2"))


def dark_map(pixels: DataFrame) -> DataFrame:
    """Annual CO2 per cell of satellite-only vessels, from the pixel rollup."""
    return pixels.filter(F.col("flag") == DARK_FLAG).select(
        "lon_bin", "lat_bin", "year", F.col("emissions_co2_mt").alias("co2"))


def map_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual CO2 per cell and flag of broadcasting vessels."""
    return broadcast_map(pixel_year_flag(spark, data_dir))


def map_dark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual CO2 per cell of satellite-only vessels; the broadcast source is not read."""
    ais, dark = emissions_sources(spark, data_dir)
    return dark_map(E.pixel_year_flag(E.union_emissions(ais.where(F.lit(False)), E.attributed_months(dark))))


def pollutant_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-flag-year emissions with one row per pollutant."""
    return X.pollutant_long(zone_flag_year_frame(spark, data_dir))


def zone_mean_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly CO2 per zone."""
    return X.zone_mean_co2(zone_flag_year_frame(spark, data_dir))


def cell_mean_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly CO2 per cell, rescaled to 0..1."""
    return X.cell_mean_rescaled(pixel_year_flag(spark, data_dir))


def dark_ratio_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satellite-only to broadcast CO2 per cell."""
    return X.dark_ratio_by_cell(emissions_union_frame(spark, data_dir))


def lump_other(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """CO2 per vessel class with small classes lumped into 'other'."""
    return X.lump_other(emissions_union_frame(spark, data_dir), k)


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share of CO2 across vessel classes."""
    return X.cumulative_share(emissions_union_frame(spark, data_dir))


def class_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 by year, flag and class with subtotals."""
    return X.class_year_totals(emissions_union_frame(spark, data_dir))


def class_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by length class and vessel class with share in class."""
    return X.class_count_share(emissions_union_frame(spark, data_dir))


def boxplot_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of row CO2 per vessel class."""
    return X.boxplot_by_class(emissions_union_frame(spark, data_dir))


def boxplot_by_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of row CO2 per vessel class."""
    return X.boxplot_by_class_approx(emissions_union_frame(spark, data_dir))


def pollutant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of all nine pollutants, overall and by flag, vessel class and length class."""
    return X.pollutant_totals(emissions_union_frame(spark, data_dir))


def catch_status_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported catch per water area and data-quality symbol, with the names of both."""
    return C.status_by_area(raw(spark, data_dir, "capture_quantity"), raw(spark, data_dir, "water_areas"),
                            raw(spark, data_dir, "status_symbols"))


# ---------------------------------------------------------------- audits of catch vs emissions

def catch_loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch of both sources that meets no emissions, per zone and overall, with the flags lost; warns of any loss."""
    loss = staged(AU.catch_loss_by_source(catch_clean_frame(spark, data_dir), alt_catch_clean_frame(spark, data_dir),
                                          zone_totals(spark, data_dir)))
    for row in loss.where("scope = 'all' and catch_lost > 0").collect():
        log.warning("%s catch: %.6g of %.6g tonnes meet no emissions", row.source, row.catch_lost, row.catch_total)
    return loss


def emissions_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every tonne of the raw files ends, per year and pollutant."""
    ais, dark = emissions_sources(spark, data_dir)
    pixels = staged(pixel_year_flag(spark, data_dir))
    shares = coverage(spark, data_dir)
    combined = _primary_parts(spark, data_dir, zfy=staged(P.zone_flag_year(pixels, shares, COVERAGE_BOUND)))[3]
    return AU.emissions_balance(ais, dark, pixels, shares, combined)


def catch_loss_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch before and after matching to emitting flags, per zone and overall."""
    return AU.catch_loss_by_zone(catch_clean_frame(spark, data_dir), zone_flag_year_frame(spark, data_dir))


def lost_flags_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, emitting flags without catch there."""
    return AU.lost_flags_by_zone(zone_flag_year_frame(spark, data_dir), catch_clean_frame(spark, data_dir))


def flags_without_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags with catch but no emissions anywhere."""
    return AU.flags_without_emissions(catch_clean_frame(spark, data_dir), zone_flag_year_frame(spark, data_dir))


# ---------------------------------------------------------------- reports

def epuc_group_year(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """CO2 per tonne of catch by species group and year."""
    return R.epuc_group_year(attribution_primary_frame(spark, data_dir, published=published))


def epuc_zone_year(spark: SparkSession, data_dir: str, exclude_zones: Sequence[int] = (),
                   published: str | None = None) -> DataFrame:
    """CO2 per tonne of catch by zone and year."""
    return R.epuc_zone_year(attribution_primary_frame(spark, data_dir, published=published), exclude_zones)


def spotlight_group(spark: SparkSession, data_dir: str, zone: int = 77,
                    isscaap_group: str = "Salmons, trouts, smelts", published: str | None = None) -> DataFrame:
    """Yearly CO2 and catch of one species group in one zone."""
    return R.spotlight(attribution_primary_frame(spark, data_dir, published=published), zone, isscaap_group)


def epuc_flag_year(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """CO2 per tonne of catch by flag and year."""
    return R.epuc_flag_year(attribution_primary_frame(spark, data_dir, published=published))


def unmatched_emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of attributed CO2 that found no reported catch."""
    return R.unmatched_emissions_by_year(combined_allocation_frame(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Yearly CO2, catch, CO2 per catch and percent changes."""
    return R.yearly_trend(attribution_primary_frame(spark, data_dir, published=published))


def co2e_yearly(spark: SparkSession, data_dir: str, gwp_ch4: float = GWP20_CH4, gwp_n2o: float = GWP20_N2O,
                published: str | None = None) -> DataFrame:
    """Yearly CO2-equivalent and CO2e per tonne of catch."""
    return R.co2e_yearly(attribution_primary_frame(spark, data_dir, published=published), gwp_ch4, gwp_n2o)


def group_year_flag(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """CO2 and catch per species group, year and flag."""
    return R.group_year_flag(attribution_primary_frame(spark, data_dir, published=published))


def top_flags_yearly(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Yearly CO2 of the ten largest flags."""
    return R.top_flags_yearly(attribution_primary_frame(spark, data_dir, published=published))


def top_groups_yearly(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Yearly CO2 and catch of the ten largest species groups."""
    return R.top_groups_yearly(attribution_primary_frame(spark, data_dir, published=published))


def species_cost(spark: SparkSession, data_dir: str, species_identifier: int = 1000000) -> DataFrame:
    """Yearly CO2 by flag of one species, with rows and CO2 per row."""
    return R.species_cost(combined_allocation_frame(spark, data_dir), species_identifier)


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of both catch-source attributions compared."""
    zfy = zone_totals(spark, data_dir)
    return R.source_totals(zfy, attribution_primary_frame(spark, data_dir, zfy=zfy),
                           attribution_alt_frame(spark, data_dir, zfy))


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions per unit catch by species group from both sources on shared rows."""
    zfy = zone_totals(spark, data_dir)
    return R.source_comparison(attribution_primary_frame(spark, data_dir, zfy=zfy),
                               attribution_alt_frame(spark, data_dir, zfy))


def source_comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the per-group source comparison."""
    return R.source_comparison_long(source_comparison(spark, data_dir))


def epuc_same_window(spark: SparkSession, data_dir: str, first_year: int = 2016, last_year: int = 2019
                     ) -> DataFrame:
    """Emissions per unit catch of both sources over the same years."""
    zfy = zone_totals(spark, data_dir)
    return R.epuc_same_window(attribution_primary_frame(spark, data_dir, zfy=zfy),
                              attribution_alt_frame(spark, data_dir, zfy), first_year, last_year)


def epuc_change_drivers(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Each year's change in CO2 per tonne of catch, by the mix of species groups and the rates within them."""
    return R.epuc_change_drivers(staged(epuc_group_year(spark, data_dir, published)))


# ---------------------------------------------------------------- vessel flags

def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.flag_match(raw(spark, data_dir, "vessel_flags"))


def flag_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel-year with its home country and whether its flag matches."""
    return _matched(spark, data_dir)


def flag_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of vessel-years per match status."""
    return V.match_counts(_matched(spark, data_dir))


def flag_match_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly CO2 share and total CO2 per match status."""
    return V.match_emissions(_matched(spark, data_dir))


def flag_overestimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag, share of its CO2 from vessels whose home differs."""
    return V.emissions_leaving_by_flag(_matched(spark, data_dir))


def flag_overestimate_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten flags with the most CO2 from mismatched vessels."""
    return V.top_k(flag_overestimate(spark, data_dir), "flag",
                   ["total_emissions", "percent_emissions_leaving_by_flag"])


def flag_underestimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home country, share of its CO2 from vessels flagged elsewhere."""
    return V.emissions_arriving_by_home(_matched(spark, data_dir))


def flag_underestimate_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten home countries with the most CO2 from vessels flagged elsewhere."""
    return V.top_k(flag_underestimate(spark, data_dir), "home",
                   ["total_emissions", "percent_emissions_arriving_by_home"])


def vessels_per_flag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vessels per flag and year."""
    return V.vessels_per_flag_approx(raw(spark, data_dir, "vessel_flags"))


def major_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few vessels make half of each flag's yearly CO2."""
    return V.major_emitters(staged(V.vessel_totals(raw(spark, data_dir, "vessel_flags"))))


# ---------------------------------------------------------------- deliveries

def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows came more than once, and the CO2 or catch that their extra copies add, per source and year."""
    month = F.year(E.month_date())
    sources = (("ais_emissions", month, "emissions_co2_mt"), ("dark_emissions", month, DARK_SOURCE_COLS[0]),
               ("capture_quantity", F.col("period"), "value"), ("region_catch", F.col("year"), "tonnes"),
               ("vessel_flags", F.col("year"), "emissions_co2_mt"))
    parts = [AU.repeated_rows(raw(spark, data_dir, name), name, year, amount) for name, year, amount in sources]
    return reduce(DataFrame.unionByName, parts)
