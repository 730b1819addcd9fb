"""Allocation of zone emissions to flag and species by catch share.

Two rules, then their union:
  * pool: each zone-year's satellite-only ('DARK') emissions go to every
    reporting (flag, species) of the zone-year by its share of the zone-year catch;
  * own: each flag's own zone-year emissions go to its species by their share
    of the flag's catch there.
The tables met here are aggregates at the (zone, year[, flag]) grain. Shares
come from a group total joined back (an aggregate, not a window), so a hot
zone-year never has to sit whole in one task; each rule is one full outer join
on the group keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import per_pollutant, ratio
from marinecarbon.functions.joins import bounded_broadcast, full_join, join_on
from marinecarbon.schema import DARK_FLAG, NO_CATCH_SPECIES_ID, POLLUTANTS, POOL_COLS, TOTAL_COLS


@dataclass(frozen=True)
class CatchSpec:
    """Column roles of a catch table: the species key and the tonnes column."""

    species: str = "species_identifier"
    tons: str = "catch_tons"


PRIMARY = CatchSpec()
ALT = CatchSpec(species="species", tons="alt_catch_tons")


def allocate_pool(catch: DataFrame, zfy: DataFrame, spec: CatchSpec = PRIMARY, n2o_parity: bool = False,
                  keep_unmatched_pools: bool = True) -> DataFrame:
    """Share each zone-year DARK pool among the zone-year's catch rows.

    Matched catch row: dist_non_broad_P_mt = tons / zone-year tons x pool P.
    Catch without a pool: dist NULL. Pool without catch: one row with flag and
    species NULL and the whole pool (dropped when ``keep_unmatched_pools`` is
    false). ``n2o_parity`` reproduces the published tables, whose no-catch row
    carries the CH4 amount as N2O. Catch without a zone (a file
    whose path names none) stays, and meets only a pool without one.
    """
    sp, tons = spec.species, spec.tons
    c = catch.select("zone", "year", "flag", sp, F.col(tons).alias("total_tons_by_species"))
    zy_tot = c.groupBy("zone", "year").agg(F.sum("total_tons_by_species").alias("_zy_tons"))
    shared = join_on(c, zy_tot, ["zone", "year"], null_safe=["zone"]).select(
        "zone", "year", "flag", sp, "total_tons_by_species",
        ratio("total_tons_by_species", "_zy_tons").alias("_share"), F.lit(True).alias("_has_catch"))
    pool = zfy.filter(F.col("flag") == DARK_FLAG).select("zone", "year", *per_pollutant("emissions_{p}_mt AS _pool_{p}"))
    if keep_unmatched_pools:
        j = full_join(shared, pool, ["zone", "year"], null_safe=["zone"])
    else:
        j = join_on(shared, pool, ["zone", "year"], "left", null_safe=["zone"])
    dist = [f"CASE WHEN _has_catch IS NULL THEN _pool_{'ch4' if (n2o_parity and p == 'n2o') else p} "
            f"ELSE _share * _pool_{p} END AS {d}" for p, d in zip(POLLUTANTS, POOL_COLS)]
    return j.selectExpr("zone", "year", "flag", sp, "total_tons_by_species", *dist)


def allocate_own(catch: DataFrame, zfy: DataFrame, spec: CatchSpec = PRIMARY) -> DataFrame:
    """Share each flag's own zone-year emissions among its species by catch.

    Keys match NULL-safely (a NULL flag meets only NULL). Emissions without
    catch: one row with species NULL and the full amounts. Catch without
    emissions: dist NULL.
    """
    sp, tons = spec.species, spec.tons
    keys = ["zone", "year", "flag"]
    c = catch.select("zone", "year", "flag", sp, F.col(tons).alias("_tons"))
    tot = c.groupBy(*keys).agg(F.sum("_tons").alias("_flag_tons"))
    shared = join_on(c, tot, keys, null_safe=["zone", "flag"]).select(
        *keys, sp, ratio("_tons", "_flag_tons").alias("_share"), F.lit(True).alias("_has_catch"))
    own = zfy.filter(F.col("flag") != DARK_FLAG).select(*keys, *per_pollutant("emissions_{p}_mt AS _own_{p}"))
    j = full_join(shared, own, keys, null_safe=["zone", "flag"])
    return j.select(*keys, sp, *per_pollutant(
        "CASE WHEN _has_catch IS NULL THEN _own_{p} ELSE _share * _own_{p} END AS dist_broad_{p}_mt"))


def combine_allocations(own: DataFrame, pool: DataFrame, spec: CatchSpec = PRIMARY,
                        no_catch_sentinel: int | None = NO_CATCH_SPECIES_ID) -> DataFrame:
    """Full NULL-safe match of both allocations into total_P_mt = own part + pool part (missing = 0).

    Both sides are unique on (zone, year, flag, species). A NULL species
    becomes ``no_catch_sentinel`` when one is given.
    """
    sp = spec.species
    keys = ["zone", "year", "flag", sp]
    j = full_join(own, pool, keys, null_safe=["zone", "flag", sp])
    species = F.col(sp) if no_catch_sentinel is None else F.coalesce(
        F.col(sp), F.lit(no_catch_sentinel).cast(own.schema[sp].dataType))
    return j.select(
        "zone", "year", "flag", species.alias(sp), "total_tons_by_species",
        *per_pollutant("coalesce(dist_broad_{p}_mt, 0D) + coalesce(dist_non_broad_{p}_mt, 0D) AS total_{p}_mt"))


SPECIES_KEY_COLS = ["name_en", "scientific_name", "major_group", "isscaap_group", "isscaap"]


def enrich_species(combined: DataFrame, species_key: DataFrame) -> DataFrame:
    """Attach species names and groups by identifier (sentinels match nothing)."""
    k = bounded_broadcast(species_key.select(F.col("identifier").alias("_id"), *SPECIES_KEY_COLS))
    j = combined.join(k, combined["species_identifier"] == k["_id"], "left")
    return j.select("zone", "year", "flag", *SPECIES_KEY_COLS, "species_identifier",
                    "total_tons_by_species", *TOTAL_COLS)


def alt_catch_for_allocation(alt_catch: DataFrame) -> DataFrame:
    """Second-source catch at the (zone, year, flag, species) grain; only positive tonnes form shares."""
    return (alt_catch.groupBy("zone", "year", "flag", "species").agg(F.sum("alt_catch_tons").alias("alt_catch_tons"))
            .filter(F.col("alt_catch_tons") > 0))


def attribute(catch: DataFrame, zfy: DataFrame, spec: CatchSpec = PRIMARY, n2o_parity: bool = False,
              no_catch_sentinel: int | None = NO_CATCH_SPECIES_ID) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pool allocation, own allocation and their combination for one catch source."""
    pool = allocate_pool(catch, zfy, spec, n2o_parity)
    own = allocate_own(catch, zfy, spec)
    return pool, own, combine_allocations(own, pool, spec, no_catch_sentinel)
