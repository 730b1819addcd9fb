"""Cleaning of the two catch sources into tonnes per zone, year, flag and species.

Primary source: reported capture quantities keyed by numeric country code and
3-letter species code, enriched from the country and species code lists.
Second source: per-zone catch files keyed by fishing-entity name, resolved to
flag codes through the flag key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import ratio, sum0
from marinecarbon.functions.joins import bounded_broadcast
from marinecarbon.functions.ranking import row_number_by
from marinecarbon.schema import (
    ALT_END_USE, ALT_SECTOR, EXCLUDED_GROUP_PATTERN, EXCLUDED_GROUPS, FISHING_ZONES,
    MIN_YEAR_EXCLUSIVE, TARGET_MAJOR_GROUPS, UNKNOWN_SPECIES_ID,
)

SPECIES_FILTER_COLS = ["x3a_code", "identifier", "scientific_name", "isscaap_group_en", "major_group"]


def target_species(species_groups: DataFrame) -> DataFrame:
    """Species kept for attribution: target major groups, minus freshwater, corals and river eels.

    A species with no species-group name is dropped too (its group is unknown).
    """
    g = F.col("isscaap_group_en")
    keep = (
        F.col("major_group").isin(*TARGET_MAJOR_GROUPS)
        & g.isNotNull()
        & ~F.lower(g).contains(EXCLUDED_GROUP_PATTERN)
        & ~g.isin(*EXCLUDED_GROUPS)
    )
    return species_groups.filter(keep).select(*SPECIES_FILTER_COLS)


def join_catch_attributes(capture: DataFrame, countries: DataFrame, species_groups: DataFrame) -> DataFrame:
    """Every capture row with country and species attributes (NULL without a match), unfiltered."""
    c = bounded_broadcast(countries.select(
        F.col("un_code"), "iso3_code", F.col("name_en").alias("country_name"), "continent_group_en"))
    s = bounded_broadcast(species_groups.select(
        "x3a_code", "identifier", "scientific_name", "isscaap_group_en", "major_group"))
    j = (capture.join(c, capture["country_un_code"] == c["un_code"], "left")
         .join(s, capture["species_alpha_3_code"] == s["x3a_code"], "left"))
    return j.select(
        "country_un_code", "species_alpha_3_code", "area_code", "period", "value",
        "iso3_code", "country_name", "continent_group_en",
        "identifier", "scientific_name", "isscaap_group_en", "major_group",
    )


def prepare_catch(capture: DataFrame, countries: DataFrame, species_groups: DataFrame,
                  zones: Sequence[int] = FISHING_ZONES, min_year: int = MIN_YEAR_EXCLUSIVE) -> DataFrame:
    """Reported catch as tonnes per (zone, year, flag, species_identifier).

    flag is the ISO3 code of the reporting country; species_identifier is the
    id of a kept species (see :func:`target_species`). Groups summing to 0 are
    dropped and an unknown species becomes the sentinel 1000000. The year and
    zone filters run before the joins and are pushed to the scan.
    """
    rows = capture.filter((F.col("period") > min_year) & F.col("area_code").isin(*zones)).select(
        "country_un_code", "species_alpha_3_code", "area_code", "period", "value")
    c = bounded_broadcast(countries.select("un_code", "iso3_code"))
    s = bounded_broadcast(target_species(species_groups).select("x3a_code", "identifier"))
    j = (rows.join(c, rows["country_un_code"] == c["un_code"], "left")
         .join(s, rows["species_alpha_3_code"] == s["x3a_code"], "left"))
    g = (j.groupBy(F.col("area_code").alias("zone"), F.col("period").alias("year"),
                   F.col("iso3_code").alias("flag"), F.col("identifier").alias("species_identifier"))
         .agg(sum0("value").alias("catch_tons"))
         .filter(F.col("catch_tons") != 0))
    return g.select(
        F.col("zone").cast("int"), F.col("year").cast("int"), "flag",
        F.coalesce(F.col("species_identifier"), F.lit(UNKNOWN_SPECIES_ID).cast("bigint")).alias("species_identifier"),
        "catch_tons",
    )


# Names of the FAO major fishing areas and their water kind (marine or inland),
# the extra code table that names the area codes of reported catch.
FISHING_AREA_NAMES: tuple[tuple[int, str, str], ...] = (
    (1, "Africa - Inland waters", "Inland"),
    (2, "America, North - Inland waters", "Inland"),
    (3, "America, South - Inland waters", "Inland"),
    (4, "Asia - Inland waters", "Inland"),
    (5, "Europe - Inland waters", "Inland"),
    (6, "Oceania - Inland waters", "Inland"),
    (7, "Former USSR area - Inland waters", "Inland"),
    (8, "Antarctica - Inland waters", "Inland"),
    (18, "Arctic Sea", "Marine"),
    (21, "Atlantic, Northwest", "Marine"),
    (27, "Atlantic, Northeast", "Marine"),
    (31, "Atlantic, Western Central", "Marine"),
    (34, "Atlantic, Eastern Central", "Marine"),
    (37, "Mediterranean and Black Sea", "Marine"),
    (41, "Atlantic, Southwest", "Marine"),
    (47, "Atlantic, Southeast", "Marine"),
    (48, "Atlantic, Antarctic", "Marine"),
    (51, "Indian Ocean, Western", "Marine"),
    (57, "Indian Ocean, Eastern", "Marine"),
    (58, "Indian Ocean, Antarctic and Southern", "Marine"),
    (61, "Pacific, Northwest", "Marine"),
    (67, "Pacific, Northeast", "Marine"),
    (71, "Pacific, Western Central", "Marine"),
    (77, "Pacific, Eastern Central", "Marine"),
    (81, "Pacific, Southwest", "Marine"),
    (87, "Pacific, Southeast", "Marine"),
    (88, "Pacific, Antarctic", "Marine"),
)


def fishing_area_table(spark: SparkSession) -> DataFrame:
    """The fishing-area code table as a DataFrame (area_code, area_name, water_area)."""
    return spark.createDataFrame(list(FISHING_AREA_NAMES), "area_code int, area_name string, water_area string")


def attach_area_names(capture: DataFrame, areas: DataFrame) -> DataFrame:
    """Capture rows with the fishing-area name and water kind of their area code (NULL if unlisted)."""
    a = F.broadcast(areas.select("area_code", "area_name", "water_area"))
    return capture.join(a, "area_code", "left").select(*capture.columns, "area_name", "water_area")


def status_by_area(capture: DataFrame, areas: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows and tonnes per water area and data-quality symbol, and the symbol's share of the area's catch.

    Areas and symbols that the code lists do not name stay, without a name. The
    window runs on one row per area and symbol.
    """
    g = capture.groupBy("area_code", "status").agg(F.count(F.lit(1)).alias("rows"), sum0("value").alias("tonnes"))
    share = ratio(F.col("tonnes"), F.sum("tonnes").over(Window.partitionBy("area_code")))
    a = areas.select("code", F.col("name_en").alias("area_name"), F.col("inland_marine_group_en").alias("area_kind"),
                     F.col("ocean_group_en").alias("ocean"))
    s = symbols.select("symbol", F.col("name_en").alias("status_name"))
    j = (g.withColumn("share", share).join(a, F.col("area_code") == F.col("code"), "left")
         .join(s, F.col("status") == F.col("symbol"), "left"))
    return j.select("area_code", "status", "area_name", "area_kind", "ocean", "status_name", "rows", "tonnes", "share")


def zone_from_path(path_col: str = "source_file"):
    """Zone number written right after the first 'area ' of a file path; NULL when no digits follow."""
    digits = F.regexp_extract(F.col(path_col), r"^.*?area (\d*)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def files_by_zone(region_catch: DataFrame) -> DataFrame:
    """One row per source file of the second catch source: its zone and row count."""
    return (region_catch.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
            .select("source_file", zone_from_path().alias("zone"), "rows"))


def _flag_lookup(flag_key: DataFrame) -> DataFrame:
    # sau_name is unique where not NULL; NULL names never match, so they are dropped
    # here and cannot fan a NULL entity out to many flags.
    return bounded_broadcast(
        flag_key.filter(F.col("sau_name").isNotNull())
        .groupBy(F.col("sau_name").alias("_entity")).agg(F.min("iso3_code").alias("_flag")))


def entity_flags(region_catch: DataFrame, flag_key: DataFrame) -> DataFrame:
    """Per fishing entity of the second source: resolved flag, whether the key matched, rows and tonnes."""
    per = region_catch.groupBy("fishing_entity").agg(
        F.count(F.lit(1)).alias("rows"), sum0("tonnes").alias("tonnes"))
    k = _flag_lookup(flag_key)
    j = per.join(k, per["fishing_entity"] == k["_entity"], "left")
    return j.select("fishing_entity", F.col("_flag").alias("flag"),
                    F.col("_entity").isNotNull().alias("matched"), "rows",
                    "tonnes")


def prepare_alt_catch(region_catch: DataFrame, flag_key: DataFrame, min_year: int = MIN_YEAR_EXCLUSIVE,
                      sector: str = ALT_SECTOR, end_use: str = ALT_END_USE) -> DataFrame:
    """Second catch source as tonnes per (zone, year, flag, species, common_name, commercial_group).

    zone comes from the file path; flag from the flag key by exact entity name.
    Only industrial catch for direct human consumption after ``min_year`` is kept.
    """
    rows = region_catch.filter(
        (F.col("year") > min_year) & (F.col("fishing_sector") == sector) & (F.col("end_use_type") == end_use))
    k = _flag_lookup(flag_key)
    j = rows.join(k, rows["fishing_entity"] == k["_entity"], "left")
    return (j.groupBy(zone_from_path().alias("zone"), F.col("year").cast("int").alias("year"),
                      F.col("_flag").alias("flag"), F.col("scientific_name").alias("species"),
                      "common_name", "commercial_group")
            .agg(sum0("tonnes").alias("alt_catch_tons")))


def catch_value_counts(capture: DataFrame, countries: DataFrame) -> DataFrame:
    """Row counts per (flag, species code), most frequent first, with a dense position."""
    c = bounded_broadcast(countries.select("un_code", "iso3_code"))
    j = capture.join(c, capture["country_un_code"] == c["un_code"], "left")
    counts = j.groupBy(F.col("iso3_code").alias("flag"), "species_alpha_3_code").agg(
        F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc_nulls_last("flag"), F.asc_nulls_last("species_alpha_3_code")]
    return row_number_by(counts, order, "rank")


def species_per_flag(catch: DataFrame) -> DataFrame:
    """Distinct species (sentinel counted once) and total catch per flag."""
    return catch.groupBy("flag").agg(
        F.countDistinct("species_identifier").alias("n_species"), sum0("catch_tons").alias("catch_tons"))
