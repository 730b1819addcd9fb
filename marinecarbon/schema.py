"""Declared schemas, domain constants and sentinels shared by every job.

Every raw source is read against one of the ``StructType`` values below, so a
missing column fails at read time instead of surfacing later as a NULL column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine pollutants carried by both emission sources, in report order.
POLLUTANTS: tuple[str, ...] = ("co2", "ch4", "n2o", "nox", "sox", "co", "vocs", "pm2_5", "pm10")

# Marine fishing zones (FAO major fishing areas) that take part in attribution.
FISHING_ZONES: tuple[int, ...] = (
    18, 21, 27, 31, 34, 37, 41, 47, 48, 51, 57, 58, 61, 67, 71, 77, 81, 87, 88,
)

# Vessel classes of the broadcast (AIS) source that count as fishing gear.
FISHING_CLASSES: tuple[str, ...] = (
    "fishing", "squid_jigger", "drifting_longlines", "pole_and_line", "other_fishing",
    "trollers", "fixed_gear", "pots_and_traps", "set_longlines", "set_gillnets",
    "trawlers", "dredge_fishing", "seiners", "purse_seines", "tuna_purse_seines",
    "other_purse_seines", "other_seines", "driftnets",
)

# Species major groups kept for catch attribution, and the species groups dropped.
TARGET_MAJOR_GROUPS: tuple[str, ...] = ("PISCES", "CRUSTACEA", "MOLLUSCA", "INVERTEBRATA AQUATICA")
EXCLUDED_GROUP_PATTERN = "freshwater"
EXCLUDED_GROUPS: tuple[str, ...] = ("Corals", "River eels")

# Years after this one are attributed; earlier rows are history only.
MIN_YEAR_EXCLUSIVE = 2015
# Last year of the primary catch series used by the trend reports.
LAST_CATCH_YEAR = 2022

# Flag sentinels: broadcast rows without a flag, and satellite-only rows.
UNKNOWN_FLAG = "UNK"
DARK_FLAG = "DARK"
# Species sentinels: catch of an unknown species, and emissions without any catch.
UNKNOWN_SPECIES_ID = 1000000
NO_CATCH_SPECIES_ID = 99999999

# Second catch source: only these rows count as commercial catch.
ALT_SECTOR = "Industrial"
ALT_END_USE = "Direct human consumption"

# Relative tolerance of the conservation checks (0.001 %).
CONSERVATION_TOLERANCE_PCT = 0.001


def measure_cols(prefix: str = "emissions_", suffix: str = "_mt") -> list[str]:
    """Column names of the nine pollutants with the given prefix and suffix."""
    return [f"{prefix}{p}{suffix}" for p in POLLUTANTS]


EMISSION_COLS = measure_cols()
DARK_SOURCE_COLS = measure_cols(suffix="_non_broadcasting_mt")
POOL_COLS = measure_cols("dist_non_broad_")
OWN_COLS = measure_cols("dist_broad_")
TOTAL_COLS = measure_cols("total_")


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

AIS_EMISSIONS = _fields(
    [("month", S), ("flag", S), ("vessel_class", S), ("lon_bin", I), ("lat_bin", I),
     ("length_size_class_percentile", I), ("fishing_activity", S), ("hours", D), ("kw_hours", D)]
    + [(c, D) for c in EMISSION_COLS]
)
DARK_EMISSIONS = _fields(
    [("month", S), ("lon_bin", I), ("lat_bin", I), ("length_size_class_percentile", I)]
    + [(c, D) for c in DARK_SOURCE_COLS]
)
CAPTURE_QUANTITY = _fields(
    [("country_un_code", I), ("species_alpha_3_code", S), ("area_code", I), ("period", I),
     ("value", D), ("status", S)]
)
REGION_CATCH = _fields(
    [("source_file", S), ("year", I), ("fishing_entity", S), ("fishing_sector", S),
     ("end_use_type", S), ("scientific_name", S), ("common_name", S), ("commercial_group", S),
     ("tonnes", D)]
)
VESSEL_FLAGS = _fields(
    [("ssvid", L), ("flag", S), ("top_visited_country_iso3", S), ("year", I), ("emissions_co2_mt", D)]
)
COUNTRY_GROUPS = _fields(
    [("un_code", I), ("iso3_code", S), ("name_en", S), ("continent_group_en", S), ("official_name_en", S)]
)
SPECIES_GROUPS = _fields(
    [("x3a_code", S), ("taxonomic_code", S), ("identifier", L), ("scientific_name", S),
     ("name_en", S), ("isscaap_group_en", S), ("major_group", S)]
)
SPECIES_KEY = _fields(
    [("identifier", L), ("name_en", S), ("scientific_name", S), ("major_group", S),
     ("isscaap_group", S), ("isscaap", I)]
)
FLAG_KEY = _fields([("iso3_code", S), ("fao_name", S), ("sau_name", S)])
ZONE_VERTICES = _fields(
    [("zone", I), ("part_id", I), ("ring_id", I), ("seq", I), ("lon", D), ("lat", D)]
)
MANAGED_WATERS = _fields(
    [("body", S), ("part_id", I), ("ring_id", I), ("seq", I), ("lon", D), ("lat", D)]
)
WATER_AREAS = _fields([("code", I), ("name_en", S), ("inland_marine_group_en", S), ("ocean_group_en", S)])
STATUS_SYMBOLS = _fields([("symbol", S), ("name_en", S)])

# Declared schema of every raw table, by table name.
SOURCES: dict[str, T.StructType] = {
    "ais_emissions": AIS_EMISSIONS,
    "dark_emissions": DARK_EMISSIONS,
    "capture_quantity": CAPTURE_QUANTITY,
    "region_catch": REGION_CATCH,
    "vessel_flags": VESSEL_FLAGS,
    "country_groups": COUNTRY_GROUPS,
    "species_groups": SPECIES_GROUPS,
    "species_key": SPECIES_KEY,
    "flag_key": FLAG_KEY,
    "zone_vertices": ZONE_VERTICES,
    "zone_revision": ZONE_VERTICES,
    "managed_waters": MANAGED_WATERS,
    "water_areas": WATER_AREAS,
    "status_symbols": STATUS_SYMBOLS,
}

# Columns a source must carry; optional ones (e.g. a status symbol) may be absent.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "capture_quantity": ("status",),
    "country_groups": ("official_name_en",),
    "species_groups": ("taxonomic_code", "name_en"),
}
