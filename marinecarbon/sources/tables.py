"""Readers of the raw sources, each against its declared schema.

Parquet and CSV inputs are supported. A reader checks the required columns
from file metadata before any data is read, then projects to the declared
types; Catalyst drops the casts that are no-ops, so column pruning and filter
pushdown still reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marinecarbon.functions.exprs import blank_to_null, snake_columns
from marinecarbon.schema import DARK_SOURCE_COLS, EMISSION_COLS, OPTIONAL_COLUMNS, SOURCES


class SourceError(ValueError):
    """A source is missing, unknown, or does not carry the columns a job needs."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder of one Parquet file/folder per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def _format_of(path: str) -> str:
    p = path.rstrip("/").lower()
    return "csv" if p.endswith(".csv") or p.endswith(".csv.gz") or "*.csv" in p else "parquet"


def conform(df: DataFrame, name: str, lenient_types: bool = False) -> DataFrame:
    """Project ``df`` to the declared schema of source ``name``.

    Raises ``SourceError`` when a required column is absent; optional columns
    that are absent become NULL. With ``lenient_types`` (text inputs) a value
    that does not parse becomes NULL instead of failing the job.
    """
    schema: T.StructType = SOURCES[name]
    optional = set(OPTIONAL_COLUMNS.get(name, ()))
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise SourceError(f"{name}: required columns missing: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif lenient_types and not isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


_parquet_sources: dict[tuple, DataFrame] = {}


def _local_stamp(path: str) -> tuple | None:
    """(size, mtime) of a local file or of the newest file in a local folder; None when not local."""
    if not os.path.exists(path):
        return None
    if os.path.isfile(path):
        st = os.stat(path)
        return st.st_size, st.st_mtime_ns
    stamps = [(os.stat(os.path.join(d, f)).st_size, os.stat(os.path.join(d, f)).st_mtime_ns)
              for d, _, files in os.walk(path) for f in files]
    return len(stamps), sum(s for s, _ in stamps), max((m for _, m in stamps), default=0)


def read_source(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read raw source ``name`` from ``path`` (Parquet, or CSV with a header row).

    A Parquet source read earlier in the same session from an unchanged local
    path is reused, so composing many jobs does not re-read file footers.
    """
    if name not in SOURCES:
        raise SourceError(f"unknown source {name!r}")
    fmt = fmt or _format_of(path)
    if fmt == "parquet":
        stamp = _local_stamp(path)
        key = (spark.sparkContext.applicationId, os.path.abspath(path), name, stamp)
        df = _parquet_sources.get(key) if stamp is not None else None
        if df is None:
            df = conform(spark.read.parquet(path), name)
            if stamp is not None:
                _parquet_sources[key] = df
        return df
    if fmt != "csv":
        raise SourceError(f"{name}: unsupported format {fmt!r}")
    raw = snake_columns(spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path))
    if name == "region_catch" and "source_file" not in raw.columns:
        # The file path is URI-encoded ('%20' for a blank); a literal '+' is kept as is.
        encoded = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
        raw = raw.withColumn("source_file", F.url_decode(encoded))
    schema: T.StructType = SOURCES[name]
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and f.name in raw.columns]
    raw = raw.select(*[blank_to_null(c) if c in text else F.col(c) for c in raw.columns])
    return conform(raw, name, lenient_types=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source ``name`` from a data folder holding ``<name>.parquet``."""
    return read_source(spark, table_path(data_dir, name), name)


# Emission roles and the file-name markers that route a file to a role.
EMISSION_ROLES = ("ais", "dark")
_ROLE_MARKERS = (("dark", ("non_broadcasting", "nonbroadcasting", "non-broadcasting", "dark")),
                 ("ais", ("ais", "broadcasting")))


def route_emission_files(files: Iterable[str]) -> dict[str, str]:
    """Assign each emission file to its role by name; an unknown or extra file is an error."""
    roles: dict[str, str] = {}
    for f in files:
        base = os.path.basename(f.rstrip("/")).lower()
        role = next((r for r, marks in _ROLE_MARKERS if any(m in base for m in marks)), None)
        if role is None:
            raise SourceError(f"emission file {f!r} matches no source role")
        if role in roles:
            raise SourceError(f"two emission files for role {role!r}: {roles[role]!r}, {f!r}")
        roles[role] = f
    return roles


def file_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that a source's files have themselves, declared or not."""
    if _format_of(path) == "parquet":
        return spark.read.parquet(path).columns
    return snake_columns(spark.read.option("header", True).csv(path)).columns


def read_emission_sources(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read both emission sources from ``{'ais': path, 'dark': path}``.

    An unknown role is an error, as is a missing one. The pollutant columns of
    both sources (dark names without their ``_non_broadcasting`` infix) must be
    the same nine.
    """
    unknown = set(paths) - set(EMISSION_ROLES)
    if unknown:
        raise SourceError(f"unknown emission source(s): {', '.join(sorted(unknown))}")
    absent = set(EMISSION_ROLES) - set(paths)
    if absent:
        raise SourceError(f"emission source(s) missing: {', '.join(sorted(absent))}")
    ais = read_source(spark, paths["ais"], "ais_emissions")
    dark = read_source(spark, paths["dark"], "dark_emissions")
    # The sources as read are cut to their declared columns, so the files' own columns are compared.
    check_pollutant_columns(file_columns(spark, paths["ais"]), file_columns(spark, paths["dark"]))
    return {"ais": ais, "dark": dark}


def check_pollutant_columns(ais_cols: Iterable[str], dark_cols: Iterable[str]) -> None:
    """Fail when the pollutant columns of the two emission sources differ."""
    a = sorted(c for c in ais_cols if c.startswith("emissions_") and c.endswith("_mt"))
    d = sorted(c.replace("_non_broadcasting", "") for c in dark_cols
               if c.startswith("emissions_") and c.endswith("_non_broadcasting_mt"))
    if a != d or a != sorted(EMISSION_COLS):
        raise SourceError(f"pollutant columns differ: broadcast {a} vs satellite {d}")


# File-name markers of the three reported-catch tables, as the published catch
# download names them; any other file in a catch folder is not read.
CATCH_FILE_MARKERS = (
    ("capture_quantity", "Capture_Quantity"),
    ("country_groups", "CL_FI_COUNTRY_GROUPS"),
    ("species_groups", "CL_FI_SPECIES_GROUPS"),
)


def route_catch_files(files: Iterable[str]) -> dict[str, str]:
    """Assign catch files to their source by name; other files are skipped, a missing or doubled source fails."""
    roles: dict[str, str] = {}
    for f in files:
        base = os.path.basename(f.rstrip("/"))
        role = next((r for r, marker in CATCH_FILE_MARKERS if marker in base), None)
        if role is None:
            continue
        if role in roles:
            raise SourceError(f"two catch files for {role!r}: {roles[role]!r}, {f!r}")
        roles[role] = f
    missing = [r for r, _ in CATCH_FILE_MARKERS if r not in roles]
    if missing:
        raise SourceError(f"catch source(s) missing: {', '.join(missing)}")
    return roles


def read_catch_sources(spark: SparkSession, files: Iterable[str]) -> dict[str, DataFrame]:
    """The three reported-catch sources, routed by file name and read against their declared schemas."""
    return {role: read_source(spark, path, role) for role, path in route_catch_files(files).items()}


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of the files directly in ``folder`` whose name matches ``pattern``, on any file system Spark reads.

    Listed through the ``binaryFile`` source selecting only the path, so file
    contents are never read; the list (a handful of download files) is small.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path").distinct().collect())
    return sorted(r.path for r in files)


def read_emission_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> dict[str, DataFrame]:
    """Both emission sources from a download folder: every matching file is routed to its role by name
    (an unknown or doubled file fails) and read against its declared schema."""
    roles = route_emission_files(list_files(spark, folder, pattern))
    return read_emission_sources(spark, roles)


def read_catch_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> dict[str, DataFrame]:
    """The three reported-catch sources from a download folder, routed by file name."""
    return read_catch_sources(spark, list_files(spark, folder, pattern))


def emission_paths(data_dir: str) -> dict[str, str]:
    """Role -> path of both emission sources inside a data folder."""
    return {"ais": table_path(data_dir, "ais_emissions"), "dark": table_path(data_dir, "dark_emissions")}


__all__ = [
    "CATCH_FILE_MARKERS", "DARK_SOURCE_COLS", "SourceError", "conform", "emission_paths", "read_catch_sources",
    "list_files", "read_catch_folder", "read_emission_folder", "read_emission_sources", "read_source",
    "read_table", "route_catch_files", "route_emission_files",
    "table_path",
]
