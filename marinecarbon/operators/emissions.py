"""Emission sources: union of broadcast and satellite-only rows, pixel rollups, audits.

Broadcast (AIS) rows carry a flag state; satellite-only rows carry none and
get the sentinel flag 'DARK'. Both are monthly rows per 1-degree pixel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import per_pollutant, ratio
from marinecarbon.functions.joins import join_on
from marinecarbon.schema import (
    DARK_FLAG, DARK_SOURCE_COLS, EMISSION_COLS, FISHING_CLASSES, MIN_YEAR_EXCLUSIVE, POLLUTANTS, UNKNOWN_FLAG,
)

UNION_COLS = [
    "year_month", "flag", "vessel_class", "lon_bin", "lat_bin", "length_size_class_percentile",
    "fishing_activity", "hours", "kw_hours", *EMISSION_COLS,
]
PIXEL_KEYS = ["lon_bin", "lat_bin", "year", "flag"]


def month_date(month_col: str = "month"):
    """The month text parsed as a date (NULL when it is not a valid yyyy-MM-dd date)."""
    return F.try_to_date(F.col(month_col), "yyyy-MM-dd")


def year_month(month_col: str = "month"):
    """'YYYY-MM' label of a month text."""
    return F.date_format(month_date(month_col), "yyyy-MM")


def union_emissions(ais: DataFrame, dark: DataFrame, classes: Sequence[str] = FISHING_CLASSES,
                    with_source: bool = False) -> DataFrame:
    """Stack fishing-class broadcast rows and all satellite-only rows into one monthly table.

    A broadcast row without a flag gets 'UNK'; satellite rows get 'DARK' and no
    vessel attributes. Repeated rows stay. ``with_source`` adds a ``source``
    column ('ais' / 'dark') for audits.
    """
    ym = "date_format(try_to_date(month, 'yyyy-MM-dd'), 'yyyy-MM') AS year_month"
    a = ais.filter(F.col("vessel_class").isin(*classes)).selectExpr(
        ym, f"coalesce(flag, '{UNKNOWN_FLAG}') AS flag", "vessel_class", "lon_bin", "lat_bin",
        "length_size_class_percentile", "fishing_activity", "hours", "kw_hours", *EMISSION_COLS,
        *(["'ais' AS source"] if with_source else []))
    d = dark.selectExpr(
        ym, f"'{DARK_FLAG}' AS flag", "CAST(NULL AS STRING) AS vessel_class", "lon_bin", "lat_bin",
        "length_size_class_percentile", "CAST(NULL AS STRING) AS fishing_activity",
        "CAST(NULL AS DOUBLE) AS hours", "CAST(NULL AS DOUBLE) AS kw_hours",
        *[f"{src} AS {dst}" for src, dst in zip(DARK_SOURCE_COLS, EMISSION_COLS)],
        *(["'dark' AS source"] if with_source else []))
    return a.unionByName(d)


def with_year(union: DataFrame) -> DataFrame:
    """Add the integer year of ``year_month``."""
    return union.withColumn("year", F.substring("year_month", 1, 4).try_cast("int"))


def attributed_months(source: DataFrame, min_year: int = MIN_YEAR_EXCLUSIVE) -> DataFrame:
    """Rows of an emission source for months after ``min_year``, as a plain text comparison that the scan can apply."""
    return source.filter(F.col("month") >= str(min_year + 1))


def kept_rows(source: DataFrame, min_year: int | None = None, classes: Sequence[str] = FISHING_CLASSES) -> DataFrame:
    """Rows of an emission source that belong in the union, or with ``min_year`` in the rollup of later years."""
    kept = source.filter(F.col("vessel_class").isin(*classes)) if "vessel_class" in source.columns else source
    return kept if min_year is None else attributed_months(kept, min_year).filter(F.year(month_date()) > min_year)


def pixel_year_flag(union: DataFrame, min_year: int = MIN_YEAR_EXCLUSIVE, with_rows: bool = False) -> DataFrame:
    """Nine pollutant sums per (lon_bin, lat_bin, year, flag) for years after ``min_year``.

    A partial aggregate runs before the shuffle, so a flag that holds a large
    share of the rows is combined map-side and never lands whole in one task.
    ``with_rows`` adds the number of union rows behind each sum.
    """
    y = with_year(union).filter(F.col("year") > min_year)
    count = [F.count(F.lit(1)).alias("rows")] if with_rows else []
    return (y.groupBy(*PIXEL_KEYS).agg(*per_pollutant("coalesce(sum(emissions_{p}_mt), 0D) AS emissions_{p}_mt"), *count)
            .select("lon_bin", "lat_bin", F.col("year").cast("int"), "flag", *EMISSION_COLS,
                    *(["rows"] if with_rows else [])))


def monthly_dates(ais: DataFrame, dark: DataFrame) -> DataFrame:
    """Every row of both sources with the month parsed: date, 'YYYY-MM' label and year."""
    def one(df: DataFrame, src: str) -> DataFrame:
        d = month_date()
        return df.select(F.lit(src).alias("source"), "month", d.alias("month_date"),
                         F.date_format(d, "yyyy-MM").alias("year_month"), F.year(d).alias("year"))
    return one(ais, "ais").unionByName(one(dark, "dark"))


def _stack_pollutants(df: DataFrame, keys: Sequence[str], pattern: str, value: str) -> DataFrame:
    """Wide-to-long over the nine pollutants: one row per key and pollutant."""
    return df.unpivot(list(keys), [pattern.format(p=p) for p in POLLUTANTS], "pollutant", value).withColumn(
        "pollutant", F.regexp_extract("pollutant", pattern.replace("{p}", "(.+)"), 1))


def union_totals_audit(ais: DataFrame, dark: DataFrame, classes: Sequence[str] = FISHING_CLASSES) -> DataFrame:
    """Rows and pollutant totals per source before and after the union, and whether they agree.

    One aggregate per side: the raw sources (fishing classes only for broadcast
    rows) and the union tagged by source. Totals agree within 1e-9 relative,
    which absorbs the order of floating-point additions.
    """
    sums = [F.sum(c).alias(c) for c in EMISSION_COLS]
    raw_a = ais.filter(F.col("vessel_class").isin(*classes)).agg(F.count(F.lit(1)).alias("rows"), *sums) \
        .withColumn("source", F.lit("ais"))
    raw_d = dark.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.sum(s).alias(d) for s, d in zip(DARK_SOURCE_COLS, EMISSION_COLS)]) \
        .withColumn("source", F.lit("dark"))
    before = _stack_pollutants(raw_a.unionByName(raw_d), ["source", "rows"], "emissions_{p}_mt", "total")
    u = union_emissions(ais, dark, classes, with_source=True)
    after = _stack_pollutants(u.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), *sums),
                              ["source", "rows"], "emissions_{p}_mt", "total")
    b = before.select("source", "pollutant", F.col("rows").alias("rows_in"), F.col("total").alias("total_in"))
    a = after.select(F.col("source").alias("_s"), F.col("pollutant").alias("_p"),
                     F.col("rows").alias("rows_out"), F.col("total").alias("total_out"))
    j = b.join(a, (b["source"] == a["_s"]) & (b["pollutant"] == a["_p"]), "left")
    rows_out = F.coalesce(F.col("rows_out"), F.lit(0).cast("bigint"))
    same_total = (F.col("total_in").isNull() & F.col("total_out").isNull()) | (
        F.abs(F.col("total_in") - F.col("total_out"))
        <= F.lit(1e-9) * F.greatest(F.abs(F.col("total_in")), F.lit(1.0)))
    return j.select("source", "pollutant", "rows_in", rows_out.alias("rows_out"), "total_in", "total_out",
                    ((F.col("rows_in") == rows_out) & F.coalesce(same_total, F.lit(False))).alias("ok"))


PRORATE_GROUP = ["month", "lon_bin", "lat_bin", "flag", "vessel_class", "length_size_class_percentile",
                 "hours", "kw_hours"]
PRORATE_CELL = ["month", "lon_bin", "lat_bin", "length_size_class_percentile"]


def prorate_by_ratio(ais: DataFrame, dark: DataFrame, classes: Sequence[str] = FISHING_CLASSES) -> DataFrame:
    """Older method: share each pixel-month-length cell's satellite-only emissions among its broadcast groups.

    factor = group's broadcast sum / cell's broadcast sum, per pollutant; the
    group's result is its own sum plus factor x the cell's satellite-only sum.
    Cells with satellite-only rows but no broadcast rows are dropped. The
    broadcast rows are read and partitioned by cell once; the sums per group,
    the sums per cell and the join with the other source all use that
    partitioning. A cell is a pixel, month and length class, so none is large.
    """
    cell = Window.partitionBy(*PRORATE_CELL)
    a = ais.filter(F.col("vessel_class").isin(*classes)).repartition(*PRORATE_CELL)
    g = a.groupBy(*PRORATE_GROUP).agg(*[F.sum(c).alias(c) for c in EMISSION_COLS]).select(
        "*", *[F.sum(c).over(cell).alias(f"_cell_{p}") for c, p in zip(EMISSION_COLS, POLLUTANTS)])
    c_dark = dark.groupBy(*PRORATE_CELL).agg(
        *[F.sum(s).alias(f"_dark_{p}") for s, p in zip(DARK_SOURCE_COLS, POLLUTANTS)])
    # A NULL length class meets no satellite-only cell, as equality never matches NULL.
    j = join_on(g, c_dark, PRORATE_CELL, "left")
    out = []
    for c, p in zip(EMISSION_COLS, POLLUTANTS):
        factor = ratio(F.col(c), F.col(f"_cell_{p}"))
        dark_part = factor * F.coalesce(F.col(f"_dark_{p}"), F.lit(0.0))
        out.append((F.col(c) + F.coalesce(dark_part, F.lit(0.0))).alias(c))
    return j.select(*PRORATE_GROUP, *out)


def class_summary(ais: DataFrame, classes: Sequence[str] = FISHING_CLASSES) -> DataFrame:
    """Distinct vessel classes of the broadcast source, row counts, and whether each counts as fishing."""
    return ais.groupBy("vessel_class").agg(F.count(F.lit(1)).alias("rows")).select(
        "vessel_class", "rows", F.coalesce(F.col("vessel_class").isin(*classes), F.lit(False)).alias("fishing"))
