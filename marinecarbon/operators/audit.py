"""Conservation and loss audits of the attribution.

Audits are DataFrames (one row per check, zone and pollutant), so they run as
one aggregate per input on the cluster; only their failing rows, bounded by
zones x pollutants x checks, ever reach the Spark driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import pct_diff, per_pollutant, ratio, sum0
from marinecarbon.schema import (
    CONSERVATION_TOLERANCE_PCT, DARK_FLAG, FISHING_CLASSES, MIN_YEAR_EXCLUSIVE, NO_CATCH_SPECIES_ID, POLLUTANTS,
)

log = logging.getLogger(__name__)

AUDIT_COLS = ["check", "zone", "pollutant", "before", "after", "pct_diff", "status"]


class ConservationError(RuntimeError):
    """Emissions were lost or gained beyond tolerance during allocation."""


def _per_zone(df: DataFrame, template: str, prefix: str) -> DataFrame:
    return df.groupBy("zone").agg(*per_pollutant(f"coalesce(sum({template}), 0D) AS {prefix}{{p}}"))


def _status(tol_pct: float):
    return (F.when(F.col("before") == 0, "empty")
            .when(F.abs(F.col("pct_diff")) > tol_pct, "fail").otherwise("ok"))


def compare_totals(check: str, before: DataFrame, after: DataFrame, tol_pct: float = CONSERVATION_TOLERANCE_PCT
                   ) -> DataFrame:
    """Rows (check, zone, pollutant, before, after, pct_diff, status) from two long per-zone tables.

    Zones come from ``before``; a zone missing from ``after`` has after = 0.
    The tolerance is two-sided: gains and losses both fail.
    """
    j = before.join(after, ["zone", "pollutant"], "left").select(
        F.lit(check).alias("check"), "zone", "pollutant", "before",
        F.coalesce(F.col("after"), F.lit(0.0)).alias("after"))
    j = j.withColumn("pct_diff", pct_diff("after", "before"))
    return j.withColumn("status", _status(tol_pct)).select(*AUDIT_COLS)


def conservation_audit(zfy: DataFrame, pool: DataFrame, combined: DataFrame,
                       tol_pct: float = CONSERVATION_TOLERANCE_PCT) -> DataFrame:
    """Totals before and after each allocation stage, per zone and pollutant.

    'pool': DARK zone totals vs pool allocation; 'combined' and 'zone': all
    zone totals (DARK plus flags) vs the combined allocation. One aggregate per
    input at the zone grain, joined on zone and stacked into long form once.
    """
    z = zfy.groupBy("zone").agg(
        *per_pollutant(f"coalesce(sum(CASE WHEN flag = '{DARK_FLAG}' THEN emissions_{{p}}_mt END), 0D) AS dark_{{p}}"),
        *per_pollutant("coalesce(sum(emissions_{p}_mt), 0D) AS all_{p}"))
    pa = _per_zone(pool, "dist_non_broad_{p}_mt", "pool_")
    ca = _per_zone(combined, "total_{p}_mt", "tot_")
    w = z.join(pa, "zone", "left").join(ca, "zone", "left")
    entries = [f"'{check}', '{p}', {before}{p}, coalesce({after}{p}, 0D)"
               for check, before, after in (("pool", "dark_", "pool_"), ("combined", "all_", "tot_"),
                                            ("zone", "all_", "tot_"))
               for p in POLLUTANTS]
    long = w.selectExpr("zone", f"stack({len(entries)}, {', '.join(entries)}) AS (check, pollutant, before, after)")
    long = long.withColumn("pct_diff", pct_diff("after", "before"))
    return long.withColumn("status", _status(tol_pct)).select(*AUDIT_COLS)


def stage_audit(check: str, before: DataFrame, before_template: str, after: DataFrame, after_template: str,
                tol_pct: float = CONSERVATION_TOLERANCE_PCT) -> DataFrame:
    """One check of one allocation stage: per zone and pollutant, the sum of ``before_template`` over
    ``before`` against the sum of ``after_template`` over ``after`` ({p} names the pollutant).

    Zones come from ``before``; one aggregate per side at the zone grain, then
    the nine pollutants are stacked into rows. Output columns as
    :func:`conservation_audit`.
    """
    b = _per_zone(before, before_template, "b_")
    a = _per_zone(after, after_template, "a_")
    entries = ", ".join(f"'{p}', b_{p}, coalesce(a_{p}, 0D)" for p in POLLUTANTS)
    long = b.join(a, "zone", "left").selectExpr(
        f"'{check}' AS check", "zone", f"stack({len(POLLUTANTS)}, {entries}) AS (pollutant, before, after)")
    long = long.withColumn("pct_diff", pct_diff("after", "before"))
    return long.withColumn("status", _status(tol_pct)).select(*AUDIT_COLS)


def enforce(audit: DataFrame, on_fail: str = "raise", label: str = "attribution") -> list[dict]:
    """Act on failing audit rows: raise ``ConservationError`` or log a warning. Returns the failures."""
    fails = [r.asDict() for r in audit.filter(F.col("status") == "fail").collect()]
    if fails:
        msg = f"{label}: {len(fails)} zone/pollutant totals changed by more than tolerance, e.g. {fails[:3]}"
        if on_fail == "raise":
            raise ConservationError(msg)
        log.warning(msg)
    return fails


def catch_loss_by_zone(catch: DataFrame, zfy: DataFrame) -> DataFrame:
    """Catch before/after keeping only rows whose (zone, year, flag) has emissions, per zone and overall."""
    keys = zfy.select("zone", "year", "flag").distinct().withColumn("_kept", F.lit(True))
    j = catch.join(keys, ["zone", "year", "flag"], "left")
    g = j.rollup("zone").agg(
        sum0("catch_tons").alias("catch_before"),
        sum0(F.when(F.col("_kept"), F.col("catch_tons"))).alias("catch_after"))
    return g.select("zone", "catch_before", "catch_after",
                    (pct_diff("catch_after", "catch_before") * F.lit(-1.0)).alias("pct_lost"))


def lost_flags_by_zone(zfy: DataFrame, catch: DataFrame) -> DataFrame:
    """Per zone: emitting flags with no catch there, listed ascending, counted, and their CO2."""
    emitting = zfy.filter(F.col("flag") != DARK_FLAG).groupBy("zone", "flag").agg(
        F.sum("emissions_co2_mt").alias("_co2"))
    catching = catch.filter(F.col("flag").isNotNull()).select("zone", "flag").distinct()
    lost = emitting.join(catching, ["zone", "flag"], "left_anti")
    g = lost.groupBy("zone").agg(F.array_sort(F.collect_list("flag")).alias("_f"),
                                 F.count(F.lit(1)).alias("n_lost"), sum0("_co2").alias("lost_co2"))
    return g.select("zone", F.array_join("_f", ", ").alias("lost_flags"), "n_lost", "lost_co2")


def flags_without_emissions(catch: DataFrame, zfy: DataFrame) -> DataFrame:
    """Flags with catch but never seen as an emitting flag, with their total catch."""
    flags = catch.filter(F.col("flag").isNotNull()).groupBy("flag").agg(sum0("catch_tons").alias("catch_tons"))
    return flags.join(zfy.select("flag").distinct(), "flag", "left_anti")


def catch_loss_by_source(primary: DataFrame, alt: DataFrame, zfy: DataFrame) -> DataFrame:
    """Per catch source, for each zone and overall: catch, the part without emissions, and the flags lost.

    Catch is lost where its zone, year and flag have no emissions; an unknown
    zone or flag never has any. A flag is lost in a zone where it catches but
    never emits, and overall when it emits in no zone.
    """
    rows = (primary.select(F.lit("primary").alias("source"), "zone", "year", "flag", F.col("catch_tons").alias("tons"))
            .unionByName(alt.select(F.lit("alt").alias("source"), "zone", "year", "flag",
                                    F.col("alt_catch_tons").alias("tons"))))

    def seen(name: str, *keys: str) -> DataFrame:
        return zfy.select(*keys).distinct().withColumn(name, F.lit(True))

    per_flag = (rows.join(seen("_met", "zone", "year", "flag"), ["zone", "year", "flag"], "left")
                .groupBy("source", "zone", "flag")
                .agg(sum0("tons").alias("total"), sum0(F.when(F.col("_met").isNull(), F.col("tons"))).alias("lost"))
                .join(seen("_in_zone", "zone", "flag"), ["zone", "flag"], "left")
                .join(seen("_anywhere", "flag"), ["flag"], "left"))

    def summary(scope: str, zone, emits: str, *keys) -> DataFrame:
        lost_flags = F.array_sort(F.collect_set(F.when(F.col(emits).isNull(), F.col("flag"))))
        g = per_flag.groupBy("source", *keys).agg(
            F.sum("total").alias("catch_total"), F.sum("lost").alias("catch_lost"), lost_flags.alias("_flags"))
        return g.select("source", F.lit(scope).alias("scope"), zone.alias("zone"), "catch_total", "catch_lost",
                        (ratio("catch_lost", "catch_total") * F.lit(100.0)).alias("pct_lost"),
                        F.when(F.size("_flags") > 0, F.array_join("_flags", ", ")).alias("lost_flags"),
                        F.size("_flags").cast("bigint").alias("n_lost_flags"))

    return summary("zone", F.col("zone"), "_in_zone", "zone").unionByName(
        summary("all", F.lit(None).cast("int"), "_anywhere"))


BALANCE_PARTS = ("not_fishing", "early_years", "outside_zones", "without_catch", "with_catch")


def emissions_balance(ais: DataFrame, dark: DataFrame, pixels: DataFrame, coverage: DataFrame, combined: DataFrame,
                      tol_pct: float = CONSERVATION_TOLERANCE_PCT) -> DataFrame:
    """Per year and pollutant, the raw tonnes and the parts they end in, which have to add up to them.

    A raw tonne belongs to a vessel that does not fish, to a year before the
    attributed ones, to a cell outside all zones, or to a zone's result, without
    or with catch. ``pixels``, ``coverage`` and ``combined`` are the tables of
    the attribution itself; the raw amounts are summed apart from it. Years of
    catch alone, without raw emissions, have no row.
    """
    def amounts(df: DataFrame, part, template: str, year=F.col("year")) -> DataFrame:
        return df.groupBy(year.alias("year"), part.alias("part")).agg(
            *per_pollutant(f"coalesce(sum({template}), 0D) AS {{p}}"))

    year = F.year(F.try_to_date(F.col("month"), "yyyy-MM-dd"))
    early = F.when(year <= MIN_YEAR_EXCLUSIVE, "early_years").otherwise("later")
    fishing = F.coalesce(F.col("vessel_class").isin(*FISHING_CLASSES), F.lit(False))
    raw = (amounts(ais, F.when(~fishing, "not_fishing").otherwise(early), "emissions_{p}_mt", year)
           .unionByName(amounts(dark, early, "emissions_{p}_non_broadcasting_mt", year)))
    outside = pixels.join(coverage.select("lon_bin", "lat_bin").distinct(), ["lon_bin", "lat_bin"], "left_anti")
    no_catch = F.col("species_identifier") == F.lit(NO_CATCH_SPECIES_ID)
    ends = (amounts(outside, F.lit("outside_zones"), "emissions_{p}_mt")
            .unionByName(amounts(combined, F.when(no_catch, "without_catch").otherwise("with_catch"), "total_{p}_mt")))
    stages = raw.withColumn("is_raw", F.lit(True)).unionByName(ends.withColumn("is_raw", F.lit(False)))
    long = stages.unpivot(["year", "part", "is_raw"], list(POLLUTANTS), "pollutant", "tonnes")
    g = long.groupBy("year", "pollutant").agg(
        sum0(F.when(F.col("is_raw"), F.col("tonnes"))).alias("raw"),
        *[sum0(F.when(F.col("part") == part, F.col("tonnes"))).alias(part) for part in BALANCE_PARTS],
        F.max("is_raw").alias("emitted")).filter("emitted").drop("emitted")
    found = sum((F.col(part) for part in BALANCE_PARTS), F.lit(0.0))
    ok = F.abs(F.col("raw") - found) <= F.abs(F.col("raw")) * F.lit(tol_pct / 100.0)
    return g.withColumn("status", F.when(ok, "ok").otherwise("fail"))


def repeated_rows(rows: DataFrame, source: str, year: Column, amount: str) -> DataFrame:
    """Per year, the rows of a source, its extra copies, and what they add to ``amount``.

    Rows are copies when all their columns are equal, NULL to NULL. Only a 128-bit hash of each row travels, after
    copies in the same task have been counted together.
    """
    # Hashing skips NULLs, so where they stand is hashed as well.
    content = [*map(F.col, rows.columns), *[F.col(c).isNull() for c in rows.columns]]
    kinds = rows.select(year.alias("year"), F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"),
                        F.col(amount).alias("_amount"))
    g = kinds.groupBy("year", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"), F.first("_amount").alias("_amount"))
    out = g.groupBy("year").agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("extra_rows"),
                                sum0(F.col("_amount") * F.col("_n")).alias("amount"),
                                sum0(F.col("_amount") * (F.col("_n") - 1)).alias("extra_amount"))
    return out.select(F.lit(source).alias("source"), "*", (ratio("extra_amount", "amount") * 100.0).alias("pct_extra"))
