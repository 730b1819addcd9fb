"""Report tables on the attribution result: emissions per unit catch, trends, rankings.

Inputs are attribution tables at the (zone, year, flag, species) grain. Where a
report orders a whole table (year trend, top-10), it does so on an aggregate
whose size is bounded by a key domain (years, flags, species groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import add0, ratio, round_half_even, sum0
from marinecarbon.functions.joins import join_on
from marinecarbon.schema import LAST_CATCH_YEAR, NO_CATCH_SPECIES_ID, UNKNOWN_FLAG


def epuc_by(attribution: DataFrame, keys: Sequence[str], last_year: int | None = LAST_CATCH_YEAR) -> DataFrame:
    """CO2, catch and CO2 per tonne of catch per ``keys`` (years up to ``last_year``)."""
    a = attribution if last_year is None else attribution.filter(F.col("year") <= last_year)
    g = a.groupBy(*keys).agg(sum0("total_co2_mt").alias("total_emissions_co2"),
                             sum0("total_tons_by_species").alias("total_catch"))
    return g.withColumn("emissions_unit_catch", ratio("total_emissions_co2", "total_catch"))


def epuc_group_year(attribution: DataFrame, last_year: int = LAST_CATCH_YEAR) -> DataFrame:
    """Emissions per unit catch by species group and year."""
    return epuc_by(attribution, ["isscaap_group", "isscaap", "year"], last_year)


def epuc_zone_year(attribution: DataFrame, exclude_zones: Sequence[int] = (), last_year: int = LAST_CATCH_YEAR
                   ) -> DataFrame:
    """Emissions per unit catch by zone and year, optionally without some zones."""
    a = attribution.filter(~F.col("zone").isin(*exclude_zones)) if exclude_zones else attribution
    return epuc_by(a, ["zone", "year"], last_year)


def spotlight(attribution: DataFrame, zone: int = 77, isscaap_group: str = "Salmons, trouts, smelts") -> DataFrame:
    """Yearly CO2 and catch of one species group in one zone."""
    a = attribution.filter((F.col("zone") == zone) & (F.col("isscaap_group") == isscaap_group))
    return a.groupBy("year").agg(sum0("total_co2_mt").alias("sum_emissions"),
                                 sum0("total_tons_by_species").alias("total_catch"))


def _pct_change(col: str, w: Window):
    prev = F.lag(col).over(w)
    return round_half_even(ratio(F.col(col) - prev, prev) * F.lit(100.0), 0)


def yearly_trend(attribution: DataFrame) -> DataFrame:
    """Yearly CO2 and catch, CO2 per catch (2 decimals) and percent change from the previous year.

    The ordered window runs on the yearly aggregate (one row per year).
    """
    g = attribution.groupBy("year").agg(sum0("total_co2_mt").alias("total_co2_emissions_mt"),
                                        sum0("total_tons_by_species").alias("total_catch_tonnes"))
    w = Window.orderBy("year")
    return g.select(
        "year", "total_co2_emissions_mt", "total_catch_tonnes",
        round_half_even(ratio("total_co2_emissions_mt", "total_catch_tonnes"), 2).alias("emissions_per_catch"),
        _pct_change("total_co2_emissions_mt", w).alias("pct_change_emissions"),
        _pct_change("total_catch_tonnes", w).alias("pct_change_catch"),
    )


def co2e_yearly(attribution: DataFrame, gwp_ch4: float, gwp_n2o: float) -> DataFrame:
    """Yearly CO2-equivalent (CO2 + gwp_ch4 x CH4 + gwp_n2o x N2O) and CO2e per tonne of catch."""
    co2e = add0("total_co2_mt", F.lit(gwp_ch4) * F.col("total_ch4_mt"), F.lit(gwp_n2o) * F.col("total_n2o_mt"))
    g = attribution.groupBy("year").agg(sum0(co2e).alias("co2e"), sum0("total_tons_by_species").alias("total_catch"))
    return g.withColumn("co2e_per_catch", ratio("co2e", "total_catch"))


def group_year_flag(attribution: DataFrame) -> DataFrame:
    """CO2 and catch per species group, year and flag (dashboard table)."""
    return attribution.groupBy("isscaap_group", "year", "flag").agg(
        sum0("total_co2_mt").alias("co2"), sum0("total_tons_by_species").alias("catch"))


def _top(attribution: DataFrame, key: str, k: int) -> DataFrame:
    tot = attribution.filter(F.col(key).isNotNull()).groupBy(key).agg(sum0("total_co2_mt").alias("_all"))
    w = Window.orderBy(F.desc("_all"), F.asc(key))
    return tot.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(key, "rank")


def top_flags_yearly(attribution: DataFrame, k: int = 10) -> DataFrame:
    """Yearly CO2 of the k flags with the most CO2 over all years."""
    top = F.broadcast(_top(attribution, "flag", k))
    return attribution.join(top, "flag").groupBy("flag", "year", "rank").agg(sum0("total_co2_mt").alias("co2"))


def top_groups_yearly(attribution: DataFrame, k: int = 10) -> DataFrame:
    """Yearly CO2 and catch of the k species groups with the most CO2 over all years."""
    top = F.broadcast(_top(attribution, "isscaap_group", k))
    return attribution.join(top, "isscaap_group").groupBy("isscaap_group", "year", "rank").agg(
        sum0("total_co2_mt").alias("co2"), sum0("total_tons_by_species").alias("catch"))


def _totals(df: DataFrame, prefix: str, catch_last_year: int | None) -> DataFrame:
    catch = F.col("total_tons_by_species")
    if catch_last_year is not None:
        catch = F.when(F.col("year") <= catch_last_year, catch)
    return df.agg(sum0("total_co2_mt").alias(f"co2_{prefix}"), sum0(catch).alias(f"catch_{prefix}"))


def source_totals(zfy: DataFrame, primary: DataFrame, alt: DataFrame, catch_last_year: int = 2019) -> DataFrame:
    """One row comparing both attributions: emissions, catch to ``catch_last_year``, and their ratio."""
    z = zfy.agg(sum0("emissions_co2_mt").alias("total_co2"))
    j = z.crossJoin(_totals(primary, "primary", catch_last_year)).crossJoin(_totals(alt, "alt", catch_last_year))
    return j.select(
        "total_co2", "co2_primary", "co2_alt", "catch_primary", "catch_alt",
        (F.col("catch_alt") - F.col("catch_primary")).alias("catch_difference"),
        ratio("co2_primary", "catch_primary").alias("epuc_primary"),
        ratio("co2_alt", "catch_alt").alias("epuc_alt"),
        (F.abs(F.col("co2_primary") - F.col("co2_alt")) <= F.lit(1e-5) * F.col("co2_primary")).alias("totals_match"),
    )


def epuc_same_window(primary: DataFrame, alt: DataFrame, first_year: int = 2016, last_year: int = 2019
                     ) -> DataFrame:
    """Emissions per unit catch of each source with emissions and catch over the same years."""
    def one(df: DataFrame, name: str) -> DataFrame:
        w = df.filter(F.col("year").between(first_year, last_year))
        return w.agg(sum0("total_co2_mt").alias("co2"), sum0("total_tons_by_species").alias("catch")).select(
            F.lit(name).alias("source"), "co2", "catch")
    u = one(primary, "primary").unionByName(one(alt, "alt"))
    return u.withColumn("epuc", ratio("co2", "catch"))


def source_comparison(primary: DataFrame, alt: DataFrame) -> DataFrame:
    """Per species group: emissions and catch of both sources over their matched rows, and both ratios.

    Rows match on zone, year, flag (NULL-safe) and scientific name = species.
    """
    a = primary.select("zone", "year", "flag", F.col("scientific_name").alias("species"), "isscaap_group",
                       "isscaap", F.col("total_co2_mt").alias("_a_co2"),
                       F.col("total_tons_by_species").alias("_a_catch"))
    b = alt.select("zone", "year", "flag", "species", F.col("total_co2_mt").alias("_b_co2"),
                   F.col("total_tons_by_species").alias("_b_catch"))
    j = join_on(a, b, ["zone", "year", "flag", "species"], "inner", null_safe=["flag"])
    g = j.groupBy("isscaap_group", "isscaap").agg(
        sum0("_a_co2").alias("primary_co2"), sum0("_a_catch").alias("primary_catch"),
        sum0("_b_co2").alias("alt_co2"), sum0("_b_catch").alias("alt_catch"))
    return g.withColumn("primary_epuc", ratio("primary_co2", "primary_catch")).withColumn(
        "alt_epuc", ratio("alt_co2", "alt_catch"))


def source_comparison_long(comparison: DataFrame) -> DataFrame:
    """Long form: one row per species group and source with its emissions per unit catch."""
    u = comparison.select("isscaap_group", "isscaap", F.col("primary_epuc").alias("primary"),
                          F.col("alt_epuc").alias("alt"))
    return u.unpivot(["isscaap_group", "isscaap"], ["primary", "alt"], "entity", "emissions_unit_catch")


def species_cost(combined: DataFrame, species_identifier: int) -> DataFrame:
    """For one species: yearly CO2 by flag, row count and CO2 per row."""
    s = combined.filter(F.col("species_identifier") == species_identifier)
    g = s.groupBy("year", "flag").agg(sum0("total_co2_mt").alias("co2"), F.count(F.lit(1)).alias("rows"))
    return g.withColumn("co2_per_row", ratio("co2", "rows"))


def dark_pool_by_zone_year(zfy: DataFrame, pool_allocation: DataFrame) -> DataFrame:
    """Per zone-year with a satellite-only pool: its CO2, the part shared out to catch, and that part's share.

    Rows of the pool allocation that carry catch tonnes are shares that found
    catch; a pool without catch in its zone-year stays whole in a row without
    tonnes. One aggregate at the zone-year grain per side, joined once.
    """
    pools = zfy.filter(F.col("flag") == "DARK").select("zone", "year", F.col("emissions_co2_mt").alias("pool_co2_mt"))
    has_catch = F.col("total_tons_by_species").isNotNull()
    found = pool_allocation.groupBy("zone", "year").agg(
        sum0(F.when(has_catch, F.col("dist_non_broad_co2_mt"))).alias("allocated_co2_mt"),
        sum0("total_tons_by_species").alias("catch_tons"),
        F.count("total_tons_by_species").alias("catch_rows"))
    j = pools.join(found, ["zone", "year"], "left")
    allocated = F.coalesce(F.col("allocated_co2_mt"), F.lit(0.0))
    return j.select("zone", "year", "pool_co2_mt", allocated.alias("allocated_co2_mt"),
                    F.coalesce(F.col("catch_tons"), F.lit(0.0)).alias("catch_tons"),
                    F.coalesce(F.col("catch_rows"), F.lit(0)).cast("bigint").alias("catch_rows"),
                    ratio(allocated, F.col("pool_co2_mt")).alias("share_found"))


def flag_share_gap(attribution: DataFrame) -> DataFrame:
    """Per zone, year and flag: share of the zone-year's attributed CO2 next to share of its catch.

    share_gap = co2_share - catch_share shows where a flag carries more (or
    less) of the emissions than of the catch. NULL flags form their own group.
    Zone-year totals are a second aggregate joined back, not a window, so a
    zone-year with many flags is never held in one task.
    """
    g = attribution.groupBy("zone", "year", "flag").agg(
        sum0("total_co2_mt").alias("co2_mt"), sum0("total_tons_by_species").alias("catch_tons"))
    t = g.groupBy("zone", "year").agg(F.sum("co2_mt").alias("_zy_co2"), F.sum("catch_tons").alias("_zy_catch"))
    j = g.join(t, ["zone", "year"])
    co2_share, catch_share = ratio("co2_mt", "_zy_co2"), ratio("catch_tons", "_zy_catch")
    return j.select("zone", "year", "flag", "co2_mt", "catch_tons", co2_share.alias("co2_share"),
                    catch_share.alias("catch_share"), (co2_share - catch_share).alias("share_gap"))


def epuc_flag_year(attribution: DataFrame, last_year: int = LAST_CATCH_YEAR) -> DataFrame:
    """Emissions per unit catch by flag and year (years with reported catch); NULL flags form their own row."""
    return epuc_by(attribution, ["flag", "year"], last_year)


def unmatched_emissions_by_year(combined: DataFrame, no_catch_species: int = NO_CATCH_SPECIES_ID) -> DataFrame:
    """Per year: attributed CO2, the part that found no catch (rows with the no-catch species), and its share.

    Emissions of a zone-year without catch, and a flag's emissions in a zone
    where it reports none, stay in the result under the no-catch species; this
    measures how much of each year's total that is.
    """
    unmatched = F.col("species_identifier") == F.lit(no_catch_species)
    g = combined.groupBy("year").agg(sum0("total_co2_mt").alias("co2_mt"),
                                     sum0(F.when(unmatched, F.col("total_co2_mt"))).alias("unmatched_co2_mt"),
                                     F.count(F.when(unmatched, F.lit(1))).alias("unmatched_rows"))
    return g.withColumn("unmatched_share", ratio("unmatched_co2_mt", "co2_mt"))


def epuc_change_drivers(by_group: DataFrame) -> DataFrame:
    """What moved each year's CO2 per tonne of catch: the mix of species groups, or the CO2 per tonne within them.

    ``by_group`` is a result of :func:`epuc_group_year`. A year is compared with the one before where both have catch.
    A group's cost is its CO2 per tonne of all catch; its change is the change of its share of catch at its mean rate,
    plus the change of its rate at its mean share. Without catch in one of the years there is no rate to compare, and
    both effects are NULL.
    """
    group = ["isscaap_group", "isscaap"]
    catch = by_group.groupBy("year").agg(F.sum("total_catch").alias("_all")).filter("_all > 0")
    now = by_group.join(catch, "year").select(
        *group, "year", (F.col("total_catch") / F.col("_all")).alias("share"),
        F.col("emissions_unit_catch").alias("rate"), (F.col("total_emissions_co2") / F.col("_all")).alias("cost"))
    both = catch.select("year").join(catch.select((F.col("year") + 1).alias("year")), "year")
    sides = (now.withColumn("_after", F.lit(True))
             .unionByName(now.withColumn("year", F.col("year") + 1).withColumn("_after", F.lit(False))).join(both, "year"))

    def side(col: str, after: bool):
        return F.max(F.when(F.col("_after") == after, F.col(col))).alias(f"{col}{int(after)}")

    g = sides.groupBy(*group, "year").agg(*[side(c, after) for c in ("share", "rate", "cost") for after in (False, True)])
    return g.select(
        *group, "year", (F.coalesce("cost1", F.lit(0.0)) - F.coalesce("cost0", F.lit(0.0))).alias("change"),
        ((F.col("share1") - F.col("share0")) * (F.col("rate0") + F.col("rate1")) / 2).alias("mix_effect"),
        ((F.col("rate1") - F.col("rate0")) * (F.col("share0") + F.col("share1")) / 2).alias("rate_effect"))


def assumption_range(own: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """Per year and flag, its CO2 under each of ``results`` (name -> year, flag, co2), their range and the flag's ranks.

    ``own`` (year, flag, co2) is what the flag emits itself. A missing row counts as 0. Flags are ranked from the most
    CO2 within each result and year; unknown ones are not.
    """
    named = [own.withColumn("_of", F.lit("own"))] + [df.withColumn("_of", F.lit(name)) for name, df in results.items()]
    rows = named[0]
    for df in named[1:]:
        rows = rows.unionByName(df)
    wide = rows.groupBy("year", "flag").agg(*[
        sum0(F.when(F.col("_of") == name, F.col("co2"))).alias(f"{name}_co2") for name in ("own", *results)])
    known = F.coalesce(F.col("flag") != UNKNOWN_FLAG, F.lit(False))
    # A year has at most one row per flag.
    ranks = [F.when(known, F.rank().over(Window.partitionBy("year", known).orderBy(F.desc(f"{name}_co2")))) for name in results]
    amounts = [F.col(f"{name}_co2") for name in results]
    return wide.select("*", F.least(*amounts).alias("lowest_co2"), F.greatest(*amounts).alias("highest_co2"),
                       F.least(*ranks).cast("bigint").alias("best_rank"), F.greatest(*ranks).cast("bigint").alias("worst_rank"))
