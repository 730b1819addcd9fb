"""Exploratory summaries of the emission tables: class rankings, distributions, ratios.

These are the aggregates behind the charts of the analysis (class bars,
box plots, dark-to-broadcast maps). Rankings run on per-class aggregates,
whose size is bounded by the vessel-class list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import ratio, sum0
from marinecarbon.functions.joins import bounded_broadcast, join_on
from marinecarbon.schema import DARK_FLAG, EMISSION_COLS, POLLUTANTS

QUARTILES = (0.25, 0.5, 0.75)


def broadcast_rows(union: DataFrame) -> DataFrame:
    """Union rows of broadcasting vessels (everything but 'DARK')."""
    return union.filter(F.col("flag") != DARK_FLAG)


def _class_co2(union: DataFrame) -> DataFrame:
    return broadcast_rows(union).groupBy("vessel_class").agg(
        sum0("emissions_co2_mt").alias("co2"), F.count(F.lit(1)).alias("rows"))


def lump_other(union: DataFrame, k: int = 10) -> DataFrame:
    """CO2 and rows per vessel class, all but the k largest classes lumped into 'other'."""
    c = _class_co2(union)
    w = Window.orderBy(F.desc("co2"), F.asc("vessel_class"))
    r = c.withColumn("_rank", F.row_number().over(w))
    label = F.when(F.col("_rank") <= k, F.col("vessel_class")).otherwise(F.lit("other"))
    return r.groupBy(label.alias("label")).agg(F.sum("co2").alias("co2"), F.sum("rows").cast("bigint").alias("rows"))


def cumulative_share(union: DataFrame) -> DataFrame:
    """Classes from largest to smallest CO2 with their fraction and running fraction of the total."""
    c = _class_co2(union)
    order = Window.orderBy(F.desc("co2"), F.asc("vessel_class"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("co2").over(Window.partitionBy())
    f = c.withColumn("fraction", ratio(F.col("co2"), total))
    return f.select("vessel_class", F.row_number().over(order).cast("int").alias("position"), "co2", "fraction",
                    F.sum("fraction").over(running).alias("cum_fraction"))


# Grouping sets of the class totals and the name of each level.
CLASS_LEVELS = (
    (("year", "flag", "vessel_class"), "year_flag_class"),
    (("year", "vessel_class"), "year_class"),
    (("vessel_class",), "class"),
    (("flag",), "flag"),
    (("year",), "year"),
    ((), "all"),
)


def class_year_totals(union: DataFrame) -> DataFrame:
    """CO2 by (year, flag, class) with subtotals at each coarser level in one grouping-sets aggregate."""
    b = broadcast_rows(union).withColumn("year", F.substring("year_month", 1, 4).try_cast("int"))
    cols = ["year", "flag", "vessel_class"]
    sets = [[F.col(c) for c in s] for s, _ in CLASS_LEVELS]
    g = b.groupingSets(sets, *cols).agg(sum0("emissions_co2_mt").alias("co2"), F.grouping_id().alias("_gid"))
    # grouping_id has one bit per column, set when the column is rolled up (year is the high bit).
    level = None
    for s, name in CLASS_LEVELS:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        cond = F.col("_gid") == gid
        level = F.when(cond, name) if level is None else level.when(cond, name)
    return g.select(level.alias("level"), "year", "flag", "vessel_class", "co2")


def class_count_share(union: DataFrame) -> DataFrame:
    """Rows per (length class, vessel class) and their share within the vessel class."""
    g = broadcast_rows(union).groupBy("length_size_class_percentile", "vessel_class").agg(
        F.count(F.lit(1)).alias("rows"))
    t = g.groupBy("vessel_class").agg(F.sum("rows").alias("_class_rows"))
    j = join_on(g, t, ["vessel_class"], null_safe=["vessel_class"])
    return j.select("length_size_class_percentile", "vessel_class", "rows",
                    (F.col("rows") / F.col("_class_rows")).alias("share"))


def exact_quartiles(df: DataFrame, key: str, value: str, probs: tuple[float, ...] = QUARTILES,
                    accuracy: int = 10000) -> DataFrame:
    """Exact quantiles per ``key`` by linear interpolation at rank (n - 1) p, in two passes without a sort.

    The first pass brackets every wanted rank by a sketch. The second counts the rows of each key below a bracket
    exactly, and the rows inside it by value, so a value that fills half a key is one row of the count. Ranks are then
    found among the few values of a bracket. A rank just outside is the greatest value below or the least above, as
    the sketch is off by one at most where it is exact. Output: key, min, _q0, _q1, ... (one per probability), max.
    """
    rows = df.filter(F.col(value).isNotNull()).select(key, value)
    margin = 4.0 / accuracy
    edges = [edge for p in probs for edge in (max(0.0, p - margin), min(1.0, p + margin))]
    keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("min"), F.max(value).alias("max"),
                                 F.percentile_approx(value, edges, accuracy).alias("_edges")).checkpoint()
    brackets = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col("_edges")[2 * i].alias("low"), F.col("_edges")[2 * i + 1].alias("high"))
        for i in range(len(probs))])).alias("_b")
    near = keys.select(key, "_edges")
    met = join_on(rows, bounded_broadcast(near, known_bound=keys.count()), [key], null_safe=[key]).select(key, value, brackets)
    side = F.when(F.col(value) < F.col("_b.low"), -1).when(F.col(value) > F.col("_b.high"), 1).otherwise(0)
    counts = met.select(key, F.col("_b.i").alias("_i"), side.alias("_side"), value).groupBy(
        key, "_i", "_side", F.when(F.col("_side") == 0, F.col(value)).alias("_value")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(value).alias("_least"), F.max(value).alias("_most"))
    upward = Window.partitionBy(key, "_i").orderBy("_side", "_value")
    placed = join_on(counts.withColumn("_end", F.sum("_rows").over(upward)), keys.select(key, "_n"), [key], null_safe=[key])
    at = (F.col("_n") - 1) * F.element_at(F.array(*map(F.lit, probs)), F.col("_i") + 1)
    placed = placed.withColumn("_low", F.floor(at)).withColumn("_part", at - F.floor(at))

    def value_at(rank):
        here = (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_rows"))
        return F.max(F.when(here, F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least"))))

    found = placed.groupBy(key, "_i").agg(value_at(F.col("_low")).alias("_a"), value_at(F.col("_low") + 1).alias("_b"),
                                          F.first("_part").alias("_part"))
    quantile = F.coalesce(F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_part"), F.col("_a"))
    wide = found.groupBy(key).agg(*[F.max(F.when(F.col("_i") == i, quantile)).alias(f"_q{i}") for i in range(len(probs))])
    return join_on(keys.select(key, "min", "max"), wide, [key], null_safe=[key]).select(
        key, "min", *[f"_q{i}" for i in range(len(probs))], "max")


def boxplot_by_class(union: DataFrame) -> DataFrame:
    """Exact min, quartiles, median and max of row CO2 per vessel class (broadcast rows)."""
    q = exact_quartiles(broadcast_rows(union), "vessel_class", "emissions_co2_mt")
    return q.select("vessel_class", "min", F.col("_q0").alias("q1"), F.col("_q1").alias("median"),
                    F.col("_q2").alias("q3"), "max")


def boxplot_by_class_approx(union: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact min/max and approximate quartiles (rank error about 1/accuracy of the class size)."""
    b = broadcast_rows(union).filter(F.col("emissions_co2_mt").isNotNull())
    g = b.groupBy("vessel_class").agg(
        F.min("emissions_co2_mt").alias("min"),
        F.percentile_approx("emissions_co2_mt", list(QUARTILES), accuracy).alias("_q"),
        F.max("emissions_co2_mt").alias("max"))
    return g.select("vessel_class", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max")


def dark_ratio_by_cell(union: DataFrame) -> DataFrame:
    """Per cell with broadcast rows: satellite-only CO2, broadcast CO2 and their ratio."""
    is_dark = F.col("flag") == DARK_FLAG
    g = union.groupBy("lon_bin", "lat_bin").agg(
        sum0(F.when(is_dark, F.col("emissions_co2_mt"))).alias("dark_co2"),
        sum0(F.when(~is_dark, F.col("emissions_co2_mt"))).alias("broadcast_co2"),
        F.count(F.when(~is_dark, F.lit(1))).alias("_n_broadcast"))
    return g.filter(F.col("_n_broadcast") > 0).select(
        "lon_bin", "lat_bin", "dark_co2", "broadcast_co2", ratio("dark_co2", "broadcast_co2").alias("ratio"))


def cell_mean_rescaled(pixels: DataFrame) -> DataFrame:
    """Mean yearly CO2 per cell, min-max rescaled over all cells (0 when all cells are equal)."""
    y = pixels.groupBy("lon_bin", "lat_bin", "year").agg(F.sum("emissions_co2_mt").alias("_co2"))
    m = y.groupBy("lon_bin", "lat_bin").agg(F.avg("_co2").alias("mean_co2"))
    rng = F.broadcast(m.agg(F.min("mean_co2").alias("_lo"), F.max("mean_co2").alias("_hi")))
    j = m.crossJoin(rng)
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col("mean_co2") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return j.select("lon_bin", "lat_bin", "mean_co2", scaled.alias("scaled"))


def zone_mean_co2(zfy: DataFrame) -> DataFrame:
    """Mean over years of each zone's yearly CO2, and the number of years."""
    y = zfy.groupBy("zone", "year").agg(F.sum("emissions_co2_mt").alias("_co2"))
    return y.groupBy("zone").agg(F.avg("_co2").alias("mean_co2"), F.count(F.lit(1)).alias("years"))


def pollutant_long(zfy: DataFrame) -> DataFrame:
    """Zone-flag-year emissions with one row per pollutant (NULL values kept)."""
    renamed = zfy.select("zone", "flag", "year", *[F.col(c).alias(p) for c, p in zip(EMISSION_COLS, POLLUTANTS)])
    return renamed.unpivot(["zone", "flag", "year"], list(POLLUTANTS), "pollutant", "emissions_mt")


def pollutant_totals(union: DataFrame) -> DataFrame:
    """Totals of the nine pollutants per year: overall, and by flag, vessel class and length class.

    The rows are first summed at the grain of all three classes together, whose
    size does not grow with the emissions; every dimension is a rollup of that.
    An unknown class is a category of its own.
    """
    classes = ["flag", "vessel_class", "length_size_class_percentile"]
    year = F.substring("year_month", 1, 4).try_cast("int").alias("year")
    fine = union.groupBy(year, *classes).agg(*[sum0(c).alias(p) for c, p in zip(EMISSION_COLS, POLLUTANTS)])
    nothing = F.lit(None).cast("string")
    dims = {"all": nothing, "flag": F.col("flag"), "vessel_class": F.col("vessel_class"),
            "length_class": F.col("length_size_class_percentile").cast("string")}
    each = F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("category")) for d, c in dims.items()])
    keys = ["dimension", "category", "year"]
    wide = (fine.select(F.inline(each), "year", *POLLUTANTS).groupBy(*keys)
            .agg(*[F.sum(p).alias(p) for p in POLLUTANTS]))
    return wide.unpivot(keys, list(POLLUTANTS), "pollutant", "emissions_mt")
