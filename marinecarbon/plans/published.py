"""The published attribution, kept up to date by redoing only the years whose source rows changed.

Next to the table, partitioned by year, stands a small state: for every year a fingerprint of the emission and catch
rows it was made from. A refresh compares it with a fingerprint of the rows at hand, reads only the changed years
again, checks their totals and replaces their partitions. Years are independent of each other in the attribution.

A refresh can stop anywhere and be run again. Years to be redone lose their fingerprint before anything is replaced,
so an unfinished year is redone the next time. A year that no longer has any rows keeps its old files, but the state
says that it is empty, and :func:`PublishedAttribution.table` leaves it out.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marinecarbon.functions.exprs import sum0
from marinecarbon.functions.joins import full_join
from marinecarbon.operators import allocate as A
from marinecarbon.operators import audit as AU
from marinecarbon.operators import catch as C
from marinecarbon.operators import emissions as E
from marinecarbon.operators import prorate as P
from marinecarbon.schema import MIN_YEAR_EXCLUSIVE, NO_CATCH_SPECIES_ID

STATE = "year int, fingerprint string, rows bigint"


def year_fingerprints(sources: Sequence[tuple[DataFrame, str, Column]]) -> DataFrame:
    """(year, fingerprint) over the rows of all ``sources``, each given with the column that dates its rows and the year
    that such a date falls in (NULL if it is no date). Row order doesn't matter.

    Rows are summed up by date first, combined before the shuffle, so that a date is parsed once and not for every row;
    only sums of hashes travel. A filter by year on the result would be applied to, and so parse, every row again.
    """
    def one(number: int, df: DataFrame, date: str, year: Column) -> DataFrame:
        # Hashing skips NULLs, so where they stand is hashed as well.
        content = [F.lit(number), *map(F.col, df.columns), *[F.col(c).isNull() for c in df.columns]]
        h = df.select(date, F.xxhash64(*content).alias("h")).groupBy(date)
        return h.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(20,0)")).alias("s"), F.bit_xor("h").alias("x")
                     ).select(F.lit(number).alias("source"), year.alias("year"), "n", "s", "x")

    parts = reduce(DataFrame.unionByName, [one(i, *source) for i, source in enumerate(sources)])
    # Dealt out by year, the few rows left are in place for both sums below.
    years = parts.repartition("year").groupBy("year", "source").agg(
        F.concat_ws(":", *[total.cast("string") for total in (F.sum("n"), F.sum("s"), F.bit_xor("x"))]).alias("each"))
    return years.groupBy("year").agg(F.concat_ws(" ", F.array_sort(F.collect_list("each"))).alias("fingerprint"))


def _in_years(column: str, years: Sequence[int], text: bool) -> Column:
    """Rows of the given years, as comparisons that a scan can apply."""
    if not text:
        return F.col(column).isin(*years)
    return reduce(lambda a, b: a | b, [(F.col(column) >= str(y)) & (F.col(column) < str(y + 1)) for y in years])


class PublishedAttribution:
    """The attribution table and its state under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path, self.state_path = os.path.join(root, "attribution_primary"), os.path.join(root, "years")

    def state(self) -> DataFrame:
        """Year, fingerprint of its sources (NULL while it is being redone) and published rows."""
        try:
            return self.spark.read.schema(STATE).parquet(self.state_path)
        except AnalysisException as e:  # any other fault must not pass for an empty table
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], STATE)

    def _keep_state(self, rows: Mapping[int, tuple[str | None, int]]) -> None:
        (self.spark.createDataFrame([(y, *v) for y, v in sorted(rows.items())], STATE)
         .coalesce(1).write.mode("overwrite").parquet(self.state_path))

    def table(self, years: Sequence[int] | None = None) -> DataFrame | None:
        """The published rows, of some years if given; None when there are none."""
        held = [r.year for r in self.state().filter("rows > 0").collect() if years is None or r.year in years]
        if not held:
            return None
        return self.spark.read.parquet(self.path).filter(F.col("year").isin(*held)).withColumn("year", F.col("year").cast("int"))

    def _summary(self, years: Sequence[int]) -> DataFrame:
        """CO2, the part without catch, and catch of each zone in the given years, as published now."""
        rows = self.table(years)
        if rows is None:
            return self.spark.createDataFrame([], "zone int, year int, co2 double, no_catch double, catch double")
        no_catch = F.col("species_identifier") == NO_CATCH_SPECIES_ID
        return rows.groupBy("zone", "year").agg(
            sum0("total_co2_mt").alias("co2"), sum0(F.when(no_catch, F.col("total_co2_mt"))).alias("no_catch"),
            sum0("total_tons_by_species").alias("catch"))

    def refresh(self, sources: Mapping[str, DataFrame], shares: DataFrame, share_rows_bound: int | None = None) -> DataFrame:
        """Bring the table up to date with ``sources`` (ais_emissions, dark_emissions, capture_quantity and the lookups
        country_groups, species_groups, species_key).

        Stops, with the old table in place, when a zone's totals differ from its emissions by more than 0.001 %.
        Returns what changed: one row per zone and redone year, with CO2 and catch before and after.
        """
        ais, dark, catch = (sources[n] for n in ("ais_emissions", "dark_emissions", "capture_quantity"))
        month = F.year(E.month_date())
        attributed = [(E.attributed_months(ais), "month", month), (E.attributed_months(dark), "month", month),
                      (catch.filter(F.col("period") > MIN_YEAR_EXCLUSIVE), "period", F.col("period"))]
        # One row per calendar year, and one without a year for rows that have no date.
        now = {r.year: r.fingerprint for r in year_fingerprints(attributed).collect() if r.year is not None}
        # A state cut off while it was written is no state: every year is then redone.
        known = {r.year: (r.fingerprint, r.rows) for r in self.state().collect()}
        changed = sorted(y for y in {*now, *known} if y not in known or known[y][0] != now.get(y, ""))
        if not changed:
            return self._report(self._summary([]), self._summary([]))

        emissions = [E.attributed_months(df).filter(_in_years("month", changed, text=True)) for df in (ais, dark)]
        pixels = E.pixel_year_flag(E.union_emissions(*emissions))
        totals = P.zone_flag_year(pixels, shares, share_rows_bound).checkpoint()
        reported = C.prepare_catch(catch.filter(_in_years("period", changed, text=False)), sources["country_groups"],
                                   sources["species_groups"])
        combined = A.attribute(reported, totals)[2].checkpoint()
        AU.enforce(AU.stage_audit("combined", totals, "emissions_{p}_mt", combined, "total_{p}_mt"), "raise", "refresh")

        before = self._summary(changed).checkpoint()
        self._keep_state({**known, **{y: (None, known.get(y, (None, 0))[1]) for y in changed}})
        result = A.enrich_species(combined, sources["species_key"])
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(self.path))
        rows = {r.year: r["count"] for r in combined.groupBy("year").count().collect()}
        self._keep_state({**known, **{y: (now.get(y, ""), rows.get(y, 0)) for y in changed}})
        return self._report(before, self._summary(changed))

    @staticmethod
    def _report(before: DataFrame, after: DataFrame) -> DataFrame:
        names = ("co2", "no_catch", "catch")
        both = full_join(before.select("zone", "year", *[F.col(n).alias(f"{n}_before") for n in names]),
                         after.select("zone", "year", *[F.col(n).alias(f"{n}_after") for n in names]), ["zone", "year"], ["zone"])
        return both.select("zone", "year", *[F.coalesce(f"{n}_{side}", F.lit(0.0)).alias(f"{n}_{side}")
                                             for n in names for side in ("before", "after")])
