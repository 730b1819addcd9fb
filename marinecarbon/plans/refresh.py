"""Refresh of the stored zone-flag-year table when new or corrected emission months arrive.

The store keeps every emission row received, partitioned by year and batch,
next to the zone-flag-year table partitioned by year and a log of applied
batches. Applying a batch:

1. if the batch id is in the log, nothing happens (a repeated batch is a no-op);
2. its rows are written into their own (year, batch) partitions, replacing any
   partial copy left by an interrupted earlier attempt; the years it touches are
   noted during that write, so the batch is read once;
3. every year the batch touches is recomputed from all received rows of that
   year (partition pruning reads only those years) and replaces the stored
   rows of that year; other years are not rewritten;
4. the batch id is appended to the log.

Every step is idempotent, so a run stopped anywhere and repeated ends in the
same tables.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marinecarbon.operators import emissions as E
from marinecarbon.operators import prorate as P
from marinecarbon.operators.zones import coverage_row_bound
from marinecarbon.schema import AIS_EMISSIONS, DARK_EMISSIONS, FISHING_ZONES


class EmissionStore:
    """Received emission rows, the zone-flag-year table and the batch log under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ais_path = os.path.join(root, "received", "ais")
        self.dark_path = os.path.join(root, "received", "dark")
        self.table_path = os.path.join(root, "zone_flag_year")
        self.log_path = os.path.join(root, "applied_batches")

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as e:  # any other fault must not pass for an empty table
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def applied_batches(self) -> DataFrame:
        """Log of applied batches: batch_id, years touched."""
        df = self._read(self.log_path)
        if df is None:
            return self.spark.createDataFrame([], "batch_id string, years array<int>")
        return df

    def is_applied(self, batch_id: str) -> bool:
        return self.applied_batches().filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def table(self) -> DataFrame:
        """The stored zone-flag-year table (empty before the first batch)."""
        df = self._read(self.table_path)
        if df is None:
            return self.spark.createDataFrame([], "zone int, flag string, year int")
        return df.select("zone", "flag", F.col("year").cast("int"), *[c for c in df.columns
                                                                     if c.startswith("emissions_")])


def _stamp(df: DataFrame, batch_id: str) -> DataFrame:
    year = F.substring("month", 1, 4).try_cast("int")
    return df.withColumn("received_year", year).withColumn("batch_id", F.lit(batch_id))


def _write_rows(df: DataFrame, path: str) -> set[int]:
    """Write rows into their partitions and return the years they touch, a small set (calendar years)."""
    seen = Observation()
    (df.observe(seen, F.collect_set("received_year").alias("years"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("received_year", "batch_id").parquet(path))
    return set(seen.get["years"])


def apply_batch(store: EmissionStore, batch_id: str, ais: DataFrame, dark: DataFrame, shares: DataFrame,
                zones=FISHING_ZONES) -> list[int]:
    """Apply one batch of new emission rows; returns the years recomputed (empty when already applied).

    ``shares`` is the cell/zone share table (see :func:`marinecarbon.operators.prorate.area_shares`).
    """
    spark = store.spark
    if store.is_applied(batch_id):
        return []
    years = sorted(_write_rows(_stamp(ais, batch_id), store.ais_path) | _write_rows(_stamp(dark, batch_id), store.dark_path))
    all_ais = spark.read.parquet(store.ais_path)
    all_dark = spark.read.parquet(store.dark_path)
    ya = all_ais.filter(F.col("received_year").isin(*years)).select(*AIS_EMISSIONS.fieldNames())
    yd = all_dark.filter(F.col("received_year").isin(*years)).select(*DARK_EMISSIONS.fieldNames())
    pixels = E.pixel_year_flag(E.union_emissions(ya, yd))
    fresh = P.zone_flag_year(pixels, shares, coverage_row_bound(zones))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(store.table_path))
    spark.createDataFrame([(batch_id, years)], "batch_id string, years array<int>") \
        .write.mode("append").parquet(store.log_path)
    return years
