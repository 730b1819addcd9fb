"""Pixel-year-flag pollutant totals kept current from the emission sources read as streams.

Both sources are append-only folders of Parquet files, read in file order.
Rows of any past month may arrive late. Totals only ever grow by addition, so
the stream itself keeps no state: ``foreachBatch`` sums the rows of each
micro-batch per pixel, year and flag and writes these sums into the batch's own
partition of a change log, replacing any partial attempt, so a replayed batch
after a stop neither loses nor double-counts rows. The current table is the sum
over the log.

Every so many batches the sums up to there are written as a snapshot beside the
log. The current table is the last whole snapshot with the changes after it, so
reading it costs the size of the table and of a bounded number of batches,
however long the stream has run. Older snapshots and changes are never read
again; the storage's own retention rule may expire them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marinecarbon.operators import emissions as E
from marinecarbon.schema import AIS_EMISSIONS, DARK_EMISSIONS, EMISSION_COLS

KEYS = ["lon_bin", "lat_bin", "year", "flag"]


def _snapshots(log_path: str) -> str:
    return f"{log_path.rstrip('/')}-snapshots"


def _last_snapshot(spark: SparkSession, log_path: str) -> int | None:
    """The batch up to which the last whole snapshot reaches."""
    try:
        return spark.read.schema("upto bigint").parquet(f"{_snapshots(log_path)}/written").agg(F.max("upto")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_snapshot(spark: SparkSession, log_path: str, batch_id: int) -> None:
    """Write the totals of every group up to ``batch_id``. They count once they are whole and listed; a repeated call
    changes nothing."""
    last = _last_snapshot(spark, log_path)
    if last is not None and last >= batch_id:
        return
    _totals(spark, log_path, last, batch_id).write.mode("overwrite").parquet(f"{_snapshots(log_path)}/upto-{batch_id}")
    spark.createDataFrame([(batch_id,)], "upto bigint").coalesce(1).write.mode("append").parquet(
        f"{_snapshots(log_path)}/written")


def _totals(spark: SparkSession, log_path: str, snapshot: int | None, upto: int | None = None) -> DataFrame:
    """The totals of each group, from a snapshot and the changes after it."""
    log = spark.read.parquet(log_path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    if snapshot is not None:
        log = log.where(F.col("batch_id") > snapshot)
    sums = log.drop("batch_id")
    if snapshot is not None:
        sums = sums.unionByName(spark.read.parquet(f"{_snapshots(log_path)}/upto-{snapshot}"))
    return sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in EMISSION_COLS])


def _write_changes(log_path: str, snapshot_every: int):
    def write(rows: DataFrame, batch_id: int) -> None:
        (E.pixel_year_flag(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(rows.sparkSession, log_path, batch_id)
    return write


def start_pixel_rollup(spark: SparkSession, ais_dir: str, dark_dir: str, checkpoint: str, log_path: str,
                       files_per_trigger: int = 1, available_now: bool = True, snapshot_every: int = 50):
    """Start the streaming rollup; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query keeps running and picks up new files.
    A snapshot of the table is written after every ``snapshot_every`` batches.
    """
    ais = (spark.readStream.schema(AIS_EMISSIONS).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(ais_dir))
    dark = (spark.readStream.schema(DARK_EMISSIONS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(dark_dir))
    # Columns that the rollup doesn't need are dropped here, as a batch reaches its writer with all columns of the stream.
    rows = E.union_emissions(ais, dark).select("lon_bin", "lat_bin", "year_month", "flag", *EMISSION_COLS)
    w = (rows.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(_write_changes(log_path, snapshot_every)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_rollup(spark: SparkSession, log_path: str) -> DataFrame:
    """The current pixel-year-flag table: the last snapshot with the changes after it."""
    return _totals(spark, log_path, _last_snapshot(spark, log_path))
