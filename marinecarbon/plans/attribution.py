"""The whole attribution as one restartable, staged job.

Every stage writes its output as a Parquet table under a run folder, then a
small marker table holding the stage's fingerprint: a hash of the stage name,
its parameters and the fingerprints of its inputs (raw files: path, size and
modification time, hashed on the executors; stages: their own fingerprints).
On a restart a stage whose marker matches is read back instead of recomputed;
any other stage is rewritten whole (overwrite, never append), so a run
stopped at any point and restarted yields the same tables as an uninterrupted
run. Spark's output commit makes each table write all-or-nothing, and the
marker is written only after its table, so a half-written stage is redone.

The run folder defaults to ``<spark checkpoint dir>/attribution`` — the
cluster's shared folder, not a machine-local one.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marinecarbon.operators import allocate as A
from marinecarbon.operators import audit as AU
from marinecarbon.operators import catch as C
from marinecarbon.operators import emissions as E
from marinecarbon.operators import prorate as P
from marinecarbon.operators import zones as Z
from marinecarbon.schema import DARK_FLAG, FISHING_CLASSES, FISHING_ZONES, MIN_YEAR_EXCLUSIVE, TOTAL_COLS
from marinecarbon.sources.tables import check_pollutant_columns, file_columns, read_source, table_path

log = logging.getLogger(__name__)

# Bumped whenever a stage's logic changes, so old stage outputs are not reused.
STAGE_VERSION = "3"

RAW_SOURCES = ("ais_emissions", "dark_emissions", "zone_vertices", "capture_quantity", "country_groups",
               "species_groups", "species_key", "region_catch", "flag_key")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return d


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of (path, size, modification time) of every file under ``path``, computed on the executors."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h") % F.lit(1 << 40)).alias("s"),
                    F.bit_xor("h").alias("x")).first()
    return f"{row['n']}:{row['s']}:{row['x']}"


class RowGuard:
    """Compares the rows that enter a job with those that its result holds, counted while the job runs.

    No input is read again for it. A task that runs once more after a lost executor may be counted twice, so a
    difference is confirmed by a plain count before it stops the job.
    """

    def __init__(self) -> None:
        self._entered: list[Observation] = []
        self._held = Observation()

    def entering(self, source: DataFrame) -> DataFrame:
        self._entered.append(Observation())
        return source.observe(self._entered[-1], F.count(F.lit(1)).alias("rows"))

    def result(self, df: DataFrame, rows: Column | None = None) -> DataFrame:
        """``df``, whose rows stand for ``rows`` entered ones (by default one each)."""
        return df.observe(self._held, F.coalesce(F.count(F.lit(1)) if rows is None else rows, F.lit(0)).alias("rows"))

    def enforce(self, confirm: Callable[[], None]) -> None:
        """Call ``confirm``, which counts and raises, when the counts differ. The job must have run."""
        if sum(o.get["rows"] for o in self._entered) != self._held.get["rows"]:
            confirm()


@dataclass
class StageRunner:
    """Runs named stages into ``root``, reusing outputs whose fingerprint is unchanged."""

    spark: SparkSession
    root: str
    fingerprints: dict[str, str] = field(default_factory=dict)
    recomputed: list[str] = field(default_factory=list)

    def _paths(self, name: str) -> tuple[str, str]:
        return os.path.join(self.root, name), os.path.join(self.root, "_stages", name)

    def _stored_fingerprint(self, marker: str) -> str | None:
        try:
            row = self.spark.read.json(marker).first()
        except Exception:
            return None
        return None if row is None else row["fingerprint"]

    def _mark(self, marker: str, name: str, fingerprint: str) -> None:
        self.spark.createDataFrame([(name, fingerprint)], "stage string, fingerprint string") \
            .coalesce(1).write.mode("overwrite").json(marker)

    def stage(self, name: str, inputs: Sequence[str], build: Callable[[], DataFrame],
              partition_by: Sequence[str] = (), params: Mapping[str, object] | None = None,
              check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Return stage ``name``, computing and writing it only when its fingerprint changed.

        ``check`` gets the written table; the stage only counts as finished if it does not raise.
        """
        payload = json.dumps({"stage": name, "version": STAGE_VERSION, "params": params or {},
                              "inputs": [self.fingerprints[i] for i in inputs]}, sort_keys=True, default=str)
        fp = hashlib.sha256(payload.encode()).hexdigest()
        out, marker = self._paths(name)
        if self._stored_fingerprint(marker) != fp:
            df = build()
            # From here until the new marker stands, the stage counts as unfinished, whatever its folder holds.
            self._mark(marker, name, "")
            w = df.write.mode("overwrite")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(out)
            if check is not None:
                check(self.spark.read.parquet(out))
            self._mark(marker, name, fp)
            self.recomputed.append(name)
        self.fingerprints[name] = fp
        return self.spark.read.parquet(out)


def run_attribution(spark: SparkSession, sources: Mapping[str, str], root: str,
                    zones: Sequence[int] = FISHING_ZONES, n2o_parity: bool = False,
                    on_primary_loss: str = "raise") -> StageRunner:
    """Run both attributions from raw source paths into ``root`` as restartable stages.

    Tables written: emissions_union, pixel_year_flag (by year), coverage,
    zone_flag_year, dashboard_cells (by year), catch_clean, alt_catch_clean,
    alloc_pool, alloc_flag, combined_allocation, conservation_audit,
    attribution_primary (by year), alt_* allocation stages, alt_audit and
    attribution_alt (by year). A failed conservation check of the primary
    attribution stops the run (``on_primary_loss='raise'``) before the result
    is written; the second source only warns.
    """
    runner = StageRunner(spark, root)
    for name in RAW_SOURCES:
        runner.fingerprints[name] = files_fingerprint(spark, sources[name])
    src = {n: (lambda n=n: read_source(spark, sources[n], n)) for n in RAW_SOURCES}

    # The sources as read are cut to their declared columns, so the files' own columns are compared.
    check_pollutant_columns(*[file_columns(spark, sources[name]) for name in ("ais_emissions", "dark_emissions")])
    ais, dark, guard = src["ais_emissions"](), src["dark_emissions"](), RowGuard()
    u = runner.stage("emissions_union", ["ais_emissions", "dark_emissions"], lambda: guarded_union(ais, dark, guard),
                     check=lambda written: guard.enforce(lambda: check_union_rows(ais, dark, written)))
    px = runner.stage("pixel_year_flag", ["emissions_union"], lambda: E.pixel_year_flag(u), ["year"])
    cov = runner.stage("coverage", ["zone_vertices"],
                       lambda: P.area_shares(Z.cell_zone_coverage(src["zone_vertices"](), zones)),
                       params={"zones": list(zones)})
    bound = Z.coverage_row_bound(zones)
    zfy = runner.stage("zone_flag_year", ["pixel_year_flag", "coverage"], lambda: P.zone_flag_year(px, cov, bound))
    runner.stage("dashboard_cells", ["pixel_year_flag", "coverage"], lambda: P.dashboard_cells(px, cov, bound),
                 ["year"])
    catch = runner.stage("catch_clean", ["capture_quantity", "country_groups", "species_groups"],
                         lambda: C.prepare_catch(src["capture_quantity"](), src["country_groups"](),
                                                 src["species_groups"](), zones))
    alt_catch = runner.stage("alt_catch_clean", ["region_catch", "flag_key"],
                             lambda: C.prepare_alt_catch(src["region_catch"](), src["flag_key"]()))

    pool = runner.stage("alloc_pool", ["catch_clean", "zone_flag_year"],
                        lambda: A.allocate_pool(catch, zfy, n2o_parity=n2o_parity), params={"n2o_parity": n2o_parity})
    own = runner.stage("alloc_flag", ["catch_clean", "zone_flag_year"], lambda: A.allocate_own(catch, zfy))
    comb = runner.stage("combined_allocation", ["alloc_pool", "alloc_flag"],
                        lambda: A.combine_allocations(own, pool))
    audit = runner.stage("conservation_audit", ["zone_flag_year", "alloc_pool", "alloc_flag", "combined_allocation"],
                         lambda: AU.conservation_audit(zfy, pool, comb).unionByName(
                             AU.stage_audit("own", zfy.filter(F.col("flag") != DARK_FLAG), "emissions_{p}_mt",
                                            own, "dist_broad_{p}_mt")))
    AU.enforce(audit, on_primary_loss, "primary attribution")
    runner.stage("attribution_primary", ["combined_allocation", "species_key", "conservation_audit"],
                 lambda: A.enrich_species(comb, src["species_key"]()), ["year"])

    alt_input = A.alt_catch_for_allocation(alt_catch)
    apool = runner.stage("alt_alloc_pool", ["alt_catch_clean", "zone_flag_year"],
                         lambda: A.allocate_pool(alt_input, zfy, A.ALT, n2o_parity=n2o_parity),
                         params={"n2o_parity": n2o_parity})
    aown = runner.stage("alt_alloc_flag", ["alt_catch_clean", "zone_flag_year"],
                        lambda: A.allocate_own(alt_input, zfy, A.ALT))
    acomb = runner.stage("attribution_alt", ["alt_alloc_pool", "alt_alloc_flag"],
                         lambda: A.combine_allocations(aown, apool, A.ALT, no_catch_sentinel=None), ["year"])
    aaudit = runner.stage("alt_audit", ["zone_flag_year", "alt_alloc_pool", "attribution_alt"],
                          lambda: AU.conservation_audit(zfy, apool, acomb))
    AU.enforce(aaudit, "warn", "second-source attribution")
    return runner


def guarded_union(ais: DataFrame, dark: DataFrame, guard: RowGuard) -> DataFrame:
    """The emission union, with its rows counted on the way in and out."""
    kept = [guard.entering(E.kept_rows(source)) for source in (ais, dark)]
    return guard.result(E.union_emissions(*kept).select(*E.UNION_COLS))


def check_union_rows(ais: DataFrame, dark: DataFrame, union: DataFrame) -> None:
    """Fail when the union does not hold exactly the kept rows of both sources.

    The three counts are one-row aggregates joined into a single action, so
    the guard is one Spark job; each count reads at most the vessel_class
    column (a stored union or a plain source is counted from file metadata).
    """
    counts = (ais.filter(F.col("vessel_class").isin(*FISHING_CLASSES)).agg(F.count(F.lit(1)).alias("ais"))
              .crossJoin(dark.agg(F.count(F.lit(1)).alias("dark")))
              .crossJoin(union.agg(F.count(F.lit(1)).alias("union")))).first()
    kept, got = counts["ais"] + counts["dark"], counts["union"]
    if kept != got:
        raise AU.ConservationError(f"emission union holds {got} rows, inputs kept {kept}")


def check_rollup_rows(ais: DataFrame, dark: DataFrame, rollup: DataFrame) -> None:
    """Fail when a stored pixel rollup did not take in exactly the attributable rows of both sources.

    ``rollup`` carries the number of ``rows`` behind each pixel, so the raw
    sources are only read for two narrow columns.
    """
    dated = F.year(E.month_date()) > MIN_YEAR_EXCLUSIVE
    rows = F.count(F.lit(1)).alias("n")
    kept = (ais.filter(F.col("vessel_class").isin(*FISHING_CLASSES) & dated).agg(rows)
            .unionByName(dark.filter(dated).agg(rows)).agg(F.sum("n").alias("kept")))
    counts = kept.crossJoin(rollup.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("got"))).first()
    if counts["kept"] != counts["got"]:
        raise AU.ConservationError(f"pixel rollup took in {counts['got']} rows, inputs kept {counts['kept']}")


def attribution_full_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run both attributions from a data folder as a restartable job; return the primary result.

    ``root`` defaults to a folder under the session's shared checkpoint folder,
    named after the data folder, so reruns over the same data reuse stages.
    """
    if root is None:
        tag = hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:16]
        root = os.path.join(shared_folder(spark), "attribution", tag)
    sources = {n: table_path(data_dir, n) for n in RAW_SOURCES}
    run_attribution(spark, sources, root)
    out = spark.read.parquet(os.path.join(root, "attribution_primary"))
    return out.select("zone", F.col("year").cast("int"), "flag", *A.SPECIES_KEY_COLS, "species_identifier",
                      "total_tons_by_species", *TOTAL_COLS)
