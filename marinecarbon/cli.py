"""Command line: run the whole attribution, or one job, over a data folder.

    python -m marinecarbon run DATA_DIR OUT_DIR
        both attributions as the staged, restartable job; every stage table is
        written under OUT_DIR, and a rerun reuses stages whose inputs are unchanged
    python -m marinecarbon job NAME DATA_DIR OUT_DIR
        one job of :mod:`marinecarbon.plans.jobs` (e.g. yearly_trend); its
        result is written as the table OUT_DIR/NAME (by year when it has one)

Under ``spark-submit`` the session takes the cluster's settings; a checkpoint
folder must be named (``spark.checkpoint.dir``) for jobs that stage results.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marinecarbon.plans import attribution, jobs
from marinecarbon.sources.sinks import write_table
from marinecarbon.sources.tables import table_path


def _is_job(f) -> bool:
    if not inspect.isfunction(f) or f.__module__ != jobs.__name__ or f.__name__.startswith("_"):
        return False
    params = list(inspect.signature(f).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "data_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:])
            and f.__annotations__.get("return") in ("DataFrame", DataFrame))


def job_names() -> list[str]:
    """Public jobs of :mod:`marinecarbon.plans.jobs`: functions of (spark, data_dir) returning a DataFrame."""
    return sorted(n for n, f in vars(jobs).items() if _is_job(f))


def run_job(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> str:
    """Run job ``name`` and write its result as ``out_dir/name``; returns the table path."""
    if name not in job_names():
        raise SystemExit(f"unknown job {name!r}; known: {', '.join(job_names())}")
    df = getattr(jobs, name)(spark, data_dir)
    path = os.path.join(out_dir, name)
    write_table(df, path, ["year"] if "year" in df.columns else [])
    return path


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marinecarbon", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="both attributions as the staged, restartable job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    one = sub.add_parser("job", help="one job, written as a table")
    one.add_argument("name")
    one.add_argument("data_dir")
    one.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"marinecarbon-{args.command}").getOrCreate()
    if args.command == "run":
        sources = {n: table_path(args.data_dir, n) for n in attribution.RAW_SOURCES}
        runner = attribution.run_attribution(spark, sources, args.out_dir)
        print(f"stages recomputed: {', '.join(runner.recomputed) or 'none'}")
    else:
        print(run_job(spark, args.name, args.data_dir, args.out_dir))
    return 0


if __name__ == "__main__":
    sys.exit(main())
