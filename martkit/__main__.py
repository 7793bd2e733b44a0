"""Run one job over a folder of tables and write its result as parquet.

    python -m martkit JOB DATA_DIR OUTPUT_DIR [--state-dir DIR]

JOB is a job name such as ``region_year_profit`` (any ``run_<name>`` function
of the plan and streaming modules); DATA_DIR holds ``<table>.parquet``, or the CSV
extracts for the ``load_..._files`` jobs.  Merges and streams keep their model in the
state folder and go on from it in the next run; without one they start anew.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import (analytics, audits, baskets, extracts, geography_load, hierarchy, integrity, loads, merges, nightly,
                           orders, pricing, reconciliation, sales, sales_mart, uploads)
from martkit.streaming import reports, upserts

JOB_MODULES = [extracts, geography_load, sales, sales_mart, pricing, hierarchy, loads, merges, nightly, reconciliation, orders, baskets, uploads,
               integrity, audits, analytics, upserts, reports]


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in JOB_MODULES:
        job = getattr(module, f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for m in JOB_MODULES for n in dir(m) if n.startswith("run_"))


def state_argument(job: Callable[..., DataFrame]) -> str | None:
    """Name of the argument that takes the folder a job keeps between runs."""
    return next((p for p in inspect.signature(job).parameters if p in ("store_dir", "state_dir")), None)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="one of: " + ", ".join(job_names()))
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--state-dir", help="folder that a merge or stream keeps between runs")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    state = {state_argument(job): args.state_dir} if args.state_dir else {}
    if None in state:
        parser.error(f"{args.job} keeps nothing between runs")
    spark = SparkSession.builder.appName(f"martkit-{args.job}").getOrCreate()
    job(spark, args.data_dir, **state).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
