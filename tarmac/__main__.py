"""Run the flight-delay jobs from the command line.

    python -m tarmac list
    python -m tarmac run carrier_delay_ranking /data/ontime --show 20
    python -m tarmac run null_profile /data/ontime --out /data/reports/null_profile

A job is a public function ``(spark, root) -> DataFrame`` of the ``tarmac.plans`` modules.
``--out`` writes the result as Parquet instead of printing it.  ``--work`` names
the folder for the tables and checkpoints that a loading, merging or streaming job
keeps; a later run with the same folder goes on from there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame

# Functions of the plan modules that read a table for other jobs rather than answer a question.
HELPERS = {"flights", "lines", "revisions", "training_rows"}

PLAN_MODULES = ["approx", "delays", "delivery", "features", "master", "model_runs", "modelling", "operations", "profile", "quality",
                "revisions", "rotations", "sampling", "streaming"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tarmac.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if params[:2] == ["spark", "root"] and returns_frame and fname not in HELPERS:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run a flight-delay job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the job's tables, or the yearly CSV files")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    run.add_argument("--work", help="folder for the job's own tables and checkpoints, to resume from")
    run.add_argument("--years", help="years to load, such as 2012,2015")
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m tarmac list'", file=sys.stderr)
        return 2
    options = {}
    if args.work:
        options["out"] = args.work
    if args.years:
        options["years"] = [int(y) for y in args.years.split(",")]
    if unknown := set(options) - set(inspect.signature(available[args.job]).parameters):
        print(f"{args.job} keeps no tables of its own" if "out" in unknown else f"{args.job} takes no years", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from tarmac.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = available[args.job](spark, args.root, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
