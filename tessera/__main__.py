"""Run one job from the command line.

    python -m tessera <job> <base> [--out PATH] [--format parquet|csv|json] [--show N]

``job`` is the name of a ``run_<job>`` function in one of the plan modules,
``base`` a folder of ``<table>.parquet`` datasets. The result is written to
``--out`` (overwriting it) or the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tessera.session import RECOMMENDED_CONF
from tessera.sources.sinks import CSV_WRITE

PLAN_MODULES = ["retail", "relational", "staff", "storefront", "table_health", "catalog", "listings", "weather",
                "statements", "customers", "sales_tables", "climate", "sql_functions"]


def find_job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"tessera.plans.{module}"), f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name!r}")


def jobs() -> list[str]:
    names = []
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tessera.plans.{module}")
        names += [n[len("run_"):] for n in dir(mod) if n.startswith("run_")]
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(jobs()))
        return
    if not args.base:
        parser.error("base is required")
    builder = SparkSession.builder.appName(f"tessera-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.base)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.options(**CSV_WRITE).csv(args.out)
        else:
            writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
