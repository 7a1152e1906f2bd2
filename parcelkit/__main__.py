"""Run one parcelkit job from the command line.

    spark-submit --py-files parcelkit.zip -m parcelkit JOB DATA_DIR [--as-of T] [--since T] [--out DIR]
    python -m parcelkit JOB DATA_DIR ...

The job's result is written as Parquet to ``--out`` (a folder that must not
exist yet), or its first rows are printed. ``python -m parcelkit --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from parcelkit.plans import consent, customers, labels, privacy, profiles, propensity, shipments, web
from parcelkit.streaming import master

MODULES = (shipments, customers, consent, profiles, labels, web, propensity, privacy)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    found["shipment_master_incremental_upsert"] = master.shipment_master_incremental_upsert
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--since")
    parser.add_argument("--master", help="a written shipment master, for reports on it")
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job or missing data folder; jobs: {', '.join(sorted(known))}")
    fn = known[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("as_of", args.as_of), ("since", args.since), ("master", args.master)) if v and k in params}
    spark = SparkSession.builder.appName(f"parcelkit-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
