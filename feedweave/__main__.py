"""Run a feedweave job from the command line.

    python -m feedweave list
    python -m feedweave run topic.hourly_price_range /data/feeds --show 20
    python -m feedweave run ingest.mempool_batch_backfill /data/feeds --output /data/out/backfill

A job is ``<module>.<function>`` of :mod:`feedweave.plans`, taking a SparkSession
and the folder that holds the tables.  With ``--output`` the result is written as
Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import feedweave.plans as plans


def jobs() -> dict[str, object]:
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"feedweave.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and len(params) == 2:
                found[f"{mod.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedweave")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:50s} {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedweave {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
