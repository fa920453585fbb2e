"""Run one report job from the command line and write its result.

    python -m orderlens <job> <tables_dir> <out_dir> [--as-of ISO] [--time-zone TZ]
    spark-submit --py-files orderlens.zip -m orderlens ...   (any Spark deployment)

``<job>`` is a job name of :mod:`orderlens.plans` (for example
``channel_net_revenue`` or ``cohort_retention``); ``python -m orderlens --list``
prints them. The result is written as Parquet to ``<out_dir>``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens.config import AS_OF_CONF, TZ_CONF
from orderlens.plans import customers, enrich, finance, geo, ingest, menu, monitor, operations, planning, rollups, sales

MODULES = [sales, customers, operations, menu, geo, finance, planning, monitor, enrich, ingest, rollups]


def jobs() -> dict:
    """Every public function ``(spark, tables_dir)`` of the plan modules."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description="Run an orderlens report job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--as-of", help="evaluation instant, ISO-8601 (default: the configured one)")
    parser.add_argument("--time-zone", help="business time zone")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("job, tables_dir and out_dir are required")
    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    if args.time_zone:
        spark.conf.set(TZ_CONF, args.time_zone)
    table[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
