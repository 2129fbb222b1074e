"""Run one job from the command line.

    python -m ductile plans.gdp:gdp_region_top5_mean /data/tables --out /data/reports/top5
    python -m ductile plans.trips:taxi_peak_hour /data/tables --show 10

The job is ``<module under ductile>:<function>`` taking ``(spark, folder)``.
With ``--out`` the result is written (Parquet by default, or CSV/JSON) to a
path that must not exist yet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ductile", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under the ductile package, e.g. plans.gdp:gdp_ranking")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"ductile.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"ductile {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
