"""Run one job from the command line.

    python -m clickguard <job> <root> [--show N] [--out PATH]
    spark-submit clickguard/__main__.py <job> <root> ...

``job`` is the name of a function in ``clickguard.plans`` (for example
``popular_items_report`` or ``daily_clickstream_run``); ``root`` is the folder
holding the tables. The result is shown, or written as Parquet with ``--out``.
"""

import argparse
import importlib
import sys

PLAN_MODULES = ["detection", "filtering", "reports", "reviews", "catalog", "logs", "streams", "estimates", "daily", "summaries", "backfill", "demand", "sharing"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"clickguard.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickguard", description="Run a clickguard job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from clickguard.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"clickguard-{args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
