"""Run one job from the shell and write its result as Parquet.

    python -m tillroll tillroll.plans.labelling:category_line_counts /data/tables /data/out/category_lines

The job is any function of ``(spark, tables_dir)`` returning a DataFrame.
The session comes from ``spark-submit`` / the environment; the time zone is
pinned to UTC because purchase times are UTC wall-clock.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tillroll.session import ensure_utc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll")
    parser.add_argument("job", help="module:function, e.g. tillroll.plans.labelling:category_line_counts")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="Parquet folder to write (overwritten)")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = SparkSession.builder.appName(f"tillroll-{func_name}").getOrCreate()
    ensure_utc(spark)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
