"""Run one job from the command line.

    spark-submit --py-files ledgerline.zip -m ledgerline category_analysis /data/bank out/category

or, locally, ``python -m ledgerline category_analysis /data/bank --show 20``.
The job reads the raw tables under the data folder; its result is written as
Parquet to a new output folder (an existing one is left alone and the run
fails) or printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "quality_models"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a bank-transaction analytics job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding bank_transactions, bank_customers and check_rules")
    parser.add_argument("output", nargs="?", help="new folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
