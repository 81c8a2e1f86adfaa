"""Run one job from the command line.

    python -m tidemark JOB ROOT [--out PATH] [--show N]

``ROOT`` is the folder of raw Parquet tables. With ``--out`` the result is
written there as Parquet (replacing the folder); otherwise ``--show`` rows are
printed. ``python -m tidemark --list`` names every job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.root:
        parser.error("ROOT is required")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
