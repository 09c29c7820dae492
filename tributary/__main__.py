"""Run one job from the command line.

    python -m tributary plans.order_reports.monthly_revenue_ytd /path/to/tables
    python -m tributary plans.shop_marts.customer_segments /path/to/tables --out /path/out --master local[8]

The job is named by its module path under ``tributary`` and called with the
session and the tables folder; its result is shown, or written as Parquet
with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module path and function, e.g. plans.order_reports.monthly_revenue_ytd")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tributary.{module}"), name)
    spark = build_session(args.master)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
