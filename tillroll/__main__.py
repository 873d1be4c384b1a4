"""Command line: run one job over a data folder.

    python -m tillroll --list
    python -m tillroll category_summary /data/sales --show 20
    spark-submit --py-files tillroll.zip tillroll/__main__.py category_summary /data/sales

The result is shown (``--show N`` rows) or written (``--out PATH`` as Parquet,
``--format`` for another format). Jobs that store their own outputs write them
under ``spark.checkpoint.dir`` unless given an output folder in code.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, data_dir), by name."""
    from tillroll.plans import (
        analysis,
        catalog,
        explore,
        exports,
        ingest,
        insights,
        live,
        records,
        reports,
        staging,
    )

    found = {}
    for module in (reports, catalog, explore, records, staging, ingest, exports, analysis, live, insights):
        for name in dir(module):
            job = getattr(module, name)
            if name.startswith("_") or not callable(job) or name.isupper():
                continue
            code = getattr(job, "__code__", None)
            needed = code.co_varnames[: code.co_argcount - len(job.__defaults__ or ())] if code else ()
            if needed == ("spark", "data_dir") and getattr(job, "__module__", "").startswith(
                "tillroll.plans"
            ):
                found[name] = job
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """List or run a job."""
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a sales analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result to this path")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, job in registry.items():
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:28s} {summary}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    from tillroll.session import build_session

    spark = build_session(f"tillroll-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
