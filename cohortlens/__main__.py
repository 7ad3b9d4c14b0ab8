"""Run one report from the command line.

    python -m cohortlens <report> <folder> [--out PATH] [--format parquet|csv] [--show N]

``<report>`` is a function name of :mod:`cohortlens.reports` (see
``python -m cohortlens --list``); ``<folder>`` holds the Parquet tables.
With ``--out`` the result is written there, otherwise the first rows are
shown.  Point the session at a cluster with ``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``; ``spark.checkpoint.dir`` must then name a shared
folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortlens import reports
from cohortlens.session import build_session


def report_names() -> list[str]:
    return sorted(
        name for name, fn in vars(reports).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == reports.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return 0
    if args.report not in report_names() or not args.folder:
        parser.error("give a report name from --list and the folder of tables")
    spark = build_session()
    df = getattr(reports, args.report)(spark, args.folder)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
