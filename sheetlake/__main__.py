"""Run one job from the command line.

    python -m sheetlake plans.flow.full_refresh /data/delivered --show 20
    python -m sheetlake plans.deliveries.late_files /data/delivered --master local[8]

The job is named by its module path inside the package and must take
``(spark, tables_dir)``. The result is counted, and its first rows shown on request.
"""

from __future__ import annotations

import argparse
import importlib

from sheetlake.session import build_session


def resolve(job: str):
    module_name, _, func_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module path>.<function>, got {job!r}")
    module = importlib.import_module(f"sheetlake.{module_name}")
    return getattr(module, func_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sheetlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job by module path, e.g. plans.star.star_fact")
    parser.add_argument("tables_dir", help="folder holding the delivered tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--lake-root", default=None, help="shared folder for the lake zones")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    extra = {"sheetlake.lake.root": args.lake_root} if args.lake_root else {}
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          extra=extra)
    result = resolve(args.job)(spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
