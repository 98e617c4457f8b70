"""Command line: run one job over a landing folder and write or show its result.

    python -m fundlake list
    python -m fundlake run <job> <landing folder> [--out <folder>] [--show N]
    python -m fundlake profile <landing folder>
"""

from __future__ import annotations

import argparse

from fundlake.operators.profiling import first_rows, profile_tables, schema_report
from fundlake.plans.catalog import CLEANED_DIR_CONF
from fundlake.plans.jobs import JOBS
from fundlake.session import build_session
from fundlake.sources.landing import read_datasets


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("landing")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the platform's")
    run.add_argument("--cleaned", default=None, help="read clean tables from this cleaning run's output folder")
    prof = sub.add_parser("profile", help="shape, column types and first rows of every landed dataset")
    prof.add_argument("landing")
    prof.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "profile":
        spark = build_session(master=args.master)
        tables = read_datasets(spark, args.landing)
        profile_tables(tables).show(truncate=False)
        for name, df in tables.items():
            print(f"== {name}")
            schema_report(df).show(len(df.columns), truncate=False)
            first_rows(df).show(truncate=False)
        return
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    if args.cleaned:
        spark.conf.set(CLEANED_DIR_CONF, args.cleaned)
    result = JOBS[args.job](spark, args.landing)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
