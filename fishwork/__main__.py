"""Command line: build the work-plan reports, or check a filled-in work plan.

    spark-submit --py-files fishwork.zip -m fishwork reports --tables DIR [--out DIR] [--years 2018 2019 2020]
    python -m fishwork checks --tables DIR [--out DIR]
    python -m fishwork query landings_detail --tables DIR [--out DIR]

``reports`` writes Tables 2.1, 2.2 and 2.5 as report files; ``checks``
relinks the filled-in stocks sheet, writes it, and prints how many rows each
control returned; ``query`` writes the result of one named query (an
extract, an intermediate count or a control) in parallel, as a folder of
part files.  Without
``--out`` the files go below the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from fishwork.config import DEFAULT_PLAN
from fishwork import jobs
from fishwork.jobs import QUERY_NAMES, build_reports, check_workbook
from fishwork.session import build_session, run_dir
from fishwork.sources.csv import write_report


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="fishwork", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["reports", "checks", "query"])
    parser.add_argument("name", nargs="?", choices=QUERY_NAMES, help="query to run, with the query command")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", default=None, help="folder for the report files")
    parser.add_argument("--years", type=int, nargs="+", default=None, help="reference years")
    parser.add_argument("--countries", type=int, nargs="+", default=None, help="flag country codes")
    parser.add_argument("--skip-nulls", action="store_true", help="leave missing values out of sums and means")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    plan = DEFAULT_PLAN
    if args.years:
        plan = replace(plan, reference_years=tuple(args.years))
    if args.countries:
        plan = replace(plan, countries=tuple(args.countries))
    if args.skip_nulls:
        plan = replace(plan, skip_nulls=True)
    spark = build_session(master=args.master)
    if args.command == "reports":
        run = build_reports(spark, args.tables, output_dir=args.out, plan=plan)
        for report, path in sorted(run.files.items()):
            print(f"{report}\t{path}")
    elif args.command == "query":
        if args.name is None:
            raise SystemExit("query needs a query name")
        df = getattr(jobs, args.name)(spark, args.tables, plan=plan)
        path = write_report(df, args.out or run_dir(spark, args.name), args.name, single_file=False)
        print(f"{args.name}\t{path}")
    else:
        checks, path = check_workbook(spark, args.tables, output_dir=args.out, plan=plan)
        print(f"relinked_stocks\t{path}")
        for name, df in checks.controls.items():
            print(f"{name}\t{df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
