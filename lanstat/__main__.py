"""Run one named report from the command line.

    python -m lanstat REPORT FOLDER [--county NAME | --all-counties] [--out PATH] [--csv] [--master local[8]]

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet (or CSV with ``--csv``) to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from lanstat import queries
from lanstat.session import build_session
from lanstat.sources.export import write_csv, write_parquet


def report_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lanstat", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=report_names())
    parser.add_argument("folder", help="folder holding the stored tables (<name>.parquet)")
    choice = parser.add_mutually_exclusive_group()
    choice.add_argument("--county", help="county name, for reports about one county (default: the first listed)")
    choice.add_argument("--all-counties", action="store_true", help="run a one-county report for every county")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    report = getattr(queries, args.report)
    kwargs = {}
    if args.county is not None or args.all_counties:
        if "county" not in inspect.signature(report).parameters:
            parser.error(f"{args.report} does not take a county")
        kwargs["county"] = None if args.all_counties else args.county
    spark = build_session(master=args.master)
    df = report(spark, args.folder, **kwargs)
    if args.out:
        (write_csv if args.csv else write_parquet)(df, args.out)
    else:
        df.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
