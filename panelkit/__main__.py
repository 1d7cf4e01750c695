"""Run one named job from the command line.

    spark-submit --py-files panelkit.zip panelkit/__main__.py \
        build_emissions_panel /data/raw --out /data/published/panel

or ``python -m panelkit JOB TABLES_DIR`` with the session settings of the
environment.  The result is written as Parquet to ``--out``, or its first
rows are printed when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from panelkit.plans import queries


def jobs() -> dict:
    """Every job of ``panelkit.plans.queries`` that takes ``(spark, tables_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder with one Parquet table per raw input")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument of the job, e.g. out=s3a://bucket/releases or "
                             "moment='2023-07-01 00:00:00'; repeatable")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    job = available[args.job]
    accepted = inspect.signature(job).parameters
    kwargs = {}
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in accepted or name in ("spark", "tables_dir"):
            parser.error(f"{args.job} takes no parameter {name!r}")
        default = accepted[name].default
        kwargs[name] = type(default)(value) if isinstance(default, (int, float)) else value
    spark = SparkSession.builder.appName(f"panelkit-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
