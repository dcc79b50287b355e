"""Command line: run the whole profiling job, or one analysis, with spark-submit.

    spark-submit --py-files tableprofile.zip tableprofile/__main__.py \
        catalog --input TABLES --output OUT [--compat] [--format csv]
    python -m tableprofile show allergies_nuvc1 --input TABLES
    python -m tableprofile analysis patient_ongoing_episodes --input TABLES

On a cluster the master and the shared ``spark.checkpoint.dir`` come from the
submit settings; ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from tableprofile.plans import health_records
from tableprofile.plans.catalog import OUTPUTS, catalog_output, run_catalog
from tableprofile.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tableprofile", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("catalog", help="write all 44 outputs of the nine record tables")
    job.add_argument("--input", required=True, help="folder with one file per record table")
    job.add_argument("--output", required=True, help="folder to write the outputs into")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc", "json"])
    job.add_argument("--compat", action="store_true", help="legacy labels, zero test and file names")
    job.add_argument("--parallelism", type=int, default=4, help="outputs written at once")
    job.add_argument("--multiline", action="store_true", help="CSV fields may span lines")
    show = sub.add_parser("show", help="print one catalog output")
    show.add_argument("name", choices=sorted(OUTPUTS))
    show.add_argument("--input", required=True)
    show.add_argument("--rows", type=int, default=50)
    one = sub.add_parser("analysis", help="print one analysis of the record tables")
    one.add_argument("name", choices=sorted(analyses()))
    one.add_argument("--input", required=True)
    one.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "catalog":
        run_catalog(spark, args.input, args.output, compat=args.compat, fmt=args.format,
                    parallelism=args.parallelism, multiline=args.multiline).show(44, truncate=False)
    elif args.command == "show":
        catalog_output(spark, args.input, args.name).show(args.rows, truncate=False)
    else:
        analyses()[args.name](spark, args.input).show(args.rows, truncate=False)


def analyses() -> dict:
    """The analyses of :mod:`tableprofile.plans.health_records` by function name."""
    return {name: fn for name, fn in vars(health_records).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == health_records.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]}


if __name__ == "__main__":
    main()
