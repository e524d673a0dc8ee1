"""Command-line entry point: ``python -m peakcast.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from peakcast.llm import queries
from peakcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="peakcast.llm", description="Reports on a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "corpus",
                help="folder with documents.parquet, and labels and benchmark if needed",
            )
            subparser.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of printing a few",
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    report_df = args.report(
        SparkSession.getActiveSession() or build_session({"spark.log.level": "WARN"}),
        args.corpus,
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=60)


if __name__ == "__main__":
    main()
