"""Run a ready-made corpus query on a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from duewatch.llm.queries import QUERIES
from duewatch.runtime import build_session
from duewatch.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query result to ``<output>/<query name>`` and show the first rows."""
    parser = argparse.ArgumentParser(prog="python -m duewatch.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting as key=value"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder with the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
    args = parser.parse_args(argv)

    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    write_table(args.query(spark, args.data), args.output, args.query.__name__).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
