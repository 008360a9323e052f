"""Command-line interface for the corpus queries: `python -m cartlake.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartlake.llm import queries
from cartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("cartlake.llm", description=queries.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        if function.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=function.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(function=function)
            subparser.add_argument(
                "data_dir", help="folder of Parquet tables, such as documents.parquet"
            )
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the whole result as Parquet to this new folder",
            )

    args = parser.parse_args(argv)
    result = args.function(build_session(args.master), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
