"""Apply a corpus operator to a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from tierhouse.llm import queries
from tierhouse.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tierhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--tables",
                required=True,
                help="the folder of tables, each named <table>.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result as Parquet"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(session_builder().getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
