"""Run a corpus operator over the tables of a data folder and write its whole result as Parquet."""

import argparse
import inspect

from kerbline.llm import queries
from kerbline.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="kerbline.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
            )
            command.add_argument("data", help="folder of Parquet tables")
            command.add_argument("output", help="new folder to write to")
            command.set_defaults(query=query)
    args = parser.parse_args()
    with build_session(f"kerbline {args.command}") as spark:
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
