"""Run a corpus query and write the result as Parquet: ``python -m caretally.llm --help``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from caretally.llm import queries
from caretally.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="caretally.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(
        queries, lambda member: hasattr(member, "__wrapped__")
    ):
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="a folder of <table>.parquet tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        if "target" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--target", help="keep the files that it writes in this folder"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    query(get_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
