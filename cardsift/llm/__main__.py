"""Run a corpus query on a data directory and write the result to Parquet. See ``python -m cardsift.llm --help``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from cardsift.llm import queries
from cardsift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(
        "python -m cardsift.llm",
        description="Prepare a corpus for training language models.",
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
