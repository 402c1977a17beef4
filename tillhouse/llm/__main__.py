"""Run one corpus query and write its result: ``python -m tillhouse.llm QUERY --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description="Run one query on a corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--input", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        build_session(f"tillhouse {args.query}"), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
