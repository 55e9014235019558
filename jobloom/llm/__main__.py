"""Command-line entry point: `python -m jobloom.llm QUERY --tables TABLES --output OUT`."""

import argparse
from collections.abc import Sequence

from jobloom.catalog import get_module_queries
from jobloom.llm import queries
from jobloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and store its rows as Parquet."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="jobloom.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder of NAME.parquet input tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the rows")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
