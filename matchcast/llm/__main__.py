"""Run one corpus query by name: ``python -m matchcast.llm NAME --data TABLES``."""

import argparse
import inspect
from collections.abc import Sequence

from matchcast.llm import queries
from matchcast.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, and write or show its result."""
    parser = argparse.ArgumentParser(prog="matchcast.llm")
    parser.add_argument("name", choices=sorted(QUERIES))
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
