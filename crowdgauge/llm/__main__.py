"""Run one corpus query on a data directory, and print its result or write it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crowdgauge.llm import queries
from crowdgauge.registry import get_public_functions
from crowdgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    registry = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="crowdgauge.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{inspect.getdoc(query)}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=registry, metavar="QUERY", help="one of those listed below"
    )
    parser.add_argument(
        "--data", required=True, help="a folder of Parquet input tables"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)
    result = registry[args.query](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
