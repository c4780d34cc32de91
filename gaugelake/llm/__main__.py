"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugelake.llm.queries import QUERIES
from gaugelake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m gaugelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "tables", help="the folder of documents.parquet and labels.parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(args.query.__name__)
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
