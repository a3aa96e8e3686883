"""Run a built-in corpus query on a data directory and save the full result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from storepulse.llm import queries
from storepulse.session import build_session, scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified in ``argv``."""
    parser = ArgumentParser(prog="storepulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in queries.ALL_QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="holds one <table>.parquet per table"
        )
        command.add_argument(
            "--save", required=True, help="a new folder for the Parquet result"
        )
    options = parser.parse_args(argv)
    with scratch_scope():
        options.query(spark or build_session(parser.prog), options.data).write.parquet(
            options.save
        )


if __name__ == "__main__":
    main()
