"""Run a named query over a folder of text tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetpace.llm.queries import NAMED_QUERIES
from fleetpace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the query."""
    parser = argparse.ArgumentParser(
        prog="python -m fleetpace.llm", description=__doc__
    )
    parser.add_argument("name", choices=NAMED_QUERIES)
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    NAMED_QUERIES[args.name](spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
