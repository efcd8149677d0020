"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tollbook.llm.queries import QUERIES
from tollbook.session import build_session
from tollbook.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, then clean up its intermediate tables."""
    parser = argparse.ArgumentParser(prog="python -m tollbook.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--input", required=True, help="folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="new folder for the result")
    arguments = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        QUERIES[arguments.query](spark, arguments.input).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
