"""Run one of the ready-made corpus queries and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pawledger.catalog import discover_queries
from pawledger.llm import queries
from pawledger.session import build_session
from pawledger.storage import release_scratch

QUERIES = discover_queries(queries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="python -m pawledger.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        QUERIES[args.query](spark, args.data).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
