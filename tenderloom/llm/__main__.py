"""CLI for the corpus operators: `python -m tenderloom.llm <query> <data folder> <output folder>`."""

from argparse import ArgumentParser

from tenderloom.catalog import get_area_queries
from tenderloom.session import build_session
from tenderloom.storage.scratch import temporary_scratch


def main() -> None:
    """Run one query, write its full result as Parquet and clean up its scratch tables."""
    queries = get_area_queries("llm")
    parser = ArgumentParser(
        "tenderloom.llm",
        description="Apply one corpus operator to the tables of a data folder.",
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("data", help="folder of the Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    with build_session() as spark, temporary_scratch(spark):
        queries[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
