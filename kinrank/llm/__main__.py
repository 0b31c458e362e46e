"""Write one of the corpus reports as Parquet: ``python -m kinrank.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kinrank.llm import queries
from kinrank.session import get_session
from kinrank.sources.filesystem import require_absent
from kinrank.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    reports = {
        name: func for name, func in functions if func.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="kinrank.llm", description="Write a corpus report."
    )
    parser.add_argument("name", choices=reports)
    parser.add_argument("data_dir", help="folder of <table>.parquet")
    parser.add_argument("output", help="new folder for the report")
    args = parser.parse_args(argv)
    spark = spark or get_session(f"kinrank {args.name}")
    require_absent(spark, args.output)
    with scratch_scope():
        reports[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
