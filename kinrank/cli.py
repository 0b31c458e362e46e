"""Command-line interface."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kinrank.jobs.end_to_end import run_pipeline
from kinrank.jobs.incremental import CountStore, RecordStore, RelativeStore
from kinrank.jobs.ingest import ingest, publish_release, publish_screened_records
from kinrank.jobs.report import report
from kinrank.jobs.search import search_files
from kinrank.operators.relatives import Rule
from kinrank.operators.sightings import SAMPLE_SIZE
from kinrank.plans.catalog import QUERIES
from kinrank.session import get_session
from kinrank.sources.filesystem import require_absent
from kinrank.sources.scratch import scratch_scope
from kinrank.sources.tables import scan_occurrences
from kinrank.streaming.feed import Feed
from kinrank.streaming.monitors import (
    FirstRecordStream,
    TopSpeciesPerGenusStream,
    ReidentificationStream,
)
from kinrank.streaming.sightings import (
    ClosestRelativeStream,
    IngestStream,
    SpeciesCountStream,
)
from kinrank.taxonomy import TAXONOMY

STORES = {"records": RecordStore, "counts": CountStore, "relatives": RelativeStore}
STREAMS = {
    "sightings": IngestStream,
    "counts": SpeciesCountStream,
    "relatives": ClosestRelativeStream,
    "genus-leaders": TopSpeciesPerGenusStream,
    "first-records": FirstRecordStream,
    "reidentifications": ReidentificationStream,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {query.purpose}")
        return 0
    try:
        args.handler(spark or get_session(f"kinrank {args.command}"), args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"kinrank {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a Parquet snapshot into tab-separated sightings and a test sample."""
    ingest(
        spark,
        args.source,
        args.full_out,
        args.sample_out,
        args.sample_size,
        args.set_aside,
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the sighting files at a path with those of a snapshot release."""
    publish_release(spark, args.source, args.output, args.changes)


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair or quarantine the coordinates of a snapshot's records."""
    publish_screened_records(scan_occurrences(spark, args.source), args.output)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every species' closest, most sighted relative, from sighting files."""
    rule = Rule(candidates=args.candidates, max_rank=args.max_rank)
    malformed_count = search_files(
        spark, args.sightings, args.output, rule, args.strict, args.malformed
    )
    print(f"{malformed_count} malformed line(s) set aside")


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the rank counts and the unmatched species of a saved search."""
    malformed_count = report(
        spark,
        args.results,
        args.counts_out,
        args.unmatched_out,
        args.malformed,
        args.files,
    )
    print(f"{malformed_count} malformed line(s) set aside")


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, search and report in one go, resuming after a stop."""
    for name, folder in vars(
        run_pipeline(spark, args.source, args.work_folder)
    ).items():
        print(f"{name:12} {folder}")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored table up to date with a feed of changes."""
    store = STORES[args.table](spark, args.store)
    snapshot = scan_occurrences(spark, args.snapshot)
    changes = spark.read.parquet(args.changes)
    print(f"{store.catch_up(snapshot, changes, args.batches)} record update(s) applied")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current from the files that arrive in a folder."""
    stream_cls, inputs = STREAMS[args.table], []
    if stream_cls is ReidentificationStream:
        if not args.snapshot:
            raise ValueError(
                "reidentifications needs --snapshot to compare the changes with"
            )
        inputs.append(scan_occurrences(spark, args.snapshot))
    stream_cls(spark, args.store, *inputs).run(
        Feed(args.landing, args.files_per_batch, args.interval)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    with scratch_scope():
        if args.output:
            require_absent(spark, args.output)
            QUERIES[args.name].run(spark, args.data_dir).write.parquet(args.output)
        else:
            QUERIES[args.name].run(spark, args.data_dir).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kinrank", description="Closest-relative analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    add_arg = add_command("ingest", _run_ingest)
    add_arg("source", help="Parquet file, folder or pattern")
    add_arg("full_out", help="folder for all sightings; a rerun replaces its content")
    add_arg("sample_out", help="folder for the sample, likewise")
    add_arg("--sample-size", type=int, default=SAMPLE_SIZE)
    add_arg(
        "--set-aside",
        metavar="FOLDER",
        help="divert records that one line of text cannot carry",
    )

    add_arg = add_command("publish", _run_publish)
    add_arg("source", help="Parquet file, folder or pattern")
    add_arg("output", help="folder for the sightings; a rerun replaces its content")
    add_arg("--changes", help="Parquet changes to apply to the snapshot first")

    add_arg = add_command("screen", _run_screen)
    add_arg("source", help="Parquet file, folder or pattern")
    add_arg(
        "output",
        help="folder for the usable and quarantined records; a rerun replaces them",
    )

    add_arg = add_command("search", _run_search)
    add_arg("sightings", help="text file, folder or pattern")
    add_arg("output", help="new folder for the result files")
    add_arg("--candidates", choices=["with_siblings", "all"], default="with_siblings")
    add_arg(
        "--max-rank",
        choices=TAXONOMY.labels,
        help="the broadest rank at which to match",
    )
    add_arg("--strict", action="store_true", help="stop on a malformed line")
    add_arg("--malformed", metavar="FOLDER", help="default: OUTPUT.malformed")

    add_arg = add_command("report", _run_report)
    add_arg("results", help="result folder of a search")
    add_arg("counts_out", help="new folder for the rank counts")
    add_arg("unmatched_out", help="new folder for the unmatched species")
    add_arg(
        "--files",
        type=int,
        default=1,
        help="files of unmatched species; 0 for one per task",
    )
    add_arg("--malformed", metavar="FOLDER", help="default: COUNTS_OUT.malformed")

    add_arg = add_command("run", _run_pipeline)
    add_arg("source", help="Parquet file, folder or pattern")
    add_arg(
        "work_folder",
        help="folder for every stage's output; give the same one to resume",
    )

    add_arg = add_command("merge", _run_merge)
    add_arg("table", choices=STORES)
    add_arg("snapshot", help="Parquet snapshot that the store starts from")
    add_arg("changes", help="Parquet changes; those merged before have no effect")
    add_arg("store", help="folder of the stored table")
    add_arg(
        "--batches",
        type=int,
        default=1,
        help="how many commits to cut the changes into",
    )

    add_arg = add_command("stream", _run_stream)
    add_arg("table", choices=STREAMS)
    add_arg("landing", help="folder in which files arrive")
    add_arg("store", help="folder of the stored table; give the same one to resume")
    add_arg("--snapshot", help="Parquet snapshot, for reidentifications")
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )

    add_arg = add_command("query", _run_query)
    add_arg("name", choices=QUERIES, metavar="name", help="see the list command")
    add_arg("data_dir", help="folder of <table>.parquet")
    add_arg(
        "--output",
        metavar="FOLDER",
        help="write Parquet here instead of showing the first rows",
    )
    return parser
