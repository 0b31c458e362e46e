"""Resumable end-to-end pipeline: ingest, search and report."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kinrank.jobs.ingest import ingest
from kinrank.jobs.report import report
from kinrank.jobs.search import search_files
from kinrank.sources.store import VersionedStore
from kinrank.sources.tables import scan_occurrences


@dataclass(frozen=True)
class RunOutputs:
    """Output directories of a completed run."""

    sightings: str
    sample: str
    set_aside: str
    relatives: str
    rank_counts: str
    unmatched: str


def run_pipeline(spark: SparkSession, source: str, work_folder: str) -> RunOutputs:
    """Run all three stages, each reading the previous stage's text output.

    Each stage is one commit to the store at ``work_folder``. On restart, committed stages are
    skipped and the incomplete stage reruns in a new directory. Commits are labelled with a
    fingerprint of the snapshot, so output from one snapshot is never reused for another.

    Raises:
        SchemaError: Before any stage runs, if the snapshot lacks a rank column.
    """
    scan_occurrences(spark, source)
    fingerprint = _fingerprint_source(spark, source)
    store = VersionedStore(spark, work_folder)

    def run_stage(name: str, stage_fn: Callable[[str], None]) -> str:
        label = f"{name}-{fingerprint}"
        if store.latest(label) is None:
            with store.commit(label) as version:
                stage_fn(version.path)
        return store.latest(label).path

    def run_ingest(out: str) -> None:
        ingest(
            spark,
            source,
            f"{out}/sightings",
            f"{out}/sample",
            set_aside_out=f"{out}/set_aside",
        )

    def run_search(out: str) -> None:
        search_files(spark, f"{ingest_dir}/sightings", f"{out}/relatives", strict=True)

    def run_report(out: str) -> None:
        outputs = f"{out}/rank_counts", f"{out}/unmatched"
        report(spark, f"{search_dir}/relatives", *outputs, unmatched_files=0)

    ingest_dir = run_stage("ingest", run_ingest)
    search_dir = run_stage("search", run_search)
    report_dir = run_stage("report", run_report)
    return RunOutputs(
        sightings=f"{ingest_dir}/sightings",
        sample=f"{ingest_dir}/sample",
        set_aside=f"{ingest_dir}/set_aside",
        relatives=f"{search_dir}/relatives",
        rank_counts=f"{report_dir}/rank_counts",
        unmatched=f"{report_dir}/unmatched",
    )


def _fingerprint_source(spark: SparkSession, source: str) -> str:
    """Hash the source files' paths, sizes and modification times without opening the files."""
    files = spark.read.format("binaryFile").load(source)
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
