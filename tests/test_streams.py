"""Tests for stream correctness with out-of-order input and failures around commits."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinrank.cli import main
from kinrank.plans.catalog import QUERIES
from kinrank.session import RECOMMENDED_SETTINGS
from kinrank.sources.tables import load_occurrences, table_path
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
from tests.helpers import assert_matches_sql, stop

ARRIVAL_ORDER = {
    "occurrences": "published_at",
    "occurrence_changes": "received_at",
    "sighting_lines": "line_id",
}


def land_table_half(landing_dir, data_dir, table_name, half):
    """Write the newer (0) or older (1) half of a table to the landing directory.

    The halves of occurrence_changes overlap to simulate duplicate delivery.
    """
    table = pq.read_table(table_path(data_dir, table_name)).sort_by(
        [(ARRIVAL_ORDER[table_name], "descending")]
    )
    midpoint = len(table) // 2
    overlap = 30 if table_name == "occurrence_changes" else 0
    rows = table[midpoint - overlap :] if half else table[:midpoint]
    landing_dir.mkdir(exist_ok=True)
    if table_name == "sighting_lines":
        text = "".join(f"{line}\n" for line in rows["line_text"].to_pylist())
        (landing_dir / f"{half}.tsv").write_bytes(text.encode())
    else:
        pq.write_table(rows, landing_dir / f"{half}.parquet")
    return Feed(str(landing_dir))


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (SpeciesCountStream, "sighting_lines", "stream_species_counts"),
        (ClosestRelativeStream, "occurrences", "stream_closest_relative"),
        (TopSpeciesPerGenusStream, "occurrences", "stream_monthly_genus_leaders"),
        (FirstRecordStream, "occurrences", "stream_first_country_records"),
        (ReidentificationStream, "occurrence_changes", "stream_reidentifications"),
    ],
)
def test_recovers_from_failures_after_and_before_commit(
    spark, odd_dir, tmp_path, job, table, query
):
    static_dfs = (
        [load_occurrences(spark, odd_dir)] if job is ReidentificationStream else []
    )

    def make_stream(fail_after=None):
        stream = job(spark, f"{tmp_path}/store", *static_dfs)
        if fail_after:
            original_method = getattr(stream, fail_after)
            setattr(stream, fail_after, lambda *args: stop(original_method(*args)))
        return stream

    with pytest.raises(StreamingQueryException, match="Stop"):
        make_stream(fail_after="_commit").run(
            land_table_half(tmp_path / "landing", odd_dir, table, 0)
        )
    committed_row_count = make_stream().read().count()
    feed = land_table_half(tmp_path / "landing", odd_dir, table, 1)
    with pytest.raises(StreamingQueryException, match="Stop"):
        make_stream(fail_after="update").run(feed)
    assert make_stream().read().count() == committed_row_count > 0

    assert_matches_sql(make_stream().run(feed), QUERIES[query].sql, odd_dir)
    assert [version.label for version in make_stream().store.versions()] == [
        "batch-1",
        "batch-0",
    ]


def test_ingest_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    stream = IngestStream(spark, f"{tmp_path}/store")
    stream.run(land_table_half(tmp_path / "landing", odd_dir, "occurrences", 0))
    # Delete the checkpoint's commit log so Spark treats the written batch as uncommitted.
    for commit_file in (tmp_path / "store" / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    land_table_half(tmp_path / "landing", odd_dir, "occurrences", 1)
    assert main(["stream", "sightings", f"{tmp_path}/landing", stream.root], spark) == 0
    assert_matches_sql(stream.read(), QUERIES["stream_ingest_sightings"].sql, odd_dir)


def test_running_stream_with_disk_backed_state_quarantines_malformed_lines(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    for setting, value in RECOMMENDED_SETTINGS.items():
        session.conf.set(setting, value)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = SpeciesCountStream(session, f"{tmp_path}/store")
    streaming_query = stream.start(Feed(str(landing_dir), interval="100 milliseconds"))
    try:
        for half in (0, 1):
            land_table_half(tmp_path / "upload", odd_dir, "sighting_lines", half)
            (tmp_path / "upload" / f"{half}.tsv").rename(landing_dir / f"{half}.tsv")
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    counts = assert_matches_sql(
        stream.read(), QUERIES["stream_species_counts"].sql, odd_dir
    )
    malformed_rows = stream.malformed().collect()
    assert {row.file_name for row in malformed_rows} == {"0.tsv", "1.tsv"}
    line_count = pq.read_metadata(table_path(odd_dir, "sighting_lines")).num_rows
    assert (
        sum(row.sightings for row in counts) + sum(row.copies for row in malformed_rows)
        == line_count
    )
