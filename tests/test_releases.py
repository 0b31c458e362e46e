"""Tests for single-pass release publishing. All records and malformed names are synthetic."""

from datetime import datetime

import pytest

from kinrank.jobs import ingest
from kinrank.jobs.ingest import publish_release
from kinrank.sources import textfiles
from kinrank.sources.filesystem import as_pattern
from kinrank.taxonomy import PATH, RANKS
from tests.helpers import (
    Stop,
    assert_same_rows,
    stop,
    read_part_files,
    capture_write_plans,
)
from tests.tables import path, write_tables

BELOW_KINGDOM = "P\tC\tO\tF\tG"


def make_record(record_id, species, kingdom="K"):
    return {"record_id": record_id, **path(f"{kingdom} P C O F G {species}")}


def make_change(change_id, change_type, record):
    changed_at = datetime(2025, 1, 1)
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        **record,
    }


@pytest.mark.parametrize("with_changes", [False, True])
def test_source_is_scanned_once_without_intermediate_copy(
    spark, odd_dir, tmp_path, with_changes
):
    source = f"{odd_dir}/occurrences.parquet"
    feed = f"{odd_dir}/occurrence_changes.parquet" if with_changes else None
    plans = capture_write_plans(
        lambda: publish_release(spark, source, f"{tmp_path}/out", feed)
    )
    source_plans = [
        plan for plan in plans.split("== Physical Plan ==") if source in plan
    ]
    assert plans.count(source) == 1
    assert "concat_ws" in source_plans[0]


def test_edge_case_records_are_published_or_quarantined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(textfiles, "RECORDS_PER_FILE", 2)
    snapshot = [
        make_record(1, "a\tb"),
        make_record(2, "m", "\ufeffK"),
        make_record(None, ""),
        make_record(None, "n"),
    ]
    snapshot += [
        make_record(3, "a"),
        make_record(3, "a"),
        make_record(4, "-"),
        make_record(5, "x"),
        make_record(6, "y\n"),
    ]
    snapshot += [make_record(1, "a\tb"), make_record(7, "z")]
    feed = [
        make_change(1, "update", make_record(5, "x\r\n")),
        make_change(2, "update", make_record(6, 'y"')),
    ]
    feed += [make_change(3, "delete", make_record(7, "z"))]
    folder = write_tables(tmp_path, occurrences=snapshot, occurrence_changes=feed * 2)
    output = f"{folder}/out"
    publish_release(
        spark,
        f"{folder}/occurrences.parquet",
        output,
        f"{folder}/occurrence_changes.parquet",
    )
    published = [("K", '"y"""'), ("K", "a"), ("K", "a"), ("K", "n"), ("\ufeffK", "m")]
    assert sorted(row.value for row in spark.read.text(f"{output}/*").collect()) == [
        f"{kingdom}\t{BELOW_KINGDOM}\t{species}" for kingdom, species in published
    ]
    assert (
        max(part.read_bytes().count(b"\n") for part in tmp_path.glob("out/part-*")) == 2
    )
    quarantined = spark.read.parquet(f"{output}.set_aside")
    assert quarantined.dtypes == [
        ("record_id", "bigint"),
        *((rank, "string") for rank in PATH),
    ]
    expected = [
        make_record(1, "a\tb"),
        make_record(1, "a\tb"),
        make_record(None, ""),
        make_record(5, "x\r\n"),
    ]
    assert_same_rows(quarantined.collect(), (row.values() for row in expected))


def test_quarantine_preserves_bytes_without_ids_and_with_glob_characters_in_path(
    spark, tmp_path
):
    ranks = [f"'{rank}' AS {rank}" for rank in RANKS]
    spark.range(1).selectExpr(*ranks, "string(X'FF09') AS species").write.parquet(
        f"{tmp_path}/in"
    )
    output = f"{tmp_path}/out [1]"
    publish_release(spark, f"{tmp_path}/in", output)
    quarantined = spark.read.parquet(as_pattern(f"{output}.set_aside"))
    assert quarantined.columns == PATH
    assert_same_rows(quarantined.selectExpr("hex(species)").collect(), [("FF09",)])
    assert read_part_files(output) == ""


def test_failed_publish_preserves_previous_release(
    spark, odd_dir, tmp_path, monkeypatch
):
    folder = write_tables(tmp_path, occurrences=[make_record(1, "a")])
    publish_release(spark, f"{folder}/occurrences.parquet", f"{folder}/out")
    assert spark.read.parquet(f"{folder}/out.set_aside").isEmpty()
    monkeypatch.setattr(ingest, "_set_aside_unwritable", stop)
    with pytest.raises(Stop):
        publish_release(spark, f"{odd_dir}/occurrences.parquet", f"{folder}/out")
    assert read_part_files(f"{folder}/out") == f"K\t{BELOW_KINGDOM}\ta\n"
