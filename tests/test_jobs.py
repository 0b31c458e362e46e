"""Test the file-based jobs and their CLI. All records and malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from kinrank.cli import main
from kinrank.jobs import end_to_end
from kinrank.jobs.export import export_relatives, export_unmatched
from kinrank.jobs.ingest import ingest, load_delivery
from kinrank.jobs.report import report
from kinrank.jobs.search import (
    MalformedLineError,
    publish_records_with_relative,
    search_files,
)
from kinrank.plans.catalog import QUERIES
from kinrank.sources.store import VersionedStore
from kinrank.sources.tables import SchemaError
from kinrank.taxonomy import PATH, RANK_LABELS
from tests.helpers import Stop, stop
from tests.tables import make_arrow_table, make_df, path

GENUS = "K\tP\tC\tO\tF\tG"
PATHS = [
    "K P C O F G a",
    "K P C O F G a",
    "K P C O F G b",
    "K P C O F H c",
    "L P C O F G d",
]


def write_snapshot(output_file, taxon_paths):
    rows = [{"record_id": i, **path(text)} for i, text in enumerate(taxon_paths)]
    pq.write_table(make_arrow_table("occurrences", reversed(rows)), output_file)
    return str(output_file)


def read_sorted_lines(spark, input_path):
    return sorted(row.value for row in spark.read.text(str(input_path)).collect())


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "one.tsv").write_text(f"{GENUS}\ta\n{GENUS}\ta\t\n{GENUS}\tb\n")
    (input_dir / "two.tsv").write_text(f"{GENUS}\n\n\nL\tP\tC\tO\tF\tG\td")
    return str(input_dir)


@pytest.mark.parametrize("incomplete", [1, 30])
def test_ingest_samples_complete_records_with_lowest_ids(spark, tmp_path, incomplete):
    paths = ["K - C O F G x"] * incomplete + [f"K P C O F G s{i}" for i in range(20)]
    source = write_snapshot(tmp_path / "snapshot.parquet", paths)
    ingest(spark, source, f"{tmp_path}/full", f"{tmp_path}/sample", sample_size=2)
    assert len(read_sorted_lines(spark, tmp_path / "full")) == 20
    assert read_sorted_lines(spark, tmp_path / "sample") == [
        f"{GENUS}\ts0",
        f"{GENUS}\ts1",
    ]


def test_ingest_reads_glob_in_file_order_with_published_column_names(spark, tmp_path):
    for name, paths in [
        ("0.parquet", PATHS[3:]),
        ("1.parquet", PATHS[:3]),
        ("2.other", PATHS),
    ]:
        table = (
            make_arrow_table("counts", map(path, paths))
            .select(PATH)
            .rename_columns(RANK_LABELS)
        )
        pq.write_table(table, tmp_path / name)
    ingest(
        spark,
        f"{tmp_path}/*.parquet",
        f"{tmp_path}/full",
        f"{tmp_path}/sample",
        sample_size=3,
    )
    assert len(read_sorted_lines(spark, tmp_path / "full")) == 5
    assert sorted(
        line[-1] for line in read_sorted_lines(spark, tmp_path / "sample")
    ) == ["a", "c", "d"]


def test_ingest_schema_error_lists_missing_rank_columns(spark, tmp_path):
    table = make_arrow_table("occurrences", []).drop_columns(["phylum", "genus"])
    pq.write_table(table, tmp_path / "snapshot.parquet")
    with pytest.raises(SchemaError, match="phylum, genus"):
        ingest(
            spark,
            f"{tmp_path}/snapshot.parquet",
            f"{tmp_path}/full",
            f"{tmp_path}/sample",
        )
    assert not (tmp_path / "full").exists()


def test_ingest_rerun_overwrites_output_only_on_success(spark, tmp_path, monkeypatch):
    outputs = f"{tmp_path}/full", f"{tmp_path}/sample"
    old_source = write_snapshot(tmp_path / "old.parquet", PATHS)
    ingest(spark, old_source, *outputs)
    ingest(
        spark, write_snapshot(tmp_path / "new.parquet", ["K P C O F G new"]), *outputs
    )
    monkeypatch.setattr("kinrank.jobs.ingest.head_sample", stop)
    with pytest.raises(Stop):
        ingest(spark, old_source, *outputs)
    assert [read_sorted_lines(spark, output) for output in outputs] == [
        [f"{GENUS}\tnew"]
    ] * 2
    assert read_sorted_lines(spark, f"{tmp_path}/full/*") == [f"{GENUS}\tnew"]


def test_publish_overwrites_previous_release_and_quarantines_unwritable_records(
    spark, tmp_path
):
    old_source = write_snapshot(tmp_path / "old.parquet", [*PATHS, "K P C O F G "])
    new_source = write_snapshot(
        tmp_path / "new.parquet", ['K P C O F G "n"', "K P C O F G a\tb"]
    )
    for source in (old_source, new_source):
        assert main(["publish", source, f"{tmp_path}/out"], spark) == 0
    assert read_sorted_lines(spark, f"{tmp_path}/out/*") == [f'{GENUS}\t"""n"""']
    assert [
        row.species for row in spark.read.parquet(f"{tmp_path}/out.set_aside").collect()
    ] == ["a\tb"]


def test_exported_and_quarantined_lines_account_for_every_path(spark, tmp_path):
    paths = ["K P C O F G ", "K P C O F G a", "K P C O F H b\tc"]
    paths += ["L P C O F G d\n", "M\t P C O F G e"]
    write_snapshot(tmp_path / "occurrences.parquet", paths)
    relatives_df = QUERIES["closest_relative"].run(spark, str(tmp_path))
    assert export_relatives(relatives_df, f"{tmp_path}/all") == 2
    expected = ["\ta\tgenus - G\t1", "a\t\tgenus - G\t1", "e\t\t\t0"]
    assert read_sorted_lines(spark, tmp_path / "all") == expected
    assert export_unmatched(relatives_df, f"{tmp_path}/unmatched") == 1
    assert read_sorted_lines(spark, tmp_path / "unmatched") == ["List(e, , , 0)"]
    assert (
        spark.read.parquet(f"{tmp_path}/unmatched.set_aside").first().species == "d\n"
    )
    report_lines = QUERIES["write_rank_counts"].run(spark, str(tmp_path)).collect()
    assert sorted(row.line_text for row in report_lines) == [
        "(None,2)",
        "(family,1)",
        "(genus,2)",
    ]


def test_load_delivery_splits_valid_and_quarantined_rows(spark, tmp_path):
    lines = [
        {"line_id": 1, "line_text": f"{GENUS}\ta"},
        {"line_id": 2, "line_text": GENUS},
    ]
    load_delivery(make_df(spark, "sighting_lines", lines), f"{tmp_path}/out")
    (valid,) = spark.read.parquet(f"{tmp_path}/out/status=valid").collect()
    (quarantined,) = spark.read.parquet(f"{tmp_path}/out/status=quarantined").collect()
    assert (valid.species, quarantined.line_text, quarantined.problem) == (
        "a",
        GENUS,
        "too_few",
    )


def test_search_quarantines_malformed_lines_with_file_name(spark, delivery, tmp_path):
    assert search_files(spark, delivery, f"{tmp_path}/out") == 3
    expected = ["a\tb\tgenus - G\t1", "b\ta\tgenus - G\t2", "d\t\t\t0"]
    assert read_sorted_lines(spark, tmp_path / "out") == expected
    assert sorted(spark.read.parquet(f"{tmp_path}/out.malformed").collect()) == [
        ("two.tsv", "", "blank", 2),
        ("two.tsv", GENUS, "too_few", 1),
    ]


def test_strict_search_fails_before_writing(spark, delivery, tmp_path):
    with pytest.raises(MalformedLineError, match="3 malformed .* in two.tsv"):
        search_files(spark, delivery, f"{tmp_path}/out", strict=True)
    assert not list(tmp_path.glob("out*"))


def test_search_and_report_fail_if_output_dir_exists(spark, delivery, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        search_files(spark, delivery, f"{tmp_path}/taken")
    with pytest.raises(FileExistsError):
        report(spark, delivery, f"{tmp_path}/counts", f"{tmp_path}/taken")
    assert not (tmp_path / "counts").exists()


def test_report_reads_only_part_files_and_writes_one_file_per_output(spark, tmp_path):
    results_dir = tmp_path / "results"
    results_dir.mkdir()
    (results_dir / "part-00000").write_text("a\tb\tgenus - G\t1\nk\t\t\t0\nbroken\n")
    (results_dir / "part-00001").write_text("a\tb\tgenus - G\t1\nm\tx\t\tmany\n")
    (results_dir / "copy-of-part-00000").write_text("stray\t\t\t0\n")
    assert (
        report(spark, str(results_dir), f"{tmp_path}/counts", f"{tmp_path}/unmatched")
        == 1
    )
    assert read_sorted_lines(spark, tmp_path / "counts") == ["(None,2)", "(genus,2)"]
    assert read_sorted_lines(spark, tmp_path / "unmatched") == [
        "List(k, , , 0)",
        "List(m, x, , many)",
    ]
    for name in ("counts", "unmatched"):
        assert len(list(tmp_path.glob(f"{name}/part-*"))) == 1
    malformed_df = spark.read.parquet(f"{tmp_path}/counts.malformed")
    assert malformed_df.collect() == [("part-00000", "broken")]


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    paths = [*PATHS, 'M P C O F G say "x"', "K P C O F G line\nbreak", "K P C O F G "]
    source = write_snapshot(tmp_path / "snapshot.parquet", paths)
    work_dir = f"{tmp_path}/work"
    for name in ("ingest", "search_files", "report"):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            stage = getattr(end_to_end, name)
            patch.setattr(
                end_to_end, name, lambda *args, run=stage, **kw: stop(run(*args, **kw))
            )
            end_to_end.run_pipeline(spark, source, work_dir)
    outputs = end_to_end.run_pipeline(spark, source, work_dir)

    assert [
        version.number for version in VersionedStore(spark, work_dir).versions()
    ] == [6, 4, 2]
    assert end_to_end.run_pipeline(spark, source, work_dir) == outputs
    assert read_sorted_lines(spark, outputs.rank_counts) == [
        "(None,2)",
        "(family,1)",
        "(genus,2)",
    ]
    assert read_sorted_lines(spark, outputs.unmatched) == [
        'List("say ""x""", , , 0)',
        "List(d, , , 0)",
    ]
    quarantined_df = spark.read.parquet(outputs.set_aside)
    assert sorted(row.species for row in quarantined_df.collect()) == [
        "",
        "line\nbreak",
    ]


def test_overwritten_snapshot_invalidates_completed_stages(spark, tmp_path):
    for paths, expected in [(PATHS[1:3], ["(genus,2)"]), (PATHS[:1], ["(None,1)"])]:
        source = write_snapshot(tmp_path / "snapshot.parquet", paths)
        outputs = end_to_end.run_pipeline(spark, source, f"{tmp_path}/work")
        assert read_sorted_lines(spark, outputs.rank_counts) == expected


def test_published_records_are_partitioned_by_year_and_overwritten(
    spark, odd_dir, tmp_path
):
    occurrences = spark.read.parquet(f"{odd_dir}/occurrences.parquet")
    recent_df = occurrences.filter("year(published_at) = 2024")
    publish_records_with_relative(occurrences, str(tmp_path))
    assert (
        publish_records_with_relative(recent_df, str(tmp_path)).count()
        == recent_df.count()
    )
    assert spark.read.parquet(str(tmp_path)).count() == recent_df.count()
    assert [partition.name for partition in tmp_path.glob("published_year=*")] == [
        "published_year=2024"
    ]


def test_cli_runs_ingest_search_and_report_end_to_end(spark, tmp_path):
    source = write_snapshot(tmp_path / "snapshot.parquet", PATHS)
    full, sample, results, counts, unmatched = (f"{tmp_path}/out{i}" for i in range(5))
    assert main(["ingest", source, full, sample], spark) == 0
    assert (
        main(["search", full, results, "--strict", "--max-rank", "genus"], spark) == 0
    )
    assert main(["report", results, counts, unmatched], spark) == 0
    assert read_sorted_lines(spark, counts) == ["(None,2)", "(genus,2)"]


def test_cli_failure_exits_nonzero_and_prints_error(spark, delivery, tmp_path, capsys):
    assert main(["search", delivery, f"{tmp_path}/out", "--strict"], spark) == 1
    assert "malformed" in capsys.readouterr().err
    assert main(["run", f"{tmp_path}/missing", f"{tmp_path}/work"], spark) == 1
    assert "does not exist" in capsys.readouterr().err


def test_cli_lists_queries_and_writes_query_output(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "taxon_rollup" in capsys.readouterr().out
    assert (
        main(["query", "taxon_rollup", odd_dir, "--output", f"{tmp_path}/out"], spark)
        == 0
    )
    assert "parent_share" in spark.read.parquet(f"{tmp_path}/out").columns
