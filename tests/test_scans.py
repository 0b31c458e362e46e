"""Tests for scan counts, column and partition pruning, and predicate pushdown on large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kinrank.operators.results import parse_results
from kinrank.plans.catalog import QUERIES
from kinrank.sources.scratch import materialize_partitioned
from kinrank.sources.textfiles import read_lines, read_relatives, restore_files
from kinrank.taxonomy import PATH
from tests.helpers import data_dir, get_physical_plan, count_scanned_rows


def test_species_counts_prunes_columns_and_pushes_down_null_filters(spark):
    plan = get_physical_plan(QUERIES["species_counts"].run(spark, data_dir("sf0.001")))
    assert re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0]) == PATH
    assert (
        re.findall(r"IsNotNull\((\w+)\)", re.search("PushedFilters: .*", plan)[0])
        == PATH
    )
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "name", ["closest_relative", "relative_history", "relative_up_to_rank"]
)
def test_search_scans_occurrences_once(spark, monkeypatch, name):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    plans.append(get_physical_plan(QUERIES[name].run(spark, data_dir("sf0.001"))))
    plan_text = "".join(plans)
    assert plan_text.count("occurrences.parquet") == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan_text
    )


def test_materialize_partitioned_enables_partition_pruning(spark):
    original_conf = spark.conf.getAll
    df = spark.range(300).selectExpr("int(id % 3) AS part", "id")
    table = materialize_partitioned(df, "part")
    assert table.dtypes == df.dtypes
    assert count_scanned_rows(table.filter("part = 1")) == 100
    assert materialize_partitioned(df.limit(0), "part").isEmpty()
    assert spark.conf.getAll == original_conf


def test_parse_results_prunes_non_part_files(spark, odd_dir, tmp_path):
    restore_files(
        spark.read.parquet(f"{odd_dir}/archive_lines.parquet"), f"{tmp_path}/run"
    )
    plan = get_physical_plan(parse_results(read_lines(spark, f"{tmp_path}/run")))
    assert re.search(
        r"PartitionFilters: .*StartsWith\(substring\(pieces#.*, part-\)", plan
    )


def test_read_relatives_ignores_corrupt_non_part_file(spark, tmp_path):
    (tmp_path / "part-00000").write_text("k\t\t\t0\n")
    # Synthetic log file that has a .gz extension but is not valid gzip.
    (tmp_path / "job.log.gz").write_text("not compressed")
    assert [row.species for row in read_relatives(spark, str(tmp_path)).collect()] == [
        "k"
    ]
