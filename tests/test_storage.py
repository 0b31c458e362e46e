"""Tests for versioned storage and scratch tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from kinrank.sources.publishing import publishing
from kinrank.sources.scratch import (
    get_application_folder,
    keeps_only_result,
    materialize,
    scratch_scope,
)
from kinrank.sources.store import KeyedTable, AppendOnlyTable, VersionedStore
from tests.helpers import Stop

SCHEMA = "key int, value int"


def rows(spark, *pairs):
    values = ", ".join(map(str, pairs))
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value)")


def get_input_files(df):
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_commit_is_atomic_across_tables(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "table", SCHEMA, ["key"])
    log = AppendOnlyTable(store, "log", SCHEMA)
    with pytest.raises(Stop), store.commit("first") as version:
        table.replace(version, rows(spark, (1, 1)))
        log.append(version, rows(spark, (1, 1)))
        raise Stop
    assert (store.latest(), table.read().collect(), log.read().collect()) == (
        None,
        [],
        [],
    )

    with store.commit("first") as version:
        table.replace(version, rows(spark, (2, 2)))
        log.append(version, rows(spark, (2, 2)))
    assert (table.read().collect(), log.read().collect()) == ([(2, 2)], [(2, 2, 2)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "table", SCHEMA, ["key"], max_deltas=2)
    expected = {}
    for batch in [
        {1: 1, 2: 1, 9: 0},
        {2: 2, 3: 2},
        {2: 0, 8: 0},
        {3: 0, 4: 4},
        {2: 5, 1: 0},
    ]:
        with store.commit("batch") as version:
            table.upsert(version, rows(spark, *batch.items()), delete_where="value = 0")
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert sorted(table.read().collect()) == sorted(expected.items())
    part_types = [part.name for part in sorted(tmp_path.glob("*/table/*"))]
    assert part_types == ["full", "delta", "delta", "full", "delta"]


def test_append_only_compaction_preserves_rows_and_versions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    log = AppendOnlyTable(store, "log", SCHEMA, max_deltas=2)
    for _ in range(4):
        with store.commit("batch") as version:
            log.append(version, rows(spark, (7, 7)))
    assert sorted(row.version for row in log.read().collect()) == [1, 2, 3, 4]
    assert len({file.parent for file in get_input_files(log.read())}) == 2


def test_merges_small_deltas_without_rewriting_large_table(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "table", SCHEMA, ["key"], max_deltas=2)
    with store.commit("snapshot") as version:
        table.replace(
            version, spark.range(50_000).selectExpr("int(id) AS key", "1 AS value")
        )
    for change in [(1, 0), (2, 5), (2, 6), (3, 7), (3, 0)]:
        with store.commit("batch") as version:
            table.upsert(version, rows(spark, change), delete_where="value = 0")
    assert sorted(table.read().filter("key < 5").collect()) == [(0, 1), (2, 6), (4, 1)]
    part_types = [part.name for part in sorted(tmp_path.glob("*/table/*"))]
    assert part_types == ["full", "delta", "delta", "merged", "delta", "merged"]


def test_publishing_archives_previous_output_and_rejects_unmanaged_directories(
    spark, tmp_path
):
    for row_count in (1, 2):
        with publishing(spark, f"{tmp_path}/out/") as staging_dir:
            spark.range(row_count).write.parquet(staging_dir)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2
    (archived_dir,) = (tmp_path / "_out.versions").iterdir()
    assert spark.read.parquet(str(archived_dir)).count() == 1
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)):
        pass


def test_commit_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"), VersionedStore(
        spark, str(tmp_path)
    ).commit("../x"):
        pass


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        assert materialize(outer_df) is outer_df
        inner_files = get_input_files(materialize(outer_df.filter("id > 0")))
    assert inner_files and not any(file.exists() for file in inner_files)
    assert outer_df.count() == 3
    app_dir = Path(get_application_folder(spark).removeprefix("file:"))
    assert all(file.is_relative_to(app_dir) for file in get_input_files(outer_df))


def test_keeps_only_result_deletes_intermediate_tables(spark):
    intermediate_files = []

    @keeps_only_result
    def build_df():
        intermediate_files.extend(get_input_files(df := materialize(spark.range(3))))
        return df

    assert build_df().count() == 3
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def session_without_settings(master):
    session = Mock(
        **{"sparkContext.master": master, "sparkContext.applicationId": "app-1"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    session = session_without_settings(master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_application_folder(session)

    session.conf.get.return_value = "hdfs:///shared/"
    assert get_application_folder(session) == "hdfs:///shared/kinrank-app-1"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_session_falls_back_to_spark_local_dir():
    session = session_without_settings("local[4]")
    session.conf.get.side_effect = {"spark.local.dir": "/disk1,/disk2"}.get
    assert get_application_folder(session) == "/disk1/kinrank-app-1"
    session.sparkContext.setCheckpointDir.assert_not_called()
