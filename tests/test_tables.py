from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from holdall.session import overriding
from holdall.sources.folders import (
    Folder,
    frees_scratch,
    materialize,
    create_temp_dir,
    temporary_scratch,
)
from holdall.sources.tables import KeyedTable, Table
from tests.comparing import collect_sorted_tuples

SCHEMA = "key string, value int"


def rows(spark, *values, columns="key, value"):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, values))} AS t({columns})"
    )


def folders(path: Path) -> set[str]:
    return {child.name for child in path.iterdir()}


def test_create_makes_empty_table_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    table.create()
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert collect_sorted_tuples(table.read()) == []
    table.append(rows(spark, ("a", 1)))
    table.create()
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    for _ in range(2):
        table = Table(spark, str(tmp_path), SCHEMA, split_by=["key"])
        table.append(rows(spark, ("007", 1)), 0)
        table.append(rows(spark, ("b", 2)), 1)
    assert collect_sorted_tuples(table.read()) == [("007", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read(before=1)) == [("007", 1)]
    assert collect_sorted_tuples(table.written_by(1)) == [("b", 2)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_preserves_existing_rows(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, ("a", 1)))
    failing_expr = F.when(F.col("id") < 7, 2).otherwise(
        F.raise_error("failure made up for the test")
    )
    with pytest.raises(Exception, match="made up for the test"):
        write(
            table,
            spark.range(8).select(F.lit("b").alias("key"), failing_expr.alias("value")),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_files_without_success_marker_are_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, ("half written", 1)), 0)
    (tmp_path / table.commits()[0].name / "_SUCCESS").unlink()
    table.append(rows(spark, ("whole", 1)), 0)
    assert collect_sorted_tuples(table.read()) == [("whole", 1)]


def test_upsert_applies_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(spark, ("a", 1), ("b", 1), ("c", 1)))
    changes_df = table.difference(
        table.read(), rows(spark, ("a", 2), ("c", 1), ("d", 1))
    )
    assert collect_sorted_tuples(changes_df) == [
        ("a", 2, False),
        ("b", None, True),
        ("d", 1, False),
    ]
    table.upsert(changes_df)

    keys_df = rows(spark, ("a", 0), ("b", 0)).select("key")
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("c", 1), ("d", 1)]
    assert collect_sorted_tuples(table.lookup(keys_df)) == [("a", 2)]
    assert collect_sorted_tuples(table.lookup(keys_df, before=1)) == [
        ("a", 1),
        ("b", 1),
    ]


def test_compaction_drops_old_versions_but_keeps_tombstones(spark, tmp_path):
    def make_versioned_df(*values):
        return rows(spark, *values, columns="key, value, version, is_deleted")

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_versioned_df(("a", 1, 1, False), ("b", 1, 2, False)))
    table.upsert(
        make_versioned_df(("a", 2, 8, False), ("a", 3, 7, False), ("b", 0, 9, True))
    )
    table.compact()
    table.remove_superseded()
    assert len(folders(tmp_path)) == 1
    assert table.versions().count() == 2

    table.upsert(make_versioned_df(("b", 5, 5, False)))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_small_commits_are_compacted_without_changing_read_results(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, sort_by=["value"], merge_above=3)
    for commit_number in range(10):
        table.append(rows(spark, ("k", commit_number)), commit_number)
        assert len(table.commits()) <= 5
        assert table.read(before=commit_number).count() == commit_number
    assert collect_sorted_tuples(table.read()) == [
        ("k", commit_number) for commit_number in range(10)
    ]


def test_cleanup_removes_only_directories_created_by_current_process(
    spark, tmp_path, monkeypatch
):
    Table(spark, str(tmp_path), SCHEMA).replace(rows(spark, ("earlier process", 1)))
    (tmp_path / "notes").mkdir()
    preexisting_dirs = folders(tmp_path)
    monkeypatch.setattr("holdall.sources.folders._made", set())

    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, ("first", 1)))
    table.replace(rows(spark, ("second", 1)))
    current_commit_dir = table.commits()[0].name
    for name in ("notes", ".", f"{current_commit_dir}/.."):
        table.folder.remove_if_own(name)

    assert folders(tmp_path) == preexisting_dirs | {current_commit_dir}
    assert set(table.superseded()) == preexisting_dirs - {"notes"}
    assert collect_sorted_tuples(table.read()) == [("second", 1)]


def test_files_per_partition_do_not_grow_with_task_count(spark, tmp_path):
    df = spark.range(1600, numPartitions=16).selectExpr(
        "string(id % 10) key", "int(id) value"
    )
    Table(spark, str(tmp_path), SCHEMA, split_by=["key"], sort_by=["value"]).append(df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 10


def test_selective_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        spark.range(10**6, numPartitions=2).selectExpr(
            "string(id) key", "int(id) value"
        )
    )
    keys_df = rows(spark, ("17", 0), ("900000", 0), ("absent", 0)).select("key")
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.lookup(keys_df)
        assert collect_sorted_tuples(matched_df) == [("17", 17), ("900000", 900_000)]
    scan_node = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "parquet" in scan_node.nodeName()
    assert 0 < scan_node.metrics().apply("numOutputRows").value() <= 10**5


def test_frees_scratch_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_dfs = []

    @frees_scratch
    def double_ids(df):
        intermediate_dfs.append(materialize(df, "pass"))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert collect_sorted_tuples(double_ids(spark.range(2))) == [(0,), (2,)]
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in intermediate_dfs[0].inputFiles()
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_path = Folder(spark, checkpoint_dir).path.removeprefix("file:")
    assert all(checkpoint_path in uri for uri in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_temporary_scratch_removes_only_directories_created_in_context(spark):
    created_before = create_temp_dir(spark, "kept")
    with temporary_scratch():
        created_inside = create_temp_dir(spark, "removed")
    created_after = create_temp_dir(spark, "kept")
    exists = [
        Path(path.removeprefix("file:")).exists()
        for path in (created_before, created_inside, created_after)
    ]
    assert exists == [True, False, True]


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_dir(cluster_session, "anything")


def test_overridden_config_is_restored_after_error(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), overriding(spark, {set_key: "3", unset_key: "5"}):
        assert spark.conf.get(set_key) == "3"
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)
