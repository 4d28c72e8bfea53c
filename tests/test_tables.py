"""No table data is lost when a job fails at any stage of an overwrite."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dinemart.operators.components import connected_components
from dinemart.schemas import INT, STRING, TableSpec, struct_of
from dinemart.session import new_scratch_path
from dinemart.sources.tables import KEY_GROUPS_CONF, Table
from tests.comparing import assert_same_rows
from tests.snapshots import list_data_files, write_rows

SPEC = TableSpec("notes", struct_of(text=STRING, day=INT), partition_by=("day",))
STORED_ROWS = [("a", 1), ("b", 2), ("c", None)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SPEC)
    table.create(spark.createDataFrame(STORED_ROWS, SPEC.schema))
    return table


def uppercase_text(df):
    return df.withColumn("text", F.upper("text"))


def test_replace_can_read_from_target_table(table, tmp_path):
    table.replace(uppercase_text(table.read().filter("day = 1")))
    assert_same_rows(table.read(), [("A", 1)])
    assert [path.name for path in tmp_path.iterdir()] == ["notes.parquet"]


def test_partition_overwrite_preserves_other_partition_files(table):
    untouched_files = list_data_files(f"{table.path}/day=2")
    partitions = table.parts_of(table.read().filter("text <> 'b'"))
    table.replace_parts(partitions, uppercase_text(table.read_parts(partitions)))
    assert_same_rows(table.read(), [("A", 1), ("b", 2), ("C", None)])
    assert untouched_files and untouched_files <= list_data_files(table.path)


def test_partition_overwrite_can_empty_a_partition(table):
    table.replace_parts(
        ["day=1", "day=2"], table.read_parts(["day=1", "day=2"]).filter("day = 2")
    )
    assert_same_rows(table.read(), STORED_ROWS[1:])


def test_failed_partition_overwrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="lost"):
        table.replace_parts(
            ["day=1"],
            table.read_parts(["day=1"]).withColumn("text", F.raise_error("lost")),
        )
    assert_same_rows(table.read(), STORED_ROWS)
    assert not table.leftovers()


def test_recover_restores_partition_removed_by_killed_job(spark, tmp_path):
    table = Table(spark, str(tmp_path), SPEC)
    df = spark.createDataFrame(STORED_ROWS, SPEC.schema)
    table.create(df.filter("text <> 'a'"))
    uppercase_text(df).write.partitionBy("day").parquet(
        f"{table.path}/.spark-staging-killed"
    )
    with pytest.raises(RuntimeError, match="being replaced"):
        table.read()
    table.recover()
    assert_same_rows(table.read(), [("A", 1), *STORED_ROWS[1:]])


def test_first_update_buckets_unpartitioned_table_and_pins_bucket_count(
    spark, tmp_path
):
    session = spark.newSession()
    spec = TableSpec("notes", SPEC.schema, grouped_by="text")
    write_rows(tmp_path / "notes.parquet" / "old.parquet", spec, STORED_ROWS)
    table = Table(session, str(tmp_path), spec)
    for num_buckets in ("3", "5"):
        session.conf.set(KEY_GROUPS_CONF, num_buckets)
        partitions = table.parts_of(table.read())
        table.replace_parts(
            partitions, table.read_parts(partitions).withColumn("day", F.col("day") + 1)
        )
    assert_same_rows(table.read(), [("a", 3), ("b", 4), ("c", None)])
    assert {file.parent.name[:-2] for file in list_data_files(table.path)} == {
        "key_group_of_3"
    }


def test_staging_failure_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("text", F.raise_error("lost")))
    table.recover()
    assert_same_rows(table.read(), STORED_ROWS)


def test_recover_completes_interrupted_publish_from_staged_data(
    spark, table, tmp_path, monkeypatch
):
    def truncate_and_interrupt(df, *args):
        Table._write(table, df.limit(0), *args)
        raise InterruptedError

    monkeypatch.setattr(table, "_write", truncate_and_interrupt)
    with pytest.raises(InterruptedError):
        table.replace(uppercase_text(table.read()))

    reopened_table = Table(spark, str(tmp_path), SPEC)
    with pytest.raises(RuntimeError, match="being replaced"):
        reopened_table.read()
    reopened_table.recover()
    reopened_table.append(spark.createDataFrame([("d", 4)], SPEC.schema))
    reopened_table.recover()
    assert_same_rows(reopened_table.read(), [("A", 1), ("B", 2), ("C", None), ("d", 4)])


def test_shallow_clone_shares_files_without_modifying_source(spark, table, tmp_path):
    source_files = list_data_files(table.path)
    clone = Table(spark, str(tmp_path / "trial"), SPEC)
    clone.create_clone(table)
    assert not list_data_files(clone.path)
    clone.append(spark.createDataFrame([("d", 1)], SPEC.schema))
    assert_same_rows(clone.read(), [*STORED_ROWS, ("d", 1)])
    with pytest.raises(RuntimeError, match="shallow clone"):
        clone.replace_parts(["day=1"], clone.read())
    clone.replace(clone.read().filter("day = 1"))
    assert_same_rows(clone.read(), [("a", 1), ("d", 1)])
    assert list_data_files(table.path) == source_files


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "step")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_iterative_algorithm_retains_only_last_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("step-*"))
    assert (
        connected_components(
            spark.range(20).selectExpr("id AS a", "id + 1 AS b")
        ).count()
        == 21
    )
    assert len(set(checkpoint_dir.glob("step-*")) - paths_before) == 1
