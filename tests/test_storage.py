"""Tests for stored tables, journals and shared folder resolution."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitloom.sources.folders import (
    CHECKPOINT_DIR_KEY,
    OUTPUT_DIR_KEY,
    Journal,
    resolve_job_folder,
    new_scratch_folder,
    resolve_shared_folder,
)
from fitloom.sources.stored import KeyedTable, StoredTable
from tests.support import column_values, collect_rows


def ids(table):
    return sorted(column_values(collect_rows(table.read()), "id"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3), step=1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select((col("id") % (col("id") - 8)).alias("id")), step=2
        )
    assert (ids(table), table.notes()) == ([0, 1, 2], {"step": 1})


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(spark.range(3))
    table.replace(spark.range(5, 7))
    assert (previous_df.count(), ids(table), (tmp_path / "mine.txt").read_text()) == (
        3,
        [5, 6],
        "keep",
    )


def test_small_appends_are_compacted_without_rewriting_large_part(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_parts=3)
    table.replace(spark.range(10, 50_000))
    (large_part,) = table.folders()
    for row_id in range(10):
        table.append(spark.range(row_id, row_id + 1))
    assert ids(table) == list(range(50_000))
    assert table.folders()[0] == large_part and len(table.folders()) <= 3


def test_keyed_table_merges_on_read_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    for size in range(1, 6):
        table.append(spark.range(size).withColumn("n", lit(1).cast("bigint")))
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert dict(table.look_up(spark.range(3, 9)).collect()) == {3: 2, 4: 1}


@pytest.mark.parametrize("most_sought", [1_000, 0])
def test_sorted_table_lookup_avoids_full_scan_and_shuffle(
    spark, tmp_path, monkeypatch, most_sought
):
    monkeypatch.setattr("fitloom.sources.stored.MAX_SOUGHT_VALUES", most_sought)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = StoredTable(session, str(tmp_path), sorted_by="id")
    table.replace(session.range(1_000_000).repartition(3))
    keys = range(7, 1_000_000 if most_sought else 40_000, 20_000)

    matched_df = table.look_up(session.range(keys.start, keys.stop, keys.step))
    assert sorted(row.id for row in matched_df.collect()) == list(keys)
    plan = matched_df._jdf.queryExecution().executedPlan()
    assert plan.collectLeaves().head().longMetric("numOutputRows").value() <= 50_000
    assert "Exchange hashpartitioning" not in plan.toString()


def test_journal_reads_entries_from_other_writers(spark, tmp_path):
    reader = Journal(spark, f"{tmp_path}/odd [name]")
    writer = Journal(spark, f"{tmp_path}/odd [name]")
    with pytest.raises(FileNotFoundError):
        reader.require_latest()
    entries = [{"step": step} for step in (*range(10), 0.1, "é")]
    for entry in entries:
        writer.append(entry)
    assert reader.latest() == {"step": "é"}
    assert Journal(spark, f"{tmp_path}/odd [name]").entries() == entries


def test_job_folders_resolve_from_session_config(spark, tmp_path):
    resolve_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, f"{tmp_path}/")
    assert resolve_job_folder(session, None).startswith(f"{tmp_path}/outputs/")
    assert new_scratch_folder(session).startswith(f"{tmp_path}/scratch/")
    assert resolve_job_folder(session, None) != resolve_job_folder(session, None)
    session.conf.set(OUTPUT_DIR_KEY, "hdfs:///kept/")
    assert resolve_job_folder(session, None).startswith("hdfs:///kept/")


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        resolve_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
