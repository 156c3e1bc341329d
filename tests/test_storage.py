"""Tests for scratch directories, versioned tables and the master table."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from namesake import MasterTable
from namesake.jobs import ingest, upkeep
from namesake.operators.keys import KeyViolation
from namesake.plans.settings import SettingsError
from namesake.runtime import new_folder, pin, scratch_scope
from namesake.sources.files import JsonCommitLog
from namesake.sources.tables import VersionedTable
from tests.support import rows

CHANGE_FEED_SCHEMA = "id bigint, commit_version bigint, change_type string, name string"


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    unscoped_df = pin(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = get_input_dir(pin(spark.range(3)))
    assert get_input_dir(unscoped_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert unscoped_df.count() == 3 and not scoped_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_commit_log_counts_entries_and_rejects_overwrites(spark, work_dir):
    commit_log = JsonCommitLog(spark, work_dir)
    for version in range(1, 11):
        assert commit_log.count() == version - 1
        commit_log.add({"n": version})
    with pytest.raises(FileExistsError):
        commit_log.publish(10, {"n": 0})
    assert commit_log.last() == {"n": 10}


def test_upserts_are_compacted_and_old_versions_stay_readable(spark, work_dir):
    table, expected = VersionedTable(spark, work_dir, ["id"]), {}
    for step in range(4):
        ids = range(step, 12, step + 1)
        updates_df = spark.createDataFrame(
            [(n, step) for n in ids], "id bigint, step int"
        )
        table.upsert(updates_df, step=step)
        expected |= dict.fromkeys(ids, step)
        assert rows(table.read()) == rows(expected.items())
        assert rows(spark.sql(table.as_sql()).select("id", "step")) == rows(
            expected.items()
        )
    assert len(table.latest().updates) < 3
    assert table.latest().properties == {"step": 3}
    assert rows(table.read(table.version(1))) == rows((n, 0) for n in range(12))
    assert rows(table.read(written_after=2)) == rows(
        row for row in expected.items() if row[1] >= 2
    )


def test_small_upserts_are_compacted_without_rewriting_base(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr("namesake.sources.tables.MAX_UPDATE_FOLDERS", 2)
    table = VersionedTable(spark, work_dir, ["id"])
    table.replace(spark.range(50_000).selectExpr("id", "0 AS step"))
    for step in (1, 2, 3):
        table.upsert(
            spark.range(step, 4, numPartitions=1).selectExpr("id", f"{step} AS step")
        )
    assert (
        table.latest().base == table.version(1).base
        and len(table.latest().updates) == 1
    )
    assert rows(table.read().filter("id < 5")) == rows(
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)]
    )


def test_failed_write_is_not_visible_to_readers(spark, work_dir):
    table = VersionedTable(spark, work_dir)
    failing_df = spark.range(100).selectExpr("if(id < 99, id, raise_error('lost'))")
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("id"))
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df.toDF("id"))
    assert rows(table.read()) == rows([(0,), (1,)])
    assert len(table.unused_folders()) == 2
    assert str(get_input_dir(table.read())) not in table.unused_folders()


def test_master_with_duplicate_keys_is_not_committed(spark, work_dir):
    master = MasterTable(spark, work_dir)
    with pytest.raises(KeyViolation):
        master.replace(
            spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, name string")
        )
    assert not master.storage.exists()


def test_master_tracks_changes_and_keeps_catalog_in_sync(spark, work_dir):
    master = MasterTable(spark, work_dir, "tracking.firms")
    master.load(spark.createDataFrame([("acme",), ("bolt",), ("cork",)], "name string"))
    for change in ((3, 5, "delete", None), (3, 4, "update", "late")):
        master.merge_changes(
            spark.createDataFrame([change, (1, 5, "update", "ace")], CHANGE_FEED_SCHEMA)
        )
    master.append(
        spark.createDataFrame([("dune", "fax")], "name string, origin string")
    )

    expected = rows(
        [(1, "ace", "ace", None), (2, "bolt", "bolt", None), (4, "dune", "dune", "fax")]
    )
    assert rows(master.read()) == rows(spark.table("tracking.firms")) == expected
    assert rows(master.changes_since(1).select("id", "change_type")) == rows(
        [(1, "upsert"), (3, "delete"), (4, "upsert")]
    )

    master.load(spark.createDataFrame([("echo",)], "name string"))
    assert rows(master.changes_since(4).select("id", "change_type")) == rows(
        [(1, "upsert"), (2, "delete"), (3, "delete"), (4, "delete")]
    )


def test_conflicting_edits_are_quarantined(spark, work_dir):
    master = MasterTable(spark, f"{work_dir}/master")
    schema = "id bigint, name string"
    master.replace(spark.createDataFrame([(1, "acme")], schema))
    edits = [(1, "ace"), (1, "Ace"), (None, "bolt")]
    master.upsert_revision(spark.createDataFrame(edits, schema), f"{work_dir}/held")
    assert rows(master.read().drop("content")) == rows([(1, "acme"), (2, "bolt")])
    assert rows(VersionedTable(spark, f"{work_dir}/held").read()) == rows(edits[:2])


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_master_csv, upkeep.apply_master_changes, upkeep.promote_unmatched],
)
def test_job_is_idempotent(spark, small_dir, work_dir, job):
    assert rows(job(spark, small_dir, work_dir)) == rows(
        job(spark, small_dir, work_dir)
    )


def test_job_with_missing_setting_fails_before_writing(spark, small_dir, work_dir):
    with pytest.raises(SettingsError, match="table"):
        ingest.ingest_master_csv(spark, small_dir, work_dir, table=" ")
    assert not Path(work_dir).exists()
