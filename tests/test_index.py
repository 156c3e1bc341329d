import pytest

from namesake import EXACT, VectorIndex
from namesake.jobs import indexing
from namesake.jobs.inputs import JobInputs
from tests.support import rows

CHANGE_FEED_SCHEMA = "id bigint, commit_version bigint, change_type string, name string"


def firms(spark, *names: str):
    return spark.createDataFrame(
        [(key, name, name) for key, name in enumerate(names, 1)],
        "id bigint, name string, content string",
    )


def get_top_hit_id(index: VectorIndex, text: str, **options) -> int:
    return index.open().search(text, ["id"], k=1, **options).first().id


def test_master_table_created_after_index_sync_includes_synced_changes(
    spark, small_dir, work_dir
):
    entries_df = indexing.sync_index(spark, small_dir, work_dir)
    synced_rows = rows(entries_df["id", "commit_version", "content"])
    inputs = JobInputs(spark, small_dir, work_dir)
    for df in (inputs.master_table().read(with_version=True), inputs.index_entries()):
        assert rows(df["id", "commit_version", "content"]) == synced_rows


def test_master_columns_do_not_collide_with_hit_columns(spark, work_dir):
    master_df = firms(spark, "acme", "bolt").selectExpr(
        "*", "'AA' AS score", "-id AS record_id"
    )
    hit = (
        VectorIndex(spark, work_dir).build(master_df).open().search("bolt", k=1).first()
    )
    assert (hit.score, hit.record_id, hit.similarity_score) == ("AA", -2, 1.0)


def test_index_cannot_be_opened_after_failed_build(spark, work_dir):
    index = VectorIndex(spark, work_dir)
    failing_df = firms(spark, "acme").selectExpr(
        "id", "raise_error('lost') || name AS name", "content"
    )
    with pytest.raises(Exception, match="lost"):
        index.build(failing_df)
    with pytest.raises(FileNotFoundError):
        index.open()


def test_approximate_index_reflects_synced_changes(spark, work_dir):
    sectors = ("mills", "wines", "optics")
    names = [
        f"{name} {sector}"
        for name in ("acme", "bolt", "cork", "dune")
        for sector in sectors
    ]
    index = VectorIndex(spark, work_dir).build(firms(spark, *names), approximate=True)
    deletes = [(key, 1, "delete", None) for key in range(1, len(names))]
    index.sync(
        spark.createDataFrame(
            [*deletes, (99, 1, "insert", "echo freight")], CHANGE_FEED_SCHEMA
        )
    )

    assert get_top_hit_id(index, "echo freight", n_probe=1) == 99
    assert get_top_hit_id(index, "acme mills", n_probe=1) in (len(names), 99)
    index.recluster()
    assert index.open().cells.n_cells == 2
    assert (
        get_top_hit_id(index, "dune", n_probe=1)
        == get_top_hit_id(index, "dune", n_probe=EXACT)
        == len(names)
    )
