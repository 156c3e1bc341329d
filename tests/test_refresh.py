"""Test the intermediate data written while refreshing stored matches."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from namesake import to_documents
from namesake.plans.results import BlockedMatches
from tests.support import configured, rows


def test_refresh_materializes_only_affected_records_and_hits_once(
    spark, work_dir, monkeypatch
):
    def make_documents(*firms: tuple):
        return to_documents(
            spark.createDataFrame(firms, "id long, name string, city string"), "id"
        )

    master_df = make_documents(
        (1, "Acme", "Napa"), (2, "Acme", "Napa"), (3, "Acme", "Napa")
    )
    records_df = make_documents((11, "Acme", "Napa"), (12, "Zenith Optics", "Napa"))
    change_feed_df = make_documents((4, "Zenith Optics", "Napa")).withColumns(
        {"commit_version": F.lit(1).cast("long"), "change_type": F.lit("insert")}
    )
    matches = BlockedMatches(spark, work_dir, F.col("metadata.city"))
    matches.resolve(records_df, master_df)
    written_ids = []
    hit_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        written_df = spark.read.parquet(path)
        if written_df.columns == records_df.columns:
            written_ids.extend(row.id for row in written_df.collect())
        elif "score" in written_df.columns:
            hit_counts.append(written_df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        updated_df = matches.refresh(records_df, master_df, change_feed_df)
    assert rows(updated_df["record_id", "old_id", "new_id"]) == rows([(12, 1, 4)])
    assert 12 in written_ids and 11 not in written_ids
    assert sum(hit_counts) == 3
