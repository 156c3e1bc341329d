"""Tests for streaming jobs with out-of-order input, incremental runs and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from namesake.sources.datasets import SCHEMAS, read_table, table_path
from namesake.sources.files import JsonCommitLog
from namesake.streaming.replies import _build_record_filter
from tests.support import (
    Stopped,
    configured,
    get_physical_plan,
    rows,
)

STREAMING_TABLES = ("master_csv", "master_changes", "incoming_records", "model_replies")


def first_batch_mask(table: pa.Table) -> np.ndarray:
    """Return a mask for about half the rows, chosen at random or by ID to keep CSV files whole."""
    if "file_id" in table.column_names:
        return table["file_id"].to_numpy() % 2 == 0
    return np.random.default_rng(0).random(len(table)) < 0.5


@pytest.fixture
def run_in_waves(spark, awkward_dir, tmp_path, work_dir, monkeypatch):
    """Run a job on half its input, inject a failure while it processes the rest, then restart it.

    The failure occurs right after the second batch commits its first table, so Spark replays it.
    """
    data_dir = str(tmp_path / "data")

    def write_input_batch(batch_num: int) -> None:
        for name in SCHEMAS:
            table = pq.read_table(table_path(awkward_dir, name))
            in_first_batch = (
                first_batch_mask(table)
                if name in STREAMING_TABLES
                else np.ones(len(table), bool)
            )
            table_dir = Path(table_path(data_dir, name))
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.filter(in_first_batch == (batch_num == 1)),
                table_dir / f"wave-{batch_num}.parquet",
            )

    original_publish = JsonCommitLog.publish

    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise Stopped

    def run(job):
        write_input_batch(1)
        job(spark, data_dir, work_dir)
        write_input_batch(2)
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(JsonCommitLog, "publish", publish_then_fail)
            job(spark, data_dir, work_dir)
        return job(spark, data_dir, work_dir)

    return run


def test_small_batch_pushes_down_record_id_range_filters(spark, small_dir):
    batch_ids_df = spark.createDataFrame([(3,), (4,), (390,)], "record_id bigint")
    candidates_df = read_table(spark, small_dir, "candidate_pairs")
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        filtered_df = _build_record_filter(batch_ids_df)(candidates_df)
        plan = get_physical_plan(filtered_df)
        assert (
            "And(GreaterThanOrEqual(record_id,3),LessThanOrEqual(record_id,4))" in plan
        )
    assert rows(filtered_df) == rows(candidates_df.filter("record_id IN (3, 4, 390)"))
