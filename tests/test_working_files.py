"""Tests for temporary disk usage during entity resolution."""

import time
from pathlib import Path

from namesake import knn_join, to_documents
from namesake.operators.documents import apply_per_distinct
from namesake.runtime import pin
from tests.support import rows

# Fictional companies used as test data.
COMPANY_ROWS = [
    (1, "Acme Corporation"),
    (2, "Blue River Wines"),
    (3, "Acme Corporation"),
]
SCHEMA = "id bigint, name string"


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir.getPath()) for local_dir in disk_manager.localDirs())
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


def test_pin_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    materialized_df = pin(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert rows(materialized_df) == rows(spark.range(100))


def test_deduplicated_documents_use_16_byte_ids(spark):
    def measure_id_bytes(documents_df):
        assert documents_df.count() == 2
        return documents_df.selectExpr(
            "id AS record_id", "name", "octet_length(id) AS n_bytes"
        )

    companies_df = spark.createDataFrame(COMPANY_ROWS, SCHEMA).selectExpr(
        "id", "struct(name) AS document"
    )
    result_df = apply_per_distinct(companies_df, "document", measure_id_bytes, "left")
    assert rows(result_df) == rows((*company, 16) for company in COMPANY_ROWS)
